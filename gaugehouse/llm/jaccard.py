"""Exact Jaccard similarity self-join on word n-grams (shingles), using vertical partitioning.

The global n-gram ordering is partitioned into fragments, which splits every set into segments. The
overlap of two sets is computed per fragment, in separate tasks, and summed for each pair (Rong et
al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics", 2017). Only
candidate pairs that pass the lossless prefix, position and segment-size filters are verified.

Identical sets are deduplicated before the join. To avoid all-pairs comparison in large clusters of
near duplicates, sets are first compared with a cluster centre, and after that only with sets in
other connected components.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import select_text_columns, with_row_key, workspace
from gaugehouse.llm.shingles import PARITY_WORDS, profile_documents
from gaugehouse.operators.components import connected_components
from gaugehouse.operators.joins import find_hot_keys, join_lookup, salted_join
from gaugehouse.sources.scratch import materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
NUM_FRAGMENTS = 8
SETS_PER_TILE = 500


def _alias_join_side(df: DataFrame, side: str, *join_keys: str) -> DataFrame:
    """Rename ``set_id`` to ``side`` and add a side suffix to the other non-join-key columns."""
    renames = {name: f"{name}_{side}" for name in df.columns if name not in join_keys}
    return df.withColumnsRenamed(renames | {"set_id": side})


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


class _SimilarityJoin:
    """The stages of a similarity join and the materialized tables they share."""

    def __init__(
        self, df: DataFrame, width: int, similarity: float, num_fragments: int
    ):
        if width < 1 or num_fragments < 1 or not 0 < similarity <= 1:
            raise ValueError(
                "Width and fragments must be positive, and the similarity in (0, 1]"
            )
        self.least = Fraction(similarity).limit_denominator(10**6)
        self.fragments = num_fragments
        profiles = materialize(
            profile_documents(df, width, self.least, num_fragments), "profiles"
        )
        self.profiles = profiles.select("row_key", "doc_id", "n_shingles", "set.*")
        self.linkable = self.profiles.filter(F.col("fingerprint").isNotNull())
        representatives = self.linkable.groupBy("fingerprint").agg(
            F.min("row_key").alias("row_key")
        )
        distinct_sets = self.linkable.join(
            representatives.select("row_key"), "row_key", "left_semi"
        )
        renamed = distinct_sets.withColumnsRenamed(
            {"row_key": "set_id", "n_shingles": "size"}
        )
        self.sets = materialize(renamed, "sets")

    def _suffices(self, overlap: Column) -> Column:
        union_size = F.col("size_a") + F.col("size_b") - overlap
        return overlap * self.least.denominator >= union_size * self.least.numerator

    def _within_reach(self) -> Column:
        """Position filter: check if a pair sharing no rarer n-gram can still meet the threshold."""
        remaining = (F.col(f"size_{side}") - F.col(f"rank_{side}") for side in "ab")
        return self._suffices(F.least(*remaining))

    @staticmethod
    def _postings(sets: DataFrame, *carry: str) -> DataFrame:
        """Return one row per prefix ``shingle``, with its ``rank`` by rarity within its set."""
        exploded = sets.select("*", F.posexplode("prefix").alias("place", "shingle"))
        rank = (F.col("n_unique") + F.col("place")).alias("rank")
        return exploded.select("shingle", "set_id", "size", rank, *carry)

    def pairs_with_centres(self) -> DataFrame:
        """Pair each set with the centre (lowest-``rank`` set) of each of its prefix shingles."""
        postings = self._postings(self.sets)
        centre = F.min(F.struct("rank", "set_id", "size")).alias("centre")
        shared_shingles = (
            postings.groupBy("shingle")
            .agg(centre, F.count("*").alias("sets"))
            .filter("sets > 1")
        )
        centres = _alias_join_side(
            shared_shingles.select("shingle", "centre.*"), "b", "shingle"
        )
        pairs = salted_join(
            _alias_join_side(postings, "a", "shingle"), centres, ["shingle"]
        )
        return pairs.filter((F.col("a") != F.col("b")) & self._within_reach())

    def pairs_across(self, labelled_sets: DataFrame) -> DataFrame:
        """Return all candidate pairs whose sets have different ``component`` values.

        Each n-gram's posting list is hash-partitioned into tiles, and only sets outside its largest
        component are replicated to probe them. The Hamming distance between two parity bitmaps is a
        lower bound on the number of n-grams by which the sets differ.
        """
        postings = self._postings(labelled_sets, "component")
        component_counts = postings.groupBy("shingle", "component").count()
        shingle_stats = component_counts.groupBy("shingle").agg(
            F.max_by("component", "count").alias("largest"),
            F.ceil(F.sum("count") / SETS_PER_TILE).alias("tiles"),
            F.count("*").alias("components"),
        )
        shared_postings = salted_join(
            postings, shingle_stats.filter("components > 1"), ["shingle"]
        )
        shared_postings = materialize(
            shared_postings.join(self.sets["set_id", "parity"], "set_id"), "holders"
        )
        index_side = shared_postings.withColumn(
            "tile", F.pmod(F.xxhash64("set_id"), F.col("tiles"))
        )
        outside_largest = shared_postings.filter("component != largest")
        probe_side = outside_largest.withColumn("tile", _explode_range(F.col("tiles")))
        join_keys = ["shingle", "tile"]
        pairs = _alias_join_side(probe_side, "a", *join_keys).join(
            _alias_join_side(index_side, "b", *join_keys), join_keys
        )
        hamming_distance = sum(
            F.bit_count(F.col("parity_a")[word].bitwiseXOR(F.col("parity_b")[word]))
            for word in range(PARITY_WORDS)
        )
        max_overlap = F.shiftright(
            F.col("size_a") + F.col("size_b") - hamming_distance, 1
        )
        is_canonical_order = F.expr(
            "component_b = largest_b OR component_a < component_b"
        )
        return pairs.filter(
            is_canonical_order & self._within_reach() & self._suffices(max_overlap)
        )

    def links_among(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs (``a``, ``b``) whose total overlap meets the threshold.

        To limit skew, the segments of a set with many candidates are replicated once per tile.
        """
        ordered = candidates.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        pairs = materialize(ordered.distinct(), "candidates")
        endpoints = pairs.select(F.explode(F.array("a", "b")).alias("set_id"))
        hot_keys = find_hot_keys(endpoints, ["set_id"], SETS_PER_TILE)
        num_replicas = F.coalesce(F.ceil(F.col("key_rows") / SETS_PER_TILE), F.lit(1))
        segments = (
            self.sets.join(hot_keys, "set_id", "left")
            .withColumn("copy", _explode_range(num_replicas))
            .select(
                "set_id",
                "copy",
                "size",
                F.posexplode("segments").alias("fragment", "segment"),
            )
        )
        segment_pairs = pairs.withColumn(
            "fragment", _explode_range(F.lit(self.fragments))
        )
        for side in "ab":
            segment_pairs = (
                segment_pairs.join(
                    hot_keys.withColumnRenamed("set_id", side), side, "left"
                )
                .withColumn(f"copy_{side}", F.pmod(F.xxhash64("a", "b"), num_replicas))
                .drop("key_rows")
                .join(
                    _alias_join_side(segments, side, "fragment"),
                    [side, f"copy_{side}", "fragment"],
                )
            )
        partial_overlap = F.size(F.array_intersect("segment_a", "segment_b"))
        overlaps = segment_pairs.groupBy("a", "b", "size_a", "size_b").agg(
            F.sum(partial_overlap).alias("overlap")
        )
        return materialize(overlaps.filter(self._suffices(F.col("overlap"))), "links")

    def all_links(self) -> DataFrame:
        """Return all pairs of distinct sets that meet the similarity threshold."""
        singletons = self.sets.withColumn("component", F.col("set_id"))
        return self.links_among(self.pairs_across(singletons))

    def _grouped_by(self, links: DataFrame) -> DataFrame:
        components = connected_components(links).withColumnRenamed("node", "set_id")
        labelled_sets = self.sets.join(components, "set_id", "left")
        return labelled_sets.withColumn("component", F.coalesce("component", "set_id"))

    def members(self) -> DataFrame:
        """Return the documents that may have a match, each with its set's ``component``."""
        links = self.links_among(self.pairs_with_centres())
        labelled_sets = self._grouped_by(links)
        cross_component_links = self.links_among(self.pairs_across(labelled_sets))
        if not cross_component_links.isEmpty():
            labelled_sets = self._grouped_by(links.unionByName(cross_component_links))
        documents = self.linkable.select(
            "row_key", "doc_id", "n_shingles", "fingerprint"
        )
        members = salted_join(
            documents, labelled_sets["fingerprint", "component"], ["fingerprint"]
        )
        return materialize(members.drop("fingerprint"), "members")


def _find_duplicate_groups(
    df: DataFrame, width: int, similarity: float, num_fragments: int
) -> DataFrame:
    with workspace(df.sparkSession, "groups") as save_result:
        join = _SimilarityJoin(df, width, similarity, num_fragments)
        members = join.members()
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_key"
        )
        representatives = members.groupBy("component").agg(
            F.min(sort_key).alias("first")
        )
        linked = salted_join(members, representatives, ["component"])
        singletons = join.profiles.filter(F.col("fingerprint").isNull()).withColumn(
            "first", sort_key
        )
        columns = (
            "row_key",
            "doc_id",
            "n_shingles",
            F.col("first.doc_id").alias("component_id"),
            (F.col("first.row_key") == F.col("row_key")).alias("is_first"),
        )
        return save_result(
            linked.select(*columns).unionByName(singletons.select(*columns))
        )


def group_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    num_fragments: int = NUM_FRAGMENTS,
) -> DataFrame:
    """Group documents into connected components at the given Jaccard similarity threshold.

    A document's shingle set is its distinct n-grams of ``width`` words, with ASCII letters
    lowercased; a shorter document is a single shingle. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the group's smallest ``doc_id``) and ``is_first``, which marks
    exactly one row with that id in each group. ``num_fragments`` does not affect the result.

    The threshold is inclusive. Null or blank text has an empty set and matches nothing; long text
    is not truncated. Rows with a null or duplicate ``doc_id`` are treated as separate documents,
    and a group with only null ids has a null ``component_id``. Other columns are ignored, and empty
    input yields empty output.
    """
    return _find_duplicate_groups(
        with_row_key(select_text_columns(documents)), width, similarity, num_fragments
    ).drop("row_key")


def drop_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate documents, keeping the first row of each ``group_near_duplicates`` group.

    Returns ``doc_id``, ``text`` and the ``carry`` columns.
    """
    df = with_row_key(select_text_columns(documents, *carry))
    duplicates = (
        _find_duplicate_groups(df, width, similarity, NUM_FRAGMENTS)
        .filter("NOT is_first")
        .select("row_key")
    )
    return join_lookup(df, duplicates, ["row_key"], "left_anti").drop("row_key")


def similar_pairs(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id_a``, ``doc_id_b`` and ``similarity`` for each similar pair of distinct sets.

    Shingling and edge cases follow ``group_near_duplicates``. Documents with identical sets share
    one representative; ``count_links`` provides the mapping. Unlike the grouped output, this result
    grows quadratically with the size of a near-duplicate cluster.
    """
    df = with_row_key(select_text_columns(documents))
    with workspace(df.sparkSession, "pairs") as save_result:
        join = _SimilarityJoin(df, width, similarity, NUM_FRAGMENTS)
        links = join.all_links()
        for side in "ab":
            links = links.join(
                _alias_join_side(join.sets["set_id", "doc_id"], side), side
            )
        jaccard = F.expr("overlap / (size_a + size_b - overlap)").alias("similarity")
        return save_result(links.select("doc_id_a", "doc_id_b", jaccard))


def count_links(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``representative_id`` and ``n_links`` for each input row.

    ``representative_id`` is the id that represents the row in ``similar_pairs``. ``n_links`` counts
    the other rows that meet the threshold, including exact duplicates, which are counted per set
    without generating pairs. Shingling and edge cases follow ``group_near_duplicates``, so a
    document with no words is its own representative and has no links.
    """
    df = with_row_key(select_text_columns(documents))
    with workspace(df.sparkSession, "degrees") as save_result:
        join = _SimilarityJoin(df, width, similarity, NUM_FRAGMENTS)
        exact_groups = join.linkable.groupBy("fingerprint").agg(
            F.min("row_key").alias("set_id"),
            F.min_by("doc_id", "row_key").alias("representative_id"),
            F.count("*").alias("copies"),
        )
        links = join.all_links()
        symmetric_links = (
            links["a", "b"].union(links["b", "a"]).toDF("set_id", "partner")
        )
        neighbours = _alias_join_side(exact_groups["set_id", "copies"], "partner")
        weighted_links = salted_join(symmetric_links, neighbours, ["partner"])
        neighbour_counts = weighted_links.groupBy("set_id").agg(
            F.sum("copies_partner").alias("others")
        )
        n_links = (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias(
            "n_links"
        )
        degrees = exact_groups.join(neighbour_counts, "set_id", "left").select(
            "*", n_links
        )
        members = join.linkable["row_key", "doc_id", "fingerprint"]
        linked = salted_join(members, degrees, ["fingerprint"])
        singletons = join.profiles.filter(F.col("fingerprint").isNull()).withColumns(
            {"representative_id": F.col("doc_id"), "n_links": F.lit(0)}
        )
        columns = ["doc_id", "representative_id", "n_links"]
        return save_result(linked.select(columns).union(singletons.select(columns)))
