"""Join helpers that check the size of the usually small side before choosing a strategy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_COPIED_ROWS = 20_000
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 << 20
MAX_BROADCAST_HASHES = 2_000_000
HOT_KEY_THRESHOLD = 100_000
CODES_PER_PAGE = 256


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_COPIED_ROWS) -> DataFrame:
    """Return a broadcast copy of ``df`` if it has at most ``max_rows`` rows, else ``df`` itself.

    Intended for small results that may be expensive to compute: the copy is collected once, and if
    it is empty the optimizer eliminates the join.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def find_hot_keys(
    rows: DataFrame, keys: list[str], busy_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return the keys whose row count (``key_rows``) exceeds ``busy_rows``, broadcast if small."""
    counts = rows.groupBy(keys).agg(F.count("*").alias("key_rows"))
    return broadcast_if_small(counts.filter(F.col("key_rows") > busy_rows))


def fits_in_memory(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Return whether ``df`` is within ``max_rows`` and, by estimate, ``MAX_BROADCAST_BYTES``."""
    row_bytes = F.lit(8 * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
        elif dtype.startswith(("array", "map", "struct")):
            row_bytes += F.coalesce(F.octet_length(F.to_json(name)), F.lit(0))
    row_count, total_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
    return row_count <= max_rows and (total_bytes or 0) <= MAX_BROADCAST_BYTES


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    busy_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Shuffle-join distinct rows, salting each hot key into buckets of about ``busy_rows`` rows.

    Only lookup rows for hot keys are replicated. ``how`` must be ``inner`` or a left join type.
    """
    hot_keys = find_hot_keys(rows, keys, busy_rows)
    num_buckets = F.coalesce(F.ceil(F.col("key_rows") / busy_rows), F.lit(1))
    salt = F.pmod(F.xxhash64(*rows.columns), num_buckets).alias("salt")
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("salt")
    salted = rows.join(hot_keys, keys, "left").select(*rows.columns, salt)
    replicated = lookup.join(hot_keys, keys, "left").select(*lookup.columns, all_salts)
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
    busy_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Join distinct, possibly skewed rows to a lookup table with a few rows per key.

    Broadcasts the lookup if it is within the row and byte limits, otherwise uses ``salted_join``.
    """
    if fits_in_memory(lookup, max_rows):
        return rows.join(F.broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, how, busy_rows)


def narrowed_to(
    large: DataFrame,
    small: DataFrame,
    keys: list[str],
    max_rows: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Pre-filter ``large`` for a join, dropping most rows that have no match in ``small``.

    An outer or anti join must shuffle its large side even when the other is tiny. A broadcast semi
    join on key hashes reduces that shuffle. If ``small`` exceeds ``max_rows``, ``large`` is
    returned unchanged.
    """
    if small.count() > max_rows:
        return large
    hashes = F.broadcast(small.select(F.xxhash64(*keys).alias("key_hash")))
    return large.join(hashes, F.xxhash64(*keys) == F.col("key_hash"), "left_semi")


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """Return the parameter catalog with the column names used by readings and views."""
    return catalog.select(
        F.col("parameter_code").alias("parameter"),
        F.col("display_name").alias("parameter_name"),
        "default_unit",
    )


def flag_known_codes(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``known_code``: whether the row's parameter exactly matches a catalog code."""
    codes = broadcast_if_small(
        catalog.select(F.col("parameter_code").alias("known_code"))
    )
    joined = rows.join(codes, F.col("parameter") == F.col("known_code"), "left")
    return joined.withColumn("known_code", F.col("known_code").isNotNull())


def cross_join_catalog(
    rows: DataFrame, catalog: DataFrame, page_size: int = CODES_PER_PAGE
) -> DataFrame:
    """Cross join ``rows`` with the catalog, adding the columns of ``catalog_entries``.

    A catalog that fits in one page becomes a single array that each task explodes, avoiding a
    shuffle. A larger one is split into pages, which are joined on page number.
    """
    entries = catalog_entries(catalog)
    entry_array = F.collect_list(F.struct(*entries.columns))
    num_pages = -(-catalog.count() // page_size)
    if num_pages <= 1:
        return rows.select("*", F.inline(entries.agg(entry_array).scalar()))
    page_number = F.pmod(F.hash("parameter"), num_pages).alias("page")
    pages = entries.groupBy(page_number).agg(entry_array.alias("entries"))
    replicated = rows.withColumn(
        "page", F.explode(F.sequence(F.lit(0), F.lit(num_pages - 1)))
    )
    return replicated.join(pages, "page").select(*rows.columns, F.inline("entries"))
