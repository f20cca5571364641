"""Learn a lexicon of abusive words from labelled documents in any language.

A word is abusive if it occurs several times, almost always in documents labelled toxic. To keep
duplicate texts from inflating its count, a word's occurrences are the smaller of two counts:
distinct near-duplicate groups and distinct next words. Both counts are exact.
"""

from string import punctuation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import select_text_columns

MAX_LABELS = 10_000
MAX_WORDS = 5_000
MIN_OCCURRENCES = 4
MIN_ODDS = 6


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("boolean")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_labels)
    return select_text_columns(documents).join(F.broadcast(sample), "doc_id")


def _explode_word_occurrences(texts: DataFrame) -> DataFrame:
    """Return a row per ``word`` with the next word (``after``) and text MinHash (``family``)."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\S+"), 0)
    tokenized = texts.select("toxic", words.alias("word"))
    next_words = F.slice("word", 2, F.size("word")).alias("after")
    bigrams = tokenized.select("toxic", F.arrays_zip("word", next_words).alias("pairs"))
    minhash = F.array_min(F.transform("pairs", lambda bigram: F.xxhash64(bigram)))
    exploded = bigrams.withColumn("family", minhash).select(
        "toxic", "family", F.inline_outer("pairs")
    )
    return exploded.withColumn("word", F.btrim("word", F.lit(punctuation))).filter(
        "word != ''"
    )


def _count_independent_occurrences(condition: Column) -> Column:
    return F.least(
        F.count(F.when(condition, F.col("family"))),
        F.count(F.when(condition, F.col("after"))),
    )


def learn_abusive_words(
    documents: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    max_words: int = MAX_WORDS,
) -> list[str]:
    """Return words that predict toxicity, lowercased and stripped of surrounding punctuation.

    ``labels`` has ``doc_id`` and ``toxic`` columns; up to ``max_labels`` ids are sampled by hash.
    A word needs at least ``MIN_OCCURRENCES`` toxic occurrences, and at least ``MIN_ODDS`` per
    non-toxic occurrence. Up to ``max_words`` words are returned, sorted by descending toxic
    occurrences and then alphabetically.

    Label rows containing nulls are dropped, and a document with conflicting labels counts as toxic.
    Null or empty text has no words; long text is not truncated. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    is_toxic = F.col("toxic")
    grouping_sets = [["word", "toxic", "family"], ["word", "toxic", "after"]]
    word_counts = (
        _explode_word_occurrences(_sample_labelled_texts(documents, labels, max_labels))
        .fillna("", "after")
        .groupingSets(grouping_sets, "word", "toxic", "family", "after")
        .agg(F.grouping_id())
        .groupBy("word")
        .agg(
            _count_independent_occurrences(is_toxic).alias("uses"),
            _count_independent_occurrences(~is_toxic).alias("others"),
        )
    )
    threshold = F.greatest(F.lit(MIN_OCCURRENCES), MIN_ODDS * F.col("others"))
    abusive_words = word_counts.filter(F.col("uses") >= threshold)
    return [
        row.word
        for row in abusive_words.orderBy(F.desc("uses"), "word").take(max_words)
    ]
