"""Helpers for building small test corpora. All text is synthetic."""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.session import literal_frame

# Column names the operators use internally.
CONFLICTING_COLUMNS = """
    row_key bucket shard hash spans masked kept removed ids part position host path rule score
    sentences fitting tokens template item count component n_words layout blocks salt
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "no\N{NO-BREAK SPACE}break 𝒳 é\x00 \x1c",
]
_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(_TO_LOWER))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic lowercase words. Texts with different seeds share no passages."""
    rng = Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("in the way")))


def build_corpus(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows, adding ``CONFLICTING_COLUMNS``."""
    records = [
        (doc_id, text, "en", None, text and len(text) or None) for doc_id, text in rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return with_conflicting_columns(literal_frame(spark, records, schema).coalesce(2))


def enumerate_texts(*texts: str | None) -> list[tuple[int, str | None]]:
    return list(enumerate(texts))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect the columns sorted by ``doc_id``, as tuples or as scalars for a single column."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoop", plan)
