"""Allow or block pages by URL using explicit rules, falling back to a classifier if none matches.

The classifier is a logistic regression on hashed character n-grams of host and path. Inference is a
single projection using built-in Spark functions, with no shuffle.
"""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.expressions import typed_literal
from gaugehouse.llm.logistic import MAX_EXAMPLES, LogisticModel, fit_logistic
from gaugehouse.llm.url_examples import generate_training_examples

FEATURE_BUCKETS = 1 << 14
NGRAM_LENGTHS = (3, 4, 5)
VERDICTS = ("allow", "block")
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``.

    Only ASCII letters are lowercased. Returns an empty string if there is no host.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``, or an empty string if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 2)


def url_features(url: Column, num_buckets: int = FEATURE_BUCKETS) -> Column:
    """Return the distinct feature indices of the host and path n-grams, hashed separately.

    Numbers in the path are normalised to 0 so the model does not overfit to page numbers.
    """

    def hash_ngrams(field: str, text: Column) -> Column:
        patterns = (F.lit(f"(?s)(?=(.{{{length}}}))") for length in NGRAM_LENGTHS)
        ngrams = F.concat(
            *(F.regexp_extract_all(text, pattern) for pattern in patterns)
        )
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(F.hash(F.lit(field), ngram), F.lit(num_buckets)),
        )

    host = F.concat(F.lit("."), F.translate(extract_host(url), "-", "."), F.lit("."))
    path = F.regexp_replace(F.lower(extract_path(url)), "[0-9]+", "0")
    return F.array_distinct(
        F.concat(hash_ngrams("host", host), hash_ngrams("path", path))
    )


def fit_url_model(
    labelled_df: DataFrame,
    num_buckets: int = FEATURE_BUCKETS,
    max_examples: int = MAX_EXAMPLES,
) -> LogisticModel:
    """Fit the classifier on at most ``max_examples`` rows with non-null ``url`` and ``blocked``."""
    features = url_features(F.col("url"), num_buckets).alias("features")
    training_df = (
        labelled_df["url", "blocked"]
        .dropna()
        .select(features, F.col("blocked").alias("label"))
    )
    return fit_logistic(training_df, num_buckets, max_examples=max_examples)


def _match_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    entries = []
    for name in sorted(rules, key=lambda name: (-len(name), -name.find("/"))):
        domain, slash, path_prefix = name.partition("/")
        if not (domain and slash) or rules[name] not in VERDICTS:
            raise ValueError(
                f"Not a rule of the form 'host/path': 'allow' or 'block': {name!r}"
            )
        suffix = f".{domain.lower()}"
        entries.append(
            {
                "name": name,
                "host": suffix,
                "path": f"/{path_prefix}",
                "verdict": rules[name],
            }
        )
    schema = "array<struct<name: string, host: string, path: string, verdict: string>>"
    dotted_host = F.concat(F.lit("."), host)
    matching_rules = F.filter(
        typed_literal(entries, schema),
        lambda rule: dotted_host.endswith(rule["host"]) & path.startswith(rule["path"]),
    )
    return F.get(matching_rules, 0)


def classify_urls(
    pages: DataFrame,
    model: LogisticModel | None = None,
    rules: Mapping[str, str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each page's URL as ``allow`` or ``block``.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``score`` and ``verdict`` per row.

    ``rules`` maps patterns such as ``example.net/en/`` to ``allow`` or ``block``. A rule matches
    its host and all subdomains when its path is a prefix of the URL's path. The longest matching
    rule takes precedence, with ties broken by the longer host. If no rule matches, the URL is
    blocked when ``score`` exceeds ``threshold``. The default model is trained on ``url_examples``.

    Null URLs and URLs without ``://`` are scored with an empty host and path. Long URLs are not
    truncated. IDs are passed through and may be null or duplicated; duplicate rows get the same
    verdict. Other columns are ignored, and empty input returns no rows.
    """
    model = model or fit_url_model(generate_training_examples(pages.sparkSession))
    url = F.col("url").cast("string")
    parsed_df = pages.select(
        "page_id", url, extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    scored_df = parsed_df.withColumns(
        {
            "fit": _match_rule(F.col("host"), F.col("path"), rules or {}),
            "score": model.probability(url_features(url, len(model.weights))),
        }
    )
    prediction = F.when(F.col("score") > threshold, "block").otherwise("allow")
    verdict = F.coalesce("fit.verdict", prediction).alias("verdict")
    return scored_df.select(
        *parsed_df.columns, F.col("fit.name").alias("rule"), "score", verdict
    )
