"""A small labelled URL dataset for users without their own training data.

The URLs are synthetic, built from keywords typical of allowed and blocked sites.
"""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.llm.expressions import typed_literal

# Keywords for gambling, pharmacy spam, adult, advertising, scam and piracy sites.
BLOCKED_WORDS = """
    bets betting bingo casino gamble jackpot lotto poker roulette slots
    cialis pills steroids viagra
    adult escort nude porn sexcam xxx
    ads adserver clicks popunder tracker
    linkfarm payday phishing prize spam
    crack keygen torrent warez
""".split()
# Keywords for news, reference, science, public service and hobby sites.
ALLOWED_WORDS = """
    daily gazette herald journal magazine news press times
    archive atlas books dictionary docs guide history library manual wiki
    biology climate college lab physics research school science university weather
    city council health museum theatre transit
    cooking forum garden music photo recipes sport travel
""".split()
_SYLLABLES = [
    consonant + ending
    for consonant in "bdfghklmnprstvw"
    for ending in "a e i o u an er in on".split()
]
# Common English suffixes, so the model does not penalise a name just for ending like "gamble".
_SUFFIXES = (
    "able al ance ble ent er ette ing ion ist ive ize ly ment ness s tion".split()
)


def generate_training_examples(
    spark: SparkSession, num_rows: int = 2_400, seed: int = 0
) -> DataFrame:
    """Generate ``url`` and ``blocked`` examples, with one third of the rows labelled blocked.

    Both classes use the same subdomains, domains, paths and random names, so only the keywords are
    predictive. A keyword appears in the host or, less often, in the path.
    """
    rng = Random(seed)

    def generate_name() -> str:
        stem = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        return stem + rng.choice(["", rng.choice(_SUFFIXES)])

    def generate_url(keyword: str) -> str:
        slug = rng.choice(
            [keyword, f"{keyword}-{generate_name()}", f"{generate_name()}-{keyword}"]
        )
        name, topic = (
            (slug, "") if rng.random() < 0.7 else (generate_name(), f"{slug}/")
        )
        host = rng.choice(["", "www.", "m.", "blog."]) + name
        domain = rng.choice(["example.com", "example.net", "example.org", "test"])
        folder = rng.choice(["", "en/", "de/", "fr/", "es/", f"{generate_name()}/"])
        page = f"{rng.randrange(10_000)}{rng.choice(['', '/', '.html'])}"
        return f"https://{host}.{domain}/{folder}{topic}{page}"

    examples = []
    for i in range(num_rows // 3):
        examples += [
            {
                "url": generate_url(BLOCKED_WORDS[i % len(BLOCKED_WORDS)]),
                "blocked": True,
            },
            {
                "url": generate_url(ALLOWED_WORDS[i % len(ALLOWED_WORDS)]),
                "blocked": False,
            },
            {"url": generate_url(generate_name()), "blocked": False},
        ]
    examples_array = typed_literal(
        examples, "array<struct<url: string, blocked: boolean>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(examples_array))
