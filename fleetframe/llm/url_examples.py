"""A small synthetic dataset of labelled URLs, for training until real labels are available."""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Keywords typical of gambling, pharma spam, advertising, adult, piracy and fraud sites.
BLOCKED_TOPICS = (
    "casino poker slots jackpot roulette bets betting bingo lotto win",
    "pills viagra cialis pharma meds steroids cheap discount",
    "ads adserver track tracker click banner popup affiliate pixel",
    "porn xxx adult escort webcams hookup nude",
    "warez crack keygen torrent serials free",
    "payday loans prize winner giveaway bonus replica",
)
# Keywords typical of news, education, software, leisure and public-sector sites.
ALLOWED_TOPICS = (
    "news times herald journal daily weather report world",
    "university library science history museum research wiki school mathematics",
    "docs developer python linux manual forum software reference",
    "recipes garden travel music theatre books photo hiking",
    "city council health transport archive foundation north south",
)

_SUBDOMAINS = ("", "", "www.", "m.", "blog.")
_DOMAINS = ("example.com", "example.net", "example.org", "example", "test")
_LANGUAGE_PREFIXES = ("", "/en", "/de", "/es", "/fr")
_URL_SUFFIXES = ("", "/", ".html")
_LETTERS = ("bcdfghklmnprstvw", "aeiou")


def generate_labelled_urls(
    spark: SparkSession, count: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate ``url, blocked`` rows. Domains, languages and suffixes are independent of the label.

    One third are blocked, one third are allowed, and one third are allowed with random names, so
    the model learns not to block a URL just because its name is unfamiliar.
    """
    rng = Random(seed)

    def random_word() -> str:
        return "".join(rng.choice(_LETTERS[i % 2]) for i in range(rng.randint(4, 9)))

    def random_url(keywords: list[str]) -> str:
        site_name = rng.choice(("-", "")).join(
            rng.sample(keywords, rng.choice((1, 2, 2)))
        )
        slug = "-".join(rng.sample(keywords, 2))
        page_id = str(rng.randrange(10_000))
        site_name, page = rng.choice(
            (
                (site_name, slug),
                (site_name, page_id),
                (site_name, page_id),
                (random_word(), slug),
            )
        )
        host = f"{rng.choice(_SUBDOMAINS)}{site_name}.{rng.choice(_DOMAINS)}"
        return f"https://{host}{rng.choice(_LANGUAGE_PREFIXES)}/{page}{rng.choice(_URL_SUFFIXES)}"

    rows = []
    for _ in range(count // 3):
        rows += [
            {"url": random_url(rng.choice(BLOCKED_TOPICS).split()), "blocked": True},
            {"url": random_url(rng.choice(ALLOWED_TOPICS).split()), "blocked": False},
            {"url": random_url([random_word(), random_word()]), "blocked": False},
        ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
