"""Synthetic test texts: plain prose and edge cases that every operator must handle."""

import re
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    key row copy found content digest salt kept keep_id n_words fingerprint hashes root size queue
    target position slot host path grams features probability prediction score label fold blocks
    start end tokens conversation token_ids
""".split()


def generate_text(n_words: int, seed: int = 0) -> str:
    rng = Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n_words)) + "."


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One two\tTHREE",
    "a b c d",
    "ÉCOLE École ΟΔΟΣ İstanbul e\u0301 \u0301x",
    "no\u00a0break\u2003em\x85next\x1cfile\u2028line",
    "😀 日本語 \x00 nul \ufffd",
    "It's 2024, we'LL see: x<|endoftext|>y <|startoftext|> <|ENDOFTEXT|>",
    "same line\nsame line\n\n\nsame line\r\nsame line",
    "a " * 200,
    "ab" * 20_000,
    generate_text(30_000),
]
