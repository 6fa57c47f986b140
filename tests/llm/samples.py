"""Synthetic texts and DataFrames, including edge cases that every corpus operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tamis.sources.tables import create_small_dataframe

# Column names that collide with those the operators use internally.
CLASHING_COLUMNS = "key row spans score label block new version names passages token_ids range host `a.b`".split()


def words(n_words: int, seed: object) -> list[str]:
    """Generate seeded random words that are unlikely to repeat across seeds."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("ghijklmnopqrstuvw", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def make_text(n_words: int, seed: object) -> str:
    return " ".join(words(n_words, seed))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "12 345 !!!",
    "  two  blanks \n\n and a tab\tthen trailing  ",
    "it's they'll we'VE 'd ' s",
    "naïve Ünïcode ΣΊΣΥΦΟΣ İstanbul 中文没有空格 😀👩\u200d👩\u200d👧 e\u0301",
    "no\u00a0break \u00a0 \u2003wide \u3000\u2028line \x85 \x1c\x1f \x00 nul",
    "a <|endoftext|> b",
    "z" * 30_000,
    make_text(60_000, "very long"),
]

# Edge-case texts, followed by a duplicate row, an ID with conflicting texts, and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=9000),
    (9100, make_text(30, "twice")),
    (9100, make_text(30, "twice")),
    (9101, make_text(30, "one")),
    (9101, make_text(30, "other")),
    (None, make_text(30, "nameless")),
    (None, None),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name.strip("`")) for name in CLASHING_COLUMNS)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows, plus ``CLASHING_COLUMNS``."""
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string")
    return with_clashing_columns(df.repartition(3))
