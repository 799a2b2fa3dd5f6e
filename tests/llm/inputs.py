"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import create_report_df

# Column names that collide with those used by the operators or that require quoting.
CONFLICTING_COLUMN_NAMES = "row score found lines dropped size source held_out label pool component spans a.b carried_0".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "É é     İ \U0001f375",
    "nul\x00inside",
]


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with those used by the operators."""
    df = create_report_df(spark, rows, schema_ddl)
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 500) -> str:
    """Generate random sentences from a synthetic vocabulary."""
    words = (
        f"w{rng.randrange(vocabulary)}" + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )
    return " ".join(words)


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions to the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)
