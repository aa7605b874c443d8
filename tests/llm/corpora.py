"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "\x00\x00 \x00",
    "ÉA Été 日本語 🙂\x0bX\x1cy z",
    "12 34 !!",
)


def prose(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size):x}" for _ in range(num_words))


def generate_overlapping_texts(seed: int, num_docs: int) -> list[str]:
    """Generate texts that mix random words with slices of shared passages, producing repeats of varying length."""
    rng = random.Random(seed)
    passages = [
        prose(seed + index, 70).replace("a", "ä").split() for index in range(4)
    ] + [["ha", "ho"] * 35]

    def random_fragment() -> str:
        if rng.random() < 0.4:
            return prose(rng.randrange(10**9), rng.randrange(40))
        return rng.choice("   \n").join(
            rng.choice(passages)[rng.randrange(25) : rng.randrange(25, 71)]
        )

    return [
        " ".join(random_fragment() for _ in range(rng.randrange(1, 5)))
        for _ in range(num_docs)
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns."""
    return df.withColumns({name: lit("clash") for name in names})
