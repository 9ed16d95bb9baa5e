"""Small made-up documents, with the odd rows that real tables hold."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, digest string, score double, component_id long"


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]], lang: str | None = "en") -> DataFrame:
    """Documents with extra columns, some named like those the operators make."""
    return spark.createDataFrame([(i, t, lang, "s", "kept as is", 0.5, 7) for i, t in rows], SCHEMA)


def sentence(rng: random.Random, words: list[str], n: int) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


def vocabulary(seed: int, n: int = 400) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmnoprstuw") for _ in range(rng.randint(2, 8))) for _ in range(n)]
