"""Documents made up for the tests, with extra columns whose names the operators use themselves."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, row string, words int, size int, shard int, text_id string, lines int"


def prose(seed: int, words: int) -> str:
    """Random words, the same for the same seed."""
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghijklm", k=chosen.randint(3, 8))) for _ in range(words))


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents from (doc_id, text, lang, source)."""
    return spark.createDataFrame([(*row, "x", 1, None, 2, "t", 3) for row in rows], SCHEMA)


#: Null, empty, blank and very long texts, a repeated row, and nulls in every column.
ODD = [
    (1, None, "en", "a"),
    (2, "", "en", None),
    (3, "  \n\n ", None, "b"),
    (4, prose(1, 30_000), "de", "a"),
    (5, "one two three", "en", "a"),
    (5, "one two three", "en", "a"),
    (6, "é\tü   x\u0000y", "fr", "c"),
    (None, "words without an id", None, None),
]
