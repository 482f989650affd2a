"""Documents made up for the tests: nulls, empty and very long texts, ties, repeats and extra columns whose names clash with those of operators."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, group string, node int, size int, a string, word string"
FIELDS = ("doc_id", "text", "lang", "source", "n_chars")


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(("The", "model's", "données", "42", "naïve", "x", "GRASS", "it'll", "漢字", "grows!")) + rng.choice(("", "", ",", "\n")) for _ in range(words))


def documents() -> list[dict]:
    texts = [None, "", " \n\t", "word", *(sentence(i % 70, 15 + i % 13) for i in range(90)), "é" * 700_000 + " end\n" + "ab " * 200_000, "<|endoftext|> it's' 're\n\n  x \u0085 y<|endoftext|>"]
    sources = [None, "b", "", "é", "ab", "b", "b", "b"]
    rows = [(i, t, "en" if i % 3 else None, sources[i % 8], len(t or "")) for i, t in enumerate(texts)]
    return [dict(zip(FIELDS, r, strict=True)) for r in [*rows, rows[9], (None, "no id \n" * 9, None, "b", None), (None, None, None, None, None)]]


def stored(spark: SparkSession, folder: str, rows: list[dict]) -> str:
    """Write ``rows`` as the documents of a folder."""
    table: DataFrame = spark.createDataFrame([(*r.values(), "g", 1, 2, "a", "w") for r in rows], SCHEMA)
    table.repartition(3).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()
