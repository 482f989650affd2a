"""Importance resampling against sorting all scores."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import odd_rows
import pytest

from tablewright.llm.importance import BUCKETS, cutoff, documents_resampled, resampled

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text: str | None, longest: int) -> tuple[int, list[int]]:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % BUCKETS for r in runs]


def expected(rows: list[dict], target: list[str | None], longest: int = 1) -> list[tuple]:
    found = [buckets(r["text"], longest) for r in rows]
    s, t = Counter(b for _, x in found for b in x), Counter(b for text in target for b in buckets(text, longest)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + BUCKETS) / ((s[b] + 1) * (t.total() + BUCKETS)))) for b in range(BUCKETS)]
    out = []
    for row, (words, x) in zip(rows, found, strict=True):
        weight = sum(gain[b] for b in x) // len(x) if x else 0
        name = f"2024:{'' if row['doc_id'] is None else row['doc_id']}"
        chance = (int(hashlib.sha256(name.encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        out.append((words, row["doc_id"], len(x), weight, weight + math.floor(-1000 * math.log(-math.log(chance)))))
    fit = sorted((x for x in out if x[0] >= 20), key=lambda x: (-x[4], x[1] is None, x[1]))
    drawn = fit[: len(fit) // 10]
    return [(*x[1:], i + 1) for i, x in enumerate(drawn)] + [(*x[1:], None) for x in (Counter(out) - Counter(drawn)).elements()]


@pytest.mark.parametrize("longest", [1, 3])
def test_the_draw_equals_sorting_all(spark, tmp_path, longest):
    rows, target = odd_rows.documents(), [None, "", *(odd_rows.sentence(i, 30).replace("GRASS", "grass") for i in range(5)), "z" * 200]
    folder = odd_rows.stored(spark, tmp_path, rows)
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")
    texts.write.parquet(f"{folder}/benchmark.parquet")
    found = documents_resampled(spark, folder) if longest == 1 else resampled(spark.read.parquet(f"{folder}/documents.parquet"), texts, longest=longest)
    assert Counter(map(tuple, found.collect())) == Counter(expected(rows, target, longest))


def test_no_documents_and_no_target(spark):
    docs = spark.createDataFrame([(i, "word " * 30) for i in range(10)], "doc_id long, text string")
    assert resampled(docs.limit(0), docs).count() == 0
    assert [r["rank"] for r in resampled(docs, docs.limit(0)).orderBy("rank", ascending=False).limit(2).collect()] == [1, None]


def test_the_cutoff_is_exact_among_ties(spark):
    rng = random.Random(3)
    keys = [(rng.choice((-5, 0, 0, 0, 7, rng.randrange(-99, 99))), rng.randrange(40)) for _ in range(3_000)]
    df = spark.createDataFrame(keys, "a long, b long").repartition(7)
    assert [cutoff(df, n) for n in (1, 1_234, 3_000)] == [sorted(keys)[n - 1] for n in (1, 1_234, 3_000)]
