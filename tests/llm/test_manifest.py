"""The Merkle manifest against a tree built node by node."""

from __future__ import annotations

import zlib
from collections import Counter

import odd_rows
import pytest
from odd_rows import digest
from pyspark.sql import functions as F

from tablewright.llm import manifest as module
from tablewright.llm.manifest import folded, leaf, manifest, tampering_found


def tree(nodes: list[str]) -> tuple[str, list[list]]:
    """The last node, and for each of ``nodes`` the siblings on its way there."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [(nodes[i : i + 3], members[i : i + 3]) for i in range(0, len(nodes), 3)]
        for run, below in runs:
            for i, leaves in enumerate(below):
                for j in leaves:
                    paths[j].append((run[:i], run[i + 1 :]))
        nodes, members = [digest(*run) for run, _ in runs], [sum(below, []) for _, below in runs]
    return nodes[0], paths


def written(row: dict, text: str | None) -> str:
    values = [text if k == "text" else row[k] for k in ("doc_id", "source", "lang", "n_chars", "text")]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def expected(rows: list[dict]) -> list[tuple]:
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r["source"] == s), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, written(r, r["text"]))) for s in sources]
    trees = [tree([written(r, r["text"]) for r in group]) for group in groups]
    root, higher = tree([top for top, _ in trees])
    out = []
    for group, (top, paths), above in zip(groups, trees, higher, strict=True):
        for row, path in zip(group, paths, strict=True):
            text = row["text"]
            if text is not None and row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            node = written(row, text)
            for before, after in path + above:
                node = digest(*before, node, *after)
            out.append((row["doc_id"], written(row, row["text"]), top, root, digest(*[x for a, b in path + above for x in a + b]), node, node == root))
    return out


@pytest.mark.parametrize("levels", [6, 1])
def test_every_proof_equals_the_plain_tree(spark, tmp_path, monkeypatch, levels):
    """With one level a block, even this small tree takes several tables."""
    monkeypatch.setattr(module, "LEVELS", levels)
    rows = odd_rows.documents()
    found = tampering_found(spark, odd_rows.stored(spark, tmp_path, rows)).collect()
    assert Counter(map(tuple, found)) == Counter(expected(rows))
    assert {r["verified"] for r in found} == {True, False}


def test_no_rows_and_one_row(spark):
    docs = spark.createDataFrame([(1, "text", "en", "a", 4)], "doc_id long, text string, lang string, source string, n_chars long")
    assert manifest(docs.limit(0)).count() == 0
    row = manifest(docs.withColumn("changed", leaf(text=F.lit("t")))).withColumn("folded", folded(F.col("changed"), F.col("path"))).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["path"] == [] and row["folded"] == row["changed"] != row["root"]
