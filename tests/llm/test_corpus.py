"""Training-text operators against brute force, on small tables with odd rows. All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import repeated_passages
from tablewright.llm.agendas import Agendas
from tablewright.llm.curriculum import training_order, training_places, training_times
from tablewright.llm.line_dedup import drop_repeated_lines
from tablewright.llm.merge_dropout import WHOLE, decode, encode, merge_long, merge_short, segment, skips
from tablewright.llm.pieces import default_path, vocabulary
from tablewright.llm.repeated_passages import repeated_spans
from tablewright.llm.seen import Seen
from tablewright.llm.sharding import byte_shards
from tablewright.llm.stored import row_key
from tablewright.llm.token_counts import count_words, log_chances
from tablewright.llm.toxicity import learn, passages, toxicity
from tablewright.llm.vector_links import cuts, near_vectors

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size int"


def text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(words))


def rows() -> list[tuple]:
    """Nulls, empties, repeats, one long text, near copies and a line that many texts share; two extra columns with clashing names."""
    shared, base = "\n  A line that MANY texts share \n", text(1, 120)
    texts = [None, "", " \n\t", "word", text(2, 3000), base, base, base + " more", base.replace("a", "b", 1), *(text(i, 30) + shared + text(-i, 20) for i in range(10, 16))]
    found = [(i, t, "en", f"s{i % 3}" if i % 5 else None, len(t or ""), "x", 1) for i, t in enumerate(texts)]
    return [*found, found[9], (None, base, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shared_lines_stay_in_the_largest_document_only(docs, none):
    found = {r["doc_id"]: r for r in drop_repeated_lines(docs).collect()}
    assert [found[i]["n_dropped"] for i in range(9, 15)] == [1, 1, 1, 1, 1, 0]
    assert found[9]["text"] == text(10, 30) + "\n" + text(-10, 20)
    assert (found[0]["text"], found[0]["n_lines"], found[2]["n_lines"]) == (None, 1, 2)
    assert drop_repeated_lines(none).count() == 0


def test_repeated_spans_equal_a_search_for_every_string(spark, none):
    copied = text(3, 60)
    texts = {1: text(4, 9) + copied, 2: copied[7:] + text(5, 30), 3: "ab" * 90, 4: text(6, 50), 5: copied[:30], 6: "é" * 30}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    keys = {r["row"]: r["doc_id"] for r in df.select("doc_id", row_key().alias("row")).collect()}
    marked = {i: set() for i in texts}
    for r in repeated_spans(df, length=40).collect():
        marked[keys[r["row"]]] |= set(range(r["start"], r["end"]))
    data = {i: t.encode() for i, t in texts.items()}
    count = Counter(d[k : k + 40] for d in data.values() for k in range(len(d) - 39))
    assert marked == {i: {k + j for k in range(len(d) - 39) if count[d[k : k + 40]] > 1 for j in range(40)} for i, d in data.items()}
    assert repeated_spans(none).count() == 0


@pytest.mark.parametrize("keep_first", [False, True])
def test_a_passage_of_many_texts_is_compared_in_small_groups(spark, monkeypatch, keep_first):
    monkeypatch.setattr(repeated_passages, "GROUP", 5)
    passage = text(9, 12)[:50]
    texts = {i: text(100 + i, 12) + passage + text(200 + i, 12) for i in range(80)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r["row"]: r["doc_id"] for r in df.select("doc_id", row_key().alias("row")).collect()}
    marked = {i: set() for i in texts}
    for r in repeated_spans(df, length=40, keep_first=keep_first).collect():
        marked[rows[r["row"]]] |= set(range(r["start"], r["end"]))
    data = {i: t.encode() for i, t in texts.items()}
    count, first = Counter(d[k : k + 40] for d in data.values() for k in range(len(d) - 39)), {}
    for row in sorted(rows):
        for k in range(len(data[rows[row]]) - 39):
            first.setdefault(data[rows[row]][k : k + 40], (rows[row], k))
    assert marked == {i: {k + j for k in range(len(d) - 39) if count[s := d[k : k + 40]] > 1 and not (keep_first and first[s] == (i, k)) for j in range(40)} for i, d in data.items()}


def test_kinds_around_one_anchor_are_dealt_by_row(spark):
    kinds = spark.range(4000).selectExpr("7L anchor", "id whole", "named_struct('row', id, 'start', 3, 'last', 90) first")
    assert repeated_passages._dealt(kinds).groupBy("anchor", "part").count().agg(F.max("count")).first()[0] < 2 * repeated_passages.GROUP


def test_filters_of_few_hashes_are_small(spark):
    values = np.random.default_rng(3).integers(-(1 << 62), 1 << 62, 2000)
    found = Seen(spark.createDataFrame([(int(v),) for v in values[:1000]], "hash long"), again=False)
    assert found[values[:1000]].all() and found[values[1000:]].sum() < 10
    assert len(found._bits.value) < 1 << 16


def test_shards_are_even_and_slots_gapless(docs, none):
    found = byte_shards(docs, shards=2).collect()
    assert len(found) == len(rows())
    for shard in {r["shard"] for r in found}:
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sum(r["size"] for r in found) == sum(len((r[1] or "").encode()) + 1 for r in rows())
    assert byte_shards(none).count() == 0


def test_the_mix_takes_its_targets(docs, none):
    plan = training_times(docs, weights=(9, 1)).withColumn("most", F.col("size") * 3).collect()
    for source_size in {r["source_size"] for r in plan}:
        own = [r for r in plan if r["source_size"] == source_size]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    assert all(r["taken"] <= r["most"] and all(0 <= t <= 1 for t in r["times"]) for r in plan)
    assert training_order(docs).columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert training_order(none).count() == 0


def test_places_follow_the_order_of_training(docs):
    docs = docs.dropDuplicates(["doc_id"])
    found = training_places(docs).collect()
    assert all(len(r["places"]) == len(r["times"]) for r in found)
    placed = [r["doc_id"] for _, r in sorted((p, r) for r in found for p in r["places"])]
    assert placed == [r["doc_id"] for r in training_order(docs).collect()] and len(placed) > len(found) / 2


def test_dropout_changes_pieces_and_never_texts(docs, none):
    model = default_path()
    plain, varied = encode(docs, model, 0.0), encode(docs, model, 0.3)
    assert varied.agg(F.sum("n_tokens")).first()[0] > plain.agg(F.sum("n_tokens")).first()[0]
    assert varied.where("not lossless").count() == 0
    assert sorted(map(repr, decode(varied, model).collect())) == sorted(map(repr, docs.select("doc_id", "text").collect()))
    assert encode(none, model).count() == 0


def test_every_occurrence_and_pass_varies_by_itself(spark):
    df = spark.createDataFrame([(1, "international " * 300, i) for i in range(2)], "doc_id long, text string, pass int")
    a, b = (r["tokens"] for r in encode(df, default_path(), 0.3).collect())
    assert a != b
    pieces, word, kinds = vocabulary(default_path()).texts, b"", set()
    cut: list[int] = []
    for i in a:
        if pieces[i].startswith(b" ") and word:
            kinds.add(tuple(cut))
            word, cut = b"", []
        word += pieces[i]
        cut.append(i)
    assert len(kinds) > 20


@pytest.mark.parametrize("dropout", [0.0, 0.1, 0.5])
def test_both_agendas_merge_alike(dropout):
    known = vocabulary(default_path())
    skipped = skips(dropout, 7)
    for word in ["", "a", " ", "aaaaaaaaaaaa", " the", " international,", *(" " + w for w in text(3, 300).split())]:
        assert merge_short(word, known, skipped) == merge_long(word, known, skipped)


@pytest.mark.parametrize("dropout", [0.0, 0.1, 0.5])
def test_words_cut_together_equal_words_cut_alone(dropout):
    known = vocabulary(default_path())
    words = ["", "a", " ", "aaaaaaaaaaaa", " the", " international,", *(" " + w for w in text(3, 300).split()), "\x00", " 漢x"]
    keys = np.arange(len(words), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    found = Agendas(known).cut(words, keys, np.uint64(int(dropout * WHOLE)))
    assert sum(x is None for x in found) < 4
    for word, key, ids in zip(words, keys.tolist(), found, strict=True):
        assert ids is None or np.frombuffer(ids[0], np.int32).tolist() == segment(word, known, skips(dropout, key))


def test_trie_counts_equal_each_word_by_itself():
    chances = log_chances(vocabulary(default_path()))
    words = [" " + w for w in text(8, 200).split()] + [" there", " then", " the", "\n", "漢字", "  "]
    longest = max(map(len, chances))
    assert count_words(words, chances, longest) == {w: count_words([w], chances, longest)[w] for w in words}


def test_passages_are_the_maximal_ones():
    scores = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5], float)
    assert [(a, b) for a, b, _ in passages(scores)] == [(0, 1), (2, 3), (4, 11)]


def test_passages_equal_a_search_for_the_highest_sum():
    def search(scores: np.ndarray, first: int) -> list[tuple[int, int]]:
        """The stretch with the highest sum, and the same again on either side of it."""
        total = np.concatenate([[0.0], np.cumsum(scores)])
        gain = np.triu(total[None, :] - total[:, None])
        a, b = np.unravel_index(np.argmax(gain), gain.shape)
        return [*search(scores[:a], first), (first + a, first + b), *search(scores[b:], first + b)] if gain[a, b] > 0 else []

    for seed in range(50):
        scores = np.random.default_rng(seed).normal(-0.1, 1, 60)
        assert [(a, b) for a, b, _ in passages(scores)] == search(scores, 0)


def test_toxic_words_are_learned(spark, none):
    texts = [(i, text(i, 40) + (" vile crude" if i % 4 == 0 else "") + text(-i, 9)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    df = spark.createDataFrame(texts, "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity(df, learn(df, labels)).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400))
    assert toxicity(none, learn(none, labels.limit(0))).count() == 0


def test_links_equal_all_cosines(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 16))
    vectors = [*(base[i % 40] + 0.02 * rng.standard_normal(16) for i in range(100)), None, np.zeros(16), np.full(16, np.nan)]
    df = spark.createDataFrame([(i, None if v is None else [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(df).collect()}
    assert found == {i: ((2 if i % 40 < 20 else 1), i % 40) if i < 100 else (0, i) for i in range(103)}
    assert near_vectors(df.limit(0)).count() == 0


def test_dense_groups_link_with_each_other(spark):
    rng = np.random.default_rng(2)
    centre, aside = np.eye(64)[0], np.eye(64)[1]
    groups = [centre + side * 0.13 * aside + 0.0045 * rng.standard_normal((20, 64)) for side in (-1, 1)]
    unit = np.concatenate(groups) / np.linalg.norm(np.concatenate(groups), axis=1)[:, None]
    cosine = unit @ unit.T
    assert cosine[:20, :20].min() > 0.995 and 0.95 < cosine[:20, 20:].min() and cosine[:20, 20:].max() < 0.98
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "vec_id long, embedding array<double>")
    assert {(r["n_links"], r["component_id"]) for r in near_vectors(df).collect()} == {(39, 0)}


def test_vectors_link_within_their_length(spark):
    vectors = [[1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 1.0, 0.0], [1.0, 0.0], [2.0, 0.1], [5.0], [1.0]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(df).collect()}
    assert found == {0: (1, 0), 1: (1, 0), 2: (0, 2), 3: (1, 3), 4: (1, 3), 5: (1, 5), 6: (1, 5)}


def test_few_links_among_many_vectors_are_found(spark):
    rng = np.random.default_rng(3)
    unit = rng.standard_normal((12_000, 64))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    for i in range(30):
        aside = unit[100 + i] - (unit[100 + i] @ unit[i]) * unit[i]
        unit[100 + i] = 0.951 * unit[i] + np.sqrt(1 - 0.951**2) * aside / np.linalg.norm(aside)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(df).where("n_links > 0").collect()}
    assert found == {i + add: (1, i) for i in range(30) for add in (0, 100)}


def test_cuts_grow_with_the_table():
    sample = np.random.default_rng(4).standard_normal((300, 64))
    sample /= np.linalg.norm(sample, axis=1)[:, None]
    plans = [cuts(sample, 10**k, 0.95) for k in range(2, 10)]
    assert plans[0] == (1, 0) and plans == sorted(plans) and plans[-1][1] > 16
    assert all(not bits or (1 - (1 - np.arccos(0.95) / np.pi) ** bits) ** count <= 1e-6 for count, bits in plans)
