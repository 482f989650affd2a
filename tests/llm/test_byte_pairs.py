"""Encoding through the word table against the tokenizers library on whole texts."""

from __future__ import annotations

import os
import random

import odd_rows
import pyarrow as pa
import pytest
from odd_rows import digest
from tokenizers import Tokenizer

from tablewright.llm.byte_pairs import NAME, decode, documents_encoded, encode, words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], NAME)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_digests_equal_those_of_the_library(spark, tmp_path, library):
    rows = odd_rows.documents()
    found = documents_encoded(spark, odd_rows.stored(spark, tmp_path, rows)).collect()

    def expected(row: dict) -> tuple:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        return row["doc_id"], len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))

    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, map(expected, rows)))


def test_random_texts_split_like_the_library(library):
    """Signs are drawn so that contractions, special tokens and all kinds of white space meet."""
    signs = [" ", " ", "\n", "\t", "'", "'s", "'ll", "'re", "s", "t", "l", "e", "é", "漢", "1", "²", "٣", "!", " ", "\u0085", "<|endoftext|>", "<|", "|>", "ᲊ", "👍", "\x1c", "\x00", "'T"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 14))) for _ in range(20_000)]
    found = []
    for split, before in words(PATH).split(pa.array(texts)):
        parts = split.to_pylist()
        found += [parts[a:b] for a, b in zip(before[:-1], before[1:], strict=True)]
    assert list(map("".join, found)) == texts
    sample = range(0, len(texts), 7)
    assert [[i for word in found[k] for i in library.encode(word, add_special_tokens=False).ids] for k in sample] == [library.encode(texts[k], add_special_tokens=False).ids for k in sample]


def test_words_outside_the_table_have_the_same_ids(spark):
    docs = spark.createDataFrame([(i, odd_rows.sentence(i, 40)) for i in range(30)], "doc_id long, text string")
    whole, small, none = (sorted(map(tuple, encode(docs, PATH, size).collect())) for size in (1 << 19, 20, 0))
    assert whole == small == none
    assert encode(docs.limit(0), PATH).count() == 0


def test_any_ids_decode_like_the_library(spark, library):
    rng = random.Random(2)
    ids = [None, [], *([rng.randrange(50_257) for _ in range(9)] for _ in range(300))]
    found = decode(spark.createDataFrame(list(enumerate(ids)), "doc_id long, tokens array<int>"), PATH).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {i: library.decode(x or [], skip_special_tokens=False) for i, x in enumerate(ids)}
