"""Encode texts with a byte-level BPE tokenizer through a table of distinct words, and decode them.

Merges never reach across words, so a word has the same ids wherever it stands. A first pass splits all texts and counts
their words; the frequent ones are encoded once each, and the table of their ids is broadcast. A second pass looks
every word's ids up by its position. The table has a fixed bound, whatever the corpus: rarer words are encoded by the task
that meets them. Decoding looks up every id's bytes in the vocabulary.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm.rolling import chunks
from tablewright.llm.stored import documents, stored
from tablewright.sources import read_table

#: Words that the broadcast table holds, at most.
TABLE = 1 << 18
#: Rarer words that a worker remembers, and the bytes from which it doesn't.
REMEMBERED, LONG = 1 << 16, 64
NAME = "byte_bpe_50k.json"
DECODED = "doc_id long, tokens array<int>, text string"
Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_SPACE, _LETTER, _NUMBER, _OTHER, _UNKNOWN = range(5)
#: What follows an apostrophe in the contractions that are words of their own: one letter, or two.
_ONE, _TWO = b"stmd", (b"re", b"ve", b"ll")


class Words:
    """Splits texts into the words of a byte-level BPE tokenizer and encodes single words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        before = settings["pre_tokenizer"] or {}
        if settings["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"] or not before["use_regex"]:
            raise ValueError(f"{path} isn't a byte-level tokenizer that keeps texts as they are")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t["content"].encode() for t in settings["added_tokens"]]
        self.special = re.compile(b"|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self.kinds[32] = _SPACE

    def encode(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]

    def _kind(self, code: int) -> int:
        """Letters join letters, numbers join numbers, white space joins none of the others."""
        for kind, like in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
            if len(self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(code) + like)) == 1:
                return kind
        return _SPACE

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """First byte of every word of the texts that lie between ``offsets``; words leave no gaps.

        A word is a run of letters, of numbers or of other signs, with one space before it if there is one. White space is a
        word without its last character, which is one of its own unless it is such a space. A few contractions and special
        tokens are words too.
        """
        lead = np.flatnonzero(data & 0xC0 != 0x80)
        code = data[lead].astype(np.int32)
        wide = np.flatnonzero(code >= 0xC0)
        more = 1 + (code[wide] >= 0xE0) + (code[wide] >= 0xF0)
        value = code[wide] & (0x3F >> more)
        for k in range(1, 4):
            has = np.flatnonzero(more >= k)
            value[has] = value[has] << 6 | data[lead[wide[has]] + k] & 0x3F
        code[wide] = value
        kind = self.kinds[code]
        if (new := np.unique(code[kind == _UNKNOWN])).size:
            self.kinds[new] = [self._kind(c) for c in new.tolist()]
            kind = self.kinds[code]

        special = [m.span() for m in self.special.finditer(data)] if self.special else []
        special = [s for s in special if np.searchsorted(offsets, s[0], "right") == np.searchsorted(offsets, s[1], "left")]
        cut = np.zeros(len(lead) + 4, bool)
        cut[np.searchsorted(lead, np.concatenate([offsets, np.array(special, np.int64).reshape(-1)]))] = True
        start = cut.copy()
        start[1 : len(lead)] |= kind[1:] != kind[:-1]
        start[0] = True
        after = np.flatnonzero(start[1 : len(lead)] & ~cut[1 : len(lead)] & (kind[1:] != _SPACE) & (kind[:-1] == _SPACE)) + 1
        start[after - 1] = True
        start[after] = code[after - 1] != 32

        code = np.concatenate([code, np.zeros(4, np.int32)])
        mark = np.flatnonzero(start[: len(lead)] & (code[: len(lead)] == 39))
        mark = mark[~cut[mark + 1]]
        one = mark[np.isin(code[mark + 1], list(_ONE))]
        two = mark[~cut[mark + 2] & np.isin(code[mark + 1] << 8 | code[mark + 2], [a << 8 | b for a, b in _TWO])]
        start[one + 1] = start[two + 1] = False
        start[one + 2] = start[two + 3] = True
        for a, b in special:
            start[np.searchsorted(lead, a) + 1 : np.searchsorted(lead, b)] = False
        return lead[start[: len(lead)]]

    def split(self, texts: pa.Array) -> Iterator[tuple[pa.DictionaryArray, np.ndarray]]:
        """(words, words before each text and in all) of neighbouring texts, about a mebibyte at a time."""
        for _, data, offsets in chunks(texts):
            start = self.starts(data, offsets) if len(data) else np.empty(0, np.int64)
            bounds = pa.py_buffer(np.append(start, len(data)).astype(np.int64))
            words = pa.LargeStringArray.from_buffers(len(start), bounds, pa.py_buffer(data))
            yield words.dictionary_encode(), np.searchsorted(start, offsets)


@cache
def words(path: str) -> Words:
    return Words(path)


class WordTable:
    """Ids of frequent words; workers look words up in it and remember a bounded number of rarer ones."""

    def __init__(self, table: pa.Table):
        self.words, self.ids = (table.column(c).combine_chunks() for c in ("word", "ids"))

    def __getstate__(self) -> dict:
        return {"words": self.words, "ids": self.ids}

    @cached_property
    def places(self) -> dict[str, int]:
        return {w: i for i, w in enumerate(self.words.to_pylist())}

    @cached_property
    def rare(self) -> dict[str, list[int]]:
        return {}

    def look_up(self, distinct: list[str], by: Words) -> pa.ListArray:
        """The ids of each word."""
        places = np.array([self.places.get(w, -1) for w in distinct], np.int64)
        others = [distinct[i] for i in np.flatnonzero(places < 0).tolist()]
        places[places < 0] = len(self.ids) + np.arange(len(others))
        missing = [w for w in others if w not in self.rare]
        new = dict(zip(missing, by.encode(missing), strict=True))
        ids = pa.array([new[w] if w in new else self.rare[w] for w in others], self.ids.type)
        if len(self.rare) + len(new) > REMEMBERED:
            self.rare.clear()
        if len(new) <= REMEMBERED:
            self.rare.update((w, x) for w, x in new.items() if len(w) < LONG)
        return pa.chunked_array([self.ids, ids]).take(pa.array(places)).combine_chunks()


def word_table(docs: DataFrame, path: str, size: int = TABLE) -> WordTable:
    """The most frequent words of ``docs`` with their ids: all that occur at least 2**k times, for the least k > 0 that leaves ``size`` words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, _ in words(path).split(batch.column(0)):
                n = np.bincount(found.indices.to_numpy(), minlength=len(found.dictionary))
                yield pa.RecordBatch.from_arrays([found.dictionary.cast(pa.string()), pa.array(n)], ["word", "n"])

    counts = stored(docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"), "word-counts")
    level = F.floor(F.log2("n")).cast("int")
    levels = {r["level"]: r["words"] for r in counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).collect()}
    least, room = 64, size
    while least > 1 and (room := room - levels.get(least - 1, 0)) >= 0:
        least -= 1

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words(path).encode(batch.column(0).to_pylist()), pa.list_(pa.int32()))], ["word", "ids"])

    return WordTable(counts.where(level >= least).select("word").mapInArrow(encode, "word string, ids array<int>").toArrow())


def _encoder(docs: DataFrame, path: str, table_size: int) -> Batches:
    """From batches (doc_id, text) to batches (doc_id, tokens)."""
    shared = docs.sparkSession.sparkContext.broadcast(word_table(docs, path, table_size))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for found, before in words(path).split(batch.column(1)):
                ids = shared.value.look_up(found.dictionary.to_pylist(), words(path))
                size = np.diff(ids.offsets.to_numpy())
                ends = np.append(0, np.cumsum(size[found.indices.to_numpy()]))[before]
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.take(found.indices).flatten())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(tokens)), tokens], ["doc_id", "tokens"])
                first += len(tokens)

    return work


def encode(docs: DataFrame, path: str, table_size: int = TABLE) -> DataFrame:
    """(doc_id, tokens) for every row of ``docs``: the ids that the tokenizer in ``path`` gives its whole text.

    ``path`` is a file of the tokenizers library that every worker can open. Null and empty texts have no tokens. Repeated rows
    stay, and other columns are left out. ``table_size`` bounds the table of frequent words.
    """
    docs = documents(docs).select("doc_id", "text")
    return docs.mapInArrow(_encoder(docs, path, table_size), "doc_id long, tokens array<int>")


@cache
def pieces(path: str) -> pa.Array:
    """Bytes of every id. Vocabularies write each byte as a printable character: itself, or for the others the next from U+0100 on."""
    itself = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in itself]
    byte = {chr(b): b for b in itself} | {chr(256 + i): b for i, b in enumerate(others)}
    known = words(path).tokenizer.get_vocab()
    out = [b""] * (max(known.values(), default=-1) + 1)
    for text, i in known.items():
        out[i] = bytes(byte[c] for c in text) if all(c in byte for c in text) else text.encode()
    return pa.array(out, pa.large_binary())


def _decoder(path: str) -> Batches:
    """From batches (doc_id, tokens) to batches (doc_id, tokens, text)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(1).fill_null([])
            found = pieces(path).take(tokens.flatten())
            ends = np.frombuffer(found.buffers()[1], np.int64)[tokens.offsets.to_numpy() - tokens.offsets[0].as_py()]
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(tokens), [None, pa.py_buffer(ends.copy()), found.buffers()[2]])
            try:
                texts = texts.cast(pa.string())
            except pa.ArrowInvalid:
                texts = pa.array([x.decode("utf-8", "replace") for x in texts.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "tokens", "text"])

    return work


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """(doc_id, tokens, text) from (doc_id, tokens). Bytes that aren't UTF-8 become U+FFFD, as with the library; null tokens are none."""
    return encoded.select("doc_id", "tokens").mapInArrow(_decoder(path), DECODED)


def round_trip(docs: DataFrame, path: str, table_size: int = TABLE) -> DataFrame:
    """``decode(encode(docs))``, with both done by the same workers."""
    docs = documents(docs).select("doc_id", "text")
    encoder, decoder = _encoder(docs, path, table_size), _decoder(path)
    return docs.mapInArrow(lambda batches: decoder(encoder(batches)), DECODED)


def documents_encoded(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids and decoded again: their number and digests of both."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], NAME)
    found = round_trip(read_table(spark, folder, "documents"), path)
    return found.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(F.array_join("tokens", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
