"""Encode texts into merged pieces, with some merges left out at random, and decode them.

Training on varied segmentations of the same words makes models robust. Candidate merges of a word wait on an
agenda, best first. When one is due, a keyed hash may skip it, so the word ends in other, smaller pieces, which still
decode to the same text. The hash takes a seed, the document and the pass over it, the word's place and the merge, so reruns agree and
every occurrence of a word varies by itself. A worker remembers how words are cut without skips, and by which merges; only where
one of these is skipped is a word cut anew, with all others of some hundred texts.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.agendas import Agendas
from tablewright.llm.pieces import UNIT, Vocabulary, default_path, remembered, vocabulary
from tablewright.llm.rolling import mix
from tablewright.llm.stored import documents, row_key
from tablewright.sources import read_table

#: Words that a worker remembers.
REMEMBERED = 400_000
#: Texts that are encoded together.
PART = 200
#: Letters from which a word is cut with a heap and not remembered.
SHORT = 50
WHOLE = (1 << 64) - 1

Skips = Callable[[int, int], bool]


def skips(dropout: float, key: int) -> Skips:
    """Whether the merge into the piece of a rank, at a letter of its word, is left out; ``key`` stands for the word's occurrence."""
    limit = int(dropout * WHOLE)

    def skipped(rank: int, letter: int) -> bool:
        x = (key + (rank << 32) + letter) & WHOLE  # as ``mix`` does
        x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9 & WHOLE
        x = (x ^ (x >> 27)) * 0x94D049BB133111EB & WHOLE
        return x ^ (x >> 31) < limit

    return skipped


def segment(unit: str, vocabulary: Vocabulary, skipped: Skips) -> list[int]:
    """Ids of a word's pieces. Of two merges with one score the left one comes first."""
    out: list[int] = []
    for part in (merge_short if len(unit) < SHORT else merge_long)(unit, vocabulary, skipped):
        known = vocabulary.ids.get(part)
        if known is not None:
            out.append(known)
        else:
            out += [vocabulary.bytes[b] for b in part.encode()]
    return out


def merge_short(unit: str, vocabulary: Vocabulary, skipped: Skips) -> list[str]:
    """The agenda is a plain list, one entry for every two neighbours: quickest for words of common length."""
    rank, none = vocabulary.ranks.get, len(vocabulary.scores)
    parts, starts = list(unit), list(range(len(unit)))
    agenda = [rank(a + b, none) for a, b in itertools.pairwise(parts)]
    while agenda and (best := min(agenda)) < none:
        i = agenda.index(best)
        if skipped(best, starts[i]):
            agenda[i] = none
            continue
        parts[i] = merged = parts[i] + parts[i + 1]
        del parts[i + 1], starts[i + 1], agenda[i]
        if i:
            agenda[i - 1] = rank(parts[i - 1] + merged, none)
        if i < len(agenda):
            agenda[i] = rank(merged + parts[i + 1], none)
    return parts


def merge_long(unit: str, vocabulary: Vocabulary, skipped: Skips) -> list[str]:
    """The agenda is a heap, so that texts without spaces take little more than linear time."""
    ranks = vocabulary.ranks
    parts: list[str] = list(unit)
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    agenda: list[tuple[int, int, str]] = []

    def propose(left: int) -> None:
        right = after[left]
        if right < len(parts) and (merged := parts[left] + parts[right]) in ranks:
            heapq.heappush(agenda, (ranks[merged], left, merged))

    for i in range(len(parts) - 1):
        propose(i)
    while agenda:
        rank, left, merged = heapq.heappop(agenda)
        right = after[left]
        if not parts[left] or right >= len(parts) or parts[left] + parts[right] != merged:
            continue  # one side has been merged otherwise
        if skipped(rank, left):
            continue
        parts[left], parts[right], after[left] = merged, "", after[right]
        if after[left] < len(parts):
            before[after[left]] = left
        if before[left] >= 0:
            propose(before[left])
        propose(left)
    return [part for part in parts if part]


class _Words:
    """Ids of words cut without skips, and the merges that led there, both packed."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.agendas, self.known = vocabulary, Agendas(vocabulary), {}

    def cut(self, units: list[str], keys: np.ndarray, limit: np.uint64) -> list[tuple[bytes, bytes]]:
        """Ids and merges of each word, short ones together; a merge is skipped by the word's key."""
        short = [i for i, unit in enumerate(units) if len(unit) < SHORT]
        found = dict(zip(short, self.agendas.cut([units[i] for i in short], keys[short], limit), strict=True))
        return [found.get(i) or self._alone(unit, skips(int(limit) / WHOLE, int(keys[i]))) for i, unit in enumerate(units)]

    def _alone(self, unit: str, skipped: Skips) -> tuple[bytes, bytes]:
        merges: list[int] = []

        def noted(rank: int, letter: int) -> bool:
            left_out = skipped(rank, letter)
            if not left_out:
                merges.append((rank << 32) + letter)
            return left_out

        ids = segment(unit, self.vocabulary, noted)
        return np.array(ids, np.int32).tobytes(), np.array(merges, np.uint64).tobytes()

    def look_up(self, units: list[str]) -> list[tuple[bytes, bytes]]:
        """``cut`` without skips; short words are remembered."""
        new = [unit for unit in dict.fromkeys(units) if unit not in self.known]
        found = dict(zip(new, self.cut(new, np.zeros(len(new), np.uint64), np.uint64(0)), strict=True))
        out = [self.known.get(unit) or found[unit] for unit in units]
        if len(self.known) + len(found) > REMEMBERED:
            self.known.clear()
        self.known.update((unit, x) for unit, x in found.items() if len(unit) < SHORT)
        return out


def encode(docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """(doc_id, tokens, n_tokens, lossless) for every row; ``lossless`` says that decoding gave the text back.

    ``model`` is the path of a SentencePiece model on every worker. With ``dropout`` 0 the ids are those of the library. A null text
    has null tokens; an empty one has none. Where ``docs`` has a column pass, repeated rows vary by it.
    """
    start, limit = np.uint64((seed * 0x9E3779B97F4A7C15) & WHOLE), np.uint64(int(dropout * WHOLE))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, memory = vocabulary(model), remembered("pieces", model)
        words = memory.setdefault("words", _Words(known))

        def encoded(rows: np.ndarray, texts: list[str]) -> pa.ListArray:
            """All words of some texts are looked up, and those that skip a merge are cut anew, together."""
            parts = [UNIT.findall(" " + text) if text else [] for text in texts]
            units, count = list(itertools.chain.from_iterable(parts)), np.array([len(p) for p in parts])
            looked_up, ends = words.look_up(units), np.cumsum(count)
            found, merges = ([x[i] for x in looked_up] for i in (0, 1))
            if dropout and units:
                keys = np.repeat(mix(rows.view(np.uint64) + start), count)
                keys = mix(keys + (np.arange(len(units)) - np.repeat(ends - count, count)).astype(np.uint64))
                place = np.repeat(np.arange(len(units)), np.fromiter(map(len, merges), np.int64, len(merges)) // 8)
                hit = np.unique(place[mix(np.frombuffer(b"".join(merges), np.uint64) + keys[place]) < limit])
                for i, (ids, _) in zip(hit.tolist(), words.cut([units[i] for i in hit.tolist()], keys[hit], limit), strict=True):
                    found[i] = ids
            size = np.append(0, np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4))
            return pa.ListArray.from_arrays(pa.array(size[np.append(0, ends)], pa.int32()), np.frombuffer(b"".join(found), np.int32))

        for batch in batches:
            for low in range(0, len(batch), PART):
                part = batch.slice(low, PART)
                texts = part.column(2).to_pylist()
                tokens = encoded(part.column(0).to_numpy(), [t or "" for t in texts])
                pieces = pa.array(known.texts, pa.large_binary()).take(tokens.flatten())
                bounds = np.frombuffer(pieces.buffers()[1], np.int64)[tokens.offsets.to_numpy()].tolist()
                data = pieces.buffers()[2].to_pybytes() if len(pieces) else b""
                same = [None if t is None else data[a:b] == (b" " + t.encode() if t else b"") for t, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True)]
                null = part.column(2).is_null()
                yield pa.RecordBatch.from_arrays(
                    [part.column(1), pc.if_else(null, None, tokens), pc.if_else(null, None, tokens.value_lengths().cast(pa.int64())), pa.array(same, pa.bool_())],
                    ["doc_id", "tokens", "n_tokens", "lossless"])

    if "pass" in docs.columns:
        docs = docs.select(F.xxhash64("doc_id", "text", "pass").alias("row"), F.col("doc_id").cast("long"), "text")
    else:
        docs = documents(docs).select(row_key().alias("row"), "doc_id", "text")
    return docs.mapInArrow(work, "doc_id long, tokens array<int>, n_tokens long, lossless boolean")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_id, text) from (doc_id, tokens)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x is None else vocabulary(model).decode(x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "tokens").mapInArrow(work, "doc_id long, text string")


def documents_encoded(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids, a tenth of the merges left out."""
    return encode(read_table(spark, folder, "documents"), default_path())
