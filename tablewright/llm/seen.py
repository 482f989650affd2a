"""Bloom filters of hashes seen once and seen twice, built by all tasks together.

Hashes are mixed first, as callers may send only the least of many. A mixed hash belongs to one of 64 stripes, and two bits of its stripe stand for it. Tasks send 32 more bits of each
hash to the stripe's task, which keeps one bit array for hashes seen and one for hashes seen again.
The filters have ``BITS`` bits at most, whatever the input: they can be broadcast safely. Those of few hashes are folded
to a size that suits them, as every process keeps a copy. With far more hashes than bits more of them look repeated, which costs later steps time, never results;
a hash that was repeated is always found.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tablewright.llm.rolling import mix

BITS = 1 << 27
STRIPES = 64
_WIDTH = (BITS // STRIPES).bit_length() - 1
_STRIPE = np.uint64(64 - STRIPES.bit_length() + 1)


def _short(hashes: np.ndarray) -> np.ndarray:
    """The 32 bits below the stripe's, which keep the order within a stripe."""
    return (hashes >> (_STRIPE - np.uint64(32))).astype(np.uint32)


def _places(short: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of a stripe that stand for a hash."""
    rest = np.uint32(32 - _WIDTH)
    return short >> rest, (short * np.uint32(0x9E3779B1)) >> rest


def _again(ordered: np.ndarray) -> np.ndarray:
    """Of sorted hashes: which equal the one before."""
    same = np.zeros(len(ordered), bool)
    same[1:] = ordered[1:] == ordered[:-1]
    return same


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = np.sort(mix(batch.column(0).drop_null().to_numpy(zero_copy_only=False).view(np.uint64)))
        same = _again(hashes)
        same[1:] &= same[:-1].copy()  # two of a kind say all
        hashes = hashes[~same]
        short = _short(hashes)
        bounds = np.searchsorted(hashes >> _STRIPE, np.arange(STRIPES + 1))
        rows = [(i, short[a:b].tobytes()) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b > a]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["stripe", "hashes"])


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((stripe, packed) for batch in batches for stripe, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True))
    for stripe, group in itertools.groupby(rows, lambda row: row[0]):
        once, twice = np.zeros(BITS // STRIPES, bool), np.zeros(BITS // STRIPES, bool)
        for _, packed in group:
            hashes = np.frombuffer(packed.as_buffer(), np.uint32)
            a, b = _places(hashes)
            again = (once[a] & once[b]) | _again(hashes)
            once[a] = once[b] = True
            twice[a[again]] = twice[b[again]] = True
        yield pa.RecordBatch.from_arrays([pa.array([stripe], pa.int32()), pa.array([np.packbits(once).tobytes()], pa.binary()), pa.array([np.packbits(twice).tobytes()], pa.binary())], ["stripe", "once", "twice"])


class Seen:
    """A broadcast filter; ``seen[hashes]`` tells which of them may be in it."""

    def __init__(self, hashes: DataFrame, again: bool = True):
        """``hashes`` has one column of longs. Holds those seen at least twice, or with ``again=False`` all."""
        dealt = hashes.mapInArrow(_deal, "stripe int, hashes binary").repartition("stripe").sortWithinPartitions("stripe")
        bits = np.zeros((STRIPES, BITS // STRIPES // 8), np.uint8)
        for stripe, packed in dealt.mapInArrow(_mark, "stripe int, once binary, twice binary").select("stripe", "twice" if again else "once").toLocalIterator():
            bits[stripe] = np.frombuffer(packed, np.uint8)
        bits, self._folded = bits.reshape(-1), 0
        while len(bits) > STRIPES and np.count_nonzero(bits) * 64 < len(bits):
            bits, self._folded = np.packbits(bits != 0), self._folded + 3
        self._bits = hashes.sparkSession.sparkContext.broadcast(bits)

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        hashes = mix(hashes.view(np.uint64))
        base, bits = (hashes >> _STRIPE) << np.uint64(_WIDTH), self._bits.value
        a, b = _places(_short(hashes))
        fold = np.uint64(self._folded)
        return self._has(bits, (base | a) >> fold) & self._has(bits, (base | b) >> fold)

    @staticmethod
    def _has(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
        return (bits[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & np.uint8(1) == 1

    def has(self, column: str | Column) -> Column:
        """Whether a column of longs may be in the filter."""

        def test(values: pd.Series) -> pd.Series:
            return pd.Series(self[values.to_numpy(np.int64)])

        return F.pandas_udf(test, BooleanType())(column)


def join_few(docs: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Left join of wide ``docs`` with ``few``, which has rows for some of them; only those are shuffled, at every size."""
    found = Seen(few.select(key), again=False).has(key)
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in few.schema if f.name != key]
    return docs.where(found).join(few.hint("merge"), key, "left").select(*docs.columns, *[c for c in few.columns if c != key]).union(docs.where(~found).select("*", *missing))
