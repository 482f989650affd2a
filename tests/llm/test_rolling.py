"""Hashing texts takes little memory, however many come in a batch."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import repeated_passages, rolling


def stretches(data: np.ndarray, offsets: np.ndarray) -> None:
    repeated_passages._stretches(data, offsets, 400)


@pytest.mark.parametrize("hashed", [rolling.line_keys, stretches])
def test_a_large_batch_of_texts_is_hashed_in_little_memory(monkeypatch, hashed):
    monkeypatch.setattr(rolling, "_powers", {base: np.ones(1, np.uint64) for base in rolling._powers})
    texts = pa.array([f"line {i} of a text\n" * 100 for i in range(2000)])
    tracemalloc.start()
    try:
        for _, data, offsets in rolling.chunks(texts):
            hashed(data, offsets)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 24 << 20


@pytest.mark.parametrize("size", [1, 7, 40, 41])
def test_stretches_of_one_size_hash_as_single_ones_do(size):
    total = rolling.sums(np.arange(40, dtype=np.uint8))
    starts = np.arange(max(0, 41 - size))
    assert np.array_equal(rolling.every_stretch(total, size), rolling.stretch(total, starts, starts + size))
