"""Hash words, shingles and byte windows of many texts at once.

A batch of texts is one run of bytes. Every byte adds ``value * BASE ** position`` to a running sum
(mod 2**64), so the hash of any stretch is the difference of two sums, shifted back to position 0:
the same bytes hash alike wherever they stand. Hashes don't depend on the process or machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed together, unless one text alone is longer; bounds the memory of a task.
CHUNK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, count: int) -> np.ndarray:
    known = _powers[base]
    if len(known) < count:
        size = max(count, CHUNK_BYTES + 1)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of neighbouring texts; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running sums; entry i covers the bytes before i."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_VALUES[_LOWER] if lower else _VALUES)[data] * powers(BASE, len(data)), out=out[1:])
    return out


def stretch(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to before each end."""
    return mix((total[end] - total[start]) * powers(INVERSE, len(total))[start])


def every_stretch(total: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each start on; as ``stretch``, without a list of places."""
    count = max(0, len(total) - size)
    return mix((total[size:] - total[:count]) * powers(INVERSE, len(total))[:count])


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (a run without space, tab or line break), and words before each text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return start, end, np.searchsorted(start, offsets)


def shingles(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct hashes of its ``size``-word shingles), A-Z lower-cased.

    A text with fewer words has its whole sequence as the one shingle; a text without words none.
    """
    for first, data, offsets in chunks(texts):
        start, end, before = word_bounds(data, offsets)
        words = stretch(sums(data, lower=True), start, end)
        joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            joined = (joined + words[k : k + len(joined)]) * np.uint64(BASE)
        joined = mix(joined)
        for i, (a, b) in enumerate(zip(before[:-1], before[1:], strict=True)):
            if b - a >= size:
                yield first + i, np.unique(joined[a : b - size + 1])
            elif b > a:
                short = 0
                for word in words[a:b].tolist():
                    short = (short + word) * BASE % (1 << 64)
                yield first + i, mix(np.array([short + int(b - a)], np.uint64))
            else:
                yield first + i, np.empty(0, np.uint64)


def line_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, code points and hash of every line, without white space around it and A-Z lower-cased; lines before each text.

    Line breaks end lines and so do the texts' ends; every text has one line at least.
    """
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([offsets[1:], breaks]))
    visible = np.append(np.flatnonzero(~_SPACE[data]), len(data))
    first, last = np.searchsorted(visible, start), np.searchsorted(visible, end)
    start, end = np.where(last > first, visible[first], start), np.where(last > first, visible[last - 1] + 1, start)
    letters = np.zeros(len(data) + 1, np.int64)
    np.cumsum(data & 0xC0 != 0x80, out=letters[1:])
    before = np.arange(len(offsets) - 1) + np.searchsorted(breaks, offsets[:-1])
    return start, end, letters[end] - letters[start], stretch(sums(data, lower=True), start, end), before
