"""Cut many words into merged pieces at once.

Every word has an agenda: the rank of each two neighbours' merge. All words take their best merge in the same step, so a step costs a
few array operations, whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from tablewright.llm.pieces import Vocabulary
from tablewright.llm.rolling import mix

_NONE = np.int32(1 << 30)
#: Words that are cut together.
TOGETHER = 8192


class Agendas:
    """The merges of a vocabulary as arrays."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    @cached_property
    def letters(self) -> np.ndarray:
        """Ids of single characters by code point; -1 for those without a piece."""
        out = np.full(0x110000, -1, np.int32)
        for text, i in self.vocabulary.ids.items():
            if len(text) == 1:
                out[ord(text)] = i
        return out

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys of all two pieces that make up a third, its rank and its id."""
        ids, ranks = self.vocabulary.ids, self.vocabulary.ranks
        found = sorted(
            ((ids[text[:i]] << 32) + ids[text[i:]], ranks[text], piece)
            for text, piece in ids.items() for i in range(1, len(text)) if text[:i] in ids and text[i:] in ids)
        keys, rank, piece = zip(*found, strict=True) if found else ((0,), (_NONE,), (-1,))
        return np.array(keys, np.int64), np.array(rank, np.int32), np.array(piece, np.int32)

    def _merge(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, rank, piece = self.merges
        wanted = (left.astype(np.int64) << 32) + right
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        known = (keys[at] == wanted) & (left >= 0) & (right >= 0)
        return np.where(known, rank[at], _NONE), np.where(known, piece[at], -1)

    def cut(self, words: list[str], keys: np.ndarray, limit: np.uint64) -> list[tuple[bytes, bytes] | None]:
        """Every word's pieces (packed 32-bit ids) and merges (packed 64-bit integers of rank and letter).

        A merge is left out where the hash of the word's key and the merge is below ``limit``. None stands for words with
        characters that have no piece. Words of about one length are cut together.
        """
        out: list[tuple[bytes, bytes] | None] = [None] * len(words)
        order = np.argsort([len(w) for w in words], kind="stable")
        for low in range(0, len(words), TOGETHER):
            part = order[low : low + TOGETHER]
            for i, found in zip(part.tolist(), self._cut([words[i] for i in part.tolist()], keys[part], limit), strict=True):
                out[i] = found
        return out

    def _cut(self, words: list[str], keys: np.ndarray, limit: np.uint64) -> Iterator[tuple[bytes, bytes] | None]:
        size = np.array([len(w) for w in words])
        count, width = len(words), int(size.max(initial=1)) + 1
        inside = np.arange(width) < size[:, None]
        piece = np.full((count, width), -1, np.int32)
        piece[inside] = self.letters[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        whole = ~((piece < 0) & inside).any(1)
        after = np.tile(np.arange(1, width + 1), (count, 1))
        before = np.tile(np.arange(-1, width - 1), (count, 1))
        agenda, merged = np.full((count, width), _NONE, np.int32), np.full((count, width), -1, np.int32)
        agenda[:, :-1], merged[:, :-1] = (x.reshape(count, width - 1) for x in self._merge(piece[:, :-1].ravel(), piece[:, 1:].ravel()))
        rows = np.flatnonzero(whole)
        done = [(rows[:0], keys[:0])]
        while len(rows):
            at = agenda[rows].argmin(1)
            best = agenda[rows, at]
            due = best < _NONE
            rows, at, best = rows[due], at[due], best[due]
            merge = (best.astype(np.uint64) << np.uint64(32)) + at.astype(np.uint64)
            skipped = mix(keys[rows] + merge) < limit
            agenda[rows[skipped], at[skipped]] = _NONE
            done.append((rows[~skipped], merge[~skipped]))
            row, i = rows[~skipped], at[~skipped]
            gone = after[row, i]
            piece[row, i], piece[row, gone], agenda[row, gone] = merged[row, i], -1, _NONE
            following, previous = after[row, gone], before[row, i]
            after[row, i] = following
            before[row, np.minimum(following, width - 1)] = i
            agenda[row, i], merged[row, i] = self._merge(piece[row, i], piece[row, np.minimum(following, width - 1)])
            row, i, previous = row[previous >= 0], i[previous >= 0], previous[previous >= 0]
            agenda[row, previous], merged[row, previous] = self._merge(piece[row, previous], piece[row, i])
        row, merge = (np.concatenate(x) for x in zip(*done, strict=True))
        merges = merge[np.argsort(row, kind="stable")].tobytes()
        steps = [0, *(8 * np.cumsum(np.bincount(row, minlength=count))).tolist()]
        left = piece >= 0
        ends = [0, *(4 * np.cumsum(left.sum(1))).tolist()]
        flat = piece[left].tobytes()
        for k, ok in enumerate(whole.tolist()):
            yield (flat[ends[k] : ends[k + 1]], merges[steps[k] : steps[k + 1]]) if ok else None
