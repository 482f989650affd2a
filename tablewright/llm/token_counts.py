"""Count the tokens that a unigram tokenizer would make of each document.

The best segmentation of a word is found from left to right: the score at a letter depends only on the letters before it.
So the distinct words of many documents are put in a trie, in which shared beginnings are scored once; a word's
count is stored where it ends. Sorted words visit the trie in order, so only the path to the current word is held.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.pieces import UNIT, Vocabulary, default_path, remembered, vocabulary
from tablewright.llm.stored import documents
from tablewright.sources import read_table

#: Words whose counts a worker remembers.
REMEMBERED = 500_000
#: Texts that share a trie.
TOGETHER = 2_000


def log_chances(vocabulary: Vocabulary) -> dict[str, float]:
    """Pieces' log-probabilities by Zipf's law, from their rank in the vocabulary."""
    ranked = sorted(vocabulary.ids, key=lambda p: (-vocabulary.scores[vocabulary.ids[p]], vocabulary.ids[p]))
    total = math.log(sum(1 / (i + 2) for i in range(len(ranked))))
    return {piece: -math.log(i + 2) - total for i, piece in enumerate(ranked)}


def count_words(words: Iterable[str], chances: dict[str, float], longest: int) -> dict[str, int]:
    """Tokens of each word's most likely segmentation; of equally likely ones, that with the longest last piece.

    A letter without a piece is as many tokens as it has bytes.
    """
    missing = 2 * min(chances.values())
    found, last = {}, ""
    score, tokens = [0.0], [0]  # at each letter of the path
    for word in sorted(set(words)):
        shared, most = 0, min(len(last), len(word))
        while shared < most and last[shared] == word[shared]:
            shared += 1
        del score[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            best, count = -math.inf, 0
            for start in range(max(0, end - longest), end):
                chance = chances.get(word[start:end])
                if chance is not None and score[start] + chance > best:
                    best, count = score[start] + chance, tokens[start] + 1
            if word[end - 1] not in chances:
                size = len(word[end - 1].encode())
                if score[end - 1] + size * missing > best:
                    best, count = score[end - 1] + size * missing, tokens[end - 1] + size
            score.append(best)
            tokens.append(count)
        found[word], last = tokens[-1], word
    return found


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, n_tokens, n_words) for every row; ``model`` is a SentencePiece model's path on every worker.

    A null text has null counts, an empty one 0.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = remembered("counts", model)
        if not memory:
            memory |= {"chances": log_chances(vocabulary(model)), "counts": {}}
        chances, counts = memory["chances"], memory["counts"]
        longest = max(map(len, chances))
        for batch in batches:
            for low in range(0, len(batch), TOGETHER):
                part = batch.slice(low, TOGETHER)
                units = [None if t is None else UNIT.findall(" " + t) if t else [] for t in part.column(1).to_pylist()]
                new = {u for x in units if x for u in x} - counts.keys()
                if len(counts) + len(new) > REMEMBERED:
                    counts.clear()
                    new = {u for x in units if x for u in x}
                counts |= count_words(new, chances, longest)
                totals = [None if x is None else sum(map(counts.__getitem__, x)) for x in units]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(totals, pa.int64()), pa.array([None if x is None else len(x) for x in units], pa.int64())], ["doc_id", "n_tokens", "n_words"])

    return documents(docs).select("doc_id", "text").mapInArrow(work, "doc_id long, n_tokens long, n_words long")


def documents_counted(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens in every document."""
    return count_tokens(read_table(spark, folder, "documents"), default_path())
