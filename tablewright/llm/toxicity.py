"""Score documents by their most toxic passages.

A model learned from labelled documents gives every word the logarithm of its odds to come from a toxic
document. Most words score a little below zero, so a passage has a positive sum only where toxic words
gather. One scan over a text finds all its maximal passages. How high sums rise by
chance in clean texts is known from labelled ones (the highest of many sums follows an extreme-value
law), and a document's significant passages together give its score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.rolling import chunks, shingles, stretch, sums, word_bounds
from tablewright.llm.stored import COLUMNS, documents, stored
from tablewright.sources import read_table

#: Labelled documents that the model is learned from, at most; which ones, a hash decides.
SAMPLE = 10_000
#: Word beginnings of these many bytes are known besides whole words, for inflected and compound words.
STEMS = (4, 5, 6, 7)
#: Documents that the prior counts for: a word seen in few documents stays near its stem's odds.
PRIOR = 4.0
#: Documents that must hold a word or stem for it to be known.
LEAST = 3
#: Standard errors that a word's log-odds must lie above zero; the rest counts for the word.
SURE = 2.0
#: Score of every other word, so that passages end.
DRIFT = -0.1
#: Evidence, as the negative logarithm of a clean text's chances, at which the score is one half.
RARITY = 4.5
#: Documents that a worker scores and hands back at a time.
PART = 500
#: Score from which a document counts as toxic.
THRESHOLD = 0.7


_MARKS = np.frombuffer(b".,;:!?)'", np.uint8)
_LAST = np.uint64((1 << 22) - 1)


def _forms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word's stems and of the whole word, a row for each, and the words before each text."""
    start, end, before = word_bounds(data, offsets)
    end = np.maximum(start + 1, end - np.isin(data[end - 1], _MARKS))
    total = sums(data, lower=True)
    stems = [stretch(total, start, np.minimum(end, start + n)) + np.uint64(n) for n in STEMS]
    return np.stack([*stems, stretch(total, start, end)]), before


class Lexicon:
    """Log-odds of words, each level drawn towards the one before by a Dirichlet prior."""

    def __init__(self, counts: np.ndarray, toxic: int, clean: int):
        """``counts`` has (form, shorter form, toxic documents, clean documents) by level, from the shortest."""
        self.forms, self.odds, self.scores = np.zeros(1, np.uint64), np.zeros(1), np.full(1, DRIFT)
        for level in range(len(STEMS) + 1):
            rows = counts[counts["level"] == level]
            at, known = self._find(rows["shorter"])
            ratio = np.exp(np.where(known, self.odds[at], 0.0)) if level else np.ones(len(rows))
            share = ratio * toxic / (ratio * toxic + clean)
            bad, good = rows["toxic"] + PRIOR * share, rows["clean"] + PRIOR * (1 - share)
            odds = np.log(bad / toxic) - np.log(good / clean)
            sure = odds - SURE * np.sqrt(1 / (bad + 1) + 1 / (good + 1))
            forms = np.concatenate([self.forms, rows["form"]])
            order = np.argsort(forms)
            self.forms, self.odds = forms[order], np.concatenate([self.odds, odds])[order]
            self.scores = np.concatenate([self.scores, np.where(sure > 0, sure, DRIFT)])[order]
        self.maybe = np.zeros(1 << 22, bool)  # by a form's last bits, whether to look for it
        self.maybe[self.forms & _LAST] = True

    def _find(self, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.forms, forms), len(self.forms) - 1)
        return at, self.forms[at] == forms

    def score(self, forms: np.ndarray) -> np.ndarray:
        """Of the longest known form of every word."""
        out = np.full(forms.shape[1], DRIFT)
        unknown = np.ones(len(out), bool)
        for level in forms[::-1]:
            left = np.flatnonzero(unknown & self.maybe[level & _LAST])
            at, known = self._find(level[left])
            out[left[known]] = self.scores[at[known]]
            unknown[left[known]] = False
        return out


def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """(first word, end, sum) of all maximal passages: none can be extended or cut for a higher sum.

    Every word is looked at once. Candidates are kept with the sums before and after them; a new one
    swallows those it continues to a higher sum.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    rises = np.flatnonzero(scores > 0)
    # start, end, sum before and after, and the last candidate before it that begins at a lower sum: those between can't be continued either
    found: list[tuple[int, int, float, float, int]] = []
    for i, low, high in zip(rises.tolist(), total[rises].tolist(), total[rises + 1].tolist(), strict=True):
        start, k = i, len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= low:
                k = found[k][4]
            if k < 0 or found[k][3] >= high:
                break
            start, _, low, _, lower = found[k]
            del found[k:]
            k = lower
        found.append((start, i + 1, low, high, k))
    return [(a, b, high - low) for a, b, low, high, _ in found]


class Model:
    """Scores texts from 0 to 1; learned by ``learn``."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.rate, self.chance = lexicon, 1.0, 1.0

    def texts(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """(number of words, maximal passages) of each text."""
        for _, data, offsets in chunks(texts):
            forms, before = _forms(data, offsets)
            scores = self.lexicon.score(forms)
            for a, b in zip(before[:-1], before[1:], strict=True):
                yield int(b - a), passages(scores[a:b])

    def calibrate(self, texts: pa.Array) -> None:
        """Fit the extreme-value law P(highest sum > x) = 1 - exp(-chance * words * exp(-rate * x)) to clean texts."""
        found = [(n, max((p[2] for p in passages), default=0.0)) for n, passages in self.texts(texts) if n]
        if not found:
            return
        words, high = np.array(found).T
        some, best = high > 0, -math.inf
        for rate in np.geomspace(0.2, 2, 50) if some.sum() >= 10 else [1.0]:
            expected = words * np.exp(-rate * high)
            chance = (some.sum() + 1) / expected.sum()
            likely = (np.log(chance * words * rate) - rate * high)[some].sum() - chance * expected.sum()
            if likely > best:
                best, self.rate, self.chance = likely, float(rate), float(chance)

    def score(self, words: int, passages: list[tuple[int, int, float]]) -> float:
        """Near 1 where passages rise far higher than a clean text of this length lets expect."""
        if not words:
            return 0.0
        above = [self.rate * p[2] - math.log1p(self.chance * words) for p in passages] or [-math.log1p(self.chance * words)]
        evidence = max(max(above), sum(x for x in above if x > RARITY))
        return 1 / (1 + math.exp(min(700.0, RARITY - evidence)))


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from ``labels`` (doc_id, toxic 0 or 1); other values, and ids that ``docs`` lacks, are ignored.

    At most ``SAMPLE`` labelled documents are used, and of near copies mostly one, as copies would make all their words telling. A
    fifth of the documents only calibrates. Without any toxic or any clean document every
    word is neutral.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    labels = labels.withColumn("order", F.xxhash64(F.lit(3), "doc_id")).orderBy("order", "doc_id").limit(SAMPLE)
    known = documents(docs).select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("text", "toxic", (F.pmod("order", F.lit(5)) == 0).alias("aside"))

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x[[0, -1]].view(np.int64).tolist() if len(x) else [None, None] for _, x in shingles(batch.column(0), 5)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array([f[i] for f in found], pa.int64()) for i in (0, 1))], [*batch.schema.names, "low", "high"])

    known = known.mapInArrow(ends, "text string, toxic int, aside boolean, low long, high long")
    known = stored(known.dropDuplicates(["low", "toxic"]).dropDuplicates(["high", "toxic"]), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for first, data, offsets in chunks(batch.column(0)):
                forms, before = _forms(data, offsets)
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
                for level, form in enumerate(forms):
                    order = np.lexsort((form, text))
                    new = np.concatenate([[True], (form[order[1:]] != form[order[:-1]]) | (text[order[1:]] != text[order[:-1]])])[: len(order)]
                    once = order[new]
                    kinds, at, inverse = np.unique(form[once], return_index=True, return_inverse=True)
                    bad = np.bincount(inverse, toxic[first + text[once]], len(kinds)).astype(np.int64)
                    shorter = forms[level - 1][once][at] if level else np.zeros(len(kinds), np.uint64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(kinds), level, np.int32)), pa.array(kinds.view(np.int64)), pa.array(shorter.view(np.int64)), pa.array(bad), pa.array(np.bincount(inverse, minlength=len(kinds)) - bad)], ["level", "form", "shorter", "toxic", "clean"])

    counts = known.where("not aside").select("text", "toxic").mapInArrow(count, "level int, form long, shorter long, toxic long, clean long")
    counts = counts.groupBy("level", "form").agg(F.min("shorter").alias("shorter"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    rows = counts.where(F.col("toxic") + F.col("clean") >= LEAST).toArrow().to_pandas().to_records(index=False)
    rows = rows.astype([("level", "i4"), ("form", "i8"), ("shorter", "i8"), ("toxic", "i8"), ("clean", "i8")]).astype([("level", "i4"), ("form", "u8"), ("shorter", "u8"), ("toxic", "f8"), ("clean", "f8")])
    sizes = {r["toxic"]: r["count"] for r in known.where("not aside").groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        rows = rows[:0]
    model = Model(Lexicon(rows, sizes.get(1, 1), sizes.get(0, 1)))
    model.calibrate(known.where("aside and toxic = 0").select("text").toArrow().column(0).combine_chunks())
    return model


def toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Every row of ``docs`` with score (0 to 1) and, where there is one, the first word, end and sum of its worst passage.

    Null and empty texts score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [*COLUMNS]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(low, PART) for whole in batches for low in range(0, len(whole), PART)):
            found = list(shared.value.texts(batch.column(columns.index("text"))))
            worst = [max(p, key=lambda x: x[2], default=None) for _, p in found]
            added = [pa.array([shared.value.score(*x) for x in found], pa.float64()), *(pa.array([w and w[i] for w in worst], t) for i, t in enumerate((pa.int32(), pa.int32(), pa.float64())))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*columns, "score", "first_word", "end_word", "passage_sum"])

    docs = documents(docs)
    schema = ", ".join(f"{n} {t}" for n, t in [*COLUMNS.items(), ("score", "double"), ("first_word", "int"), ("end_word", "int"), ("passage_sum", "double")])
    return docs.mapInArrow(score, schema)


def held_out() -> F.Column:
    """Rows that no model is learned from: a third of all, by their id's checksum."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1


def documents_scored(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, by a model that was learned from labelled documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    scored = toxicity(docs, learn(docs, read_table(spark, folder, "labels").where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "first_word", "end_word")
