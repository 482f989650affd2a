"""Find long byte strings that occur more than once anywhere, and remove later copies or all.

A string of ``length`` bytes has a previous factor of that length when an earlier string equals it. Sorting
all suffixes would answer that for every length at once, but one length is asked for, so strings
are brought together by hash instead, and few of them:

1. The first gram with the least hash, among a string's grams of half the length, is its anchor. Equal strings have equal
   anchors, and neighbouring strings mostly share one, so a text falls into stretches of about a hundred strings.
2. Stretches whose anchor occurs once can't hold a copy; a Bloom filter drops them.
3. Stretches that are equal as a whole are copies throughout. They are grouped by hash.
4. Only where one anchor has different stretches around it, at the rims of copies and at edits, are
   single strings compared: one stretch of each kind, dealt into groups of bounded size. Each group counts its
   distinct strings, the counts are added up by string, and those that occur again are marked in every group that has them.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.rolling import chunks, every_stretch, stretch, sums
from tablewright.llm.seen import Seen, join_few
from tablewright.llm.stored import documents, row_key, stored
from tablewright.sources import read_table

#: Stretches around one anchor that are compared in one group.
GROUP = 500


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    return np.minimum(values[: len(values) - width + span], values[width - span :]) if width > span else values


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text, first and last start, anchor and hash of every stretch of strings that share their anchor."""
    total, gram = sums(data), length // 2
    grams = every_stretch(total, gram)
    anchors = _least(grams, length - gram + 1) if len(data) >= length else np.empty(0, np.uint64)
    lengths = np.diff(offsets)
    text = np.repeat(np.arange(len(lengths)), np.maximum(0, lengths - length + 1))
    starts = np.arange(len(text)) - np.searchsorted(text, text) + offsets[text]
    anchors, left = anchors[starts], grams[starts]
    moved = (text[1:] != text[:-1]) | (anchors[1:] != anchors[:-1]) | (left[:-1] == anchors[:-1])  # even to an equal gram
    new = np.flatnonzero(np.concatenate([[True], moved])[: len(text)])
    last = np.append(new[1:] - 1, len(text) - 1)[: len(new)]
    first, last = starts[new], starts[last]
    return text[new], first - offsets[text[new]], last - offsets[text[new]], anchors[new], stretch(total, first, last + length)


def _dealt(kinds: DataFrame) -> DataFrame:
    """(row, start, last, anchor, part) of the first stretch of each kind, where an anchor has several; about ``GROUP`` share anchor and part."""
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    part = F.pmod(F.xxhash64("row", "start"), F.ceil(F.col("kinds") / GROUP)).cast("int")
    return kinds.join(mixed, "anchor").select("first.*", "anchor", "kinds").select("row", "start", "last", "anchor", part.alias("part"))


def repeated_spans(docs: DataFrame, length: int = 400, keep_first: bool = False) -> DataFrame:
    """(row, start, end) of byte spans made of strings of ``length`` bytes that occur elsewhere too.

    ``row`` is the key of ``row_key``. Spans of a text may touch or overlap. Texts don't continue in
    each other; copies within one text count, and so do repeated rows. With ``keep_first`` the
    earliest copy by (row, start) of every string stays out.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in chunks(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(_stretches(data, offsets, length)[3].view(np.int64))], ["anchor"])

    texts = docs.select(row_key().alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    seen = Seen(texts.select("text").mapInArrow(anchors, "anchor long"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in chunks(batch.column(1)):
                found = _stretches(data, offsets, length)
                text, start, last, anchor, whole = (x[seen[found[3]]] for x in found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + text)), pa.array(start.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))],
                    ["row", "start", "last", "anchor", "whole"])

    pieces = stored(texts.mapInArrow(cut, "row long, start int, last int, anchor long, whole long"), "stretches")
    kinds = pieces.groupBy("anchor", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("row", "start", "last")).alias("first"))
    kinds = stored(kinds, "kinds")
    whole = pieces.join(kinds.where("copies > 1"), ["anchor", "whole"])
    if keep_first:
        whole = whole.where(F.struct("row", "start", "last") != F.col("first"))
    whole = whole.select("row", "start", (F.col("last") + length).alias("end"))

    rims = stored(_dealt(kinds).groupBy("row").agg(F.collect_list(F.struct("start", "last", "anchor", "part")).alias("rims")), "rims")

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (row, rims) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True)):
                total, out = sums(np.frombuffer(batch.column(1)[i].as_buffer(), np.uint8)), []
                for rim in rims:
                    starts = np.arange(rim["start"], rim["last"] + 1)
                    strings = stretch(total, starts, starts + length)
                    out.append((row, rim["anchor"], rim["part"], starts.astype(np.int32).tobytes(), strings.tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()), strict=True)], ["row", "anchor", "part", "starts", "strings"])

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Anchor and part, row, start and hash of every string, and the other rows of each group."""
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for key, group in itertools.groupby(rows, lambda r: r[1:3]):
            group = list(group)
            held, rest = [r for r in group if r[3] is not None], [r for r in group if r[3] is None]
            starts = np.concatenate([np.frombuffer(r[3], np.int32) for r in held])
            strings = np.concatenate([np.frombuffer(r[4], np.uint64) for r in held])
            yield key, np.repeat(np.array([r[0] for r in held]), [len(r[3]) // 4 for r in held]), starts, strings, rest

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (anchor, part), row, starts, strings, _ in grouped(batches):
            order = np.lexsort((starts, row, strings))
            new = np.flatnonzero(np.concatenate([[True], strings[order[1:]] != strings[order[:-1]]]))
            first = order[new]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(new), anchor)), pa.array(np.full(len(new), part, np.int32)), pa.array(strings[first].view(np.int64)), pa.array(np.diff(np.append(new, len(order)))), pa.array(row[first]), pa.array(starts[first])],
                ["anchor", "part", "string", "copies", "row", "start"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, row, starts, strings, again in grouped(batches):
            found = np.isin(strings, np.array([r[5] for r in again], np.int64).view(np.uint64))
            if keep_first:
                firsts = {(r[0], r[6]) for r in again}
                found &= np.array([place not in firsts for place in zip(row.tolist(), starts.tolist(), strict=True)], bool)
            order = np.lexsort((starts[found], row[found]))
            row, starts = row[found][order], starts[found][order]
            new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (starts[1:] != starts[:-1] + 1)])[: len(row)])
            ends = starts[np.append(new[1:] - 1, len(row) - 1)[: len(new)]] + length
            yield pa.RecordBatch.from_arrays([pa.array(row[new]), pa.array(starts[new]), pa.array(ends.astype(np.int32))], ["row", "start", "end"])

    needed = texts.where(Seen(rims.select("row"), again=False).has("row"))
    strings = stored(needed.join(rims, "row").select("row", F.col("text").cast("binary"), "rims").mapInArrow(single, "row long, anchor long, part int, starts binary, strings binary"), "strings")
    group = ["anchor", "part"]
    counts = strings.repartition(*group).sortWithinPartitions(*group).mapInArrow(count, "anchor long, part int, string long, copies long, row long, start int")
    if keep_first:
        counts = stored(counts, "string-counts")
        again = counts.groupBy("string").agg(F.sum("copies").alias("copies"), F.min(F.struct("row", "start")).alias("first"))
        again = again.select("string", "copies", "first.row", "first.start")
    else:  # only the earliest copy's place is ever asked for
        counts = stored(counts.drop("row", "start"), "string-counts")
        again = counts.groupBy("string").agg(F.sum("copies").alias("copies"))
        again = again.withColumns({"row": F.lit(None).cast("long"), "start": F.lit(None).cast("int")})
    again = counts.select(*group, "string").join(again.where("copies > 1"), "string").select("row", *group, "string", "start")
    both = strings.unionByName(again, allowMissingColumns=True).select("row", *group, "starts", "strings", "string", "start")
    partial = both.repartition(*group).sortWithinPartitions(*group).mapInArrow(mark, "row long, start int, end int")
    return whole.union(partial)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
            data = text.as_buffer() if text.is_valid else b""
            kept, end, gone, runs = hashlib.sha256(), 0, 0, 0
            for span in sorted((s["start"], s["end"]) for s in spans or []):
                if span[0] > end or not runs:
                    kept.update(data[end : span[0]])
                    runs += 1
                gone += max(0, span[1] - max(end, span[0]))
                end = max(end, span[1])
            kept.update(data[end:])
            out.append((len(data), gone, runs, kept.hexdigest()))
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x) for x in zip(*out, strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without its bytes in strings of 400 bytes that occur elsewhere too."""
    docs = documents(read_table(spark, folder, "documents"))
    spans = repeated_spans(docs).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    marked = join_few(docs.withColumn("row", row_key()), stored(spans, "spans"), "row").select("doc_id", F.col("text").cast("binary"), "spans")
    return marked.mapInArrow(_cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
