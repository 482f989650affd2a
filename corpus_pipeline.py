"""Prepare a training corpus: five stages, each working on the documents that the one before it left.

Every stage is written as Parquet and read again, so a stopped run loses one stage at most and no later
stage recomputes an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.curriculum import training_order
from tablewright.llm.line_dedup import drop_repeated_lines
from tablewright.llm.merge_dropout import encode
from tablewright.llm.ngram_join import similar_documents
from tablewright.llm.pieces import default_path
from tablewright.llm.stored import COLUMNS, documents, stored
from tablewright.llm.toxicity import THRESHOLD, held_out, learn, toxicity
from tablewright.sources import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the threshold, by a model learned from the labels of the folder."""
    model = learn(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return toxicity(docs, model).where(f"score < {THRESHOLD}").select(*COLUMNS)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that three or more of them share."""
    return drop_repeated_lines(docs).select(*COLUMNS)


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents the one with the smallest id; documents without id stay."""
    first = similar_documents(docs).where("doc_id = component_id").select("doc_id").distinct()
    docs = documents(docs)
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in training order, each as often as its source's share asks for."""
    return training_order(docs, numbered=True)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as token ids."""
    return encode(docs, default_path())


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("n-gram join", one_of_similar),
    ("source mix", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
