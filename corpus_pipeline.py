"""Clean a corpus of documents and encode it for training.

``run`` applies ``STAGES`` in order. Each stage reads what the one before it
kept, from a table in the shared folder, and all but the last return documents
with the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm import decontamination, language_id, line_dedup, segmentation, simhash
from tableprep.llm.queries import tokenizer_file
from tableprep.sources.tables import read_table
from tableprep.workspace import materialize


def _set_apart(docs: DataFrame, *used: str) -> DataFrame:
    """Documents whose columns, but for the ``used`` ones, have names that no operator gives."""
    return docs.select(*[F.col(f"`{c}`").alias(c if c in used else f"column {i}") for i, c in enumerate(docs.columns)])


def _put_back(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` under their own names, after ``_set_apart``."""
    return rows.select(*[F.col(c if c in used else f"column {i}").alias(c) for i, c in enumerate(docs.columns)])


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language; those without any text to read go.

    If no document is labelled, no language can be told and all of them stay.
    """
    filters = language_id.train(docs)
    if not filters.languages:
        return docs
    known = language_id.identify(_set_apart(docs, "text"), filters)
    return _put_back(known.where(F.col("lang_pred") != language_id.UNKNOWN), docs, "text")


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines of 20 or more characters that three or more of them share."""
    cleaned = line_dedup.drop_common_lines(_set_apart(docs, "doc_id", "text"), min_length=20, min_docs=3)
    rest = _put_back(cleaned.withColumn("text", F.col("kept")), docs, "doc_id", "text")
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates; repeated rows go too."""
    groups = simhash.near_duplicates(docs, shingle=4, radius=4)
    lowest = docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")
    return lowest.dropDuplicates(["doc_id", "text"]).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.remove_leaks(docs, read_table(spark, sf_dir, "benchmark"), score=0.6, overlap=0.8)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled SentencePiece encodings of each document."""
    return segmentation.sample_segmentations(docs, tokenizer_file())


STAGES = [
    ("language ID", with_language),
    ("line dedup", without_common_lines),
    ("SimHash near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("SentencePiece encoding and decoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encodings of the documents table after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
