"""The operators applied to whole tables of documents, pages and embeddings.

Each job is a function ``(spark, data_folder) -> DataFrame``. Texts are
returned as digests, so that results stay small and comparable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm import (
    decontamination,
    embedding_dedup,
    language_id,
    line_dedup,
    main_text,
    page_archive,
    segmentation,
    sharding,
    simhash,
    substring_dedup,
    suffix_dedup,
)
from tableprep.sources.tables import read_table
from tableprep.workspace import new_run_dir


def _digest(column: str):
    return F.sha2(F.col(column).cast("binary"), 256).alias("kept_sha256")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 20-word passages that earlier text already holds."""
    kept = substring_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", _digest("kept"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that three or more documents share."""
    kept = line_dedup.drop_common_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_length=20, min_docs=3
    )
    return kept.select("doc_id", "n_lines", "n_dropped", _digest("kept"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 400-byte strings that occur more than once in the corpus."""
    kept = suffix_dedup.remove_repeated_strings(read_table(spark, data_dir, "documents"), length=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", _digest("kept"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents, with their scores and overlaps."""
    return decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), score=0.6, overlap=0.8
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group and whether to keep it, for every embedding."""
    return embedding_dedup.link_similar(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of them, by a checksum of the id, is held out of training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0).alias("held_out")
    )
    filters = language_id.train(docs.where("not held_out"))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), filters).drop("text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as WARC archives and read back."""
    path = new_run_dir(spark, "pages-warc")
    page_archive.archive_pages(read_table(spark, data_dir, "pages"), path)
    return page_archive.read_pages(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    texts = main_text.extract(pages, main_text.train(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled SentencePiece encodings of every document; the model lies in the folder TOKENIZER_DIR."""
    return segmentation.sample_segmentations(read_table(spark, data_dir, "documents"), tokenizer_file())


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle, with its size and a checksum of its text.

    Shards hold equal numbers of documents, so ``grown_shard``, the shard after adding one more, is not kept stable and is null.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.assign_shards(docs, ["doc_id"], shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
