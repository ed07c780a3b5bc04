"""Job steps that write: CSV outputs, quarantine tables, the export ingest and the in-place merge.

The review jobs call these to persist their results; each returns what it
wrote, read back, so the caller's DataFrame comes from the stored output
rather than from recomputing the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.operators import cleaning, upsert
from tableprep.sources import csv_files, export_files


def write_csv(
    df: DataFrame, path: str, single_file: bool = False, partition_by: Sequence[str] | None = None, **options: str
) -> DataFrame:
    """Write ``df`` as CSV with a header (one file, or parallel parts) and read it back typed."""
    if single_file:
        csv_files.csv_sink_single(df, path, **options)
    else:
        csv_files.csv_sink_parallel(df, path, partition_by=list(partition_by) if partition_by else None, **options)
    back = csv_files.csv_scan(df.sparkSession, path, schema=df.schema)
    return back.select(*df.columns)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table (the path must be new) and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_lines_per_file(lines: DataFrame, path: str, col: str = "value") -> None:
    """Write text lines as one folder per ``file``, in ``line_no`` order.

    Lines are range-partitioned by (file, line_no) and sorted within each
    partition, so a large file is written by several tasks as consecutive
    part files whose order (by part number) is the line order.
    """
    ordered = lines.repartitionByRange("file", "line_no").sortWithinPartitions("file", "line_no")
    ordered.select("file", col).write.mode("errorifexists").partitionBy("file").text(path)


def quarantine_ratings(df: DataFrame, key: str, cols: Sequence[str], path: str, strict: bool = False) -> DataFrame:
    """Write every rating that is neither missing nor a number; with ``strict``, fail if there is any."""
    bad = write_table(cleaning.bad_ratings(df, key, cols), path)
    if strict and not bad.isEmpty():
        raise ValueError(f"ratings that are not numbers were found; see {path}")
    return bad


def ingest_exports(lines: DataFrame, root: str) -> dict[str, DataFrame]:
    """Check headers, quarantine invalid records and append valid ones to the review table.

    Writes ``<root>/headers``, ``<root>/quarantine`` and appends to
    ``<root>/reviews``; returns those tables read back.
    """
    root = root.rstrip("/")
    spark = lines.sparkSession
    # The parsed records feed two writes; they are kept on the executors'
    # disks for this job only (a lost block is recomputed from its lineage).
    records = export_files.export_records(lines).persist(StorageLevel.DISK_ONLY)
    try:
        loadable = F.col("reason").isNull() | F.col("reason").isin(
            export_files.TOO_FEW_FIELDS, export_files.TOO_MANY_FIELDS
        )
        headers = write_table(export_files.header_check(lines), f"{root}/headers")
        quarantine = write_table(
            records.where(F.col("reason").isNotNull()).select("file", "line_no", "reason"), f"{root}/quarantine"
        )
        valid = records.where(loadable).select("file", "exported_at", "line_no", *export_files.REVIEW_COLUMNS)
        valid.write.mode("append").parquet(f"{root}/reviews")
    finally:
        records.unpersist()
    return {"headers": headers, "quarantine": quarantine, "reviews": spark.read.parquet(f"{root}/reviews")}


def merged_table(spark: SparkSession, root: str) -> DataFrame:
    """The review table at ``root``: the newest record per id over all merged files."""
    return upsert.latest_per_key(_merged_records(spark, root), "id", export_files.NEWEST, list(export_files.REVIEW_COLUMNS))


def _merged_records(spark: SparkSession, root: str) -> DataFrame:
    columns = [f"{c} {'bigint' if c == 'id' else 'string'}" for c in export_files.REVIEW_COLUMNS]
    schema = ", ".join(["exported_at timestamp_ntz", "line_no bigint", *columns, "file string"])
    return spark.read.schema(schema).parquet(root)


def merge_exports(
    lines: DataFrame, root: str, initial: DataFrame | None = None, records: DataFrame | None = None
) -> DataFrame:
    """Merge export files into the review table at ``root``, newest export winning per id.

    Each run appends the records of the files it finds, partitioned by ``file``,
    and readers take the newest record per id (see :func:`merged_table`). The
    partitions also tell which files are merged: those are skipped, so a
    rerun changes nothing, and an older file merged later never overwrites a
    newer record. ``initial`` seeds a table that does not exist yet; its rows
    belong to no file, and any exported record is newer. ``records`` are the
    lines' :func:`export_files.export_records` if they are known already.
    """
    spark = lines.sparkSession
    try:
        done = _merged_records(spark, root).select(F.col("file").alias("_done")).distinct()
        lines = lines.join(done, F.col("file") == F.col("_done"), "left_anti")
        if records is not None:
            records = records.join(done, F.col("file") == F.col("_done"), "left_anti")
    except AnalysisException:
        if initial is not None:
            seed = {"exported_at": F.lit(None).cast("timestamp_ntz"), "line_no": F.lit(None).cast("bigint"), "file": F.lit(None).cast("string")}
            initial.withColumns(seed).write.partitionBy("file").parquet(root)
    reviews = export_files.scan_reviews_with_time(lines, records=records)
    timed = reviews.withColumn("exported_at", F.col("exported_at").cast("timestamp_ntz"))
    timed.write.mode("append").partitionBy("file").parquet(root)
    return merged_table(spark, root)


def write_table_partitioned(df: DataFrame, path: str, partition_by: str, values: Sequence[int] | None = None) -> DataFrame:
    """Write ``df`` as Parquet partitioned by one column and read it back with the same columns.

    Spark sorts the rows by that column to write them. If the column's few
    ``values`` are given, each partition is written on its own instead, without
    a sort: for rows repeated many times, which a sort would spill to disk.
    """
    if values is None:
        df.write.mode("errorifexists").partitionBy(partition_by).parquet(path)
    else:
        for value in values:
            part = df.where(F.col(partition_by) == value).drop(partition_by)
            part.write.mode("errorifexists").option("compression", "zstd").parquet(f"{path}/{partition_by}={value}")
    back = df.sparkSession.read.parquet(path)
    return back.select(*[F.col(c).cast(df.schema[c].dataType).alias(c) for c in df.columns])
