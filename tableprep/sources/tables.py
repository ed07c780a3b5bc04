"""Loading the review tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REVIEWS = "employee_reviews"
EXPORT_LINES = "review_lines"
QUERY_TERMS = "query_terms"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``.

    Parquet keeps the scan columnar: later ``select`` and ``where`` calls are
    pushed into the reader as pruned columns and pushed filters.
    """
    return spark.read.parquet(table_path(data_dir, name))


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REVIEWS)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPORT_LINES)


def query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, QUERY_TERMS)
