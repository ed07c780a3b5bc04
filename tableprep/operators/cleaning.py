"""Cleaning: typing, mean imputation, date filtering and validation reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tableprep.functions.expr import DECIMAL_NUMBER, edge_trimmed, rating, review_date, whole_number
from tableprep.operators.upsert import latest_per_key


def fill_missing_mean(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Turn each of ``cols`` into a double rating, filling missing values with its mean.

    The means come from one global aggregate that Spark runs once as a scalar
    subquery; a column without any present rating stays NULL.
    """
    cols = [cols] if isinstance(cols, str) else list(cols)
    means = df.agg(F.struct(*[F.avg(rating(c)).alias(f"m{i}") for i, c in enumerate(cols)])).scalar()
    index = {c: i for i, c in enumerate(cols)}
    return df.select(
        *[F.coalesce(rating(c), means[f"m{index[c]}"]).alias(c) if c in index else F.col(c) for c in df.columns]
    )


def since_date(date_col: str, cutoff: dt.date) -> Column:
    """True for rows dated on or after ``cutoff``; NULL (not kept) for undated rows."""
    return review_date(date_col) >= F.lit(cutoff)


def filter_since_date(df: DataFrame, date_col: str, cutoff: dt.date) -> DataFrame:
    """Rows dated on or after ``cutoff``; undated rows are dropped. Columns unchanged."""
    return df.where(since_date(date_col, cutoff))


def filter_audit(df: DataFrame, predicate: Column) -> DataFrame:
    """How many rows a filter keeps and removes; a NULL predicate counts as removed."""
    kept = F.count_if(F.coalesce(predicate, F.lit(False)))
    return df.agg(F.count(F.lit(1)).alias("total"), kept.alias("kept")).select(
        "total", "kept", (F.col("total") - F.col("kept")).alias("removed")
    )


def typed_columns(df: DataFrame, ratings: Sequence[str], date_col: str, count_col: str) -> DataFrame:
    """Ratings as doubles, the review date as a DATE and the helpful count as a bigint."""
    rs = set(ratings)

    def typed(c: str) -> Column:
        if c in rs:
            return rating(c).alias(c)
        if c == date_col:
            return review_date(c).alias(c)
        if c == count_col:
            return whole_number(c).alias(c)
        return F.col(c)

    return df.select(*[typed(c) for c in df.columns])


def bad_ratings(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Every rating that is neither missing (NULL, ``none``) nor a decimal number.

    One row per offending cell: the row's key, the column name and the raw value.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])
    exploded = df.select(F.col(key), F.inline(cells))
    bad = (
        F.col("value").isNotNull()
        & (F.col("value") != F.lit("none"))
        & ~edge_trimmed("value").rlike(DECIMAL_NUMBER)
    )
    return exploded.where(bad).select(key, "column", "value")


def undated_values(df: DataFrame, date_col: str) -> DataFrame:
    """Each distinct raw date text that does not parse, NULL included, with its row count."""
    return df.where(review_date(date_col).isNull()).groupBy(date_col).agg(F.count(F.lit(1)).alias("n"))


def clean_table(
    df: DataFrame, key: str, ratings: Sequence[str], date_col: str, count_col: str, class_col: str
) -> DataFrame:
    """The analysis-ready table: one row per ``key``, typed columns, NULL for missing values.

    ``class_col`` gets one spelling per class: trimmed and in lower case. In
    the other text columns exactly ``none`` and the empty text are missing;
    all other values stay as they are. Rows that share a key are copies; if
    they are not, the greatest one is kept.
    """
    spelled = F.lower(edge_trimmed(class_col))
    once = latest_per_key(df, key, [], df.columns)
    typed = typed_columns(once.withColumn(class_col, spelled), ratings, date_col, count_col)
    missing = F.lit("none"), F.lit("")
    return typed.select(
        *[
            F.when(~F.col(f.name).isin(*missing), F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in typed.schema
        ]
    )
