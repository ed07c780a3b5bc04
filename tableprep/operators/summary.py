"""Class statistics and grouped summaries.

Every grouping here is a hash aggregate with a map-side partial step, so a
class holding a third of all rows reaches the shuffle as one partial row per
task. Statistics that other rows need (totals, extremes) are scalar subqueries:
Spark runs each once and uses its value as a constant; nothing is joined or
collected by hand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.expr import edge_trimmed, rating, review_date
from tableprep.operators.encoding import DEFAULT_RATING_EDGES, bin_expr


def class_counts(df: DataFrame, col: str, descending: bool = True) -> DataFrame:
    """Rows per exact class value (NULL is a class), ordered by count then value."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    n_order = F.col("n").desc() if descending else F.col("n").asc()
    return counts.orderBy(n_order, F.col(col).asc_nulls_last())


def _counts(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def class_probabilities(df: DataFrame, col: str) -> DataFrame:
    """Each class's share of all rows; empty input gives no rows."""
    counts = _counts(df, col)
    total = counts.agg(F.sum("n")).scalar()
    return counts.select(col, (F.col("n") / total).alias("probability"))


def class_report(df: DataFrame, col: str, measure: str) -> DataFrame:
    """Per class: rows, share of all rows and mean of the present ``measure`` ratings."""
    stats = df.groupBy(col).agg(
        F.count(F.lit(1)).alias("n"), F.avg(rating(measure)).alias("avg_overall")
    )
    total = stats.agg(F.sum("n")).scalar()
    return stats.select(col, "n", (F.col("n") / total).alias("probability"), "avg_overall")


def column_mean(df: DataFrame, col: str, out: str = "mean") -> DataFrame:
    """Mean of the present ratings of ``col``; NULL when none is present."""
    return df.agg(F.avg(rating(col)).alias(out))


def group_means(df: DataFrame, by: str, cols: Sequence[str]) -> DataFrame:
    """Per group, the mean of each rating column over its own present values."""
    return df.groupBy(by).agg(*[F.avg(rating(c)).alias(f"avg_{c}") for c in cols])


def class_extremes(df: DataFrame, col: str) -> DataFrame:
    """The majority and minority class with their counts.

    Ties go to the smaller value by code point and NULL loses every tie:
    ``min`` skips NULL, so NULL is chosen only when it is the sole candidate.
    """
    counts = _counts(df, col)
    top = counts.agg(F.max("n")).scalar()
    low = counts.agg(F.min("n")).scalar()
    picked = counts.agg(
        F.min(F.when(F.col("n") == top, F.col(col))).alias("_major"),
        F.max(F.when(F.col("n") == top, F.col("n"))).alias("_max"),
        F.min(F.when(F.col("n") == low, F.col(col))).alias("_minor"),
        F.max(F.when(F.col("n") == low, F.col("n"))).alias("_min"),
    )
    rows = F.array(
        F.struct(F.lit("majority").alias("kind"), F.col("_major").alias(col), F.col("_max").alias("n")),
        F.struct(F.lit("minority").alias("kind"), F.col("_minor").alias(col), F.col("_min").alias("n")),
    )
    return (
        picked.where(F.col("_max").isNotNull())
        .select(F.inline(rows))
        .select("kind", col, F.col("n").cast("bigint").alias("n"))
    )


def balance_plan(df: DataFrame, col: str) -> DataFrame:
    """Per class: rows, rows oversampling adds, and the share undersampling keeps.

    ``to_add = max - n``, ``full_copies = to_add div n``,
    ``extra_fraction = (to_add mod n) / n`` and ``keep_fraction = min / n``.
    """
    counts = _counts(df, col)
    top = counts.agg(F.max("n")).scalar()
    low = counts.agg(F.min("n")).scalar()
    to_add = top - F.col("n")
    return counts.select(
        col,
        "n",
        to_add.alias("to_add"),
        ((to_add - to_add % F.col("n")) / F.col("n")).cast("bigint").alias("full_copies"),
        ((to_add % F.col("n")) / F.col("n")).alias("extra_fraction"),
        (low / F.col("n")).alias("keep_fraction"),
    )


def binned_probabilities(df: DataFrame, col: str, edges: Sequence[float] = DEFAULT_RATING_EDGES) -> DataFrame:
    """Rows and share of all rows in each rating bin, the NULL bin included."""
    counts = df.groupBy(bin_expr(rating(col), edges).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.select("bin", "n", (F.col("n") / total).alias("probability"))


def binned_histogram(df: DataFrame, by: str, col: str, edges: Sequence[float] = DEFAULT_RATING_EDGES) -> DataFrame:
    """Rows per (class, rating bin) pair that occurs."""
    return df.groupBy(by, bin_expr(rating(col), edges).alias("bin")).agg(F.count(F.lit(1)).alias("n"))


def monthly_counts(df: DataFrame, by: str, date_col: str) -> DataFrame:
    """Rows per (class, first day of the review month); undated rows are left out."""
    d = review_date(date_col)
    return (
        df.where(d.isNotNull())
        .groupBy(by, F.trunc(d, "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def yearly_means(df: DataFrame, by: str, date_col: str, measure: str) -> DataFrame:
    """Rows and mean present rating per (class, review year); undated rows are left out."""
    d = review_date(date_col)
    return (
        df.where(d.isNotNull())
        .groupBy(by, F.year(d).alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg(rating(measure)).alias("avg_overall"))
    )


def profile(df: DataFrame) -> DataFrame:
    """Per column: rows, missing values of each kind, distinct values and the most frequent one.

    All columns are counted in one pass over the table, as rows of (column,
    value) that combine before the shuffle. Values are compared exactly, as
    text; equally frequent ones are ordered by code point.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns])
    counts = df.select(F.inline(cells)).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    # A row without occurrences per column, so that an empty table has a profile too.
    columns = df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in df.columns])).alias("column"),
        F.lit(None).cast("string").alias("value"),
        F.lit(0).cast("bigint").alias("n"),
    )
    bare = edge_trimmed("value")
    top = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("less"), "value")))

    def rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (
        counts.unionByName(columns)
        .groupBy("column")
        .agg(
            F.sum("n").alias("n_rows"),
            rows(F.col("value").isNull()).alias("n_null"),
            rows(bare == "").alias("n_blank"),
            rows(F.lower(bare) == "none").alias("n_none"),
            F.count("value").alias("n_distinct"),
            top.alias("top"),
        )
        .select(
            "column", "n_rows", "n_null", "n_blank", "n_none", "n_distinct",
            F.col("top.value").alias("top_value"),
            F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_n"),
        )
    )
