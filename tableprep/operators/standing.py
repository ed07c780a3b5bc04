"""How classes stand: before a given day, in reports with subtotals, and in a ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableprep.operators.joins import broadcast_if_small
from tableprep.operators.ranking import global_positions


def mean_before(df: DataFrame, by: str, date: str, measure: str, days: int = 90) -> DataFrame:
    """Add ``n_before`` and ``avg_before``: present values of ``measure`` in the class 1 to ``days`` days before a row's date.

    Rows are first added up per class and day. The window then runs over days,
    of which even the largest class has few, and its result is joined
    back to the rows by class and day. Rows without a class or date are left out.
    """
    dated = df.where(F.col(by).isNotNull() & F.col(date).isNotNull())
    daily = dated.groupBy(by, date).agg(F.count(measure).alias("_n"), F.sum(measure).alias("_sum"))
    earlier = Window.partitionBy(by).orderBy(F.unix_date(date)).rangeBetween(-days, -1)
    before = daily.select(
        F.col(by).alias("_by"),
        F.col(date).alias("_date"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("bigint").alias("n_before"),
        F.sum("_sum").over(earlier).alias("_before"),
    ).select("_by", "_date", "n_before", F.try_divide("_before", "n_before").alias("avg_before"))
    joined = dated.join(broadcast_if_small(before), (F.col(by) == F.col("_by")) & (F.col(date) == F.col("_date")))
    return joined.drop("_by", "_date")


def cube_report(df: DataFrame, dimensions: Sequence[str], measure: str, average: str) -> DataFrame:
    """Rows and mean of the present ``measure`` for every combination of every subset of ``dimensions``.

    ``by_<dimension>`` tells whether a row's subset has the dimension, so that
    a missing value and a subtotal can be told apart. The table is first
    reduced to one row per full combination; only those are grouped again.
    """
    cells = df.groupBy(*dimensions).agg(F.count(F.lit(1)).alias("_n"), F.count(measure).alias("_m"), F.sum(measure).alias("_sum"))
    return (
        cells.cube(*dimensions)
        .agg(
            *[(F.grouping(d) == 0).alias(f"by_{d}") for d in dimensions],
            F.sum("_n").alias("n"),
            F.try_divide(F.sum("_sum"), F.sum("_m")).alias(average),
        )
        .where("n > 0")  # an empty table has no grand total either
        .select(*[f"by_{d}" for d in dimensions], *dimensions, "n", average)
    )


def rank_by(df: DataFrame, measure: str, out: str = "rank") -> DataFrame:
    """Add ``out``: 1 plus the number of rows with a higher ``measure``, so that equal rows share a rank."""
    counts = df.groupBy(F.col(measure).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    places = global_positions(counts, [F.col("_value").desc()], out="_higher", weight=F.col("_n"))
    ranks = broadcast_if_small(places.select("_value", (F.col("_higher") + 1).cast("int").alias(out)))
    return df.join(ranks, F.col(measure).eqNullSafe(F.col("_value"))).drop("_value")
