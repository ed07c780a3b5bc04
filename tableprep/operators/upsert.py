"""Keep the newest record per key, or the history of its versions.

The winner per key is found with ``max`` over a struct whose leading fields
are the version columns. It is an ordinary aggregate, so each executor
reduces its rows per key before the shuffle and a key with very many
versions never gathers them all in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    records: DataFrame, key: str | Sequence[str], version: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """One row per ``key`` (one or more columns): the record with the greatest ``version`` tuple."""
    keys = [key] if isinstance(key, str) else list(key)
    best = records.groupBy(*keys).agg(
        F.max(F.struct(*[F.col(v) for v in version], F.struct(*[F.col(c) for c in columns]).alias("_rec"))).alias("_best")
    )
    return best.select(*[F.col(f"_best._rec.{c}").alias(c) for c in columns])


def version_history(records: DataFrame, key: str, time: str, version: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Each state of a record with the period in which it was current.

    Of the records of one key and ``time``, that with the greatest ``version``
    tuple counts. A version starts where any of ``columns`` differs from the
    state before; a key missing from a later export stays current. Adds
    ``valid_from`` and ``valid_to``, which is NULL for the current version.
    """
    states = latest_per_key(records, [key, time], version, [time, *columns])
    by_time = Window.partitionBy(key).orderBy(time)
    state = F.struct(*columns)
    changed = states.withColumn("_before", F.lag(state).over(by_time)).where(~F.col("_before").eqNullSafe(state))
    return changed.select(*columns, F.col(time).alias("valid_from"), F.lead(time).over(by_time).alias("valid_to"))
