"""Join helpers: let a side be broadcast only if its stored size allows it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableprep.workspace import materialize


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Store a (usually small) side of a join, so that Spark knows its size in bytes.

    Spark then broadcasts it if it is below ``spark.sql.autoBroadcastJoinThreshold``,
    and otherwise shuffles both sides, where adaptive execution splits hot keys.
    """
    return materialize(df, "join-side")
