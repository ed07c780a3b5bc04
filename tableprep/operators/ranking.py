"""Global positions in a sort order, computed without a single-partition window.

A plain ``row_number().over(Window.orderBy(...))`` moves the whole table
into one task. Here the rows are range-partitioned and sorted within each
partition; each row's partition and number within it come from
``monotonically_increasing_id`` (partition id in the upper bits, row number
in the lower 33) and are stored with the rows in a table written once to the
shared folder. Ties in the order are broken by a row hash, so a retried task
numbers its rows the same way. A table with one row per (partition, group)
supplies the offsets; reading the result again costs a scan of the stored
table and a broadcast join, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.operators.joins import broadcast_if_small
from tableprep.workspace import materialize

_TIE = "_rank_tie"
_ROW_BITS = 33


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    out: str = "pos",
    group: str | None = None,
    weight: Column | None = None,
    total: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the number of rows (or summed ``weight``) before each row.

    Rows are ordered by ``order`` (ties broken by a row hash). With
    ``group`` the count restarts in every group (NULL is a group, sorted
    last), and a group as large as a third of the table is still spread over
    many partitions, because the range partitioning splits on the order
    columns too. With ``total`` the group's (or table's) full count is added
    as a column as well.
    """
    w = weight if weight is not None else F.lit(1)
    # Ties in the order are broken by a hash of the whole row, which a retried
    # task recomputes identically; rows equal in every column may tie, and
    # any order among them gives the same result.
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns]) if df.columns else F.lit(0)
    keyed = df.withColumn("_rank_w", w.cast("bigint")).withColumn(_TIE, row_hash)
    lead = [F.col(group).asc_nulls_last()] if group else []
    sort_cols = lead + list(order) + [F.col(_TIE).asc()]
    # Without an explicit count, adaptive execution may merge neighbouring
    # range partitions by size; merged partitions are still contiguous
    # ranges in order, so the numbering below stays valid.
    exchanged = keyed.repartitionByRange(partitions, *sort_cols) if partitions else keyed.repartitionByRange(*sort_cols)
    ranged = (
        exchanged.sortWithinPartitions(*sort_cols)
        .drop(_TIE)
        .withColumn("_rank_mid", F.monotonically_increasing_id())
    )
    numbered = materialize(
        ranged.select(
            "*",
            F.shiftright("_rank_mid", _ROW_BITS).alias("_rank_part"),
            F.col("_rank_mid").bitwiseAND((1 << _ROW_BITS) - 1).alias("_rank_idx"),
        ),
        "ranked",
    )
    # Within a partition, row i's position in its group is the weight of the
    # group's rows in earlier partitions plus the weight of its own earlier
    # rows here. The latter is a running sum only when weights vary.
    gcols = [group] if group else []
    sizes = numbered.groupBy("_rank_part", *gcols).agg(
        F.sum("_rank_w").alias("_rank_size"), F.count(F.lit(1)).alias("_rank_rows")
    )
    earlier_parts = Window.partitionBy(*gcols).orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
    group_order = [F.col(group).asc_nulls_last()] if group else [F.lit(0)]
    earlier_groups = Window.partitionBy("_rank_part").orderBy(*group_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("_rank_part").alias("_o_part"),
        *[F.col(g).alias("_o_group") for g in gcols],
        F.coalesce(F.sum("_rank_size").over(earlier_parts), F.lit(0)).alias("_rank_before"),
        F.coalesce(F.sum("_rank_rows").over(earlier_groups), F.lit(0)).alias("_rank_first"),
        F.sum("_rank_size").over(Window.partitionBy(*gcols)).alias("_rank_total"),
    )
    cond = F.col("_rank_part") == F.col("_o_part")
    if group:
        cond = cond & F.col(group).eqNullSafe(F.col("_o_group"))
    # Without groups the offsets have one row per range partition, at most
    # the session's shuffle partition count, so they are broadcast as they
    # are; with groups their size also depends on the number of groups.
    small = F.broadcast(offsets) if not group else broadcast_if_small(offsets)
    joined = numbered.join(small, cond, "inner")
    if weight is None:
        here = F.col("_rank_idx") - F.col("_rank_first")
    else:
        running = (
            Window.partitionBy("_rank_part", *gcols)
            .orderBy("_rank_idx")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        here = F.coalesce(F.sum("_rank_w").over(running), F.lit(0))
    result = joined.withColumn(out, F.col("_rank_before") + here)
    if total:
        result = result.withColumn(total, F.col("_rank_total"))
    return result.drop(
        "_rank_w", "_rank_mid", "_rank_part", "_rank_idx", "_o_part", "_o_group", "_rank_before", "_rank_first", "_rank_total"
    )
