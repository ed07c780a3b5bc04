"""Compare all rows of a bucket with each other in tasks of bounded size.

Candidate search puts rows that may match into buckets. A bucket may hold a
third of all rows, so a large one is cut into tiles, and each pair of tiles
becomes a comparison of its own: no task ever holds more than two tiles, and
no pair of rows is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.operators.joins import broadcast_if_small


def tile_pairs(rows: DataFrame, bucket: list[str], level: str, radius: int, tile_rows: int) -> DataFrame:
    """Deal ``rows`` out to comparisons.

    Adds ``unit`` (the comparison) and ``side``: 0 and 1 for rows of two
    different tiles, of which only pairs across sides are to be compared, and
    2 for rows of one tile or a small bucket, which are all compared. Tiles
    of a large bucket hold rows of one ``level`` (an integer column), and
    tiles whose levels differ by more than ``radius`` never meet. Buckets of
    one row are left out.
    """
    sizes = (
        rows.groupBy(*bucket, level)
        .count()
        .groupBy(*bucket)
        .agg(
            F.sum("count").alias("rows"),
            F.collect_list(
                F.struct(F.col(level).alias("level"), F.ceil(F.col("count") / tile_rows).cast("int").alias("tiles"))
            ).alias("parts"),
        )
        .where("rows > 1")
        .withColumn("parts", F.when(F.col("rows") > tile_rows, F.col("parts")))
    )
    # Stored, the sizes are broadcast if small; otherwise Spark can split the join at buckets with very many rows.
    dealt = rows.join(broadcast_if_small(sizes.drop("rows")), bucket)
    own = f"filter(parts, p -> p.level = `{level}`)[0].tiles"
    tile = f"named_struct('level', cast(`{level}` as int), 'tile', cast(pmod(hash(*), {own}) as int))"
    near = (
        f"flatten(transform(filter(parts, p -> abs(p.level - `{level}`) <= {int(radius)}), "
        "p -> transform(sequence(0, p.tiles - 1), t -> named_struct('level', cast(p.level as int), 'tile', cast(t as int)))))"
    )
    whole = dealt.where("parts is null").drop("parts").withColumns(
        {"unit": F.xxhash64(*bucket), "side": F.lit(2)}
    )
    split = (
        dealt.where("parts is not null")
        .withColumn("_tile", F.expr(tile.replace("hash(*)", "hash(" + ", ".join(f"`{c}`" for c in rows.columns) + ")")))
        .withColumn("_other", F.explode(F.expr(near)))
        .withColumns(
            {
                "unit": F.xxhash64(*bucket, F.least("_tile", "_other"), F.greatest("_tile", "_other")),
                "side": F.expr("case when _tile = _other then 2 when _tile < _other then 0 else 1 end"),
            }
        )
        .drop("parts", "_tile", "_other")
    )
    return whole.unionByName(split)


def by_unit(rows: DataFrame, *order: str) -> DataFrame:
    """Bring the rows of each comparison together, in order of ``unit``."""
    return rows.repartition("unit").sortWithinPartitions("unit", *order)


def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one comparison after another, from batches ordered by ``unit``."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        unit = batch.column("unit")
        ends = pc.indices_nonzero(pc.not_equal(unit[1:], unit[:-1])).to_pylist()
        start = 0
        if rest and rest[-1].column("unit")[-1] != unit[0]:
            yield pa.Table.from_batches(rest)
            rest = []
        for end in ends:
            rest.append(batch.slice(start, end + 1 - start))
            yield pa.Table.from_batches(rest)
            rest, start = [], end + 1
        rest.append(batch.slice(start))
    if rest:
        yield pa.Table.from_batches(rest)
