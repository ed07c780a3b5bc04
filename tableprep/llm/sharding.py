"""Shuffle a table into shards whose every slot can be computed.

Rows are numbered in the order of a key. A Feistel network with modular sums
permutes these numbers: the permuted number, divided by the number of shards,
gives the shard (remainder) and the slot in it (quotient). Nothing random is
drawn, so the same table and seed give the same shuffle on any cluster, and
the network runs backwards to tell which row a slot holds.

The network permutes a grid that is slightly larger than the table. A number
that lands outside the table is permuted again until it falls inside (cycle
walking), which keeps the whole a permutation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.operators.ranking import global_positions

ROUNDS = 4


@dataclass(frozen=True)
class Permutation:
    """A permutation of the numbers from 0 to ``total - 1``, as column expressions.

    ``walks`` is the largest number of times that a number lands outside the
    table before it falls inside. :func:`permutation` finds it.
    """

    total: int
    seed: int
    walks: int = 0

    @property
    def width(self) -> int:
        return math.isqrt(max(self.total, 1) - 1) + 1

    @property
    def height(self) -> int:
        return -(-max(self.total, 1) // self.width)

    def place(self, number: Column) -> Column:
        """Where row ``number`` goes."""
        return self._walk(number, range(ROUNDS), 1)

    def number_at(self, place: Column) -> Column:
        """The row number that went to ``place``."""
        return self._walk(place, reversed(range(ROUNDS)), -1)

    def step(self, number: Column, rounds, sign: int) -> Column:
        """One pass through the network. Every round shifts one coordinate by a hash of the other."""
        start = F.struct(
            (number % self.width).cast("bigint").alias("x"), F.floor(number / F.lit(self.width)).cast("bigint").alias("y")
        )

        def one_round(at: Column, i: Column) -> Column:
            def moved(own: str, other: str, size: int) -> Column:
                shift = F.pmod(F.xxhash64(F.lit(self.seed), i, at[other]), F.lit(size))
                return F.pmod(at[own] + shift * F.lit(sign), F.lit(size)).cast("bigint")

            return F.when(
                i % 2 == 0, F.struct(moved("x", "y", self.width).alias("x"), at["y"].alias("y"))
            ).otherwise(F.struct(at["x"].alias("x"), moved("y", "x", self.height).alias("y")))

        return F.aggregate(
            F.array(*[F.lit(i) for i in rounds]), start, one_round, lambda at: at["y"] * F.lit(self.width) + at["x"]
        )

    def _walk(self, number: Column, rounds, sign: int) -> Column:
        rounds = list(rounds)
        first = self.step(number.cast("bigint"), rounds, sign)
        if not self.walks:
            return first
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(self.walks)),
            first,
            lambda at, _: F.when(at < self.total, at).otherwise(self.step(at, rounds, sign)),
        )


def permutation(spark: SparkSession, total: int, seed: int) -> Permutation:
    """The permutation of ``total`` numbers that belongs to ``seed``.

    The numbers of the grid outside the table are fewer than the square root
    of ``total``. Following those that the table leads to until all have come
    back gives the exact number of walks, however unlikely a long one is.
    """
    single = Permutation(total, seed)
    forward, back = range(ROUNDS), list(reversed(range(ROUNDS)))
    outside = spark.range(total, single.width * single.height).where(single.step(F.col("id"), back, -1) < total)
    walks = 0
    while not outside.isEmpty():
        walks += 1
        outside = outside.select(single.step(F.col("id"), forward, 1).alias("id")).where(F.col("id") >= total)
    return Permutation(total, seed, walks)


def assign_shards(rows: DataFrame, order: list[str], shards: int = 16, seed: int = 42) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0, without gaps) to every row.

    Shards differ by one row at most. ``order`` names the columns that number
    the rows; ties, nulls included, are ordered by a hash of the whole row, so
    that only rows equal in every column may swap places. Input columns named
    ``shard`` or ``slot`` are replaced, and an empty table stays empty. Columns
    of maps cannot be hashed and have to be left out.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    keys = [f"key{i}" for i in range(len(order))]
    keyed = rows.select(F.struct(*kept).alias("row"), *[F.col(f"`{c}`").alias(k) for c, k in zip(order, keys)])
    numbered = global_positions(keyed, [F.col(k).asc_nulls_last() for k in keys], out="number", total="total")
    any_row = numbered.select("total").first()
    shuffle = permutation(rows.sparkSession, any_row["total"] if any_row else 0, seed)
    placed = numbered.select("row", shuffle.place(F.col("number")).alias("place"))
    return placed.select(
        "row.*", (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).cast("bigint").alias("slot")
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one folder ``shard=<n>`` per shard, whose files hold the rows in order of their slots.

    A shard is written by as many tasks as its size asks for. The folder must not exist yet.
    """
    assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
