"""Shuffling into shards: a permutation that can be reversed and does not depend on the cluster."""

import pytest
from pyspark.sql import functions as F

from tableprep.llm import sharding


@pytest.mark.parametrize("total", [1, 2, 7, 16, 101, 4099])
def test_permutation(spark, total):
    shuffle = sharding.permutation(spark, total, seed=total % 5)
    numbers = spark.range(total).withColumn("place", shuffle.place(F.col("id")))
    rows = numbers.withColumn("back", shuffle.number_at(F.col("place"))).collect()
    assert sorted(r.place for r in rows) == list(range(total))
    assert all(r.back == r.id for r in rows)


def test_numbers_that_leave_the_table_come_back(spark):
    walks = [sharding.permutation(spark, 7, seed).walks for seed in range(8)]
    assert max(walks) >= 2  # so that repeated walks are covered below
    seed = walks.index(max(walks))
    places = spark.range(7).select(sharding.permutation(spark, 7, seed).place(F.col("id")).alias("p")).collect()
    assert sorted(r.p for r in places) == list(range(7))


def test_order_is_well_mixed(spark):
    shuffle = sharding.permutation(spark, 20000, seed=1)
    corr = spark.range(20000).select(F.corr("id", shuffle.place(F.col("id"))).alias("r")).first().r
    assert abs(corr) < 0.05


def odd_rows() -> list[tuple]:
    """Repeated rows, repeated and missing keys, and columns with the names of the result."""
    rows = [(i // 2, f"text {i}", 5, "own") for i in range(300)]
    return rows + [(None, None, 1, None), (None, "", 1, None), (7, "same", 1, "x"), (7, "same", 1, "x")]


def test_shards_are_even_and_slots_without_gaps(spark):
    table = spark.createDataFrame(odd_rows(), "id long, text string, slot int, number string")
    placed = sharding.assign_shards(table.repartition(5), ["id"], shards=7).collect()
    assert placed[0].asDict().keys() == {"id", "text", "number", "shard", "slot"}
    assert sorted((str(r.id), str(r.text), str(r.number)) for r in placed) == sorted((str(a), str(b), str(d)) for a, b, _, d in odd_rows())
    by_shard = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(7)}
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert {len(slots) for slots in by_shard.values()} == {43, 44}
    again = sharding.assign_shards(table.repartition(2, "text"), ["id"], shards=7).collect()
    assert sorted(map(str, placed)) == sorted(map(str, again))
    assert sorted(map(str, placed)) != sorted(map(str, sharding.assign_shards(table, ["id"], shards=7, seed=1).collect()))


def test_no_rows_and_fewer_rows_than_shards(spark):
    table = spark.createDataFrame(odd_rows(), "id long, text string, slot int, number string")
    assert sharding.assign_shards(table.where("id < 0"), ["id"]).count() == 0
    few = sharding.assign_shards(table.where("id = 3"), ["id"]).collect()
    assert {r.slot for r in few} == {0} and len({r.shard for r in few}) == 2


def test_written_shards(spark, tmp_path):
    placed = sharding.assign_shards(spark.range(500), ["id"], shards=4)
    sharding.write_shards(placed, str(tmp_path / "shards"))
    assert sorted(p.name for p in (tmp_path / "shards").glob("shard=*")) == [f"shard={i}" for i in range(4)]
    part = spark.read.parquet(str(tmp_path / "shards" / "shard=2"))
    assert sorted(r.slot for r in part.collect()) == list(range(125))
