"""Distributed positions equal a plain sort, with ties, groups, NULLs and a hot group."""

import pytest
from pyspark.sql import functions as F

from tableprep.operators.encoding import extend_lookup, lookup_table
from tableprep.operators.ranking import global_positions


@pytest.mark.parametrize("partitions", [None, 1, 5, 40])
def test_positions_match_sorted_order(spark, partitions):
    rows = [(i % 37, f"g{i % 3}") for i in range(500)] + [(None, "g0"), (None, None)]
    df = spark.createDataFrame(rows, "k int, g string").repartition(5)
    got = global_positions(df, [F.col("k").asc_nulls_last()], out="pos", total="n", partitions=partitions).collect()
    assert sorted(r["pos"] for r in got) == list(range(len(rows)))
    assert {r["n"] for r in got} == {len(rows)}
    by_pos = sorted(got, key=lambda r: r["pos"])
    keys = [r["k"] for r in by_pos]
    assert keys == sorted(keys, key=lambda k: (k is None, k))


def test_positions_per_group_with_hot_group(spark):
    # One group holds most rows, so the range partitions split it.
    rows = [(i, "hot") for i in range(3000)] + [(i, "cold") for i in range(7)] + [(i, None) for i in range(4)]
    df = spark.createDataFrame(rows, "k int, g string")
    got = global_positions(df, [F.col("k").desc()], out="pos", group="g", total="n", partitions=6).collect()
    for g, n in (("hot", 3000), ("cold", 7), (None, 4)):
        mine = [r for r in got if r["g"] == g]
        assert sorted(r["pos"] for r in mine) == list(range(n))
        assert {r["n"] for r in mine} == {n}
        assert [r["k"] for r in sorted(mine, key=lambda r: r["pos"])] == sorted(range(n), reverse=True)


def test_lookup_codes(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("B",), ("a",), ("é",), ("é",)], "c string")
    got = [(r["c"], r["id"]) for r in lookup_table(df, "c").orderBy("id").collect()]
    assert got == [("B", 0), ("a", 1), ("b", 2), ("é", 3), ("é", 4), (None, 5)]


def test_extend_lookup_keeps_old_codes(spark):
    old = spark.createDataFrame([("x", 0), ("m", 1)], "c string, id bigint")
    new = spark.createDataFrame([("a",), ("x",), (None,), ("z",)], "c string")
    got = sorted((r["c"] or "", r["id"]) for r in extend_lookup(old, new, "c").collect())
    assert got == [("", 4), ("a", 2), ("m", 1), ("x", 0), ("z", 3)]
    empty = spark.createDataFrame([], "c string, id bigint")
    got = sorted(r["id"] for r in extend_lookup(empty, new, "c").collect())
    assert got == [0, 1, 2, 3]
