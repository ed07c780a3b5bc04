"""Hard negatives against a search of all rows in plain Python."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tableprep.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score double, size string"


def made_up_vectors(seed: int) -> list[tuple]:
    """Clustered vectors of two lengths with copies, ties, a hot label and rows that take no part."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(5)]
    rows = []
    for i in range(600):
        vector = [round(c + rng.gauss(0, 0.1), 1) for c in rng.choice(centres)]
        rows.append([i, 0 if i % 3 == 0 else rng.randrange(1, 5), vector[: 4 if i % 50 == 7 else 6]])
    for row in rows[:40]:
        rows.append([row[0] + 1000, 3, row[2]])
    odd = [None, [], [None] * 6, [math.nan] * 6, [math.inf] + [0.0] * 5, [1e30] * 6]
    rows += [[2000 + i * 20, 1, v] for i, v in enumerate(odd)] + [[None, 1, [9.0] * 6], [2500, None, [9.0] * 6]]
    rows += [[100, 0, rows[100][2]], rows[1], [3000, 8, [0.0] * 6], [3020, 8, [0.0] * 6]]
    return [(*row, 0.5, "x") for row in rows]


def expected(rows: list[tuple], every: int, positives: int, negatives: int) -> set[tuple]:
    kept: dict[int, tuple] = {}
    for vec_id, label, vector, *_ in rows:
        if vec_id is None or label is None or not vector or any(x is None or not abs(x) < 1e5 for x in vector):
            continue
        fixed = [math.floor(256 * x) for x in vector]
        kept[vec_id] = min(kept.get(vec_id, (label, fixed)), (label, fixed))
    found = set()
    for anchor, (label, vector) in kept.items():
        if anchor % every:
            continue
        scored = sorted(
            (-sum(a * b for a, b in zip(vector, other)), vec_id, other_label == label)
            for vec_id, (other_label, other) in kept.items()
            if vec_id != anchor and len(other) == len(vector)
        )
        for positive, positive_id, _ in [s for s in scored if s[2]][:positives]:
            close = [s for s in scored if not s[2] and 80 * -positive <= 100 * -s[0] <= 100 * -positive]
            for rank, (score, negative_id, _) in enumerate(close[:negatives], 1):
                found.add((anchor, positive_id, rank, negative_id, -positive, -score))
    return found


def as_float32(rows):
    import numpy as np

    return [(i, n, v and [None if x is None else float(np.float32(x)) for x in v], *more) for i, n, v, *more in rows]


@pytest.mark.parametrize("small_parts", [False, True])
def test_against_all_rows(spark, monkeypatch, small_parts):
    if small_parts:  # several slabs, groups of anchors and levels of boxes
        for name, size in {"PART_ROWS": 150, "ANCHOR_ROWS": 20, "LEAF_ROWS": 5, "FAN_OUT": 3}.items():
            monkeypatch.setattr(hard_negatives, name, size)
    rows = made_up_vectors(int(small_parts))
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, positives=4, negatives=3).collect()
    want = expected(as_float32(rows), 10, 4, 3)
    assert len(got) == len(want) > 300
    assert {tuple(r) for r in got} == want


def test_boxes_are_pruned():
    import numpy as np
    import pyarrow as pa

    rng = np.random.default_rng(0)
    vectors = (rng.normal(0, 5, (20000, 4)) + 400 * rng.integers(-1, 2, (20000, 4))).astype(np.int32)
    lists = pa.FixedSizeListArray.from_arrays(pa.array(vectors.ravel()), 4).cast(pa.list_(pa.int32()))
    table = pa.table({"id": range(20000), "label": [1] * 20000, "vector": lists, "size": [4] * 20000})
    tree = hard_negatives._pack(table)[4]
    read = []

    class Rows:
        def __getitem__(self, part):
            read.append(part.stop - part.start)
            return tree.vectors[part]

    anchor = np.array([400, 400, -400, 0])
    up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
    most, least = tree.high @ up + tree.low @ down, tree.low @ up + tree.high @ down
    allowed = np.ones(20000, bool)
    [best] = hard_negatives._best_first(tree, Rows(), anchor, most.tolist(), least.tolist(), allowed, -1, [(-(2**62), 2**62)], 5)
    assert [s for s, _ in best] == sorted((tree.vectors @ anchor).tolist(), reverse=True)[:5]
    assert sum(read) < 5000


def test_no_rows(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
