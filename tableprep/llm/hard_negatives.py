"""Mine hard negatives: rows of another label that score almost as high as a true match.

Training pairs of an anchor and a positive teach most when the negatives
beside them are close, but not closer than the positive. Scores are inner
products of vectors in fixed-point numbers, so they are exact and do not
depend on the order of summation.

The vectors are packed into R-trees by sort-tile-recursive packing: slabs along
one coordinate form the parts that tasks index, and each task goes on cutting
its part along further coordinates. The smallest box around some rows bounds each
coordinate, and with it the inner product with an anchor. A queue opens the
boxes of highest bound first and leaves out those that no open score window
reaches.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.llm.indexed_search import search_parts
from tableprep.workspace import materialize

PART_ROWS = 65536
ANCHOR_ROWS = 32768  # anchors that share one reading of all parts
LEAF_ROWS = 256
FAN_OUT = 16
PACKED_COORDINATES = 3
LARGEST = 2**26  # products of up to 2,048 components then fit in 63 bits
ANY_SCORE = 2**62

FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    lowest: int = 80,
    highest: int = 100,
    scale: int = 256,
) -> DataFrame:
    """Negatives for the anchors in ``vectors(vec_id, label, embedding)``.

    ``anchors`` is a condition on ``vec_id`` and ``label``. The positives of an
    anchor are the best ``positives`` other rows of its label. For each
    of them, the best ``negatives`` rows of other labels whose score is from
    ``lowest`` to ``highest`` percent of the positive's are returned, fewer if
    there are fewer: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. Equal scores are
    ordered by id. A positive with a negative score has no such row.

    Components are multiplied by ``scale`` and rounded down. Rows take no part
    if their id, label or vector is null, or a component is null, not finite or
    2**26 or more after scaling. Vectors of different lengths are not compared.
    Rows that share an id count as one, that of smallest label and vector.
    Other columns are ignored, and an empty table gives no rows.
    """
    components = F.col("embedding").cast("array<double>")
    usable = F.forall(components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < LARGEST)) & (F.size(components) > 0)
    fixed = F.transform(components, lambda x: F.floor(x * scale).cast("int"))
    rows = (
        vectors.where(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.min(F.struct("label", fixed.alias("vector"))).alias("row"))
        .select("id", "row.*")
    )
    rows = materialize(rows, "vectors")
    slabs = max(1, math.ceil(rows.count() / PART_ROWS))
    packed = materialize(
        rows.repartitionByRange(slabs, F.size("vector"), F.col("vector")[0], "id").select(
            "*", F.size("vector").alias("size"), F.spark_partition_id().alias("slab")
        ),
        "vector-slabs",
    )
    chosen = packed.withColumn("vec_id", F.col("id")).where(anchors).select("id", "label", "vector", "size")
    groups = max(1, math.ceil(chosen.count() / ANCHOR_ROWS))
    slab_sizes = packed.select("slab", "size").distinct()
    part = (F.col("slab") * groups + F.col("group")).cast("long").alias("part")
    indexed = packed.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).select(part, "id", "label", "vector", "size")

    def find(wanted: DataFrame, same_label: bool, count: int) -> DataFrame:
        """The best ``count`` rows for each wanted positive, or of the anchor's label."""
        dealt = wanted.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups))).join(slab_sizes, "size")
        found = search_parts(
            indexed,
            dealt.select(part, "id", "label", "vector", "size", "wanted"),
            _pack,
            _searcher(same_label, count, lowest, highest),
            FOUND,
        )
        best_first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count)

    no_window = F.lit(None).cast("array<struct<id: long, score: long>>")
    matches = find(chosen.withColumn("wanted", no_window), same_label=True, count=positives)
    wanted = matches.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("wanted"))
    pairs = materialize(chosen.join(wanted, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    return find(pairs, same_label=False, count=negatives).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


@dataclass
class _Tree:
    """Boxes of all levels, leaves first. Box ``i`` covers rows or boxes ``first[i]`` to ``last[i] - 1``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first: list[int]
    last: list[int]
    leaves: int


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([c.flatten().to_numpy().reshape(-1, size) for c in chunks])


def _pack(rows: pa.Table) -> dict[int, _Tree]:
    """One tree for each length of vector."""
    sizes = rows.column("size").to_numpy()
    return {int(size): _pack_equal(rows.filter(pa.array(sizes == size)), int(size)) for size in np.unique(sizes)}


def _pack_equal(rows: pa.Table, size: int) -> _Tree:
    vectors = _matrix(rows.column("vector"), size)
    widest = np.argsort(-vectors.std(axis=0), kind="stable")[:PACKED_COORDINATES]
    leaves = list(_tiles(vectors, np.arange(len(vectors)), list(widest)))
    order = np.concatenate(leaves)
    vectors = vectors[order]
    ends = np.cumsum([len(leaf) for leaf in leaves])
    first, last = [0, *ends[:-1].tolist()], ends.tolist()
    low, high = [np.minimum.reduceat(vectors, first)], [np.maximum.reduceat(vectors, first)]
    done = 0
    while len(low[-1]) > 1:
        starts = np.arange(0, len(low[-1]), FAN_OUT)
        first += (done + starts).tolist()
        last += (done + np.append(starts[1:], len(low[-1]))).tolist()
        done += len(low[-1])
        low.append(np.minimum.reduceat(low[-1], starts))
        high.append(np.maximum.reduceat(high[-1], starts))
    return _Tree(
        rows.column("id").to_numpy()[order],
        np.array(rows.column("label").to_pylist())[order],
        vectors,
        np.concatenate(low),
        np.concatenate(high),
        first,
        last,
        len(leaves),
    )


def _tiles(vectors: np.ndarray, rows: np.ndarray, coordinates: list[int]) -> Iterator[np.ndarray]:
    """Rows of one leaf after another: slabs along the first coordinate, each cut along the next ones."""
    leaves = math.ceil(len(rows) / LEAF_ROWS)
    if leaves <= 1 or not coordinates:
        for at in range(0, len(rows), LEAF_ROWS):
            yield rows[at : at + LEAF_ROWS]
        return
    slabs = math.ceil(leaves ** (1 / len(coordinates)))
    step = math.ceil(leaves / slabs) * LEAF_ROWS
    rows = rows[np.argsort(vectors[rows, coordinates[0]], kind="stable")]
    for at in range(0, len(rows), step):
        yield from _tiles(vectors, rows[at : at + step], coordinates[1:])


def _searcher(same_label: bool, count: int, lowest: int, highest: int):
    def search(trees: dict[int, _Tree], anchors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = anchors.column("size").to_numpy()
        found: list[tuple] = []
        for size in np.unique(sizes):
            tree = trees.get(int(size))
            if tree is None:
                continue
            mine = anchors.filter(pa.array(sizes == size))
            vectors = _matrix(mine.column("vector"), int(size))
            largest = int(np.abs(vectors).max()) * int(max(-tree.low.min(), tree.high.max(), 1))
            # Floating-point products are faster, and exact below 2**53.
            kind = np.float64 if largest * int(size) < 2**53 else np.int64
            rows, low, high = (x.astype(kind) for x in (tree.vectors, tree.low, tree.high))
            vectors = vectors.astype(kind)
            up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
            most, least = up @ high.T + down @ low.T, up @ low.T + down @ high.T
            for i, (anchor, label, wanted) in enumerate(
                zip(*(mine.column(c).to_pylist() for c in ("id", "label", "wanted")))
            ):
                if wanted is None:
                    wanted, windows = [{"id": None, "score": None}], [(-ANY_SCORE, ANY_SCORE)]
                else:
                    windows = [(-(-lowest * w["score"] // 100), highest * w["score"] // 100) for w in wanted]
                allowed = (tree.labels == label) if same_label else (tree.labels != label)
                best = _best_first(tree, rows, vectors[i], most[i].tolist(), least[i].tolist(), allowed, anchor, windows, count)
                found += [(anchor, w["id"], w["score"], n, s) for w, rows_of in zip(wanted, best) for s, n in rows_of]
        names = ["anchor_id", "positive_id", "positive_score", "id", "score"]
        columns = zip(*found) if found else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return search


def _best_first(
    tree: _Tree,
    rows: np.ndarray,
    vector: np.ndarray,
    most: list,
    least: list,
    allowed: np.ndarray,
    anchor: int,
    windows: list[tuple[int, int]],
    count: int,
) -> list[list[tuple[int, int]]]:
    """The best ``count`` allowed (score, id) within each window of scores."""
    best: list[list[tuple[int, int]]] = [[] for _ in windows]
    # A window takes scores from its floor up: its lower end, or the score of its last row once it is full.
    floors, tops = [low for low, _ in windows], [high for _, high in windows]
    root = len(tree.first) - 1
    queue = [(-most[root], root)]
    while queue:
        bound, box = heapq.heappop(queue)
        if -bound < min(floors):
            break
        if not any(-bound >= floor and least[box] <= top and floor <= top for floor, top in zip(floors, tops)):
            continue
        first, last = tree.first[box], tree.last[box]
        if box >= tree.leaves:
            for child in range(first, last):
                heapq.heappush(queue, (-most[child], child))
            continue
        scores = rows[first:last] @ vector
        near = np.flatnonzero(allowed[first:last] & (scores >= min(floors)) & (scores <= max(tops)))
        if not len(near):
            continue
        scores, ids = scores[near], tree.ids[first:last][near]
        for w, top in enumerate(tops):
            fits = (scores >= floors[w]) & (scores <= top) & (ids != anchor)
            if fits.any():
                new = list(zip(scores[fits].astype(np.int64).tolist(), ids[fits].tolist()))
                best[w] = heapq.nsmallest(count, best[w] + new, key=lambda found: (-found[0], found[1]))
                if len(best[w]) == count:
                    floors[w] = best[w][-1][0]
    return best

