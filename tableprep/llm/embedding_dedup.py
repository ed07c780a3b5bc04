"""Near-duplicate embeddings by random-hyperplane hashing and exact cosines.

The signs of a vector's products with random hyperplanes form its key in each
of several hash tables; similar vectors share a key in at least one table with
high probability. Vectors that share a key are compared exactly, in double
precision. Equal vectors are compared once and counted as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.llm.components import connected_components
from tableprep.llm.tiles import by_unit, tile_pairs, units
from tableprep.workspace import materialize

TILE_ROWS = 1024


def hyperplane_keys(vectors: np.ndarray, tables: int, bits: int, seed: int) -> np.ndarray:
    """One integer key of ``bits`` sign bits for each vector and table."""
    planes = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((vectors.shape[1], tables * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return (signs * (1 << np.arange(bits))).sum(axis=2).astype(np.int32)


def link_similar(
    vectors: DataFrame, threshold: float = 0.95, tables: int = 16, bits: int = 12, seed: int = 7
) -> DataFrame:
    """Link all found pairs of ``vectors(vec_id, embedding)`` with a cosine of ``threshold`` or more.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable by links) and ``kept``
    (whether that is the vector's own id). No pair below the threshold is
    linked. A pair at a cosine of 0.95 is found with a probability of 99.5 %
    under the default ``tables`` and ``bits``, a closer one more surely.

    Vectors that are null, empty or zero, or hold a null, NaN or infinite
    component link with nothing, and vectors of different lengths never link.
    Repeated rows count as vectors of their own.
    """
    embedding = F.col("embedding").cast("array<double>")
    sound = (
        F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(embedding, lambda x: x != 0)
    )
    keyed = materialize(
        vectors.select("vec_id", "embedding", F.coalesce(sound, F.lit(False)).alias("sound")).select(
            "vec_id",
            F.when(F.col("sound"), F.xxhash64("embedding")).alias("k1"),
            F.when(F.col("sound"), F.xxhash64(F.lit(seed), "embedding")).alias("k2"),
            F.when(F.col("sound"), F.col("embedding").cast("array<double>")).alias("embedding"),
        ),
        "embeddings",
    )
    distinct = (
        keyed.where("k1 is not null")
        .groupBy("k1", "k2")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    )
    hashed = materialize(
        distinct.mapInArrow(
            _hash(tables, bits, seed), "k1 long, k2 long, id long, copies long, embedding array<double>, keys array<int>"
        ),
        "embedding-keys",
    )
    rows = hashed.select(
        "id", "copies", "embedding", "keys", F.size("embedding").alias("size"), F.posexplode("keys").alias("table", "key")
    ).withColumn("level", F.lit(0))
    pairs = by_unit(tile_pairs(rows, ["table", "key", "size"], "level", 0, TILE_ROWS))
    found = materialize(pairs.mapInArrow(_compare(threshold), "id long, low long, links long"), "embedding-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (
        hashed.select("k1", "k2", "id", "copies")
        .join(links, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "k1",
            "k2",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    alone = keyed.where("k1 is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = keyed.where("k1 is not null").select("vec_id", "k1", "k2").join(named, ["k1", "k2"])
    return (
        linked.select("vec_id", "n_links", "component_id")
        .unionByName(alone)
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows scaled to length one."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _hash(tables: int, bits: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                keys = hyperplane_keys(_matrix(part.column("embedding")), tables, bits, seed)
                lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * tables, keys.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "keys"])

    return run


def _compare(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches):
            unit = unit.combine_chunks()
            rows = _matrix(unit.column("embedding").chunk(0))
            close = rows @ rows.T >= threshold
            np.fill_diagonal(close, False)
            side = unit.column("side").to_numpy()
            if side[0] != 2:
                close &= side[:, None] != side
            a, b = np.nonzero(close)
            if not len(a):
                continue
            ids, copies = unit.column("id").to_numpy(), unit.column("copies").to_numpy()
            keys = unit.column("keys").chunk(0).flatten().to_numpy().reshape(len(ids), -1)
            table = unit.column("table")[0].as_py()
            links = np.zeros(len(ids), np.int64)
            for at in range(0, len(a), 1 << 18):  # a pair counts in the first table that it shares
                i, j = a[at : at + (1 << 18)], b[at : at + (1 << 18)]
                new = ~(keys[i, :table] == keys[j, :table]).any(axis=1)
                np.add.at(links, i[new], copies[j[new]])
            low = _lowest(ids, a, b)
            linked = np.unique(a)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[linked]) for x in (ids, low, links)], names=["id", "low", "links"]
            )

    return run


def _lowest(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest id that each row reaches over the links between rows ``a`` and ``b``."""
    low = ids.copy()
    while True:
        before = low.copy()
        np.minimum.at(low, a, before[b])
        if (low == before).all():
            return low
