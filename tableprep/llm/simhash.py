"""Near-duplicate documents by SimHash fingerprints compared exactly in tiles.

Two fingerprints at most ``radius`` bits apart agree on at least one of
``radius + 1`` bands of their bits, so only fingerprints that share a band are
brought together. Within a band's bucket they are compared exactly, with numpy
exclusive-or and bit counts, in tiles of one population count each: tiles whose
counts differ by more than the radius cannot match and are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.llm import sequences as seq
from tableprep.llm.components import connected_components
from tableprep.llm.tiles import by_unit, tile_pairs, units
from tableprep.workspace import materialize

SEED = 42
TILE_ROWS = 4096
#: Shingles whose bits are counted at once.
BLOCK = 1 << 14
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle - 1 :].tolist() or [len(line)]
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), BLOCK):
        hashes = np.array(
            [digest(line[a:b], SEED) for a, b in zip(first[at : at + BLOCK], last[at : at + BLOCK])], np.uint64
        )
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64
        )
    return int(sum(1 << i for i in np.flatnonzero(2 * ones > len(last)).tolist()))


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a 64-bit integer) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in seq.utf8(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(prints.view(np.int64))],
                names=["doc_id", "fingerprint"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest
    ``doc_id`` of the group. Texts without words, null ones included, have
    fingerprint zero and link like any other. Repeated rows stay repeated.
    A null ``doc_id`` is never the smallest unless its group has no other.
    """
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low"))
    groups = connected_components(close_fingerprints(distinct.select("fingerprint"), radius))
    grouped = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "low", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = grouped.groupBy("component").agg(F.min("low").alias("component_id"))
    named = grouped.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def close_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``radius`` bits apart.

    A group of k close fingerprints gives k - 1 links per comparison, not all
    its pairs.
    """
    edges = [round(i * 64 / (radius + 1)) for i in range(radius + 2)]
    bands = [
        F.struct(
            F.lit(i).alias("band"),
            F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << (high - low)) - 1).alias("bits"),
        )
        for i, (low, high) in enumerate(zip(edges, edges[1:]))
    ]
    rows = distinct.select("fingerprint", F.explode(F.array(*bands)).alias("b")).select(
        "fingerprint", "b.*", F.bit_count("fingerprint").alias("ones")
    )
    pairs = tile_pairs(rows, ["band", "bits"], "ones", radius, TILE_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches):
            a, b = close_links(
                unit.column("fingerprint").to_numpy().view(np.uint64), unit.column("side").to_numpy(), radius
            )
            if len(a):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"]
                )

    return by_unit(pairs.select("unit", "side", "fingerprint")).mapInArrow(run, "a long, b long")


def close_links(prints: np.ndarray, side: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the rows of one comparison wherever two are close.

    Walks each group from its first row: a row is compared with the rows that
    no group has reached yet, so a dense group costs few comparisons.
    """
    links_a, links_b = [], []
    rest, rest_side = prints, side
    while len(rest):
        todo, rest, rest_side = [(rest[0], rest_side[0])], rest[1:], rest_side[1:]
        while todo and len(rest):
            at, own = todo.pop()
            near = np.bitwise_count(rest ^ at) <= radius
            if own != 2:
                near &= rest_side != own
            if near.any():
                found = rest[near]
                links_a.append(np.full(len(found), at))
                links_b.append(found)
                todo += zip(found, rest_side[near])
                rest, rest_side = rest[~near], rest_side[~near]
    if not links_a:
        return prints[:0], prints[:0]
    return np.concatenate(links_a), np.concatenate(links_b)
