"""Remove long byte strings that occur more than once anywhere in the corpus.

A suffix array of every byte would be many times the corpus. Every string of
``length`` bytes, however, holds an anchor chosen by its content
(``sequences``), and equal strings hold the same one, so only suffixes that
start at an anchor are sorted. Anchors whose whole surroundings occur twice are
settled by counting. The others are brought together by anchor, in tasks of
bounded size, and sorted by the text after and before them; neighbours in these
orders tell how far each repeat reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.llm import sequences as seq
from tableprep.llm.suffix_sorting import longest_repeats
from tableprep.llm.tiles import by_unit, tile_pairs, units
from tableprep.workspace import materialize

K = 32
BLOCK = 1 << 17
#: Sorting is cheap, and larger tiles mean fewer pairs of tiles: two of them hold about 50 MB of text.
TILE_ROWS = 1 << 15
LOWEST_ID = -(2**63)


def remove_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte lying in a ``length``-byte string that also starts elsewhere.

    Texts are UTF-8 bytes, matches stay within a document, overlaps count, and
    strings are judged on the input. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept`` (binary, as
    a cut may fall inside a character).

    A null text is empty. Rows with the same ``doc_id``, or none, and the
    same text are taken as one document, each copy of which is removed; with
    different texts they are different documents.
    ``length`` must be at least 40.
    """
    # A document is known by its id and a hash of its text, as ids can be missing or repeated.
    texts = docs.select(
        F.coalesce("doc_id", F.lit(LOWEST_ID)).cast("long").alias("doc"), F.xxhash64("text").alias("version"), "text"
    )
    anchors = materialize(texts.mapInArrow(_anchors(length), "key long, around long, doc long, version long, pos int"), "anchors")
    contexts = anchors.groupBy("key", "around").agg(F.count("*").alias("n"), F.min(F.struct("doc", "version", "pos")).alias("first"))
    same = anchors.join(contexts.where("n > 1").select("key", "around"), ["key", "around"]).select(
        "doc", "version", "pos", F.lit(length).alias("before"), F.lit(length).alias("after")
    )
    alone = contexts.select("key", "first.*", (F.col("n") == 1).alias("alone"), F.lit(0).alias("level"))
    dealt = (
        tile_pairs(alone, ["key"], "level", 0, TILE_ROWS)
        .groupBy("doc", "version")
        .agg(F.collect_list(F.struct("unit", "pos", "alone")).alias("suffixes"))
    )
    suffixes = texts.join(dealt, ["doc", "version"], "left").where("suffixes is not null").mapInArrow(
        _suffixes(length), "unit long, doc long, version long, pos int, alone boolean, before binary, after binary"
    )
    partial = by_unit(suffixes).mapInArrow(_repeats(length), "doc long, version long, pos int, before int, after int")
    spans = (
        partial.unionByName(same)
        .groupBy("doc", "version")
        .agg(F.collect_list(F.struct("pos", "before", "after")).alias("spans"))
    )
    return (
        texts.join(spans, ["doc", "version"], "left")
        .select("doc", "text", "spans")
        .mapInArrow(_cut(length), "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
        .select(F.expr(f"nullif(doc, {LOWEST_ID})").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")
    )


def _anchors(length: int):
    reach = length - K  # bytes a string can hold before its anchor

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = seq.utf8(batch.column("text"))
            docs, versions = np.asarray(batch.column("doc")), np.asarray(batch.column("version"))
            done = 0
            arrays = (np.frombuffer(t, np.uint8).astype(np.uint64) for t in texts)
            for data, bounds in seq.joined(arrays, BLOCK):
                runs, chosen = seq.window_anchors(data, length, K)
                at = np.unique(chosen[seq.inside(bounds, len(chosen), length)])
                doc = np.searchsorted(bounds, at, "right") - 1
                pos = at - bounds[doc]
                around = np.fromiter(
                    (
                        xxhash.xxh3_64_intdigest(texts[d][max(0, p - reach) : p + length], min(p, reach))
                        for d, p in zip((done + doc).tolist(), pos.tolist())
                    ),
                    np.uint64,
                    len(at),
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(runs[at].view(np.int64)),
                        pa.array(around.view(np.int64)),
                        pa.array(docs[done + doc]),
                        pa.array(versions[done + doc]),
                        pa.array(pos.astype(np.int32)),
                    ],
                    names=["key", "around", "doc", "version", "pos"],
                )
                done += len(bounds) - 1

    return anchors


def _suffixes(length: int):
    names = ["unit", "doc", "version", "pos", "alone", "before", "after"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary(), pa.binary()]
    schema = pa.schema(list(zip(names, kinds)))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for doc, version, text, found in zip(
                *(batch.column(c).to_pylist() for c in ("doc", "version")),
                seq.utf8(batch.column("text")),
                batch.column("suffixes"),
                strict=True,
            ):
                for x in found.as_py():
                    p = x["pos"]
                    before, after = text[max(0, p - length + K) : p][::-1], text[p : p + length]
                    rows.append((x["unit"], doc, version, p, x["alone"], before, after))
                    if len(rows) == 4096:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], schema=schema)
                        rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], schema=schema)

    return suffixes


def _repeats(length: int):
    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for unit in units(batches):
            reach = longest_repeats(unit.column("before").to_pylist(), unit.column("after").to_pylist(), length, K)
            for doc, version, pos, alone, (before, after) in zip(
                *(unit.column(c).to_pylist() for c in ("doc", "version", "pos", "alone")), reach, strict=True
            ):
                if alone and after:
                    out.append((doc, version, pos, before, after))
            if len(out) >= 4096:
                yield _spans(out)
                out = []
        if out:
            yield _spans(out)

    return repeats


def _spans(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["doc", "version", "pos", "before", "after"]
    )


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, runs, kept = [], [], [], []
            for text, spans in zip(seq.utf8(batch.column("text")), batch.column("spans"), strict=True):
                gone = n_runs = 0
                if spans.is_valid:
                    pos, before, after = (x.to_numpy().astype(np.int64) for x in spans.values.flatten())
                    # Surroundings cut off by the text's ends are shorter than they claim.
                    start, end = np.maximum(pos - np.minimum(before, length - K), 0), np.minimum(pos + after, len(text))
                    real = end - start >= length
                    mask = seq.covered(start[real], end[real], len(text))
                    gone = int(mask.sum())
                    n_runs = int(np.count_nonzero(np.diff(mask.astype(np.int8), prepend=0) == 1))
                totals.append(len(text))
                removed.append(gone)
                runs.append(n_runs)
                kept.append(np.frombuffer(text, np.uint8)[~mask].tobytes() if gone else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), *(pa.array(x, pa.int64()) for x in (totals, removed, runs)), pa.array(kept, pa.binary())],
                names=["doc", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return cut
