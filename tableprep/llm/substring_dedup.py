"""Remove long word sequences that already occur earlier in the corpus.

The corpus is a sparse De Bruijn graph. Its edges are runs of ``K`` words,
sampled so that every window of ``window`` words holds at least one
(``sequences``). An edge's *path* is all the text that any window around the
edge can reach. Where every occurrence of an edge continues along the same
path, the graph does not branch there: the path is compacted into one row that
names its first source coordinates, and a join tells every other occurrence
that its windows are copies. Only around branching edges, where copies differ
nearby, are single windows hashed and compared at their source coordinates.

Steps, as Spark jobs: store the edges; find where each occurs first and whether
it branches; compare the windows around branches; cut the copied words. An edge
is followed through its occurrences in one sorted pass, which a very frequent
edge would hold up. Those edges, found on a sample, are aggregated on the map
side and joined by broadcast instead, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.llm import sequences as seq
from tableprep.workspace import materialize

K = 5
#: An occurrence whose windows all occur earlier, and one whose windows must be compared singly.
COPY, BRANCH = 1, 2
CHECK_MULTIPLIER = 0xD6E8FEB86659FD93
LOWEST_ID = -(2**63)
#: Edges are frequent from this share of all of them, so there are at most as many as its inverse.
FREQUENT = 1 / 20_000
#: Frequent edges are looked for in about this many occurrences.
SAMPLE = 2_000_000


class WordHashes(dict):
    """Cache of word hashes that starts afresh when it has grown large."""

    LIMIT = 400_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Cut every word lying in ``window`` consecutive words that also start earlier.

    Earlier means a smaller ``doc_id``, or an earlier position of the same
    document; windows are judged on the input. Words are what ASCII white
    space separates. Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept`` (the kept words joined by one space); other columns are ignored.

    A null text has no words. A null ``doc_id`` counts as the smallest id.
    Rows with the same ``doc_id``, or none, and the same text are taken as one
    document: they get the same result and are not copies of each other. With
    different texts they are different documents, ordered by a hash of the text.
    An empty table gives an empty result.
    """
    texts = _told_apart(docs)
    marks = _marks(texts, window)
    # Both joins below read the same columns, so that Spark shuffles the texts once.
    windows = (
        texts.join(marks, ["doc", "version"], "left")
        .where("marks is not null")
        .select("doc", "version", "text", "marks")
        .mapInArrow(_branch_windows(window), "hash long, check int, doc long, version long, pos int")
    )
    firsts = (
        windows.groupBy("hash", "check")
        .agg(F.min(F.struct("doc", "version", "pos")).alias("first"))
        .groupBy(F.col("first.doc").alias("doc"), F.col("first.version").alias("version"))
        .agg(F.collect_list("first.pos").alias("firsts"))
    )
    return (
        texts.join(marks, ["doc", "version"], "left")
        .join(firsts, ["doc", "version"], "left")
        .select("doc", "text", "marks", "firsts")
        .mapInArrow(_cut(window), "doc long, n_words long, n_removed long, kept string")
        .select(F.expr(f"nullif(doc, {LOWEST_ID})").alias("doc_id"), "n_words", "n_removed", "kept")
    )


def _told_apart(docs: DataFrame) -> DataFrame:
    """``doc``, ``version`` and ``text``: the version is a hash of the text where the id alone does not name a document.

    Elsewhere it is 0, which takes next to no room when millions of edges are shuffled.
    """
    texts = docs.select("doc_id", "text")
    repeated = materialize(
        texts.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("again")),
        "repeated-ids",
    )
    own = F.when(F.col("doc_id").isNull() | F.col("again"), F.xxhash64("text")).otherwise(0)
    return texts.join(repeated, "doc_id", "left").select(
        F.coalesce("doc_id", F.lit(LOWEST_ID)).cast("long").alias("doc"), own.alias("version"), "text"
    )


def _marks(texts: DataFrame, window: int, frequent: float = FREQUENT) -> DataFrame:
    """Per document, the repeated edges in it: array of pos * 4 + COPY or BRANCH."""
    edges = materialize(texts.mapInArrow(_edges(window), "edge long, path long, doc long, version long, pos int"), "edges")
    total = max(edges.count(), 1)
    share = min(1.0, SAMPLE / total)
    sampled = edges.select("edge").sample(share, seed=1).groupBy("edge").count()
    hot = materialize(sampled.where(F.col("count") > max(frequent * share * total, 1)).select("edge"), "frequent-edges")
    place = F.struct("doc", "version", "pos", "path")

    occurrences = Window.partitionBy("edge").orderBy("doc", "version", "pos")
    every = occurrences.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    followed = edges.join(F.broadcast(hot), "edge", "left_anti").select(
        "doc",
        "version",
        "pos",
        "path",
        F.struct(*[F.first(c).over(every).alias(c) for c in ("doc", "version", "pos", "path")]).alias("first"),
        F.min("path").over(every).alias("low"),
        F.max("path").over(every).alias("high"),
        F.count("*").over(every).alias("n"),
    )
    often = edges.join(F.broadcast(hot), "edge")
    known = often.groupBy("edge").agg(
        F.min(place).alias("first"), F.min("path").alias("low"), F.max("path").alias("high"), F.count("*").alias("n")
    )
    often = often.join(F.broadcast(known), "edge").select(followed.columns)
    return (
        followed.unionByName(often)
        .where("n > 1")
        .select("doc", "version", (F.col("pos").cast("long") * 4 + _state()).alias("mark"))
        .where("mark is not null")
        .groupBy("doc", "version")
        .agg(F.collect_list("mark").alias("marks"))
    )


def _state() -> Column:
    """COPY, BRANCH or null (nothing to do) for an occurrence of a repeated edge."""
    is_first = F.expr("first.doc = doc and first.version = version and first.pos = pos")
    unbranched = F.expr("low = high and low <> 0")
    return (
        F.when(is_first & unbranched, None)
        .when(~is_first & (F.col("path") != 0) & (F.col("path") == F.col("first.path")), COPY)
        .otherwise(BRANCH)
    )


def _edges(window: int):
    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        before = window - K  # words a window can reach before its edge
        for batch in batches:
            docs, versions = np.asarray(batch.column("doc")), np.asarray(batch.column("version"))
            done = 0
            for words, bounds in seq.joined(hashes.of(t.split()) for t in seq.utf8(batch.column("text"))):
                first = done
                done += len(bounds) - 1
                runs, anchors = seq.window_anchors(words, window, K)
                at = np.unique(anchors[seq.inside(bounds, len(anchors), window)])
                if not len(at):
                    continue
                doc = np.searchsorted(bounds, at, "right") - 1
                reach = seq.rolling(words, before + window)
                whole = (at - before >= bounds[doc]) & (at + window <= bounds[doc + 1])
                path = np.zeros(len(at), np.uint64)
                path[whole] = reach[at[whole] - before] | np.uint64(1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(runs[at].view(np.int64)),
                        pa.array(path.view(np.int64)),
                        pa.array(docs[first + doc]),
                        pa.array(versions[first + doc]),
                        pa.array((at - bounds[doc]).astype(np.int32)),
                    ],
                    names=["edge", "path", "doc", "version", "pos"],
                )

    return edges


def _states(marks: list[int] | None, n: int) -> np.ndarray:
    """State of each word position of a document that is an edge with a mark."""
    states = np.zeros(n, np.int8)
    if marks:
        at = np.asarray(marks, np.int64)
        at = at[at >> 2 < n]
        states[at >> 2] = at & 3
    return states


def _branch_windows(window: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for doc, version, text, marks in zip(
                *(batch.column(c).to_pylist() for c in ("doc", "version")),
                seq.utf8(batch.column("text")),
                batch.column("marks"),
                strict=True,
            ):
                marks = marks.values.to_numpy()
                if not (marks & 3 == BRANCH).any():
                    continue
                words = hashes.of(text.split())
                _, anchors = seq.window_anchors(words, window, K)
                at = np.flatnonzero(_states(marks.tolist(), len(words))[anchors] == BRANCH)
                if not len(at):
                    continue
                digest = seq.rolling(words, window)[at]
                check = seq.rolling(words, window, CHECK_MULTIPLIER)[at]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(digest.view(np.int64)),
                        pa.array((check >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                        pa.array(np.full(len(at), doc, np.int64)),
                        pa.array(np.full(len(at), version, np.int64)),
                        pa.array(at.astype(np.int32)),
                    ],
                    names=["hash", "check", "doc", "version", "pos"],
                )

    return windows


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, marks, firsts in zip(
                seq.utf8(batch.column("text")),
                batch.column("marks").to_pylist(),
                batch.column("firsts").to_pylist(),
                strict=True,
            ):
                words = text.split()
                totals.append(len(words))
                gone = 0
                if marks and len(words) >= window:
                    _, anchors = seq.window_anchors(hashes.of(words), window, K)
                    state = _states(marks, len(words))[anchors]
                    copy = state == COPY
                    new = np.zeros(len(anchors), bool)
                    if firsts:
                        at = np.asarray(firsts)
                        new[at[at < len(new)]] = True
                    copy |= (state == BRANCH) & ~new
                    starts = np.flatnonzero(copy)
                    mask = seq.covered(starts, starts + window, len(words))
                    gone = int(mask.sum())
                    if gone:
                        words = list(compress(words, ~mask))
                removed.append(gone)
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc"),
                    pa.array(totals, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                names=["doc", "n_words", "n_removed", "kept"],
            )

    return cut
