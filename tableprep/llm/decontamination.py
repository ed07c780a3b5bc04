"""Find training documents that hold benchmark items.

The benchmark is indexed; every passage of every training document is a query.
Block-max WAND returns all items that score above a threshold, and an item is
reported if the passage really holds its question and its answer.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.llm.bm25 import Index, words_of
from tableprep.workspace import materialize

SHINGLE = 5
#: Benchmark words indexed at a time. A larger benchmark is searched in several passes.
INDEX_WORDS = 2_000_000
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """The words of an item before its last sentence, and those of the last sentence."""
    parts = [w for w in map(words_of, SENTENCE_END.split(text)) if w]
    return [w for p in parts[:-1] or parts for w in p], parts[-1] if parts else []


def _shingles(words: list[str], n: int) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}


class Matcher:
    """Looks for the items of one index in documents.

    An item is sought in passages of twice its own length, rounded up to a
    power of two, so the other items have no say in where it is found.
    Passages overlap by half, so one of them holds any copy whole.
    """

    def __init__(
        self, items: list[tuple[int, str]], statistics: tuple[dict[str, int], int, float] | None, score: float, overlap: float
    ) -> None:
        words = [words_of(text) for _, text in items]
        self.ids = [i for i, _ in items]
        self.index = Index(words, statistics)
        needed = self.index.needed(score)
        self.rows = {w: row for row, w in enumerate(needed)}
        self.first = np.concatenate([[0], np.cumsum([len(x) for x in needed.values()])]).astype(np.int64)
        self.item = np.array([i for x in needed.values() for i, _ in x], np.int64)
        self.share = np.array([s for x in needed.values() for _, s in x], np.float64)
        self.score, self.overlap = score, overlap
        self.parts = [
            [(min(SHINGLE, len(p)), _shingles(p, SHINGLE)) for p in question_and_answer(text)] for _, text in items
        ]
        #: Half the length of each item's passages.
        self.half = np.array([1 << (len(w) - 1).bit_length() for w in words], np.int64)

    def matches(self, texts: list[str | None]) -> list[dict[int, tuple[float, float, float]]]:
        """For each text, item_id: (score, question overlap, answer overlap) of its best passage."""
        found: list[dict[int, tuple[float, float, float]]] = [{} for _ in texts]
        documents = [words_of(text) for text in texts]
        for doc, start, half in self._promising(documents):
            passage = documents[doc][start : start + 2 * half]
            for i, score in self.index.search(set(passage), self.score):
                if self.half[i] != half:
                    continue
                held = tuple(len(x & _shingles(passage, n)) / len(x) for n, x in self.parts[i])
                if min(held) >= self.overlap:
                    best = found[doc].get(self.ids[i], (0.0, 0.0, 0.0))
                    found[doc][self.ids[i]] = max(best, (score, *held))
        return found

    def _promising(self, documents: list[list[str]]) -> list[tuple[int, int, int]]:
        """(document, first word, half length) of the passages that some item's score bound lets through.

        Sums the bounds of each item over every half passage at once; a
        passage is two halves that follow each other.
        """
        # Documents are laid out in a row, each from a multiple of every half length, with an empty half in between.
        widest = int(self.half.max())
        starts = np.concatenate([[0], np.cumsum([(len(words) // widest + 2) * widest for words in documents])])
        places, rows = [], []
        for start, words in zip(starts.tolist(), documents):
            row = np.fromiter(map(self.rows.get, words, repeat(-1)), np.int64, len(words))
            at = np.flatnonzero(row >= 0)
            places.append(start + at)
            rows.append(row[at])
        place, row = np.concatenate(places), np.concatenate(rows)
        count = self.first[row + 1] - self.first[row]
        posting = np.arange(count.sum()) + np.repeat(self.first[row] - np.cumsum(count) + count, count)
        item = self.item[posting]
        span = int(starts[-1]) + 1
        key, at = np.unique(item * span + np.repeat(place, count) // self.half[item], return_inverse=True)
        bound = np.bincount(at, self.share[posting], len(key))
        after = np.minimum(np.arange(1, len(key) + 1), max(0, len(key) - 1))
        both = bound + np.where(key[after] == key + 1, bound[after], 0.0)
        item, number = np.divmod(key[both >= 1 - 1e-9], span)
        half = self.half[item]
        passages = np.unique(np.stack([number * half, half]), axis=1)
        docs = np.searchsorted(starts, passages[0], "right") - 1
        return list(zip(docs.tolist(), (passages[0] - starts[docs]).tolist(), passages[1].tolist()))


def _matchers(benchmark: DataFrame, score: float, overlap: float) -> Iterator[Matcher]:
    """Matchers that together cover the benchmark, each of a bounded number of words.

    Word frequencies and the mean length are those of the whole benchmark, so
    scores do not depend on how it is divided.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.array([words_of(t) for t in batch.column("text").to_pylist()], pa.list_(pa.string()))
            yield batch.append_column("words", words)

    items = materialize(
        benchmark.select(F.col("item_id").cast("long"), "text")
        .where("text is not null")
        .distinct()
        .mapInArrow(split, "item_id long, text string, words array<string>")
        .where(F.size("words") > 0),
        "benchmark",
    )
    size = items.agg(F.count("*").alias("items"), F.sum(F.size("words")).alias("words")).first()
    if not size["items"]:
        return
    parts = size["words"] // INDEX_WORDS + 1
    held = items.select(F.explode(F.array_distinct("words")).alias("word"), F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)).alias("part"))
    frequencies = held.groupBy("word").agg(F.count("*").alias("n"), F.collect_set("part").alias("parts"))
    if parts > 1:
        frequencies = materialize(frequencies, "benchmark-words")
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select("item_id", "text").collect()
        if rows:
            counts = {r["word"]: r["n"] for r in frequencies.where(F.array_contains("parts", F.lit(part).cast("long"))).collect()}
            ordered = sorted(((r.item_id, r.text) for r in rows), key=lambda x: (x[0] is None, x))
            yield Matcher(ordered, (counts, size["items"], size["words"] / size["items"]), score, overlap)


def _in_parts(matcher: Matcher, batch: pa.RecordBatch) -> Iterator[dict]:
    """The matches of a batch's texts, a few hundred at a time."""
    for at in range(0, batch.num_rows, 256):
        yield from matcher.matches(batch.column("text")[at : at + 256].to_pylist())


def _task(matcher: Matcher, run: Callable) -> Callable:
    shared = matcher

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield run(shared, batch)

    return task


def find_leaks(docs: DataFrame, benchmark: DataFrame, score: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """Benchmark items found in documents, one row for each document and item.

    ``score`` is the least share of an item's own BM25 score that a passage
    must reach, ``overlap`` the least share of the five-word shingles of its
    question and of its answer (the last sentence) that the passage must hold.
    Case and punctuation are ignored. Returns ``doc_id``, ``item_id``,
    ``score``, ``question_overlap`` and ``answer_overlap``.

    Null and wordless texts match nothing, on either side. Repeated documents
    are each reported. An empty benchmark gives an empty result.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    kinds = [pa.int64(), pa.int64(), *[pa.float64()] * 3]

    def run(matcher: Matcher, batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [
            (doc, item, *found)
            for doc, items in zip(batch.column("doc_id").to_pylist(), _in_parts(matcher, batch))
            for item, found in items.items()
        ]
        columns = zip(*rows) if rows else [[]] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=[f.split()[0] for f in schema.split(", ")]
        )

    found = docs.sparkSession.createDataFrame([], schema)
    for matcher in _matchers(benchmark, score, overlap):
        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(_task(matcher, run), schema))
    return found


def remove_leaks(docs: DataFrame, benchmark: DataFrame, score: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """The documents, with all their columns, in which ``find_leaks`` finds nothing."""

    def run(matcher: Matcher, batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array([not items for items in _in_parts(matcher, batch)], pa.bool_()))

    for matcher in _matchers(benchmark, score, overlap):
        docs = docs.mapInArrow(_task(matcher, run), docs.schema)
    return docs
