"""Language identification with language-bitmask n-gram filters.

One Bloom filter per language, bit-sliced: a slot holds one bit for each
language, so a single lookup of an n-gram returns every language that contains
it. A text's language is the one whose filter knows most of its n-grams, after
subtracting the lookups that would succeed by chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.llm import sequences as seq

N = 4
HASHES = 3
UNKNOWN = "und"
#: N-grams looked up at a time, so that memory does not grow with the texts.
PIECE = 1 << 20
LETTER = re.compile(r"[^\W\d_]")
#: ASCII letters in lower case and all bytes of other letters; the rest separates words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def grams(text: bytes) -> Iterator[np.ndarray]:
    """The text's runs of ``N`` bytes as integers, words set off by spaces, at most ``PIECE`` at a time."""
    letters = np.frombuffer(b" " + text.translate(FOLD) + b" ", np.uint8)
    for at in range(0, max(1, len(letters) - N + 1), PIECE):
        data = letters[at : at + PIECE + N - 1].astype(np.uint64)
        runs = data[: 1 - N]
        for i in range(1, N):
            runs = runs << np.uint64(8) | data[i : len(data) - N + 1 + i]
        yield runs


def distinct_grams(text: bytes) -> np.ndarray:
    return reduce(np.union1d, map(np.unique, grams(text)))


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows with up to ``PIECE`` bytes of ``text`` together, or a single longer one."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
    start = held = 0
    for row, size in enumerate(sizes.tolist()):
        if row > start and held + size > PIECE:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    yield batch.slice(start)


class LanguageFilters:
    """Slots whose entries are bitmasks over ``languages``, in one table for every 64 of them."""

    def __init__(self, languages: list[str], slots: int = 1 << 20) -> None:
        self.languages = languages
        self.tables = np.zeros((-(-len(languages) // 64), slots), np.uint64)

    def _slots(self, values: np.ndarray) -> Iterator[np.ndarray]:
        mixed = seq.mix(values + np.uint64(1))
        for i in range(HASHES):
            yield (mixed >> np.uint64(21 * i)) % np.uint64(self.tables.shape[1])

    def add(self, language: int, values: np.ndarray) -> None:
        for slots in self._slots(values):
            np.bitwise_or.at(self.tables[language // 64], slots, np.uint64(1 << language % 64))

    def close(self) -> None:
        """Measure, per language, how often a lookup succeeds by chance."""
        filled = np.array([np.mean(self.tables[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(self.languages))])
        self.chance = np.minimum(filled**HASHES, 0.999)

    def predict(self, texts: list[bytes]) -> tuple[list[str], list[float]]:
        """The language of each text and the share of its n-grams known to it."""
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        found, total = np.zeros((len(self.languages), len(texts))), np.zeros(len(texts))
        waiting: list[tuple[int, np.ndarray]] = []
        held = 0
        for i, text in enumerate(texts):
            for runs in grams(text):
                if held + len(runs) > PIECE:
                    self._count(waiting, found, total)
                    waiting, held = [], 0
                waiting.append((i, runs))
                held += len(runs)
        self._count(waiting, found, total)
        chance = self.chance[:, None]
        known = (found / np.maximum(total, 1) - chance) / (1 - chance)
        best = known.argmax(axis=0)
        return [self.languages[i] for i in best], np.clip(known.max(axis=0), 0, 1).tolist()

    def _count(self, pieces: list[tuple[int, np.ndarray]], found: np.ndarray, total: np.ndarray) -> None:
        """Add the n-grams of ``pieces`` (text, n-grams) to the totals, and those that each language knows."""
        if not pieces:
            return
        texts, ends = np.array([i for i, _ in pieces]), np.cumsum([0] + [len(r) for _, r in pieces])
        slots = list(self._slots(np.concatenate([r for _, r in pieces])))
        np.add.at(total, texts, np.diff(ends))
        for i in range(len(self.languages)):
            if i % 64 == 0:
                masks = np.bitwise_and.reduce([self.tables[i // 64][x] for x in slots])
            sums = np.concatenate([[0], np.cumsum(masks >> np.uint64(i % 64) & np.uint64(1), dtype=np.int64)])
            np.add.at(found[i], texts, np.diff(sums[ends]))


def train(labelled: DataFrame, documents_per_language: int = 2000, slots: int = 1 << 20) -> LanguageFilters:
    """Learn filters from ``labelled(doc_id, text, lang)``.

    Uses a random sample of about ``documents_per_language`` documents of each
    language, or all if there are fewer. An n-gram belongs to the languages in
    which it is at least half as common as in the language that uses it most.
    Without any labelled text there is no language to tell, and every text is
    ``und`` to the filters.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters([], slots=1)
    languages = sorted(sizes)
    shares = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, documents_per_language / sizes[k]))])
    draw = F.pmod(F.xxhash64(F.lit(N), "doc_id"), F.lit(1 << 20)) / F.lit(1 << 20)
    sample = rows.where(draw < F.element_at(shares, F.col("lang")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            names = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])
            texts = seq.utf8(batch.column("text"))
            for i in np.unique(names):
                own = [distinct_grams(texts[j]) for j in np.flatnonzero(names == i)]
                values, docs = np.unique(np.concatenate(own), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.astype(np.int64)), pa.array(np.full(len(values), i)), pa.array(docs)],
                    names=["gram", "language", "docs"],
                )

    sampled = {k: max(1, min(sizes[k], documents_per_language)) for k in languages}
    weight = F.element_at(F.array(*[F.lit(1.0 / sampled[k]) for k in languages]), (F.col("language") + 1).cast("int"))
    found = (
        sample.mapInArrow(count, "gram long, language long, docs long")
        .groupBy("gram", "language")
        .agg((F.sum("docs") * weight).alias("share"), F.sum("docs").alias("docs"))
    )
    most = found.groupBy("gram").agg(F.max("share").alias("most"), F.sum("docs").alias("all"))
    chosen = found.join(most, "gram").where("share >= most / 2 and all > 1").select("gram", "language").toArrow()
    filters = LanguageFilters(languages, slots)
    owner = chosen.column("language").to_numpy()
    values = chosen.column("gram").to_numpy().astype(np.uint64)
    for i in range(len(languages)):
        filters.add(i, values[owner == i])
    filters.close()
    return filters


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1); columns of these names are replaced.

    Only the text decides. A text that is null or has no letter is ``und``
    with score 0; equal shares go to the first language in order.
    """
    docs = docs.drop("lang_pred", "score")
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            texts = batch.column("text").to_pylist()
            names, scores = filters.predict(seq.utf8(batch.column("text")))
            lettered = [bool(t and LETTER.search(t)) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array([n if ok else UNKNOWN for n, ok in zip(names, lettered)], pa.string()),
                    pa.array([s if ok else 0.0 for s, ok in zip(scores, lettered)], pa.float64()),
                ],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    return docs.mapInArrow(run, schema)
