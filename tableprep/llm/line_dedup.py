"""Drop lines that many documents share, with an index kept as levelled sorted runs.

The index of a growing corpus is a set of runs: tables of line hashes, sorted,
each with the number of documents holding the line and the last of them. A new
batch of documents is merge-anti-joined with the runs, which leaves out lines
already known as common and kept by a later document, and adds the others as one
run of the lowest level; when a level is full, its runs are merged into one run
of the next level. Documents are cleaned by a merge anti-join of their lines with
the common ones. All of it is built-in DataFrame functions.

Documents are told apart by their id and a hash of their text, because ids can be
missing or repeated. What is common is stored before it is joined, so that Spark
can split the join at a line that very many documents hold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.workspace import materialize, new_run_dir

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LOWEST_ID = -(2**63)


def line_key(line: Column) -> Column:
    """What makes two lines equal: the text without white space at its ends, A to Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    # lower() is much faster than translate(), but changes letters beyond A to Z.
    return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _documents(docs: DataFrame) -> DataFrame:
    """The table with what tells its documents apart, ``doc(id, version)``, and all its columns in ``row``.

    In one struct, their names cannot clash with those used here.
    """
    id_ = F.coalesce("doc_id", F.lit(LOWEST_ID)).cast("long")
    return docs.select(F.struct(id_.alias("id"), F.xxhash64("text").alias("version")).alias("doc"), F.struct("*").alias("row"))


def _lines(docs: DataFrame, min_length: int) -> DataFrame:
    """One row per line: doc, pos, its 96-bit hash, and whether it is long enough to count."""
    lines = _documents(docs).select("doc", F.posexplode(F.split(F.coalesce("row.text", F.lit("")), "\n")).alias("pos", "line"))
    keyed = lines.select("doc", "pos", line_key(F.col("line")).alias("key"))
    long = F.length("key") >= min_length
    return keyed.select(
        "doc",
        "pos",
        long.alias("long"),
        F.when(long, F.xxhash64("key")).otherwise(F.xxhash64("doc", "pos")).alias("hash"),
        F.when(long, F.hash("key")).otherwise(F.lit(0)).alias("check"),
    )


class LineRuns:
    """The line index of a corpus: levels of sorted runs in the shared folder."""

    def __init__(self, spark: SparkSession, min_length: int = 20, min_docs: int = 3, fanout: int = 4) -> None:
        self.spark, self.min_length, self.min_docs, self.fanout = spark, min_length, min_docs, fanout
        self.levels: list[list[str]] = [[]]

    def add(self, docs: DataFrame) -> None:
        """Index a batch of documents that no earlier batch held.

        Batches may come in any order. With the largest ids first, a line is
        no longer added once it is known as common.
        """
        lines = _lines(docs, self.min_length)
        if any(self.levels):
            lines = self._without_common(lines)
        once = lines.where("long").select("hash", "check", "doc").distinct()
        self._write(once.select("hash", "check", F.lit(1).alias("docs"), F.col("doc").alias("last")), 0)

    def common(self) -> DataFrame:
        """Lines that at least ``min_docs`` indexed documents hold: hash, check, docs, last."""
        paths = [p for level in self.levels for p in level]
        return materialize(_combined(self._read(paths)).where(F.col("docs") >= self.min_docs), "common-lines")

    def clean(self, docs: DataFrame) -> DataFrame:
        """Documents without the lines that at least ``min_docs`` indexed documents hold.

        The document with the largest id keeps such a line. Adds ``n_lines``,
        ``n_dropped`` and the remaining text ``kept`` to the documents;
        columns of these names are replaced.
        """
        kept = (
            self._without_common(_lines(docs, self.min_length))
            .groupBy("doc")
            .agg(F.array_sort(F.array_distinct(F.collect_list("pos"))).alias("keep"))
        )
        split = _documents(docs).join(kept, "doc", "left").select(
            "row",
            F.split(F.coalesce("row.text", F.lit("")), "\n").alias("lines"),
            F.coalesce("keep", F.array().cast("array<int>")).alias("keep"),
        )
        left = F.filter(F.transform("keep", lambda i: F.get("lines", i)), lambda line: line.isNotNull())
        return split.select("row", F.size("lines").cast("long").alias("n_lines"), left.alias("left")).select(
            *[F.col(f"row.`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped", "kept")],
            "n_lines",
            (F.col("n_lines") - F.size("left")).alias("n_dropped"),
            F.array_join("left", "\n").alias("kept"),
        )

    def _without_common(self, lines: DataFrame) -> DataFrame:
        """Lines but for the common ones that a later document keeps."""
        common = self.common().select(F.col("hash").alias("h"), F.col("check").alias("c"), "last")
        same = (F.col("hash") == F.col("h")) & (F.col("check") == F.col("c"))
        return lines.hint("merge").join(common, same & F.col("long") & (F.col("doc") < F.col("last")), "left_anti")

    def _read(self, paths: list[str]) -> DataFrame:
        return reduce(DataFrame.unionByName, [self.spark.read.parquet(p) for p in paths])

    def _write(self, run: DataFrame, level: int) -> None:
        path = new_run_dir(self.spark, f"line-run-{level}")
        _combined(run).sortWithinPartitions("hash", "check").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._read(full), level + 1)


def _combined(runs: DataFrame) -> DataFrame:
    return runs.groupBy("hash", "check").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))


def drop_common_lines(docs: DataFrame, min_length: int = 20, min_docs: int = 3, batches: int = 4) -> DataFrame:
    """Index a table in ``batches`` ranges of ``doc_id``, then clean it.

    A null or empty text is one empty line. A null ``doc_id`` counts as the
    smallest id. Rows with the same id, or none, and the same text are one
    document, and each such row is returned; with different texts they are
    different documents, in an order that depends on their texts alone. An empty
    table gives an empty result.
    """
    runs = LineRuns(docs.sparkSession, min_length, min_docs)
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    low, high = int(low or 0), int(high or 0)
    cuts = [low + (high - low + 1) * i // batches for i in range(1, batches)]
    cuts = sorted({c for c in cuts if low < c <= high})
    column = F.col("doc_id")
    for first, end in reversed(list(zip([None, *cuts], [*cuts, None]))):
        part = docs
        if first is not None:
            part = part.where(column >= first)
        if end is not None:
            part = part.where((column < end) | column.isNull() if first is None else column < end)
        runs.add(part)
    return runs.clean(docs)
