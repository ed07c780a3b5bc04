"""The twelve preparation tasks, run in order (or one at a time) with their outputs written.

Each task reads the review table once loaded, writes its outputs as CSV
under ``<out>/<task>/<run id>/<output>``, and adds lines to the run log.
Outputs of several part files are compressed with gzip.
Reports of unbounded size (class counts) are written as outputs rather than
collected; only one-row statistics (a mean, a document frequency, a removed
count) are read back to put into the log.

Rerunning a task writes a new run folder and records it in ``<out>/_runs``;
:func:`task_output` always reads the newest run, so a rerun replaces what
readers see without deleting the earlier files.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.operators import cleaning, encoding, sampling, summary, text
from tableprep.plans import review_queries as q
from tableprep.sources import csv_files

TASK_NAMES = {
    1: "lookup collection",
    2: "oversampling",
    3: "undersampling",
    4: "discretization",
    5: "class probabilities",
    6: "tf-idf of work",
    7: "inverted index",
    8: "k-fold split",
    9: "normalization",
    10: "noise removal",
    11: "missing values",
    12: "pivot table",
}


@dataclass
class TaskRun:
    """Where one task run writes, and what it logged."""

    out_dir: str
    task: int
    run_id: str
    log: list[tuple[int, str, str, dt.datetime]] = field(default_factory=list)

    @property
    def folder(self) -> str:
        return f"{self.out_dir.rstrip('/')}/{self.task}/{self.run_id}"

    def path(self, output: str) -> str:
        return f"{self.folder}/{output}"

    def note(self, message: str) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.log.append((self.task, TASK_NAMES[self.task], message, now))

    def write(self, df: DataFrame, output: str, single_file: bool = False, partition_by: list[str] | None = None) -> None:
        if single_file:
            csv_files.csv_sink_single(df, self.path(output))
        else:
            csv_files.csv_sink_parallel(df, self.path(output), partition_by=partition_by, **csv_files.COMPRESSED)
        self.note(f"wrote {output} to {self.path(output)}")


def _task_1(spark: SparkSession, reviews: DataFrame, run: TaskRun) -> None:
    lookup = encoding.lookup_table(reviews, q.CLASS)
    run.write(lookup, "lookup", single_file=True)
    run.write(encoding.dictionary_encode(reviews, q.CLASS, lookup), "reviews")


def _task_2(spark: SparkSession, reviews: DataFrame, run: TaskRun) -> None:
    run.write(summary.class_counts(reviews, q.CLASS), "counts_before", single_file=True)
    over = sampling.oversample(reviews, q.CLASS, [q.KEY], q.SEED)
    run.write(over, "oversampled")
    run.write(summary.class_counts(over, q.CLASS), "counts_after", single_file=True)


def _task_3(spark: SparkSession, reviews: DataFrame, run: TaskRun) -> None:
    under = sampling.undersample(reviews, q.CLASS, [q.KEY], q.SEED)
    run.write(under, "undersampled")
    run.write(summary.class_counts(under, q.CLASS), "counts_after", single_file=True)


def _task_4(spark: SparkSession, reviews: DataFrame, run: TaskRun) -> None:
    run.write(encoding.discretize(reviews, q.RATING), "discretized")


def _task_5(spark: SparkSession, reviews: DataFrame, run: TaskRun) -> None:
    run.write(summary.class_probabilities(reviews, q.CLASS), "probabilities", single_file=True)


def _task_6(spark: SparkSession, reviews: DataFrame, run: TaskRun) -> None:
    scores, stats = text.term_tf_idf(reviews, q.KEY, q.SUMMARY, q.TERM)
    row = stats.first()
    run.note(f"documents {row['n_docs']}, containing '{q.TERM}' {row['doc_freq']}, idf {row['idf']}")
    run.write(scores, "tf_idf")


def _task_7(spark: SparkSession, reviews: DataFrame, run: TaskRun) -> None:
    run.write(text.inverted_index(reviews, q.KEY, q.SUMMARY), "inverted_index")


def _task_8(spark: SparkSession, reviews: DataFrame, run: TaskRun) -> None:
    run.write(sampling.kfold_split(reviews, q.KEY, q.FOLDS), "folds", partition_by=["fold"])


def _task_9(spark: SparkSession, reviews: DataFrame, run: TaskRun) -> None:
    run.write(encoding.normalize(reviews, q.RATING), "normalized")


def _task_10(spark: SparkSession, reviews: DataFrame, run: TaskRun) -> None:
    keep = cleaning.since_date(q.DATES, q.CUTOFF)
    audit = cleaning.filter_audit(reviews, keep).first()
    run.note(f"kept {audit['kept']} of {audit['total']} rows, removed {audit['removed']}")
    run.write(reviews.where(keep), "without_noise")


def _task_11(spark: SparkSession, reviews: DataFrame, run: TaskRun) -> None:
    mean = summary.column_mean(reviews, q.RATING).first()["mean"]
    run.note(f"mean {q.RATING} {mean}")
    run.write(cleaning.fill_missing_mean(reviews, [q.RATING]), "fill_missing")


def _task_12(spark: SparkSession, reviews: DataFrame, run: TaskRun) -> None:
    run.write(summary.group_means(reviews, q.CLASS, q.PIVOT_RATINGS), "pivot", single_file=True)


TASKS: dict[int, Callable[[SparkSession, DataFrame, TaskRun], None]] = {
    1: _task_1,
    2: _task_2,
    3: _task_3,
    4: _task_4,
    5: _task_5,
    6: _task_6,
    7: _task_7,
    8: _task_8,
    9: _task_9,
    10: _task_10,
    11: _task_11,
    12: _task_12,
}

LOG_SCHEMA = "run_id string, task int, name string, message string, logged_at timestamp"


def run_tasks(spark: SparkSession, reviews: DataFrame, out_dir: str, tasks: Iterable[int] = range(1, 13)) -> str:
    """Run the given tasks in order on ``reviews`` and write their outputs; returns the run id.

    All tasks share one DataFrame, of which each reads the columns it needs.
    As each task ends, its log is appended to ``<out>/_log`` and, if it
    finished, the task to ``<out>/_runs``. A task that fails is logged with
    its error, which is then raised; later tasks do not run.
    """
    chosen = list(tasks)
    for t in chosen:
        if t not in TASKS:
            raise ValueError(f"task must be 1 to 12, not {t}")
    # Later runs have larger ids: the time comes first, down to the microsecond.
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    for t in chosen:
        run = TaskRun(out_dir, t, run_id)
        run.note("started")
        try:
            TASKS[t](spark, reviews, run)
        except Exception as error:
            run.note(f"failed: {error}")
            _append(spark, out_dir, "_log", [(run_id, *entry) for entry in run.log], LOG_SCHEMA)
            raise
        run.note("finished")
        _append(spark, out_dir, "_log", [(run_id, *entry) for entry in run.log], LOG_SCHEMA)
        _append(spark, out_dir, "_runs", [(run_id, t)], "run_id string, task int")
    return run_id


def _append(spark: SparkSession, out_dir: str, table: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{out_dir.rstrip('/')}/{table}")


def run_log(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/_log")


def latest_runs(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest finished run of every task."""
    runs = spark.read.parquet(f"{out_dir.rstrip('/')}/_runs")
    newest = Window.partitionBy("task").orderBy(F.col("run_id").desc())
    return runs.withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r")


def task_output(spark: SparkSession, out_dir: str, task: int, output: str, schema=None) -> DataFrame:
    """Read one output of the newest finished run of ``task``."""
    row = latest_runs(spark, out_dir).where(F.col("task") == task).first()
    if row is None:
        raise FileNotFoundError(f"task {task} has not finished in {out_dir}")
    return csv_files.csv_scan(spark, f"{out_dir.rstrip('/')}/{task}/{row['run_id']}/{output}", schema=schema)


def load_reviews(spark: SparkSession, path: str) -> DataFrame:
    """The review table from Parquet, or from an export CSV with its source header."""
    if path.endswith(".csv"):
        return csv_files.reviews_from_export_csv(spark, path)
    return spark.read.parquet(path)


def main(argv: list[str] | None = None) -> None:
    """``python -m tableprep.plans.tasks INPUT OUT_DIR [TASK]``: run all tasks, or one."""
    import argparse

    parser = argparse.ArgumentParser(description="Run the review preparation tasks.")
    parser.add_argument("input", help="review table: a Parquet path or an export CSV file")
    parser.add_argument("out_dir", help="folder for the task outputs and the run log")
    parser.add_argument("task", nargs="?", type=int, choices=sorted(TASKS), help="run only this task")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tableprep-tasks").getOrCreate()
    tasks = [args.task] if args.task else sorted(TASKS)
    run_id = run_tasks(spark, load_reviews(spark, args.input), args.out_dir, tasks)
    run_log(spark, args.out_dir).where(F.col("run_id") == run_id).orderBy("logged_at", "task").show(200, truncate=False)


if __name__ == "__main__":
    main()
