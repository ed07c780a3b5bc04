"""The task runner as jobs of (spark, data folder): run all tasks, or one task twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableprep.plans import tasks
from tableprep.sources import tables
from tableprep.workspace import new_run_dir

# The task the single-task entry point runs: the per-company pivot table.
SINGLE_TASK = 12


def run_all_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review table once, run tasks 1 to 12 in order, and return the run log."""
    out = new_run_dir(spark, "run_all_tasks")
    tasks.run_tasks(spark, tables.reviews(spark, data_dir), out)
    return tasks.run_log(spark, out).select("task", "name", "message")


def run_one_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one task twice into the same folder and return the output readers now see.

    The second run replaces the first for readers: :func:`tasks.task_output`
    follows the newest finished run.
    """
    out = new_run_dir(spark, "run_one_task")
    for _ in range(2):
        tasks.run_tasks(spark, tables.reviews(spark, data_dir), out, [SINGLE_TASK])
    return tasks.task_output(spark, out, SINGLE_TASK, "pivot")
