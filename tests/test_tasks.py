"""The task runner writes every task's outputs, logs them, and reruns replace what readers see."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tableprep.plans import review_queries as q
from tableprep.plans import tasks
from tableprep.sources import csv_files, tables


def test_all_tasks_and_rerun(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="tableprep-tasks-"), "out")
    reviews = tables.reviews(spark, sf001)
    tasks.run_tasks(spark, reviews, out)
    log = tasks.run_log(spark, out)
    finished = {r["task"] for r in log.where(F.col("message") == "finished").collect()}
    assert finished == set(range(1, 13))
    lookup = tasks.task_output(spark, out, 1, "lookup", schema="company string, id bigint")
    assert sorted(map(tuple, lookup.collect()), key=str) == sorted(map(tuple, q.company_lookup(spark, sf001).collect()), key=str)
    folds = tasks.task_output(spark, out, 8, "folds")
    assert folds.groupBy("fold").count().count() == 5
    run_12 = tasks.latest_runs(spark, out).where("task = 12").first()["run_id"]
    pivot_files = [f for f in os.listdir(os.path.join(out, "12", run_12, "pivot")) if f.endswith(".csv")]
    assert len(pivot_files) == 1
    first = tasks.latest_runs(spark, out).where("task = 7").first()["run_id"]
    tasks.run_tasks(spark, reviews, out, [7])
    second = tasks.latest_runs(spark, out).where("task = 7").first()["run_id"]
    assert second > first
    index = tasks.task_output(spark, out, 7, "inverted_index")
    assert index.count() == q.inverted_index(spark, sf001).count()


def test_failed_task_is_logged(spark, sf001, monkeypatch):
    def fail(*_):
        raise RuntimeError("disk full")

    monkeypatch.setitem(tasks.TASKS, 12, fail)
    out = os.path.join(tempfile.mkdtemp(prefix="tableprep-tasks-"), "out")
    with pytest.raises(RuntimeError):
        tasks.run_tasks(spark, tables.reviews(spark, sf001), out, [5, 12])
    log = {(r["task"], r["message"]) for r in tasks.run_log(spark, out).collect()}
    assert (5, "finished") in log and (12, "failed: disk full") in log
    assert tasks.task_output(spark, out, 5, "probabilities").count() > 0
    with pytest.raises(FileNotFoundError):
        tasks.task_output(spark, out, 12, "pivot")


def test_reviews_from_export_csv(spark, sf001):
    folder = os.path.join(tempfile.mkdtemp(prefix="tableprep-csv-"), "reviews")
    df = tables.reviews(spark, sf001)
    header = [
        "id", "company", "location", "dates", "job-title", "summary", "pros", "cons", "advice-to-mgmt",
        "overall-ratings", "work-balance-stars", "culture-values-stars", "carrer-opportunities-stars",
        "comp-benefit-stars", "senior-mangemnet-stars", "helpful-count", "link",
    ]
    csv_files.csv_sink_parallel(df.toDF(*header), folder)
    back = tasks.load_reviews(spark, folder + "/*.csv")
    assert back.columns == df.columns
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_strict_rating_check(spark, sf001):
    from tableprep.plans import jobs

    listed = q.quarantine_bad_ratings(spark, sf001)
    assert listed.count() > 0
    with pytest.raises(ValueError):
        q.quarantine_bad_ratings(spark, sf001, strict=True)
    clean = spark.createDataFrame([(1, "4.0", None), (2, "none", " 3.5")], "id bigint, overall_ratings string, work_balance_stars string")
    out = os.path.join(tempfile.mkdtemp(prefix="tableprep-strict-"), "q")
    assert jobs.quarantine_ratings(clean, "id", ["overall_ratings", "work_balance_stars"], out, strict=True).count() == 0


def test_repeated_rows_take_little_space(spark):
    """Made-up reviews: one company with 2,000 rows, ten with one row that oversampling repeats 2,000 times."""
    text = F.concat_ws(" ", F.sha2(F.concat("company", F.col("id").cast("string")), 512), F.sha2(F.col("id").cast("string"), 512))
    company = F.when(F.col("id") < 2000, "large").otherwise(F.concat(F.lit("small"), F.col("id").cast("string")))
    reviews = spark.range(2010).withColumn("company", company).withColumn("summary", text)
    out = os.path.join(tempfile.mkdtemp(prefix="tableprep-tasks-"), "out")
    tasks.run_tasks(spark, reviews, out, [2])
    repeated = tasks.task_output(spark, out, 2, "oversampled")
    assert {(r["company"], r["count"]) for r in repeated.groupBy("company").count().collect()} == {
        (r["company"], 2000) for r in reviews.select("company").distinct().collect()
    }
    assert repeated.distinct().count() == 2010
    run = tasks.latest_runs(spark, out).first()["run_id"]
    folder = os.path.join(out, "2", run, "oversampled")
    written = sum(os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder))
    assert written < 2 * 2010 * 280
