"""Plan shape: no Python evaluation, no single-partition exchange on row-level jobs, pruned scans."""

import contextlib
import inspect
import io
import re

import pytest

from tableprep.plans import review_queries as q

JOBS = sorted(n for n, f in inspect.getmembers(q, inspect.isfunction) if f.__module__ == q.__name__ and not n.startswith("_"))
# Jobs whose output has one row per input row or more; none may funnel rows through one partition.
ROW_LEVEL = [
    "kfold_split", "encode_company", "decode_company", "oversample_exact", "undersample_exact",
    "oversample_companies", "undersample_companies", "csv_scan_reviews", "tf_idf_matrix",
    "term_tf_idf_many", "token_postings", "text_field_postings", "balanced_training_folds",
    "prepare_balanced_folds", "upsert_review_exports", "merge_exports_into_reviews",
    "job_title_lookup", "fill_missing_rating", "normalize_rating", "remove_noise",
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_in_plan(spark, sf001, name):
    plan = plan_text(getattr(q, name)(spark, sf001))
    assert not re.search(r"EvalPython|PythonUDF|ArrowEval|FlatMapGroupsInPandas|MapInPandas", plan)


@pytest.mark.parametrize("name", ROW_LEVEL)
def test_no_single_partition_exchange(spark, sf001, name):
    plan = plan_text(getattr(q, name)(spark, sf001))
    main = plan.split("===== Subqueries =====")[0]
    assert "Exchange SinglePartition" not in main


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = plan_text(q.rating_mean(spark, sf001))
    assert re.findall(r"ReadSchema: struct<([^>]*)>", plan) == ["overall_ratings:string"]
    plan = plan_text(q.review_slice(spark, sf001))
    assert "GreaterThanOrEqual(id,150)" in plan
    plan = plan_text(q.company_rating_means(spark, sf001))
    cols = re.findall(r"ReadSchema: struct<([^>]*)>", plan)[0]
    assert len(cols.split(",")) == 5


def test_top_words_limits_before_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan_text(q.top_words_per_company(spark, sf001))
