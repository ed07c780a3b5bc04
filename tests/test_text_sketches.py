"""Approximate word and rating statistics stay within their stated error."""

import math
import os
from collections import Counter

import duckdb
import pytest

from tableprep.operators import text
from tableprep.plans import review_queries as q

SCALES = ["sf0.01", "odd", "sf0.1"]


def data(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def words(scale):
    rows = duckdb.connect().execute(f"SELECT summary FROM '{data(scale)}/employee_reviews.parquet'").fetchall()
    return [w for (s,) in rows for w in (s or "").split(" ") if w != ""]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_words_within_two_percent(spark, scale):
    exact = len(set(words(scale)))
    est = q.approx_distinct_words(spark, data(scale)).collect()[0]["n_words"]
    assert abs(est - exact) <= 0.02 * exact
    assert q.approx_distinct_words(spark, data(scale)).collect()[0]["n_words"] == est


@pytest.mark.parametrize("scale", SCALES)
def test_top_words(spark, scale):
    counts = Counter(words(scale))
    total = sum(counts.values())
    got = {r["word"]: r["n"] for r in q.approx_top_words(spark, data(scale)).collect()}
    assert len(got) <= 100
    for w, n in got.items():
        assert abs(n - counts[w]) <= 0.001 * total
    hundredth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    for w, n in counts.items():
        if n > hundredth + 0.002 * total:
            assert w in got


@pytest.mark.parametrize("scale", SCALES)
def test_rating_quantiles(spark, scale):
    sql = f"""SELECT CAST(trim(overall_ratings, ' \t') AS DOUBLE) FROM '{data(scale)}/employee_reviews.parquet'
              WHERE regexp_matches(trim(overall_ratings, ' \t'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')"""
    present = sorted(r[0] for r in duckdb.connect().execute(sql).fetchall())
    p = len(present)
    got = {r["q"]: r["value"] for r in q.approx_rating_quantiles(spark, data(scale)).collect()}
    assert sorted(got) == [0.1, 0.25, 0.5, 0.75, 0.9]
    for qq, v in got.items():
        target = math.ceil(qq * p)
        lo = sum(1 for x in present if x < v) + 1
        hi = sum(1 for x in present if x <= v)
        assert lo - 0.01 * p <= target <= hi + 0.01 * p


def test_word_scores_by_hand(spark):
    rows = [(1, "b a  b"), (1, "b a  b"), (2, "a"), (3, None), (4, "c\td b")]
    df = spark.createDataFrame(rows, "id bigint, summary string")
    a, b, c = math.log(5 / 3), math.log(5 / 3), math.log(5)
    got = sorted((r["id"], r["word"], r["tf"], round(r["tf_idf"], 12)) for r in text.tf_idf_matrix(df, "id", "summary").collect())
    first = [(1, "a", 0.25, round(a / 4, 12))] * 2 + [(1, "b", 0.5, round(b / 2, 12))] * 2
    assert got == first + [(2, "a", 1.0, round(a, 12)), (4, "b", 0.5, round(b / 2, 12)), (4, "c\td", 0.5, round(c / 2, 12))]
    counts = {r["word"]: (r["n"], r["n_docs"]) for r in text.word_counts(df, "summary").collect()}
    assert counts == {"a": (3, 3), "b": (5, 3), "c\td": (1, 1)}
    terms = spark.createDataFrame([(1, "b"), (2, ""), (3, "zzz")], "term_id int, term string")
    many = sorted((r["id"], r["term_id"], r["tf"]) for r in text.term_tf_idf_many(df, "id", "summary", terms).collect())
    assert many == [(1, 1, 0.5), (1, 1, 0.5), (1, 2, 0.25), (1, 2, 0.25), (3, 2, 1.0), (4, 1, 0.5)]
