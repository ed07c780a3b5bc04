"""Cleaning, profiling, searching, history and cross-validation against plain Python."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from tableprep.functions.expr import RATING_COLUMNS
from tableprep.operators import rating_model, upsert
from tableprep.plans import review_queries


@pytest.fixture(scope="module")
def reviews(spark, odd):
    return spark.read.parquet(os.path.join(odd, "employee_reviews.parquet")).collect()


def number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def test_clean_reviews(spark, odd, reviews):
    got = {r.id: r for r in review_queries.clean_reviews(spark, odd).collect()}
    assert sorted(got) == sorted({r.id for r in reviews})
    for row in reviews:
        company = (row.company or "").strip().lower()
        assert got[row.id].company == (None if company in ("", "none") else company)
        for column in ("location", "job_title", "summary", "pros", "cons", "advice_to_mgmt", "link"):
            assert got[row.id][column] == (None if row[column] in ("", "none") else row[column])
        assert got[row.id].overall_ratings == number(row.overall_ratings)


def test_profile(spark, odd, reviews):
    got = {r["column"]: r for r in review_queries.profile_reviews(spark, odd).collect()}
    assert sorted(got) == sorted(reviews[0].asDict())
    for column, row in got.items():
        values = [None if r[column] is None else str(r[column]) for r in reviews]
        counts = Counter(v for v in values if v is not None)
        top = min(counts, key=lambda v: (-counts[v], v.encode()), default=None)
        assert tuple(row)[1:] == (
            len(values),
            values.count(None),
            sum(v is not None and not v.strip(" \t\n\x0b\f\r") for v in values),
            sum(v is not None and v.strip(" \t\n\x0b\f\r").lower() == "none" for v in values),
            len(counts),
            top,
            counts[top],
        )


def test_profile_of_an_empty_table(spark):
    from tableprep.operators.summary import profile

    rows = profile(spark.createDataFrame([], "id bigint, `a.b` string")).orderBy("column").collect()
    assert [tuple(r) for r in rows] == [("a.b", 0, 0, 0, 0, 0, None, 0), ("id", 0, 0, 0, 0, 0, None, 0)]


def test_search(spark, odd, reviews):
    texts = [(r.id, (r.summary or "").split(" ")) for r in reviews]
    df = Counter(w for _, words in texts for w in set(words))
    want = []
    for query in spark.read.parquet(os.path.join(odd, "query_terms.parquet")).collect():
        asked = set(query.term.split(" ")) - {""}
        scores = {
            i: sum(sorted(words.count(w) / len(words) * math.log(len(texts) / df[w]) for w in asked & set(words)))
            for i, words in texts
            if asked & set(words)
        }
        best = sorted(scores.items(), key=lambda x: (-round(x[1], 12), x[0]))[:10]
        want += [(query.term_id, rank, i, round(score, 9)) for rank, (i, score) in enumerate(best, 1)]
    got = [(r.term_id, r["rank"], r.id, round(r.score, 9)) for r in review_queries.search_reviews(spark, odd).collect()]
    assert sorted(got) == sorted(want)


def test_history(spark):
    # Made-up exports: time, file, line, id, value.
    rows = [
        (1, "a", 1, 7, "x"), (1, "a", 5, 7, "y"), (2, "b", 1, 7, "y"), (3, "c", 1, 7, None), (3, "d", 1, 7, "z"),
        (4, "e", 1, 7, "y"), (2, "b", 2, 8, None), (5, "f", 1, 8, None),
    ]
    table = spark.createDataFrame(rows, "time int, file string, line_no int, id int, value string")
    got = upsert.version_history(table.repartition(3), "id", "time", ["file", "line_no"], ["id", "value"]).collect()
    assert sorted(got, key=lambda r: (r.id, r.valid_from)) == [
        (7, "y", 1, 3), (7, "z", 3, 4), (7, "y", 4, None), (8, None, 2, None)
    ]


def test_current_versions_are_the_merged_reviews(spark, odd):
    current = review_queries.review_history(spark, odd).where("valid_to is null").drop("valid_from", "valid_to")
    merged = review_queries.upsert_review_exports(spark, odd)
    assert current.exceptAll(merged).count() == merged.exceptAll(current).count() == 0


def test_cross_validation(spark):
    rng = np.random.default_rng(4)
    values = rng.integers(1, 6, (200, 6)).astype(object)
    values[:, 0] = values[:, 1:3].sum(axis=1) / 2 + rng.random(200)
    values[rng.random((200, 6)) < 0.15] = None
    fold = np.arange(200) % 5
    rows = [(int(f), *[None if v is None else str(v) for v in row]) for f, row in zip(fold, values)]
    table = spark.createDataFrame(rows, "fold int, " + ", ".join(f"{c} string" for c in RATING_COLUMNS))
    got = {r.fold: r for r in rating_model.cross_validate(table, RATING_COLUMNS[0], RATING_COLUMNS[1:]).collect()}
    data = values.astype(float)
    known = ~np.isnan(data[:, 0])
    for f in range(5):
        train, test = data[known & (fold != f)], data[known & (fold == f)]
        means = np.nanmean(train[:, 1:], axis=0)
        x, z = (np.column_stack([np.ones(len(p)), np.where(np.isnan(p[:, 1:]), means, p[:, 1:])]) for p in (train, test))
        model = np.linalg.lstsq(x, train[:, 0], rcond=None)[0]
        errors = x @ model - train[:, 0], z @ model - test[:, 0], test[:, 0] - train[:, 0].mean()
        assert (got[f].n_train, got[f].n_test) == (len(train), len(test))
        assert list(got[f])[3:] == pytest.approx([np.sqrt(np.mean(e**2)) for e in errors])
    empty = rating_model.cross_validate(table.limit(0), RATING_COLUMNS[0], RATING_COLUMNS[1:]).collect()
    assert [tuple(r) for r in empty] == [(f, 0, 0, None, None, None) for f in range(5)]
