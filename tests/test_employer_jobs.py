"""The jobs that judge employers, against plain Python over the same rows."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tableprep.operators import rating_drivers, standing, text_model
from tableprep.plans import review_queries


@pytest.fixture(scope="module")
def raw(spark, odd):
    return spark.read.parquet(os.path.join(odd, "employee_reviews.parquet")).collect()


@pytest.fixture(scope="module")
def clean(spark, odd):
    return review_queries.clean_reviews(spark, odd).collect()


@pytest.fixture(scope="module")
def distinct(raw):
    """id: (row, number of ids) of each distinct review."""
    groups = defaultdict(dict)
    for r in raw:
        groups[tuple(v for c, v in r.asDict().items() if c not in ("id", "helpful_count"))][r.id] = r
    return {min(ids): (ids[min(ids)], len(ids)) for ids in groups.values()}


def mean(values):
    present = [v for v in values if v is not None]
    return sum(present) / len(present) if present else None


def words(text):
    return [w for w in (text or "").split(" ") if w]


def test_mean_before_counts_days_not_rows(spark):
    day = dt.date(2020, 3, 1)
    rows = [("a", day - dt.timedelta(n), float(n)) for n in (0, 0, 1, 90, 91)] + [("b", day, 1.0), ("a", None, 5.0), (None, day, 5.0)]
    got = standing.mean_before(spark.createDataFrame(rows, "by string, day date, v double"), "by", "day", "v").where("by = 'a'")
    assert sorted((r.day, r.n_before, r.avg_before) for r in got.collect()) == [
        (day - dt.timedelta(91), 0, None), (day - dt.timedelta(90), 1, 91.0), (day - dt.timedelta(1), 2, 90.5), (day, 2, 45.5), (day, 2, 45.5),
    ]


def test_drivers_without_a_single_solution(spark):
    rows = [("few", 4.0, 3.0, 1.0), ("few", 2.0, 1.0, 5.0), ("tied", 1.0, 2.0, 4.0), ("tied", 2.0, 3.0, 6.0), ("tied", 4.0, 5.0, 10.0), ("tied", 4.0, 4.0, 8.0)]
    rows += [("equal", 3.0, float(i), float(i * i)) for i in range(4)] + [("gap", 1.0, None, 2.0), (None, 1.0, 2.0, 3.0)]
    got = rating_drivers.linear_models(spark.createDataFrame(rows, "c string, y double, a double, b double"), "c", "y", ["a", "b"]).collect()
    by_class = {r.c: tuple(r)[1:] for r in got}
    assert by_class["few"] == (2, None, None, None, 1.0)
    assert by_class["tied"][:4] == (4, None, None, None) and by_class["tied"][4] == pytest.approx(30.25 / 33.75)
    assert by_class["equal"] == (4, 3.0, 0.0, 0.0, None)
    assert len(by_class) == 3


def naive_bayes(rows, k):
    """rows: (fold, bin, words)"""
    for f in range(k):
        train, test = [r for r in rows if r[0] != f], [r for r in rows if r[0] == f]
        if not test:
            yield f, len(train), 0, None, None, None
            continue
        counts = {b: Counter(w for _, c, held in train if c == b for w in held) for b in range(1, 6)}
        known = set().union(*counts.values())
        prior = {b: (sum(c == b for _, c, _ in train) + 1) / (len(train) + 5) for b in counts}
        loss = loss_prior = right = 0
        for _, actual, held in test:
            scores = {
                b: math.log(prior[b]) + sum(math.log((counts[b][w] + 1) / (sum(counts[b].values()) + len(known))) for w in held if w in known)
                for b in counts
            }
            loss += math.log(sum(math.exp(s - scores[actual]) for s in scores.values()))
            loss_prior -= math.log(prior[actual])
            right += max(scores, key=scores.get) == actual
        yield f, len(train), len(test), loss / len(test), loss_prior / len(test), right / len(test)


def test_words_that_tell(spark):
    # Made up: the first word gives the bin away; fold 2 has no rows and fold 1 words of its own.
    rows = [(i, i % 2, f"w{i % 3} all  {'only' if i % 2 else ''}", 1 + i % 3) for i in range(60)] + [(99, 0, None, 2), (100, 1, "w1", None)]
    table = spark.createDataFrame(rows, "id long, fold int, text string, bin int")
    got = {r.fold: tuple(r) for r in text_model.cross_validate_words(table, "id", "text", "bin", 5, 3).collect()}
    want = {r[0]: r for r in naive_bayes([(f, b, words(t)) for _, f, t, b in rows if b], 3)}
    assert {f: [x is None for x in r] for f, r in got.items()} == {f: [x is None for x in r] for f, r in want.items()}
    assert all(got[f][:5] == pytest.approx(want[f][:5]) for f in (0, 1)) and got[1][5] == 1.0


def test_equal_means_share_a_rank(spark):
    rows = spark.createDataFrame([("a", 3.0), ("b", 5.0), ("c", 3.0), ("d", 1.0)], "name string, v double")
    assert {r.name: r["rank"] for r in standing.rank_by(rows, "v").collect()} == {"b": 1, "a": 2, "c": 2, "d": 4}
