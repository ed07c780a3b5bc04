"""Operators on a twelve-row review table written for these tests, with hand-checked results.

The table holds a junk rating (``none``), a NULL rating, an impossible date
(``Feb 30``), a ``None`` date, an empty and a NULL summary, a doubled space
and case and punctuation variants of ``work``.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tableprep.functions import review_date
from tableprep.operators import cleaning, encoding, sampling, summary, text

ROWS = [
    (1, "acme", " Dec 14, 2010", "great work culture", "5.0", "4.0"),
    (2, "acme", " Jan 1, 2017", "work hard", "4.0", "none"),
    (3, "acme", " Dec 31, 2016", "good  work", "3.0", "2.5"),
    (4, "acme", "None", "Work is work, ok", "2.5", "3.0"),
    (5, "acme", " Mar 5, 2018", None, "1.0", None),
    (6, "acme", " Jan 0, 0000", "more work more work now", None, "5.0"),
    (7, "acme", " Jul 20, 2017", "ok", "4.5", "3.0"),
    (8, "bolt", " Feb 2, 2015", "good pay", "2.0", "1.0"),
    (9, "bolt", None, "", "none", "2.0"),
    (10, "bolt", " Nov 11, 2018", "work", "5.0", "none"),
    (11, "core", " Feb 30, 2017", "great pay", "0.0", "none"),
    (12, "core", " Jun 9, 2017", "hard", "3.0", "none"),
]
SCHEMA = "id bigint, company string, dates string, summary string, overall_ratings string, work_balance_stars string"


@pytest.fixture(scope="module", params=[1, 7])
def small(spark, request):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(request.param)


def by_id(df, col):
    return [r[col] for r in df.orderBy("id").collect()]


def rounded(values, places=6):
    return [None if v is None else round(v, places) for v in values]


def test_lookup_and_encoding(small):
    lookup = encoding.lookup_table(small, "company")
    assert sorted((r["company"], r["id"]) for r in lookup.collect()) == [("acme", 0), ("bolt", 1), ("core", 2)]
    encoded = encoding.dictionary_encode(small, "company", lookup)
    assert encoded.columns == small.columns
    assert by_id(encoded, "company") == [0] * 7 + [1] * 3 + [2] * 2
    decoded = encoding.dictionary_decode(encoded, "company", lookup)
    assert sorted(decoded.collect()) == sorted(small.collect())


def test_discretize_and_normalize(small):
    assert by_id(encoding.discretize(small, "overall_ratings"), "overall_ratings") == [5, 4, 3, 3, 1, None, 5, 2, None, 5, 1, 3]
    coded = encoding.discretize(small, "overall_ratings", encoding.CODED_RATING_EDGES)
    assert by_id(coded, "overall_ratings") == [4, 4, 3, 3, 1, None, 4, 2, None, 4, 1, 3]
    scaled = encoding.normalize(small, "overall_ratings")
    assert scaled.columns[-1] == "value" and "overall_ratings" not in scaled.columns
    assert rounded(by_id(scaled, "value")) == [1.0, 0.8, 0.6, 0.5, 0.2, None, 0.9, 0.4, None, 1.0, 0.0, 0.6]


def test_mean_and_fill(small):
    assert summary.column_mean(small, "overall_ratings").first()["mean"] == pytest.approx(3.0)
    filled = cleaning.fill_missing_mean(small, ["overall_ratings"])
    assert rounded(by_id(filled, "overall_ratings")) == [5.0, 4.0, 3.0, 2.5, 1.0, 3.0, 4.5, 2.0, 3.0, 5.0, 0.0, 3.0]


def test_date_filter_and_audit(small):
    cutoff = dt.date(2017, 1, 1)
    assert by_id(cleaning.filter_since_date(small, "dates", cutoff), "id") == [2, 5, 7, 10, 12]
    audit = cleaning.filter_audit(small, cleaning.since_date("dates", cutoff)).first()
    assert (audit["total"], audit["kept"], audit["removed"]) == (12, 5, 7)


def test_class_statistics(small):
    counts = [(r["company"], r["n"]) for r in summary.class_counts(small, "company").collect()]
    assert counts == [("acme", 7), ("bolt", 3), ("core", 2)]
    probs = {r["company"]: round(r["probability"], 6) for r in summary.class_probabilities(small, "company").collect()}
    assert probs == {"acme": 0.583333, "bolt": 0.25, "core": 0.166667}
    means = {
        r["company"]: tuple(rounded([r["avg_overall_ratings"], r["avg_work_balance_stars"]]))
        for r in summary.group_means(small, "company", ["overall_ratings", "work_balance_stars"]).collect()
    }
    assert means == {"acme": (3.333333, 3.5), "bolt": (3.5, 1.5), "core": (1.5, None)}
    ext = {r["kind"]: (r["company"], r["n"]) for r in summary.class_extremes(small, "company").collect()}
    assert ext == {"majority": ("acme", 7), "minority": ("core", 2)}
    plan = {
        r["company"]: (r["full_copies"], round(r["extra_fraction"], 6), round(r["keep_fraction"], 6))
        for r in summary.balance_plan(small, "company").collect()
    }
    assert plan == {"acme": (0, 0.0, 0.285714), "bolt": (1, 0.333333, 0.666667), "core": (2, 0.5, 1.0)}


def test_slice_and_folds(small):
    assert by_id(sampling.key_slice(small, "id", 9, 3), "id") == [9, 10, 11]
    folds = sampling.kfold_split(small, "id", 5)
    assert sorted((r["fold"], r["id"]) for r in folds.collect()) == [
        (0, 1), (0, 2), (1, 3), (1, 4), (2, 5), (2, 6), (3, 7), (3, 8), (4, 9), (4, 10)
    ]


def test_exact_balancing(small):
    over = sampling.oversample(small, "company", ["id"], 42, exact=True)
    assert sorted((r["company"], r["n"]) for r in over.groupBy("company").agg(F.count("*").alias("n")).collect()) == [
        ("acme", 7), ("bolt", 7), ("core", 7)
    ]
    under = sampling.undersample(small, "company", ["id"], 42, exact=True)
    assert sorted((r["company"], r["n"]) for r in under.groupBy("company").agg(F.count("*").alias("n")).collect()) == [
        ("acme", 2), ("bolt", 2), ("core", 2)
    ]


def test_tf_idf_both_rules(small):
    scores, stats = text.term_tf_idf(small, "id", "summary", "work")
    s = stats.first()
    assert (s["n_docs"], s["doc_freq"], round(s["idf"], 6)) == (12, 5, 0.875469)
    assert rounded(by_id(scores, "tf_idf")) == [0.291823, 0.437734, 0.291823, 0, 0, 0.350187, 0, 0, 0, 0.875469, 0, 0]
    scores, stats = text.term_tf_idf(small, "id", "summary", "work", match="padded")
    s = stats.first()
    assert (s["doc_freq"], round(s["idf"], 6)) == (2, 1.791759)
    assert rounded(by_id(scores, "tf_idf")) == [0.597253, 0.89588, 0.597253, 0, 0, 0.716704, 0, 0, 0, 1.791759, 0, 0]


def test_unseen_term_gives_null(small):
    scores, stats = text.term_tf_idf(small, "id", "summary", "qzxv")
    assert stats.first()["idf"] is None
    assert {r["tf_idf"] for r in scores.collect()} == {None}


def test_postings_and_index(small):
    postings = text.token_postings(small, "id", "summary")
    assert postings.count() == 23
    index = {r["word"]: r["documents"] for r in text.inverted_index(small, "id", "summary").collect()}
    assert len(index) == 12
    assert index["work"] == "1 2 3 6 6 10"
    assert (index["Work"], index["work,"], index["more"]) == ("4", "4", "6 6")


def test_empty_input(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert summary.class_probabilities(empty, "company").count() == 0
    assert summary.class_extremes(empty, "company").count() == 0
    assert sampling.undersample(empty, "company", ["id"], 42, exact=True).count() == 0
    assert summary.column_mean(empty, "overall_ratings").first()["mean"] is None


def test_null_class_and_ties(spark):
    rows = [(1, None), (2, None), (3, "b"), (4, "b"), (5, "a"), (6, "a"), (7, "c")]
    df = spark.createDataFrame(rows, "id bigint, company string")
    ext = {r["kind"]: (r["company"], r["n"]) for r in summary.class_extremes(df, "company").collect()}
    assert ext == {"majority": ("a", 2), "minority": ("c", 1)}
    over = sampling.oversample(df, "company", ["id"], 42, exact=True)
    sizes = {r["company"]: r["n"] for r in over.groupBy("company").agg(F.count("*").alias("n")).collect()}
    assert sizes == {None: 2, "a": 2, "b": 2, "c": 2}
    only_null = spark.createDataFrame([(1, None), (2, None), (3, "z")], "id bigint, company string")
    ext = {r["kind"]: (r["company"], r["n"]) for r in summary.class_extremes(only_null, "company").collect()}
    assert ext == {"majority": (None, 2), "minority": ("z", 1)}


def test_strict_normalize_fails_on_junk(spark):
    from pyspark.errors import PySparkException

    df = spark.createDataFrame([(1, "4.0"), (2, None), (3, "none")], "id bigint, overall_ratings string")
    assert [r["value"] for r in encoding.normalize(df, "overall_ratings", strict=True).orderBy("id").collect()] == [0.8, None, None]
    junk = spark.createDataFrame([(1, "4.0"), (2, "five")], "id bigint, overall_ratings string")
    with pytest.raises(PySparkException):
        encoding.normalize(junk, "overall_ratings", strict=True).collect()
    assert encoding.normalize(junk, "overall_ratings").count() == 2


def test_encode_builds_its_own_lookup(small):
    assert by_id(encoding.dictionary_encode(small, "company"), "company") == [0] * 7 + [1] * 3 + [2] * 2


def test_all_null_measure_stays_null(spark):
    df = spark.createDataFrame([(1, None), (2, "none")], "id bigint, overall_ratings string")
    assert {r["overall_ratings"] for r in cleaning.fill_missing_mean(df, ["overall_ratings"]).collect()} == {None}


def test_replicate_in_chunks(spark):
    df = spark.createDataFrame([(1, 3), (2, 0), (3, sampling.COPY_CHUNK * 2 + 5)], "id bigint, k bigint")
    got = {r["id"]: r["n"] for r in sampling.replicate(df, F.col("k")).groupBy("id").agg(F.count("*").alias("n")).collect()}
    assert got == {1: 3, 3: sampling.COPY_CHUNK * 2 + 5}


def test_bad_ratings_listed(spark):
    rows = [(1, " 4.0", "n/a"), (2, "none", "4,5"), (3, None, ""), (4, "NaN", "0.0"), (5, "five", "3.0 ")]
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    got = sorted(tuple(r) for r in cleaning.bad_ratings(df, "id", ["a", "b"]).collect())
    assert got == [(1, "b", "n/a"), (2, "b", "4,5"), (3, "b", ""), (4, "a", "NaN"), (5, "a", "five")]


def test_review_dates(spark):
    texts = [" Dec 14, 2010", "\tMay 8, 2012 ", "dec 1, 2017", "DEC 2, 2017", " Feb 30, 2017", " Jun 9, 17", " 2016-05-04", " Dec 14 2010", "", None, "None"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r["day"] for r in df.select(review_date("d").alias("day")).collect()]
    assert got == [dt.date(2010, 12, 14), dt.date(2012, 5, 8), dt.date(2017, 12, 1), dt.date(2017, 12, 2)] + [None] * 7
