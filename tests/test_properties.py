"""Laws over the given tables: sums, means, index sizes and independence from partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from tableprep.functions import RATING_COLUMNS, rating
from tableprep.operators import cleaning, encoding, sampling, summary, text
from tableprep.sources import tables
from tests.compare import normalise

SCALES = ["sf0.01", "odd"]


def reviews(spark, scale):
    return tables.reviews(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))


@pytest.mark.parametrize("scale", SCALES)
def test_probabilities_sum_to_one(spark, scale):
    df = reviews(spark, scale)
    total = summary.class_probabilities(df, "company").agg(F.sum("probability")).first()[0]
    assert total == pytest.approx(1.0)
    bins = summary.binned_probabilities(df, "overall_ratings").agg(F.sum("probability"), F.sum("n")).first()
    assert bins[0] == pytest.approx(1.0) and bins[1] == df.count()


@pytest.mark.parametrize("scale", SCALES)
def test_imputation_keeps_the_mean(spark, scale):
    df = reviews(spark, scale)
    filled = cleaning.fill_missing_mean(df, list(RATING_COLUMNS))
    for c in RATING_COLUMNS:
        before = df.agg(F.avg(rating(c))).first()[0]
        after = filled.agg(F.avg(c), F.count(F.when(F.col(c).isNull(), 1))).first()
        assert after[0] == pytest.approx(before)
        assert after[1] == 0


@pytest.mark.parametrize("scale", SCALES)
def test_index_holds_one_id_per_token(spark, scale):
    df = reviews(spark, scale)
    postings = text.token_postings(df, "id", "summary").count()
    ids = text.inverted_index(df, "id", "summary").agg(F.sum(F.size(F.split("documents", " ")))).first()[0]
    assert ids == postings
    counts = text.word_counts(df, "summary").agg(F.sum("n")).first()[0]
    assert counts == postings


@pytest.mark.parametrize("scale", SCALES)
def test_same_result_under_repartitioning(spark, scale):
    df = reviews(spark, scale)
    shuffled = df.repartition(13, "summary")
    for fn in (
        lambda d: encoding.lookup_table(d, "company"),
        lambda d: encoding.lookup_table(d, "job_title"),
        lambda d: sampling.kfold_split(d, "id", 5).select("id", "fold"),
        lambda d: sampling.undersample(d, "company", ["id"], 42, exact=True).select("id"),
        lambda d: text.inverted_index(d, "id", "summary"),
    ):
        assert normalise(fn(df).collect()) == normalise(fn(shuffled.coalesce(3)).collect())
