"""Laws of the slicing, folding and balancing jobs, checked against plain Python."""

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tableprep.operators import sampling
from tableprep.plans import review_queries as q
from tableprep.sources import tables

SCALES = ["sf0.01", "odd"]


def data(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def input_rows(scale):
    return duckdb.connect().execute(f"SELECT * FROM '{data(scale)}/employee_reviews.parquet'").fetchall()


def class_sizes(rows):
    return Counter(r[1] for r in rows)


def multiset(rows):
    return Counter(tuple(r) for r in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_oversample_exact(spark, scale):
    rows = input_rows(scale)
    sizes = class_sizes(rows)
    top = max(sizes.values())
    out = [tuple(r) for r in q.oversample_exact(spark, data(scale)).collect()]
    assert class_sizes(out) == {c: top for c in sizes}
    have, got = multiset(rows), multiset(out)
    for row, k in have.items():
        n = sizes[row[1]]
        f = (top - n) // n
        assert k * (1 + f) <= got[row] <= k * (2 + f)
    assert set(got) == set(have)


@pytest.mark.parametrize("scale", SCALES)
def test_undersample_exact(spark, scale):
    rows = input_rows(scale)
    sizes = class_sizes(rows)
    low = min(sizes.values())
    out = [tuple(r) for r in q.undersample_exact(spark, data(scale)).collect()]
    assert class_sizes(out) == {c: low for c in sizes}
    have, got = multiset(rows), multiset(out)
    assert all(got[r] <= have[r] for r in got)
    smallest = [c for c, n in sizes.items() if n == low]
    for c in smallest:
        assert Counter(r for r in out if r[1] == c) == Counter(r for r in rows if r[1] == c)


@pytest.mark.parametrize("scale", SCALES)
def test_oversample_approximate(spark, scale):
    rows = input_rows(scale)
    sizes = class_sizes(rows)
    top = max(sizes.values())
    out = [tuple(r) for r in q.oversample_companies(spark, data(scale)).collect()]
    have, got = multiset(rows), multiset(out)
    extra = Counter()
    for row, k in have.items():
        n = sizes[row[1]]
        f = (top - n) // n
        assert k * (1 + f) <= got[row] <= k * (2 + f)
        extra[row[1]] += got[row] - k * (1 + f)
    for c, n in sizes.items():
        r = (top - n) % n
        assert abs(extra[c] - r) <= 4 * math.sqrt(r) + 1
        if n == top:
            assert extra[c] == 0


@pytest.mark.parametrize("scale", SCALES)
def test_undersample_approximate(spark, scale):
    rows = input_rows(scale)
    sizes = class_sizes(rows)
    low = min(sizes.values())
    out = [tuple(r) for r in q.undersample_companies(spark, data(scale)).collect()]
    have, got = multiset(rows), multiset(out)
    assert all(got[r] <= have[r] for r in got)
    kept = class_sizes(out)
    for c, n in sizes.items():
        assert abs(kept[c] - low) <= 4 * math.sqrt(low) + 1
        if n == low:
            assert kept[c] == n


@pytest.mark.parametrize("scale", SCALES)
def test_bernoulli_sample(spark, scale):
    rows = input_rows(scale)
    out = [tuple(r) for r in q.sample_reviews(spark, data(scale)).collect()]
    n = len(rows)
    assert abs(len(out) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    have, got = multiset(rows), multiset(out)
    assert all(got[r] <= have[r] for r in got)


def test_samplers_ignore_partitioning(spark, sf001):
    df = tables.reviews(spark, sf001)
    for fn in (
        lambda d: sampling.oversample(d, "company", ["id"], 42, exact=True),
        lambda d: sampling.undersample(d, "company", ["id"], 42, exact=True),
        lambda d: sampling.oversample(d, "company", ["id"], 42),
        lambda d: sampling.bernoulli_sample(d, 0.05, 42, ["id"]),
    ):
        one = multiset(tuple(r) for r in fn(df.repartition(1)).collect())
        many = multiset(tuple(r) for r in fn(df.repartition(7, "dates")).collect())
        assert one == many


@pytest.mark.parametrize("scale", SCALES)
def test_balanced_training_folds(spark, scale):
    out = q.balanced_training_folds(spark, data(scale)).collect()
    folds = {}
    for r in q.kfold_split(spark, data(scale)).collect():
        folds.setdefault(r["id"], set()).add(r["fold"])
    per_set = Counter()
    for r in out:
        # Copies of one review may straddle a fold boundary; only then may they meet.
        assert r["train_fold"] not in folds[r["id"]] or len(folds[r["id"]]) > 1
        per_set[(r["train_fold"], r["company"])] += 1
    for f in range(5):
        sizes = {c: n for (tf, c), n in per_set.items() if tf == f}
        assert len(set(sizes.values())) == 1


@pytest.mark.parametrize("scale", SCALES)
def test_prepare_balanced_folds(spark, scale):
    out = q.prepare_balanced_folds(spark, data(scale)).collect()
    kept = [tuple(r) for r in q.remove_noise(spark, data(scale)).collect()]
    classes = Counter(r[1] for r in kept)
    m = len(classes) * min(classes.values())
    folds = Counter(r["fold"] for r in out)
    assert folds == {f: m // 5 for f in range(5)} if m >= 5 else not folds
    ids = Counter(r["id"] for r in out)
    kept_ids = Counter(r[0] for r in kept)
    assert all(ids[i] <= kept_ids[i] for i in ids)


def test_kfold_small_and_empty(spark):
    schema = "id bigint, v string"
    few = spark.createDataFrame([(3, "a"), (1, "b"), (2, "c")], schema)
    assert sampling.kfold_split(few, "id", 5).count() == 0
    empty = spark.createDataFrame([], schema)
    assert sampling.kfold_split(empty, "id", 5).count() == 0
    seven = spark.createDataFrame([(i * 10, "x") for i in range(7)] + [(30, "x")], schema)
    got = sorted((r["id"], r["fold"]) for r in sampling.kfold_split(seven, "id", 3).collect())
    assert got == [(0, 0), (10, 0), (20, 1), (30, 1), (30, 2), (40, 2)]


def test_key_slice_on_text_keys(spark):
    df = spark.createDataFrame([("10",), ("9",), ("150",), ("151",), ("2",)], "id string")
    got = [r["id"] for r in sampling.key_slice(df, "id", 9, 3).collect()]
    assert got == ["9", "10", "150"]


@pytest.fixture
def hot_copies(spark):
    """A table where one key holds most rows as identical copies; made up for the test."""
    rows = [(7, "a", "same text")] * 60 + [(i, "a" if i % 3 else "b", f"t{i}") for i in range(100, 140)] + [(9, None, "x")] * 2
    return spark.createDataFrame(rows, "id bigint, company string, summary string").repartition(4)


def test_hot_copies_kfold(spark, hot_copies):
    rows = [tuple(r) for r in hot_copies.collect()]
    folds = sampling.kfold_split(hot_copies, "id", 5).collect()
    size = len(rows) // 5
    assert Counter(r["fold"] for r in folds) == {f: size for f in range(5)}
    by_rank = sorted(rows, key=lambda r: r[0])[: 5 * size]
    assert multiset(r[:3] for r in folds) == multiset(by_rank)
    expected_folds = Counter((r[0], i // size) for i, r in enumerate(by_rank))
    assert Counter((r["id"], r["fold"]) for r in folds) == expected_folds


def test_hot_copies_exact_sampling(spark, hot_copies):
    rows = [tuple(r) for r in hot_copies.collect()]
    sizes = class_sizes(rows)
    low, top = min(sizes.values()), max(sizes.values())
    under = [tuple(r) for r in sampling.undersample(hot_copies, "company", ["id"], 42, exact=True).collect()]
    assert class_sizes(under) == {c: low for c in sizes}
    assert all(multiset(under)[r] <= multiset(rows)[r] for r in multiset(under))
    over = [tuple(r) for r in sampling.oversample(hot_copies, "company", ["id"], 42, exact=True).collect()]
    assert class_sizes(over) == {c: top for c in sizes}
    have, got = multiset(rows), multiset(over)
    for row, k in have.items():
        n = sizes[row[1]]
        f = (top - n) // n
        assert k * (1 + f) <= got[row] <= k * (2 + f)


def test_hot_copies_training_folds(spark, hot_copies):
    folds = sampling.kfold_split(hot_copies, "id", 5)
    train = sampling.with_train_folds(folds, "fold", 5)
    out = sampling.oversample_within(train, "train_fold", "company", ["id"], 42).collect()
    per_set = Counter((r["train_fold"], r["company"]) for r in out)
    for f in range(5):
        sizes = {c: n for (tf, c), n in per_set.items() if tf == f}
        assert len(set(sizes.values())) == 1


def test_copies_are_drawn_independently(spark):
    # Made up: one key holds half of the rows, as identical copies.
    df = spark.range(20000).selectExpr("if(id < 10000, 7, id) as id", "if(id % 4 = 0 and id >= 10000, 'small', 'large') as company")
    n = sampling.bernoulli_sample(df, 0.01, 42, ["id"]).count()
    assert abs(n - 200) <= 4 * math.sqrt(200) + 1
    kept = {r["company"]: r["count"] for r in sampling.undersample(df, "company", ["id"], 42).groupBy("company").count().collect()}
    assert kept["small"] == 2500
    assert abs(kept["large"] - 2500) <= 4 * math.sqrt(2500) + 1


def test_copies_are_spread_over_tasks(spark):
    df = spark.range(300).coalesce(1)
    out = sampling.replicate(df, F.lit(10001))
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 300 * 10001
    assert max(sizes) < sum(sizes) / 4


def test_one_key_with_different_rows(spark):
    # Made up: most rows share a key but differ in their text.
    df = spark.range(200).selectExpr("if(id < 150, 5, id) as id", "if(id % 10 = 0, 'b', 'a') as company", "cast(id as string) as text")
    folds = sampling.kfold_split(df, "id", 7).collect()
    assert Counter(r["fold"] for r in folds) == {f: 28 for f in range(7)}
    assert len({r["text"] for r in folds}) == 196
    under = sampling.undersample(df, "company", ["id"], 42, exact=True).collect()
    assert class_sizes([(r["id"], r["company"]) for r in under]) == {"a": 20, "b": 20}
    assert len({r["text"] for r in under}) == 40


def test_null_keys_come_last_in_folds(spark):
    df = spark.createDataFrame([(None, "n")] * 5 + [(i, "x") for i in range(5)], "id bigint, v string")
    got = Counter((r["id"], r["fold"]) for r in sampling.kfold_split(df, "id", 3).collect())
    assert got == {(0, 0): 1, (1, 0): 1, (2, 0): 1, (3, 1): 1, (4, 1): 1, (None, 1): 1, (None, 2): 3}


def test_whole_rows_are_not_shuffled(spark):
    df = spark.range(1000).selectExpr("id", "if(id % 5 = 0, 'b', 'a') as company", "repeat('x', 10) as text")
    for out in (
        sampling.kfold_split(df, "id", 5),
        sampling.undersample(df, "company", ["id"], 42, exact=True),
    ):
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan
        assert out.count() in (1000, 400)


def shuffled_columns(df) -> set[str]:
    """Names of all columns that an exchange of rows moves, broadcasts aside."""
    plan = df._jdf.queryExecution().executedPlan()
    found, open_nodes = set(), [plan]
    while open_nodes:
        node = open_nodes.pop()
        if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            node = node.initialPlan()
        if node.getClass().getSimpleName() == "ShuffleExchangeExec":
            found |= {node.output().apply(i).name() for i in range(node.output().size())}
        open_nodes += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_sampling_moves_only_keys(spark):
    # Made up: ids 0 to 9 occur twice. Their rows are only fetched if a copy is drawn, which none is here.
    df = spark.range(10010).selectExpr("id % 10000 as id", "if(id % 5 = 0, 'b', 'a') as company", "repeat('x', 10) as text")
    sample = sampling.bernoulli_sample(df, 0.001, 43, ["id"])
    assert "text" not in shuffled_columns(sample)
    assert "text" in shuffled_columns(df.repartition("id"))
    assert 0 < sample.count() < 30


@pytest.mark.parametrize("key_rows", [100_000, 100])
def test_different_rows_of_one_key_are_drawn_independently(spark, monkeypatch, key_rows):
    monkeypatch.setattr(sampling, "KEY_ROWS", key_rows)
    # Made up: most rows have no id but texts of their own.
    df = spark.range(12000).selectExpr("if(id < 9000, null, id) as id", "if(id % 4 = 0, 'b', 'a') as company", "cast(id as string) as text")
    sample = sampling.bernoulli_sample(df, 0.1, 42, ["id"]).collect()
    without_id = sum(r["id"] is None for r in sample)
    assert abs(without_id - 900) < 4 * math.sqrt(810) and abs(len(sample) - without_id - 300) < 4 * math.sqrt(270)
    assert len({r["text"] for r in sample}) == len(sample)
    over = Counter(r["company"] for r in sampling.oversample(df, "company", ["id"], 42).collect())
    assert over["a"] == 9000 and over["b"] == 9000


@pytest.fixture(scope="module")
def few_large_many_small(spark):
    """A data folder with made-up reviews: a company with 5,000 rows and twenty with 5, all with texts of their own."""
    folder = tempfile.mkdtemp(prefix="tableprep-sampling-")
    company = F.when(F.col("id") < 5000, "large").otherwise(F.concat(F.lit("small"), (F.col("id") % 20).cast("string")))
    names = [c for c in tables.reviews(spark, data("odd")).columns if c not in ("id", "company", "summary")]
    text = F.concat(F.sha2(F.col("id").cast("string"), 512), F.sha2((-F.col("id")).cast("string"), 512))
    rows = spark.range(5100).select("id", company.alias("company"), text.alias("summary"), *[F.lit(None).cast("string").alias(c) for c in names])
    rows.write.parquet(tables.table_path(folder, tables.REVIEWS))
    return folder


def written_bytes(df):
    return sum(os.path.getsize(f.removeprefix("file:").replace("///", "/")) for f in df.inputFiles())


def test_oversampled_csv_takes_little_space(spark, few_large_many_small):
    out = q.oversample_companies(spark, few_large_many_small)
    assert out.where("company = 'large'").count() == 5000 and out.distinct().count() == 5100
    assert written_bytes(out) < 2 * 5100 * 280


def test_training_sets_take_little_space(spark, few_large_many_small):
    out = q.balanced_training_folds(spark, few_large_many_small)
    sizes = out.groupBy("train_fold", "company").count().groupBy("train_fold").agg(F.min("count"), F.max("count")).collect()
    assert len(sizes) == 5 and all(low == high for _, low, high in sizes)
    assert written_bytes(out) < 5 * 5100 * 200
