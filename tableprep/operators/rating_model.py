"""Cross-validation of a linear model that predicts one rating from others.

Least squares needs only sums of products. These are gathered in one pass, per
fold and per pattern of missing values, so that any training set's sums, and
those of its filled gaps, follow by adding up a few numbers: with k folds and
m features at most k * 2^m rows leave the cluster, however large the table is.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.functions.expr import rating

SCHEMA = "fold int, n_train bigint, n_test bigint, rmse_train double, rmse_test double, rmse_baseline double"


def cross_validate(folds: DataFrame, target: str, features: Sequence[str], k: int = 5, fold: str = "fold") -> DataFrame:
    """Errors of a least-squares model for each of ``k`` folds, trained on the others.

    Rows without the target are left out. A missing feature becomes its mean
    over the training set, 0 if it has none there. Returns the sizes of both
    sets, the root mean squared error of the model on each, and that of always
    predicting the training set's mean. Errors are NULL if a set is empty.
    """
    numbers = folds.select(fold, rating(target).alias("y"), *[rating(c).alias(f"x{i}") for i, c in enumerate(features)])
    columns = [F.lit(1.0), *[F.coalesce(f"x{i}", F.lit(0.0)) for i in range(len(features))], F.col("y")]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    present = [F.col(f"x{i}").isNotNull().alias(f"has{i}") for i in range(len(features))]
    rows = (
        numbers.where("y is not null")
        .groupBy(fold, *present)
        .agg(F.count(F.lit(1)).alias("n"), F.array(*[F.sum(columns[i] * columns[j]) for i, j in pairs]).alias("sums"))
        .collect()
    )
    groups = []
    for row in rows:
        products = np.zeros((len(columns), len(columns)))
        for (i, j), value in zip(pairs, row["sums"]):
            products[i, j] = products[j, i] = value
        groups.append((row[fold], np.array([row[f"has{i}"] for i in range(len(features))]), products, row["n"]))
    results = [_errors([g for g in groups if g[0] != f], [g for g in groups if g[0] == f]) for f in range(k)]
    return folds.sparkSession.createDataFrame([(f, *r) for f, r in enumerate(results)], SCHEMA)


def _errors(train: list[tuple], test: list[tuple]) -> tuple:
    n_train, n_test = (sum(g[3] for g in part) for part in (train, test))
    if not n_train or not n_test:
        return n_train, n_test, None, None, None
    seen = sum(has * products[0, 0] for _, has, products, _ in train)
    means = sum(products[0, 1:-1] for _, _, products, _ in train) / np.maximum(seen, 1)

    def filled(part: list[tuple]) -> np.ndarray:
        """Sums of products after missing features took their means."""
        total = 0
        for _, has, products, _ in part:
            fill = np.eye(len(products))
            fill[1:-1, 0] = np.where(has, 0.0, means)
            total = total + fill @ products @ fill.T
        return total

    train_sums, test_sums = filled(train), filled(test)
    model = np.linalg.lstsq(train_sums[:-1, :-1], train_sums[:-1, -1], rcond=None)[0]
    baseline = np.zeros_like(model)
    baseline[0] = train_sums[0, -1] / n_train

    def rmse(sums: np.ndarray, n: int, weights: np.ndarray) -> float:
        signed = np.append(weights, -1.0)
        return float(np.sqrt(max(signed @ sums @ signed, 0.0) / n))

    return n_train, n_test, rmse(train_sums, n_train, model), rmse(test_sums, n_test, model), rmse(test_sums, n_test, baseline)
