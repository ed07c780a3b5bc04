"""A linear model per class, from sums that Spark adds up."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linear_models(df: DataFrame, by: str, target: str, features: Sequence[str]) -> DataFrame:
    """Per class, the least-squares function with an intercept that predicts ``target`` from ``features``.

    Returns the class, ``n`` (its rows without a missing value), ``intercept``,
    one coefficient per feature, and ``r_squared``. If several functions fit
    equally well, the coefficients are NULL; if ``target`` never varies,
    ``r_squared`` is NULL.

    A class leaves the cluster's shuffle as one row of sums of products. For
    ratings in half steps these sums are exact, and the equations are solved
    in fractions, so it is certain whether a solution is the only one.
    """
    columns = [F.lit(1.0), *features, target]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    present = df.dropna(subset=[by, target, *features])
    values = [c if i == 0 else F.col(c) for i, c in enumerate(columns)]
    sums = present.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(values[i] * values[j]) for i, j in pairs]).alias("sums")
    )
    names = ["intercept", *features, "r_squared"]
    label = df.schema[by].dataType.simpleString()

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [least_squares(s, len(features) + 1) for s in batch.column("sums").to_pylist()]
            columns = [pa.array([r[i] for r in results], pa.float64()) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=[by, "n", *names])

    return sums.mapInArrow(solve, f"`{by}` {label}, n bigint, " + ", ".join(f"`{c}` double" for c in names))


def least_squares(sums: Sequence[float], size: int) -> list[float | None]:
    """Coefficients and share of explained variance from the lower triangle of sums of products, the target last."""
    table = [[Fraction(0)] * (size + 1) for _ in range(size + 1)]
    at = iter(sums)
    for i in range(size + 1):
        for j in range(i + 1):
            table[i][j] = table[j][i] = Fraction(next(at))
    total = table[size][size] - table[size][0] ** 2 / table[0][0]
    target = table.pop()
    # Elimination; a column without a pivot depends on the ones before, and then counts as zero.
    pivots = []
    for column in range(size):
        row = next((r for r in range(len(pivots), size) if table[r][column]), None)
        if row is None:
            continue
        table[len(pivots)], table[row] = table[row], table[len(pivots)]
        head = table[len(pivots)]
        for r in range(size):
            if r != len(pivots) and table[r][column]:
                factor = table[r][column] / head[column]
                table[r] = [a - factor * b for a, b in zip(table[r], head)]
        pivots.append(column)
    solution = {column: table[r][size] / table[r][column] for r, column in enumerate(pivots)}
    explained = sum(value * target[column] for column, value in solution.items())
    error = target[size] - explained
    fit = None if not total else float(1 - error / total)
    return [*([None] * size if len(pivots) < size else [float(solution[c]) for c in range(size)]), fit]
