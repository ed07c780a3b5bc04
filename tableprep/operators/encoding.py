"""Dictionary encoding, binning and scaling of review columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.functions.expr import rating
from tableprep.operators.joins import broadcast_if_small
from tableprep.operators.ranking import global_positions

# Bin edges for ratings from 0 to 5: bin i holds values up to edge i, the last bin the rest.
DEFAULT_RATING_EDGES = (1, 2, 3, 4)
# The coded edge set: its fourth edge of 14 folds 4.5 and 5 into bin 4 and leaves bin 5 empty.
CODED_RATING_EDGES = (1, 2, 3, 14)


def lookup_table(df: DataFrame, col: str, code: str = "id") -> DataFrame:
    """Every distinct value of ``col`` with a consecutive code from 0.

    Codes follow ascending code-point order with NULL last, so they do not
    depend on partitioning. The numbering is distributed (see
    :func:`global_positions`), which keeps near-unique columns such as job
    titles off a single task.
    """
    values = df.select(col).distinct()
    coded = global_positions(values, [F.col(col).asc_nulls_last()], out=code)
    return coded.select(col, F.col(code).cast("bigint").alias(code))


def new_codes(old: DataFrame, df: DataFrame, col: str, code: str = "id") -> DataFrame:
    """Codes for the values of ``df[col]`` that the lookup ``old`` lacks.

    They are ``max(old code) + 1, + 2, ...`` in ascending code-point order,
    NULL last; an empty old lookup starts them at 0. Old codes never change, so
    a stored lookup is extended by appending these rows to it.
    """
    seen = old.select(F.col(col).alias("_seen"))
    fresh = (
        df.select(col)
        .distinct()
        .join(broadcast_if_small(seen), F.col(col).eqNullSafe(F.col("_seen")), "left_anti")
    )
    numbered = global_positions(fresh, [F.col(col).asc_nulls_last()], out="_pos")
    start = old.agg(F.coalesce(F.max(code) + 1, F.lit(0))).scalar()
    return numbered.select(col, (start + F.col("_pos")).cast("bigint").alias(code))


def extend_lookup(old: DataFrame, df: DataFrame, col: str, code: str = "id") -> DataFrame:
    """The lookup ``old`` with :func:`new_codes` for the values of ``df[col]`` added."""
    return old.select(col, F.col(code).cast("bigint")).unionByName(new_codes(old, df, col, code))


def dictionary_encode(df: DataFrame, col: str, lookup: DataFrame | None = None, code: str = "id") -> DataFrame:
    """Replace ``col`` with its code from ``lookup``, keeping every row and column order.

    Without a lookup, one is built from ``df`` itself (:func:`lookup_table`).
    A NULL value stays NULL. The lookup's code column is renamed before the
    join, so an input that has its own ``id`` column is not confused with it.
    """
    if lookup is None:
        lookup = lookup_table(df, col, code)
    codes = lookup.select(F.col(col).alias("_enc_value"), F.col(code).alias("_enc_code"))
    joined = df.join(broadcast_if_small(codes), F.col(col) == F.col("_enc_value"), "left")
    return joined.select(*[F.col("_enc_code").alias(c) if c == col else F.col(c) for c in df.columns])


def dictionary_decode(df: DataFrame, col: str, lookup: DataFrame, code: str = "id") -> DataFrame:
    """Turn codes in ``col`` back into the lookup's values; a NULL code gives NULL."""
    values = lookup.select(F.col(code).alias("_dec_code"), F.col(col).alias("_dec_value"))
    joined = df.join(broadcast_if_small(values), F.col(col) == F.col("_dec_code"), "left")
    return joined.select(*[F.col("_dec_value").alias(c) if c == col else F.col(c) for c in df.columns])


def bin_expr(value, edges: Sequence[float]):
    """1-based bin of a number: the first edge it does not exceed, else the last bin."""
    out = None
    for i, edge in enumerate(edges, start=1):
        cond = value <= F.lit(edge)
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    binned = out.otherwise(F.lit(len(edges) + 1))
    return F.when(value.isNotNull(), binned).cast("int")


def discretize(df: DataFrame, col: str, edges: Sequence[float] = DEFAULT_RATING_EDGES) -> DataFrame:
    """Replace a rating column by its bin number; missing ratings give NULL."""
    return df.withColumn(col, bin_expr(rating(col), edges))


def _checked_rating(col: str, strict: bool):
    """The rating of ``col``; with ``strict``, a value that is neither missing nor a number fails the job."""
    value = rating(col)
    if not strict:
        return value
    junk = F.col(col).isNotNull() & (F.col(col) != F.lit("none")) & value.isNull()
    message = F.concat(F.lit(f"{col} is not a number: "), F.col(col))
    return F.when(junk, F.raise_error(message).cast("double")).otherwise(value)


def normalize(df: DataFrame, col: str, divisor: float = 5.0, out: str = "value", strict: bool = False) -> DataFrame:
    """Drop ``col`` and append ``out`` = the row's own rating divided by ``divisor``.

    Missing ratings give NULL; with ``strict=True`` a rating that is neither
    missing nor a number stops the job with an error instead.
    """
    others = [c for c in df.columns if c != col]
    return df.select(*others, (_checked_rating(col, strict) / F.lit(float(divisor))).alias(out))


def normalize_in_place(df: DataFrame, cols: Sequence[str], divisor: float = 5.0) -> DataFrame:
    """Scale each of ``cols`` to a double rating / ``divisor`` where it stands."""
    scaled = set(cols)
    return df.select(
        *[(rating(c) / F.lit(float(divisor))).alias(c) if c in scaled else F.col(c) for c in df.columns]
    )


def attach_by_key(df: DataFrame, derived: DataFrame, key: str, drop: Sequence[str] = ()) -> DataFrame:
    """Drop ``drop`` from ``df`` and inner-join ``derived`` on ``key``.

    The key comes first, then the remaining columns, then the derived ones.
    Spark chooses the join strategy; adaptive execution splits a hot key.
    """
    return df.drop(*drop).join(derived, key, "inner")
