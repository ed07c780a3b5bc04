"""Slicing, k-fold splitting, class balancing and Bernoulli sampling.

Random choices use :func:`seeded_draw`, a hash of a seed and the row key, so
they do not depend on partitioning and reruns pick the same rows.

Folds and exact sampling look for the few cut points first: the keys at which
a fold ends, or the draw up to which a class gives rows. That takes only the
key or the draw with its count. Whole rows are then compared with the cut
points where they are; only rows that share the very value at a cut are
brought together and divided.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tableprep.functions.expr import seeded_draw
from tableprep.operators.joins import broadcast_if_small
from tableprep.operators.ranking import global_positions
from tableprep.operators.summary import balance_plan
from tableprep.workspace import materialize

# Rows needing more copies than this have them generated in chunks, spread over the cluster.
COPY_CHUNK = 256
# Up to this many rows of one key are numbered in one task, more of them across tasks.
KEY_ROWS = 100_000


def collapse_copies(df: DataFrame, out: str = "_copies") -> DataFrame:
    """Identical rows as one row each with their count in ``out``.

    Partial aggregation merges copies on each executor before the shuffle,
    so even a group of copies holding a third of the table arrives as one
    row per task.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(out))


def _numeric_key(df: DataFrame, key: str) -> Column:
    if isinstance(df.schema[key].dataType, NumericType):
        return F.col(key)
    return F.col(key).try_cast("bigint")


def key_slice(df: DataFrame, key: str, start: int, n: int) -> DataFrame:
    """The first ``n`` rows by ascending ``key`` among rows with ``key >= start``.

    Spark plans this as a per-partition top-n followed by a merge of at most
    ``n`` rows per partition, so no full sort runs.
    """
    k = _numeric_key(df, key)
    return df.where(k >= F.lit(start)).orderBy(k.asc()).limit(n)


def kfold_split(df: DataFrame, key: str, k: int = 5, out: str = "fold") -> DataFrame:
    """Add ``fold``: rows ranked by ``key`` are cut into ``k`` equal, disjoint folds.

    With N rows, ``size = N div k`` and a row at 0-based rank p gets fold
    ``p div size``; the last ``N mod k`` rows are left out, and ``N < k``
    gives no rows.
    """
    own = _numeric_key(df, key)
    counts = df.select(own.alias("_key")).groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
    ranked = global_positions(
        counts, [F.col("_key").asc_nulls_last()], out="_first", weight=F.col("_n"), total="_total"
    )
    fold_size = F.nullif(F.floor(F.col("_total") / F.lit(k)), F.lit(0))
    cut = F.ceil(F.col("_first") / fold_size) * fold_size
    # Folds start at k + 1 ranks at most, the end of the last fold included.
    cuts = (
        ranked.where((cut < F.col("_first") + F.col("_n")) & (cut <= fold_size * F.lit(k)))
        .select("_key", "_first", "_n", fold_size.alias("_size"))
        .collect()
    )
    if not cuts:
        return df.where(F.lit(False)).withColumn(out, F.lit(None).cast("int"))
    size = cuts[0]["_size"]
    reached, divided = [], []
    for c in cuts:
        starts = range(-(-c["_first"] // size), min(k, (c["_first"] + c["_n"] - 1) // size) + 1)
        if any(j * size > c["_first"] for j in starts):
            divided.append(c)
        reached += [_at_or_after(own, c["_key"]).cast("int") for j in starts if j > 0]
    fold = reduce(lambda a, b: a + b, reached, F.lit(0))
    inside = reduce(or_, [own.eqNullSafe(F.lit(c["_key"])) for c in divided], F.lit(False))
    whole = df.where(~inside).withColumn(out, fold).where(F.col(out) < k)
    if not divided:
        return whole
    return whole.unionByName(_divided_keys(df.where(inside), own, divided, size, k, out))


def _at_or_after(key: Column, bound) -> Column:
    """Whether a key is not before ``bound`` in ascending order, NULL last."""
    return key.isNull() if bound is None else F.coalesce(key >= F.lit(bound), F.lit(True))


def _divided_keys(df: DataFrame, key: Column, cuts: Sequence, size: int, k: int, out: str) -> DataFrame:
    """Folds of the rows whose key holds the last rows of one fold and the first of the next.

    Identical rows are ranked as one weighted row: with ``c`` copies from
    rank ``s`` on it covers ranks ``s`` to ``s + c - 1``, and its copies are
    shared out over the folds those ranks fall in.
    """
    first = F.coalesce(*[F.when(F.col("_key").eqNullSafe(F.lit(c["_key"])), F.lit(c["_first"])) for c in cuts])
    collapsed = collapse_copies(df.withColumn("_key", key))
    ranked = global_positions(collapsed, [], out="_within", group="_key", weight=F.col("_copies"))
    spans = ranked.withColumn("_from", first + F.col("_within")).withColumn(
        "_to", F.least(F.col("_from") + F.col("_copies"), F.lit(size * k))
    )
    folds = F.sequence(F.floor(F.col("_from") / size), F.floor((F.col("_to") - 1) / size))
    placed = spans.where("_to > _from").withColumn(out, F.explode(folds.cast("array<int>")))
    in_fold = F.least(F.col("_to"), (F.col(out) + 1) * F.lit(size)) - F.greatest(F.col("_from"), F.col(out) * F.lit(size))
    return replicate(placed, in_fold).select(*df.columns, out)


def replicate(df: DataFrame, copies: Column, max_copies: int | None = None, number: str | None = None) -> DataFrame:
    """Repeat each row ``copies`` times (0 drops it), numbered from 1 in ``number`` if named.

    Rows needing more than ``COPY_CHUNK`` copies are first split into chunk
    rows, which are spread over the session's shuffle partitions, so a tiny
    class blown up to the size of the largest does not leave all the work to
    one task. When the caller knows that no row needs that many
    (``max_copies``), the rows are repeated where they are, in one pass.
    """
    number = number or "_number"
    columns = [c for c in df.columns if c != number] + ([number] if number != "_number" else [])
    marked = df.withColumn("_times", copies.cast("bigint")).where("_times > 0")
    one = F.lit(1).cast("bigint")
    if max_copies is not None and max_copies <= 1:
        return marked.withColumn(number, one).select(*columns)
    few = marked.where(F.col("_times") <= COPY_CHUNK).withColumn(number, F.explode(F.sequence(one, F.col("_times"))))
    if max_copies is not None and max_copies <= COPY_CHUNK:
        return few.select(*columns)
    # Neither the list of chunks nor a chunk grows faster than the root of the number of copies.
    step = F.greatest(F.lit(COPY_CHUNK).cast("bigint"), F.ceil(F.sqrt("_times")))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    many = (
        marked.where(F.col("_times") > COPY_CHUNK)
        .withColumn("_step", step)
        .withColumn("_start", F.explode(F.sequence(one, F.col("_times"), F.col("_step"))))
        .repartition(parts, F.xxhash64(*[F.col(c) for c in df.columns]), "_start")
        .withColumn(
            number, F.explode(F.sequence(F.col("_start"), F.least(F.col("_start") + F.col("_step") - 1, F.col("_times"))))
        )
    )
    return few.select(*columns).unionByName(many.select(*columns))


def _draw_rows(df: DataFrame, chance: str, key: Sequence[str], seed: int) -> DataFrame:
    """Keep each row with the probability in its column ``chance``, which rows of one key share.

    A row with a key of its own is drawn by that key. Rows that share a key are
    numbered, and each is drawn by the key and its number. How many there are
    and which numbers are drawn takes only the keys, so whole rows are moved
    only for keys with a drawn number.
    """
    names = [f"_key{i}" for i in range(len(key))]
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(key, names)])
    keys = df.select(*[F.col(c).alias(n) for c, n in zip(key, names)], F.col(chance).alias("_chance"))
    repeated = broadcast_if_small(
        keys.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"), F.max("_chance").alias("_chance")).where("_n > 1")
    )
    alone = df.where(seeded_draw(seed, *key) < F.col(chance)).join(repeated.select(*names), same, "left_anti")
    numbers = replicate(repeated, F.col("_n"), number="_number_of_key")
    drawn = (
        numbers.where(seeded_draw(seed, *names, "_number_of_key") < F.col("_chance")).groupBy(*names).agg(F.max("_n").alias("_n"))
    )
    most = drawn.agg(F.max("_n")).first()[0]
    if most is None:
        return alone

    def copies(shared: DataFrame, number: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The drawn rows of ``shared``, in which ``number`` tells how many rows of the key come before each."""
        of_key = F.struct(*[F.col(c) for c in key])
        placed = number(collapse_copies(shared).withColumn("_of_key", of_key))
        repeats = replicate(placed, F.col("_copies"), min(most, COPY_CHUNK + 1), number="_copy")
        return repeats.where(seeded_draw(seed, *key, F.col("_before") + F.col("_copy")) < F.col(chance)).select(*df.columns)

    def within_key(rows: DataFrame) -> DataFrame:
        row = F.xxhash64(*[F.col(c) for c in df.columns])
        earlier = Window.partitionBy("_of_key").orderBy(row).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn("_before", F.coalesce(F.sum("_copies").over(earlier), F.lit(0).cast("bigint")))

    few = copies(df.join(drawn.where(F.col("_n") <= KEY_ROWS), same, "left_semi"), within_key)
    if most <= KEY_ROWS:
        return alone.unionByName(few)
    many = copies(
        df.join(drawn.where(F.col("_n") > KEY_ROWS), same, "left_semi"),
        lambda rows: global_positions(rows, [], out="_before", group="_of_key", weight=F.col("_copies")),
    )
    return alone.unionByName(few).unionByName(many)


def _repeat_exactly(
    df: DataFrame, classes: Sequence[str], plan: DataFrame, times: Column, once_more: Column, key: Sequence[str], seed: int
) -> DataFrame:
    """Repeat each row of a class ``times`` times, and exactly ``once_more`` of its rows once more.

    ``plan`` has one row per class. The rows with the smallest seeded draws
    are taken; if several rows share the last draw, as copies do, the rest is
    taken from among them.
    """
    own, draw = F.struct(*[F.col(c) for c in classes]), seeded_draw(seed, *key)
    wanted = materialize(
        plan.select(own.alias("_class"), times.cast("bigint").alias("_each"), once_more.cast("bigint").alias("_take")), "class-plan"
    )
    draws = df.select(own.alias("_of"), draw.alias("_cut")).groupBy("_of", "_cut").agg(F.count(F.lit(1)).alias("_n"))
    ranked = global_positions(draws, [F.col("_cut").asc()], out="_before", group="_of", weight=F.col("_n"))
    cuts = (
        ranked.join(wanted, F.col("_of").eqNullSafe(F.col("_class")))
        .where("_before <= _take and _take < _before + _n")
        .select("_of", "_cut", (F.col("_take") - F.col("_before")).alias("_rest"))
    )
    # A class that gives all its rows has no cut.
    cut_plan = materialize(
        wanted.join(cuts, F.col("_class").eqNullSafe(F.col("_of")), "left").drop("_of", "_take"), "class-cuts"
    )
    most = cut_plan.agg(F.max("_each").alias("each"), F.max("_rest").alias("rest")).first()
    joined = df.withColumn("_draw", draw).join(cut_plan, own.eqNullSafe(F.col("_class")))
    at_cut = F.coalesce((F.col("_draw") == F.col("_cut")) & (F.col("_rest") > 0), F.lit(False))
    taken = F.coalesce(F.col("_draw") < F.col("_cut"), F.lit(True)).cast("int")
    whole = replicate(joined.where(~at_cut), F.col("_each") + taken, (most["each"] or 0) + 1).select(*df.columns)
    if not most["rest"]:
        return whole
    tied = global_positions(
        collapse_copies(joined.where(at_cut)), [], out="_before", group="_class", weight=F.col("_copies")
    )
    taken = F.least(F.greatest(F.col("_rest") - F.col("_before"), F.lit(0)), F.col("_copies"))
    return whole.unionByName(replicate(tied, F.col("_each") * F.col("_copies") + taken).select(*df.columns))


def oversample(df: DataFrame, col: str, key: Sequence[str], seed: int = 42, exact: bool = False) -> DataFrame:
    """Repeat rows of smaller classes so each class reaches the largest one's size.

    Every row of a class with n rows appears ``1 + full_copies`` times. With
    ``exact=False`` each row independently gets one more copy with
    probability ``extra_fraction``; with ``exact=True`` exactly
    ``(max - n) mod n`` rows get it, chosen by the smallest seeded draws.
    """
    plan = balance_plan(df, col)
    if exact:
        return _repeat_exactly(df, [col], plan, F.col("full_copies") + 1, F.col("to_add") % F.col("n"), key, seed)
    plan = broadcast_if_small(plan.select(F.col(col).alias("_plan_class"), "full_copies", "extra_fraction"))
    most = plan.agg(F.max("full_copies")).first()[0] or 0
    joined = df.join(plan, F.col(col).eqNullSafe(F.col("_plan_class")))
    whole = replicate(joined, F.col("full_copies") + 1, most + 1).select(*df.columns)
    return whole.unionByName(_draw_rows(joined, "extra_fraction", [*key, col], seed).select(*df.columns))


def undersample(df: DataFrame, col: str, key: Sequence[str], seed: int = 42, exact: bool = False) -> DataFrame:
    """Keep about (or, with ``exact=True``, exactly) as many rows per class as the smallest has.

    The smallest class is kept whole. Each row is kept at most once.
    """
    plan = balance_plan(df, col)
    if exact:
        return _repeat_exactly(df, [col], plan, F.lit(0), F.round(F.col("keep_fraction") * F.col("n")), key, seed)
    plan = broadcast_if_small(plan.select(F.col(col).alias("_plan_class"), "keep_fraction"))
    joined = df.join(plan, F.col(col).eqNullSafe(F.col("_plan_class")))
    return _draw_rows(joined, "keep_fraction", [*key, col], seed).select(*df.columns)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: Sequence[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``, by a seeded draw."""
    return _draw_rows(df.withColumn("_sampled", F.lit(float(fraction))), "_sampled", key, seed).select(*df.columns)


def with_train_folds(df: DataFrame, fold: str, k: int, out: str = "train_fold") -> DataFrame:
    """Copy each row into the ``k - 1`` training sets that exclude its own fold."""
    others = F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda f: f != F.col(fold))
    return df.withColumn(out, F.explode(others)).withColumn(out, F.col(out).cast("int"))


def oversample_within(
    df: DataFrame, groups: str, col: str, key: Sequence[str], seed: int = 42
) -> DataFrame:
    """Exact oversampling done separately inside each value of ``groups``."""
    counts = df.groupBy(groups, col).agg(F.count(F.lit(1)).alias("n"))
    # One row per (group, class): the group's largest class by a window over this small table.
    plan = counts.withColumn("to_add", F.max("n").over(Window.partitionBy(groups)) - F.col("n"))
    full = F.floor(F.col("to_add") / F.col("n"))
    return _repeat_exactly(df, [groups, col], plan, full + 1, F.col("to_add") % F.col("n"), key, seed)
