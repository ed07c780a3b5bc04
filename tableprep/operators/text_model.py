"""What words tell: words that set a class apart, and a naive Bayes model tested on folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.operators.joins import broadcast_if_small
from tableprep.operators.text import words
from tableprep.workspace import materialize


def distinctive_words(df: DataFrame, by: str, fields: Sequence[str], least: float = 10.83) -> DataFrame:
    """Words that a larger share of a class's rows holds than of all others, in each text column on its own.

    ``score`` is the log-likelihood ratio of the table of (row of the class or
    not, holding the word or not); 10.83 is significant at 0.001. Returns the
    class, ``field``, ``word``, ``n`` (the class's rows with the word),
    ``n_all`` (all rows with it) and ``score`` where it is at least ``least``.
    A row counts once for a word, and where its text is NULL not at all.
    """
    texts = df.where(F.col(by).isNotNull()).select(
        by, F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("_text")) for f in fields]))
    )
    texts = texts.where("_text is not null")
    sizes = texts.groupBy(by, "field").agg(F.count(F.lit(1)).alias("_own"))
    counts = materialize(
        texts.select(by, "field", F.explode(F.array_distinct(words("_text"))).alias("word"))
        .groupBy(by, "field", "word")
        .agg(F.count(F.lit(1)).alias("n")),
        "class-words",
    )
    everywhere = counts.groupBy("field", "word").agg(F.sum("n").alias("n_all"))
    totals = sizes.groupBy("field").agg(F.sum("_own").alias("_rows"))
    table = (
        counts.join(everywhere, ["field", "word"])
        .join(broadcast_if_small(sizes.join(totals, "field")), [by, "field"])
        .withColumn("_rest", F.col("_rows") - F.col("_own"))
    )

    def part(seen: Column, group: Column, holding: Column) -> Column:
        """What one cell adds: its count times the logarithm of that count over the expected one."""
        return F.when(seen > 0, seen * F.ln(seen * F.col("_rows") / (group * holding))).otherwise(0.0)

    own, rest, n, others = F.col("_own"), F.col("_rest"), F.col("n"), F.col("n_all") - F.col("n")
    without = F.col("_rows") - F.col("n_all")
    score = 2 * (
        part(n, own, F.col("n_all")) + part(others, rest, F.col("n_all")) + part(own - n, own, without) + part(rest - others, rest, without)
    )
    more_common = n * rest > others * own
    return table.where(more_common).select(by, "field", "word", "n", "n_all", score.alias("score")).where(F.col("score") >= least)


def cross_validate_words(folds: DataFrame, key: str, text: str, bin_col: str, bins: int, k: int = 5, fold: str = "fold") -> DataFrame:
    """Test, on each of ``k`` folds, a naive Bayes model of the others that predicts ``bin_col`` (1 to ``bins``) from words.

    Rows need distinct keys; those without a bin are left out. Counts get one
    added, and words that training lacks are ignored. Returns per fold
    ``n_train``, ``n_test``, ``log_loss``, ``log_loss_prior`` (of a model that
    knows no words) and ``accuracy``, which are NULL without test rows.

    Words are counted once per fold and bin; what a training set holds is the
    total less the fold's own share, so no model is fitted k times.
    """
    rows = folds.where(F.col(bin_col).isNotNull()).select(
        F.col(key).alias("_key"), F.col(fold).alias("fold"), F.col(bin_col).alias("_bin"), words(text).alias("_words")
    )
    rows = materialize(rows, "binned-texts")
    in_bin = [F.count_if(F.col("_bin") == b).alias(f"b{b}") for b in range(1, bins + 1)]
    own = materialize(rows.select("fold", "_bin", F.explode("_words").alias("word")).groupBy("fold", "word").agg(*in_bin), "fold-words")
    total = own.groupBy("word").agg(*[F.sum(f"b{b}").alias(f"t{b}") for b in range(1, bins + 1)])
    every_fold = F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold")
    trained = (
        total.select("*", every_fold)
        .join(own, ["fold", "word"], "left")
        .select("fold", "word", *[(F.col(f"t{b}") - F.coalesce(f"b{b}", F.lit(0))).alias(f"b{b}") for b in range(1, bins + 1)])
    )
    held = sum((F.col(f"b{b}") for b in range(1, bins + 1)), F.lit(0))
    trained = materialize(trained.where(held > 0), "trained-words")
    # One row per fold: how many words, occurrences per bin and rows per bin its training set has.
    occurrences = trained.groupBy("fold").agg(F.count(F.lit(1)).alias("distinct"), *[F.sum(f"b{b}").alias(f"w{b}") for b in range(1, bins + 1)])
    counted = {r["fold"]: r for r in rows.groupBy("fold").agg(*in_bin).collect()}
    spoken = {r["fold"]: r for r in occurrences.collect()}

    def priors(f: int) -> list[int]:
        return [sum(r[f"b{b}"] for other, r in counted.items() if other != f) for b in range(1, bins + 1)]

    sizes = [
        (f, sum(priors(f)), priors(f), [spoken[f][f"w{b}"] + spoken[f]["distinct"] if f in spoken else 1 for b in range(1, bins + 1)])
        for f in range(k)
    ]
    models = folds.sparkSession.createDataFrame(sizes, "fold int, n_train bigint, rows array<bigint>, words array<bigint>")
    logs = F.array(*[F.ln(F.col(f"b{b}") + F.lit(1.0)) for b in range(1, bins + 1)])
    weights = trained.select("fold", "word", logs.alias("_logs"))
    found = (
        rows.select("_key", "fold", F.explode("_words").alias("word"))
        .join(broadcast_if_small(weights), ["fold", "word"])
        .groupBy("_key")
        .agg(F.count(F.lit(1)).alias("_n"), *[F.sum(F.col("_logs")[b]).alias(f"s{b}") for b in range(bins)])
    )
    prior = [F.ln((F.col("rows")[b] + 1) / (F.col("n_train") + bins)) for b in range(bins)]
    scores = [
        prior[b] + F.coalesce(F.col(f"s{b}") - F.col("_n") * F.ln(F.col("words")[b]), F.lit(0.0)) for b in range(bins)
    ]
    tested = (
        rows.select("_key", "fold", "_bin")
        .join(found, "_key", "left")
        .join(F.broadcast(models), "fold")
        .select("fold", "_bin", F.array(*scores).alias("_scores"), F.array(*prior).alias("_prior"))
    )
    top = F.array_max("_scores")
    spread = F.aggregate("_scores", F.lit(0.0), lambda sum_, s: sum_ + F.exp(s - top))
    actual = F.element_at("_scores", F.col("_bin"))
    results = tested.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(top + F.ln(spread) - actual).alias("log_loss"),
        F.avg(-F.element_at("_prior", F.col("_bin"))).alias("log_loss_prior"),
        F.avg((F.array_position("_scores", top) == F.col("_bin")).cast("double")).alias("accuracy"),
    )
    return (
        F.broadcast(models)
        .join(results, "fold", "left")
        .select("fold", "n_train", F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"), "log_loss", "log_loss_prior", "accuracy")
    )
