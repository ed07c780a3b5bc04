"""Word statistics over review text: postings, inverted index, idf and TF-IDF.

Text is cut with :func:`tokens` (split at every single space, empty pieces
kept for term frequencies and dropped as words). Counting is done with
aggregates that combine partially on each executor, so a word found in a
third of all reviews still reaches the shuffle as one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.functions.expr import tokens
from tableprep.operators.joins import broadcast_if_small
from tableprep.workspace import materialize

# Ids of one word are first gathered per block of this many consecutive id
# values, then the sorted blocks are joined; the sort of a frequent word's
# ids is thereby shared out over many tasks.
POSTING_BLOCK = 1 << 16


def words(text: str | Column) -> Column:
    """The non-empty tokens of a text, as an array."""
    return F.filter(tokens(text), lambda t: t != F.lit(""))


def _idf(n_docs: Column, doc_freq: Column) -> Column:
    return F.when(doc_freq > 0, F.ln(n_docs / doc_freq))


def doc_count(df: DataFrame) -> Column:
    """The number of rows of ``df``, as a scalar subquery Spark runs once."""
    return df.agg(F.count(F.lit(1))).scalar()


def token_postings(df: DataFrame, key: str, text: str) -> DataFrame:
    """One ``(word, key)`` row per non-empty token occurrence; NULL text gives none."""
    return df.select(F.explode(words(text)).alias("word"), F.col(key))


def field_postings(df: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Postings over several text columns, each row tagged with its column name."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in fields])
    per_field = df.select(F.col(key), F.explode(pairs).alias("_f"))
    return per_field.select(
        F.explode(words(F.col("_f.text"))).alias("word"), F.col(key), F.col("_f.field").alias("field")
    )


def index_fragments(postings: DataFrame, key: str = "id") -> DataFrame:
    """Postings reduced to ``(word, _block, _ids)``: sorted ids per word and block of ids."""
    block = F.floor(F.col(key) / F.lit(POSTING_BLOCK))
    return postings.groupBy("word", block.alias("_block")).agg(
        F.sort_array(F.collect_list(F.col(key))).alias("_ids")
    )


def merge_index_fragments(fragments: DataFrame) -> DataFrame:
    """Each word with all ids of its fragments, ascending, joined by single spaces.

    Fragments of the same word and block (from different batches) are merged
    and sorted first; then the blocks are concatenated in block order.
    """
    blocks = fragments.groupBy("word", "_block").agg(
        F.array_join(F.array_sort(F.flatten(F.collect_list("_ids"))), " ").alias("_text")
    )
    merged = blocks.groupBy("word").agg(F.sort_array(F.collect_list(F.struct("_block", "_text"))).alias("_parts"))
    return merged.select("word", F.array_join(F.transform("_parts", lambda p: p["_text"]), " ").alias("documents"))


def inverted_index(df: DataFrame, key: str, text: str) -> DataFrame:
    """Each word of ``text`` with the ``key`` of all its occurrences, ascending, joined by spaces.

    An id repeats once per occurrence. The ids are first sorted within
    blocks of consecutive id values, then the blocks are concatenated in
    order, so no single task sorts all the ids of a very common word.
    """
    return merge_index_fragments(index_fragments(token_postings(df, key, text), key))


def _token_runs(df: DataFrame, text: str, *keep: str) -> DataFrame:
    """Each distinct token of a row with its occurrences ``_n`` and the row's number of tokens ``_len``.

    A row's tokens are sorted once, so that equal ones form a run. The work
    is linear in the text but for that sort.
    """
    ordered = df.select(*keep, F.sort_array(tokens(text)).alias("_s"))
    starts = ordered.select(
        *keep,
        "_s",
        F.filter(
            F.sequence(F.lit(0), F.size("_s") - 1),
            lambda i: F.coalesce(F.get("_s", i) != F.get("_s", i - 1), F.lit(True)),
        ).alias("_at"),
    )
    runs = F.transform(
        "_at",
        lambda at, i: F.struct(
            F.get("_s", at).alias("word"), (F.coalesce(F.get("_at", i + 1), F.size("_s")) - at).alias("n")
        ),
    )
    found = starts.select(*keep, F.size("_s").alias("_len"), runs.alias("_runs"))
    # Every row has a token. A plain explode would first filter on the size of the runs, computed a second time.
    return found.select(*keep, "_len", F.explode_outer("_runs").alias("_run")).select(
        *keep, "_len", F.col("_run.word").alias("word"), F.col("_run.n").alias("_n")
    )


def word_counts(df: DataFrame, text: str) -> DataFrame:
    """Per word: occurrences ``n`` and rows containing it ``n_docs``."""
    runs = _token_runs(df, text).where("word <> ''")
    return runs.groupBy("word").agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("n_docs"))


def word_idf(df: DataFrame, text: str) -> DataFrame:
    """Per word: rows containing it and the unsmoothed ``ln(N / doc_freq)``."""
    distinct_words = df.select(F.explode(F.array_distinct(words(text))).alias("word"))
    docs = distinct_words.groupBy("word").agg(F.count(F.lit(1)).alias("doc_freq"))
    return docs.select("word", "doc_freq", _idf(doc_count(df), F.col("doc_freq")).alias("idf"))


def term_stats(df: DataFrame, text: str, terms: DataFrame, term: str = "term", term_id: str = "term_id") -> DataFrame:
    """Document frequency and idf of each listed term.

    A row counts for a term if one of its tokens equals the term exactly;
    the empty term matches rows with an empty token, NULL text included.
    Each row's distinct tokens are first narrowed to the listed terms (a
    semi-join against the size-checked term list), so only listed terms
    are counted, not the whole vocabulary.
    """
    listed = terms.select(term_id, term)
    wanted = broadcast_if_small(terms.select(F.col(term).alias("_want")).distinct())
    doc_tokens = df.select(F.explode(F.array_distinct(tokens(text))).alias("_token"))
    hits = doc_tokens.join(wanted, F.col("_token") == F.col("_want"), "left_semi")
    freq = hits.groupBy("_token").agg(F.count(F.lit(1)).alias("_df"))
    matched = listed.join(freq, F.col(term) == F.col("_token"), "left")
    return matched.select(
        term_id,
        term,
        doc_count(df).alias("n_docs"),
        F.coalesce(F.col("_df"), F.lit(0)).cast("bigint").alias("doc_freq"),
        _idf(doc_count(df), F.col("_df")).alias("idf"),
    )


def term_idf(df: DataFrame, text: str, term: str, match: str = "token") -> DataFrame:
    """One row ``(n_docs, doc_freq, idf)`` for one term; see :func:`term_tf_idf` for the rules."""
    return _term_stats_row(df, text, term, match)


def _contains_term(text: str, term: str, match: str) -> Column:
    if match == "token":
        return F.array_contains(tokens(text), F.lit(term))
    if match == "padded":
        return F.coalesce(F.col(text), F.lit("")).contains(f" {term} ")
    raise ValueError(f"unknown match rule {match!r}")


def _term_stats_row(df: DataFrame, text: str, term: str, match: str) -> DataFrame:
    contains = _contains_term(text, term, match)
    stats = df.agg(F.count(F.lit(1)).alias("n_docs"), F.count_if(contains).alias("doc_freq"))
    return stats.withColumn("idf", _idf(F.col("n_docs"), F.col("doc_freq")))


def term_tf_idf(
    df: DataFrame, key: str, text: str, term: str, match: str = "token"
) -> tuple[DataFrame, DataFrame]:
    """TF-IDF of one term in every row, and the ``(n_docs, doc_freq, idf)`` row.

    ``tf`` is the term's token matches over all tokens, empty ones included;
    NULL text has ``tf = 0``. With ``match="token"`` a row counts for the
    document frequency when a token equals the term; with ``match="padded"``
    only when the text holds the term with a space on each side.
    """
    toks = tokens(text)
    stats = _term_stats_row(df, text, term, match)
    tf = F.size(F.filter(toks, lambda t: t == F.lit(term))) / F.size(toks)
    idf = stats.select("idf").scalar()
    scores = df.select(key, tf.alias("tf")).select(key, "tf", (F.col("tf") * idf).alias("tf_idf"))
    return scores, stats


def term_tf_idf_many(df: DataFrame, key: str, text: str, terms: DataFrame, term: str = "term", term_id: str = "term_id") -> DataFrame:
    """TF-IDF of every listed term in every row whose tokens contain it."""
    stats = term_stats(df, text, terms, term, term_id).select(F.col(term_id).alias("_tid"), "idf")
    listed = terms.select(F.col(term_id).alias("_tid"), F.col(term).alias("_term"))
    joined = _token_runs(df, text, key).join(broadcast_if_small(listed), F.col("word") == F.col("_term"))
    tf = F.col("_n") / F.col("_len")
    scored = joined.select(key, "_tid", tf.alias("tf")).join(broadcast_if_small(stats), "_tid")
    return scored.select(key, F.col("_tid").alias(term_id), "tf", (F.col("tf") * F.col("idf")).alias("tf_idf"))


def tf_idf_matrix(df: DataFrame, key: str, text: str) -> DataFrame:
    """Score of every distinct non-empty word in every row: ``tf`` and ``tf * idf``.

    Each distinct word's occurrences are counted within its row, so
    repeated input rows simply give repeated output rows; the idf table is
    joined by word.
    """
    runs = _token_runs(df, text, key).where("word <> ''")
    cells = runs.select(key, "word", (F.col("_n") / F.col("_len")).alias("tf"))
    # Each cell is one (row, distinct word), so counting cells per word gives its document frequency.
    docs = cells.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    idf = broadcast_if_small(docs.select("word", _idf(doc_count(df), F.col("_df")).alias("idf")))
    return cells.join(idf, "word").select(key, "word", "tf", (F.col("tf") * F.col("idf")).alias("tf_idf"))


def top_words(df: DataFrame, by: str, text: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each class, ties by word, ranked from 1.

    ``row_number() <= k`` lets Spark keep only the top ``k`` per class in each
    task before the shuffle.
    """
    counts = df.select(by, F.explode(words(text)).alias("word")).groupBy(by, "word").agg(
        F.count(F.lit(1)).alias("n")
    )
    order = Window.partitionBy(by).orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(by, F.col("rank").cast("int"), "word", "n")


def distinct_words_estimate(df: DataFrame, text: str, error: float = 0.005) -> DataFrame:
    """Estimate of the number of distinct non-empty words, with relative standard error ``error``.

    The sketches merge to the same state in any order, so the estimate does
    not depend on how the input is partitioned.
    """
    found = df.select(F.explode(words(text)).alias("word"))
    return found.agg(F.approx_count_distinct("word", error).alias("n_words"))


def heavy_hitters(df: DataFrame, text: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their counts.

    Counts are exact (partial aggregation keeps the shuffle to one row per
    word and task); the top ``k`` is a bounded take-ordered.
    """
    counts = df.select(F.explode(words(text)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)


def search(
    df: DataFrame, key: str, text: str, queries: DataFrame, query: str = "term", query_id: str = "term_id", k: int = 10
) -> DataFrame:
    """The ``k`` rows that match each query best, by the summed TF-IDF of the query's words they hold.

    A query's words are its distinct non-empty tokens. Document frequencies
    count every row, while rows that repeat a key give one match. Ranked by
    score, ties by key. Only the words of queries are looked up, and each task
    keeps its own best ``k`` of a query before the shuffle.
    """
    asked = broadcast_if_small(queries.select(query_id, F.explode(F.array_distinct(words(query))).alias("_word")))
    wanted = broadcast_if_small(asked.select("_word").distinct())
    runs = _token_runs(df, text, key)
    cells = materialize(
        runs.join(wanted, runs["word"] == wanted["_word"], "left_semi").select(
            key, "word", (F.col("_n") / F.col("_len")).alias("tf")
        ),
        "searched-words",
    )
    found = cells.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    idf = broadcast_if_small(found.select("word", _idf(doc_count(df), F.col("_df")).alias("_idf")))
    scored = cells.distinct().join(idf, "word").select(key, "word", (F.col("tf") * F.col("_idf")).alias("_part"))
    # Added up in order of size, so that rows with equal parts get equal scores.
    score = F.aggregate(F.array_sort(F.collect_list("_part")), F.lit(0.0), lambda a, b: a + b)
    matches = (
        scored.join(asked, F.col("word") == F.col("_word")).groupBy(query_id, key).agg(score.alias("score"))
    )
    order = Window.partitionBy(query_id).orderBy(F.col("score").desc(), F.col(key).asc())
    ranked = matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(query_id, F.col("rank").cast("int"), key, "score")
