"""Group the spelling variants of words by their most frequent form.

Two spellings are near if one edit turns one into the other. The edit lies in
one half of the word, so the other half matches exactly: words are indexed in
parts by how they begin and once more by how they end, and each word is looked
up in one part of either kind. The index of a part is a bidirectional FM-index,
built by the task that holds the part.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.llm.indexed_search import search_parts
from tableprep.llm.word_index import WordIndex
from tableprep.operators.ranking import global_positions
from tableprep.workspace import materialize

PART_WORDS = 50000
WORD = "([A-Za-zÀ-ÿ]+)"


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences in ``docs(text)``.

    Words are runs of Latin letters with A to Z in lower case. Shorter and rarer ones are left out. Null texts have no words.
    """
    # lower is much faster than translate, and changes A to Z alone in words of ASCII letters.
    lower = F.when(F.octet_length("word") == F.length("word"), F.lower("word")).otherwise(
        F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), 1)).alias("word"))
        .where(F.length("word") >= min_length)
        .groupBy(lower.alias("word"))
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )


def group_variants(words: DataFrame, dominance: int = 2) -> DataFrame:
    """The usual form of every spelling in ``words(word, n)``.

    Adds ``n_near`` (words at one inserted, deleted or replaced code point),
    ``form`` (the most frequent of them, the smallest in code-point order
    among equals) with its count ``form_n``, and ``root``, the last word that
    is reached by following forms. A word has no form unless that is at least
    ``dominance`` times as frequent; its root is then the word itself.

    ``dominance`` has to be over 1, so that forms never lead back. Words must
    be distinct; null and empty ones are left out, as are other columns. A
    table without words gives no rows.
    """
    if dominance <= 1:
        raise ValueError("dominance must be over 1")
    # Numbers in code-point order stand for the words from here on.
    vocabulary = materialize(
        global_positions(words.select("word", "n").where("word <> ''"), [F.col("word").asc()], out="id"), "vocabulary"
    )
    near = materialize(_nearest(vocabulary), "near-words")
    forms = near.where(F.col("form_n") >= F.col("n") * dominance).select("id", "form", "form_n")
    spelled = vocabulary.select(F.col("id").alias("form_id"), F.col("word").alias("form_word"))
    return (
        vocabulary.join(near.select("id", "n_near"), "id", "left")
        .join(forms, "id", "left")
        .join(_roots(forms), "id", "left")
        .join(spelled, F.col("form") == F.col("form_id"), "left")
        .drop("form", "form_id")
        .withColumnRenamed("form_word", "form")
        .join(spelled, F.col("root") == F.col("form_id"), "left")
        .select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            "form",
            "form_n",
            F.coalesce("form_word", "word").alias("root"),
        )
    )


def _nearest(vocabulary: DataFrame) -> DataFrame:
    """``id``, ``n``, the number of near words, and the id and count of the most frequent one."""
    size = vocabulary.agg(F.count("*").alias("words"), F.min(F.length("word")).alias("shortest")).first()
    blocks = max(1, math.ceil(size["words"] / PART_WORDS))
    # Words that match in the left half begin alike, the others end alike.
    letters = min(2, (size["shortest"] or 0) // 2)
    begin, end = F.substring("word", 1, letters), F.substring("word", -letters, letters)
    ends = vocabulary.withColumn(
        "block",
        F.explode(
            F.array(
                F.pmod(F.xxhash64(begin), F.lit(blocks)) * 2,
                F.pmod(F.xxhash64(end), F.lit(blocks)) * 2 + 1,
            )
        ),
    )
    # A block of very common beginnings or endings is indexed in several parts, all of which its words are looked up in.
    parts = ends.groupBy("block").agg(F.ceil(F.count("*") / PART_WORDS).cast("int").alias("parts"))
    dealt = ends.join(F.broadcast(parts), "block")
    part = (F.col("block") * 2**20 + F.col("tile")).alias("part")
    found = search_parts(
        dealt.withColumn("tile", F.pmod("id", "parts")).select(part, "id", "n", "word"),
        dealt.withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(part, "id", "n", "word"),
        _build,
        _search,
        "id long, n long, near long, near_n long",
    )
    best = F.max(F.struct("near_n", (-F.col("near")).alias("order")))
    return (
        found.repartition("id")
        .groupBy("id", "n", "near", "near_n")  # some pairs are found from both halves
        .agg(F.lit(1))
        .groupBy("id", "n")
        .agg(F.count("*").alias("n_near"), best.alias("best"))
        .select("id", "n", "n_near", (-F.col("best.order")).alias("form"), F.col("best.near_n").alias("form_n"))
    )


def _build(words: pa.Table) -> tuple[WordIndex, pa.Table]:
    return WordIndex(words.column("word").to_pylist()), words.select(["id", "n"]).combine_chunks()


def _search(index: tuple[WordIndex, pa.Table], words: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    tree, known = index
    right = words.column("part")[0].as_py() // 2**20 % 2 == 0
    for word, near in tree.one_edit_away(words.column("word").to_pylist(), right):
        mine, other = words.select(["id", "n"]).take(pa.array(word)), known.take(pa.array(near))
        yield pa.RecordBatch.from_arrays(
            [*mine.columns, *(c.combine_chunks() for c in other.columns)], names=["id", "n", "near", "near_n"]
        )


def _roots(forms: DataFrame) -> DataFrame:
    """``id`` and ``root``, the last word that following forms leads to.

    Each round joins the links with themselves, which doubles their reach.
    """
    links = materialize(forms.select("id", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-forms")
    while not links.where("moved").isEmpty():
        onward = links.select(F.col("id").alias("root"), F.col("root").alias("next"))
        links = materialize(
            links.join(onward, "root", "left").select(
                "id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            "word-forms",
        )
    return links.select("id", "root")
