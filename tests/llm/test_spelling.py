"""Spelling variants against all edits of every word, tried out one by one."""

import random
from collections import Counter

import pytest

from tableprep.llm import spelling, word_index


def edits(word: str, letters: set[str]) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + c + b[k:] for a, b in cuts for c in letters for k in (0, 1) if len(b) >= k}
    return (near | {a + b[1:] for a, b in cuts if b}) - {word}


def expected(counts: dict[str, int], dominance: int) -> dict[str, tuple]:
    letters, rows = set("".join(counts)), {}
    for word, n in counts.items():
        near = sorted((v for v in edits(word, letters) if v in counts), key=lambda v: (-counts[v], v))
        form = near[0] if near and counts[near[0]] >= dominance * n else None
        rows[word] = [n, len(near), form, counts.get(form)]
    for word, row in rows.items():
        root = word
        while rows[root][2]:
            root = rows[root][2]
        row.append(root)
    return {word: tuple(row) for word, row in rows.items()}


@pytest.mark.parametrize("letters", ["ab", "abcdeé"])
@pytest.mark.parametrize("seed", range(10))
def test_index_finds_all_words_at_one_edit(letters, seed):
    rng = random.Random(seed)
    words = list({"".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(rng.choice([1, 5, 150]))})
    queries = words + [w + "z" for w in words[:5]] + ["q" * 40]
    index = word_index.WordIndex(words)
    found = {
        (queries[a], words[b])
        for right in (True, False)
        for some, near in index.one_edit_away(queries, right)
        for a, b in zip(some, near)
    }
    assert found == {(q, w) for q in queries for w in edits(q, set(letters)) & set(words)}


@pytest.mark.parametrize(("part_words", "shortest"), [(50000, 1), (40, 5), (3, 4)])
def test_variants(spark, monkeypatch, part_words, shortest):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)  # a few words a part make common endings span several
    rng = random.Random(part_words)
    words = {"".join(rng.choices("abé", k=rng.randint(shortest, 7))) for _ in range(300)}
    counts = {w: rng.choice([1, 2, 3, 4, 7, 8, 20, 50]) for w in sorted(words)}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 5, "x"), ("", 5, "x")], "word string, n long, form string")
    got = spelling.group_variants(table.repartition(3)).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in got} == expected(counts, 2)
    assert len(got) == len(counts)


def test_counting(spark):
    texts = ["Hello hello HELLO, café-society x2y", None, "", "École ÉCOLE école École École", "ab " * 9, "hello\nCAFÉS cafés", "w" * 50000]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = {r.word: r.n for r in spelling.count_words(docs, min_length=5, min_count=2).collect()}
    want = Counter(["hello"] * 4 + ["École"] * 4)  # only A to Z lose their case
    assert got == want


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_case_is_changed_after_extraction(spark):
    docs = spark.createDataFrame([("ÀÉcole Straße STRASSE ÀÉCOLE \u212aelvin KELVIN",), ("àécole strasse",), (None,), ("",)], "text string")
    counts = spelling.count_words(docs, min_length=5, min_count=1)
    want = {"ÀÉcole": 2, "straße": 1, "strasse": 2, "elvin": 1, "kelvin": 1, "àécole": 1}
    assert {r.word: r.n for r in counts.collect()} == want
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "regexp_extract_all(text" in plan  # not on a changed copy of every text


def test_words_without_a_count(spark):
    rows = [(0, "abcd", None), (1, "abce", 4), (2, "abcf", 9), (3, "abcg", 9), (4, "zzzz", 1)]
    near = spelling._nearest(spark.createDataFrame(rows, "id long, word string, n long"))
    assert {r.id: (r.n_near, r.form, r.form_n) for r in near.collect()} == {0: (3, 2, 9), 1: (3, 2, 9), 2: (3, 3, 9), 3: (3, 2, 9)}
