"""Passages planted just below and just above the shortest length that counts as repeated."""

import random

import pytest

from tableprep.llm import suffix_dedup


@pytest.mark.parametrize(("length", "removed"), [(399, 0), (400, 400), (401, 401)])
def test_shortest_repeat(spark, length, removed):
    rng = random.Random(length)

    def letters(alphabet: str, n: int) -> str:
        return "".join(rng.choices(alphabet, k=n))

    passage = letters("abcdefgh ", length)
    # The text around it uses other letters, so that no copy is longer than planted.
    texts = [letters(own, 700) + passage + letters(own, 300) for own in ("ijkl", "mnop", "qrst")] + [letters("uvwxyz", 900)]
    got = suffix_dedup.remove_repeated_strings(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in got} == {0: removed, 1: removed, 2: removed, 3: 0}
    assert {r.doc_id: bytes(r.kept).decode() for r in got} == {i: t.replace(passage, "") if removed else t for i, t in enumerate(texts)}
