"""The whole corpus pipeline over a few documents made up here, and what its stages do to them."""

import corpus_pipeline
from pyspark.sql import functions as F

ITEM = "Which planet of the made-up star Orrim has seven moons? It is the planet Vessa."
SHARED = "All rights to this page are kept by its owners"
PROSE = {
    1: "The harbour was quiet in the morning and two boats came back with their nets half full of fish.",
    2: "Nobody in the village could say when the old mill had been built or who had first lived there.",
    3: "After the long winter the road over the pass was opened again and the first carts went through.",
    4: "She kept the letters in a wooden box under the stairs and never spoke about them to anyone.",
    5: "A good cook tastes the soup twice before salting it and once more when the guests sit down.",
}


def documents() -> list[tuple]:
    rows = [(i, f"{text}\n{SHARED}", "en") for i, text in PROSE.items()]
    rows += [(11, PROSE[1], "en"), (12, f"Before it. {ITEM} Behind it.", "en"), (13, None, "en"), (14, "12 34 ... !", None)]
    rows += [(3, f"{PROSE[3]}\n{SHARED}", "en")]  # delivered twice
    # Columns that have the names of what the operators add.
    return [(i, t, lang, "web", len(t or ""), 0.5, "own", 7, "x") for i, t, lang in rows]


def test_stages(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double, kept string, n_lines int, lang_pred string"
    docs = spark.createDataFrame(documents(), schema)
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).cache()
        assert kept.columns == docs.columns
        ids.append(sorted(r.doc_id for r in kept.collect()))
    assert ids[0] == [1, 2, 3, 3, 4, 5, 11, 12]  # no text, no letters
    assert ids[1] == ids[0]
    assert ids[2] == [1, 2, 3, 4, 5, 12]  # a copy and a repeated row
    assert ids[3] == [1, 2, 3, 4, 5]  # the benchmark item
    # The last document that has the shared line keeps it.
    texts = {i: text + (f"\n{SHARED}" if i == 5 else "") for i, text in PROSE.items()}
    assert {r.doc_id: r.text for r in kept.collect()} == texts
    assert {(r.score, r.kept, r.n_lines, r.lang_pred, r.n_chars == len(r.text)) for r in kept.collect()} == {(0.5, "own", 7, "x", True)}


def test_run(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double, kept string, n_lines int, lang_pred string"
    spark.createDataFrame(documents(), schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in encoded.select(F.col("doc_id")).collect()) == [1, 2, 3, 4, 5]
