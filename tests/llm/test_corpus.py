"""Corpus operators against plain Python on small tables made up here, odd rows included."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tableprep.llm import bm25, decontamination, embedding_dedup, language_id, line_dedup, main_text, page_archive
from tableprep.llm import segmentation, simhash, substring_dedup, suffix_dedup, suffix_sorting
from tableprep.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, doc string, pos int"  # columns whose names the operators also use


def made_up_texts() -> list[str | None]:
    """Random words with shared passages, exact copies, periodic and odd texts; no real language."""
    rng = random.Random(5)
    words = ["Ab", "cé", "the", "of", "x", "Yz"] + ["".join(rng.choices("abcdé", k=6)) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=90))
    texts: list[str | None] = [None, "", " \n\t", "one", "To " * 300, "a" * 900, passage, passage]
    for i in range(40):
        text = " ".join(rng.choices(words, k=rng.randint(1, 150)))
        texts.append(text + "\n" + passage[i:] + "\n" + text[:50] if i % 3 else text)
    return [*texts, texts[-1]]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(3).cache()


def test_repeated_passages(docs, rows):
    seen, want = set(), {}
    for i, text in rows:
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone |= set(range(at, at + 20))
            seen.add(window)
        want[i] = (len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone))
    got = substring_dedup.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == want


@pytest.mark.parametrize("doc_id", [None, 7])
def test_repeated_passages_of_texts_that_share_an_id(spark, doc_id):
    rng = random.Random(7)
    shared, *others = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(30)) for _ in range(4))
    source = -5 if doc_id else None
    rows = [(source, shared), (doc_id, f"{others[0]} {shared}"), (doc_id, f"{others[1]} {others[2]}"), (9, shared), (9, shared)]
    got = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(r.n_removed for r in got) == 90
    assert [(r.n_removed, r.kept) for r in got if r.doc_id == 9] == [(30, "")] * 2
    assert f"{others[1]} {others[2]}" in {r.kept for r in got}


def test_frequent_edges(spark, docs):
    texts = substring_dedup._told_apart(docs)
    marks = [
        {(r.doc, r.version, *sorted(r.marks)) for r in substring_dedup._marks(texts, 20, frequent).collect()}
        for frequent in (0.0, 0.001, 1.0)
    ]
    assert marks[0] == marks[1] == marks[2]


def test_repeated_strings(docs, rows):
    data = {i: (t or "").encode() for i, t in rows}
    counts = Counter(d[at : at + 400] for d in data.values() for at in range(len(d) - 399))
    want = {}
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for at in range(len(d) - 399):
            if counts[d[at : at + 400]] > 1:
                gone[at : at + 400] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want[i] = (len(d), int(gone.sum()), runs, bytes(b for b, g in zip(d, gone) if not g))
    got = suffix_dedup.remove_repeated_strings(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


@pytest.mark.parametrize("doc_id", [None, 7])
def test_repeated_strings_of_texts_that_share_an_id(spark, doc_id):
    rng = random.Random(6)
    shared, *others = ("".join(rng.choices("abcdefgh ", k=1000)) for _ in range(4))
    rows = [(doc_id, shared + others[0]), (doc_id, others[1] + others[2]), (1, shared)]
    got = suffix_dedup.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, bytes(r.kept).decode()) for r in got} == {(doc_id, others[0]), (doc_id, others[1] + others[2]), (1, "")}


def test_suffix_order():
    rng = random.Random(1)
    stem = bytes(rng.choices(b"ab", k=120))
    texts = [stem[: rng.randint(80, 120)] + bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(200)]
    assert [texts[i] for i in suffix_sorting.sort_suffixes(texts)] == sorted(texts)


def test_common_lines(docs, rows):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(" \t\n\x0b\f\r").translate(str.maketrans(line_dedup.UPPER, line_dedup.LOWER))].add(i)
    common = {k: max(v) for k, v in holders.items() if len(k) >= 20 and len(v) >= 3}
    want = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        key = [x.strip(" \t\n\x0b\f\r").translate(str.maketrans(line_dedup.UPPER, line_dedup.LOWER)) for x in lines]
        want[i] = (len(lines), "\n".join(x for x, k in zip(lines, key) if common.get(k, i) == i))
    got = line_dedup.drop_common_lines(docs).collect()
    assert {r.doc_id: (r.n_lines, r.kept) for r in got} == want
    assert {r.pos for r in got} == {1}


@pytest.mark.parametrize("doc_id", [None, 7])
def test_common_lines_of_texts_that_share_an_id(spark, doc_id):
    line = "a line that several documents share"
    rows = [(doc_id, f"{line}\none"), (doc_id, f"two\n{line}"), (doc_id, f"two\n{line}"), (8, f"{line}\nthree")]
    got = line_dedup.drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.kept for r in got) == [f"{line}\nthree", "one", "two", "two"]
    got = line_dedup.drop_common_lines(spark.createDataFrame(rows[1:], "doc_id long, text string")).collect()
    assert sorted(r.kept for r in got) == [f"{line}\nthree", f"two\n{line}", f"two\n{line}"]


def test_line_batches_in_any_order(spark, docs):
    # Some documents get a line that others have too.
    line = F.concat(F.lit("\nthe shared line number "), F.col("doc_id") % 7)
    docs = docs.withColumn("text", F.when(F.col("doc_id") % 3 > 0, F.concat("text", line)).otherwise(F.col("text")))
    results = []
    for order in ([0, 1, 2, 3, 4], [4, 3, 2, 1, 0], [2, 0, 4, 1, 3]):
        runs = line_dedup.LineRuns(spark, fanout=2)
        for part in order:
            runs.add(docs.where(F.col("doc_id") % 5 == part))
        results.append({(r.doc_id, r.n_dropped, r.kept) for r in runs.clean(docs).collect()})
    assert results[0] == results[1] == results[2]
    holders = Counter(r.doc_id % 7 for r in docs.where("text is not null and doc_id % 3 > 0").collect())
    assert sum(dropped for _, dropped, _ in results[0]) == sum(n - 1 for n in holders.values() if n >= 3)


def test_near_duplicates(docs, rows):
    prints = {i: simhash.fingerprint((t or "").encode(), 4) for i, t in rows}
    group = dict.fromkeys(prints)
    for i in prints:
        if group[i] is None:
            todo = [i]
            while todo:
                a = todo.pop()
                group[a] = i
                todo += [b for b in prints if group[b] is None and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()} == group


def test_close_links_across_sides():
    prints = np.array([0, 1, 3, 0xFF00], np.uint64)
    a, b = simhash.close_links(prints, np.array([0, 1, 0, 1]), 1)
    assert {frozenset(x) for x in zip(a.tolist(), b.tolist())} == {frozenset((0, 1)), frozenset((1, 3))}


def test_block_max_wand_finds_all():
    rng = random.Random(2)
    names = [f"w{i}" for i in range(40)]
    index = bm25.Index([rng.choices(names, k=rng.randint(1, 12)) for _ in range(150)])
    for _ in range(50):
        query = set(rng.sample(names, rng.randint(1, 25)))
        scores = Counter()
        for w in query & index.items.keys():
            scores.update(dict(zip(index.items[w], index.weights[w])))
        want = {i for i, s in scores.items() if s > 0.6 + 1e-9}
        assert want <= {i for i, _ in index.search(query, 0.6)} <= {i for i, s in scores.items() if s > 0.6 - 1e-9}


def test_leaks(spark, docs, rows):
    item = "Which planet of the made-up star Orrim has seven moons? It is the planet Vessa."
    leaking = docs.unionByName(spark.createDataFrame([(900, f"Ab cé {item.upper()} the of x", "x", 1)], SCHEMA))
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "..."), (4, "Nothing holds this other item at all.")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(leaking, benchmark).collect()] == [(900, 1)]
    assert decontamination.remove_leaks(leaking, benchmark).count() == len(rows)
    assert decontamination.find_leaks(leaking, benchmark.limit(0)).count() == 0


def test_similar_embeddings(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 16))
    near = base[:30] + 0.05 * rng.standard_normal((30, 16))
    vectors = [*base.tolist(), *near.tolist(), base[0].tolist(), None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    got = {r.vec_id: r for r in embedding_dedup.link_similar(
        spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).collect()}
    unit = np.array(vectors[:91], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(91)])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum() > 50
    assert got[90].component_id == 0 and not got[90].kept
    assert all(got[i].n_links == 0 and got[i].kept for i in range(91, len(vectors)))


def test_languages_held_out(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    filters = language_id.train(docs.where("doc_id % 5 <> 0"))
    got = language_id.identify(docs.where("doc_id % 5 = 0"), filters).where("lang is not null and lang_pred <> 'und'")
    assert got.where("lang = lang_pred").count() >= 0.97 * got.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {r.lang_pred for r in language_id.identify(odd, filters).collect()} == {"und"}


def test_languages_without_labels(docs):
    for labelled in (docs.limit(0), docs):
        filters = language_id.train(labelled.withColumn("lang", F.lit(None).cast("string")))
        assert {(r.lang_pred, r.score) for r in language_id.identify(docs, filters).collect()} == {("und", 0.0)}


def test_more_languages_than_bits(spark):
    rng = random.Random(4)  # made-up languages of ten words each
    words = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(10)] for _ in range(130)]
    rows = [(10 * i + j, " ".join(rng.sample(own, 9)), f"x{i:03}") for i, own in enumerate(words) for j in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language_id.identify(docs, language_id.train(docs))
    assert got.where("lang = lang_pred").count() == len(rows)


def test_pages_round_trip(spark, tmp_path):
    html = ["<p>é" + "x" * 200, "<p>é" + "x" * 200, "short", "short", None, "", "y\r\n\r\nWARC/1.1\r\n" * 20]
    pages = spark.createDataFrame([(i, f"http://a/{i}\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    page_archive.archive_pages(pages, str(tmp_path / "warc"))
    got = {r.page_id: r for r in page_archive.read_pages(spark, str(tmp_path / "warc")).collect()}
    assert [got[i].payload_bytes for i in range(7)] == [len((h or "").encode()) for h in html]
    assert [i for i in got if got[i].record_type == "revisit"] == [1] and got[1].refers_to == 0
    assert got[0].payload_digest == got[1].payload_digest
    revisits = page_archive.read_warc(spark, str(tmp_path / "warc"), payload=False).where("record_type = 'revisit'")
    assert revisits.count() == 1


def test_main_text():
    model = main_text.TreeModel({})
    page = (
        "<html><head><title>No</title></head><body><nav><ul><li><a href=/>No</a></ul></nav><article><h1>A&amp;B</h1>"
        "<p>One <b>two<br>three<p>Four<script>no('</p>')</script><div class=comments><p>No</p></div></article><footer>No</footer>"
    )
    assert model.text(page) == "A&B\nOne two three\nFour"
    assert model.text(None) == model.text("") == ""


LONG = "A long made-up sentence about a river, its bridges and its mills, as only the text of an article holds."


@pytest.mark.parametrize(("page", "text"), [
    (f"<div class=menu><a href=1>No</a></div><div id=content><h1>Title</h1><p>{LONG}<ul><li>a<li>b</ul></div>", f"Title\n{LONG}\na\nb"),
    (f"<div class=cookieBanner><p>{LONG}</div><article><p>Hi<div class=related-posts><p>{LONG}</div></article>", "Hi"),
    (f"<header>No</header><main><header><h1>T</h1></header><p>{LONG}<table><tr><td>x<td>y</table><form>No</form></main>", f"T\n{LONG}\nx\ny"),
    ("<article>" + "<p>No." * 3000 + "</article>", "\n".join(["No."] * 3000)),
    (f"<body class=has-sidebar><article><p>{LONG}</article><section id=comments><p>{LONG}<p>{LONG}</section>", LONG),
    (f"<nav>No</nav><div class='content has-sidebar'><article><p>{LONG}</article><div class=sidebar><p>{LONG}</div></div>", LONG),
    (f"<div class=menu>No</div><div class='elementor-widget elementor-widget-theme-post-content'><p>{LONG}<p>{LONG}</div>", f"{LONG}\n{LONG}"),
    (f"<form id=page><div class=menu><a href=1>No</a></div><div><h1>Title</h1><p>{LONG}<p>{LONG}</div></form><footer>No</footer>", f"Title\n{LONG}\n{LONG}"),
    (f"<article><p>{LONG}</article><section id=comments><ol>" + f"<li><div><h4>No</h4><p>{LONG}<p>{LONG}</div>" * 50 + "</ol></section>", LONG),
])
def test_main_text_of_unlike_pages(spark, page, text):
    like = f"<nav><ul><li><a href=/>No</a></ul></nav><div class=ad>No, no.</div><article><h1>T</h1><p>{LONG}<p>{LONG}</article><footer>No</footer>"
    model = main_text.train(spark.createDataFrame([(like,)] * 30, "html string"))
    assert model.text(page) == text


def test_text_after_self_closed_icons():
    model = main_text.TreeModel({})
    assert model.text("<article><p>One <svg class=icon /> two<p><math/>Three<svg><text>No</text></svg></article>") == "One two\nThree"


def test_segmentations(docs, rows):
    texts = dict(rows)
    got = segmentation.sample_segmentations(docs, tokenizer_file(), k=3).collect()
    assert all(r.exact for r in got) and len(got) == len(rows)
    assert all(len({tuple(s.ids) for s in r.samples}) == len(r.samples) == (3 if len(texts[r.doc_id] or "") > 9 else len(r.samples)) for r in got)


def test_samples_follow_their_probabilities():
    with open(tokenizer_file(), "rb") as file:
        lattice = segmentation.Lattice(file.read(), 1.0)
    pieces, rng, first, chance = np.array([278, 372]), np.random.default_rng(1), Counter(), {}
    for _ in range(4000):
        samples = lattice.sample(pieces, 2, rng)
        first[tuple(samples[0][0])] += 1
        chance |= {tuple(s[0]): np.exp(s[1]) for s in samples}
    assert max(abs(first[k] / 4000 - p) for k, p in chance.items()) < 0.04


def test_all_segmentations_of_a_word():
    with open(tokenizer_file(), "rb") as file:
        lattice = segmentation.Lattice(file.read(), 1.0)
    model = sentencepiece.SentencePieceProcessor(model_proto=lattice.model)
    usual = model.encode("unbelievable a")
    text = "".join(map(model.id_to_piece, usual))
    ways = [{(): 0.0}] + [{} for _ in text]
    for end in range(1, len(text) + 1):
        for start in range(end):
            if piece := lattice.known.get(text[start:end]):
                ways[end] |= {(*way, piece[1]): log + piece[0] for way, log in ways[start].items()}
    total = np.logaddexp.reduce(list(ways[-1].values()))
    got = {tuple(s[0].tolist()): s[1] for s in lattice.sample(np.array(usual), len(ways[-1]) + 1, np.random.default_rng(1))}
    assert got == pytest.approx({way: log - total for way, log in ways[-1].items()})
    assert any(model.piece_to_id("eli") in way for way in got)


def test_words_are_encoded_once_and_as_in_the_whole_text():
    with open(tokenizer_file(), "rb") as file:
        lattice = segmentation.Lattice(file.read(), 1.0)
    model, encoded = sentencepiece.SentencePieceProcessor(model_proto=lattice.model), []

    class Recorder:
        def encode(self, texts, num_threads):
            encoded.extend(texts)
            return model.encode(texts, num_threads=num_threads)

    # Made-up texts of characters that the model treats in different ways.
    rng = random.Random(1)
    texts = ["", " ", "  ", "a ", " a", "of the mill of the mill"] + ["".join(rng.choices("ab  \u2581\n\t.\u00e9\u6c34\U0001f600", k=30)) for _ in range(500)]
    for _ in range(2):
        n_pieces, units = lattice.read(texts, Recorder())
        for text, n, heads in zip(texts, n_pieces, units, strict=True):
            pieces = np.array(model.encode(text), np.int64)
            assert n == len(pieces)
            assert heads.tolist() == lattice.heads(pieces, np.array([n]))[0].tolist()
    assert len(encoded) == len(set(encoded)) and {"of", "the", "mill"} <= set(encoded)


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (
        substring_dedup.remove_repeated_passages(none),
        suffix_dedup.remove_repeated_strings(none),
        line_dedup.drop_common_lines(none),
        simhash.near_duplicates(none),
        segmentation.sample_segmentations(none, tokenizer_file()),
    ):
        assert result.count() == 0
