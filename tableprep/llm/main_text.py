"""Main text of web pages by inference over their trees.

Every block of a page is part of the page's frame, of its content, or of
something else (a menu, an advert, comments). A block's looks (its names,
length and links) speak for one of these states, and a potential for each kind
of tag ties a block to its parent. Sum-product messages, passed up and then
down the tree, combine all of this into each block's probability of being
content.

Tags and names that usually mark other things are evidence like the rest: a
``div`` called ``has-sidebar`` or a ``form`` around the whole page can hold the
content, above all if nothing else on the page does.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.llm.page_tree import Node, Page

FRAME, CONTENT, OTHER = STATES = range(3)
#: Marks by which authors label parts of their pages: elements, and words in class, id or role.
CONTENT_TAGS = {"article", "main"}
OTHER_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav", "select"}
CONTENT_NAMES = {"article", "content", "entry", "post", "story"}
OTHER_NAMES = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer menu modal nav navbar navigation newsletter notice popup promo promoted related replies respond share "
    "sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Names of these elements describe the page as a whole, such as ``has-sidebar``.
WHOLE = {"html", "body"} | CONTENT_TAGS
#: How a block of an unknown kind follows its parent: the chances of its states for each state above it.
FOLLOWS = ((0.60, 0.25, 0.15), (0.001, 0.98, 0.019), (1e-9, 1e-9, 1.0))
#: Most examples that count, so that pages built unlike the labelled ones are still judged by all their blocks.
TIE_EXAMPLES, LOOK_EXAMPLES = 20, 50
#: What a mark says of a block's state before any page is seen, and how many examples that is worth. Names and forms
#: also occur around the content, and small articles in sidebars; the other elements are hardly used for content.
MARKS_OTHER, MARKS_CONTENT, MARK_EXAMPLES = (0.001, 0.001, 0.998), (0.01, 0.79, 0.2), 20
ELEMENTS_OTHER = (1e-10, 1e-10, 1.0)
#: How likely a page without any content is, next to one with some, and how many characters surely are some.
NO_CONTENT, SOME_CONTENT = 1e-8, 80
#: How many blocks the children of one kind count as, at most, in what they tell their parent.
VOICES = 1.5


def is_other(node: Node, above: int) -> bool:
    """Whether a block's own marks set it apart from the content; a header of the content belongs to it."""
    return (
        node.tag in OTHER_TAGS
        or (node.tag == "header" and above == FRAME)
        or (node.tag not in WHOLE and not OTHER_NAMES.isdisjoint(node.names))
    )


def author_labels(nodes: list[Node]) -> list[int] | None:
    """State of each block by the page's own marks; None if they name no content.

    A block that holds most of the text of the page's content elements is not
    set apart by its names or by being a form.
    """
    inside: list[bool] = []
    for node in nodes:
        inside.append(node.tag in CONTENT_TAGS or (node.parent >= 0 and inside[node.parent]))
    held = [node.length * within for node, within in zip(nodes, inside)]
    for i in range(len(nodes) - 1, 0, -1):
        held[nodes[i].parent] += held[i]
    labels: list[int] = []
    for node, length in zip(nodes, held):
        above = labels[node.parent] if node.parent >= 0 else FRAME
        wraps = 2 * length > held[0] and node.tag not in OTHER_TAGS - {"form"}
        if above == OTHER or (is_other(node, above) and not wraps):
            labels.append(OTHER)
        else:
            labels.append(CONTENT if node.tag in CONTENT_TAGS else above)
    return labels if CONTENT in labels else None


def marks(node: Node) -> list[str]:
    """The block's tag and names that usually tell what it is."""
    found = ["mark " + node.tag] if node.tag in OTHER_TAGS or node.tag in CONTENT_TAGS else []
    if node.names and node.tag not in WHOLE:
        found += ["mark ." + x for x in sorted(OTHER_NAMES.intersection(node.names))]
    return found


def looks(node: Node) -> tuple[str, ...]:
    """Features of a block by itself."""
    length = "length " + str(min(node.length, 4096).bit_length() // 2)
    linked = "linked " + str(4 * min(node.linked, node.length) // node.length) if node.length else "no text"
    return (length, linked, *("name " + x for x in sorted(set(node.names) - OTHER_NAMES)), *marks(node))


class TreeModel:
    """Potentials counted from labelled pages, and sum-product inference with them."""

    def __init__(self, counts: dict[str, int]) -> None:
        self.counts = Counter(counts)
        self.blocks = [sum(n for k, n in self.counts.items() if k.startswith("length ") and k.endswith(f"|{y}")) for y in STATES]
        self.ties: dict[str, tuple[tuple[float, ...], ...]] = {}
        self.seen: dict[tuple[str, ...], tuple[float, ...]] = {}

    @staticmethod
    def count(page: Page, labels: list[int]) -> Counter:
        """What one labelled page adds to the counts."""
        counts: Counter = Counter()
        for node, y in zip(page.nodes, labels):
            above = labels[node.parent] if node.parent >= 0 else FRAME
            if not is_other(node, above):  # a mark says nothing about other blocks of the same kind
                counts[f"tag {node.tag}|{above}|{y}"] += 1
            counts.update(f"{x}|{y}" for x in looks(node))
        return counts

    def _tie(self, tag: str) -> tuple[tuple[float, ...], ...]:
        """Chances of a block's states given its tag, for each state of its parent."""
        if tag not in self.ties:
            rows = []
            for above in STATES:
                n = [self.counts[f"tag {tag}|{above}|{y}"] for y in STATES]
                weight = min(1.0, TIE_EXAMPLES / max(1, sum(n)))
                p = [weight * x + 2 * follows for x, follows in zip(n, FOLLOWS[above])]
                if above == FRAME and tag == "header":
                    p[OTHER] += 50 * TIE_EXAMPLES
                rows.append(tuple(x / sum(p) for x in p))
            self.ties[tag] = tuple(rows)
        return self.ties[tag]

    def _mark(self, mark: str) -> list[float]:
        """Chances of a block's states given one of its marks."""
        n = [self.counts[f"{mark}|{y}"] for y in STATES]
        weight = min(1.0, LOOK_EXAMPLES / max(1, sum(n)))
        tag = mark.removeprefix("mark ")
        usual = MARKS_CONTENT if tag in CONTENT_TAGS else ELEMENTS_OTHER if tag in OTHER_TAGS - {"form"} else MARKS_OTHER
        return [(weight * x + MARK_EXAMPLES * u) / (weight * sum(n) + MARK_EXAMPLES) for x, u in zip(n, usual)]

    def _look(self, features: tuple[str, ...]) -> tuple[float, ...]:
        """How well a block's features fit each state."""
        if features not in self.seen:
            if len(self.seen) > 100_000:
                self.seen.clear()
            p = [1.0] * 3
            marked = [self._mark(x) for x in features if x.startswith("mark ")]
            if marked:
                p = [sum(x) / len(marked) for x in zip(*marked)]
            for x in features[: len(features) - len(marked)]:
                for y in STATES:
                    weight = min(1.0, LOOK_EXAMPLES / max(1, self.blocks[y]))
                    # The root, as the features of a block and of its neighbours repeat each other.
                    p[y] *= ((weight * self.counts[f"{x}|{y}"] + 1) / (weight * self.blocks[y] + 8)) ** 0.5
                if x.removeprefix("name ") in CONTENT_NAMES:
                    p[CONTENT] *= 5
            self.seen[features] = tuple(x / sum(p) for x in p)
        return self.seen[features]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Probability of each block to be content.

        Children of one kind repeat each other in what they tell their parent,
        so thousands of short paragraphs weigh no more than a few.
        """
        ties = [self._tie(n.tag) for n in nodes]
        belief = [self._look(looks(n)) for n in nodes]
        kinds = Counter((n.parent, n.tag) for n in nodes)
        up: list[tuple[float, ...]] = [(1.0, 1.0, 1.0)] * len(nodes)
        # Chance that a block and all it holds have no content to speak of, for each state of the block and of its parent.
        bare = [[1.0, 0.0 if n.tag in CONTENT_TAGS else max(0.0, 1 - n.length / SOME_CONTENT), 1.0] for n in nodes]
        bare_below: list[list[float]] = [[]] * len(nodes)
        for i in range(len(nodes) - 1, -1, -1):  # children come after their parents
            f, c, o = belief[i]
            up[i] = tuple([max(a * f + b * c + d * o, 1e-200) for a, b, d in ties[i]])
            f, c, o = (x * y for x, y in zip(belief[i], bare[i]))
            bare_below[i] = [(a * f + b * c + d * o) / total for (a, b, d), total in zip(ties[i], up[i])]
            if (above := nodes[i].parent) >= 0:
                bare[above] = [x * y for x, y in zip(bare[above], bare_below[i])]
                voice = min(1.0, VOICES / kinds[above, nodes[i].tag])
                belief[above] = _scaled([x * y**voice for x, y in zip(belief[above], up[i])])
        # Chances of each block's states in all pages, and in those without content.
        whole: list[tuple[float, ...]] = []
        empty: list[tuple[float, ...]] = []
        for i, node in enumerate(nodes):
            above = node.parent
            f, c, o = (x / y for x, y in zip(whole[above] if above >= 0 else (1.0, 0.0, 0.0), up[i]))
            whole.append(_scaled([(f * x + c * y + o * z) * b for x, y, z, b in zip(*ties[i], belief[i])]))
            f, c, o = (x / max(y * z, 1e-200) for x, y, z in zip(empty[above] if above >= 0 else (1.0, 0.0, 0.0), up[i], bare_below[i]))
            empty.append(_scaled([(f * x + c * y + o * z) * b * e for x, y, z, b, e in zip(*ties[i], belief[i], bare[i])]))
        unlikely = (1 - NO_CONTENT) * bare_below[0][FRAME]
        return [(p[CONTENT] - unlikely * q[CONTENT]) / (1 - unlikely) for p, q in zip(whole, empty)]

    def text(self, html: str | None) -> str:
        """Blocks that are content, in page order, one per line."""
        page = Page(html or "")
        content = self.marginals(page.nodes)
        return "\n".join(text for node, text in page.texts if content[node] > 0.5)


def _scaled(values: list[float]) -> tuple[float, ...]:
    """Values that sum to one; none is zero, so that long products stay positive."""
    values = [max(x, 1e-200) for x in values]
    total = sum(values)
    return tuple([max(x / total, 1e-200) for x in values])


def train(pages: DataFrame, sample: int = 2000) -> TreeModel:
    """Learn potentials from about ``sample`` random pages whose authors marked their content."""
    n = pages.where("html is not null").count()
    draw = F.pmod(F.xxhash64("html"), F.lit(1 << 20)) / F.lit(1 << 20)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for html in batch.column("html").to_pylist():
                page = Page(html)
                if labels := author_labels(page.nodes):
                    total.update(TreeModel.count(page, labels))
        yield pa.RecordBatch.from_arrays([pa.array([json.dumps(total)])], names=["counts"])

    counts: Counter = Counter()
    for row in pages.select("html").where("html is not null").where(draw < sample / max(n, 1)).mapInArrow(run, "counts string").toLocalIterator():
        counts.update(json.loads(row.counts))
    return TreeModel(dict(counts))


def extract(pages: DataFrame, model: TreeModel) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page; empty if the html is null or has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    schema = pages.select("page_id", "url", F.lit("").alias("text")).schema
    return pages.select("page_id", "url", "html").mapInArrow(run, schema)
