"""Web pages as trees of blocks."""

from __future__ import annotations

import re
from html.parser import HTMLParser

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary "
    "table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is never text of the page.
HIDDEN = frozenset("audio button canvas head iframe math noscript object script style svg template textarea title video".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Open elements that a start tag ends, up to the nearest element of the second set.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
#: The words of names such as ``cookie-banner``, ``cookie_banner2`` and ``cookieBanner``.
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node:
    """A block element: its tag, the words of its class, id and role, and its own text."""

    __slots__ = ("tag", "names", "parent", "length", "linked")

    def __init__(self, tag: str, names: list[str], parent: int) -> None:
        self.tag, self.names, self.parent = tag, names, parent
        self.length = self.linked = 0


class Page(HTMLParser):
    """``nodes`` in document order, parents first, and ``texts`` as (node, text) in page order."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", [], -1)]
        self.texts: list[tuple[int, str]] = []
        self.open = [("html", 0)]  # tag and node of each open block
        self.parts: list[str] = []
        self.hidden: list[str] = []
        self.links = 0
        self.feed(html)
        self.close()
        self._end_text()

    def _end_text(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            node = self.open[-1][1]
            self.nodes[node].length += len(text)
            self.texts.append((node, text))

    def _close_blocks(self, tags: set[str], within: set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.open[at][0]
            if tag in tags:
                self._end_text()
                del self.open[at:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in HIDDEN:
            self.hidden.append(tag)
        if self.hidden:
            if tag != "body":
                return
            self.hidden.clear()  # a head that was never closed
        if tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.links += 1
        if tag not in BLOCKS:
            return
        self.links = 0
        self._close_blocks({"p"}, {"td", "th", "table", "button"})
        if tag in ENDS:
            self._close_blocks(*ENDS[tag])
        self._end_text()
        if tag in VOID or tag == "html":
            return
        names = [x.lower() for k, v in attrs if v and k in ("class", "id", "role") for x in NAME.findall(v)]
        self.nodes.append(Node(tag, names, self.open[-1][1]))
        self.open.append((tag, len(self.nodes) - 1))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in ("svg", "math"):  # only these can close themselves
            self.handle_starttag(tag, attrs)  # "<div/>" opens a div, as in browsers

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                del self.hidden[self.hidden.index(tag) :]
            return
        if tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self._close_blocks({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.nodes[self.open[-1][1]].linked += len(data)
