"""Deep-shallow sorting of suffixes, and the longest repeats around their starts."""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes compared at a time, and the depth at which a group of suffixes is left to a blind trie.
STEP, SHALLOW = 8, 96


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two texts share."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def sort_suffixes(texts: list[bytes], depth: int = 0) -> list[int]:
    """Indices of ``texts`` in order; the first ``depth`` bytes are known to be equal.

    Multikey quicksort orders the texts to a shallow depth. Groups that still
    agree there share a long prefix, which a blind trie sorts with one full
    comparison per text.
    """
    order: list[int] = []
    stack = [(list(range(len(texts))), depth)]
    while stack:
        group, at = stack.pop()
        if len(group) < 2:
            order += group
        elif at >= SHALLOW:
            order += BlindTrie(texts, group).in_order()
        else:
            pivot = texts[group[len(group) // 2]][at : at + STEP]
            less, same, more = [], [], []
            for i in group:
                part = texts[i][at : at + STEP]
                (same if part == pivot else less if part < pivot else more).append(i)
            stack.append((more, at))
            if len(pivot) < STEP:  # these texts end here, so they are equal
                stack += [([i], at) for i in reversed(same)]
            else:
                stack.append((same, at + STEP))
            stack.append((less, at))
    return order


class BlindTrie:
    """Patricia trie that stores only where texts branch.

    A node is ``[depth, children by byte]``; a text that ends at a node's depth
    is its child ``-1``. A leaf is the list of equal texts.
    """

    def __init__(self, texts: list[bytes], group: list[int]) -> None:
        self.texts = texts
        self.root: tuple | list = [group[0]]
        for i in group[1:]:
            self._insert(i)

    def _byte(self, text: bytes, depth: int) -> int:
        return text[depth] if depth < len(text) else -1

    def _insert(self, i: int) -> None:
        text, node = self.texts[i], self.root
        while isinstance(node, tuple):  # blind: only branching bytes are looked at
            node = node[1].get(self._byte(text, node[0])) or next(iter(node[1].values()))
        other = self.texts[node[0]]
        depth = common_prefix(text, other)
        if depth == len(text) == len(other):
            node.append(i)
            return
        parent, node = None, self.root
        while isinstance(node, tuple) and node[0] < depth:
            parent, node = node, node[1][self._byte(text, node[0])]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][self._byte(text, depth)] = [i]
            return
        split = (depth, {self._byte(other, depth): node, self._byte(text, depth): [i]})
        if parent is None:
            self.root = split
        else:
            parent[1][self._byte(text, parent[0])] = split

    def in_order(self) -> list[int]:
        out: list[int] = []
        stack = [self.root]
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack += [node[1][b] for b in sorted(node[1], reverse=True)]
            else:
                out += node
        return out


def longest_repeats(before: list[bytes], after: list[bytes], length: int, depth: int) -> list[tuple[int, int]]:
    """How far the repeated text around each anchor reaches: (bytes before, bytes after) it.

    ``before`` is the text left of each anchor read backwards, ``after`` the
    text from it on, whose first ``depth`` bytes are equal in all. A text counts as
    repeated if it is at least ``length`` bytes long, holds the anchor and also
    surrounds another anchor of the list. (0, 0): nothing is repeated.
    """
    left, right = _Neighbours(before, 0), _Neighbours(after, depth)
    reach = []
    for i in range(len(after)):
        a = right.farthest(i, left, length)
        reach.append((left.farthest(i, right, length), a) if a else (0, 0))
    return reach


class _Neighbours:
    """Sorted texts with the prefixes that neighbours share."""

    def __init__(self, texts: list[bytes], depth: int) -> None:
        self.texts = texts
        self.order = sort_suffixes(texts, depth)
        self.rank = [0] * len(texts)
        for rank, i in enumerate(self.order):
            self.rank[i] = rank
        self.shared = [0] + [common_prefix(texts[a], texts[b]) for a, b in zip(self.order, self.order[1:])] + [0]

    def most(self, i: int) -> int:
        return max(self.shared[self.rank[i]], self.shared[self.rank[i] + 1])

    def near(self, i: int, enough: int) -> Iterator[tuple[int, int]]:
        """(shared prefix, index) of the texts that share ``enough`` bytes with text ``i``, longest first."""
        low, high = self.rank[i], self.rank[i] + 1
        down, up = self.shared[low], self.shared[high]
        while max(down, up) >= max(enough, 1):
            if down >= up:
                low -= 1
                yield down, self.order[low]
                down = min(down, self.shared[low])
            else:
                yield up, self.order[high]
                high += 1
                up = min(up, self.shared[high])

    def farthest(self, i: int, across: _Neighbours, length: int) -> int:
        """Longest prefix shared with a text that shares enough on the other side too.

        Goes outwards from the text's rank on both sides at once. Either walk
        alone meets every text that could reach ``length``, so the shorter one
        decides, and a prefix that very many texts share costs little.
        """
        others = across.near(i, length - self.most(i))
        best = 0
        for shared, j in self.near(i, length - across.most(i)):
            if shared + common_prefix(across.texts[i], across.texts[j]) >= length:
                return shared
            other = next(others, None)
            if other is None:
                return best
            own = common_prefix(self.texts[i], self.texts[other[1]])
            if own + other[0] >= length:
                best = max(best, own)
        return 0
