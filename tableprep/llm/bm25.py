"""A small BM25 inverted index searched with block-max WAND."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping

K1, B = 1.2, 0.75
BLOCK = 32
WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    """Lower-case words, without punctuation."""
    return WORD.findall((text or "").lower())


class Index:
    """Posting lists of (item, weight), cut into blocks that know their largest weight.

    Weights are BM25 scores divided by what an item scores against its own
    words, so 1.0 means that all of an item was found, however long it is.

    ``statistics`` describe the collection that ``items`` are a part of: how many
    items hold each word, how many items there are, and their mean length.
    Without them the given items are the whole collection.
    """

    def __init__(self, items: list[list[str]], statistics: tuple[Mapping[str, int], int, float] | None = None) -> None:
        df, total, mean = statistics or (
            Counter(w for words in items for w in set(words)),
            len(items),
            sum(map(len, items)) / max(1, len(items)) or 1,
        )
        self.items: dict[str, list[int]] = {}
        self.weights: dict[str, list[float]] = {}
        for i, words in enumerate(items):
            scores = {
                w: math.log(1 + (total - df[w] + 0.5) / (df[w] + 0.5))
                * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(words) / mean))
                for w, tf in Counter(words).items()
            }
            own = sum(scores.values())
            for w, score in scores.items():
                self.items.setdefault(w, []).append(i)
                self.weights.setdefault(w, []).append(score / own)
        self.block_most = {
            w: [max(x[at : at + BLOCK]) for at in range(0, len(x), BLOCK)] for w, x in self.weights.items()
        }
        self.most = {w: max(x) for w, x in self.weights.items()}

        self.common = {w for w in self.items if df[w] > max(2, total / 50)}

    def needed(self, threshold: float) -> dict[str, list[tuple[int, float]]]:
        """Per word, (item, share): the shares of an item in any words that reach ``threshold`` sum to 1.

        Takes an item's common words as found and shares out what its other
        words must still add, so common words need not be looked up to rule
        an item out.
        """
        given = [0.0] * (max((x[-1] for x in self.items.values()), default=-1) + 1)
        for w in self.common:
            for i, weight in zip(self.items[w], self.weights[w]):
                given[i] += weight
        shares: dict[str, list[tuple[int, float]]] = {}
        for w, items in self.items.items():
            for i, weight in zip(items, self.weights[w]):
                if given[i] > threshold * 0.8:  # made of common words
                    shares.setdefault(w, []).append((i, weight / threshold))
                elif w not in self.common:
                    shares.setdefault(w, []).append((i, weight / (threshold - given[i])))
        return shares

    def search(self, words: set[str], threshold: float) -> list[tuple[int, float]]:
        """All items whose score against ``words`` is at least ``threshold``."""
        lists = [[self.items[w][0], 0, w] for w in words if w in self.items]
        found = []
        while lists:
            lists.sort(key=lambda x: x[0])
            bound, pivot = 0.0, None
            for n, (item, _, w) in enumerate(lists):
                bound += self.most[w]
                if bound >= threshold:
                    pivot = item
                    break
            if pivot is None:
                break
            while n + 1 < len(lists) and lists[n + 1][0] == pivot:
                n += 1
            # What the blocks that hold the pivot could give at most, and where the first of them ends.
            bound, block_end = 0.0, math.inf
            for _, at, w in lists[: n + 1]:
                items = self.items[w]
                block = bisect_left(items, pivot, at) // BLOCK
                if block < len(self.block_most[w]):
                    bound += self.block_most[w][block]
                    block_end = min(block_end, items[min((block + 1) * BLOCK, len(items)) - 1])
            if bound < threshold:
                after = lists[n + 1][0] if n + 1 < len(lists) else math.inf
                self._advance(lists, n + 1, max(pivot + 1, min(block_end + 1, after)))
            elif lists[0][0] == pivot:
                score = sum(self.weights[w][at] for _, at, w in lists[: n + 1])
                if score >= threshold:
                    found.append((pivot, score))
                self._advance(lists, n + 1, pivot + 1)
            else:
                self._advance(lists, n + 1, pivot)
        return found

    def _advance(self, lists: list[list], n: int, item: float) -> None:
        """Move the first ``n`` cursors on to ``item``; drop those at their end."""
        for cursor in lists[:n]:
            if cursor[0] < item:
                items = self.items[cursor[2]]
                at = bisect_left(items, item, cursor[1])
                cursor[0], cursor[1] = (items[at], at) if at < len(items) else (math.inf, at)
        lists[:] = [x for x in lists if x[0] != math.inf]
