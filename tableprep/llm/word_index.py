"""A bidirectional FM-index over a list of words, searched for words at one edit.

The words are written one after another, each behind a delimiter, and read in
a circle. Sorting all suffixes of this text gives every pattern an interval of
ranks; a second index over the reversed text keeps the matching interval, so a
pattern can grow at both ends. Whole arrays of patterns are extended at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in one array, and where each word starts, the end included."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    return codes, np.concatenate([[0], np.cumsum([len(w) for w in words], dtype=np.int64)])


def circular_suffix_order(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of a circular text in sorted order, by doubling the compared length."""
    _, ranks = np.unique(text, return_inverse=True)
    length = 1
    while ranks.max() < len(text) - 1:
        _, ranks = np.unique(ranks * len(text) + np.roll(ranks, -length), return_inverse=True)
        length *= 2
    order = np.empty(len(text), np.int64)
    order[ranks] = np.arange(len(text))
    return order


class SymbolRanks:
    """For intervals of a sequence: which symbols they hold, where those rank and how many are smaller.

    A wavelet matrix: one array per bit of the symbols, with the sequence
    sorted stably by the bits before.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.zeros: list[np.ndarray] = []
        self.bits = max(1, int(alphabet - 1).bit_length())
        counts = np.bincount(symbols, minlength=1 << self.bits)
        for bit in reversed(range(self.bits)):
            ones = (symbols >> bit) & 1
            self.zeros.append(np.concatenate([[0], np.cumsum(1 - ones)]).astype(np.int32))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])
        # Sorted by their last bit first, the symbols end in another order than the suffixes that they start.
        ends = np.zeros(1 << self.bits, np.int64)
        ends[symbols[::-1]] = np.arange(len(symbols))[::-1]
        self.shift = np.concatenate([[0], np.cumsum(counts)[:-1]]) - ends

    def follow(self, low: np.ndarray, size: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rank interval (start, size) behind one symbol each, and the number of smaller symbols."""
        high, smaller = low + size, np.zeros_like(low)
        for level, zeros in enumerate(self.zeros):
            one = (symbol >> (self.bits - 1 - level)) & 1 == 1
            a, b = zeros[low], zeros[high]
            smaller += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return low + self.shift[symbol], high - low, smaller

    def branch(self, low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols that each interval holds: the number of the interval, and the symbol."""
        owner, symbol, high = np.arange(len(low)), np.zeros_like(low), low + size
        for zeros in self.zeros:
            a, b = zeros[low], zeros[high]
            owner, symbol = np.concatenate([owner, owner]), np.concatenate([symbol * 2, symbol * 2 + 1])
            low, high = np.concatenate([a, zeros[-1] + low - a]), np.concatenate([b, zeros[-1] + high - b])
            held = high > low
            owner, symbol, low, high = owner[held], symbol[held], low[held], high[held]
        return owner, symbol


@dataclass
class Patterns:
    """Rank intervals of patterns in the text (``low``) and in the reversed text (``back``)."""

    low: np.ndarray
    back: np.ndarray
    size: np.ndarray

    def pick(self, rows: np.ndarray) -> Patterns:
        return Patterns(self.low[rows], self.back[rows], self.size[rows])


class WordIndex:
    """The index of distinct, non-empty words. Delimiters are symbol 0."""

    def __init__(self, words: list[str]):
        codes, starts = code_points(words)
        self.alphabet = np.unique(codes)
        text = np.zeros(len(codes) + len(words), np.int64)
        word = np.repeat(np.arange(len(words)), np.diff(starts))
        text[np.arange(len(codes)) + word + 1] = np.searchsorted(self.alphabet, codes) + 1
        order = circular_suffix_order(text)
        symbols = len(self.alphabet) + 1
        self.before = SymbolRanks(text[order - 1], symbols)
        back = text[::-1]
        self.after = SymbolRanks(back[circular_suffix_order(back) - 1], symbols)
        # Delimiters come first in the order; each belongs to the word behind it.
        self.word_at = np.searchsorted(starts[:-1] + np.arange(len(words)), order[: len(words)])
        self.length = len(text)

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        """Code points as symbols, -1 if no word of the index holds them."""
        at = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == codes, at + 1, -1)

    def extend(self, patterns: Patterns, symbol: np.ndarray, right: bool) -> Patterns:
        """Patterns grown by one symbol each, at the right or the left end."""
        own, other = (patterns.back, patterns.low) if right else (patterns.low, patterns.back)
        low, size, smaller = (self.after if right else self.before).follow(own, patterns.size, np.maximum(symbol, 0))
        size = np.where(symbol < 0, 0, size)
        return Patterns(other + smaller, low, size) if right else Patterns(low, other + smaller, size)

    def one_edit_away(self, words: list[str], right: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (number of the given word, number of the indexed word) at one edit in one half.

        The edit is one symbol inserted, deleted or replaced. With ``right`` it
        lies in the right half and the left half, rounded down, matches exactly;
        otherwise it is the other way round. Both searches together
        find all words at one edit, some of them twice.
        """
        codes, starts = code_points(words)
        symbol, length = self.symbols(codes), np.diff(starts)
        half = length // 2
        exact, free = (half, length - half) if right else (length - half, half)

        def at(query: np.ndarray, step: np.ndarray) -> np.ndarray:
            """The symbol that is ``step`` places into the free half, seen from the middle; then the delimiter."""
            place = starts[query] + half[query] + (step if right else -1 - step)
            return np.where(step < free[query], symbol[np.clip(place, 0, len(symbol) - 1)], 0)

        query = np.arange(len(words))
        whole = np.full(len(words), self.length)
        patterns = Patterns(np.zeros_like(whole), np.zeros_like(whole), whole)
        for step in range(int(exact.max(initial=0)) + 1):  # from the middle outwards, up to the delimiter
            live = step <= exact[query]
            inner = starts[query] + half[query] + (-1 - step if right else step)
            new = np.where(step < exact[query], symbol[np.clip(inner, 0, len(symbol) - 1)], 0)
            grown = self.extend(patterns, new, right=not right)
            patterns = Patterns(*(np.where(live, a, b) for a, b in zip(vars(grown).values(), vars(patterns).values())))
            alive = patterns.size > 0
            query, patterns = query[alive], patterns.pick(alive)

        edited, edited_step, edited_patterns = query[:0], query[:0], patterns.pick(query[:0])
        step = 0
        while len(query) or len(edited):
            # Patterns with their edit behind them have one way to go on.
            new = at(edited, edited_step)
            edited_patterns = self.extend(edited_patterns, new, right)
            alive = edited_patterns.size > 0
            done = alive & (edited_step == free[edited])
            if done.any():
                ends = edited_patterns.pick(done)
                yield edited[done], self.word_at[ends.low]
            alive &= ~done
            edited, edited_step, edited_patterns = edited[alive], edited_step[alive] + 1, edited_patterns.pick(alive)
            # The others branch. In a run of equal symbols only its last one is deleted or followed by another.
            steps = np.full(len(query), step)
            wanted, following = at(query, steps), at(query, steps + 1)
            owner, other = (self.after if right else self.before).branch(patterns.back if right else patterns.low, patterns.size)
            changed = (other != wanted[owner]) & (other != 0)
            owner, other = owner[changed], other[changed]
            grown = self.extend(patterns.pick(owner), other, right)
            inside = step < free[query]
            replaced = inside[owner]
            deleted = np.flatnonzero(inside & ((wanted != following) | (wanted < 0)))
            edited = np.concatenate([edited, query[owner], query[owner[replaced]], query[deleted]])
            edited_step = np.concatenate(
                [edited_step, steps[owner], steps[owner[replaced]] + 1, steps[deleted] + 1]
            )
            parts = [edited_patterns, grown, grown.pick(replaced), patterns.pick(deleted)]
            edited_patterns = Patterns(*(np.concatenate(p) for p in zip(*(vars(p).values() for p in parts))))
            same = self.extend(patterns, wanted, right)
            alive = inside & (same.size > 0)
            query, patterns = query[alive], same.pick(alive)
            step += 1
