"""Sampled SentencePiece encodings without repeats, and their decoding.

The lattice of a text holds every way to build it from pieces of the
vocabulary: an arc for each piece at each place where it fits. A log-sum pass
from the end gives the total probability of all that can follow a place, and
with it the chance of each arc there. Places that no piece spans, mostly those
between words, cut the lattice into units, which are solved once and kept.
Words are encoded once, too, if the model encodes each on its own.

Segmentations are drawn by Gumbel top-k, which samples without replacement: each
one gets its log-probability plus Gumbel noise, and the k largest win. An
A-star search finds them without listing the rest. It keeps regions of the
lattice in a queue, ordered by the largest perturbed value inside, which can be
drawn from a region's total probability alone. Taking the best region yields
its best segmentation and splits what is left of the region.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tableprep.llm.sequences import mix, utf8

MASK = (1 << 64) - 1
#: How the model writes a space.
SPACE = "\u2581"
#: A space between words. Further ones belong to the word behind them, as pieces can hold several.
GAP = re.compile(f"(?<=[^ {SPACE}]) ")


class Numbers(dict):
    """Numbers texts in the order in which they are first looked up, and lists the new ones."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, text: str) -> int:
        number = self[text] = len(self)
        self.new.append(text)
        return number


class Lattice:
    """All segmentations of texts into the model's pieces, and their probabilities.

    Pieces of a unigram model have log-probabilities. A merge-based model only
    ranks its pieces; they are then taken to be as frequent as the inverse of
    their rank. ``sharpness`` above 1 favours whole pieces, below 1 splits.
    What the usual encoding writes as bytes or as unknown stays as it is.
    """

    #: Arcs kept before the solved units are forgotten, and characters of words kept before these are.
    LIMIT = 4_000_000
    #: What is known of an arc lies together in memory, as it is looked up together: its piece, the first arc behind it (-1 at
    #: the end), the summed chances up to it, and the log-probabilities of the other arcs and of this one.
    ARC = np.dtype([("ids", "i4"), ("next", "i4"), ("sums", "f4"), ("rest", "f4"), ("log", "f8")])
    #: Arcs behind the likeliest one that are looked at together.
    AHEAD = np.arange(1, 9)
    #: Characters solved at once.
    PORTION = 1 << 16

    def __init__(self, model: bytes, sharpness: float) -> None:
        self.model = model
        p = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [p.id_to_piece(i) for i in range(p.get_piece_size())]
        plain = [i for i in range(len(self.pieces)) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i))]
        scores = {i: p.get_score(i) for i in plain}
        ranked = all(float(s).is_integer() for s in scores.values())
        order = {i: n for n, i in enumerate(sorted(plain, key=lambda i: -scores[i]))}
        #: Log-weight and id of each piece.
        self.known = {self.pieces[i]: (sharpness * (-math.log(order[i] + 2) if ranked else scores[i]), i) for i in plain}
        surface = [
            bytes([int(x[3:5], 16)]) if p.is_byte(i) else b"" if p.is_control(i) else x.replace(SPACE, " ").encode()
            for i, x in enumerate(self.pieces)
        ]
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_start = np.cumsum([0, *map(len, surface)])
        # Pieces as characters; one that is no plain text is a character of its own, which no other piece holds.
        spelled = [[ord(c) for c in x] if i in order else [0x110000 + i] for i, x in enumerate(self.pieces)]
        self.codes = np.array([c for x in spelled for c in x], np.int64)
        self.start = np.cumsum([0, *map(len, spelled)])
        # Two pieces can be spanned by another only if some piece holds the characters where they meet.
        self.meeting = np.unique([a << 21 | b for x in spelled for a, b in zip(x, x[1:])] or [-1])
        # The pieces as a tree: (node, character) leads to a node, which may end a piece.
        branches: dict[int, int] = {}
        ends = {}
        for i, x in enumerate(spelled):
            node = 0
            for c in x:
                node = branches.setdefault(node << 21 | c, len(branches) + 1)
            ends[node] = i
        self.branch, self.child = np.array(sorted(branches.items()), np.int64).T.copy()
        self.piece = np.full(len(branches) + 1, -1, np.int64)
        self.piece[list(ends)] = list(ends.values())
        self.weight = np.array([self.known[x][0] if i in order else 0.0 for i, x in enumerate(self.pieces)])
        #: Whether a text is encoded word by word: no piece reaches over a gap, and a first word is encoded like others.
        self.by_word = not any(re.search(f"[^ {SPACE}][ {SPACE}]", x) for x in self.pieces) and p.encode("a a") == 2 * p.encode("a")
        #: Encoding of a gap that ends a text.
        self.last_gap = p.encode("a ")[len(p.encode("a")) :]
        self._forget()

    def _forget(self) -> None:
        self.units, self.unit_places = np.empty(0, np.uint64), np.empty(0, np.int64)  # hash and first place of each solved unit
        self.room: dict[str, np.ndarray] = {}
        self.first = np.zeros(1, np.int64)  # arc of each place, and the end of the last one's
        self.arcs = np.empty((0, 3))  # records of ARC, as rows of plain numbers, which are copied faster
        self._name_fields()
        self._forget_words()

    def _forget_words(self) -> None:
        self.words = Numbers()
        self.letters = 0
        self.word_pieces = np.empty(0, np.int64)  # number of pieces of each word
        self.word_units, self.word_first = np.empty(0, np.int64), np.zeros(1, np.int64)  # first arcs of its units

    def _name_fields(self) -> None:
        self.ids, self.next, self.sums, self.rest, self.log = (self.arcs.view(self.ARC)[:, 0][x] for x in ("ids", "next", "sums", "rest", "log"))

    def _keep(self, name: str, values: np.ndarray) -> None:
        """Append to one of the arrays, which has room to grow."""
        old = getattr(self, name)
        size = len(old) + len(values)
        if name not in self.room or size > len(self.room[name]):
            self.room[name] = np.empty((2 * size, *old.shape[1:]), old.dtype)
            self.room[name][: len(old)] = old
        self.room[name][len(old) : size] = values
        setattr(self, name, self.room[name][:size])

    def read(self, texts: list[str], model: sentencepiece.SentencePieceProcessor) -> tuple[np.ndarray, list[np.ndarray]]:
        """Number of pieces in the usual encoding of each text, and the first arcs of its units."""
        if len(self.ids) > self.LIMIT:
            self._forget()
        elif self.letters > self.LIMIT:
            self._forget_words()
        split = [self._split(text) for text in texts]
        bounds = np.cumsum([0, *map(len, split)])
        word = np.fromiter(map(self.words.__getitem__, chain.from_iterable(split)), np.int64, bounds[-1])
        new, self.words.new = self.words.new, []
        if new:
            encoded = [ids if word else self.last_gap for word, ids in zip(new, model.encode(new, num_threads=1))]
            size = np.fromiter(map(len, encoded), np.int64, len(encoded))
            heads, count = self.heads(np.fromiter(chain.from_iterable(encoded), np.int64, size.sum()), size)
            self.letters += sum(map(len, new))
            self._keep("word_pieces", size)
            self._keep("word_first", self.word_first[-1] + np.cumsum(count))
            self._keep("word_units", heads)
        first, count = self.word_first[word], self.word_first[word + 1] - self.word_first[word]
        ends, pieces = np.append(0, np.cumsum(count)), np.append(0, np.cumsum(self.word_pieces[word]))
        units = self.word_units[np.arange(ends[-1]) + np.repeat(first - ends[:-1], count)]
        return np.diff(pieces[bounds]), np.split(units, ends[bounds[1:-1]])

    def _split(self, text: str) -> list[str]:
        """The parts of a text that are encoded each on its own."""
        if not text:
            return []
        if not self.by_word:
            return [text]
        # The pattern is slower, and only needed for spaces in a row.
        return GAP.split(text) if text[0] == " " or "  " in text or SPACE in text else text.split(" ")

    def heads(self, pieces: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First arcs of the units of texts in a row, and how many units each text has.

        The texts are given by the pieces of their usual encodings and the number of these.
        """
        if not len(pieces):
            return pieces, size
        text = np.repeat(np.arange(len(size)), size)
        start, end = self.start[pieces], self.start[pieces + 1]
        pair = self.codes[end[:-1] - 1] << 21 | self.codes[start[1:]]
        spanned = self.meeting[np.minimum(np.searchsorted(self.meeting, pair), len(self.meeting) - 1)] == pair
        cuts = np.flatnonzero(np.append(True, ~spanned | (text[1:] != text[:-1])))
        count = np.diff(cuts, append=len(pieces))
        # Units are told apart by a 64-bit hash of their pieces and the places of these.
        number = np.arange(len(pieces)) - np.repeat(cuts, count)
        hashes = np.add.reduceat(mix((pieces << 32 | number).astype(np.uint64)), cuts)
        hashes, sample, unit = np.unique(hashes, return_index=True, return_inverse=True)
        row = np.searchsorted(self.units, hashes)
        new = np.append(self.units, np.uint64(0))[row] != hashes
        new |= row == len(self.units)
        length = np.add.reduceat(end - start, cuts)[sample[new]]
        place = np.empty(len(hashes), np.int64)
        place[~new] = self.unit_places[row[~new]]
        place[new] = len(self.first) - 1 + np.cumsum(length) - length
        self.units = np.insert(self.units, row[new], hashes[new])
        self.unit_places = np.insert(self.unit_places, row[new], place[new])
        portion = np.cumsum(length) // self.PORTION
        for part in np.split(np.arange(len(length)), np.flatnonzero(np.diff(portion)) + 1):
            if len(part):
                own = sample[new][part]
                held = np.arange(count[own].sum()) + np.repeat(cuts[own] - np.cumsum(count[own]) + count[own], count[own])
                self._solve(pieces[held], length[part])
        return self.first[place[unit]], np.bincount(text[cuts], minlength=len(size))

    def _solve(self, pieces: np.ndarray, sizes: np.ndarray) -> None:
        """Add the arcs of new units, given by their piece ids in a row and their numbers of characters."""
        length = self.start[pieces + 1] - self.start[pieces]
        text = self.codes[np.arange(length.sum()) + np.repeat(self.start[pieces] - np.cumsum(length) + length, length)]
        stop = np.repeat(np.cumsum(sizes), sizes)
        # Follow the tree of pieces from all characters at once.
        at, node, step, arcs = np.arange(len(text)), np.zeros(len(text), np.int64), 0, []
        while len(at):
            key = node << 21 | text[at + step]
            where = np.minimum(np.searchsorted(self.branch, key), len(self.branch) - 1)
            known = self.branch[where] == key
            at, node, step = at[known], self.child[where[known]], step + 1
            whole = self.piece[node] >= 0
            arcs.append((at[whole], at[whole] + step, self.piece[node[whole]]))
            going = at + step < stop[at]
            at, node = at[going], node[going]
        start, end, ids = (np.concatenate(x) for x in zip(*arcs))
        # Log-sums of all ways to the end, for the last character of every unit, then for the one before it, and so on.
        left = (stop - np.arange(len(text)))[start]
        order = np.argsort(left * len(text) + start)
        start, end, ids, left = start[order], end[order], ids[order], left[order]
        target = np.where(end == stop[start], len(text), end)
        weight = self.weight[ids]
        total = np.full(len(text) + 1, -np.inf)
        total[-1] = 0.0
        heads = np.flatnonzero(np.diff(start, prepend=-1))
        steps = np.flatnonzero(np.diff(left[heads], prepend=0)).tolist()
        for a, b in zip(steps, [*steps[1:], len(heads)]):
            low, high = heads[a], heads[b] if b < len(heads) else len(start)
            values = weight[low:high] + total[target[low:high]]
            own = heads[a:b] - low
            top = np.maximum.reduceat(values, own)
            values = np.exp(values - np.repeat(top, np.diff(own, append=high - low)))
            total[start[heads[a:b]]] = top + np.log(np.add.reduceat(values, own))
        chance = np.exp(weight + total[target] - total[start])
        order = np.argsort(start - 0.999 * chance)  # by place, the likeliest arc first
        start, ids, target, weight, chance = (x[order] for x in (start, ids, target, weight, chance))
        count = np.bincount(start, minlength=len(text))
        first = np.append(np.cumsum(count) - count, -1 - self.first[-1])
        summed = np.cumsum(chance)
        sums = summed - (summed - chance)[first[start]]
        sums[first[:-1] + count - 1] = np.inf
        arcs = np.empty(len(ids), self.ARC)
        arcs["ids"], arcs["next"], arcs["sums"] = ids, self.first[-1] + first[target], sums
        arcs["log"] = weight + total[target] - total[start]
        # Where there is one arc, there is nothing else to choose.
        arcs["rest"] = np.where(count[start] == 1, -np.inf, np.log(np.maximum(1 - chance, 1e-300)))
        self._keep("arcs", arcs.view(float).reshape(-1, 3))
        self._name_fields()
        self._keep("first", self.first[-1] + np.cumsum(count))

    def decode(self, ids: np.ndarray) -> bytes:
        """The text, in UTF-8, that piece ids stand for; the model puts one space before each text."""
        size = self.surface_start[ids + 1] - self.surface_start[ids]
        end = np.cumsum(size)
        if not len(end):
            return b""
        return self.surface[np.arange(end[-1]) + np.repeat(self.surface_start[ids] - end + size, size)].tobytes().removeprefix(b" ")

    def choose(self, heads: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Random arcs to the ends of the units, in text order, and the index of the place each began at.

        The places to begin at are given by their first arcs.
        """
        arcs, owners = [], []
        owner = (heads >= 0).nonzero()[0]
        arc = heads[owner]
        while len(arc):
            draw = rng.random(len(arc))
            later = (draw >= self.sums[arc]).nonzero()[0]
            while len(later):
                # Go to the first of the next arcs that the draw does not pass. The last one of a place is never passed.
                ahead = np.minimum(arc[later, None] + self.AHEAD, len(self.sums) - 1)
                passed = draw[later, None] >= self.sums[ahead]
                far = passed.all(1)
                arc[later] += np.where(far, len(self.AHEAD), passed.argmin(1) + 1)
                later = later[far]
            arcs.append(arc)
            owners.append(owner)
            heads = self.next[arc]
            going = (heads >= 0).nonzero()[0]
            arc, owner = heads[going], owner[going]
        if not arcs:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(arcs)[order], owner[order]

    def sample(self, pieces: np.ndarray, k: int, rng: np.random.Generator) -> list[tuple[np.ndarray, float, float]]:
        """``search`` in the lattice of the text with this usual encoding."""
        if len(self.ids) > self.LIMIT:
            self._forget()
        return self.search(self.heads(pieces, np.array([len(pieces)]))[0], k, rng)

    def search(self, units: np.ndarray, k: int, rng: np.random.Generator) -> list[tuple[np.ndarray, float, float]]:
        """Up to ``k`` distinct segmentations: (ids, log-probability, log inclusion score), best first.

        The inclusion score is the probability that a segmentation exceeds
        the best perturbed value left out; it is 1 if nothing is left.
        """
        serial = 0
        # A region: segmentations that follow a path up to its arc `at`, where they take none of `barred`.
        queue = [(-rng.gumbel(), serial, None, -1, [])]
        found: list[tuple[np.ndarray, float]] = []
        while queue and len(found) < k:
            value, _, path, at, barred = heapq.heappop(queue)
            top = -value
            if path is None:
                new, unit = self.choose(units, rng)
            else:
                old, old_unit = path
                options = self._others(old[at], barred)
                chance = np.cumsum(np.exp(self.log[options]))
                pick = options[min(np.searchsorted(chance, rng.random() * chance[-1], "right"), len(options) - 1)]
                here = old_unit[at]
                more, owner = self.choose(np.concatenate([self.next[[pick]], units[here + 1 :]]), rng)
                new, unit = np.concatenate([old[:at], [pick], more]), np.concatenate([old_unit[: at + 1], owner + here])
            before = np.concatenate([[0.0], np.cumsum(self.log[new])])
            found.append((new, float(before[-1])))
            mass = before[:-1] + self.rest[new]
            mass[: max(at, 0)] = -np.inf
            if at >= 0:
                barred = [*barred, int(new[at])]
                options = self._others(new[at], barred)
                mass[at] = before[at] + math.log(max(np.exp(self.log[options]).sum(), 1e-300)) if len(options) else -np.inf
            open_ = np.flatnonzero(mass > -np.inf)
            # Perturbed values of the best regions, the largest first; none exceeds the one before it. No more can be
            # needed than segmentations are wanted, and one that is left out.
            masses, bound = mass[open_], top
            for _ in range(min(len(open_), k - len(found) + 1)):
                most = masses.max()
                shares = np.cumsum(np.exp(masses - most))
                bound = -float(np.logaddexp(-bound, -(most + math.log(shares[-1]) + rng.gumbel())))
                j = int(np.searchsorted(shares, rng.random() * shares[-1], "right"))
                masses[j] = -np.inf
                serial += 1
                place = int(open_[j])
                heapq.heappush(queue, (-bound, serial, (new, unit), place, barred if place == at else [int(new[place])]))
        left_out = -queue[0][0] if queue else -math.inf
        return [(self.ids[arcs], log, _log_inclusion(log - left_out)) for arcs, log in found]

    def _others(self, arc: int, barred: list[int]) -> np.ndarray:
        """Arcs from the same place as this one, without those barred."""
        place = np.searchsorted(self.first, arc, "right") - 1
        return np.array([a for a in range(self.first[place], self.first[place + 1]) if a not in barred], np.int64)


def _log_inclusion(above: float) -> float:
    """log(1 - exp(-exp(above))), exact for large negative values too."""
    if above < -30:
        return above
    return math.log(-math.expm1(-math.exp(min(above, 30.0))))


def sample_segmentations(
    docs: DataFrame, model_file: str, k: int = 2, sharpness: float = 1.0, seed: int = 0
) -> DataFrame:
    """``k`` distinct sampled encodings of every text, the same in each run for a ``doc_id``.

    Returns ``doc_id``, ``n_pieces`` (of the usual encoding), ``samples`` (an
    array of ``ids``, ``log_prob`` and ``log_inclusion``, best perturbed value
    first) and ``exact``: whether all samples decode to the text itself, which
    fails only for characters that the model normalises.

    Null and empty texts have one empty encoding. Texts with fewer than ``k``
    segmentations get all of them. Repeated rows get equal samples.
    """
    with open(model_file, "rb") as file:
        lattice = Lattice(file.read(), sharpness)
    item = pa.struct([("ids", pa.list_(pa.int32())), ("log_prob", pa.float64()), ("log_inclusion", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=lattice.model)
        for whole in batches:
            for at in range(0, whole.num_rows, 64):
                batch = whole.slice(at, 64)
                texts = [t or "" for t in batch.column("text").to_pylist()]
                n_pieces, read = lattice.read(texts, model)
                found = [
                    lattice.search(units, k, np.random.default_rng([seed, (doc or 0) & MASK]))
                    for doc, units in zip(batch.column("doc_id").to_pylist(), read)
                ]
                flat = [s for samples in found for s in samples]
                ids = pa.ListArray.from_arrays(
                    np.cumsum([0] + [len(s[0]) for s in flat]).astype(np.int32), np.concatenate([s[0] for s in flat])
                )
                structs = pa.StructArray.from_arrays(
                    [ids, pa.array([s[1] for s in flat]), pa.array([s[2] for s in flat])], fields=list(item)
                )
                samples = pa.ListArray.from_arrays(np.cumsum([0] + [len(x) for x in found]).astype(np.int32), structs)
                exact = [all(lattice.decode(s[0]) == text for s in x) for text, x in zip(utf8(batch.column("text")), found)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").cast(pa.int64()), pa.array(n_pieces, pa.int64()), samples, pa.array(exact)],
                    names=["doc_id", "n_pieces", "samples", "exact"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run,
        "doc_id long, n_pieces long, "
        "samples array<struct<ids: array<int>, log_prob: double, log_inclusion: double>>, exact boolean",
    )
