"""Periodic runs of words: stretches that repeat a phrase twice or more in a row.

The texts of a batch are searched together. A period's runs each cover a pair of equal words
that lie on a grid of that step, so looking at every grid costs a harmonic sum. From such a
pair the run extends to both sides as far as the words a period apart agree; these longest
common extensions come from the sorted suffixes at the positions of a difference cover. Any
two positions reach the cover together after a few words, which are compared one by one;
beyond them the answer is a minimum over neighbours in the sorted order.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.support import map_batches

#: A perfect difference cover: each distance modulo MODULUS is a difference of two elements.
COVER, MODULUS = np.array([0, 1, 3, 9]), 13

#: Words that are searched together, and pairs that are extended together.
BATCH_WORDS = 400_000
BATCH_PAIRS = 500_000


def _refine(rank: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Order members of equal rank by ``key``. A rank is the number of members before it."""
    size = np.bincount(rank, minlength=len(rank))
    tied = np.flatnonzero(size[rank] > 1)
    order = tied[np.lexsort((key[tied], rank[tied]))]
    old, new = rank[order], key[order]
    at = np.arange(len(order))
    starts = np.append(True, old[1:] != old[:-1])[:len(order)]
    splits = starts | np.append(True, new[1:] != new[:-1])[:len(order)]
    rank = rank.copy()
    rank[order] = old + np.maximum.accumulate(np.where(splits, at, 0)) - np.maximum.accumulate(np.where(starts, at, 0))
    return rank


class Extensions:
    """How far the words from two positions on agree. ``words`` must end in a word that
    occurs nowhere else."""

    def __init__(self, words: np.ndarray):
        n = -(-len(words) // MODULUS) * MODULUS + 2 * MODULUS
        self.words = np.append(words, np.arange(-1, len(words) - n - 1, -1))  # all different
        blocks = n // MODULUS - 1
        self.places = (np.arange(blocks)[:, None] * MODULUS + COVER).ravel()
        self.index = np.full(MODULUS, -1)
        self.index[COVER] = np.arange(len(COVER))
        near = np.full((MODULUS, MODULUS), MODULUS)
        for first, second in itertools.product(range(MODULUS), repeat=2):
            near[first, second] = next(d for d in range(MODULUS)
                                       if (first + d) % MODULUS in COVER and (second + d) % MODULUS in COVER)
        self.near = near
        self._sort()

    def _sort(self) -> None:
        _, first, sizes = np.unique(self.words[self.places], return_inverse=True, return_counts=True)
        rank = (np.cumsum(sizes) - sizes)[first]
        for k in range(1, MODULUS):
            rank = _refine(rank, self.words[self.places + k])
        levels, step = [rank], len(COVER)
        while len(np.unique(rank)) < len(rank):  # ranks of twice as many words, from ranks of two halves
            rank = _refine(rank, np.append(rank[step:], np.full(min(step, len(rank)), -1)))
            levels.append(rank)
            step *= 2
        self.rank = rank
        order = np.argsort(rank)
        self.shared = [self._adjacent(order[:-1], order[1:], levels)]
        while 2 ** len(self.shared) <= len(self.shared[0]):
            last, half = self.shared[-1], 2 ** (len(self.shared) - 1)
            self.shared.append(np.minimum(last[:-half], last[half:]))

    def _adjacent(self, a: np.ndarray, b: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Words that neighbours in the sorted order share, by halving steps."""
        a, b, shared = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            inside = np.flatnonzero(np.maximum(a, b) < len(self.places))
            equal = inside[levels[k][a[inside]] == levels[k][b[inside]]]
            shared[equal] += MODULUS << k
            a[equal] += len(COVER) << k
            b[equal] += len(COVER) << k
        inside = np.flatnonzero(np.maximum(a, b) < len(self.places))
        first, second = self.places[a[inside]], self.places[b[inside]]
        shared[inside] += self._compare(first, second, np.full(len(inside), MODULUS))
        return shared

    def _compare(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, at most ``limit``."""
        shared, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
        for k in range(MODULUS):
            open_ = open_[(limit[open_] > k)]
            open_ = open_[self.words[a[open_] + k] == self.words[b[open_] + k]]
            shared[open_] += 1
        return shared

    def longest(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        near = self.near[a % MODULUS, b % MODULUS]
        shared = self._compare(a, b, near)
        far = np.flatnonzero(shared == near)
        a, b = a[far] + near[far], b[far] + near[far]
        first, second = (self.rank[x // MODULUS * len(COVER) + self.index[x % MODULUS]] for x in (a, b))
        low, high = np.minimum(first, second), np.maximum(first, second)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            here = np.flatnonzero(level == k)
            shared[far[here]] += np.minimum(self.shared[k][low[here]], self.shared[k][high[here] - (1 << k)])
        return shared


def _pairs(words: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(position, period) of equal words a period apart on the grid of every period that fits
    into a text twice. The texts come longest first, so those long enough lie in front."""
    found, count = [], 0
    ends = np.cumsum(sizes)
    for period in range(1, int(sizes.max(initial=0)) // 2 + 1):
        grid = words[:ends[np.searchsorted(-sizes, -2 * period, "right") - 1]:period]
        at = np.flatnonzero(grid[1:] == grid[:-1]) * period
        if len(at):
            found.append((at, np.full(len(at), period)))
            count += len(at)
        if count >= BATCH_PAIRS:
            yield tuple(map(np.concatenate, zip(*found)))
            found, count = [], 0
    if found:
        yield tuple(map(np.concatenate, zip(*found)))


def find_runs(texts: list[list[bytes]], min_words: int = 12) -> list[np.ndarray]:
    """The runs of every text, given as its words: rows of start, length and period, by start.

    A run has a smallest period of at most half its length, at least ``min_words`` words, and
    no neighbouring word that would extend it. Equal words of different texts count as
    different, so no run crosses from one text into another."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order], np.int64)
    number = itertools.count()
    words = np.empty(sizes.sum() + 1, np.int64)
    words[-1] = -1
    begins = np.cumsum(sizes) - sizes
    for i, begin in zip(order, begins):
        own = defaultdict(number.__next__)
        words[begin:begin + len(texts[i])] = [own[word] for word in texts[i]]
    runs, ahead = [np.empty((0, 3), np.int64)], None
    for at, period in _pairs(words[:-1], sizes):
        if ahead is None:
            # Both start with a word of their own, as position 0 has none before it.
            ahead, behind = Extensions(words), Extensions(np.append(words[-2::-1], -1))
        right = ahead.longest(at, at + period)
        last = len(words) - 1
        left = np.zeros_like(right)
        inner = np.flatnonzero(at > 0)
        left[inner] = behind.longest(last - at[inner], last - at[inner] - period[inner])
        length = left + right + period
        kept = (length >= 2 * period) & (length >= min_words)
        runs.append(np.unique(np.stack([at - left, length, period], 1)[kept], axis=0))
    found = np.unique(np.concatenate(runs), axis=0)
    # The same stretch with a multiple of its period is no run of its own.
    found = found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(1))[:len(found)]]
    cuts = np.searchsorted(found[:, 0], np.append(begins, len(words)))
    result: list[np.ndarray] = [found[:0]] * len(texts)
    for k, i in enumerate(order):
        if sizes[k]:
            result[i] = found[cuts[k]:cuts[k + 1]] - (begins[k], 0, 0)
    return result


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without the repeats: those that a run contains after its first period go."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def _groups(texts: Iterable[pa.Scalar]) -> Iterator[list[list[bytes]]]:
    group: list[list[bytes]] = []
    size = 0
    for text in texts:
        group.append((text.as_py() or "").encode().split())  # splits at ASCII white space alone
        size += len(group[-1])
        if size >= BATCH_WORDS:
            yield group
            group, size = [], 0
    if group:
        yield group


def repeated_phrases(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 12) -> DataFrame:
    """Per document its id, its ``runs`` (start and length in words, period) by start and
    period, and ``collapsed``: its words joined by one blank, without the repeats.

    Words are what ASCII white space separates. Null and empty texts have no runs and an empty
    ``collapsed``. Rows are searched one by one, also when their id is null or repeated. A
    task holds the words of one text at least, however long it is."""
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in _groups(batch.column(1)):
                runs = find_runs(texts, min_words)
                flat = np.concatenate(runs)
                spans = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], fields=list(run))
                ends = np.append(0, np.cumsum(list(map(len, runs)))).astype(np.int32)
                collapsed = [b" ".join(collapse(words, found)).decode() for words, found in zip(texts, runs)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[done:done + len(texts)], pa.ListArray.from_arrays(pa.array(ends), spans),
                     pa.array(collapsed, pa.string())], [id_col, "runs", "collapsed"])
                done += len(texts)

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(F.col(id_col), F.col(text_col)), f"`{id_col}` {kind}, "
                       "runs array<struct<start:long,length:long,period:long>>, collapsed string", work)
