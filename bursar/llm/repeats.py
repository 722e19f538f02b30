"""Periodic runs: stretches of text that repeat the same words over and over.

A run of some period holds at least two neighbouring points of a grid whose
step is that period, and the words there equal those one period later. So for
every period only the points of its grid are looked at, which takes steps in
proportion to n log n for n words. From such a point the run extends as far as
the words here and one period later stay equal, in both directions.

How far that is comes from the longest common prefix of two suffixes. Only suffixes
at a difference cover's positions are sorted: of every 13 places 4, chosen so
that any two places reach sorted ones by the same few steps. These few words are
compared directly, and a table of range minima over the sorted suffixes gives the rest.

Many short texts are gone through at once, each ended by a word of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 24
LEAST_PERIODS = 3
# A difference cover: any two numbers differ by the difference of two of these, modulo the cycle.
COVER, CYCLE = (0, 1, 3, 9), 13
# Grids needn't be finer than this for two neighbouring points to lie within the shortest run's first part.
LEAST_STEP = LEAST_WORDS // 3
# So many bytes of text are gone through at once, a longer text by itself; and so many grid points.
BLOCK_BYTES = 1 << 20
POINTS = 1 << 20


class CommonPrefixes:
    """Lengths of common prefixes of any two suffixes of a sequence of numbers (0 or more) that ends in one of its own."""

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.full(2 * CYCLE, -1, words.dtype)])
        sampled = np.isin(np.arange(CYCLE), COVER)
        places = np.flatnonzero(np.resize(sampled, len(words)))
        self.steps = np.array([[next(s for s in range(CYCLE) if sampled[(i + s) % CYCLE] and sampled[(j + s) % CYCLE])
                                for j in range(CYCLE)] for i in range(CYCLE)])
        # rank by the first words, then by twice as many with each turn; a whole number of cycles leads to another sampled place
        order = np.lexsort([self.words[places + i] for i in reversed(range(CYCLE))])
        number = np.full(len(words) + 1, -1)
        number[places] = np.arange(len(places))
        ranks = [self._ranks(order, [self.words[places + i] for i in range(CYCLE)])]
        reach = CYCLE
        while ranks[-1].max(initial=-1) + 1 < len(places):
            after = self._at(ranks[-1], number, places + reach)
            order = np.lexsort([after, ranks[-1]])
            ranks.append(self._ranks(order, [ranks[-1], after]))
            reach *= 2
        self.rank = np.full(len(words) + 1, -1)
        self.rank[places] = ranks[-1]
        # common prefixes of neighbours in order: by ranks from the longest reach down, then word by word
        a, b = places[order[:-1]], places[order[1:]]
        length = np.zeros(len(a), np.int64)
        for turn in reversed(range(len(ranks))):
            same = self._at(ranks[turn], number, a + length) == self._at(ranks[turn], number, b + length)
            length += same * (CYCLE << turn)
        self.least = [length + self._direct(a + length, b + length, np.full(len(a), CYCLE))]
        while 2 << (len(self.least) - 1) <= len(a):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    @staticmethod
    def _ranks(order: np.ndarray, keys: list[np.ndarray]) -> np.ndarray:
        new = np.zeros(len(order), np.int64)
        for key in keys:
            key = key[order]
            new[1:] |= key[1:] != key[:-1]
        out = np.empty_like(new)
        out[order] = np.cumsum(new)
        return out

    @staticmethod
    def _at(ranks: np.ndarray, number: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Ranks at these places; different negative numbers beyond the end."""
        inside = places < len(number) - 1
        return np.where(inside, ranks[number[np.where(inside, places, 0)]], -1 - places)

    def _direct(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Common prefixes of up to ``limit`` words (at most a cycle) by comparing these."""
        length = np.zeros(len(a), np.int64)
        going = np.arange(len(a))
        for i in range(CYCLE):
            going = going[(i < limit[going]) & (self.words[a[going] + i] == self.words[b[going] + i])]
            length[going] += 1
        return length

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The length of the common prefix from each place in ``a`` and the one in ``b``, which differ."""
        steps = self.steps[a % CYCLE, b % CYCLE]
        length = self._direct(a, b, steps)
        on = np.flatnonzero(length == steps)
        # the words up to here are equal, so neither place is beyond the end
        x, y = self.rank[a[on] + steps[on]], self.rank[b[on] + steps[on]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(float))[1] - 1
        for turn in np.unique(level):
            some = np.flatnonzero(level == turn)
            table = self.least[turn]
            length[on[some]] += np.minimum(table[low[some]], table[high[some] - (1 << int(turn))])
        return length


def grid_points(words: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods from which a run may extend: ``words`` holds texts of these ``lengths``, the longest first."""
    periods = np.arange(1, lengths.max(initial=0) // LEAST_PERIODS + 1)
    long_enough = np.searchsorted(-lengths, -LEAST_PERIODS * periods, "right")
    ends = np.concatenate([[0], np.cumsum(lengths)])[long_enough]
    step = np.maximum(periods, LEAST_STEP)
    number = -(-ends // step)
    total = np.cumsum(number)
    first = 0
    while first < len(periods):
        last = max(first + 1, int(np.searchsorted(total, (total[first - 1] if first else 0) + POINTS, "right")))
        n = number[first:last]
        period, apart = np.repeat(periods[first:last], n), np.repeat(step[first:last], n)
        place = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * apart
        for quarters in (0, 4, 2, 1):  # a run holds the next point too, and all between them
            here = place + apart * quarters // 4
            there = here + period
            good = there < len(words)
            good[good] = words[here[good]] == words[there[good]]
            place, period, apart = place[good], period[good], apart[good]
        yield place, period
        first = last


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """All runs (start, length, period) of each text, given as numbers of words (0 or more), by start and period."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    order = sorted((i for i in range(len(texts)) if len(texts[i]) >= LEAST_WORDS), key=lambda i: -len(texts[i]))
    if not order:
        return out
    # each text is followed by a number that occurs nowhere else
    free = max(int(texts[i].max()) for i in order) + 1
    words = np.concatenate([np.append(texts[i], free + k) for k, i in enumerate(order)])
    lengths = np.array([len(texts[i]) + 1 for i in order])
    starts = np.cumsum(lengths) - lengths
    # only texts that hold such points are looked at further
    held = [np.empty(0, np.int64)] + [np.searchsorted(starts, place, "right") - 1 for place, _ in grid_points(words, lengths)]
    some = np.unique(np.concatenate([np.unique(x) for x in held]))
    if not len(some):
        return out

    words = np.concatenate([words[starts[i]:starts[i] + lengths[i]] for i in some])
    starts = np.cumsum(lengths[some]) - lengths[some]
    ahead, behind = CommonPrefixes(words), CommonPrefixes(np.append(words[::-1], free + len(order)))
    found = []
    for place, period in grid_points(words, lengths[some]):
        left = behind.of(len(words) - place, len(words) - place - period)
        length = left + ahead.of(place, place + period) + period
        good = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.unique(np.stack([place - left, length, period], axis=1)[good], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # the same stretch also repeats with multiples of its period; the smallest comes first
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    for start, length, period in runs[smallest].tolist():
        text = int(np.searchsorted(starts, start, "right")) - 1
        out[order[some[text]]].append((start - int(starts[text]), length, period))
    return [sorted(x, key=lambda run: (run[0], run[2])) for x in out]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single blanks, without those that repeat a run's first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of each text: one row per row of ``docs`` (doc_id, text).

    Words are separated by ASCII white space and compared exactly. A run is a
    stretch of at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods, as
    long as it can be; ``runs`` lists start, length and smallest period in
    words, by start and period. ``collapsed`` is the text with only the first
    period of every run, its words joined by single blanks. Null texts count
    as empty: they have no runs and an empty ``collapsed``. Repeated rows each
    have their own result; other columns are ignored.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data = [(text or "").encode("utf-8", "surrogatepass") for text in batch["text"]]
            size = np.cumsum([len(x) for x in data])
            for _, rows in batch.groupby((size - [len(x) for x in data]) // BLOCK_BYTES, sort=False):
                words = [data[i].split() for i in rows.index]
                numbers = pd.factorize(np.array([w for text in words for w in text], object))[0]
                runs = find_runs(np.split(numbers, np.cumsum([len(text) for text in words])[:-1]))
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"], "runs": [[dict(zip(("start", "length", "period"), run, strict=True)) for run in x] for x in runs],
                    "collapsed": [collapsed(*x).decode("utf-8", "surrogatepass") for x in zip(words, runs, strict=True)]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        read, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
