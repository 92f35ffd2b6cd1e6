"""Periodic runs: stretches of words that repeat themselves at least three times.

Where a text has period p, words p apart are equal, so a run shows at one of a few
evenly spaced pairs of places. Over all periods these pairs form a harmonic series, about
n log n for n words. Checksums of the words on either side rule most pairs out, and a
text in which no checksum comes twice has no run. How far the other pairs go on matching,
to the right and to the left, comes from a longest-common-extension index: only suffixes
at the places of a difference cover are sorted, some place of the cover lies a few words
on from both ends of every pair, and from there the answer is a minimum over sorted
neighbours.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import in_small_batches

# The shortest run in words, and how often its period fits into it at least.
LEAST_WORDS = 24
LEAST_PERIODS = 3
# Words from one period of the difference cover to the next, as a square.
COVER_ROOT = 6
# At any place of a run, so many words before it or from it on equal those a period later.
_SIDE = (LEAST_WORDS - LEAST_WORDS // LEAST_PERIODS) // 2
_FACTORS = np.random.default_rng(1).integers(1 << 62, size=_SIDE)
# Pairs of places compared at once.
_PAIRS = 1 << 15
FOUND_TYPE = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def _equal_words(windows: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many words two windows each have in common before the first difference."""
    differs = windows[left] != windows[right]
    return np.where(differs.any(1), differs.argmax(1), windows.shape[1])


class Extensions:
    """How many words match from two places on, for many pairs at once."""

    def __init__(self, ids: np.ndarray):
        """``ids`` numbers the words, from 1."""
        self._n, self._step = len(ids), COVER_ROOT**2
        ids = np.concatenate([ids, np.zeros(2 * self._step, np.int32)], dtype=np.int32, casting="same_kind")
        self._windows = np.lib.stride_tricks.sliding_window_view(ids, self._step)
        # Places 0 to k-1 and the multiples of k: every distance is a difference of two.
        ahead = np.arange(self._step)
        self._from = -ahead % COVER_ROOT

    def match(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The number of equal words from ``left`` and from ``right`` (further on)."""
        found = _equal_words(self._windows, left, right)
        far = np.flatnonzero(found == self._step)
        if len(far):
            left, to = left[far], right[far]
            ahead = (self._from[(to - left) % self._step] - left) % self._step
            found[far] = ahead + self._sorted.match(left + ahead, to + ahead)
        return np.minimum(found, self._n - right)

    @functools.cached_property
    def _sorted(self) -> SortedCover:
        return SortedCover(self._windows, self._n)


class SortedCover:
    """The suffixes at the places of a difference cover in order, with the lengths that
    neighbours share."""

    def __init__(self, windows: np.ndarray, n: int):
        place, step = np.arange(n), windows.shape[1]
        rest = place % step
        places = place[(rest < COVER_ROOT) | (rest % COVER_ROOT == 0)]
        self._row = np.full(n + step + 1, len(places))
        self._row[places] = np.arange(len(places))
        # Big-endian bytes sort like the numbers.
        keys = windows[places].astype(">u4").view(f"S{4 * step}").ravel()
        # Ranks by the first step, 2 steps, 4 steps and so on; 0 stands for the end.
        rank = np.append(np.unique(keys, return_inverse=True)[1] + 1, 0)
        ranks, reach = [rank], step
        while rank.max(initial=0) < len(places) and reach < n:
            behind = rank[self._row[np.minimum(places + reach, n)]]
            rank = np.append(np.unique(rank[:-1] * (len(places) + 1) + behind, return_inverse=True)[1] + 1, 0)
            ranks.append(rank)
            reach *= 2
        self._rank = rank
        order = np.argsort(rank[:-1])
        a, b = places[order[:-1]], places[order[1:]]
        shared = np.zeros(len(a), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            rows = self._row[np.minimum(a + shared, n)], self._row[np.minimum(b + shared, n)]
            shared += (ranks[level][rows[0]] == ranks[level][rows[1]]) * (step << level)
        a, b = np.minimum(a + shared, n), np.minimum(b + shared, n)
        shared += _equal_words(windows, a, b)
        # Minima over 1, 2, 4 ... neighbours.
        self._least = [shared]
        while 2 << (len(self._least) - 1) <= len(shared):
            last, half = self._least[-1], 1 << (len(self._least) - 1)
            self._least.append(np.minimum(last[:-half], last[half:]))

    def match(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The number of equal words from two places of the cover each."""
        a, b = self._rank[self._row[left]], self._rank[self._row[right]]
        low, high = np.minimum(a, b) - 1, np.maximum(a, b) - 1
        level = np.frexp(high - low)[1] - 1
        out = np.zeros(len(left), np.int64)
        inside = low >= 0  # nothing matches from the end on
        for k in np.unique(level[inside]):
            at = inside & (level == k)
            out[at] = np.minimum(self._least[k][low[at]], self._least[k][high[at] - (1 << k)])
        return out


def _grid(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods, in portions, such that every run of n words holds a place
    from which its period leads to another place of the run."""
    periods = np.arange(1, n // LEAST_PERIODS + 1)
    gaps = np.maximum(LEAST_WORDS, LEAST_PERIODS * periods) - periods
    counts = -((periods - n) // gaps)
    ends = np.cumsum(counts)
    cuts = np.searchsorted(ends, np.arange(_PAIRS, ends[-1] if len(ends) else 0, _PAIRS))
    for part in np.split(np.arange(len(periods)), np.unique(cuts)):
        if len(part):
            count = counts[part]
            first = np.repeat(np.cumsum(count) - count, count)
            yield (np.arange(count.sum()) - first) * np.repeat(gaps[part], count), np.repeat(periods[part], count)


def find_runs(ids: np.ndarray) -> np.ndarray:
    """Rows of start, length and period of all runs of a sequence of numbers from 1,
    by start, then period.

    A run keeps its smallest period p as far as it goes, over at least 24 and 3 p entries.
    """
    n = len(ids)
    if n < LEAST_WORDS:
        return np.zeros((0, 3), np.int64)
    sums = np.convolve(ids, _FACTORS, "valid")
    if np.diff(np.sort(sums)).all():
        return np.zeros((0, 3), np.int64)
    # Now entry i belongs to the words before place i, and entry i + _SIDE to those from there on.
    sums = np.pad(sums, _SIDE)
    ahead, back = Extensions(ids), Extensions(ids[::-1])
    found = [np.zeros((0, 3), np.int64)]
    for place, period in _grid(n):
        before, after = (sums[place + k] == sums[place + period + k] for k in (0, _SIDE))
        same = before | after
        place, period = place[same], period[same]
        right = ahead.match(place, place + period)
        left = back.match(n - place - period, n - place)
        length = left + right + period
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([place - left, length, period], 1)[long])
    runs = np.concatenate(found)
    # Multiples of a period give the same stretch again.
    runs = runs[np.lexsort(runs.T[::-1])]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: Sequence[bytes], runs: np.ndarray) -> str:
    """The words without what repeats the first period of a run, joined by blanks."""
    if not len(runs):
        return b" ".join(words).decode()
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]).decode()


def find_repetition(docs: DataFrame) -> DataFrame:
    """``doc_id``, the periodic ``runs`` of each text's words and the text ``collapsed``
    to one period of each.

    Runs have ``start`` (a word's number from 0), ``length`` and ``period`` in words and
    may overlap. NULL and empty texts have none and collapse to ''. One row per input
    row; whole texts are read, each in time near n log n for n words.
    """

    @F.pandas_udf(FOUND_TYPE)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                # Bytes are split at ASCII white space only. A word's number is its first place.
                words = (text or "").encode().split()
                runs = find_runs(np.fromiter(map({}.setdefault, words, itertools.count(1)), np.int64, len(words)))
                rows.append(([dict(zip(("start", "length", "period"), r, strict=True)) for r in runs.tolist()], collapse(words, runs)))
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    return in_small_batches(docs).select("doc_id", find("text").alias("found")).select("doc_id", "found.*")
