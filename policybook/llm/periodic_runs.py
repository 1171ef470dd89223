"""Periodic runs of words in whole texts, by enumerating maximal pairs.

A run is a stretch of words that repeats itself ``REPEATS`` times or more, such
as a line pasted over and over. If it has period ``q`` and no neighbouring word
continues it, its suffixes ``i`` and ``i + q`` are a maximal pair: they share
``length - q`` words, and neither the words before them nor those after the
shared part agree. So every maximal pair whose distance is small enough for its
shared length is a run as it stands, and nothing needs to be extended.

Pairs are enumerated bottom-up in the LCP-interval tree of the text's suffixes:

1. Suffixes are sorted by doubling the compared length. One that shares fewer
   than ``LEAST_SHARED`` words with every other is in no pair and is left out
   early, which is nearly all of ordinary prose.
2. In each subtree the suffixes are classed by their left word. A subtree of one
   class holds no pair, so the inside of a run costs nothing.
3. Intervals are joined from the deepest up. Each keeps its suffixes in text order
   with their class, and the smaller one looks up its neighbours in the larger.
   Neighbours are enough: a closer suffix between two paired ones would give the
   same run a smaller period.

All texts of a slice are sorted at once; their words are told apart by text, so
no pair crosses two texts.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from policybook.llm.batches import rows

#: Words of a run, and times that it holds its period, at least.
SHORTEST = 24
REPEATS = 3
#: Words that the two suffixes of a run share at least.
LEAST_SHARED = SHORTEST - SHORTEST // REPEATS
#: Compared length, a power of two, from which suffixes are candidates.
SEED = 1 << (LEAST_SHARED.bit_length() - 1)

RUNS = "array<struct<start:long,length:long,period:long>>"


def repeated_suffixes(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes that share ``SEED`` words with another of their text, and words shared by neighbours.

    ``words`` holds word numbers, each text followed by a number that occurs
    nowhere else; ``text`` is the number of the text at each place.
    """
    n, place = len(words), np.arange(len(words))
    key = text * (words.max() + 1) + words
    order = np.argsort(key, kind="stable")
    rank, left = np.empty(n, np.int64), np.zeros(n, bool)
    starts, alone = _groups(key[order])
    rank[order] = starts
    open_, length, levels, candidates = order[~alone], 1, [rank.astype(np.int32)], order[:0]
    while len(open_):
        # Groups that agree so far are split by the rank of what follows.
        key = rank[open_] * (n + 1) + rank[open_ + length]
        order = np.argsort(key, kind="stable")
        open_, old = open_[order], rank[open_[order]]
        starts, alone = _groups(key[order])
        rank[open_] = old + starts - _groups(old)[0]
        levels.append(rank.astype(np.int32))
        open_, length = open_[~alone], 2 * length
        if length == SEED:
            candidates = open_
    suffixes = candidates[np.argsort(rank[candidates])]
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    for level in range(len(levels) - 1, -1, -1):
        same = (levels[level][a] == levels[level][b]) << level
        a, b = a + same, b + same
    return suffixes, a - suffixes[:-1]


def _groups(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place of an ordered array: where its group of equal values starts, and whether it is alone."""
    new = np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)]
    starts = np.maximum.accumulate(np.where(new, np.arange(len(ordered)), 0))
    return starts, new & np.r_[new[1:], True][:len(ordered)]


def maximal_pairs(suffixes: list[int], shared: list[int], left: list[int]) -> Iterator[tuple[int, int, int]]:
    """First suffix, distance and shared words of the maximal pairs of one subtree that are runs.

    ``shared`` holds the words common to each suffix and the next, ``left`` the
    word before each suffix.
    """
    ends = {i: i for i in range(len(suffixes))}  # an interval's last place by its first, and back
    begins = dict(ends)
    inside = {i: [(place, left[i])] for i, place in enumerate(suffixes)}
    for at in sorted(range(len(shared)), key=lambda i: -shared[i]):
        first, last, depth = begins[at], ends[at + 1], shared[at]
        small, large = sorted((inside.pop(first), inside.pop(at + 1)), key=len)
        for place, word in small:
            near = bisect(large, (place,))
            for other, other_word in large[max(near - 1, 0):near + 1]:
                apart = abs(place - other)
                if word != other_word and apart * (REPEATS - 1) <= depth and apart + depth >= SHORTEST:
                    yield min(place, other), apart, depth
        for suffix in small:
            insort(large, suffix)
        inside[first], ends[first], begins[last] = large, last, first


def runs_of(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, ordered; arguments as in ``repeated_suffixes``."""
    suffixes, shared = repeated_suffixes(words, text)
    if not len(suffixes):
        return []
    first = np.flatnonzero(np.r_[True, shared < SEED])
    tree = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(suffixes)]))
    left = words[suffixes - 1]
    in_text = suffixes[np.lexsort((suffixes, tree))]
    apart = np.r_[np.where(np.diff(tree) == 0, np.diff(in_text), len(words)), len(words)]
    useful = ((np.minimum.reduceat(left, first) != np.maximum.reduceat(left, first))
              & (np.minimum.reduceat(apart, first) * (REPEATS - 1) <= np.maximum.reduceat(np.r_[shared, 0], first)))
    periods: dict[tuple[int, int], int] = {}
    for begin, end in zip(first[useful], np.r_[first[1:], len(suffixes)][useful]):
        for start, period, depth in maximal_pairs(
                suffixes[begin:end].tolist(), shared[begin:end - 1].tolist(), left[begin:end].tolist()):
            stretch = start, period + depth
            periods[stretch] = min(period, periods.get(stretch, period))
    return sorted((start, length, period) for (start, length), period in periods.items())


def runs_in_texts(texts: list[str | None]) -> tuple[list[list[dict]], list[bytes], list[int]]:
    """Runs of each text, its words without the repeats, and its number of words."""
    words = [(text or "").encode().split() for text in texts]  # bytes split at ASCII white space only
    counts = np.array([len(w) for w in words], np.int64)
    numbers = pa.array(chain.from_iterable(words), pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    ends = np.cumsum(counts)
    spread = np.insert(numbers, ends, len(numbers) + np.arange(len(words)))
    text = np.repeat(np.arange(len(words)), counts + 1)
    begins = ends - counts + np.arange(len(words))
    found: list[list[dict]] = [[] for _ in words]
    for start, length, period in runs_of(spread, text):
        number = text[start]
        found[number].append({"start": start - int(begins[number]), "length": length, "period": period})
    return found, [b" ".join(_without_repeats(w, runs)) for w, runs in zip(words, found)], counts.tolist()


def _without_repeats(words: list[bytes], runs: list[dict]) -> list[bytes]:
    """Words in no run, or only in the first period of each run that holds them."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
    return [words[i] for i in np.flatnonzero(kept)]


def find_runs(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Periodic runs of every text: the ``keep`` columns, ``n_words``, ``runs`` and ``collapsed``.

    Words are what stands between ASCII white space. A run's ``start`` is a word
    number from 0; runs are ordered by start, length and period. ``collapsed``
    is the text with single spaces and only the first period of each run. A null
    text counts as empty. Rows are neither joined nor merged, so repeated rows
    stay, and other columns are not read.
    """
    schema = docs.select(*keep, F.lit(0).cast("long").alias("n_words"), F.lit(None).cast(RUNS).alias("runs"),
                         F.lit("").alias("collapsed")).schema
    listed = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in rows(batch):
                runs, collapsed, counts = runs_in_texts(part.column(part.num_columns - 1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(counts, pa.int64()), pa.array(runs, listed),
                     pa.array(collapsed, pa.binary()).cast(pa.string())], names=schema.names)

    return docs.select(*keep, text).mapInArrow(search, schema)
