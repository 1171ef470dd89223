"""Finds benchmark passages inside documents by item-sized windows.

A window of as many words as a benchmark item slides over a document. Windows
and items have SimHash fingerprints of their word shingles, weighted by how
often each occurs. Fingerprints are indexed in ``RADIUS + 1`` blocks of bits:
two that differ in at most ``RADIUS`` bits agree in a block, so the index
returns every item within the radius. Each such item is verified by the exact
weighted similarity of its shingles to the window's.

Only windows that hold a shingle of an item can be similar to it, so windows
are cut around such shingles and the rest of a text is passed over.

The benchmark is a stated query set. It is broadcast in blocks of at most
``BLOCK_ITEMS`` items, each against all documents.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from policybook.llm.batches import rows

#: Words of a shingle, and weighted shingle similarity from which a window is a copy of an item.
SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Bits in which the fingerprints of similar texts may differ: 3.5 standard deviations above the mean at SIMILARITY.
RADIUS = 20
BLOCK_ITEMS = 20_000

_WORD = re.compile(r"\w+")
_EDGES = np.linspace(0, 64, RADIUS + 2).astype(int)
_MATCHES = "array<struct<item_id: long, start_word: int, n_words: int, similarity: double>>"


def _shingles(words: list) -> list[tuple]:
    """Runs of five items; all of them as one run if there are fewer."""
    return list(zip(*(words[i:] for i in range(SHINGLE_WORDS)))) or [tuple(words)]


def _bits(shingles: list[tuple]) -> np.ndarray:
    """+1 or -1 per bit of each shingle's hash: one row per shingle."""
    hashes = np.array([xxhash.xxh64_intdigest(repr(s)) for s in shingles], "<u8")
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int32) * 2 - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1, bitorder="little").view("<u8").ravel()


def _blocks(fingerprint: int) -> list[tuple[int, int]]:
    """The fingerprint's bits in each block, with the block's number."""
    return [(k, fingerprint >> int(a) & (1 << int(b - a)) - 1) for k, (a, b) in enumerate(zip(_EDGES, _EDGES[1:]))]


class ItemIndex:
    """Fingerprints of benchmark items, by length and by block of bits."""

    def __init__(self, items: list[tuple[int, str]]):
        self.vocabulary: dict[str, int] = {}
        self.items: list[tuple[int, list[int], Counter]] = []
        self.prints: list[int] = []
        self.holding: dict[tuple, set[int]] = defaultdict(set)  # shingle -> lengths of items that hold it
        self.blocks: dict[tuple[int, int, int], list[int]] = defaultdict(list)
        for item_id, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in _WORD.findall(text.lower())]
            if not words:
                continue
            shingles = _shingles(words)
            mark = int(_fingerprints(_bits(shingles).sum(axis=0)[None])[0])
            for shingle in shingles:
                self.holding[shingle].add(len(words))
            for key in _blocks(mark):
                self.blocks[len(words), *key].append(len(self.items))
            self.items.append((item_id, words, Counter(shingles)))
            self.prints.append(mark)
        self.widths = sorted({len(s) for s in self.holding})

    def matches(self, text: str) -> list[dict]:
        """Best window of each item that the text holds a copy of."""
        found = _WORD.findall(text.lower())
        words = list(map(self.vocabulary.get, found))
        starts: dict[int, set[int]] = defaultdict(set)  # item length -> first words of windows to look at
        for width in self.widths:
            for at, run in enumerate(zip(*(words[i:] for i in range(width)))):
                for length in self.holding.get(run, ()):
                    starts[length].update(range(max(0, at + width - length), min(at, max(0, len(words) - length)) + 1))
        if starts:  # words that no item has need codes of their own, or a run of them would weigh as one repeated shingle
            words = [-1 - xxhash.xxh64_intdigest(w) if code is None else code for w, code in zip(found, words)]
        best: dict[int, tuple[float, int]] = {}
        for length, wanted in starts.items():
            for first, last in _runs(sorted(wanted)):
                self._look(words, length, first, last, best)
        return [{"item_id": self.items[i][0], "start_word": start, "n_words": len(self.items[i][1]), "similarity": value}
                for i, (value, start) in sorted(best.items())]

    def _look(self, words: list, length: int, first: int, last: int, best: dict[int, tuple[float, int]]) -> None:
        """Compares the windows that start at ``first`` to ``last`` with the items of their length."""
        shingles = _shingles(words[first:last + length])
        per_window = min(len(shingles), max(1, length - SHINGLE_WORDS + 1))
        sums = np.cumsum(np.r_[np.zeros((1, 64), np.int32), _bits(shingles)], axis=0)
        for k, mark in enumerate(_fingerprints(sums[per_window:] - sums[:-per_window]).tolist()):
            near = {i for key in _blocks(mark) for i in self.blocks.get((length, *key), ())}
            for i in near:
                if (mark ^ self.prints[i]).bit_count() <= RADIUS:
                    item, window = self.items[i][2], Counter(shingles[k:k + per_window])
                    common = sum((item & window).values())
                    value = common / (item.total() + window.total() - common)
                    if value >= SIMILARITY and value > best.get(i, (0.0, 0))[0]:
                        best[i] = (value, first + k)


def _runs(numbers: list[int]) -> Iterator[tuple[int, int]]:
    """First and last of each run of consecutive numbers."""
    start = before = numbers[0]
    for n in numbers[1:]:
        if n != before + 1:
            yield start, before
            start = n
        before = n
    yield start, before


def match_benchmark(docs: DataFrame, benchmark: DataFrame, keep: list[str], into: str = "matches") -> DataFrame:
    """The ``keep`` columns of every document and an array of its benchmark matches.

    A match names the item, the window's first word and length, and the
    similarity; each item is given once per document, at its best window. Case
    and punctuation are ignored. Null texts and items, and items without words,
    match nothing. Repeated rows stay.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    n_blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    out = docs.select(*keep, F.col("text").alias("_text"), F.array().cast(_MATCHES).alias(into))
    for number in range(n_blocks):
        index = docs.sparkSession.sparkContext.broadcast(
            [tuple(r) for r in items.where(block == number).orderBy("item_id", "text").collect()])

        def look(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            known = ItemIndex(index.value)
            for batch in batches:
                for part in rows(batch):
                    texts, before = part.column(part.num_columns - 2).to_pylist(), part.column(part.num_columns - 1)
                    found = [old + (known.matches(text) if text else []) for text, old in zip(texts, before.to_pylist())]
                    yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found, before.type)], names=part.schema.names)

        out = out.mapInArrow(look, out.schema)
    return out.drop("_text")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no copy of a benchmark item."""
    matched = match_benchmark(docs, benchmark, docs.columns, into="_matches")
    return matched.where(F.size("_matches") == 0).select(*docs.columns)
