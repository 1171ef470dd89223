"""Near-duplicate documents by order MinHash and banded alignment.

A document is a sequence of five-word shingles, each labelled with its
occurrence number, so repeats count. A sketch holds the few shingles that are
smallest under one hash function, in the order of the text: it is equal for two
documents when they share these shingles in the same order, which follows
their edit similarity. Documents with an equal sketch are candidates.

Candidates are verified by aligning their shingles. The alignment is confined
to the band that a similarity of ``SIMILARITY`` allows, so it is exact there.

Equal texts are merged first and need no comparison. Links are then found in
two passes over the groups of equal sketches. The first compares each document
with one central document of the group. The second looks at the pairs of the
group that are not yet connected: the most similar of each document first, then
all that are still apart. Signatures of ``SIGNATURE`` minimum hashes rule out most
of them, and the shingles two documents share rule out the rest that cannot reach
``SIMILARITY``; only what is left becomes a pair and is aligned. So no component
is left apart, and large groups don't expand into all their pairs. Groups of more
than ``BLOCK`` documents are compared block against block, in tasks of their own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from policybook.llm.batches import rows
from policybook.llm.graph import connected_components
from policybook.plans.storage import new_run_dir, write_table

#: Words of a shingle, and the share of shingles two near duplicates have in common.
SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Sketches per document, and shingles per sketch: two documents of similarity 0.8 miss each other once in 100,000 times.
SKETCHES = 16
SKETCH_SHINGLES = 3
#: Minimum hashes of a signature, and the share that must agree before a pair is aligned:
#: four standard deviations below SIMILARITY. Of each hash a byte is kept; chance matches only add pairs to check.
SIGNATURE = 96
SIGNATURE_AGREES = 0.636
#: Least shingle hashes kept to compare two documents by; shorter documents keep all of theirs,
#: which makes the comparison exact. Longer ones get four standard deviations of slack.
KEPT_SHINGLES = 512
SLACK = 0.071
#: Documents of a group that one task compares with as many others.
BLOCK = 2_000
#: Texts hashed at one time: their shingles take many times as much memory.
SLICE_BYTES = 1_000_000

_LOW = np.uint64((1 << 30) - 1)
_FACTORS = np.random.default_rng(11).integers(1 << 62, 1 << 63, SKETCHES, dtype=np.uint64) | np.uint64(1)
_SIGNERS = np.random.default_rng(12).integers(1 << 30, 1 << 31, SIGNATURE, dtype=np.uint32) | np.uint32(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _labelled_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all texts' occurrence-labelled shingles, each one's place in its text, and shingles and words per text."""
    words = pc.utf8_split_whitespace(pa.array([" ".join(t.split()) for t in texts], pa.large_string()))
    coded = pc.list_flatten(words).dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)[coded.indices.to_numpy()]
    n_words = np.diff(words.offsets.to_numpy())
    # Zeros after each text give short texts their one shingle; later ones are dropped.
    begins = np.cumsum(n_words + SHINGLE_WORDS) - (n_words + SHINGLE_WORDS)
    spaced = np.zeros(int(n_words.sum()) + SHINGLE_WORDS * len(texts), np.uint64)
    spaced[np.arange(len(hashes)) + SHINGLE_WORDS * np.repeat(np.arange(len(texts)), n_words)] = hashes
    rolled = spaced[:len(spaced) - SHINGLE_WORDS + 1].copy()
    for ahead in range(1, SHINGLE_WORDS):
        rolled = (rolled * _MIX) ^ (rolled >> np.uint64(29)) ^ spaced[ahead:len(spaced) - SHINGLE_WORDS + 1 + ahead]
    n = np.maximum(1, n_words - SHINGLE_WORDS + 1)
    starts = np.cumsum(n) - n
    place = np.arange(int(n.sum())) - np.repeat(starts, n)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), n)
    shingles = rolled[np.repeat(begins, n) + place]
    # Occurrence numbers: rank among equal shingles of the same text.
    keyed = shingles ^ (owner * _MIX)
    order = np.argsort(keyed, kind="stable")
    fresh = np.r_[True, np.diff(keyed[order]) != 0]
    firsts = np.flatnonzero(fresh)
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = np.arange(len(order)) - np.repeat(firsts, np.diff(np.r_[firsts, len(order)]))
    labelled = (shingles + occurrence * np.uint64(0xD6E8FEB86659FD93)) * _MIX
    labelled ^= labelled >> np.uint64(32)
    return labelled, place, n, n_words


def signed(texts: list[str]) -> tuple[list[bytes], list[bytes]]:
    """Signature of each text, and its least ``KEPT_SHINGLES`` shingle hashes in ascending order."""
    labelled, _, n, _ = _labelled_shingles(texts)
    starts = np.cumsum(n) - n
    short = (labelled >> np.uint64(32)).astype(np.uint32)
    signatures = np.empty((len(texts), SIGNATURE), np.uint8)
    for j, factor in enumerate(_SIGNERS):
        hashed = short * factor
        least = np.minimum.reduceat(hashed ^ (hashed >> np.uint32(15)), starts)
        signatures[:, j] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
    return [row.tobytes() for row in signatures], [np.sort(part)[:KEPT_SHINGLES].tobytes() for part in np.split(short, starts[1:])]


def sketch(texts: list[str]) -> pa.ListArray:
    """Sketches of each text; those of texts without words are 0."""
    labelled, place, n, n_words = _labelled_shingles(texts)
    starts = np.cumsum(n) - n
    out = np.zeros((len(texts), SKETCHES), np.int64)
    low = place.astype(np.uint64) & _LOW
    for j, factor in enumerate(_FACTORS):
        keys = ((labelled * factor) & ~_LOW) | low
        picked = np.full((len(texts), SKETCH_SHINGLES), -1)
        for i in range(SKETCH_SHINGLES):
            least = np.minimum.reduceat(keys, starts)
            enough = n > i
            picked[enough, i] = (starts + (least & _LOW).astype(np.int64))[enough]
            keys[picked[enough, i]] = np.iinfo(np.uint64).max
        picked.sort(axis=1)  # text order
        value = np.full(len(texts), j, np.uint64)
        for i in range(SKETCH_SHINGLES):
            value = (value * _MIX) ^ (value >> np.uint64(31)) ^ np.where(picked[:, i] >= 0, labelled[picked[:, i]], np.uint64(0))
        out[:, j] = value.view(np.int64)
    out[n_words == 0] = 0
    return pa.ListArray.from_arrays(np.arange(0, out.size + 1, SKETCHES, dtype=np.int32), pa.array(out.ravel()))


def similarity(one: str, other: str, least: float = SIMILARITY) -> float:
    """Share of shingles that align in order, of all shingles of both texts.

    Returns 0 for pairs that are certainly below ``least``.
    """
    a, b = _shingles(one), _shingles(other)
    needed = least * (len(a) + len(b)) / (1 + least)
    if min(len(a), len(b)) < needed - 1e-9 or sum((Counter(a) & Counter(b)).values()) < needed - 1e-9:
        return 0.0
    band = int(max(len(a), len(b)) - needed) + 1
    common = aligned(a, b, band)
    return common / (len(a) + len(b) - common)


def _shingles(text: str) -> list[tuple[str, ...]]:
    words = text.split()
    return list(zip(*(words[i:] for i in range(SHINGLE_WORDS)))) or [tuple(words)]


def aligned(a: list, b: list, band: int) -> int:
    """Longest common subsequence of ``a`` and ``b`` over places at most ``band`` apart.

    One row of the alignment table is the bits of one integer, so a row costs a
    few word-wide operations.
    """
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    places: dict = {}
    for i, item in enumerate(a):
        places[item] = places.get(item, 0) | 1 << i
    full, near = (1 << len(a)) - 1, (1 << 2 * band + 1) - 1
    row = full
    for j, item in enumerate(b):
        if found := places.get(item):
            found &= near << j - band if j >= band else near >> band - j
            match = row & found
            row = (row + match | row - match) & full
    return start + end + len(a) - row.bit_count()


def verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose texts are near duplicates; ``texts`` has ``node`` and ``text``."""
    joined = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("one")), "a")
              .join(texts.select(F.col("node").alias("b"), F.col("text").alias("other")), "b").select("a", "b", "one", "other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in rows(batch):
                near = [similarity(x, y) >= SIMILARITY for x, y in zip(part.column(2).to_pylist(), part.column(3).to_pylist())]
                yield part.select([0, 1]).filter(pa.array(near, pa.bool_()))

    return joined.mapInArrow(compare, pairs.select("a", "b").schema)


def pair_finder(nearest: bool):
    """Finds pairs of a group in different components whose signatures agree enough.

    Rows (``cell``, ``block``, ``value``, ``node``, ``component``, ``sketches``,
    ``signature``, ``shingles``) come sorted by ``cell``, which names one or two
    blocks of a group. With ``nearest``, a document gives only the pair that
    agrees most. Otherwise all pairs that may be similar are given, each in the
    group of its first common sketch alone.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None
        for batch in _with_end(batches):
            table = kept if batch is None else pa.concat_tables([*[kept] * (kept is not None), pa.Table.from_batches([batch])])
            if table is None or not table.num_rows:
                continue
            values = table["cell"].to_numpy()
            bounds = np.r_[0, np.flatnonzero(np.diff(values)) + 1, len(values)]
            whole = len(bounds) - (1 if batch is None else 2)  # the last group may go on in the next batch
            for start, end in zip(bounds[:whole], bounds[1:whole + 1]):
                yield from _group_pairs(table.slice(start, end - start), nearest)
            kept = table.slice(bounds[whole]) if batch is not None else None

    return find


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


class SharedShingles:
    """Tells which documents of a group share enough shingles to be similar."""

    def __init__(self, sets: list[bytes]):
        self.sizes = np.array([len(s) // 4 for s in sets])
        found, codes = np.unique(np.frombuffer(b"".join(sets), np.uint32), return_inverse=True)
        self.codes = np.zeros((len(sets), self.sizes.max()), np.int32)
        self.codes[np.arange(self.codes.shape[1]) < self.sizes[:, None]] = codes + 1  # 0: no shingle
        # Up to this hash all shingles of the document are known.
        self.known = np.where(self.sizes < KEPT_SHINGLES, len(found) + 1, self.codes[:, -1])
        self.whole = len(found) + 1
        self.mine = np.zeros(len(found) + 2, bool)

    def enough(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether each pair may reach ``SIMILARITY``; ``i`` is in ascending order."""
        keep = np.zeros(len(i), bool)
        cuts = np.union1d(np.flatnonzero(np.diff(i)) + 1, np.arange(0, len(i), BLOCK))
        for start, end in zip(cuts, np.r_[cuts[1:], len(i)]):
            one, others = self.codes[i[start], :self.sizes[i[start]]], self.codes[j[start:end]]
            self.mine[one] = True
            common = self.mine[others].sum(axis=1)
            self.mine[one] = False
            upto = np.minimum(self.known[i[start]], self.known[j[start:end]])
            total = np.searchsorted(one, upto, side="right") + ((others <= upto[:, None]) & (others > 0)).sum(axis=1)
            least = np.where(upto == self.whole, SIMILARITY - 1e-9, SIMILARITY - SLACK)
            keep[start:end] = common >= least * (total - common)
        return keep


def _group_pairs(group: pa.Table, nearest: bool) -> Iterator[pa.RecordBatch]:
    nodes = np.array(group["node"].to_pylist(), object)
    components = np.unique(np.array(group["component"].to_pylist(), object), return_inverse=True)[1]
    sketches = np.array(group["sketches"].to_pylist())
    signatures = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint8).reshape(len(nodes), SIGNATURE)
    column = int(np.flatnonzero(sketches[0] == group["value"][0].as_py())[0])
    shared = SharedShingles(group["shingles"].to_pylist())
    blocks = group["block"].to_numpy()
    two_blocks = blocks.min() != blocks.max()
    step = max(1, 8_000_000 // (SIGNATURE * len(nodes)))
    for at in range(0, len(nodes), step):
        some = signatures[at:at + step]
        agree = (some[:, None] == signatures[None]).sum(axis=2, dtype=np.uint8)
        agree[components[at:at + step, None] == components[None]] = 0
        if two_blocks:  # each block meets itself in a cell of its own
            agree[blocks[at:at + step, None] == blocks[None]] = 0
        if nearest:
            i, j = np.arange(len(some)), agree.argmax(axis=1)
            first = agree[i, j] >= SIGNATURE_AGREES * SIGNATURE
            i = i + at
        else:
            i, j = np.nonzero(agree >= SIGNATURE_AGREES * SIGNATURE)
            i = i + at
            i, j = i[i < j], j[i < j]
            first = (sketches[i] == sketches[j]).argmax(axis=1) == column
        i, j = i[first], j[first]
        similar = shared.enough(i, j)
        a, b = nodes[i[similar]], nodes[j[similar]]
        swap = a > b
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.where(swap, b, a), pa.binary()), pa.array(np.where(swap, a, b), pa.binary())], names=["a", "b"])


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents, one row per document.

    Columns: ``doc_id``, ``text_key`` (digest of the text), ``group_id`` (the
    smallest ``doc_id`` of all documents connected by links) and ``kept``
    (``doc_id = group_id``). Equal texts are linked, empty ones too. A null text
    links with nothing, and keeps its own id. Rows without a ``doc_id`` take
    part; a group of such rows alone has a null ``group_id`` and stays.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near_duplicates")
    source = docs.select("doc_id", F.unhex(F.md5("text")).alias("text_key"), "text")

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in rows(batch, SLICE_BYTES):
                found = sketch([t or "" for t in part.column(2).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns[:2], found], names=["doc_id", "text_key", "sketches"])

    schema = source.select("doc_id", "text_key", F.array(F.lit(0).cast("long")).alias("sketches")).schema
    members = write_table(source.mapInArrow(sketches, schema), f"{folder}/sketches")
    distinct = members.where("text_key is not null").groupBy(F.col("text_key").alias("node")).agg(F.first("sketches").alias("sketches"))
    placed = distinct.select("node", F.explode("sketches").alias("value")).where("value != 0")
    shared = placed.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    buckets = write_table(placed.join(shared, "value"), f"{folder}/buckets")
    wanted = buckets.select(F.col("node").alias("text_key")).distinct()
    texts = write_table(source.join(wanted, "text_key", "left_semi").groupBy(F.col("text_key").alias("node")).agg(F.first("text").alias("text")),
                        f"{folder}/texts")

    # First pass: each document against the one that meets most others.
    central = (buckets.join(buckets.groupBy("node").agg(F.sum("n").alias("met")), "node")
               .groupBy("value").agg(F.max(F.struct("met", "node"))["node"].alias("centre")))
    first = (buckets.join(central, "value").where("node != centre")
             .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct())
    first = write_table(first, f"{folder}/first_pairs")
    links = write_table(verify(first, texts), f"{folder}/first_links")
    components = connected_components(links)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in rows(batch, SLICE_BYTES):
                found = part.column(1).to_pylist()
                signatures, shingles = signed(found)
                yield pa.RecordBatch.from_arrays([part.column(0), sketch(found), pa.array(signatures, pa.binary()), pa.array(shingles, pa.binary())],
                                                 names=["node", "sketches", "signature", "shingles"])

    described = write_table(texts.select("node", "text").mapInArrow(
        describe, "node binary, sketches array<long>, signature binary, shingles binary"), f"{folder}/described")

    # Then pairs in different components: the most similar of each document, and at last all.
    tried = first
    for step, nearest in (("nearest", True), ("all", False)):
        labelled = buckets.join(components, "node", "left").select("value", "node", F.coalesce("component", "node").alias("component"))
        mixed = labelled.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                               F.ceil(F.count("*") / BLOCK).alias("blocks")).where("low != high")
        open_ = labelled.join(mixed.select("value", "blocks"), "value")
        placed_in = open_.withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        cells = placed_in.withColumn("cell", F.xxhash64("value", F.least("block", "other"), F.greatest("block", "other")))
        rows_ = cells.join(described, "node").select(
            "cell", "block", "value", "node", "component", "sketches", "signature", "shingles")
        found = (rows_.repartition("cell").sortWithinPartitions("cell")
                 .mapInArrow(pair_finder(nearest), first.select("a", "b").schema).distinct())
        pairs = write_table(found.join(tried, ["a", "b"], "left_anti"), f"{folder}/{step}_pairs")
        more = write_table(verify(pairs, texts), f"{folder}/{step}_links")
        if not more.isEmpty():
            links = links.union(more)
            components = connected_components(links)
        tried = tried.union(pairs)

    grouped = (members.select("doc_id", "text_key").join(components.withColumnRenamed("node", "text_key"), "text_key", "left")
               .withColumn("component", F.coalesce("component", "text_key")))
    least = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("group_id"))
    return grouped.join(least, "component", "left").select(
        "doc_id", "text_key", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("group_id")).alias("group_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("group_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, and every row with a null text."""
    kept = near_duplicate_groups(docs).where("kept and text_key is not null").select(
        F.col("text_key").alias("_key"), F.col("doc_id").alias("_id")).distinct()
    keyed = docs.withColumn("_text_key", F.unhex(F.md5("text")))
    same = (keyed["_text_key"] == kept["_key"]) & keyed["doc_id"].eqNullSafe(kept["_id"])
    chosen = keyed.where(F.col("_text_key").isNotNull()).join(kept, same, "left_semi").dropDuplicates(["_text_key", "doc_id"])
    return chosen.union(keyed.where(F.col("_text_key").isNull())).select(*docs.columns)
