"""Removes long byte strings that an earlier document already has.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller ``doc_id``. The strings are found by a distributed merge
sort of suffixes:

1. Of every ``LENGTH`` consecutive bytes, the ``GRAM`` bytes with the least hash
   mark an anchor. Equal strings have equal anchors, so only the suffixes at
   anchors are needed, about one in twenty. Each keeps the bytes before it
   that strings with this anchor reach back to.
2. Tasks sort their suffixes into runs, front-code them (the length of the
   prefix shared with the suffix before, and the rest), and exchange them by a
   hash of the anchor. Of equal suffixes in a run only the earliest document's
   travel; the others are repeats already.
3. Each part is merged with a loser tree. A suffix carries the length of the
   prefix it shares with the last one taken; only suffixes that tie on it are
   compared, from there on. The merged order groups equal strings, and the
   smallest ``doc_id`` of a group keeps its bytes.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from policybook.llm.batches import rows

#: Bytes of a string that counts as repeated, and of the part that marks its anchor.
LENGTH = 50
GRAM = 12
BACK = LENGTH - GRAM
#: Text bytes of a sorted run, and of a part of the exchange.
RUN_BYTES = 12_000_000

_WIDTH = LENGTH + BACK
_NO_ID = np.iinfo(np.int64).max
_LOW = np.uint64((1 << 32) - 1)
_SPANS = "bucket long, segment binary, doc_id long, text_key long, spans binary"


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Anchored suffixes of texts: owner, first and last string start, anchor, and their bytes.

    A row of bytes holds the suffix from the anchor, then the bytes before it
    backwards; places outside the strings of this anchor are 0.
    """
    sizes = np.array([len(t) for t in texts])
    joined = np.frombuffer(bytes(BACK) + b"".join(texts) + bytes(LENGTH), np.uint8)
    total = int(sizes.sum())
    eights = np.ndarray(total + BACK + 8, "<u8", joined, 0, (1,)).copy()
    hashed = (eights[BACK:BACK + total] * np.uint64(0x9E3779B97F4A7C15)) ^ (eights[BACK + GRAM - 8:BACK + GRAM - 8 + total] * np.uint64(0xC2B2AE3D27D4EB4F))
    hashed = (hashed ^ (hashed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (hashed & ~_LOW) | np.arange(total, dtype=np.uint64)
    span = 1
    while 2 * span <= BACK + 1:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    rest = BACK + 1 - span
    keys = np.minimum(keys[:len(keys) - rest], keys[rest:])  # least key of each BACK + 1 places
    begins = np.cumsum(sizes) - sizes
    counts = np.maximum(0, sizes - LENGTH + 1)
    owner = np.repeat(np.arange(len(texts)), counts)
    starts = np.arange(int(counts.sum())) + np.repeat(begins - (np.cumsum(counts) - counts), counts)
    anchor = (keys[starts] & _LOW).astype(np.int64)
    change = np.flatnonzero(np.r_[True, (np.diff(anchor) != 0) | (np.diff(owner) != 0)] if len(anchor) else [])
    last = np.r_[change[1:], len(anchor)] - 1 if len(change) else change
    owner, first, last, anchor = owner[change], starts[change], starts[last], anchor[change]
    around = np.lib.stride_tricks.sliding_window_view(joined, _WIDTH)[anchor]
    data = np.concatenate([around[:, BACK:], around[:, BACK - 1::-1]], axis=1)
    place = np.arange(LENGTH)
    data[:, :LENGTH][place >= (last + LENGTH - anchor)[:, None]] = 0
    data[:, LENGTH:][place[:BACK] >= (anchor - first)[:, None]] = 0
    return owner, first - begins[owner], last - begins[owner], anchor - begins[owner], data


def shared_prefixes(data: np.ndarray) -> np.ndarray:
    """Bytes each row shares with the row before it; 0 for the first."""
    differs = data[1:] != data[:-1]
    return np.r_[0, np.where(differs.any(axis=1), differs.argmax(axis=1), data.shape[1])][:len(data)].astype(np.uint8)


def _filled(back: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """Places of each row that hold text: the rest are 0 and need not be sent."""
    place = np.arange(LENGTH)
    return np.concatenate([place < (ahead + LENGTH)[:, None], place[:BACK] < back[:, None]], axis=1)


def front_code(data: np.ndarray, back: np.ndarray, ahead: np.ndarray) -> tuple[np.ndarray, bytes, bytes]:
    """Sorted rows as prefix lengths and the text after them, from and before the anchor."""
    prefixes = shared_prefixes(data)
    own = (np.arange(_WIDTH) >= prefixes[:, None]) & _filled(back, ahead)
    return prefixes, data[:, :LENGTH][own[:, :LENGTH]].tobytes(), data[:, LENGTH:][own[:, LENGTH:]].tobytes()


def front_decode(back: np.ndarray, ahead: np.ndarray, prefixes: np.ndarray, after: bytes, before: bytes) -> np.ndarray:
    """The rows that ``front_code`` was given."""
    own = np.arange(_WIDTH) >= prefixes[:, None]
    sent = own & _filled(back, ahead)
    data = np.zeros(own.shape, np.uint8)
    data[:, :LENGTH][sent[:, :LENGTH]] = np.frombuffer(after, np.uint8)
    data[:, LENGTH:][sent[:, LENGTH:]] = np.frombuffer(before, np.uint8)
    source = np.maximum.accumulate(np.where(own, np.arange(len(own), dtype=np.int32)[:, None], 0), axis=0)
    return np.take_along_axis(data, source, axis=0)


def _gram_hash(data: np.ndarray) -> np.ndarray:
    """Hash of each row's anchor."""
    one = np.ascontiguousarray(data[:, :8]).view("<u8").ravel()
    two = np.ascontiguousarray(data[:, GRAM - 8:GRAM]).view("<u8").ravel()
    mixed = (one * np.uint64(0xBF58476D1CE4E5B9)) ^ (two * np.uint64(0x94D049BB133111EB))
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[int], list[int]]:
    """Merges sorted runs with a loser tree that keeps shared prefix lengths.

    A run is its rows and the bytes each shares with the row before. Returns
    the run of each merged row, and the bytes it shares with the merged row
    before. Rows are compared only where their known prefixes tie, after them.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[bytes | None] = [r[0][0] if r[0] else None for r in runs] + [None] * (size - len(runs))
    known, at = [0] * size, [0] * size
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs' heads."""
        if heads[b] is None:
            return a, b
        if heads[a] is None:
            return b, a
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        shared = known[a]
        x, y = heads[a][shared:], heads[b][shared:]
        if x == y:
            known[b] = shared + len(x)
            return a, b
        apart = int.from_bytes(x) ^ int.from_bytes(y)
        winner, loser = (a, b) if x < y else (b, a)
        known[loser] = shared + (8 * len(x) - apart.bit_length()) // 8
        return winner, loser

    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    order, prefixes = [], []
    while heads[best] is not None:
        order.append(best)
        prefixes.append(known[best])
        data, shared = runs[best]
        at[best] = place = at[best] + 1
        if place < len(data):
            heads[best], known[best] = data[place], shared[place]
        else:
            heads[best] = None
        node = (best + size) // 2
        while node:
            other = losers[node]
            if heads[other] is not None and heads[best] is not None and known[best] > known[other]:
                pass  # the usual case: the loser stays
            else:
                best, losers[node] = play(best, other)
            node //= 2
    return order, prefixes


def repeated_starts(data: np.ndarray, prefixes: np.ndarray, back: np.ndarray, ahead: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per merged suffix, how far before its anchor the first and last repeated strings start.

    Strings that start ``k`` bytes before the anchor are equal when the suffixes
    share ``LENGTH - k`` bytes and the ``k`` bytes before them. ``-1``: none.
    """
    furthest, nearest = np.full(len(data), -1), np.full(len(data), -1)
    before = np.zeros(len(data), np.uint64)
    for k in range(BACK + 1):
        if k:
            before = (before + data[:, LENGTH + k - 1] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            before ^= before >> np.uint64(32)
        here = np.flatnonzero((ahead <= k) & (k <= back))
        if not len(here):
            continue
        groups = np.cumsum(prefixes < LENGTH - k).astype(np.uint64)[here] * np.uint64(0xD6E8FEB86659FD93) ^ before[here]
        order = np.argsort(groups)
        firsts = np.flatnonzero(np.r_[True, np.diff(groups[order]) != 0])
        least = np.repeat(np.minimum.reduceat(ids[here][order], firsts), np.diff(np.r_[firsts, len(order)]))
        repeated = here[order[ids[here][order] > least]]
        furthest[repeated] = k
        nearest[repeated[nearest[repeated] < 0]] = k
    return furthest, nearest


def union(spans: np.ndarray) -> np.ndarray:
    """Overlapping or touching spans (start, end) joined, in order."""
    if not len(spans):
        return spans
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    ends = np.maximum.accumulate(spans[:, 1])
    fresh = np.flatnonzero(np.r_[True, spans[1:, 0] > ends[:-1]])
    return np.stack([spans[fresh, 0], ends[np.r_[fresh[1:] - 1, len(spans) - 1]]], axis=1)


def _span_rows(doc: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, bucket: int) -> pa.Table:
    """Spans as one packed row per document; ``doc`` indexes ``keys`` (doc_id, text_key)."""
    order = np.argsort(doc, kind="stable")
    spans, doc = np.stack([starts, ends], axis=1)[order].astype("<i8"), doc[order]
    firsts = np.flatnonzero(np.r_[True, np.diff(doc) != 0]) if len(doc) else np.array([], int)
    packed = [union(part).tobytes() for part in np.split(spans, firsts[1:])] if len(doc) else []
    own = keys[doc[firsts]] if len(doc) else keys[:0]
    return pa.table({"bucket": pa.array(np.full(len(own), bucket)), "segment": pa.nulls(len(own), pa.binary()),
                     "doc_id": own[:, 0], "text_key": own[:, 1], "spans": pa.array(packed, pa.binary())})


def sorted_run(keys: np.ndarray, texts: list[bytes], buckets: int) -> Iterator[pa.Table]:
    """One run's front-coded suffixes, a row per bucket, and the repeats found inside the run."""
    parts, begin, held = [], 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held > 1_000_000 or i == len(texts) - 1:
            owner, *more = anchors(texts[begin:i + 1])
            parts.append((owner + begin, *more))
            begin, held = i + 1, 0
    owner, first, last, anchor, data = (np.concatenate(p) for p in zip(*parts))
    del parts
    bucket = ((_gram_hash(data) >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(data.view(f"S{_WIDTH}").ravel(), kind="stable")
    order = order[np.argsort(bucket[order], kind="stable")]
    owner, first, last, anchor, data, bucket = (x[order] for x in (owner, first, last, anchor, data, bucket))
    # Equal suffixes with equal strings: all but the earliest document's are repeats.
    shape = (anchor - first) * LENGTH + last - anchor
    fresh = np.r_[True, (data[1:] != data[:-1]).any(axis=1) | (np.diff(shape) != 0)][:len(data)]
    firsts = np.flatnonzero(fresh)
    ids = keys[owner, 0]
    repeat = ids > np.repeat(np.minimum.reduceat(ids, firsts), np.diff(np.r_[firsts, len(ids)])) if len(ids) else ids > 0
    yield _span_rows(owner[repeat], keys, first[repeat], last[repeat] + LENGTH, int(bucket[0]) if len(bucket) else 0)
    owner, first, last, anchor, data, bucket = (x[~repeat] for x in (owner, first, last, anchor, data, bucket))
    pack = zstandard.ZstdCompressor(level=3).compress
    back, ahead = (anchor - first).astype(np.uint8), (last - anchor).astype(np.int8)
    bounds = np.flatnonzero(np.r_[True, np.diff(bucket) != 0]) if len(bucket) else np.array([], int)
    numbers, segments = bucket[bounds], []
    for a, b in zip(bounds, np.r_[bounds[1:], len(bucket)]):
        docs, which = np.unique(owner[a:b], return_inverse=True)
        prefixes, after, before = front_code(data[a:b], back[a:b], ahead[a:b].astype(int))
        segments.append(pickle.dumps((pack(pickle.dumps((
            keys[docs], which.astype(np.uint32), anchor[a:b].astype(np.uint32) if anchor[a:b].max() <= int(_LOW) else anchor[a:b],
            back[a:b], ahead[a:b], prefixes), protocol=5)), pack(after), pack(before)), protocol=5))
    empty = pa.nulls(len(numbers), pa.int64())
    yield pa.table({"bucket": numbers, "segment": pa.array(segments, pa.binary()), "doc_id": empty, "text_key": empty,
                    "spans": pa.nulls(len(numbers), pa.binary())})


def merge_bucket(table: pa.Table) -> pa.Table:
    """Merges one bucket's runs; returns the repeated spans, those found in runs included."""
    table = table.select(["bucket", "segment", "doc_id", "text_key", "spans"])
    passed = table.filter(table["segment"].is_null())
    unpack = zstandard.ZstdDecompressor().decompress
    sent = [pickle.loads(s) for s in table["segment"].to_pylist() if s is not None]
    segments = [(*pickle.loads(unpack(head)), unpack(after), unpack(before)) for head, after, before in sent]
    del sent
    if not segments:
        return passed
    keys = np.concatenate([s[0] for s in segments])
    offsets = np.cumsum([0] + [len(s[0]) for s in segments])
    doc = np.concatenate([s[1].astype(np.int64) + o for s, o in zip(segments, offsets)])
    anchor, back, ahead = (np.concatenate([s[i] for s in segments]).astype(np.int64) for i in (2, 3, 4))
    data = np.concatenate([front_decode(s[3], s[4].astype(int), *s[5:]) for s in segments])
    run = np.repeat(np.arange(len(segments)), [len(s[1]) for s in segments])
    del segments
    # An anchor that one document alone has cannot repeat an earlier one.
    mixed = _gram_hash(data)
    order = np.argsort(mixed)
    firsts = np.flatnonzero(np.r_[True, np.diff(mixed[order]) != 0])
    ids = keys[doc, 0]
    several = np.minimum.reduceat(ids[order], firsts) != np.maximum.reduceat(ids[order], firsts)
    live = np.zeros(len(doc), bool)
    live[order] = np.repeat(several, np.diff(np.r_[firsts, len(order)]))
    doc, anchor, back, ahead, data, run, ids = (x[live] for x in (doc, anchor, back, ahead, data, run, ids))
    runs, places = [], []
    for number in np.unique(run):
        mine = np.flatnonzero(run == number)
        whole = data[mine].tobytes()
        runs.append(([whole[i:i + _WIDTH] for i in range(0, len(whole), _WIDTH)], shared_prefixes(data[mine]).tolist()))
        places.append(mine)
    taken, prefixes = merge_runs(runs) if runs else ([], [])
    del runs
    # Rows of one run come in its order, so a stable sort by run lines places up with turns.
    merged = np.empty(len(taken), np.int64)
    merged[np.argsort(np.array(taken, np.int64), kind="stable")] = np.concatenate(places) if places else []
    doc, anchor, back, ahead, data, ids = (x[merged] for x in (doc, anchor, back, ahead, data, ids))
    furthest, nearest = repeated_starts(data, np.array(prefixes, np.int64), back, -ahead, ids)
    hit = furthest >= 0
    found = _span_rows(doc[hit], keys, (anchor - furthest)[hit], (anchor - nearest)[hit] + LENGTH, 0)
    return pa.concat_tables([passed, found.cast(passed.schema)])


def pack_spans(table: pa.Table, parts: int) -> pa.Table:
    """Rows of spans by document as one packed row per part of the documents."""
    ids, keys = table["doc_id"].to_numpy(), table["text_key"].to_numpy()
    part = ((ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(24)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    spans = np.array([*table["spans"].to_pylist(), None], object)[:-1]
    compress, numbers, packed = zstandard.ZstdCompressor(level=1).compress, [], []
    for rows_ in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []:
        numbers.append(int(part[rows_[0]]))
        packed.append(compress(pickle.dumps((ids[rows_], keys[rows_], spans[rows_].tolist()), protocol=5)))
    return pa.table({"part": pa.array(numbers, pa.int64()), "packed": pa.array(packed, pa.binary())})


def unpack_spans(table: pa.Table) -> pa.Table:
    """All spans of each document of one part, overlaps joined: one row per document."""
    unpack, found = zstandard.ZstdDecompressor().decompress, {}
    for packed in table["packed"].to_pylist():
        for doc_id, text_key, spans in zip(*(x if isinstance(x, list) else x.tolist() for x in pickle.loads(unpack(packed)))):
            found.setdefault((doc_id, text_key), []).append(spans)
    return pa.table({
        "id": pa.array([k[0] for k in found], pa.int64()), "text_key": pa.array([k[1] for k in found], pa.int64()),
        "spans": pa.array([union(np.frombuffer(b"".join(v), "<i8").reshape(-1, 2)).tobytes() for v in found.values()], pa.binary())})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Documents (``doc_id``, ``text``) without the bytes that repeat earlier ones.

    Columns: ``doc_id``, ``n_bytes``, ``spans`` (removed runs, as packed pairs of
    start and end) and ``kept`` (the remaining bytes). A null text counts as
    empty. Documents with one ``doc_id`` don't repeat each other, and rows
    without a ``doc_id`` come after all others. Rows are neither lost nor merged.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    source = source.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"), F.xxhash64("text").alias("text_key"), "text")
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, round(size / RUN_BYTES))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for batch in _with_end(batches):
            for part in rows(batch) if batch is not None else [None]:
                if part is not None:
                    ids += zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                    texts += part.column(2).to_pylist()
                    held += part.nbytes
                if texts and (part is None or held >= RUN_BYTES):
                    for table in sorted_run(np.array(ids, np.int64), texts, buckets):
                        yield from table.to_batches()
                    ids, texts, held = [], [], 0

    # Each bucket has spans of many documents; they travel packed by part of the documents.
    spans = (source.mapInArrow(sort, _SPANS).groupBy("bucket")
             .applyInArrow(lambda table: pack_spans(merge_bucket(table), buckets), "part long, packed binary")
             .groupBy("part").applyInArrow(unpack_spans, "id long, text_key long, spans binary"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            for part in rows(batch):
                yield part.set_column(2, "text", pa.array(map(compress, part.column(2).to_pylist()), pa.binary()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for part in rows(batch):
                sizes, packed, kept = [], [], []
                for text, found in zip(map(unpack, part.column(1).to_pylist()), part.column(2).to_pylist()):
                    gone = np.frombuffer(found or b"", "<i8").reshape(-1, 2)
                    edges = [0, *gone.ravel().tolist(), len(text)]
                    sizes.append(len(text))
                    packed.append(gone.tobytes())
                    kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary()), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "spans", "kept"])

    # Texts travel compressed to meet their spans.
    return (source.mapInArrow(pack, source.schema).join(spans, ["id", "text_key"], "left")
            .select(F.when(F.col("id") != _NO_ID, F.col("id")).alias("doc_id"), "text", "spans")
            .mapInArrow(cut, "doc_id long, n_bytes long, spans binary, kept binary"))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None
