"""Log-probabilities of whole texts under a backoff automaton of the corpus's n-grams.

The model's probability of a word after a context is ``(n + PRIOR * p) / (m + PRIOR)``,
where ``n`` counts the context with the word, ``m`` the context, and ``p`` is the
probability after the context without its first word. As an automaton, a context is
a state, and each word seen after it is an arc to the next context. Any other word
takes the failure arc to the shorter context, whose weight is ``PRIOR / (m + PRIOR)``.
One pass over a text from left to right carries the state and adds up the logarithms.

Counts cover the whole training corpus, so they outgrow any one machine. The automaton
is therefore built piece by piece:

1. Documents are packed into chunks of bounded size.
2. Every chunk lists its distinct n-grams, as sorted 64-bit hashes with their counts.
   Each part of the hash range adds up the counts of all chunks and sends every chunk
   the totals of its own n-grams, in the order in which they were listed.
3. From these totals a chunk builds the part of the automaton that its texts can
   reach, and scores them.

What is shuffled grows with the distinct n-grams of the chunks. A frequent n-gram is
listed once a chunk, so no key is hot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from policybook.llm.batches import grouped, rows
from policybook.plans.storage import new_run_dir, write_table

#: Words of the longest n-gram. Each word more adds about as much to what is shuffled.
ORDER = 2
#: Weight of the shorter context, in occurrences.
PRIOR = 100.0
#: Text bytes of a chunk, and of the corpus for each part of the hash range.
CHUNK_BYTES = 3_000_000
PART_BYTES = 12_000_000

#: Stands for the end of a text; no word holds a space.
END = " "


class Tokens:
    """The words of some texts, one text after another, each closed by ``END``."""

    def __init__(self, texts: pa.StringArray, order: int):
        listed = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        whole = listed.flatten()
        filled = pc.not_equal(whole, "")  # white space at the edges of a text leaves empty words
        of_text = listed.value_lengths().to_numpy()
        words = np.bincount(np.repeat(np.arange(len(texts)), of_text), filled.to_numpy(zero_copy_only=False), len(texts)).astype(np.int64)
        coded = whole.filter(filled).dictionary_encode()
        self.counts = words + 1
        self.words = np.insert(coded.indices.to_numpy().astype(np.int64), np.cumsum(words), len(coded.dictionary))
        self.starts = np.cumsum(self.counts) - self.counts
        single = np.array([xxhash.xxh3_64_intdigest(w) for w in (*coded.dictionary.to_pylist(), END)], np.uint64)[self.words]
        before = np.arange(len(self.words)) - np.repeat(self.starts, self.counts)
        hashes, at, longer = [single], [np.arange(len(self.words))], single
        for n in range(2, order + 1):
            longer = np.r_[longer[:1], _mixed(longer[:-1], single[1:])]
            fits = np.flatnonzero(before >= n - 1)
            hashes.append(longer[fits])
            at.append(fits)
        # The lowest bits tell the order, so that words can be counted apart.
        self.hashes = np.concatenate([(h & ~np.uint64(7)) | np.uint64(n) for n, h in enumerate(hashes, 1)])
        self.at, self.order = np.concatenate(at), order

    def grams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct n-grams as sorted hashes; the order that sorts ``hashes``; where each n-gram starts in it."""
        order = np.argsort(self.hashes)
        ordered = self.hashes[order]
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)])
        return ordered[first], order, first


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two hashes, in their order."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class Automaton:
    """States, arcs and failure arcs for all n-grams of some tokens, given their ``totals`` in the corpus."""

    def __init__(self, tokens: Tokens, totals: np.ndarray, n_tokens: int, n_words: int):
        grams, order, first = tokens.grams()
        n, self.root, self.wide = (grams & np.uint64(7)).astype(int), len(grams), int(tokens.words.max()) + 1
        number = np.empty(len(order), np.int64)
        number[order] = np.repeat(np.arange(len(grams)), np.diff(np.r_[first, len(order)]))
        size = len(tokens.words)
        ending = np.full((tokens.order + 1, size), self.root)  # n-gram of each order that ends at a word
        ending[n[number], tokens.at] = number
        last = tokens.at[order[first]]
        self.word_of = tokens.words[last]
        context, shorter = np.full(len(grams), self.root), np.full(len(grams), self.root)
        chance = (totals + 1) / (n_tokens + n_words + 1)
        for k in range(2, tokens.order + 1):
            mine = np.flatnonzero(n == k)
            context[mine], shorter[mine] = ending[k - 1, last[mine] - 1], ending[k - 1, last[mine]]
            chance[mine] = (totals[mine] + PRIOR * chance[shorter[mine]]) / (totals[context[mine]] + PRIOR)
        seen = np.flatnonzero((totals > 0) | (n == 1))
        self.arcs = dict(zip((context[seen] * self.wide + self.word_of[seen]).tolist(), seen.tolist()))
        # A view of an array gives plain numbers, without an object for each at rest.
        self.logs, self.failed = memoryview(np.log10(chance)), memoryview(np.log10(PRIOR / (totals + PRIOR)))
        self.shorter, self.next = memoryview(shorter), memoryview(np.where(n < tokens.order, np.arange(len(grams)), shorter))
        self.known = np.zeros(self.wide, bool)
        self.base = np.zeros(self.wide)
        single = n == 1
        self.known[self.word_of[single]] = totals[single] > 0
        self.base[self.word_of[single]] = np.log10(chance[single])

    def score(self, words: list[int]) -> float:
        """Log-probability of one text, from left to right."""
        arcs, logs, following, wide, state, total = self.arcs, self.logs, self.next, self.wide, self.root, 0.0
        for word in words:
            arc = arcs.get(state * wide + word)
            while arc is None:
                total += self.failed[state]
                state = self.shorter[state]
                arc = arcs.get(state * wide + word)
            total += logs[arc]
            state = following[arc]
        return total


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers with all lowest bytes first, then all next ones, which compresses well where most are small."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs rows into chunks; the last column is the text."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in rows(batch, CHUNK_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([part.nbytes]), pa.array([sink.getvalue().to_pybytes()])], names=["chunk", "bytes", "docs"])
            number += 1


def _documents(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def _trained(docs: pa.RecordBatch, tokens: Tokens) -> np.ndarray:
    """Whether each n-gram occurrence lies in a training text."""
    trains = docs.column(docs.num_columns - 2).to_numpy(zero_copy_only=False)
    return np.repeat(trains, tokens.counts)[tokens.at]


def _corpus_totals(listed: pa.Table) -> pa.RecordBatch:
    """Adds up the counts of one part of the hash range and gives each chunk those of its own n-grams."""
    grams = [np.cumsum(_unpacked(g, np.uint64), dtype=np.uint64) for g in listed["grams"].to_pylist()]
    counts = np.concatenate([_unpacked(c, np.int32) for c in listed["counts"].to_pylist()])
    together = np.concatenate(grams)
    order = np.argsort(together)
    together = together[order]
    new = np.r_[True, together[1:] != together[:-1]]
    sums = np.add.reduceat(counts[order].astype(np.int64), np.flatnonzero(new))
    words = (together[new] & np.uint64(7)) == 1
    totals = np.empty(len(order), np.int64)
    totals[order] = np.repeat(sums, np.diff(np.r_[np.flatnonzero(new), len(order)]))
    ends = np.cumsum([len(g) for g in grams])
    rest = np.zeros(len(grams) - 1, np.int64)
    return pa.RecordBatch.from_pydict({
        "chunk": listed["chunk"].combine_chunks(), "part": listed["part"].combine_chunks(),
        "data": pa.array([_packed(t) for t in np.split(totals, ends[:-1])], pa.binary()),
        "tokens": np.r_[sums[words].sum(), rest], "words": np.r_[np.count_nonzero(sums[words]), rest]})


def score_texts(docs: DataFrame, trains: Column, text: str = "text", keep: tuple[str, ...] = ("doc_id",), order: int = ORDER) -> DataFrame:
    """Log10-probability of every text under a model of the texts for which ``trains`` holds.

    Words are what stands between ASCII white space, with ASCII letters in lower
    case; the end of a text counts as one more. Columns: those of ``keep``,
    ``n_tokens``, ``n_known`` (tokens that the training texts have),
    ``train_tokens`` (tokens of all training texts), ``base_score`` (under word
    counts alone, each raised by one) and ``score``. A null text counts as empty,
    and a null ``trains`` as false. Repeated rows stay and count repeatedly.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "text_scores")
    source = docs.select(*keep, F.coalesce(trains, F.lit(False)).alias("_trains"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    packed = write_table(source.mapInArrow(_in_chunks, "chunk long, bytes long, docs binary"), f"{folder}/chunks")
    n_parts = -(-(packed.agg(F.sum("bytes")).first()[0] or 1) // PART_BYTES)
    bounds = np.array([i * 2**64 // n_parts for i in range(1, n_parts)], np.uint64)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                batch_docs = _documents(data.as_py())
                tokens = Tokens(batch_docs.column(batch_docs.num_columns - 1), order)
                grams, by_gram, first = tokens.grams()
                counts = np.add.reduceat(_trained(batch_docs, tokens)[by_gram].astype(int), first).astype(np.int32)
                cuts = np.searchsorted(grams, bounds)
                found = [(part, _packed(np.diff(g, prepend=np.uint64(0))), _packed(c))
                         for part, (g, c) in enumerate(zip(np.split(grams, cuts), np.split(counts, cuts))) if len(g)]
                parts, packed_grams, packed_counts = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts, pa.int32()), pa.array([chunk] * len(found)), pa.array(packed_grams), pa.array(packed_counts)],
                    names=["part", "chunk", "grams", "counts"])

    grams = packed.select("chunk", "docs").mapInArrow(listed, "part int, chunk long, grams binary, counts binary")
    totals = write_table(grams.repartitionById(n_parts, "part").sortWithinPartitions("part").mapInArrow(
        lambda batches: map(_corpus_totals, grouped(batches)), "chunk long, part int, data binary, tokens long, words long"), f"{folder}/totals")
    n_tokens, n_words = (n or 0 for n in totals.agg(F.sum("tokens"), F.sum("words")).first())
    schema = docs.select(*keep, *(F.lit(0).cast("long").alias(n) for n in ("n_tokens", "n_known", "train_tokens")),
                         *(F.lit(0.0).alias(n) for n in ("base_score", "score"))).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in grouped(batches):
            data, *answered = chunk.sort_by("part")["data"].to_pylist()
            batch_docs = _documents(data)
            tokens = Tokens(batch_docs.column(batch_docs.num_columns - 1), order)
            model = Automaton(tokens, np.concatenate([_unpacked(t, np.int64) for t in answered]), n_tokens, n_words)
            scores = [model.score(tokens.words[start:start + n].tolist()) for start, n in zip(tokens.starts, tokens.counts)]
            known = np.add.reduceat(model.known[tokens.words].astype(np.int64), tokens.starts)
            base = np.add.reduceat(model.base[tokens.words], tokens.starts)
            yield pa.RecordBatch.from_arrays([*batch_docs.columns[:-2], pa.array(tokens.counts), pa.array(known),
                                              pa.array(np.full(len(known), n_tokens)), pa.array(base), pa.array(scores, pa.float64())], names=schema.names)

    # A chunk's documents come before the answers to it.
    together = packed.select("chunk", F.lit(-1).alias("part"), F.col("docs").alias("data")).union(totals.select("chunk", "part", "data"))
    return together.repartition(n_parts, "chunk").sortWithinPartitions("chunk").mapInArrow(scored, schema)
