"""Token ids of a corpus in compressed binary files with access by document.

``write_token_files`` encodes documents and writes them as shards, in ascending
``doc_id`` order or another one. A shard is a plain sequence of zstandard frames:

* one frame per document, holding its ids as little-endian integers,
  compressed alone against a dictionary that all shards share;
* a last, skippable frame with the shard's index: its number, the dictionary's
  hash, the width of an id, and each document's ``doc_id``, offset, frame
  length and count of ids.

Every frame is followed by an empty skippable frame of eight bytes, so any
zstandard tool that is given the dictionary decompresses a whole shard. A
reader that wants one short document reads the index and that frame only.
"""

from __future__ import annotations

import gc
import hashlib
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from policybook.llm.batches import rows

#: An empty skippable zstandard frame, written after every frame.
GAP = b"P*M\x18\x00\x00\x00\x00"
#: Start of the skippable frame with the index, and the text that ends it.
INDEX_MAGIC = b"Q*M\x18"
INDEX_END = b"token-shard-1"
#: Documents and dictionary bytes: the dictionary is trained on this many sampled documents.
SAMPLE_DOCS = 1_000
DICTIONARY_BYTES = 65_536
#: Words a worker keeps encoded, and the longest word kept.
CACHED_WORDS = 400_000
CACHED_CHARS = 64
#: Words given to the tokenizer together, as it holds much more for a word than its ids.
WORDS_AT_ONCE = 50_000

#: A space that other white space or the end follows: the tokenizer may merge across it.
_SPACE_RUN = re.compile(r" (?:\s|\Z)")

_INDEX_ROW = np.dtype([("doc_id", "<i8"), ("is_null", "u1"), ("offset", "<i8"), ("length", "<i8"), ("n_tokens", "<i8")])
_INDEX_HEAD = "<q32sBq"


class WordEncoder:
    """Byte-level BPE ids of whole texts, with a cache of words already encoded.

    The tokenizer splits a text before each single space, so words encode one
    by one, each with the space before it. A slice of texts is reduced to its
    distinct words first. Those the cache lacks are encoded together as one
    text; an id whose token starts with a space starts the next word. Texts
    where a space meets other white space go to the tokenizer whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.width = 2 if size <= 1 << 16 else 4
        self.dtype = np.dtype(f"<u{self.width}")
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.starts = np.array([t.startswith("Ġ") for t in tokens])
        self.cache: dict[str, bytes] = {}

    def whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as packed little-endian integers."""
        odd = [i for i, text in enumerate(texts) if _SPACE_RUN.search(text)]
        out = dict(zip(odd, self.whole([texts[i] for i in odd])))
        plain = [i for i in range(len(texts)) if i not in out]
        out.update(zip(plain, self._split([texts[i] for i in plain])))
        return [out[i] for i in range(len(texts))]

    def _split(self, texts: list[str]) -> list[bytes]:
        words = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        coded = words.flatten().dictionary_encode()
        which, first = coded.indices.to_numpy(), words.offsets.to_numpy()[:-1]
        ids = self._words(coded.dictionary.to_pylist())
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // self.width
        begins = np.cumsum(lengths) - lengths
        taken = lengths[which]
        taken[first] = 0  # a first word has no space before it, and is encoded apart
        ends = np.cumsum(taken)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins[which] - (ends - taken), taken)
        packed = np.frombuffer(b"".join(ids), self.dtype)[places]
        bounds = (ends - taken)[first].tolist() + [len(packed)]
        heads = self.whole([text.split(" ", 1)[0] for text in texts])
        return [head + packed[a:b].tobytes() for head, a, b in zip(heads, bounds, bounds[1:])]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words, each with a space before it."""
        known = self.cache
        new = [w for w in words if w not in known]
        fresh: dict[str, bytes] = {}
        for at in range(0, len(new), WORDS_AT_ONCE):
            some = new[at:at + WORDS_AT_ONCE]
            found = self.tokenizer.encode_batch_fast([" " + " ".join(some)], add_special_tokens=False)[0]
            ids = np.array(found.ids, self.dtype)
            packed = ids.tobytes()
            cuts = (np.flatnonzero(self.starts[ids]) * self.width).tolist() + [len(packed)]
            if len(cuts) != len(some) + 1:
                raise ValueError("the tokenizer does not split texts before single spaces")
            fresh.update(zip(some, (packed[a:b] for a, b in zip(cuts, cuts[1:]))))
        out = [fresh[w] if w in fresh else known[w] for w in words]
        room = CACHED_WORDS - len(known)
        known.update((w, fresh[w]) for w in new[:max(0, room)] if len(w) <= CACHED_CHARS)
        return out


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for the tokenizer file at ``path``."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def release_encoders() -> None:
    """Frees a worker's encoders once all files are written, as workers live on in later stages."""
    _encoders.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()


def train_dictionary(texts: DataFrame, tokenizer_path: str, end_id: int | None) -> bytes:
    """A zstandard dictionary trained on the serialized ids of sampled documents.

    ``texts`` has the columns ``doc_id`` and ``_text``. The sample is the
    ``SAMPLE_DOCS`` documents whose keys hash lowest, those too long to gain
    from a dictionary left out. A corpus too small to train on gives a
    dictionary of its plain content, or an empty one.
    """
    # The keys are chosen first, so that only the sample's texts travel.
    keys = texts.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    sample = (texts.where(F.octet_length("_text").between(1, 65_536))
              .join(F.broadcast(keys.distinct()), "doc_id", "left_semi").select("_text").limit(SAMPLE_DOCS))
    encoder = word_encoder(tokenizer_path)
    end = b"" if end_id is None else np.array([end_id], encoder.dtype).tobytes()
    samples = [ids + end for ids in encoder.encode([r[0] for r in sample.collect()])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        plain = b"".join(samples)[:DICTIONARY_BYTES]
        return plain if len(plain) >= 8 else b""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def stored_order() -> Column:
    """Sorts the rows of a table read from files as they were written: by file, then by place in it."""
    return F.struct(F.substring_index(F.input_file_name(), "/", -1).alias("file"), F.input_file_block_start().alias("block"),
                    F.monotonically_increasing_id().alias("row"))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int | None = None, order: Column | None = None) -> None:
    """Encodes every document's whole ``text`` and writes the shards to a new ``path``.

    ``end_id`` is appended to each document. A null text counts as empty;
    repeated rows are written as often as they occur; rows without a ``doc_id``
    come first. Shards hold consecutive ranges of ``doc_id``, or of ``order`` if
    given: their number follows ``spark.sql.shuffle.partitions`` and adaptive
    coalescing. An empty table gives no shards.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("_text"))
    trained = train_dictionary(texts, tokenizer_path, end_id)
    spark.createDataFrame([(bytearray(trained),)], "dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast(trained)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        end = b"" if end_id is None else np.array([end_id], encoder.dtype).tobytes()
        compress = zstandard.ZstdCompressor(level=1, dict_data=_dictionary(shared.value)).compress
        index, offset = [], 0
        for batch in batches:
            for part in rows(batch):
                frames = []
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    ids += end
                    frames.append(compress(ids))
                    index.append((doc_id or 0, doc_id is None, offset, len(frames[-1]), len(ids) // encoder.width))
                    offset += len(frames[-1]) + len(GAP)
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])
        if index:
            table = np.array(index, _INDEX_ROW).tobytes()
            head = struct.pack(_INDEX_HEAD, TaskContext.get().partitionId(), hashlib.sha256(shared.value).digest(), encoder.width, len(table))
            body = table + head + INDEX_END
            yield pa.RecordBatch.from_arrays(
                [pa.array([INDEX_MAGIC + struct.pack("<I", len(body)) + body], pa.binary())], names=["frame"])

    if order is None:
        ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "_text")
    else:
        placed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("_text"), order.alias("_order"))
        ordered = placed.repartitionByRange("_order").sortWithinPartitions("_order").select("doc_id", "_text")
    (ordered.mapInArrow(encode, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", GAP.decode("ascii")).text(f"{path}/shards"))


def shard_index(shard: bytes | memoryview) -> tuple[int, bytes, int, np.ndarray]:
    """Number, dictionary hash, id width and document index of a shard."""
    end = len(shard) - len(GAP) - len(INDEX_END)
    head = end - struct.calcsize(_INDEX_HEAD)
    if bytes(shard[end:]) != INDEX_END + GAP:
        raise ValueError("not a complete token shard")
    number, digest, width, size = struct.unpack(_INDEX_HEAD, shard[head:end])
    table = np.frombuffer(shard[head - size:head], _INDEX_ROW)
    return number, digest, width, table


def read_document(shard: bytes | memoryview, dictionary: bytes, doc_id: int) -> np.ndarray:
    """Ids of one document, decompressing its frame alone."""
    _, digest, width, index = shard_index(shard)
    if digest != hashlib.sha256(dictionary).digest():
        raise ValueError("the shard was written with another dictionary")
    row = index[np.flatnonzero((index["doc_id"] == doc_id) & (index["is_null"] == 0))[0]]
    frame = bytes(shard[row["offset"]:row["offset"] + row["length"]])
    return np.frombuffer(zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary)).decompress(frame), f"<u{width}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shards at ``path``, from the files.

    Columns: ``doc_id``, ``start`` (ids of all documents before it, over all
    shards), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    """
    shared = spark.sparkContext.broadcast(bytes(spark.read.parquet(f"{path}/dictionary").first()[0]))
    if not any(f.endswith(".txt") for f in spark.read.format("binaryFile").load(f"{path}/shards").select("path").limit(1).toPandas()["path"]):
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids binary")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/shards").select("content")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                number, _, _, index = shard_index(memoryview(content.as_buffer()))
                yield pa.RecordBatch.from_pydict({"shard": [number], "total": [int(index["n_tokens"].sum())]})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()
        decompress = zstandard.ZstdDecompressor(dict_data=_dictionary(shared.value)).decompress
        for batch in batches:
            for content in batch.column(0):
                shard = memoryview(content.as_buffer())
                number, digest, width, index = shard_index(shard)
                if digest != hashlib.sha256(shared.value).digest():
                    raise ValueError("a shard was written with another dictionary")
                starts = np.cumsum(index["n_tokens"]) - index["n_tokens"]
                for at in range(0, len(index), 500):
                    part = index[at:at + 500]
                    ids = [np.frombuffer(decompress(shard[a:a + n]), f"<u{width}").astype("<u4").tobytes()
                           for a, n in zip(part["offset"].tolist(), part["length"].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(part), number)), pa.array(part["doc_id"], mask=part["is_null"] == 1),
                         pa.array(starts[at:at + 500]), pa.array(part["n_tokens"]), pa.array(ids, pa.binary())],
                        names=["shard", "doc_id", "before", "n_tokens", "ids"])

    # One row per shard file: small enough to number in one window and to broadcast.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = (files.mapInArrow(totals, "shard long, total long")
             .select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base")))
    return (files.mapInArrow(read, "shard long, doc_id long, before long, n_tokens long, ids binary")
            .join(F.broadcast(bases), "shard")
            .select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids"))
