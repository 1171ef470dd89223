"""Token counts of whole documents under a SentencePiece BPE model.

Pieces of such a model never span the space between two words, so a text has
as many tokens as its words have one by one. The count is a lookup in two
tiers, both on the map side:

1. the lengths of the corpus's frequent words, gathered once and broadcast as
   a compact hash table of at most ``MOST_FREQUENT`` entries;
2. a cache in each Python worker for the words outside that table, which the
   tokenizer encodes when they are first met.

No word of the corpus is shuffled. To find the frequent words, each task keeps
a bounded summary of its own words and passes on those that make up at least
``FREQUENT_SHARE`` of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from policybook.llm.batches import rows

#: Entries of the broadcast table, and the share of a task's words that makes a word frequent.
MOST_FREQUENT = 65_536
FREQUENT_SHARE = 1 / 20_000
#: Distinct words a task's summary holds before it drops the rarest.
SUMMARY_WORDS = 400_000
#: Words and characters of a word that a worker's cache takes.
CACHED_WORDS = 400_000
CACHED_CHARS = 64

_WORD = re.compile(" +[^ ]*")


class PieceLengths(dict):
    """Tokens per word: the frequent words' table, then whatever the worker met.

    A missing word is encoded and kept. When the cache is full, it starts again
    from the frequent words, which bounds a worker's memory.
    """

    def __init__(self, model_path: str, frequent: dict[str, int]):
        from sentencepiece import SentencePieceProcessor

        super().__init__(frequent)
        self.frequent = frequent
        self.encode = SentencePieceProcessor(model_file=model_path).encode

    def __missing__(self, word: str) -> int:
        length = len(self.encode(word))
        if len(word) <= CACHED_CHARS:
            if len(self) >= len(self.frequent) + CACHED_WORDS:
                self.clear()
                self.update(self.frequent)
            self[word] = length
        return length

    def count(self, text: str) -> int:
        """Tokens of a whole text, as the tokenizer gives them without begin or end."""
        text = text.replace("▁", " ")  # the model writes a space as this character
        if "  " not in text and text[:1] != " " and text[-1:] != " ":
            return sum(map(self.__getitem__, text.split(" "))) if text else 0
        # Runs of spaces can be pieces, and can take in the word after them.
        runs = _WORD.findall(" " + text)
        if runs[-1].strip(" ") or len(runs) == 1:
            return sum(self[run[1:]] for run in runs)
        return sum(self[run[1:]] for run in runs[:-1]) + len(self.encode("a" + runs[-1])) - len(self.encode("a"))


_workers: dict[str, PieceLengths] = {}


def _lengths(model_path: str, frequent: dict[str, int]) -> PieceLengths:
    """The worker's cache, kept from task to task while the table stays the same."""
    known = _workers.get(model_path)
    if known is None or known.frequent != frequent:
        known = _workers[model_path] = PieceLengths(model_path, frequent)
    return known


def splits_at_spaces(model_path: str) -> bool:
    """Whether no piece of the model goes on past the space after a word."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    return not any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(model.get_piece_size()))


def frequent_words(texts: DataFrame) -> list[str]:
    """The most frequent words of the one text column, at most ``MOST_FREQUENT``.

    The choice affects speed only: any word outside it is encoded on demand.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        total = floor = 0
        for batch in batches:
            for part in rows(batch):
                for text in part.column(0).to_pylist():
                    if text:
                        words = text.split(" ")
                        total += len(words)
                        seen.update(words)
                if len(seen) > SUMMARY_WORDS:
                    floor += 1
                    seen = Counter({w: n for w, n in seen.items() if n > floor})
        kept = [(w, n) for w, n in seen.items() if n >= total * FREQUENT_SHARE and 0 < len(w) <= CACHED_CHARS]
        yield pa.RecordBatch.from_pydict(
            {"word": [w for w, _ in kept], "n": [n for _, n in kept]},
            schema=pa.schema([("word", pa.string()), ("n", pa.int64())]))

    heavy = texts.mapInArrow(summarise, "word string, n long")
    top = heavy.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(MOST_FREQUENT)
    return [r.word for r in top.select("word").collect()]


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Tokens of every document: the ``keep`` columns, ``n_bytes`` and ``n_tokens``.

    ``model_path`` names a SentencePiece model at the same path on every
    executor. A null text counts as empty and has no tokens. Rows are neither
    joined nor merged, so repeated rows stay, and other columns are not read.
    """
    if not splits_at_spaces(model_path):
        raise ValueError(f"{model_path} has pieces that span words; its counts can't be added up by word")
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    words = frequent_words(docs.select(text))
    table = docs.sparkSession.sparkContext.broadcast(dict(zip(words, map(len, model.encode(words)))) if words else {})
    source = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    schema = docs.select(*keep).withColumns({"n_bytes": F.lit(0).cast("long"), "n_tokens": F.lit(0).cast("long")}).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _lengths(model_path, table.value)
        for batch in batches:
            for part in rows(batch):
                texts = part.column(part.num_columns - 1)
                n_bytes = pc.binary_length(texts.cast(pa.large_binary())).cast(pa.int64())
                n_tokens = pa.array([lengths.count(t) for t in texts.to_pylist()], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], n_bytes, n_tokens], names=[*keep, "n_bytes", "n_tokens"])

    return source.mapInArrow(count, schema)
