"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of the n-grams typical of it. The filters
share their hash functions and are stored side by side: one slot holds a bit
per language, so one lookup per hash function returns the mask of all
languages that contain an n-gram. A text's n-grams are counted per language,
the counts are corrected for the filters' false positives, and the largest
corrected count decides.

The model is fitted on a bounded sample of labelled documents. Predictions use
every n-gram of the whole text, and nothing but the text.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from policybook.llm.batches import rows

#: Bytes of an n-gram, of lower-case UTF-8 text with one space for each other character.
GRAM = 5
#: Labelled documents per language that the model is fitted on, and n-grams a filter holds.
TRAIN_DOCS = 1_000
FILTER_GRAMS = 20_000
#: A language's filter takes an n-gram only if its rate there is this part of its highest rate anywhere.
TYPICAL = 0.25
SLOT_BITS = 20
UNKNOWN = "und"

_HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
_TO_SPACE = bytes(c if c >= 128 or chr(c) in string.ascii_letters else 32 for c in range(256))


@dataclass
class LanguageFilters:
    """``slots`` has one row per 64 languages; ``false_rate`` one entry per language."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray


def text_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of all texts as integers, and where each text's begin.

    An n-gram whose middle is a space says little and becomes 0.
    """
    cleaned = [t.lower().encode().translate(_TO_SPACE) for t in texts]
    joined = np.frombuffer((b" " * GRAM).join([b"", *cleaned, b""]), np.uint8)
    grams = joined[GRAM - 1:].astype(np.uint64)
    for back in range(1, GRAM):
        grams = (grams << np.uint64(8)) | joined[GRAM - 1 - back:len(joined) - back]
    grams[joined[GRAM // 2:GRAM // 2 + len(grams)] == 32] = 0
    starts = np.cumsum([0] + [len(c) + GRAM for c in cleaned])[:-1]
    return grams, starts


def _slots_of(grams: np.ndarray) -> Iterator[np.ndarray]:
    for factor in _HASHES:
        yield (grams * np.uint64(factor)) >> np.uint64(64 - SLOT_BITS)


def build_filters(typical: dict[str, np.ndarray]) -> LanguageFilters:
    """Filters of each language's n-grams, the languages in the given order."""
    slots = np.zeros((max(1, -(-len(typical) // 64)), 1 << SLOT_BITS), np.uint64)
    false_rate = []
    for i, grams in enumerate(typical.values()):
        bit = np.uint64(1 << i % 64)
        for at in _slots_of(grams.astype(np.uint64)):
            slots[i // 64, at] |= bit
        false_rate.append(np.count_nonzero(slots[i // 64] & bit) / slots.shape[1])
    kind = next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if len(typical) <= np.dtype(k).itemsize * 8 or k is np.uint64)
    return LanguageFilters(list(typical), slots.astype(kind), np.array(false_rate) ** len(_HASHES))


def score_texts(filters: LanguageFilters, texts: list[str]) -> np.ndarray:
    """Corrected share of each text's n-grams per language: one row per text."""
    grams, starts = text_grams(texts)
    valid = grams != 0
    total = np.maximum(1, np.add.reduceat(valid.astype(np.int64), starts))
    at = list(_slots_of(grams))
    found = np.empty((len(texts), len(filters.languages)))
    for plane, slots in enumerate(filters.slots):
        masks = slots[at[0]]
        for more in at[1:]:
            masks &= slots[more]
        masks[~valid] = 0
        for i in range(plane * 64, min(plane * 64 + 64, len(filters.languages))):
            hits = (masks >> masks.dtype.type(i % 64)) & masks.dtype.type(1)
            found[:, i] = np.add.reduceat(hits.astype(np.int64), starts)
    share = found / total[:, None]
    return np.clip((share - filters.false_rate) / (1 - filters.false_rate), 0, 1)


def fit_languages(labelled: DataFrame) -> LanguageFilters:
    """Fits filters on labelled documents (``doc_id``, ``text``, ``lang``).

    Takes the ``TRAIN_DOCS`` documents of each language whose keys hash lowest.
    Languages are ordered by their number of labelled documents, so a text that
    no filter knows gets the most common one.
    """
    keyed = labelled.where("lang is not null and doc_id is not null")
    spread = F.xxhash64("doc_id")
    chosen = (keyed.select("doc_id", "lang", F.row_number().over(Window.partitionBy("lang").orderBy(spread, "doc_id")).alias("place"))
              .where(F.col("place") <= TRAIN_DOCS).select("doc_id", "lang"))
    order = [r.lang for r in keyed.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in rows(batch, 1_000_000):
                langs = np.array(part.column(1).to_pylist(), object)
                texts = part.column(0).to_pylist()
                for lang in sorted(set(langs)):
                    grams, n = np.unique(text_grams([texts[i] for i in np.flatnonzero(langs == lang)])[0], return_counts=True)
                    keep = grams != 0
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * int(keep.sum()), pa.string()), pa.array(grams[keep].astype(np.int64)), pa.array(n[keep])],
                        names=["lang", "gram", "n"])

    # At most TRAIN_DOCS keys a language.
    sample = keyed.where("text is not null").join(F.broadcast(chosen), ["doc_id", "lang"]).select("text", "lang")
    counted = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rate = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    rated = counted.withColumn("rate", rate).withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
    best = Window.partitionBy("lang").orderBy(F.desc("rate"), "gram")
    typical = (rated.where((F.col("n") > 1) & (F.col("rate") >= TYPICAL * F.col("highest")))
               .withColumn("place", F.row_number().over(best)).where(F.col("place") <= FILTER_GRAMS)
               .select("lang", "gram").toPandas())
    return build_filters({lang: typical.loc[typical["lang"] == lang, "gram"].to_numpy(np.int64) for lang in order})


def identify_languages(docs: DataFrame, filters: LanguageFilters, keep: tuple[str, ...] = ("doc_id",),
                       into: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Language of every whole ``text``: the ``keep`` columns, and language and score as ``into`` names them.

    The score is the corrected share of the text's n-grams that the language's
    filter contains. A text that is null or has no letter, and any text when no
    language was learned, gets ``und`` and 0. Ties go to the language with more
    labelled documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    source = docs.select(*keep, F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("_text"))
    schema = docs.select(*keep).withColumns({into[0]: F.lit("").cast("string"), into[1]: F.lit(0.0)}).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], object)
        for batch in batches:
            for part in rows(batch, 1_000_000):
                texts = part.column(part.num_columns - 1)
                best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
                lettered = np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False))
                if len(lettered) and known.languages:
                    shares = score_texts(known, texts.drop_null().to_pylist())
                    best[lettered], score[lettered] = shares.argmax(axis=1), shares.max(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(names[best], pa.string()), pa.array(score)], names=[*keep, *into])

    return source.mapInArrow(predict, schema)
