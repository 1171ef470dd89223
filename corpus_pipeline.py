"""Prepares a corpus for training: filters, de-duplicates, mixes and tokenizes ``documents``.

``run(spark, data_dir)`` applies the stages in order. Each stage takes the
documents its predecessor kept, is written to the shared folder as Parquet, and
is read again for the next, so a lost executor never costs more than a stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from policybook.llm import decontamination, languages, mixing, near_duplicates, queries, token_files
from policybook.llm.batches import tokenizer_path
from policybook.plans.storage import new_run_dir, write_table


#: Columns that the stages work on.
KNOWN = ("doc_id", "text", "lang", "source")


def _set_apart(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Applies a stage with all other columns packed into one, so that none clashes with the stage's own."""
    others = [c for c in docs.columns if c not in KNOWN]
    known = [c for c in docs.columns if c in KNOWN]
    if not others:
        return stage(docs)
    done = stage(docs.select(*known, F.struct(*(F.col(f"`{c}`") for c in others)).alias("other_columns")))
    return done.select(*(F.col(c) if c in KNOWN else F.col(f"other_columns.`{c}`") for c in docs.columns))


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which a language can be identified; texts that are null or have no letter go."""
    filters = languages.fit_languages(docs.where(~F.coalesce(queries.held_out(), F.lit(False))).select("doc_id", "text", "lang"))

    def named(rows: DataFrame) -> DataFrame:
        found = languages.identify_languages(rows, filters, keep=tuple(rows.columns), into=("_language", "_score"))
        return found.where(F.col("_language") != languages.UNKNOWN).select(*rows.columns)

    return _set_apart(docs, named)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _set_apart(docs, near_duplicates.drop_near_duplicates)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _set_apart(docs, lambda rows: decontamination.drop_contaminated(rows, benchmark))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    return _set_apart(docs, mixing.mix)


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes the token files in the order of the mixture; position, count and checksum of each document, from the files."""
    path = new_run_dir(spark, "corpus_tokens")
    token_files.write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json"), end_id=0, order=token_files.stored_order())
    return queries.token_file_digest(token_files.read_token_files(spark, path))


STAGES = [
    ("language", with_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed),
    ("token files", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a folder and returns the last one's result."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/stage{number}")
    return docs
