"""The corpus operators applied to the tables of a folder, one function each.

Every function takes ``(spark, data_dir)``, reads its whole table and returns
one row per record of it, unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from policybook.llm import decontamination, languages, mixing, near_duplicates, page_text, repeated_bytes, text_scores, token_counts, token_files, vector_links
from policybook.llm.batches import tokenizer_path
from policybook.plans.storage import new_run_dir

#: Tokens above which a document does not fit the context window.
CONTEXT_TOKENS = 4096


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context window."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = token_counts.count_tokens(docs, tokenizer_path("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token shards; position, count and checksum of each, from the files."""
    path = new_run_dir(spark, "token_files")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    token_files.write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return token_file_digest(token_files.read_token_files(spark, path))


def token_file_digest(read: DataFrame) -> DataFrame:
    """Documents read back from token files, their ids reduced to a checksum."""
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document gives to a mixture of all sources weighted 1, 2, 3, repeating."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return mixing.plan_mixture(docs).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), F.col("_taken").alias("taken"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document.

    A quarter of the documents, chosen by a checksum of their key, is held out:
    the model never sees their labels.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", held_out())
    filters = languages.fit_languages(docs.where(~F.coalesce("held_out", F.lit(False))))
    return languages.identify_languages(docs, filters, keep=("doc_id", "held_out"))


def held_out() -> Column:
    """Whether a document's labels are kept from models, by its key."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    return page_text.extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of each document, named by its smallest document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates.near_duplicate_groups(docs).select("doc_id", "group_id", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items copied in documents: one row per document and item, none for clean documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    matched = decontamination.match_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), ["doc_id"])
    return matched.select("doc_id", F.inline("matches"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of each embedding, whatever its label."""
    return vector_links.link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def document_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from each document because an earlier one has them, and a digest of the rest."""
    cleaned = repeated_bytes.remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.expr("octet_length(spans) div 16").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def periodic_run_digest(found: DataFrame) -> DataFrame:
    """Number of runs of each text, its most repeated run, and digests of all runs and of the text without repeats.

    The most repeated run has the greatest length for its period, compared
    exactly; ties go to the smallest start, then period.
    """
    by_repeats = F.array_sort("runs", lambda a, b: F.when(a["length"] * b["period"] > b["length"] * a["period"], -1)
                              .when(a["length"] * b["period"] < b["length"] * a["period"], 1)
                              .when(a["start"] != b["start"], F.signum(a["start"] - b["start"]).cast("int"))
                              .otherwise(F.signum(a["period"] - b["period"]).cast("int")))
    lines = F.transform(F.array_sort(F.transform("runs", lambda r: F.struct(r["start"], r["period"], r["length"]))),
                        lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    most = F.get(by_repeats, F.lit(0))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), most["start"].alias("start"), most["length"].alias("length"),
        most["period"].alias("period"), F.expr("1000 * length div period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def document_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a model of the corpus.

    A seventh of the documents, chosen by a checksum of their key, is held out:
    the model does not count their words.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    unseen = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return text_scores.score_texts(docs.select("doc_id", "text", unseen.alias("held_out")), ~F.col("held_out"), keep=("doc_id", "held_out"))
