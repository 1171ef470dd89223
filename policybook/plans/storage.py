"""Where jobs write their tables.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (every executor and the driver can reach it), each
run in a folder of its own, so a run never replaces or removes what another
run wrote. The same folder backs ``DataFrame.checkpoint()``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach, "
            "or pass an output folder explicitly")
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under ``root`` or the shared folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    base = (root or f"{shared_dir(spark)}/policybook").rstrip("/")
    return f"{base}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as Parquet to a new ``path`` and returns it read back.

    Reading back cuts the lineage: later steps start from the written files
    rather than recomputing the plan that produced them.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_bucketed_table(df: DataFrame, path: str, name: str, keys: list[str], buckets: int) -> DataFrame:
    """Writes ``df`` to a new ``path`` bucketed and sorted on ``keys`` and
    returns it as catalog table ``name``.

    Two tables bucketed the same way on the same keys join, and aggregate on
    those keys, without a shuffle: Spark reads matching buckets side by side.
    Bucketing is recorded in the catalog, so the table is registered under
    ``name`` with its files at ``path``.
    """
    (df.write.mode("errorifexists").option("path", path)
     .bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(name))
    return df.sparkSession.table(name)


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
