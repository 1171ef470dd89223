"""Near-duplicate vectors by cells around pivots.

Pivots are vectors of a sample, chosen where the sample is densest first and
never two close together, so a dense group gets one pivot and stays whole. Every
vector has its home in the cell of its nearest pivot. It also visits the cells of
the next nearest ones, unless no vector linked to it can have its home there. A
vector's links are counted in its home cell alone, against all visitors, exactly
and in double precision. So no pair counts twice.

A cell of many vectors is compared block against block, in tasks of their own.
Equal vectors are merged first and count with their number. A task reports a
count and one connection per vector, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import FloatType

from policybook.llm.graph import connected_components
from policybook.plans.storage import new_run_dir, write_table

#: Cosine from which two vectors are linked, and the distance of two unit vectors at that cosine.
SIMILARITY = 0.9
REACH = (2 - 2 * SIMILARITY) ** 0.5
#: Cosine from which two vectors are too close for both to be pivots.
CLOSE = 0.75
#: Cells a vector is placed in at most, its home included.
VISITS = 24
#: Vectors the pivots are chosen from.
SAMPLE = 20_000
#: Vectors of a cell that one task compares with as many others.
BLOCK = 10_000


def choose_pivots(sample: np.ndarray, most: int) -> np.ndarray:
    """At most ``most`` unit vectors of the sample, those with most others close to them first."""
    met = np.concatenate([(sample[at:at + 500] @ sample.T >= CLOSE).sum(axis=1) for at in range(0, len(sample), 500)])
    chosen, taken = [], np.zeros(len(sample), bool)
    for i in np.argsort(-met, kind="stable"):
        if not taken[i]:
            chosen.append(i)
            taken |= sample @ sample[i] >= CLOSE
            taken[i] = True
            if len(chosen) == most:
                break
    return sample[chosen]


def cells_of(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all unit vectors one after another, each one's home first, and the number of cells of each."""
    visits = min(VISITS, len(pivots))
    scores = vectors @ pivots.T
    cells = np.argpartition(-scores, visits - 1, axis=1)[:, :visits]
    cells = np.take_along_axis(cells, np.argsort(-np.take_along_axis(scores, cells, 1), axis=1, kind="stable"), 1)
    near = np.take_along_axis(scores, cells, 1)
    # A linked vector is at most REACH away, so this far at most can it lean to another pivot.
    apart = np.linalg.norm(pivots[cells] - pivots[cells[:, :1]], axis=2)
    kept = near[:, :1] - near <= REACH * apart + 1e-9
    return cells[kept], kept.sum(axis=1)


def block_links(rows: pa.Table) -> pa.Table:
    """Links from vectors at home in a cell to its visitors, for one block of each.

    Gives each vector at home its number of links, itself included, and every
    linked vector the least visitor that it is connected with in these blocks.
    """
    nodes, home = np.array(rows["node"].to_pylist(), object), rows["home"].to_numpy()
    vectors = _unit(_matrix(rows["vector"]))
    homes, visitors = np.flatnonzero(home), np.flatnonzero(~home)
    visitors = visitors[np.argsort(nodes[visitors])]
    others, copies = vectors[visitors].T, rows["copies"].to_numpy()[visitors].astype(float)
    counts, first = np.zeros(len(homes), np.int64), np.zeros(len(homes), np.int64)
    least = np.arange(len(visitors))
    step = max(1, 4_000_000 // max(1, len(visitors)))
    for at in range(0, len(homes) if len(visitors) else 0, step):
        linked = vectors[homes[at:at + step]] @ others >= SIMILARITY
        counts[at:at + step] = linked @ copies
        first[at:at + step] = linked.argmax(axis=1)
        for row in linked[np.count_nonzero(linked, axis=1) > 1]:
            met = least[row]
            if (met != met[0]).any():
                joined = np.zeros(len(visitors), bool)
                joined[met] = True
                least[joined[least]] = met.min()
    found, moved = counts > 0, np.flatnonzero(least != np.arange(len(visitors)))
    node = np.r_[nodes[homes[found]], nodes[visitors[moved]]]
    other = np.r_[nodes[visitors[least[first[found]]]], nodes[visitors[least[moved]]]]
    return pa.table({"node": pa.array(node, pa.binary()), "other": pa.array(other, pa.binary()),
                     "links": np.r_[counts[found], np.zeros(len(moved), np.int64)]})


def link_vectors(vectors: DataFrame) -> DataFrame:
    """Links and components of all vectors (``vec_id``, ``embedding``), one row per vector.

    Columns: ``vec_id``, ``n_links`` (other vectors of cosine ``SIMILARITY`` or
    more), ``component_id`` (smallest ``vec_id`` reachable by links) and
    ``kept`` (``vec_id = component_id``). A vector that is null, empty, zero or
    holds a null or non-finite number links with nothing. Repeated rows count
    as vectors of their own. All vectors must have one length.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "vector_links")
    kind = "float" if isinstance(vectors.schema["embedding"].dataType.elementType, FloatType) else "double"
    number = F.transform("embedding", lambda x: x.cast("double"))
    valid = F.coalesce(F.forall(number, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                       & F.exists(number, lambda x: x != 0), F.lit(False))
    keyed = vectors.select("vec_id", F.when(valid, F.col("embedding").cast(f"array<{kind}>")).alias("vector")).withColumn(
        "node", F.unhex(F.md5(F.array_join(F.col("vector").cast("array<string>"), ","))))
    distinct = write_table(keyed.where("node is not null").groupBy("node").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies")), f"{folder}/distinct")
    total = distinct.count()
    if total:
        sample = distinct.orderBy("node").limit(SAMPLE).select("vector").toPandas()["vector"]
        # So many that finding a vector's cells costs about as much as comparing it there.
        shared = spark.sparkContext.broadcast(choose_pivots(_unit(np.stack(sample).astype(float)), int(np.ceil((VISITS * total) ** 0.5 / 2))))
        found = write_table(_compared(distinct, shared, f"{folder}/placed"), f"{folder}/links")
    else:
        found = spark.createDataFrame([], "node binary, other binary, links long")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("node != other").select("node", "other"))
    rows = (keyed.select("vec_id", "node").join(counts, "node", "left").join(components, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))
    least = rows.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    return rows.join(least, "component", "left").select(
        "vec_id", F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"),
        F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(F.col("least")).alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _compared(distinct: DataFrame, pivots, path: str) -> DataFrame:
    """Links of all ``distinct`` vectors by ``block_links``; their cells are written to ``path``."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, 2_000_000 // max(len(pivots.value), VISITS * pivots.value.shape[1]))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                cells, n = cells_of(_unit(_matrix(part.column(1))), pivots.value)
                lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(n)].astype(np.int32), pa.array(cells.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=["node", "vector", "copies", "cells"])

    schema = distinct.select("*", F.array(F.lit(0)).alias("cells")).schema
    placed = write_table(distinct.mapInArrow(place, schema), path)
    spots = placed.select("*", F.posexplode("cells").alias("place", "cell")).drop("cells")
    blocks = spots.groupBy("cell").agg(
        F.ceil(F.count_if(F.col("place") == 0) / BLOCK).alias("home_blocks"), F.ceil(F.count("*") / BLOCK).alias("visitor_blocks"))

    def parts(n: str):
        return F.sequence(F.lit(0).cast("long"), F.col(n) - 1)

    def own(n: str):
        return F.pmod(F.xxhash64("node"), n)

    def meeting(home_block, visitor_block, home: bool):
        return F.struct(home_block.alias("home_block"), visitor_block.alias("visitor_block"), F.lit(home).alias("home"))

    as_visitor = F.transform(parts("home_blocks"), lambda b: meeting(b, own("visitor_blocks"), False))
    at_home = F.transform(parts("visitor_blocks"), lambda b: meeting(own("home_blocks"), b, True))
    # A cell without a home has nothing to count.
    met = (spots.join(F.broadcast(blocks.where("home_blocks > 0")), "cell")
           .withColumn("met", F.explode(F.when(F.col("place") == 0, F.concat(as_visitor, at_home)).otherwise(as_visitor)))
           .select("cell", "met.*", "node", "vector", "copies"))
    return met.groupBy("cell", "home_block", "visitor_block").applyInArrow(block_links, "node binary, other binary, links long")


def _matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix in double precision."""
    flat = lists.combine_chunks().flatten() if isinstance(lists, pa.ChunkedArray) else lists.flatten()
    return flat.to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, also where squares would overflow or vanish."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
