"""Hard negatives for contrastive training, by pruned search over length buckets.

For each anchor the search first finds its positives, the rows of its label with
the greatest inner product. Around each positive's score it then finds the rows of
other labels that score a little less: close enough to teach, and not so close
that they are probably positives without a label.

Both are searches for the best rows within a range of scores, and run alike:

1. Rows are dealt to buckets of about equal length and bounded size. In a bucket
   every coordinate of the directions has a sorted list.
2. Buckets are searched in rounds, the longest vectors first, each round about
   ``GROWTH`` times as many as before. What a round finds raises the score that
   later rows must reach.
3. An anchor skips buckets whose longest vector can't reach its score. In the others
   that score bounds the angle between anchor and row, and so the values that a row
   can have in each coordinate. The ranges of the anchor's ``FOCUS`` largest
   coordinates are looked up in the sorted lists and intersected.
4. Rows that are left get their exact inner product, in integers.

Anchors stream past a bucket, so a task holds one bucket whatever the number of
anchors, and no row meets an anchor outside a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from policybook.plans.storage import new_run_dir, write_table

#: Numbers in the vectors of a bucket, and buckets of the first round.
BUCKET_NUMBERS = 4_000_000
FIRST_ROUND = 8
GROWTH = 8
#: Length classes for each doubling of the length.
CLASSES = 4
#: Coordinates of an anchor whose ranges are intersected.
FOCUS = 4
#: Squared length from which a vector takes no part, as its inner products might not fit a long.
TOO_LONG = 2.0**56

CLASS = "size int, class int, first int, parts int, longest double"
ASKS = "array<struct<about:long,least:long,most:long>>"
FOUND = "anchor_id long, about long, vec_id long, score long"


class Bucket:
    """Rows of about one length, with a sorted list for each coordinate of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max()
        self.directions = vectors / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(self.directions, axis=0).astype(np.int32)
        self.lists = np.take_along_axis(self.directions, self.order, axis=0)

    def reaching(self, anchor: np.ndarray, score: int) -> np.ndarray | slice:
        """Rows that can have an inner product of ``score`` or more with the anchor."""
        length = np.linalg.norm(anchor)
        if score <= 0:
            return slice(None)
        if score > length * self.longest * (1 + 1e-9):
            return np.empty(0, int)
        # A row within this angle of the anchor leans as much more or less to any axis at most.
        widest = np.arccos(min(1.0, score / (length * self.longest)))
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        leans = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        lows = np.cos(np.minimum(leans + widest, np.pi)) - 1e-7
        highs = np.cos(np.maximum(leans - widest, 0)) + 1e-7
        spans = [np.searchsorted(self.lists[:, f], (low, high)) for f, low, high in zip(focus, lows, highs)]
        best = min(range(len(focus)), key=lambda i: spans[i][1] - spans[i][0])
        rows = self.order[spans[best][0]:spans[best][1], focus[best]]
        for i, (f, low, high) in enumerate(zip(focus, lows, highs)):
            if i != best:
                values = self.directions[rows, f]
                rows = rows[(values >= low) & (values <= high)]
        return rows

    def answer(self, anchor_id: int, label, anchor: np.ndarray, asks: list[dict], same: bool, most: int) -> Iterator[tuple]:
        """The ``most`` best rows for each ask: (anchor, ask, row, score)."""
        rows = self.reaching(anchor, min(ask["least"] for ask in asks))
        ids, vectors = self.ids[rows], self.vectors[rows]
        fits = ((self.labels[rows] == label) == same) & (ids != anchor_id)
        ids = ids[fits]
        if self.longest * np.linalg.norm(anchor) < 2**52:
            scores = (vectors @ anchor)[fits].astype(np.int64)
        else:
            scores = vectors[fits].astype(np.int64) @ anchor.astype(np.int64)
        for ask in asks:
            within = np.flatnonzero((scores >= ask["least"]) & (scores <= ask["most"]))
            if len(within) > most:
                last = np.partition(scores[within], -most)[-most]
                within = within[scores[within] >= last]
            for i in within[np.lexsort((ids[within], -scores[within]))][:most]:
                yield anchor_id, ask["about"], int(ids[i]), int(scores[i])


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   range_percent: tuple[int, int] = (30, 90), scale: int = 256,
                   bucket_numbers: int = BUCKET_NUMBERS) -> DataFrame:
    """Hard negatives of every anchor and positive among ``vectors`` (``vec_id``, ``label``, ``embedding``).

    ``is_anchor`` tells anchors by the columns of ``vectors``. Components are scaled
    and rounded down to integers, so scores are exact; ties go to the smaller
    ``vec_id``. Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``, where the negative's score lies within
    ``range_percent`` of the positive's. Pairs without a negative have no row.

    A row takes no part if its id or label is null or its vector is null, empty,
    holds a null or non-finite number, or has a scaled squared length of
    ``TOO_LONG``. Equal rows count once; apart from them ids must be unique.
    Vectors of different sizes are never compared.
    """
    folder = new_run_dir(vectors.sparkSession, "hard_negatives")
    placed, classes = _placed(vectors, is_anchor, scale, bucket_numbers, folder)
    anchors = placed.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector", "size", "length").dropDuplicates(["anchor_id"])
    all_rows = anchors.select("anchor_id", F.col("anchor_id").alias("about"), F.lit(-2**62).alias("least"), F.lit(2**62).alias("most"))
    found = _best(placed, classes, anchors, all_rows, True, positives, f"{folder}/positives")
    low, high = range_percent
    # Scores below 0 have no such range. The rest is within TOO_LONG, so the products fit.
    near = found.where("score >= 0").select(
        "anchor_id", F.col("vec_id").alias("about"), F.expr(f"({low} * score + 99) div 100").alias("least"),
        F.expr(f"{high} * score div 100").alias("most"))
    hard = _best(placed, classes, anchors, near, False, negatives, f"{folder}/negatives")
    scored = found.select("anchor_id", F.col("vec_id").alias("about"), F.col("score").alias("positive_score"))
    return hard.join(scored, ["anchor_id", "about"]).select(
        "anchor_id", F.col("about").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def _placed(vectors: DataFrame, is_anchor: Column, scale: int, bucket_numbers: int, folder: str) -> tuple[DataFrame, list[tuple]]:
    """All rows that take part with their bucket and its round, and the length classes as ``CLASS``."""
    number = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(number, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0)).select(
        "vec_id", "label", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.transform(number, lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = rows.select("*", F.size("vector").alias("size"), F.sqrt(squares).alias("length")).where(F.col("length") < TOO_LONG**0.5)
    rows = rows.withColumn("class", F.floor(F.log2(F.greatest("length", F.lit(1.0))) * CLASSES).cast("int"))
    # At most CLASSES * 28 classes for each size of vectors, whatever the number of rows.
    counts = rows.groupBy("size", "class").agg(F.count("*").alias("n"), F.max("length").alias("longest")).orderBy(F.desc("class"), "size").collect()
    classes, first = [], 0
    for c in counts:
        parts = -(-c.n * c["size"] // bucket_numbers)
        classes.append((c["size"], c["class"], first, parts, c.longest))
        first += parts
    known = rows.sparkSession.createDataFrame(classes, CLASS)
    turn = F.when(F.col("bucket") < FIRST_ROUND, 0).otherwise(
        F.floor(F.log(F.col("bucket") / FIRST_ROUND) / F.log(F.lit(GROWTH)) + 1e-9).cast("int") + 1)
    placed = rows.join(F.broadcast(known), ["size", "class"]).withColumn(
        "bucket", F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts").cast("int")).select(
        "vec_id", "label", "is_anchor", "vector", "size", "length", "bucket", turn.alias("round"))
    return write_table(placed, f"{folder}/rows"), classes


def _best(placed: DataFrame, classes: list[tuple], anchors: DataFrame, asks: DataFrame, same: bool, most: int, folder: str) -> DataFrame:
    """The ``most`` best rows for each ask, of the anchor's label or of others: ``FOUND`` and ``rank``."""
    pair = ["anchor_id", "about"]
    by_score = Window.partitionBy(*pair).orderBy(F.desc("score"), "vec_id")
    best = placed.sparkSession.createDataFrame([], f"{FOUND}, rank int")
    end = turn = 0
    while end < sum(parts for _, _, _, parts, _ in classes):
        start, end = end, FIRST_ROUND * GROWTH**turn
        searched = placed.sparkSession.createDataFrame(
            [(size, n, max(first, start), min(first + parts, end) - 1, longest) for size, n, first, parts, longest in classes
             if max(first, start) < min(first + parts, end)], "size int, class int, first int, last int, longest double")
        if turn:
            reached = best.where(F.col("rank") == most).select(*pair, F.col("score").alias("reached"))
            asked = asks.join(reached, pair, "left").withColumn("least", F.greatest("least", "reached")).drop("reached")
        else:
            asked = asks
        wanted = anchors.join(asked.groupBy("anchor_id").agg(
            F.collect_list(F.struct("about", "least", "most")).alias("asks"), F.min("least").alias("lowest")), "anchor_id")
        met = wanted.join(F.broadcast(searched), "size").where(
            F.col("lowest") <= F.col("length") * F.col("longest") * (1 + 1e-9)).withColumn("bucket", F.explode(F.sequence("first", "last")))
        rows = placed.where(F.col("round") == turn).select(
            "bucket", F.lit(0).alias("asking"), F.col("vec_id").alias("id"), "label", "vector", F.lit(None).cast(ASKS).alias("asks"))
        together = rows.union(met.select("bucket", F.lit(1), "anchor_id", "label", "vector", "asks"))
        found = together.repartition("bucket").sortWithinPartitions("bucket", "asking").mapInArrow(_search(same, most), FOUND)
        best = write_table(found.union(best.drop("rank")).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= most),
                           f"{folder}{turn}")
        turn += 1
    return best


def _search(same: bool, most: int):
    """Task that gathers the rows of a bucket and answers the anchors that follow them."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        current, bucket = None, None
        for batch in batches:
            numbers, asking = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            cuts = np.flatnonzero(np.diff(numbers) | np.diff(asking)) + 1
            for start, end in zip(np.r_[0, cuts], np.r_[cuts, len(numbers)]):
                part = batch.slice(start, end - start)
                if numbers[start] != current:
                    current, held, bucket = numbers[start], [], None
                if not asking[start]:
                    held.append(part)
                    continue
                if bucket is None:
                    bucket, held = _bucket(pa.Table.from_batches(held)), []
                found = [hit for anchor_id, label, vector, asks in zip(*(part.column(i).to_pylist() for i in range(2, 6)))
                         for hit in bucket.answer(anchor_id, label, np.array(vector), asks, same, most)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 4)], names=["anchor_id", "about", "vec_id", "score"])

    return search


def _bucket(rows: pa.Table) -> Bucket:
    """A bucket of the distinct rows; equal rows always share one."""
    ids, labels = (rows.column(name).to_numpy() for name in ("id", "label"))
    vectors = rows.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    _, first = np.unique(ids, return_index=True)
    return Bucket(ids[first], labels[first], vectors[first])
