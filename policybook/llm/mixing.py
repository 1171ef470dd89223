"""Mixes sources to target weights with a hypergeometric splitting tree.

1. Each source's words get a target: its share of the whole by weight, at most
   ``MOST_EPOCHS`` times its own size, the excess shared out again by weight.
2. Documents are dealt into blocks by a hash of their key. A source takes every
   block once per full epoch, and of the last epoch the permuted blocks that
   bring it closest to its target. That gives the source's exact block quota.
3. The quotas of all sources are split over the output shards along a binary
   tree: each node draws its left half's share of every source from a
   multivariate hypergeometric distribution, so every shard gets a random
   mixture and the shards together use each quota exactly.
4. A shard takes the next blocks of each source's permuted list, disjoint from
   every other shard's, and shuffles their documents locally.

The driver sees one row per source and block (at most ``BLOCKS`` a source),
never documents. All draws are seeded, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

#: A word is a run of characters other than these white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
#: Blocks per source (more make shards and steps finer on a huge corpus), epochs a source may be repeated, and words a shard is sized for.
BLOCKS = 1024
MOST_EPOCHS = 3
SHARD_WORDS = 4_000_000


def cycling_weights(sources: list[str | None]) -> list[float]:
    """Weights 1, 2, 3, repeating, for sources in their order."""
    return [1.0 + i % 3 for i in range(len(sources))]


def fill_targets(sizes: np.ndarray, weights: np.ndarray, most: float = MOST_EPOCHS) -> np.ndarray:
    """Shares ``sizes.sum()`` out by weight; no target exceeds ``most`` times its size."""
    targets = np.zeros(len(sizes))
    open_ = sizes > 0
    left = float(sizes.sum())
    while open_.any() and left > 0:
        share = left * weights / weights[open_].sum()
        full = open_ & (share >= most * sizes)
        if not full.any():
            targets[open_] = share[open_]
            break
        targets[full] = most * sizes[full]
        left -= float(targets[full].sum())
        open_ &= ~full
    return targets


def source_draws(words: np.ndarray, target: float, rng: np.random.Generator) -> np.ndarray:
    """Blocks a source takes, as positions in ``words``, one entry per draw.

    Full epochs take every block. In the last one, permuted blocks are taken
    while they fit, then one more if that comes closer to the target.
    """
    total = int(words.sum())
    if total == 0:
        return rng.permutation(len(words))
    epochs = int(target // total)
    draws = [rng.permutation(len(words)) for _ in range(epochs)]
    left, taken, skipped = target - epochs * total, [], None
    if left > 0:
        for block in rng.permutation(len(words)):
            if words[block] <= left:
                taken.append(block)
                left -= words[block]
            elif skipped is None or words[block] < words[skipped]:
                skipped = block
        if skipped is not None and words[skipped] - left < left:
            taken.append(skipped)
    return np.concatenate([*draws, np.array(taken, int)]).astype(int)


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Splits the sources' quotas over ``shards``: one row per shard, exact in sum."""
    if shards == 1:
        return quotas[None]
    left_shards = shards // 2
    left = np.zeros_like(quotas)
    wanted, rest = int(quotas.sum()) * left_shards // shards, int(quotas.sum())
    for i, quota in enumerate(quotas):  # a multivariate draw, one source after another
        rest -= int(quota)
        left[i] = rng.hypergeometric(int(quota), rest, wanted) if wanted and quota else 0
        wanted -= int(left[i])
    return np.concatenate([split_quotas(left, left_shards, rng), split_quotas(quotas - left, shards - left_shards, rng)])


def plan_mixture(docs: DataFrame, weights: Callable[[list[str | None]], list[float]] = cycling_weights,
                 text: str = "text", seed: int = 7) -> DataFrame:
    """The documents with the mixture's decision on each, no row added or lost.

    New columns: ``_size`` (words of the text; null: 0), ``_source_size``,
    ``_target`` (words the source should give), ``_taken`` (words of this
    document in the mixture, repeats counted) and ``_shards`` (the shard of each
    repeat; empty when not taken). ``weights`` gets the sources by code point, a
    null source last. Repeated rows of one key share their block. An empty
    table gives an empty mixture. A source's words come within about half of its
    smallest blocks of the target, or half a document where it has few.
    """
    spark = docs.sparkSession
    sized = docs.withColumns({
        "_size": F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long"),
        "_block": _block(F.col("doc_id"), seed)})
    blocks = (sized.groupBy(F.col("source").alias("_s"), "_block").agg(F.sum("_size").alias("words"))
              .orderBy("_s", "_block").toPandas())
    names = sorted({s for s in blocks["_s"] if s is not None}) + [None] * bool(blocks["_s"].isna().any())
    sizes = np.array([blocks.loc[_is(blocks["_s"], s), "words"].sum() for s in names], float)
    targets = fill_targets(sizes, np.array(weights(names), float))
    rng = np.random.default_rng(seed)
    draws, tables = [], []
    for name, target in zip(names, targets):
        tables.append(blocks[_is(blocks["_s"], name)].reset_index(drop=True))
        draws.append(source_draws(tables[-1]["words"].to_numpy(), target, rng))
    quotas = np.array([len(d) for d in draws], np.int64)
    shards = max(1, min(round(sizes.sum() / SHARD_WORDS), int(quotas.sum()) // 8))
    owned = split_quotas(quotas, shards, rng)
    rows = []
    for i, (name, table, drawn) in enumerate(zip(names, tables, draws)):
        of_block: dict[int, list[int]] = {}
        for block, shard in zip(drawn.tolist(), np.repeat(np.arange(shards), owned[:, i]).tolist()):
            of_block.setdefault(block, []).append(shard)
        rows += [(name, int(b), int(sizes[i]), float(targets[i]), of_block.get(k, []))
                 for k, b in enumerate(table["_block"])]
    # At most BLOCKS rows a source, whatever the number of documents.
    plan = spark.createDataFrame(rows, "_s string, _b int, _source_size long, _target double, _shards array<int>")
    joined = sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["_s"]) & (sized["_block"] == plan["_b"]))
    return joined.withColumn("_taken", F.col("_size") * F.size("_shards")).drop("_block", "_s", "_b")


def mix(docs: DataFrame, weights: Callable[[list[str | None]], list[float]] = cycling_weights,
        seed: int = 7) -> DataFrame:
    """The mixture itself: documents repeated as planned, by shard, shuffled within each.

    Returns the columns of ``docs``, sorted by shard and then by a hash of key
    and repeat, so a large shard can span several tasks.
    """
    copies = plan_mixture(docs, weights, seed=seed).select(*docs.columns, F.posexplode("_shards").alias("_epoch", "_shard"))
    ordered = copies.withColumn("_order", F.xxhash64("doc_id", "_epoch", F.lit(seed)))
    return (ordered.repartitionByRange("_shard", "_order").sortWithinPartitions("_shard", "_order", "doc_id", "text")
            .select(*docs.columns))


def _block(key: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(BLOCKS)).cast("int")


def _is(column, name: str | None):
    return column.isna() if name is None else column == name
