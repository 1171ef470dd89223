"""Text scores, periodic runs and hard negatives against brute-force versions.

Texts and vectors are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from policybook.llm import hard_negatives, periodic_runs, queries, text_scores

SPACE = b" "


def made_up_texts(seed: int, n: int) -> list[str | None]:
    """Texts of a few words with periodic stretches, and odd ones."""
    draw = random.Random(seed)
    texts: list[str | None] = [None, "", " ", "\t\n", "é Ä 中文 a A", "a b a b", "x " * 5000]
    for _ in range(n):
        words: list[str] = []
        for _ in range(draw.randrange(6)):
            unit = [draw.choice("abC"[:draw.randrange(1, 4)]) for _ in range(draw.randrange(1, 12))]
            words += (unit * 40)[:draw.randrange(70)]
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts(1, 60)
    rows = [(i, text, i % 5 != 0, 0.5, "x") for i, text in enumerate(texts)]
    rows += [rows[9], (None, "a b", True, 0.5, "x"), (70, "never seen words", None, None, None)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, known boolean, score double, runs string").repartition(3)


def scored_by_hand(rows, order: int) -> list[tuple]:
    def tokens(text):
        return [*(text or "").encode().lower().split(), SPACE]

    seen = Counter(tuple(words[i:i + n]) for _, text, known, *_ in rows if known for words in [tokens(text)]
                   for n in range(1, order + 1) for i in range(len(words) - n + 1))
    total, distinct = sum(c for g, c in seen.items() if len(g) == 1), sum(len(g) == 1 for g in seen)

    def chance(gram):
        if len(gram) == 1:
            return (seen[gram] + 1) / (total + distinct + 1)
        return (seen[gram] + text_scores.PRIOR * chance(gram[1:])) / (seen[gram[:-1]] + text_scores.PRIOR)

    found = []
    for doc_id, text, *_ in rows:
        words = tokens(text)
        found.append((doc_id, len(words), sum(seen[w,] > 0 for w in words), total, sum(math.log10(chance((w,))) for w in words),
                      sum(math.log10(chance(tuple(words[max(0, i - order + 1):i + 1]))) for i in range(len(words)))))
    return found


@pytest.mark.parametrize("order, chunk, part", [(2, 6_000_000, 32_000_000), (3, 2_000, 5_000), (1, 2_000, 5_000)])
def test_text_scores_equal_the_closed_form(docs, monkeypatch, order, chunk, part):
    rows, table = docs
    monkeypatch.setattr(text_scores, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(text_scores, "PART_BYTES", part)
    found = sorted(map(tuple, text_scores.score_texts(table, F.col("known"), order=order).collect()), key=str)
    expected = sorted(scored_by_hand(rows, order), key=str)
    assert [f[:4] for f in found] == [e[:4] for e in expected]
    assert np.allclose([f[4:] for f in found], [e[4:] for e in expected], rtol=1e-9)


def test_text_scores_of_no_texts(docs):
    _, table = docs
    assert text_scores.score_texts(table.limit(0), F.col("known")).collect() == []
    unlearned = text_scores.score_texts(table.where("doc_id = 70"), F.lit(False)).first()
    assert (unlearned.n_known, unlearned.train_tokens, unlearned.score) == (0, 0, 0.0)


def runs_by_hand(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(24, 3 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_periodic_runs_equal_brute_force(docs):
    rows, table = docs
    found = sorted(((r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs.find_runs(table).collect()), key=str)
    expected = []
    for doc_id, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = runs_by_hand(words) if len(words) < 5000 else [(0, 5000, 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    assert found == sorted(expected, key=str)
    assert periodic_runs.find_runs(table.limit(0)).collect() == []


def test_most_repeated_run_is_reported(spark):
    # 30 words of period 10 (3 times), then 28 words of period 2 (14 times).
    text = " ".join([*map(str, range(10))] * 3 + ["a", "b"] * 14)
    row = queries.periodic_run_digest(periodic_runs.find_runs(spark.createDataFrame([(1, text)], "doc_id long, text string"))).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 30, 28, 2, 14000)
    none = queries.periodic_run_digest(periodic_runs.find_runs(spark.createDataFrame([(1, None)], "doc_id long, text string"))).first()
    assert (none.n_runs, none.start, none.exponent_milli) == (0, None, None) and none.runs_sha256 == none.collapsed_sha256


def negatives_by_hand(rows) -> set[tuple]:
    def whole(vector):
        return vector and all(x is not None and math.isfinite(x) for x in vector)

    kept = {i: (label, np.array([math.floor(256 * x) for x in vector], np.int64))
            for i, label, vector, *_ in rows if i is not None and label is not None and whole(vector)}
    found = set()
    for anchor in (i for i in kept if i % 10 == 0):
        label, vector = kept[anchor]
        others = sorted((-int(v @ vector), i, other == label) for i, (other, v) in kept.items() if i != anchor)
        for score, positive, _ in [o for o in others if o[2]][:5]:
            near = [o for o in others if not o[2] and 30 * -score <= 100 * -o[0] <= 90 * -score][:10]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("bucket_numbers, first_round, growth", [(4_000_000, 8, 8), (1_500, 1, 3)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, bucket_numbers, first_round, growth):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(5, 12))
    rows = [(i, int(draw.integers(5)), ((centres[i % 5] + draw.normal(size=12) * .4) * draw.choice([.1, 1, 1.1])).tolist(), 0) for i in range(500)]
    rows += [(i, i % 3, rows[7][2], 0) for i in range(500, 650)]  # a third of one vector, in all labels
    ones = [1.0] * 12
    rows += [(700, None, ones, 0), (710, 1, None, 0), (720, 1, [*ones[1:], None], 0), (730, 1, [*ones[1:], float("nan")], 0), (740, 1, [0.0] * 12, 0),
             (750, 9, ones, 0), (None, 1, ones, 0), (760, 1, [], 0), (770, 1, [1e300] * 12, 0), rows[0], rows[10]]
    monkeypatch.setattr(hard_negatives, "FIRST_ROUND", first_round)
    monkeypatch.setattr(hard_negatives, "GROWTH", growth)
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, bucket int").repartition(3)
    found = [tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, bucket_numbers=bucket_numbers).collect()]
    assert len(found) == len(set(found)) and set(found) == negatives_by_hand([r for r in rows if r[0] != 770])
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []
