"""Mined negatives against a full comparison, on small random vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int, whole string"


def plain(rows, anchors, k=5, n=10):
    ids = np.array([r[0] for r in rows])
    x, labels = np.floor(256 * np.array([r[1] for r in rows])), np.array([r[2] for r in rows])
    out = []
    for a in anchors:
        at = int(np.flatnonzero(ids == a)[0])
        score = (x @ x[at]).astype(int)
        order = [i for i in np.lexsort((ids, -score)) if i != at]
        for p in [i for i in order if labels[i] == labels[at]][:k]:
            fits = [i for i in order if labels[i] != labels[at] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(a, ids[p], r + 1, ids[i], score[p], score[i]) for r, i in enumerate(fits[:n])]
    return sorted(out)


@pytest.mark.parametrize("part_rows, sample", [(40, 300), (20_000, 4096)])
def test_negatives_equal_a_full_comparison(spark, monkeypatch, part_rows, sample):
    monkeypatch.setattr(hn, "SAMPLE_ROWS", sample)
    random = np.random.default_rng(4)
    centres = random.standard_normal((12, 10))
    x = centres[random.integers(0, 12, 900)] + 0.6 * random.standard_normal((900, 10))
    x[50:90] = x[0]  # ties
    x[300] = 0
    # One label holds a third of all rows, and one a single row.
    label = np.where(np.arange(900) % 3 == 0, 1, random.integers(2, 6, 900))
    label[200] = 9
    rows = [(k, v.tolist(), int(c)) for k, (v, c) in enumerate(zip(x, label))]
    odd = [(1000, None, 1), (1100, x[0].tolist(), None), (1200, [None] * 10, 1), (1300, [float("nan")] * 10, 1), (None, x[0].tolist(), 2)]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA)
    got = hn.hard_negatives(df, F.col("vec_id") % 50 == 0, part_rows=part_rows)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = plain(rows, range(0, 900, 50))
    assert sorted(map(tuple, got.collect())) == want and len(want) > 300


def test_siblings_outside_the_ring_are_ruled_out():
    random = np.random.default_rng(6)
    x = np.repeat(10 * random.standard_normal((20, 4)), 50, 0) + 0.1 * random.standard_normal((1000, 4))
    top = (x**2).sum(1).max()
    tree = hn.Tree(hn.lifted(x, top), 40)
    leaf, ranges = tree.place(hn.lifted(x, top))
    for number, both in ranges.items():
        tree.widen(number, *both)
    query = np.column_stack((x[:5], np.zeros(5)))
    far = hn.distances(query, hn.lifted(x, top))
    inner, outer = np.quantile(far, 0.02, 1), np.quantile(far, 0.05, 1)
    row, reached = tree.reached(query, inner, outer)
    for k in range(5):
        needed = set(leaf[(far[k] >= inner[k]) & (far[k] <= outer[k])])
        assert needed <= set(reached[row == k]) and (row == k).sum() < tree.leaves / 2


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0], 1)], [(0, [1.0, 2.0], 1), (1, [1.0, 2.0], 1)], [(0, [1.0], 1), (1, [-1.0, 0.0], 1), (2, [0.5], 2)]])
def test_too_few_rows_give_no_negatives(spark, rows):
    assert hn.hard_negatives(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), F.col("vec_id") == 0).collect() == []
