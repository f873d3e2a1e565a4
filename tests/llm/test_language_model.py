"""The words of a class are told apart by what stands before them."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm.language_model import BUCKETS, SLOTS, Model, Tokens, score_documents


def test_words_of_one_class_depend_on_the_words_before(spark):
    # Made up for the test: four words of one class, each equally frequent and always after the same word.
    pairs = {"red": "apple", "blue": "maple", "old": "staple", "new": "people"}
    texts = [" ".join(f"{a} {pairs[a]}" for a in np.random.default_rng(k).permutation([*pairs] * 5)) for k in range(200)]
    swapped = dict(zip(pairs, [*pairs.values()][1:] + ["apple"]))
    held = [" ".join(f"{a} {w[a]}" for a in pairs) for w in (pairs, swapped)]
    docs = spark.createDataFrame([*enumerate(texts), (1000, held[0]), (1001, held[1])], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in score_documents(docs, F.col("doc_id") >= 1000).collect()}
    assert rows[1000]["base_score"] == pytest.approx(rows[1001]["base_score"])
    assert rows[1000]["score"] > rows[1001]["score"] + 1


def test_both_softmaxes_equal_one_over_all_words_of_a_class():
    words = [a + b for a in ("b", "c", "f", "gr", "pl") for b in ("at", "an", "ow", "it", "ale")]
    counts = Counter({w: k + 1 for k, w in enumerate(words)})
    each = Tokens(pa.array([f"the {w}" for w in words]))
    at = np.flatnonzero(each.word != 1)[1::2]
    sizes = np.ones((SLOTS, SLOTS))
    np.add.at(sizes, (each.kind[at], each.slot[at]), [counts[w] + 1 for w in words])
    model = Model(sizes)
    model.weights = np.random.default_rng(3).normal(size=(2, BUCKETS, SLOTS)).astype(np.float32)
    (classes, kind, _), (slots, slot, _) = each.chances(model, slice(None))
    for n, i in enumerate(at):
        same = [(counts[w] + 1, each.slot[j]) for w, j in zip(words, at) if each.kind[j] == each.kind[i]]
        same += [(1, s) for s in range(SLOTS)]  # the unknown words
        weight = lambda s: sum(float(model.weights[1, f[i], s]) for f in each.features[1])
        plain = (counts[words[n]] + 1) * np.exp(weight(each.slot[i])) / sum(c * np.exp(weight(s)) for c, s in same)
        assert slots[i, slot[i]] * (counts[words[n]] + 1) / sizes[kind[i], slot[i]] == pytest.approx(plain, rel=1e-4)
        assert classes[i].sum() == pytest.approx(1, rel=1e-5)
