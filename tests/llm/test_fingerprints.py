"""Fingerprints against plain sets of shingles, on small made-up texts."""

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import fingerprints as fp
from starloom.llm.words import Words

WORDS = [f"w{k}" for k in range(5000)]
ODD = [None, "", " \t\n", "one", "two", "É́   漢字"]


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def compared(spark, pairs):
    df = spark.createDataFrame([(k, *p) for k, p in enumerate(pairs)], "k int, a string, b string")
    rows = df.select("k", fp.fingerprint("a").alias("a"), fp.fingerprint("b").alias("b"))
    return {r["k"]: r for r in rows.select("k", "a", "b", fp.likeness("a", "b").alias("near"), fp.merged("a", "b").alias("both")).collect()}


def plain(*texts):
    hashes = sorted({int(h) for t in texts for h in Words(pa.array([t], pa.string())).shingles(5)[0]})
    small = [h for h in hashes if h < 2**61]
    return (small if len(small) >= 64 else hashes[:64]), hashes


def unpack(value):
    return [int.from_bytes(value[k : k + 8], "big") for k in range(0, len(value), 8)]


def test_fingerprints_keep_the_smallest_hashes_and_merge(spark):
    pairs = [(prose(3000, 1), prose(200, 2)), (prose(30, 3), prose(90, 4)), ("a b " * 900, prose(20_000, 5)), *((t, prose(40, 6)) for t in ODD)]
    for k, r in compared(spark, pairs).items():
        assert unpack(r["a"]) == plain(pairs[k][0])[0] and unpack(r["b"]) == plain(pairs[k][1])[0]
        assert unpack(r["both"]) == plain(*pairs[k])[0]


def test_likeness_estimates_the_share_of_the_smaller_text(spark):
    long, other = prose(20_000, 1), prose(4000, 2)
    words = long.split()
    half = " ".join(words[5000:7000]) + " " + " ".join(other.split()[:2000])
    pairs = [(long, " ".join(words[900:1900])), (half, long), (other, long), (long, long), ("one", "two"), ("one", "one"), (None, " \n"), (None, "one"), (prose(30, 7), prose(30, 7) + " end")]
    got = [r["near"] for _, r in sorted(compared(spark, pairs).items())]
    exact = []
    for a, b in pairs:
        x, y = set(plain(a)[1]), set(plain(b)[1])
        exact.append(len(x & y) / min(len(x), len(y)) if x and y else float(x == y))
    assert got == pytest.approx(exact, abs=0.08) and got[3:8] == [1, 0, 1, 1, 0]


def test_no_rows_give_no_fingerprints(spark):
    assert spark.createDataFrame([], "t string").select(fp.fingerprint("t")).collect() == []
