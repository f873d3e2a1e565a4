"""Near-duplicate embeddings by cosine similarity.

Random hyperplanes give every vector a few bits in each of several tables.
Vectors that share all bits of a table are compared exactly; a pair that meets
in several tables counts in the first only.  A pair at the threshold is found
with a chance of 0.99, and closer ones almost surely.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.components import components
from starloom.llm.tables import block_pairs, written


def matrix(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors as rows of doubles, and the row number of each; shorter ones are filled up with zeros.

    Null vectors and those with null or non-finite components are left out.
    """
    rows, out = [], []
    for k, v in enumerate(vectors):
        if v.is_valid and not v.values.null_count:
            x = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(x).all():
                rows.append(k)
                out.append(np.pad(x, (0, size - len(x))))
    return np.array(out).reshape(-1, size), np.array(rows, np.int64)


def signed(vectors: DataFrame, size: int, tables: int, bits: int, seed: int) -> DataFrame:
    """vec_id, ``copy`` (a digest of the vector, null if it cannot be compared), ``unit`` and the bits of each table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(seed).standard_normal((max(size, 1), tables * bits))
        for batch in batches:
            x, rows = matrix(batch["embedding"], size)
            length = np.sqrt((x**2).sum(1)) if len(x) else np.zeros(0)
            fit = (length > 0) & np.isfinite(length)
            rows, x = rows[fit], x[fit] / length[fit, None]
            codes = ((x @ planes > 0).reshape(-1, tables, bits) << np.arange(bits)).sum(2)
            copy, unit, code = ([None] * batch.num_rows for _ in range(3))
            for k, v, c in zip(rows.tolist(), x, codes):
                copy[k], unit[k], code[k] = hashlib.blake2b(v.tobytes(), digest_size=16).digest(), v.tobytes(), c.tolist()
            yield pa.record_batch([batch["vec_id"], pa.array(copy, pa.binary()), pa.array(unit, pa.binary()), pa.array(code, pa.list_(pa.int32()))], ["vec_id", "copy", "unit", "codes"])

    return vectors.select("vec_id", "embedding").mapInArrow(run, "vec_id long, copy binary, unit binary, codes array<int>")


def hash_sizes(rows: int, threshold: float, missed: float = 0.01) -> tuple[int, int]:
    """Tables and bits that keep buckets at some dozens of unlike vectors, and miss few pairs at the threshold.

    A hyperplane parts two vectors with a chance in proportion to their angle.
    """
    bits = max(10, math.ceil(math.log2(max(rows, 1) / 64)))
    alike = (1 - math.acos(min(threshold, 1)) / math.pi) ** bits
    return (math.ceil(math.log(missed) / math.log(1 - alike)) if alike < 1 - missed else 1), bits


def near_vectors(vectors: DataFrame, threshold: float = 0.9, block_size: int = 1500, seed: int = 3) -> DataFrame:
    """Link vectors (vec_id, embedding) whose cosine is at least ``threshold``.

    Returns one row per row given: vec_id, ``n_links`` (other vectors linked to it
    directly), ``component_id`` (the smallest vec_id reachable by links) and
    ``kept`` (whether it is that vector).  Null and zero vectors and those with
    null or non-finite components link with nothing; shorter vectors are
    compared as if filled up with zeros.  Rows with a null vec_id count as links
    of others only if another row with the same vector has an id.  Equal vectors
    are merged first, so copies cost no comparisons, and buckets with many
    different vectors are compared in blocks.  More rows get more buckets, so
    the comparisons for one vector stay as many.
    """
    size, count = vectors.agg(F.max(F.size("embedding")), F.count("*")).first()
    size, (tables, bits) = size or 0, hash_sizes(count, threshold)
    rows = written(signed(vectors, max(size, 0), tables, bits, seed), "vectors")
    merged = rows.where("copy is not null").groupBy("copy").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("unit").alias("unit"), F.first("codes").alias("codes"))
    merged = written(merged.where("id is not null"), "vectors")
    each = merged.select("*", F.posexplode("codes").alias("number", "code"))
    bucket = (F.col("number") * F.lit(1 << bits).cast("long") + F.col("code")).alias("bucket")
    dealt = block_pairs(each.select("id", "copies", "unit", "codes", "number", bucket), "bucket", "id", block_size)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        x = np.frombuffer(b"".join(group["unit"]), np.float64).reshape(len(group), -1)
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        codes, number, blocks = np.stack(group["codes"]), int(group["number"].iloc[0]), group["blocks"].iloc[0]
        a, b = np.nonzero(x @ x.T >= threshold)
        other = a != b
        if blocks["first"] != blocks["second"]:
            own = group["block"].to_numpy()
            other &= own[a] != own[b]
        a, b = a[other], b[other]
        new = ~(codes[a, :number] == codes[b, :number]).any(1)
        links = np.bincount(a[new], copies[b[new]], len(ids)).astype(np.int64)
        root = ids.copy()
        while len(a):
            before = root.copy()
            np.minimum.at(root, a, before[b])
            if (root == before).all():
                break
        some = (links > 0) | (root != ids)
        return pd.DataFrame({"id": ids[some], "root": root[some], "links": links[some]})

    found = written(dealt.groupBy("bucket", "blocks").applyInPandas(run, "id long, root long, links long"), "vector-links")
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = merged.select("copy", "id", "copies").join(counts, "id", "left").join(groups, "id", "left")
    named = named.select("copy", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    out = rows.select("vec_id", "copy").join(named, "copy", "left")
    root = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), root.alias("component_id"), F.coalesce(root == F.col("vec_id"), F.lit(True)).alias("kept"))
