"""Exact search for the largest inner products, through a pivot-distance index.

One more component lifts all vectors to equal length, after which the largest
inner products belong to the nearest vectors.  Every vector is keyed by its
nearest pivot and its distance from it.  A query looks at its own pivot's
vectors first.  By the triangle inequality, a vector nearer than the k-th best
so far must lie in a ring around the pivot, so each list is read in rings that
grow from the query's own distance and stop at that bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import written
from starloom.llm.vectors import matrix

#: Vectors that serve as pivots: one for each list of vectors, but no fewer and no more than these, so they fit on the driver.
PIVOTS, MOST_PIVOTS = 48, 2048
RING = 512


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """vec_id, ``whole`` (components times ``scale``, rounded down) and its squared length; unusable rows are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = matrix(batch["embedding"], size)
            x = np.floor(x * scale)
            data = [batch["vec_id"].take(pa.array(rows)), pa.array([v.tobytes() for v in x], pa.binary()), pa.array((x**2).sum(1))]
            yield pa.record_batch(data, ["vec_id", "whole", "norm"])

    rows = vectors.where("vec_id is not null").select("vec_id", "embedding")
    return rows.mapInArrow(run, "vec_id long, whole binary, norm double")


def keyed(whole: DataFrame, pivots: np.ndarray, top: float) -> DataFrame:
    """Rows with their nearest pivot and the distance from it, after lifting all to the squared length ``top``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch["whole"].to_pylist()), np.float64).reshape(batch.num_rows, -1)
            x = np.column_stack((x, np.sqrt(np.maximum(0, top - (x**2).sum(1)))))
            far = np.sqrt(np.maximum(0, (x**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * x @ pivots.T))
            near = far.argmin(1)
            yield pa.record_batch([*batch.columns, pa.array(near.astype(np.int32)), pa.array(far[np.arange(len(x)), near])], [*batch.schema.names, "pivot", "distance"])

    return whole.mapInArrow(run, "vec_id long, whole binary, norm double, pivot int, distance double")


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def search_lists(pivots: np.ndarray, top: float, k: int):
    """A function for one list of the index and the queries sent to it."""

    def run(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple] = []
        if len(queries) and len(index):
            index = index.sort_values("distance", ignore_index=True)
            x = np.frombuffer(b"".join(index["whole"]), np.float64).reshape(len(index), -1)
            far, ids = index["distance"].to_numpy(), index["vec_id"].to_numpy()
            pivot = pivots[int(index["pivot"].iloc[0])]
            for own, whole, norm, bound in zip(*(queries[c] for c in ("query_id", "whole", "norm", "bound"))):
                q = np.frombuffer(whole, np.float64)
                at = np.sqrt(max(0.0, norm + (pivot**2).sum() - 2 * q @ pivot[:-1]))
                low = high = int(np.searchsorted(far, at))
                reach = lambda s: np.sqrt(max(0.0, norm + top - 2 * s)) * (1 + 1e-9) + 1e-6
                radius = np.inf if np.isnan(bound) else reach(bound)
                found, scores = ids[:0], np.zeros(0)
                while low or high < len(far):
                    inner = at - far[low - 1] if low else np.inf
                    outer = far[high] - at if high < len(far) else np.inf
                    if min(inner, outer) > radius:
                        break
                    a, b = (max(0, low - RING), low) if inner <= outer else (high, min(len(far), high + RING))
                    low, high = min(low, a), max(high, b)
                    other = ids[a:b] != own
                    found = np.concatenate((found, ids[a:b][other]))
                    scores = np.concatenate((scores, (x[a:b] @ q)[other]))
                    best = best_of(found, scores, k)
                    found, scores = found[best], scores[best]
                    if len(found) == k:
                        radius = min(radius, reach(scores[-1]))
                out.extend((own, i, s) for i, s in zip(found.tolist(), scores.tolist()))
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "int64"})

    return run


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, list_size: int = 20_000) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with the largest inner product, exactly.

    Both have vec_id and embedding; components are multiplied by ``scale`` and
    rounded down first.  Returns query_id, rank (from 1), vec_id and score; ties go
    to the smaller vec_id, and a query never finds its own vec_id.  Vectors
    that are null or hold null or non-finite components, and rows without an
    id, take no part; shorter vectors are filled up with zeros.  Lists and query
    sets are dealt in blocks of about ``list_size``, so a task's memory is bounded.
    """
    spark = vectors.sparkSession
    size = max(vectors.agg(F.max(F.size("embedding"))).first()[0] or 0, queries.agg(F.max(F.size("embedding"))).first()[0] or 0, 1)
    whole = written(whole_vectors(vectors, size, scale), "whole-vectors")
    top, rows = whole.agg(F.max("norm"), F.count("*")).first()
    kinds = "query_id long, rank int, vec_id long, score long"
    if top is None:
        return spark.createDataFrame([], kinds)
    chosen = [np.frombuffer(r[0], np.float64) for r in whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(MOST_PIVOTS, max(PIVOTS, rows // list_size))).select("whole").collect()]
    pivots = np.array([[*p, np.sqrt(max(0, top - (p**2).sum()))] for p in chosen])
    index = written(keyed(whole, pivots, top), "pivot-index")
    lists = index.groupBy("pivot").agg(F.ceil(F.count("*") / list_size).cast("int").alias("lists"), F.min("distance").alias("inner"), F.max("distance").alias("outer"))
    lists = spark.createDataFrame(lists.collect(), "pivot int, lists int, inner double, outer double")  # a row per pivot
    asked = written(keyed(whole_vectors(queries, size, scale), pivots, top).withColumnRenamed("vec_id", "query_id"), "queries")
    # Queries in order of their own pivots, cut into sets of about ``list_size``; a row per pivot.
    sizes = sorted(asked.groupBy("pivot").count().collect())
    before = np.cumsum([0] + [n for _, n in sizes]).tolist()
    homes = spark.createDataFrame([(p, n, b) for (p, n), b in zip(sizes, before)], "pivot int, size long, before long")
    place = F.col("before") + F.pmod(F.xxhash64("query_id"), F.col("size"))
    asked = asked.join(F.broadcast(homes), "pivot").withColumn("set", F.floor(place / list_size)).drop("size", "before")
    part = lambda column, n: F.pmod(F.xxhash64(column), n).cast("int")
    upto = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    stored = index.join(F.broadcast(lists), "pivot").withColumn("part", part("vec_id", F.col("lists")))
    stored = stored.select("pivot", "part", "vec_id", "whole", "distance")

    def search(sent: DataFrame) -> DataFrame:
        """Compare the queries with the lists of their pivots; a list is copied only for the sets that ask for it."""
        key = ("pivot", "part", "set")
        sent = sent.withColumn("part", upto(F.col("lists"))).select(*key, "query_id", "whole", "norm", "bound")
        wanted = stored.join(sent.select(*key).distinct(), ["pivot", "part"])
        wanted = wanted.select(*[F.col(c).alias(c) for c in key], "vec_id", "whole", "distance")
        found = sent.groupBy(*key).cogroup(wanted.groupBy(*key)).applyInPandas(search_lists(pivots, top, k), "query_id long, vec_id long, score long")
        return written(found, "products")

    near = search(asked.join(F.broadcast(lists), "pivot").withColumn("bound", F.lit(float("nan"))))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    bounds = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("bound"))
    # Each query is sent to the other pivots whose vectors reach into its bound; the pivots are few.
    bounded = asked.join(bounds, "query_id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("nan"))))

    def routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q = np.frombuffer(b"".join(batch["whole"].to_pylist()), np.float64).reshape(batch.num_rows, -1)
            norm, bound = batch["norm"].to_numpy(), batch["bound"].to_numpy()
            far = np.sqrt(np.maximum(0, norm[:, None] + (pivots**2).sum(1) - 2 * q @ pivots[:, :-1].T))
            radius = np.where(np.isnan(bound), np.inf, np.sqrt(np.maximum(0, norm + top - 2 * bound)) * (1 + 1e-9) + 1e-6)[:, None]
            meets = (far - radius <= outer) & (far + radius >= inner)
            meets[np.arange(len(q)), batch["pivot"].to_numpy()] = False
            row, pivot = np.nonzero(meets)
            rest = batch.select(["query_id", "whole", "norm", "bound", "set"]).take(pa.array(row))
            yield pa.record_batch([*rest.columns, pa.array(pivot.astype(np.int32))], [*rest.schema.names, "pivot"])

    inner, outer = np.full(len(pivots), np.inf), np.full(len(pivots), -np.inf)
    for r in lists.collect():
        inner[r["pivot"]], outer[r["pivot"]] = r["inner"], r["outer"]
    sent = bounded.mapInArrow(routes, "query_id long, whole binary, norm double, bound double, set long, pivot int")
    found = near.unionByName(search(sent.join(F.broadcast(lists), "pivot")))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
