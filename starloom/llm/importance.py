"""Selection of documents that resemble a target, by importance resampling.

Two generative models over hashed n-grams, one of the target texts and one of
all raw texts, give each document an importance weight: the ratio of its
probabilities under both.  Adding Gumbel noise to the logarithm of the weight
and keeping the k largest sums draws k documents without replacement, each
with a chance in proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import written
from starloom.llm.words import Words, mix, slices

BUCKETS = 1 << 14


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and pairs of words, and the text of each; a word said twice in a row is one sign for all words."""
    words = Words(texts, split_signs=True)
    owner = np.repeat(np.arange(len(words.counts)), words.counts)
    h = words.hashes
    pair = mix(h[1:] + h[:-1] * np.uint64(0x9FB21C651E98DF25))
    pair[h[1:] == h[:-1]] = 1
    pair = pair[owner[1:] == owner[:-1]] if len(h) else pair
    pair_owner = owner[1:][owner[1:] == owner[:-1]]
    both = np.concatenate((h, pair)) % np.uint64(BUCKETS)
    return both.astype(np.int64), np.concatenate((owner, pair_owner))


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(ngrams(part["text"])[0], minlength=BUCKETS)
        yield pa.record_batch({"bucket": pa.array(np.arange(BUCKETS)), "n": pa.array(total)})

    found = np.zeros(BUCKETS)
    # One row per bucket, whatever the size of the corpus.
    for row in docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        found[row[0]] = row[1]
    return found


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Per bucket: log of its probability under the target model over that under the raw model."""
    return np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))


def log_weight(text: str | Column, ratio: np.ndarray) -> Column:
    """Column: log importance weight of ``text``; 0 for a null or empty one."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(pa.record_batch({"t": texts}), "t"):
            buckets, owner = ngrams(part["t"])
            out.append(np.bincount(owner, ratio[buckets], part.num_rows))
        return pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())

    return run(text)


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column, found by counting in ever narrower ranges."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    for _ in range(6):
        step = (high - low) / 4096
        if not step or low + step == low:
            break
        place = F.least(F.floor((F.col(column) - low) / step), F.lit(4095)).cast("int")
        inside = rows.where(F.col(column).between(low, high)).groupBy(place.alias("p")).agg(F.count("*").alias("n"), F.min(column), F.max(column))
        for _, n, least, most in sorted(inside.collect(), reverse=True):
            if above + n >= k:
                low, high = least, most
                break
            above += n
    return low


def cut_by_labels(scored: DataFrame, labels: DataFrame, sample_rows: int = 20_000, loss_weight: float = 5) -> float:
    """The log weight that best parts documents labelled good from bad ones; losing a good one counts ``loss_weight`` times.

    ``labels`` has doc_id and ``good`` (0 or 1); at most ``sample_rows`` of them are used.
    """
    chosen = labels.select("doc_id", "good").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(sample_rows)
    # Both the broadcast and the collected pairs are bounded by ``sample_rows``.
    pairs = scored.join(F.broadcast(chosen), "doc_id").select("log_weight", "good").groupBy("log_weight", "good").count().collect()
    if not pairs:
        return -np.inf
    weight, good, n = np.array(sorted(pairs), float).T
    lost = np.concatenate(([0], np.cumsum(loss_weight * good * n)))
    let_in = ((1 - good) * n).sum() - np.concatenate(([0], np.cumsum((1 - good) * n)))
    best = int(np.argmin(lost + let_in))
    return -np.inf if best == 0 else np.inf if best == len(weight) else float(weight[best - 1] + weight[best]) / 2


def importance_draws(docs: DataFrame, labels: DataFrame, keep: list[str], seed: int = 1, sample_rows: int = 20_000) -> DataFrame:
    """Draw the rows of ``docs`` that resemble documents which ``labels`` (doc_id, ``good`` 0 or 1) call good.

    The target model is learned from at most ``sample_rows`` good documents, the
    raw model from all.  As many rows are drawn as have a weight above the cut
    that the labels suggest.  Returns for each drawn row ``row``, a struct of its
    columns ``keep``, and ``log_weight`` and ``draw``.  Every text is weighed once; the
    weights are written with what is kept of the rows.

    Rows are drawn one by one, so repeated rows may all stay; the noise depends
    on the seed, the id and the text alone, so a rerun draws the same.  Ties at
    the limit stay.  A null or empty text has weight 1.  Without good labels, or
    without rows, all rows are returned.
    """
    good = labels.where("good = 1").select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    # At most ``sample_rows`` ids, so the broadcast is bounded and no text moves.
    target = docs.join(F.broadcast(good), "doc_id", "left_semi")
    ratio = log_ratio(bucket_counts(target), bucket_counts(docs))
    noise = -F.log(-F.log((F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40)) + 0.5) / (1 << 40)))
    weighed = docs.select(F.struct(*keep).alias("row"), F.col("doc_id").alias("id"), log_weight("text", ratio).alias("log_weight"), noise.alias("noise"))
    draws = written(weighed.select("row", "id", "log_weight", (F.col("log_weight") + F.col("noise")).alias("draw")), "draws")
    k = draws.where(F.col("log_weight") >= cut_by_labels(draws.withColumnRenamed("id", "doc_id"), labels, sample_rows)).count()
    kept = draws.where(F.col("draw") >= kth_largest(draws, "draw", k)) if k else draws
    return kept.select("row", "log_weight", "draw")


def resample(docs: DataFrame, labels: DataFrame, seed: int = 1) -> DataFrame:
    """The rows of ``docs`` that ``importance_draws`` draws, with all their columns."""
    return importance_draws(docs, labels, docs.columns, seed).select("row.*")
