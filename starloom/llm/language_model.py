"""Document scores by a hashed maximum-entropy language model.

A word's probability is that of its class, given the words before it, times its
own within that class, given the same words.  Both are softmaxes: the classes,
and then the words of the class, start from their counts in the training texts and are
weighted by what stands before: the previous word, the one before it (skipping one), and
the last two classes together.  Words are classed by their last letters.

The weights lie in two tables of fixed size.  The first has a weight for each
hashed feature and class, the second for each hashed pair of feature and class and each
word's hash, so rare words may share weights.  Training takes one pass: in each
round all tasks sum the gradient over their share of the documents, and one step
updates all weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import written
from starloom.llm.words import Words, mix, slices

#: Classes of words, and weights that the words of one class have for a feature.
CLASSES = SLOTS = 32
BUCKETS = 1 << 12
#: Weights move as if so many more tokens had been as expected; features that are seen seldom tell little.
CAUTION = 20
#: Three weights of this size together still have a power of e in single precision.
LARGEST = 20
#: Tokens whose probabilities are held at once.
RUN = 1 << 13
#: The most frequent words, whose counts every task holds; those of all others are joined.
HELD_WORDS = 1 << 17
END = np.uint64(1)
_C = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


class Tokens:
    """Tokens of several texts, each text closed by an end token: hash, class, features and text number."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, fold_case=True)
        counts = words.counts
        self.sizes = counts + 1
        ends = np.cumsum(self.sizes) - 1
        n = int(self.sizes.sum())
        inner = np.ones(n, bool)
        inner[ends] = False
        self.owner = np.repeat(np.arange(len(counts)), self.sizes)
        self.word = np.full(n, END)
        self.word[inner] = words.hashes
        last = words.data[words.ends - 1].astype(np.uint64) if len(words.ends) else np.zeros(0, np.uint64)
        second = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)] if len(words.ends) else 0, 0)
        self.kind = np.zeros(n, np.int64)
        self.kind[inner] = 1 + (mix(last * np.uint64(256) + second.astype(np.uint64)) % np.uint64(CLASSES - 1)).astype(np.int64)
        place = np.arange(n) - np.repeat(ends + 1 - self.sizes, self.sizes)
        before = lambda x, k: np.where(place >= k, np.roll(x, k), 0)
        pair = before(self.kind, 1) * CLASSES + before(self.kind, 2)
        hashed = (before(self.word, 1) * _C[0], before(self.word, 2) * _C[1] + np.uint64(7), pair.astype(np.uint64) * _C[2] + np.uint64(9))
        self.slot = (self.word % np.uint64(SLOTS)).astype(np.int64)
        # In the second table the features of each class are apart.
        inside = self.kind.astype(np.uint64) * _C[1]
        bucket = lambda h: (mix(h) % np.uint64(BUCKETS)).astype(np.int16)  # small numbers sort fastest
        self.features = [[bucket(h) for h in hashed], [bucket(h + inside) for h in hashed]]

    def runs(self) -> Iterator[slice]:
        """The tokens in order, ``RUN`` at a time."""
        return (slice(a, a + RUN) for a in range(0, len(self.word), RUN))

    def chances(self, model: Model, at: slice) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """For the classes, then for the words of each token's class: all probabilities, the token's own place, and its features."""
        rows = lambda table, places: np.take(table, places.astype(np.intp), axis=0, mode="clip")
        starts = (model.classes, rows(model.slots, self.kind[at]))
        for start, weights, own, features in zip(starts, model.weights, (self.kind, self.slot), self.features):
            features = [f[at] for f in features]
            x = rows(weights, features[0])
            for f in features[1:]:
                x += rows(weights, f)
            np.exp(x, out=x)
            x *= start
            x /= (x @ np.ones(x.shape[1], x.dtype))[:, None]
            yield x, own[at], features


class Model:
    """Shares of all classes in the training counts and of the slots in each class, and the weights of both softmaxes.

    ``counts`` has a row for each class and a column for each slot: training tokens, one
    more for every different word, and one for the unknown word of the slot.
    """

    def __init__(self, counts: np.ndarray):
        self.classes = (counts.sum(1) / counts.sum()).astype(np.float32)
        self.slots = (counts / counts.sum(1, keepdims=True)).astype(np.float32)
        self.weights = np.zeros((2, BUCKETS, SLOTS), np.float32)


def word_counts(docs: DataFrame) -> DataFrame:
    """word (its hash), kind and ``n``: how often each token occurs in ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4_000_000):
                tokens = Tokens(part["text"])
                word, at, n = np.unique(tokens.word, return_index=True, return_counts=True)
                yield pa.record_batch([pa.array(word.view(np.int64)), pa.array(tokens.kind[at]), pa.array(n)], ["word", "kind", "n"])

    return docs.select("text").mapInArrow(run, "word long, kind long, n long").groupBy("word", "kind").agg(F.sum("n").alias("n"))


def gradient(docs: DataFrame, model: Model) -> np.ndarray:
    """For every weight, its class's or slot's expected and actual tokens in ``docs`` where its feature is present."""
    shape = (2, 2, BUCKETS, SLOTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for part in slices(batch, "text"):
                tokens = Tokens(part["text"])
                for at in tokens.runs():
                    for (expected, _), (p, _, features) in zip(total, tokens.chances(model, at)):
                        for f in features:
                            order = np.argsort(f, kind="stable")
                            rows = f[order]
                            first = np.flatnonzero(np.diff(rows, prepend=-1))
                            expected[rows[first]] += np.add.reduceat(p[order], first)
                for (_, actual), own, features in zip(total, (tokens.kind, tokens.slot), tokens.features):
                    for f in features:
                        actual += np.bincount(f * np.int64(SLOTS) + own, minlength=BUCKETS * SLOTS).reshape(BUCKETS, SLOTS)
        yield pa.record_batch([pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["sums"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.float32).astype(np.float64) for x in group["sums"])
        return pd.DataFrame({"sums": [total.astype(np.float32).tobytes()]})

    # Tasks' sums meet in groups first, so the last step adds few of them, and the driver gets one table of a fixed size.
    parts = docs.select("text").mapInArrow(run, "sums binary").groupBy(F.pmod(F.spark_partition_id(), F.lit(16))).applyInPandas(add, "sums binary")
    found = parts.groupBy().applyInPandas(add, "sums binary").collect()
    return np.frombuffer(found[0][0], np.float32).reshape(shape).astype(np.float64) if found else np.zeros(shape)


def train(docs: DataFrame, model: Model, rounds: int = 4) -> None:
    """Update the weights ``rounds`` times, each time from another part of ``docs``, which together are all rows."""
    for k in range(rounds):
        sums = gradient(docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == k), model)
        expected, actual = sums[:, 0], sums[:, 1]
        # The curvature of the log loss is at most this; all features of a token move at once, so each takes its part of the step.
        curve = expected * (1 - expected / np.maximum(actual.sum(2, keepdims=True), 1))
        step = (expected - actual) / (np.maximum(curve, 0) + CAUTION) / len(_C)
        model.weights = np.clip(model.weights - step, -LARGEST, LARGEST).astype(np.float32)


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text of ``docs`` by a model learned from the rows where ``held_out`` is not true.

    Tokens are words with A-Z in lower case, and one end token for each text; a
    null text is empty.  Returns doc_id, held_out, n_tokens, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (log10 probability by
    add-one word counts) and ``score`` (by the model).  Rows are scored each for
    itself, so repeated rows get equal scores; a null doc_id counts as training.
    Without training rows all words are unknown and all classes equally likely.
    """
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    training = rows.where("not held_out")
    counts = written(word_counts(training), "word-counts")
    totals = np.zeros((2, CLASSES, SLOTS))
    slot = F.pmod("word", F.lit(SLOTS)).alias("slot")
    for r in counts.groupBy("kind", slot).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():  # a row per class and slot
        totals[:, r["kind"], r["slot"]] = r["n"], r["v"]
    tokens, distinct = totals.sum((1, 2))
    sizes = totals.sum(0) + 1
    sizes[0] *= np.arange(SLOTS) == int(END) % SLOTS  # the end token is alone in its class
    model, share = Model(sizes), np.log10(np.maximum(sizes, 1))
    frequent = counts.orderBy(F.desc("n"), "word").limit(HELD_WORDS).select("word", "n").toPandas().sort_values("word")
    known, logs = np.append(frequent["word"].to_numpy(np.int64), np.iinfo(np.int64).max), np.append(np.log10(frequent["n"].to_numpy(np.float64) + 1), 0)
    train(training, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                t = Tokens(part["text"])
                chance = [sum(np.log10(np.maximum(p[np.arange(len(own)), own], 1e-30)) for p, own, _ in t.chances(model, at)) for at in t.runs()]
                word = t.word.view(np.int64)
                unique, back = np.unique(word, return_inverse=True)
                at = np.searchsorted(known, unique)
                held = (known[at] == unique)[back]
                value = np.where(held, logs[at][back], 0)
                sums = [np.bincount(t.owner, x, part.num_rows) for x in (np.concatenate(chance) - share[t.kind, t.slot], value, held)]
                bounds = np.concatenate(([0], np.cumsum(np.bincount(t.owner[~held], minlength=part.num_rows))))
                rest = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(word[~held]))
                data = [part["doc_id"], part["held_out"], pa.array(t.sizes), *map(pa.array, sums), rest]
                yield pa.record_batch(data, ["doc_id", "held_out", "n_tokens", "classes", "logs", "held", "rest"])

    kinds = "doc_id long, held_out boolean, n_tokens long, classes double, logs double, held double, rest array<long>"
    scored = written(rows.mapInArrow(run, kinds).withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rest").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    rare = rare.join(counts.select("word", "n"), "word").groupBy("row").agg(F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more"), F.sum("times").alias("found"))
    joined = scored.drop("rest").join(rare, "row", "left")
    logs_of = F.col("logs") + F.coalesce("more", F.lit(0.0))
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("held") + F.coalesce("found", F.lit(0))).cast("long").alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (logs_of - F.col("n_tokens") * F.lit(float(np.log10(tokens + distinct + 1)))).alias("base_score"),
        (logs_of + F.col("classes")).alias("score"),
    )
