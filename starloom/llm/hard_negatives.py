"""Hard negatives for contrastive training, through a tree of split points.

One more component lifts all vectors to equal length, after which a larger
inner product means a smaller distance.  The index is a tree: each node has a
few split points, and a vector goes to the nearest of them, down to a leaf.
For every two split points of a node, the node also stores the least and the
greatest distance from the first to the vectors below the second.  The scores
that a query asks for are a ring of distances around it.  By the triangle
inequality a subtree can hold such a vector only if its stored range meets
the ring from every split point, so most siblings are ruled out without a look
at their vectors.  What is left is compared exactly, leaf by leaf.

The tree is grown from a bounded sample; every vector is sorted into it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import written
from starloom.llm.vectors import matrix

#: Rows from which the tree is grown, at most; its nodes and their ranges are held by the driver and every task.
SAMPLE_ROWS = 4096
SPLITS = 8
#: Smallest score that takes part; stands for no limit.
LOWEST = -(2**62)

KINDS = "vec_id long, label long, whole binary, norm double"


def lifted(x: np.ndarray, top: float) -> np.ndarray:
    """``x`` with a component that gives every row the squared length ``top``."""
    return np.column_stack((x, np.sqrt(np.maximum(0, top - (x**2).sum(1)))))


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (x**2).sum(1)[:, None] + (points**2).sum(1) - 2 * x @ points.T))


@dataclass
class Node:
    """Split points, what lies behind each (a node's or a leaf's number), and the distance ranges between them."""

    points: np.ndarray
    nodes: list[int | None]
    leaves: list[int]
    low: np.ndarray = field(init=False)
    high: np.ndarray = field(init=False)

    def __post_init__(self):
        self.low, self.high = (np.full((len(self.points),) * 2, x) for x in (np.inf, -np.inf))


class Tree:
    """Split points for vectors that are already lifted; node 0 is the root."""

    def __init__(self, sample: np.ndarray, leaves: int, seed: int = 5):
        self.nodes: list[Node] = []
        self.leaves = 0
        self.leaf_points = max(SPLITS, len(sample) // max(leaves, 1))
        self.random = np.random.default_rng(seed)
        self.grow(sample)

    def grow(self, sample: np.ndarray) -> int:
        """Add a node for ``sample`` and the nodes below it; return its number."""
        # Each split point is far from those before it: the farthest of a few rows drawn at random.
        chosen = [int(self.random.integers(len(sample)))] if len(sample) else []
        while 0 < len(chosen) < min(SPLITS, len(sample)):
            drawn = self.random.integers(0, len(sample), 3 * SPLITS)
            far = distances(sample[drawn], sample[chosen]).min(1)
            if far.max() < 1e-6:
                break
            chosen.append(int(drawn[far.argmax()]))
        number = len(self.nodes)
        node = Node(sample[chosen], [None] * len(chosen), [-1] * len(chosen))
        self.nodes.append(node)
        near = distances(sample, node.points).argmin(1) if len(sample) else []
        for k in range(len(chosen)):
            below = sample[near == k]
            if len(chosen) > 1 and len(below) > self.leaf_points:
                node.nodes[k] = self.grow(below)
            else:
                node.leaves[k], self.leaves = self.leaves, self.leaves + 1
        return number

    def place(self, x: np.ndarray) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
        """The leaf of each row, and for each node on the way the distance ranges of the rows that passed it."""
        leaf, ranges, open_ = np.zeros(len(x), np.int64), {}, [(0, np.arange(len(x)))]
        while open_:
            number, rows = open_.pop()
            if not len(rows):
                continue
            node = self.nodes[number]
            far = distances(x[rows], node.points)
            near = far.argmin(1)
            low, high = (np.full(node.low.shape, v) for v in (np.inf, -np.inf))
            for k in np.unique(near):
                low[:, k], high[:, k] = far[near == k].min(0), far[near == k].max(0)
                if node.nodes[k] is None:
                    leaf[rows[near == k]] = node.leaves[k]
                else:
                    open_.append((node.nodes[k], rows[near == k]))
            ranges[number] = low, high
        return leaf, ranges

    def widen(self, number: int, low: np.ndarray, high: np.ndarray) -> None:
        """Take further rows into the distance ranges of a node."""
        node = self.nodes[number]
        node.low, node.high = np.minimum(node.low, low), np.maximum(node.high, high)

    def reached(self, x: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, leaf) such that the leaf may hold a vector whose distance from the row lies between both limits."""
        rows_out, leaves_out, open_ = [], [], [(0, np.arange(len(x)))]
        while open_:
            number, rows = open_.pop()
            if not len(rows):
                continue
            node = self.nodes[number]
            far = distances(x[rows], node.points)[:, :, None]
            nearest = np.maximum(node.low - far, far - node.high)
            meets = ((nearest <= outer[rows, None, None]) & (far + node.high >= inner[rows, None, None])).all(1)
            for k in np.flatnonzero(meets.any(0)):
                if node.nodes[k] is None:
                    rows_out.append(rows[meets[:, k]])
                    leaves_out.append(np.full(len(rows_out[-1]), node.leaves[k]))
                else:
                    open_.append((node.nodes[k], rows[meets[:, k]]))
        none = [np.zeros(0, np.int64)]
        return np.concatenate(rows_out or none), np.concatenate(leaves_out or none)


def usable(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """vec_id, label, ``whole`` (components times ``scale``, rounded down) and its squared length; other rows are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = matrix(batch["embedding"], size)
            x = np.floor(x * scale)
            some = pa.array(rows)
            columns = [batch["vec_id"].take(some), batch["label"].take(some), pa.array([v.tobytes() for v in x], pa.binary()), pa.array((x**2).sum(1))]
            yield pa.record_batch(columns, ["vec_id", "label", "whole", "norm"])

    rows = vectors.where("vec_id is not null and label is not null and embedding is not null")
    return rows.select("vec_id", F.col("label").cast("long").alias("label"), "embedding").mapInArrow(run, KINDS)


def unpacked(wholes: pa.Array | pd.Series) -> np.ndarray:
    values = wholes.to_pylist() if isinstance(wholes, pa.Array) else list(wholes)
    return np.frombuffer(b"".join(values), np.float64).reshape(len(values), -1)


class Index:
    """Vectors sorted into the leaves of a tree, and exact searches among them.

    A leaf's rows are dealt over parts of about ``part_rows``.  Requests from
    neighbouring leaves travel in sets of about as many, and a part is copied
    only for the sets that reach its leaf.
    """

    def __init__(self, whole: DataFrame, part_rows: int):
        self.part_rows = part_rows
        rows, self.top = whole.agg(F.count("*"), F.coalesce(F.max("norm"), F.lit(0.0))).first()
        # At most SAMPLE_ROWS vectors; the tree never has more split points than that.
        chosen = whole.orderBy(F.xxhash64("vec_id", "whole"), "vec_id").limit(SAMPLE_ROWS).select("vec_id", "label", "whole").toPandas()
        self.sample_ids, self.sample_labels = chosen["vec_id"].to_numpy(np.int64), chosen["label"].to_numpy(np.int64)
        self.sample = unpacked(chosen["whole"]) if len(chosen) else np.zeros((0, 1))
        self.tree = tree = Tree(lifted(self.sample, self.top), -(-rows // part_rows) * SPLITS)
        top = self.top

        def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf, _ = tree.place(lifted(unpacked(batch["whole"]), top))
                yield pa.record_batch([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number, (low, high) in tree.place(lifted(unpacked(batch["whole"]), top))[1].items():
                    tree.widen(number, low, high)
            for number, node in enumerate(tree.nodes):
                n = len(node.points)
                a, b = np.divmod(np.arange(n * n), max(n, 1))
                yield pa.record_batch([pa.array(x) for x in (np.full(n * n, number), a, b, node.low.ravel(), node.high.ravel())], ["node", "a", "b", "low", "high"])

        self.rows = written(whole.mapInArrow(sort, f"{KINDS}, leaf long"), "leaves")
        ranges = self.rows.select("whole").mapInArrow(measure, "node long, a long, b long, low double, high double")
        # One row for every two split points of a node.
        for number, a, b, low, high in ranges.groupBy("node", "a", "b").agg(F.min("low"), F.max("high")).collect():
            node = tree.nodes[number]
            node.low[a, b], node.high[a, b] = low, high
        counts = self.rows.groupBy("leaf").agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts"))
        self.parts = np.ones(tree.leaves + 1, np.int64)
        for leaf, parts in counts.collect():  # a row per leaf
            self.parts[leaf] = parts

    def search(self, requests: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` largest scores of each request in each of its windows: rows (anchor_id, place, rank, vec_id, score).

        ``requests`` has anchor_id, label, whole, norm and ``windows``, a list of
        (place, low, high); a window takes the scores from low to high.  Only rows of the
        request's own label count, or only others, and never one with its id.
        """
        tree, top, parts = self.tree, self.top, self.parts
        sample, ids, labels = self.sample, self.sample_ids, self.sample_labels

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Each request once for every part that it must see, its windows cut to what the sample doesn't already beat."""
            for batch in batches:
                for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                    q = unpacked(part["whole"])
                    scores = q @ sample.T
                    fits = (np.asarray(part["label"])[:, None] == labels) == same_label
                    fits &= np.asarray(part["anchor_id"])[:, None] != ids
                    windows = part["windows"].to_pylist()
                    for row, own in enumerate(windows):
                        s = np.sort(scores[row][fits[row]])[::-1]
                        for w in own:
                            inside = s[(s >= w["low"]) & (s <= w["high"])]
                            if len(inside) >= k:
                                w["low"] = int(inside[k - 1])
                    norm = np.asarray(part["norm"])
                    limit = lambda pick: np.array([pick(own) for own in windows], float)
                    ring = lambda score: np.sqrt(np.maximum(0, norm + top - 2 * score))
                    outer = ring(limit(lambda own: min(w["low"] for w in own))) * (1 + 1e-9) + 1e-6
                    inner = ring(limit(lambda own: max(w["high"] for w in own))) * (1 - 1e-9) - 1e-6
                    # The query's own extra component is zero.
                    lifted_q = np.column_stack((q, np.zeros(len(q))))
                    row, leaf = tree.reached(lifted_q, inner, outer)
                    home = tree.place(lifted_q)[0]
                    again = parts[leaf]
                    row, leaf = np.repeat(row, again), np.repeat(leaf, again)
                    piece = np.arange(len(row)) - np.repeat(np.cumsum(again) - again, again)
                    sent = part.set_column(part.schema.get_field_index("windows"), "windows", pa.array(windows, part.schema.field("windows").type))
                    extra = [pa.array(x) for x in (home[row], leaf, piece)]
                    yield pa.record_batch([*sent.take(pa.array(row)).columns, *extra], [*sent.schema.names, "home", "leaf", "part"])

        def compare(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
            out = []
            if len(asked) and len(stored):
                x, own_ids, own_labels = unpacked(stored["whole"]), stored["vec_id"].to_numpy(), stored["label"].to_numpy()
                for anchor, label, whole, windows in zip(*(asked[c] for c in ("anchor_id", "label", "whole", "windows"))):
                    scores = (x @ np.frombuffer(whole, np.float64)).astype(np.int64)
                    fits = ((own_labels == label) == same_label) & (own_ids != anchor)
                    for w in windows:
                        found = np.flatnonzero(fits & (scores >= w["low"]) & (scores <= w["high"]))
                        best = found[np.lexsort((own_ids[found], -scores[found]))[:k]]
                        out.extend((anchor, w["place"], i, s) for i, s in zip(own_ids[best].tolist(), scores[best].tolist()))
            return pd.DataFrame(out, columns=["anchor_id", "place", "vec_id", "score"], dtype="int64")

        kinds = "anchor_id long, label long, whole binary, norm double, windows array<struct<place:long,low:long,high:long>>"
        routed = written(requests.mapInArrow(route, f"{kinds}, home long, leaf long, part long"), "requests")
        # Requests in order of the leaves they start from, cut into sets of about ``part_rows``; a row per leaf.
        sizes = sorted(routed.select("home", "anchor_id").distinct().groupBy("home").count().collect())
        before = np.cumsum([0] + [n for _, n in sizes]).tolist()
        homes = requests.sparkSession.createDataFrame([(h, n, b) for (h, n), b in zip(sizes, before)], "home long, size long, before long")
        place = F.col("before") + F.pmod(F.xxhash64("anchor_id"), F.col("size"))
        routed = routed.join(F.broadcast(homes), "home").withColumn("set", F.floor(place / self.part_rows))
        counts = self.rows.groupBy("leaf").agg(F.ceil(F.count("*") / self.part_rows).alias("parts"))
        dealt = self.rows.join(counts, "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("long"))
        key = ["leaf", "part", "set"]
        stored = dealt.join(routed.select("leaf", "part", "set").distinct(), ["leaf", "part"]).select(*[F.col(c).alias(c) for c in key], "vec_id", "label", "whole")
        asked = routed.select(*key, "anchor_id", "label", "whole", "windows")
        found = asked.groupBy(*key).cogroup(stored.groupBy(*key)).applyInPandas(compare, "anchor_id long, place long, vec_id long, score long")
        order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
        return written(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "neighbours")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256, part_rows: int = 20_000
) -> DataFrame:
    """For each anchor and each of its nearest rows of one label, the nearest rows of other labels that are not too near.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` picks the anchors
    among them.  Components are multiplied by ``scale`` and rounded down, and a
    score is the inner product.  An anchor's positives are the ``positives``
    largest scores within its label.  A negative's score must be ``low`` to ``high``
    percent of the positive's; the ``negatives`` largest are returned: anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score.  Ties go to the
    smaller vec_id.

    Rows with a null id, label or vector, or with a null or non-finite
    component, take no part; shorter vectors are filled up with zeros.  A row
    with the anchor's own id is never its positive or negative.  An id should
    not repeat: anchors with the same id would be taken for one.
    """
    size = max(vectors.agg(F.max(F.size("embedding"))).first()[0] or 0, 1)
    whole = written(usable(vectors, size, scale), "whole-vectors")
    index = Index(whole, part_rows)
    anchors = whole.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "whole", "norm").dropDuplicates(["anchor_id"])
    window = lambda place, least, most: F.struct(place.cast("long").alias("place"), least.cast("long").alias("low"), most.cast("long").alias("high"))
    everything = F.array(window(F.lit(0), F.lit(LOWEST), F.lit(-LOWEST)))
    near = index.search(anchors.withColumn("windows", everything), positives, same_label=True)
    near = near.select("anchor_id", F.col("rank").cast("long").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    # Whole scores s with low * positive <= 100 * s <= high * positive.
    share = lambda percent: percent * F.col("positive_score") / 100
    least, most = F.ceil(share(low)), F.floor(share(high))
    wanted = near.where(least <= most).groupBy("anchor_id").agg(F.collect_list(window(F.col("place"), least, most)).alias("windows"))
    found = index.search(anchors.join(wanted, "anchor_id"), negatives, same_label=False)
    return found.join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
