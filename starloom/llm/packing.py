"""Packing of tokenized documents into sequences of bounded length.

Pieces are dealt at random into blocks of bounded size, and each block is
packed by a grouping genetic algorithm.  A candidate solution is a grouping
of pieces into sequences.  Crossover injects whole well-filled sequences of
one parent into the other, drops the sequences that now hold a piece twice,
and puts the displaced pieces back by best fit.  Several islands evolve each
block side by side as separate tasks; between eras every island receives its
neighbour's best grouping.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.bpe import tokenizer
from starloom.llm.tables import written
from starloom.llm.words import slices


def document_pieces(docs: DataFrame, tokenizer_path: str, most_tokens: int, end_token: int) -> DataFrame:
    """Tokenize each text, end it with ``end_token`` and cut it into pieces of at most ``most_tokens``.

    Returns doc_id, ``piece`` from 0, ``start`` (tokens before the piece), ``length``
    and ``ids_crc32`` of the piece's ids.  A null text counts as empty and gives the end token alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(tokenizer_path)
        last = np.array([end_token], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch, "text", 700_000):
                ids, offsets = bpe.encode(part["text"].to_pylist())
                rows = []
                for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    data = ids[a:b].astype("<u4").tobytes() + last
                    for k, at in enumerate(range(0, len(data), 4 * most_tokens)):
                        own = data[at : at + 4 * most_tokens]
                        rows.append((row, k, at // 4, len(own) // 4, zlib.crc32(own)))
                row, piece, start, length, crc = map(list, zip(*rows)) if rows else ([],) * 5
                yield pa.record_batch(
                    {
                        "doc_id": part["doc_id"].take(pa.array(row, pa.int64())),
                        "piece": pa.array(piece, pa.int32()),
                        "start": pa.array(start, pa.int64()),
                        "length": pa.array(length, pa.int64()),
                        "ids_crc32": pa.array(crc, pa.int64()),
                    }
                )

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


class Groupings:
    """Groupings of one block's pieces into sequences that hold at most ``room``."""

    def __init__(self, sizes: np.ndarray, room: int, seed: int):
        self.sizes, self.room = sizes, room
        self.random = np.random.default_rng(seed)
        self.least = -(-int(sizes.sum()) // room)

    def best_fit(self, groups: np.ndarray, loads: list[int], pieces: np.ndarray) -> np.ndarray:
        """Put ``pieces`` in the given order each where the least room stays, opening new sequences as needed."""
        free = sorted((self.room - load, g) for g, load in enumerate(loads) if load < self.room)
        opened = len(loads)
        for piece, size in zip(pieces.tolist(), self.sizes[pieces].tolist()):
            at = bisect_left(free, (size, -1))
            if at < len(free):
                left, g = free.pop(at)
            else:
                left, g, opened = self.room, opened, opened + 1
            groups[piece] = g
            if left > size:
                insort(free, (left - size, g))
        return groups

    def fresh(self, noise: float) -> np.ndarray:
        """Best fit of all pieces, largest first, with sizes blurred by ``noise``."""
        order = np.argsort(-self.sizes * (1 + noise * self.random.random(len(self.sizes))), kind="stable")
        return self.best_fit(np.zeros(len(self.sizes), np.int64), [], order)

    def loads(self, groups: np.ndarray) -> np.ndarray:
        return np.bincount(groups, self.sizes, minlength=int(groups.max()) + 1).astype(np.int64)

    def value(self, groups: np.ndarray) -> tuple[int, float]:
        """Lower is better: the number of sequences, then how evenly their room is spread."""
        loads = self.loads(groups)
        return len(loads), -float(((loads / self.room) ** 2).sum())

    def cross(self, into: np.ndarray, source: np.ndarray) -> np.ndarray:
        """``into`` with some of the fullest sequences of ``source`` injected whole."""
        fill = self.loads(source)
        full = np.flatnonzero(fill >= np.quantile(fill, 0.5))
        chosen = np.zeros(len(fill), bool)
        chosen[self.random.choice(full, max(1, len(full) // 8), replace=False)] = True
        injected = chosen[source]
        broken = np.zeros(int(into.max()) + 1, bool)
        broken[into[injected]] = True
        displaced = np.flatnonzero(broken[into] & ~injected)
        keep = ~broken[into]
        child = np.full(len(into), -1)
        names = np.cumsum(~broken) - 1
        child[keep] = names[into[keep]]
        taken = np.cumsum(chosen) - 1 + int((~broken).sum())
        child[injected] = taken[source[injected]]
        placed = child >= 0
        count = int((~broken).sum() + chosen.sum())
        loads = np.bincount(child[placed], self.sizes[placed], minlength=count).astype(np.int64)
        order = displaced[np.argsort(-self.sizes[displaced], kind="stable")]
        return self.best_fit(child, loads.tolist(), order)

    def evolve(self, settlers: list[np.ndarray], people: int, generations: int) -> np.ndarray:
        """The best grouping after some generations; stops once no fewer sequences are possible."""
        living = settlers + [self.fresh(0.3 * k) for k in range(people - len(settlers))]
        ranked = sorted(((self.value(g), k) for k, g in enumerate(living)))
        for _ in range(generations):
            if ranked[0][0][0] <= self.least:
                break
            a, b = self.random.choice(len(living), 2, replace=False)
            child = self.cross(living[a], living[b])
            worst, place = ranked[-1]
            if (value := self.value(child)) < worst:
                living[place] = child
                ranked = sorted([*ranked[:-1], (value, place)])
        return living[ranked[0][1]]


def pack(
    pieces: DataFrame,
    room: int,
    block_size: int = 6000,
    islands: int = 2,
    eras: int = 2,
    people: int = 4,
    generations: int = 24,
) -> DataFrame:
    """Place every row of ``pieces`` in a sequence of at most ``room``, by its ``length`` (1 to ``room``).

    Returns the rows with ``sequence_id`` and ``offset``: the place in the
    sequence, gapless from 0.  No row is dropped or cut; repeated rows are
    packed each for themselves, and an empty table gives an empty one.  Blocks
    hold about ``block_size`` rows whatever the table's size, so a task's
    memory is bounded and each block wastes less than one sequence beyond what
    its pieces force.
    """
    rows = written(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    blocks = max(1, -(-rows.count() // block_size))
    block = F.pmod(F.xxhash64("_row"), F.lit(blocks)).alias("block")
    plans = rows.select("_row", block, "length", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"))
    plans = plans.withColumns({"own": F.lit(None).cast("int"), "incoming": F.lit(None).cast("int")})

    def era(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_row", ignore_index=True)
        seed = int(group["block"].iloc[0]) * islands + int(group["island"].iloc[0])
        work = Groupings(group["length"].to_numpy(np.int64), room, seed)
        settlers = [group[c].to_numpy(np.int64) for c in ("own", "incoming") if group[c].notna().all()]
        best = work.evolve(settlers, people, generations)
        order = np.argsort(best, kind="stable")
        before = np.cumsum(work.sizes[order]) - work.sizes[order]
        first = np.flatnonzero(np.diff(best[order], prepend=-1))
        offset = np.zeros(len(best), np.int64)
        offset[order] = before - np.repeat(before[first], np.diff([*first, len(best)]))
        count, spread = work.value(best)
        kept = group[["_row", "block", "length", "island"]]
        return kept.assign(bin=best.astype(np.int32), offset=offset, bins=count, spread=spread)

    kinds = "_row long, block long, length long, island int, bin int, offset long, bins long, spread double"
    for k in range(eras):
        found = written(plans.groupBy("block", "island").applyInPandas(era, kinds), "packing-era")
        if k + 1 < eras:
            elite = found.groupBy("_row", "block", "length").agg(
                F.array_sort(F.collect_list(F.struct("island", "bin"))).alias("plans")
            )
            each = elite.select("_row", "block", "length", F.explode("plans").alias("mine"), "plans")
            neighbour = F.get("plans", F.pmod(F.col("mine.island") + 1, F.lit(islands)))
            plans = each.select(
                "_row", "block", "length", "mine.island", F.col("mine.bin").alias("own"), neighbour["bin"].alias("incoming")
            )
    best = found.groupBy("block").agg(F.min(F.struct("bins", "spread", "island")).alias("best"))
    chosen = found.join(best.select("block", "best.island"), ["block", "island"]).select(
        "_row", (F.col("block") * F.lit(1 << 32) + F.col("bin")).alias("sequence_id"), "offset"
    )
    return rows.join(chosen, "_row").drop("_row")


def pack_documents(docs: DataFrame, tokenizer_path: str, room: int = 4096, end_token: int = 1) -> DataFrame:
    """Tokenize whole documents and pack them into as few sequences of ``room`` tokens as it can."""
    return pack(document_pieces(docs, tokenizer_path, room, end_token), room)
