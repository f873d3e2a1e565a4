"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

A document is the multiset of its runs of five words.  Its signature follows
BagMinHash: every shingle starts Poisson processes over dyadic ranges of the
discretised weight axis, each point falls on a register at some time, counts
only if it lies below the shingle's multiplicity, and every register keeps
its earliest time.  Two registers agree with the probability of the weighted
Jaccard similarity.  Processes stop at a time by which all registers of a
document are almost surely filled, so most shingles draw one number only.

Documents that agree in a whole band of registers are candidates, and the
overlap of their multisets is then counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.components import components
from starloom.llm.tables import block_pairs, discard, written
from starloom.llm.words import Words, mix, powers, slices

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 20, 5
_C = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def uniform(h: np.ndarray) -> np.ndarray:
    """Hashes as numbers above 0, up to 1."""
    return ((h >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: the shingle, its text's number and its multiplicity, ordered by text."""
    hashes, owners = Words(texts).shingles(SHINGLE_WORDS)
    keys, counts = np.unique((owners.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)), return_counts=True)
    return keys & np.uint64((1 << 44) - 1), (keys >> np.uint64(44)).astype(np.int64), counts


def signatures(shingles: np.ndarray, owners: np.ndarray, weights: np.ndarray, texts: int, size: int) -> np.ndarray:
    """A row of ``size`` registers for each text; a text without shingles keeps infinite ones."""
    found = np.full((texts, size), np.inf)
    total = np.bincount(owners, weights, texts)
    horizon = (np.log(size) + 4) / np.maximum(total, 1)
    open_ = total > 0
    while open_.any():
        top = int(weights.max()).bit_length()
        for level in range(top + 1):
            low, width = (0, 1) if level == 0 else (1 << (level - 1), 1 << (level - 1))
            mine = open_[owners] & (weights > low)
            e, o, w = shingles[mine], owners[mine], weights[mine]
            time, step = np.zeros(len(e)), 0
            while len(e):
                draw = (level * int(_C[1]) + (step + 1) * int(_C[2])) % 2**64
                h = mix(e * _C[0] + np.uint64(draw))
                time = time - np.log(uniform(h)) / (size * width)
                early = time < horizon[o]
                e, o, w, time, h = e[early], o[early], w[early], time[early], h[early]
                spot = mix(h + _C[0])
                counts = low + width * uniform(mix(h + _C[1])) <= w
                np.minimum.at(found, (o[counts], (spot % np.uint64(size)).astype(np.int64)[counts]), time[counts])
                step += 1
        open_ &= np.isinf(found).any(1)
        horizon = horizon * 2
    return found


def band_keys(found: np.ndarray) -> np.ndarray:
    """One key for each text and band: equal only if all registers of the band are."""
    bits = found.view(np.uint64).reshape(len(found), BANDS, BAND_ROWS)
    return mix((mix(bits) * powers(0x9FB21C651E98DF25, BAND_ROWS)).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * _C[0])


def signed(docs: DataFrame) -> DataFrame:
    """doc_id, ``row``, ``bag`` (a 128-bit digest of the shingle multiset, null without words) and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n = part.num_rows
                shingles, owners, weights = bags(part["text"])
                keys = band_keys(signatures(shingles, owners, weights, n, BANDS * BAND_ROWS)).view(np.int64)
                digest = np.zeros((n, 2), np.uint64)
                for k in (0, 1):
                    np.add.at(digest[:, k], owners, mix(shingles * _C[k] + weights.astype(np.uint64) * _C[2]))
                full = np.bincount(owners, minlength=n) > 0
                yield pa.record_batch(
                    {
                        "doc_id": part["doc_id"],
                        "row": part["row"],
                        "bag": pa.array([d.tobytes() if f else None for d, f in zip(digest, full)], pa.binary()),
                        "bands": pa.array([list(k) if f else [] for k, f in zip(keys, full)], pa.list_(pa.int64())),
                    }
                )

    return docs.select("doc_id", "row", "text").mapInArrow(run, "doc_id long, row long, bag binary, bands array<long>")


def occurrences(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, leads, leaders) with ``items`` for the text: its shingles, further copies of one renumbered.

    Two multisets overlap in as many shingles as these plain sets have in
    common.  Items are 32-bit hashes, half the size of the shingles' own: two
    texts of n words then seem to share about n * n / 2**32 items too many.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, owners, weights = bags(part["text"])
                first = np.cumsum(weights) - weights
                copy = np.arange(int(weights.sum())) - np.repeat(first, weights)
                items = np.repeat(shingles, weights)
                items = np.where(copy > 0, mix(items + copy.astype(np.uint64) * _C[1]), items).astype(np.uint32).view(np.int32)
                sizes = np.bincount(owners, weights, part.num_rows).astype(np.int32)
                lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes, dtype=np.int32))), pa.array(items))
                yield pa.record_batch([part["doc_id"], part["leads"], part["leaders"], lists], ["doc_id", "leads", "leaders", "items"])

    return docs.select("doc_id", "text", "leads", "leaders").mapInArrow(run, "doc_id long, leads boolean, leaders array<long>, items array<int>")


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of occurrences."""
    small, large = (a, b) if len(a) < len(b) else (b, a)
    if not len(small):
        return 0.0
    both = np.sort(np.concatenate((small, large)))
    common = int((both[1:] == both[:-1]).sum())
    return common / (len(both) - common)


def leader_similarities(items: DataFrame) -> DataFrame:
    """Rows (id, b, similarity) for all texts and their ``leaders`` b."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [batch[c] for c in ("left", "right")]
            found = [similarity(*(s[k].values.to_numpy(zero_copy_only=False) for s in sides)) for k in range(batch.num_rows)]
            yield pa.record_batch([batch["id"], batch["b"], pa.array(found, pa.float64())], ["id", "b", "similarity"])

    left = items.select(F.col("doc_id").alias("id"), F.explode("leaders").alias("b"), F.col("items").alias("left"))
    right = items.where("leads").select(F.col("doc_id").alias("b"), F.col("items").alias("right"))
    return left.join(right, "b").select("id", "b", "left", "right").mapInArrow(run, "id long, b long, similarity double")


def undecided(placed: DataFrame, threshold: float) -> DataFrame:
    """Rows (group, id, component_id) of texts that may still be linked to one of another component.

    ``placed`` has band, id, component_id and the similarity to the band's
    leader.  One minus similarity is a distance, so two texts can only be
    linked if their distances from the leader differ by at most one minus
    ``threshold``: they lie in one ring around the leader or in neighbouring
    ones.  A group is a pair of neighbouring rings.
    """
    ring = F.floor((1 - F.col("similarity")) / (1.01 * (1 - threshold) + 1e-6))
    rings = placed.withColumn("ring", F.explode(F.array(ring, ring + 1)))
    rings = rings.select(F.xxhash64("band", "ring").alias("group"), "id", "component_id")
    mixed = rings.groupBy("group").agg(F.min("component_id").alias("_a"), F.max("component_id").alias("_b")).where("_a < _b")
    return rings.join(mixed.select("group"), "group")


def group_links(group: pd.DataFrame, threshold: float) -> list[tuple[int, int]]:
    """Links between texts of different components; linked components count as one from then on."""
    out = []
    component, ids, lists = group["component_id"].to_numpy().copy(), group["id"].tolist(), group["items"].tolist()
    sizes, block = np.array([len(x) for x in lists]), group["block"].to_numpy()
    # Rows of one block meet in that block's own group.
    within = group["first"].iloc[0] == group["second"].iloc[0]
    for i in range(1, len(ids)):
        size = np.minimum(sizes[:i], sizes[i]) >= threshold * np.maximum(sizes[:i], sizes[i])
        for j in np.flatnonzero(size & (component[:i] != component[i]) & (within | (block[:i] != block[i]))):
            if component[i] != component[j] and similarity(lists[i], lists[j]) >= threshold:
                out.append((ids[i], ids[j]))
                component[component == component[j]] = component[i]
    return out


def links_across(rows: DataFrame, items: DataFrame, threshold: float, block_size: int = 400) -> DataFrame:
    """Links between rows (group, id, component_id) of one group whose components differ so far.

    Most groups are tiny, so a task takes several of them at once.
    """

    def run(shard: pd.DataFrame) -> pd.DataFrame:
        out = [link for _, group in shard.groupby(["group", "first", "second"]) for link in group_links(group, threshold)]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    dealt = block_pairs(rows, "group", "id", block_size).select("group", "id", "component_id", "block", "blocks.*")
    shards = 1 + dealt.count() // (2 * block_size)
    shard = F.pmod(F.xxhash64("group", "first", "second"), F.lit(shards)).alias("shard")
    whole = dealt.join(items.select(F.col("doc_id").alias("id"), "items"), "id").select("*", shard)
    return whole.groupBy("shard").applyInPandas(run, "a long, b long")


def grouped(docs: DataFrame, threshold: float) -> DataFrame:
    """Rows (doc_id, row, component_id, kept) for all rows of ``docs`` (doc_id, row, text).

    Equal texts are merged before anything is compared, and each is known by a
    number of its own, since a doc_id may have several texts.  The smallest
    number of a band leads it, and each text is first compared with its leaders
    only; what after that lies in different groups of one band is compared pair
    by pair, in blocks, where its distances from the leader allow a link.
    """
    rows = written(signed(docs).withColumn("number", F.monotonically_increasing_id()), "signatures")
    texts = rows.where("bag is not null and doc_id is not null")
    entries = written(
        texts.select(F.explode("bands").alias("band"), "bag", "number").groupBy("band", "bag").agg(F.min("number").alias("id")), "bands"
    )
    leaders = entries.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("_last")).where("b < _last").drop("_last")
    shared = written(entries.join(leaders, "band").select("band", "id", "b"), "candidates")
    discard(entries)
    # A text has at most one leader for each of its bands.
    led = F.col("id") > F.col("b")
    involved = shared.groupBy("id").agg(F.bool_or(~led).alias("leads"), F.collect_set(F.when(led, F.col("b"))).alias("leaders"))
    involved = involved.join(rows.select(F.col("number").alias("id"), "doc_id", "row"), "id")
    # Repeated rows go before the texts become shingles, while the join still has them side by side.
    texts_involved = docs.join(involved, ["doc_id", "row"]).dropDuplicates(["doc_id", "row"])
    items = written(occurrences(texts_involved.select(F.col("id").alias("doc_id"), "text", "leads", "leaders")), "shingles")
    compared = written(leader_similarities(items), "similarities")
    links = compared.where(F.col("similarity") >= threshold).select(F.col("id").alias("a"), "b")
    groups = components(links)
    placed = shared.join(groups, "id", "left").join(compared, ["id", "b"], "left")
    placed = placed.select("band", "id", F.coalesce("component_id", "id").alias("component_id"), F.coalesce("similarity", F.lit(1.0)).alias("similarity"))
    open_ = written(undecided(placed, threshold), "undecided")
    more = written(links_across(open_, items, threshold), "links")
    if not more.isEmpty():
        groups = components(links.unionByName(more))
    # The first row of each text, and of each group the first of those.
    first = texts.groupBy("bag").agg(F.min("number").alias("id"), F.min(F.struct("doc_id", "number")).alias("first"))
    named = written(first.join(groups, "id", "left").select("bag", "first", F.coalesce("component_id", "id").alias("group")), "groups")
    discard(shared, items, compared, open_, more)
    heads = named.groupBy("group").agg(F.min("first").alias("head"))
    found = rows.join(named.join(heads, "group").select("bag", "head"), "bag", "left")
    # Rows without an id or without words stand alone.
    alone = F.col("doc_id").isNull() | F.col("head").isNull()
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("head.doc_id"))
    return found.select("doc_id", "row", component.alias("component_id"), (alone | (F.col("number") == F.col("head.number"))).alias("kept"))


def with_rows(docs: DataFrame) -> DataFrame:
    """doc_id, ``row`` and text of ``docs``; ``row`` tells rows with one doc_id and different texts apart."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("row"), "text")


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Group documents that are linked by similarities of ``threshold`` or more.

    Returns one row per row of ``docs``: doc_id, ``component_id`` (the smallest
    doc_id of its group) and ``kept``, true for one row of each group, which has
    that doc_id.  A text of fewer than five words is one shingle.  Null, empty
    and blank texts resemble nothing and are kept.  Rows with a null doc_id have
    no group and are kept; rows that share a doc_id are judged each by its text.
    """
    return grouped(with_rows(docs), threshold).drop("row")


def without_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, one of each group, with all columns."""
    found = written(grouped(with_rows(docs), threshold).where("doc_id is not null"), "verdicts")
    text_of = (F.col("doc_id").alias("id"), F.col("row").alias("text_row"))
    gone = found.where("not kept").select(*text_of).distinct()
    # The rows travel as one column, so their own columns may have any names.
    keyed = docs.select(F.struct(*docs.columns).alias("whole"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_row"))
    whole = keyed.join(gone, ["id", "text_row"], "left_anti")
    # Where the kept row of a group is repeated, its copies are gone, and one row has to stay.
    heads = found.where("kept").select(*text_of).join(gone, ["id", "text_row"], "left_semi")
    if not heads.isEmpty():
        whole = whole.unionByName(keyed.join(heads, ["id", "text_row"], "left_semi").dropDuplicates(["id", "text_row"]))
    return whole.select("whole.*")
