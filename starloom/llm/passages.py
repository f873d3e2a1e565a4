"""Removal of passages that an earlier document already has.

A window is ``WINDOW`` consecutive words.  Equal windows are brought together
without moving all text: each window is named by the smallest hash among its
short word runs, and neighbouring windows with one name form a fragment of at
most twice the window.  Equal windows have equal names, so only fragments
whose name occurs in several documents are looked at, and equal fragments
once.  They are dealt by name over shards.  Each shard builds a compressed
FM-index of its fragments and searches all their windows backwards in it,
which finds the words that a document with a smaller id has as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starloom.llm.fm_index import PassageIndex
from starloom.llm.tables import block_pairs, discard, written
from starloom.llm.words import Words, mix, powers, slices

WINDOW = 50
RUN = 8
#: Fragments of one name that a task indexes together; names with more are dealt over pairs of blocks.
BLOCK_FRAGMENTS = 4_000
#: Fragments of one shard, about.
SHARD_FRAGMENTS = 12_000


def fragments(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first window, last window (word places within the text), name and digest of all fragments."""
    n = len(words.hashes)
    empty = np.zeros(0, np.int64)
    if n < WINDOW:
        return empty, empty, empty, empty, empty
    names = np.zeros(n - RUN + 1, np.uint64)
    for k, factor in enumerate(powers(0xA0761D6478BD642F, RUN)):
        names += words.hashes[k : n - RUN + 1 + k] * factor
    names = mix(names)
    wide, size = WINDOW - RUN + 1, 1
    while 2 * size <= wide:
        names, size = np.minimum(names[:-size], names[size:]), 2 * size
    names = np.minimum(names[: n - WINDOW + 1], names[wide - size : wide - size + n - WINDOW + 1])
    owner = np.repeat(np.arange(len(words.counts)), words.counts)[: n - WINDOW + 1]
    valid = words.first[1:][owner] - np.arange(n - WINDOW + 1) >= WINDOW
    place = np.flatnonzero(valid)
    if not len(place):
        return empty, empty, empty, empty, empty
    names, owner = names[place], owner[place]
    new = np.ones(len(place), bool)
    new[1:] = (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])
    run = np.flatnonzero(new)
    inside = np.arange(len(place)) - np.repeat(run, np.diff(np.append(run, len(place))))
    begin = np.flatnonzero(inside % wide == 0)
    end = np.append(begin[1:], len(place)) - 1
    first, last = place[begin], place[end]
    digest = np.zeros(len(begin), np.uint64)
    for k, factor in enumerate(powers(0x9FB21C651E98DF25, wide + WINDOW)):
        at = first + k
        use = at < last + WINDOW
        digest[use] += mix(words.hashes[at[use]]) * factor
    digest = mix(digest + (last - first).astype(np.uint64))
    base = words.first[owner[begin]]
    return owner[begin], first - base, last - base, names[begin].view(np.int64), digest.view(np.int64)


def named_fragments(docs: DataFrame) -> DataFrame:
    """All fragments of rows (doc_id, row, text): where they are, their name and their digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                owner, first, last, name, digest = fragments(Words(part["text"]))
                ids = part.select(["doc_id", "row"]).take(pa.array(owner))
                yield pa.record_batch([*ids.columns, *map(pa.array, (first, last, name, digest))], ["doc_id", "row", "first", "last", "name", "digest"])

    return docs.mapInArrow(run, "doc_id long, row long, first long, last long, name long, digest long")


def cut_fragments(docs: DataFrame) -> DataFrame:
    """The word hashes of the ``asked`` fragments of rows (doc_id, text, asked): doc_id, name, digest, words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, out = Words(part["text"]), []
                hashes = words.hashes.view(np.int64)
                for k, (doc_id, asked) in enumerate(zip(part["doc_id"].to_pylist(), part["asked"].to_pylist())):
                    own = hashes[words.first[k] : words.first[k + 1]]
                    out += [(doc_id, x["name"], x["digest"], own[x["first"] : x["last"] + WINDOW]) for x in asked]
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), kinds)], ["doc_id", "name", "digest", "words"])

    return docs.mapInArrow(run, "doc_id long, name long, digest long, words array<long>")


def search_shard(group: pd.DataFrame) -> pd.DataFrame:
    """Spans of a shard's fragments that occur with a smaller doc_id, as word places within the fragment."""
    sizes = group["words"].map(len).to_numpy(np.int64)
    index = PassageIndex(np.concatenate(group["words"].to_list()), sizes, group["doc_id"].to_numpy())
    begin, end = index.covered(WINDOW)
    which = np.searchsorted(index.first, begin, "right") - 1
    found = group[["name", "digest"]].iloc[which]
    return found.assign(begin=begin - index.first[which], end=end - index.first[which])


def repeats(docs: DataFrame) -> DataFrame:
    """doc_id, row and ``gone``, the spans of words to remove, for those rows of ``docs`` (doc_id, row, text) that have any."""
    every = written(named_fragments(docs.where("doc_id is not null")), "fragments")
    names = every.groupBy("name").agg(F.min("doc_id").alias("_a"), F.max("doc_id").alias("_b")).where("_a < _b").select("name")
    shared = written(every.join(names, "name"), "fragments")
    discard(every)
    carriers = shared.groupBy("name", "digest").agg(F.min(F.struct("doc_id", "row", "first")).alias("carrier"))
    spots = written(shared.join(carriers, ["name", "digest"]), "fragments")
    discard(shared)
    own = spots.where(F.col("carrier") == F.struct("doc_id", "row", "first")).dropDuplicates(["name", "digest"])
    asked = own.groupBy("doc_id", "row").agg(F.collect_list(F.struct("name", "digest", "first", "last")).alias("asked"))
    # Repeated rows have equal texts: one of them is enough.
    texts = docs.join(asked, ["doc_id", "row"]).dropDuplicates(["doc_id", "row"]).select("doc_id", "text", "asked")
    cuts = written(cut_fragments(texts), "cuts")
    dealt = block_pairs(cuts, "name", "digest", BLOCK_FRAGMENTS)
    shards = max(1, cuts.count() // SHARD_FRAGMENTS)
    shard = F.pmod(F.xxhash64("name", "blocks"), F.lit(shards))
    kinds = "name long, digest long, begin long, end long"
    found = written(dealt.select("doc_id", "name", "digest", "words", shard.alias("shard")).groupBy("shard").applyInPandas(search_shard, kinds), "repeats")
    discard(cuts)
    # A later copy of a whole fragment goes entirely; the first document with it loses what yet earlier ones have.
    copies = spots.where("doc_id > carrier.doc_id").select("doc_id", "row", F.col("first").alias("begin"), (F.col("last") + WINDOW).alias("end"))
    firsts = spots.where("doc_id = carrier.doc_id").join(found, ["name", "digest"])
    firsts = firsts.select("doc_id", "row", (F.col("first") + F.col("begin")).alias("begin"), (F.col("first") + F.col("end")).alias("end"))
    gone = written(copies.unionByName(firsts).groupBy("doc_id", "row").agg(F.collect_set(F.struct("begin", "end")).alias("gone")), "spans")
    discard(spots, found)
    return gone


def marks(spans: list[dict] | None, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a span."""
    gone = np.zeros(size, bool)
    for span in spans or []:
        gone[span["begin"] : span["end"]] = True
    return gone


def with_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` as doc_id, text, gone and ``rest``, a struct of all columns but the text."""
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("row"), "text", rest)
    # ``row`` tells rows with one doc_id and different texts apart.
    return keyed.join(repeats(keyed.drop("rest")), ["doc_id", "row"], "left").select("doc_id", "text", "gone", "rest")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_removed and kept_sha256, the digest of the words that stay.

    A word goes if a window over it also starts in a document with a smaller
    doc_id; all windows are judged on the texts as given.  A null or blank text
    has no words, and texts shorter than a window lose nothing.  Rows with a
    null doc_id stay whole and are not compared; repeated rows get equal results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, removed, digests = Words(part["text"]), [], []
                for k, spans in enumerate(part["gone"].to_pylist()):
                    a, b = words.first[k], words.first[k + 1]
                    gone = marks(spans, int(b - a))
                    removed.append(int(gone.sum()))
                    kept = zip(words.starts[a:b][~gone].tolist(), words.ends[a:b][~gone].tolist())
                    digests.append(hashlib.sha256(b" ".join(words.data[x:y].tobytes() for x, y in kept)).hexdigest())
                columns = [part["doc_id"], pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests)]
                yield pa.record_batch(columns, ["doc_id", "n_words", "n_removed", "kept_sha256"])

    found = with_repeats(docs.select("doc_id", "text")).drop("rest")
    return found.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; the white space before a removed word goes with it.

    Other rows, and all other columns, stay as they are.
    """

    def cut(words: Words, k: int, spans: list[dict]) -> str:
        a, b = words.first[k], words.first[k + 1]
        before = np.concatenate(([words.text_offsets[k]], words.ends[a:b]))
        stays = ~marks(spans, int(b - a))
        kept = [words.data[x:y].tobytes() for x, y in zip(before[:-1][stays].tolist(), words.ends[a:b][stays].tolist())]
        return (b"".join(kept) + words.data[before[-1] : words.text_offsets[k + 1]].tobytes()).decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, spans = part["text"].to_pylist(), part["gone"].to_pylist()
                open_ = [k for k, s in enumerate(spans) if s]
                words = Words(part["text"].take(pa.array(open_, pa.int64())))
                for n, k in enumerate(open_):
                    texts[k] = cut(words, n, spans[k])
                yield pa.record_batch([pa.array(texts, pa.string()), part["rest"]], ["text", "rest"])

    found = with_repeats(docs)
    kinds = StructType([StructField("text", StringType()), found.schema["rest"]])
    return found.mapInArrow(run, kinds).select(*["text" if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns])
