"""Which tokens of two tokenizers stand for the same bytes, and how often, over a whole corpus.

Both tokenizers cut the same bytes of a text, so every stretch between two
neighbouring cuts lies in one token of each, and links these two.  The index
is inverted: for each pair of token ids it holds bitmaps of the documents that
link the pair.  How often a document does so is a binary number whose digits
lie in bitmaps of their own, one plane for each digit.  Counting bits gives the
pair's documents and links; going through the bitmaps again with those counts
gives each document its scores.

Neither tokenizer joins words, so each different word is aligned once and its
result is used wherever the word occurs.

Documents are numbered in chunks, so a bitmap is never longer than a chunk and
a pair that all documents share is spread over as many rows as there are chunks.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starloom.llm.bpe import byte_characters
from starloom.llm.tables import written
from starloom.llm.words import slices

#: How byte-level BPE files cut text into words: the split pattern of their pre-tokenizer.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Documents in a chunk at most, and the bytes of a full bitmap of them.
CHUNK = 4096
FULL = CHUNK // 8
#: Pairs of one chunk's documents after which the chunk ends; bounds a task's memory.
CHUNK_PAIRS = 3_000_000
#: Units whose alignment a Python worker remembers before it starts anew; bounds memory, not results.
REMEMBERED_UNITS = 300_000

STATISTICS = ["n_a", "n_b", "n_groups", "n_links"]
POSTING = {"a": pa.int32(), "b": pa.int32(), "plane": pa.int32(), "documents": pa.int64(), "links": pa.int64(), "bitmap": pa.binary()}
ENTRY = {"doc_id": pa.int64(), "position": pa.int32(), **{c: pa.int64() for c in STATISTICS}, "groups_sha256": pa.string()}
SCHEMA = pa.schema({"chunk": pa.int64(), **ENTRY, **POSTING})


def units(text: str) -> list[str]:
    """``text`` cut at each space that follows a character other than white space and is not the last; these spaces are left out.

    Tokens never reach over such a place, so equal units have equal tokens.
    """
    words = text.split(" ")
    if words == text.split() and "\u180e" not in text:
        return words
    whole = [w != "" and not w[-1].isspace() and w[-1] != "\u180e" for w in words]
    if not words[-1] and len(words) > 1:
        whole[-2] = False
    if all(whole[:-1]):
        return words
    ends = [k + 1 for k, w in enumerate(whole[:-1]) if w] + [len(words)]
    return [" ".join(words[x:y]) for x, y in zip([0, *ends], ends)]


def written_groups(ids: np.ndarray, marks: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids as decimal numbers, each followed by its mark, and where each one ends."""
    powers = 10 ** np.arange(len(str(int(ids.max(initial=0)))))[::-1]
    signs = np.column_stack((ids[:, None] // powers % 10 + 48, marks)).astype(np.uint8)
    shown = np.column_stack((ids[:, None] >= powers, np.ones(len(ids), bool)))
    shown[:, -2] = True
    return signs[shown].tobytes(), np.cumsum(shown.sum(1))


class Aligner:
    """Two tokenizers, the bytes that each of their tokens stands for, and the alignments of the units met so far."""

    def __init__(self, path_a: str, path_b: str):
        with open(path_a, encoding="utf-8") as f:
            spec = json.load(f)
        value = {c: k for k, c in enumerate(byte_characters())}
        special = {t["content"] for t in spec["added_tokens"]}
        tokens = {i: bytes(value[c] for c in t) for t, i in spec["model"]["vocab"].items() if t not in special}
        self.bytes_a = [tokens.get(k, b"") for k in range(max(tokens) + 1)]
        # Ids are in the order of the merges, so they serve as ranks.
        self.a = tiktoken.Encoding("a", pat_str=WORD_PATTERN, mergeable_ranks={t: i for i, t in tokens.items()}, special_tokens={})
        self.b = SentencePieceProcessor(model_file=path_b)
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"{path_b} has tokens of several words")
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        self.size_a, self.size_b = (np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b))
        self.forget()

    def forget(self) -> None:
        """Drop all remembered units."""
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        #: Per unit: whether it is encoded without loss, and its tokens, groups and links.
        self.statistics = np.zeros((5, 0), np.int64)
        #: The links of all units in a row.
        self.pairs = np.zeros(0, np.int64)

    def learn(self, new: list[str]) -> None:
        """Align units and remember the result."""
        # Units are encoded side by side; those that end in white space, and those of which some bytes change, one by one.
        plain = [u for u in new if u and not u[-1].isspace()]
        rest = [plain[k : k + 200] for k in range(0, len(plain), 200)] + [[u] for u in new if not u or u[-1].isspace()]
        a, b, fitting, lossy = [], [], [], []
        while rest:
            blocks, rest = rest, []
            lines = [" ".join(block) for block in blocks]
            for block, line, own_b in zip(blocks, lines, self.b.encode(lines, num_threads=1)):
                own_a = self.a.encode_ordinary(f" {line}")
                if b"".join([self.bytes_a[i] for i in own_a]) == f" {line}".encode() == b"".join([self.bytes_b[i] for i in own_b]):
                    a.append(own_a), b.append(own_b), fitting.extend(block)
                elif len(block) > 1:
                    rest += [[u] for u in block]
                else:
                    lossy += block
        new = fitting + lossy
        unit_ends = np.cumsum([len(u.encode()) + 1 for u in fitting] + [0] * len(lossy))
        a, b = (np.array([i for own in side for i in own], np.int64) for side in (a, b))
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        shared, cuts = np.intersect1d(end_a, end_b, assume_unique=True), np.union1d(end_a, end_b)
        count = lambda ends: np.bincount(np.searchsorted(unit_ends, ends), minlength=len(new))
        statistics = np.stack([np.diff(unit_ends, prepend=0) > 0, *[count(x) for x in (end_a, end_b, shared, cuts)]])
        # Tokens in the order in which they are written: by group, those of the first tokenizer before the others.
        group_a, group_b = np.searchsorted(shared, end_a), np.searchsorted(shared, end_b)
        order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
        last_a, last_b = (np.diff(g, append=-1) != 0 for g in (group_a, group_b))
        marks = np.concatenate((np.where(last_a, ord("|"), ord(",")), np.where(last_b, ord(";"), ord(","))))
        line, ends = written_groups(np.concatenate((a, b))[order], marks[order])
        stops = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(statistics[1] + statistics[2])))].tolist()
        text = line.decode()
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.groups += [text[x : max(x, y - 1)] for x, y in zip(stops, stops[1:])]
        self.statistics = np.concatenate((self.statistics, statistics), 1)
        links = a[np.searchsorted(end_a, cuts)] << 16 | b[np.searchsorted(end_b, cuts)]
        self.pairs = np.concatenate((self.pairs, links))

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Statistics and digest of the groups of each text; then for each link its text and its pair (a * 2**16 + b)."""
        cut = [units(t) if t else [] for t in texts]
        flat = [u for own in cut for u in own]
        if len(self.known) > REMEMBERED_UNITS:
            self.forget()
        new = list(set(flat) - self.known.keys())
        if new:
            self.learn(new)
        unit = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))
        stops = np.concatenate(([0], np.cumsum([len(own) for own in cut]))).astype(np.int64)
        sums = np.zeros((5, len(flat) + 1), np.int64)
        np.cumsum(self.statistics[:, unit], axis=1, out=sums[:, 1:])
        found = np.diff(sums[:, stops])
        # A text that a tokenizer changes in one place has no tokens at all.
        fits = found[0] == np.diff(stops)
        digests = []
        for x, y, whole in zip(stops[:-1].tolist(), stops[1:].tolist(), fits):
            line = ";".join([self.groups[k] for k in unit[x:y].tolist()]) if whole else ""
            digests.append(hashlib.sha256(line.encode()).hexdigest() if line else "")
        owner = np.repeat(np.arange(len(texts)), np.diff(stops))
        unit, owner = unit[fits[owner]], owner[fits[owner]]
        size = self.statistics[4, unit]
        begin = (np.cumsum(self.statistics[4]) - self.statistics[4])[unit]
        before = np.cumsum(size) - size
        link = np.repeat(begin - before, size) + np.arange(int(size.sum()))
        return found[1:] * fits, digests, np.repeat(owner, size), self.pairs[link]


@lru_cache(1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """The aligner of two files, kept by the Python worker."""
    return Aligner(path_a, path_b)


def posting_rows(chunk: int, keys: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Bitmaps of one chunk: ``keys`` are pair * CHUNK + document in order, ``times`` how often the document links the pair.

    A bitmap with few bits is stored as the list of their places, two bytes each.
    """
    for plane in range(int(times.max(initial=0)).bit_length()):
        here = times >> plane & 1 > 0
        pairs, place = np.divmod(keys[here], CHUNK)
        # A document counts in the lowest of its planes only, so that the planes together count it once.
        new = times[here] & ((1 << plane) - 1) == 0
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        sizes = np.diff(first, append=len(pairs))
        documents = np.add.reduceat(new.astype(np.int64), first)
        dense = 2 * sizes >= FULL
        row = np.repeat(np.arange(len(first)), sizes)
        bits = np.zeros((int(dense.sum()), CHUNK), bool)
        full = dense[row]
        bits[(np.cumsum(dense) - 1)[row[full]], place[full]] = True
        for chosen, data, width in ((~dense, place[~full].astype("<u2"), 2 * sizes[~dense]), (dense, np.packbits(bits, axis=1), np.full(len(bits), FULL))):
            offsets = np.concatenate(([0], np.cumsum(width))).astype(np.int32)
            bitmap = pa.Array.from_buffers(pa.binary(), len(width), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])
            pair = pairs[first][chosen]
            yield rows_of(chunk, a=pair >> 16, b=pair & 0xFFFF, plane=np.full(len(pair), plane), documents=documents[chosen], links=sizes[chosen] << plane, bitmap=bitmap)


def rows_of(chunk: int, **columns) -> pa.RecordBatch:
    """Rows of the index with these columns, all others null."""
    size = len(next(iter(columns.values())))
    columns["chunk"] = np.full(size, chunk)
    arrays = [pa.array(columns[f.name]).cast(f.type) if f.name in columns else pa.nulls(size, f.type) for f in SCHEMA]
    return pa.record_batch(arrays, schema=SCHEMA)


def pair_index(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """The written index of all texts: a row for each document, and one for each bitmap (where ``a`` is not null)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = aligner(path_a, path_b)
        chunk, position, held = TaskContext.get().partitionId() << 32, 0, []

        def postings() -> Iterator[pa.RecordBatch]:
            keys, times = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(keys, kind="stable")
            yield from posting_rows(chunk, keys[order], times[order])

        for batch in batches:
            for part in (p.slice(k, 1000) for p in slices(batch, "text", 700_000) for k in range(0, p.num_rows, 1000)):
                if held and (position + part.num_rows > CHUNK or sum(len(k) for k, _ in held) > CHUNK_PAIRS):
                    yield from postings()
                    chunk, position, held = chunk + 1, 0, []
                statistics, digests, owner, pair = tokens.align(part["text"].to_pylist())
                held.append(np.unique(pair * CHUNK + position + owner, return_counts=True))
                place = position + np.arange(part.num_rows)
                yield rows_of(chunk, doc_id=part["doc_id"], position=place, groups_sha256=digests, **dict(zip(STATISTICS, statistics)))
                position += part.num_rows
        if held:
            yield from postings()

    kinds = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string", pa.binary(): "binary"}
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return written(rows.mapInArrow(run, ", ".join(f"{f.name} {kinds[f.type]}" for f in SCHEMA)), "token-pairs")


def pair_counts(index: DataFrame) -> DataFrame:
    """Each linked pair (a, b) with the documents that link it, its links, and whether no other ``a`` has more with its ``b``.

    Ties are all marked ``best``.  A window holds the partners of one token, of which there are no more than the vocabulary has.
    """
    pairs = index.where("a is not null").groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    return pairs.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def chunk_scores(found: pa.Table) -> pa.Table:
    """Sums over the bitmaps of one chunk: for each document its best links and the counts of all its links."""
    found = found.combine_chunks()
    size = np.asarray(pa.compute.binary_length(found["bitmap"]))
    dense = size == FULL
    data = lambda chosen: b"".join(found["bitmap"].filter(pa.array(chosen)).to_pylist())
    row, place = np.nonzero(np.unpackbits(np.frombuffer(data(dense), np.uint8).reshape(-1, FULL), axis=1))
    row = np.concatenate((np.flatnonzero(dense)[row], np.repeat(np.flatnonzero(~dense), size[~dense] // 2)))
    place = np.concatenate((place, np.frombuffer(data(~dense), "<u2")))
    times = 1 << np.asarray(found["plane"], np.int64)
    best, total = np.zeros(CHUNK, np.int64), np.zeros(CHUNK, np.int64)
    np.add.at(best, place, (times * np.asarray(found["best"], np.int64))[row])
    np.add.at(total, place, (times * np.asarray(found["pair_links"], np.int64))[row])
    some = np.flatnonzero(total)
    return pa.table({"chunk": np.full(len(some), found["chunk"][0].as_py()), "position": some.astype(np.int32), "n_best": best[some], "count_sum": total[some]})


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align the tokens of two tokenizers in every text of ``docs`` (doc_id, text).

    ``path_a`` is a byte-level BPE file of the ``tokenizers`` library, whose ids are
    in the order of its merges; it encodes the text with a space in front, special tokens as plain text.  ``path_b`` is a SentencePiece model,
    which adds that space itself.  Neither may have tokens of several words.  Returns one row per row of ``docs``: doc_id, the
    tokens of both (``n_a``, ``n_b``), ``n_groups`` (stretches between places
    where both cut), ``n_links`` (pairs of overlapping tokens), ``n_best`` (links whose pair is the most
    frequent one of its second token in all texts), ``count_sum`` (the pair
    counts of all links) and ``groups_sha256``, a digest of the ids by group.

    A null or empty text, and one that either tokenizer changes, has no tokens:
    zeros and an empty digest.  Repeated rows and ids are documents of their own,
    and other columns are ignored.
    """
    index = pair_index(docs, path_a, path_b)
    counts = pair_counts(index).select("a", "b", F.col("links").alias("pair_links"), "best")
    postings = index.where("a is not null").select("chunk", "a", "b", "plane", "bitmap").join(counts, ["a", "b"])
    scores = postings.select("chunk", "plane", "bitmap", "pair_links", "best").groupBy("chunk").applyInArrow(chunk_scores, "chunk long, position int, n_best long, count_sum long")
    entries = index.where("position is not null").select("chunk", "position", "doc_id", *STATISTICS, "groups_sha256")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return entries.join(scores, ["chunk", "position"], "left").select("doc_id", *STATISTICS, zero("n_best"), zero("count_sum"), "groups_sha256")
