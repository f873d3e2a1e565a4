"""Fingerprints of documents: every shingle hash below a fixed fraction of all hashes.

The part of a text's runs of five words that is kept depends on the hashes
alone, so two fingerprints hold the same sample of what their texts share, and
the share that one text has in another can be estimated however unequal they
are.  Fingerprints merge: joined together they are the fingerprint of both
texts.  A text with few hashes below the limit keeps its smallest ones beyond
it, so that short texts can be told apart too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.llm.words import Words, slices

SHINGLE_WORDS = 5
#: One hash in eight is kept.
LIMIT = np.uint64(2**64 // 8)
#: Hashes that a text keeps at least, if it has them.
LEAST = 64
_ALL = np.uint64(2**64 - 1)


def places(owners: np.ndarray) -> np.ndarray:
    """The place of each entry among those of its owner; owners are in order."""
    starts = np.flatnonzero(np.diff(owners, prepend=-1))
    return np.arange(len(owners)) - np.repeat(starts, np.diff(starts, append=len(owners)))


def kept(hashes: np.ndarray, owners: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes that each text keeps, ordered by text and size, without repeats; and the text of each."""

    def ordered(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h, o = hashes[chosen], owners[chosen]
        order = np.lexsort((h, o))
        h, o = h[order], o[order]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
        return h[new], o[new]

    h, o = ordered(hashes < LIMIT)
    few = np.bincount(o, minlength=texts) < LEAST
    rest, rest_owner = ordered(few[owners])
    first = places(rest_owner) < LEAST
    h, o = np.concatenate((h[~few[o]], rest[first])), np.concatenate((o[~few[o]], rest_owner[first]))
    order = np.argsort(o, kind="stable")
    return h[order], o[order]


def packed(hashes: np.ndarray, owners: np.ndarray, texts: int) -> pa.Array:
    """One binary value for each text: its hashes in order, eight bytes each, the highest byte first."""
    ends = 8 * np.cumsum(np.bincount(owners, minlength=texts))
    offsets = np.concatenate(([0], ends)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), texts, [None, pa.py_buffer(offsets), pa.py_buffer(hashes.astype(">u8").tobytes())])


def unpacked(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all fingerprints in a row, and the number of the fingerprint that each belongs to; null counts as empty."""
    values = values.fill_null(b"")
    sizes = np.asarray(pa.compute.binary_length(values), np.int64) // 8
    return np.frombuffer(b"".join(values.to_pylist()), ">u8").astype(np.uint64), np.repeat(np.arange(len(values)), sizes)


def complete_below(hashes: np.ndarray, owners: np.ndarray, count: int) -> np.ndarray:
    """The hash up to which each fingerprint holds everything that its text has."""
    sizes = np.bincount(owners, minlength=count)
    under = np.bincount(owners[hashes < LIMIT], minlength=count)
    last = np.zeros(count, np.uint64)
    np.maximum.at(last, owners, hashes)
    return np.where(under >= LEAST, LIMIT - np.uint64(1), np.where(sizes < LEAST, _ALL, last))


def containments(a: pa.Array, b: pa.Array) -> np.ndarray:
    """For each pair of fingerprints the estimated share of the smaller text's shingles that the other has too."""
    n = len(a)
    sides = [unpacked(a), unpacked(b)]
    bound = np.minimum(*[complete_below(h, o, n) for h, o in sides])
    sides = [(h[h <= bound[o]], o[h <= bound[o]]) for h, o in sides]
    h, o = (np.concatenate(x) for x in zip(*sides))
    order = np.lexsort((h, o))
    h, o = h[order], o[order]
    common = np.bincount(o[1:][(h[1:] == h[:-1]) & (o[1:] == o[:-1])], minlength=n)
    least = np.minimum(*[np.bincount(o, minlength=n) for _, o in sides])
    # Texts without words are alike; nothing else is like them.
    empty = [np.asarray(pa.compute.binary_length(x.fill_null(b""))) == 0 for x in (a, b)]
    return np.where(least > 0, common / np.maximum(least, 1), (empty[0] & empty[1]).astype(float))


def fingerprints(texts: pa.Array) -> pa.Array:
    """The fingerprints of an Arrow array of texts, for functions that have the texts at hand; see ``fingerprint``."""
    out = []
    for part in slices(pa.record_batch({"t": texts}), "t"):
        hashes, owners = Words(part["t"]).shingles(SHINGLE_WORDS)
        out.append(packed(*kept(hashes, owners, part.num_rows), part.num_rows))
    return pa.concat_arrays(out) if out else pa.array([], pa.binary())


def fingerprint(text: str | Column) -> Column:
    """Column: the fingerprint of a text, as binary.

    Equal texts have equal fingerprints.  White space between words doesn't
    matter.  A text of fewer than five words is one shingle; a null, empty or
    blank one has an empty fingerprint.
    """

    @F.arrow_udf("binary")
    def run(texts: pa.Array) -> pa.Array:
        return fingerprints(texts)

    return run(text)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Column: how much of the smaller of two fingerprinted texts the other contains, from 0 to 1.

    Texts without words are wholly alike, and unlike all others.
    """

    @F.arrow_udf("double")
    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(containments(left, right), pa.float64())

    return run(a, b)


def merged(a: str | Column, b: str | Column) -> Column:
    """Column: the fingerprint of the shingles of two texts together, from their fingerprints."""

    @F.arrow_udf("binary")
    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        hashes, owners = (np.concatenate(x) for x in zip(unpacked(left), unpacked(right)))
        return packed(*kept(hashes, owners, len(left)), len(left))

    return run(a, b)
