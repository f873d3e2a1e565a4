"""Words of many texts at once, as numpy arrays.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return.  Words carry a 64-bit hash of their bytes, so later
steps compare numbers instead of strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_SIGN = np.zeros(256, bool)
_SIGN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64."""
    out = np.full(max(n, 1), np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of ``values``; spans are disjoint and in order."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    inside = np.zeros(len(values) + 1, np.int64)
    inside[starts] = starts
    place = np.arange(len(values)) - np.maximum.accumulate(inside[:-1])
    np.minimum(place, int(sizes.max()), out=place)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(0xD6E8FEB86659FD93, int(sizes.max()) + 1)[place], out=sums[1:])
    return mix(sums[ends] - sums[starts] + sizes.astype(np.uint64) * _STEP)


class Words:
    """The words of several texts: their hashes, and where they lie in the bytes of all texts together.

    With ``split_signs``, runs of ASCII signs are words apart from the letters and digits beside them.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False, split_signs: bool = False):
        texts = texts.cast(pa.large_string()).fill_null("")
        texts = pa.concat_arrays([texts])
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        size = int(offsets[-1] - offsets[0])
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] :][:size] if size else np.zeros(0, np.uint8)
        self.data = _FOLD[data] if fold_case else data
        self.text_offsets = offsets - offsets[0]
        gap = _SPACE[self.data]
        edge = np.zeros(size + 1, bool)
        edge[self.text_offsets] = True
        if split_signs and size:
            edge[1:size] |= np.diff(_SIGN[self.data])
        after_gap = np.concatenate(([True], gap))
        before_gap = np.concatenate((gap, [True]))
        self.starts = np.flatnonzero(~gap & (after_gap[:-1] | edge[:-1]))
        self.ends = np.flatnonzero(~gap & (before_gap[1:] | edge[1:])) + 1
        #: Word numbers at which each text begins; one more entry than texts.
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.hashes = span_hashes(_BYTES[self.data], self.starts, self.ends)

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words within a text, and the text each comes from.

        A text with fewer words gives one run of all its words; an empty text gives none.
        """
        counts = self.counts
        n = len(self.hashes)
        sums = np.zeros(n, np.uint64)
        for k, factor in enumerate(powers(0xA0761D6478BD642F, size)):
            sums[: max(n - k, 0)] += self.hashes[k:] * factor
        owner = np.repeat(np.arange(len(counts)), counts)
        room = self.first[1:][owner] - np.arange(n)
        whole = room >= size
        short = np.flatnonzero((counts > 0) & (counts < size))
        hashes = [sums[whole]]
        owners = [owner[whole]]
        if len(short):
            factors = powers(0xA0761D6478BD642F, size)
            for t in short:
                own = self.hashes[self.first[t] : self.first[t + 1]]
                hashes.append(np.array([(own * factors[: len(own)]).sum(dtype=np.uint64)]))
                owners.append(np.array([t]))
        hashes, owners = np.concatenate(hashes), np.concatenate(owners)
        if len(short):
            order = np.argsort(owners, kind="stable")
            hashes, owners = hashes[order], owners[order]
        return mix(hashes), owners


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows whose texts in ``column`` have about ``most_bytes`` together.

    A row is never cut: a longer text makes a slice of its own.
    """
    sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0), np.int64)
    part = (np.cumsum(sizes) - sizes) // most_bytes
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(a, b - a)
