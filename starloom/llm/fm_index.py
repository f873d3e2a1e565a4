"""A compressed full-text index over word numbers: Burrows-Wheeler transform in a wavelet matrix."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts of a symbol before a position, in one step for each bit of the alphabet; many questions at once."""

    def __init__(self, symbols: np.ndarray):
        self.depth = max(1, int(symbols.max()).bit_length()) if len(symbols) else 1
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        for shift in range(self.depth - 1, -1, -1):
            bit = (symbols >> shift & 1).astype(bool)
            packed = np.zeros(len(bit) // 64 + 1, np.uint64)
            data = np.packbits(bit, bitorder="little")
            packed.view(np.uint8)[: len(data)] = data
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.levels.append((packed, before, int((~bit).sum())))
            symbols = np.concatenate((symbols[~bit], symbols[bit]))

    def follow(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where ``place`` ends up when only equal symbols stay together; differences count the symbol."""
        for shift, (packed, before, zeros) in zip(range(self.depth - 1, -1, -1), self.levels):
            word = place >> 6
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)))
            place = np.where(symbol >> shift & 1, zeros + ones, place - ones)
        return place


class PassageIndex:
    """Finds which runs of words of indexed passages also occur in a passage with a smaller owner.

    ``words`` are the hashes of all passages in a row, ``sizes`` their lengths
    and ``owners`` a number for each.  Suffixes are sorted by their first 64
    words, which is exact for searches of up to 63.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray, owners: np.ndarray):
        ends = np.cumsum(sizes + 1)
        self.first = ends - sizes - 1
        self.text = np.zeros(int(ends[-1]), np.int64)
        inside = np.ones(len(self.text), bool)
        inside[ends - 1] = False
        self.text[inside] = np.unique(words, return_inverse=True)[1] + 1
        n = len(self.text)
        rank = self.text
        for step in (1, 2, 4, 8, 16, 32):
            after = np.zeros(n, np.int64)
            after[: n - step] = rank[step:] + 1
            rank = np.unique(rank * (n + 2) + after, return_inverse=True)[1]
        order = np.argsort(rank, kind="stable")
        self.matrix = WaveletMatrix(self.text[order - 1])
        self.before = np.concatenate(([0], np.cumsum(np.bincount(self.text))))
        self.origin = self.matrix.follow(np.arange(len(self.before)), np.zeros(len(self.before), np.int64))
        self.owner = np.repeat(np.unique(owners, return_inverse=True)[1], sizes + 1).astype(np.int32)
        least = [self.owner[order]]
        while 2 ** len(least) <= n:
            half = 2 ** (len(least) - 1)
            least.append(np.minimum(least[-1][:-half], least[-1][half:]))
        self.least = least

    def smallest_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The smallest owner among the suffixes from ``low`` up to ``high``."""
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), np.int32)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return out

    def search(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Backward search of the ``size`` words at each text position among passages of smaller owners.

        Returns how many words, counted from the end of each run, occur there; ``size`` if all do.
        """
        reached = np.full(len(starts), size)
        live = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.text))
        for k in range(size):
            word = self.text[starts[live] + size - 1 - k]
            both = self.matrix.follow(np.concatenate((word, word)), np.concatenate((low, high)))
            base = self.before[word] - self.origin[word]
            low, high = both[: len(word)] + base, both[len(word) :] + base
            found = high > low
            found[found] = self.smallest_owner(low[found], high[found]) < self.owner[starts[live[found]]]
            reached[live[~found]] = k
            live, low, high = live[found], low[found], high[found]
            if not len(live):
                break
        return reached

    def covered(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Text positions covered by a run of ``size`` words that also occurs with a smaller owner, as (first, end) spans.

        The outermost runs of a passage are searched first.  If both are found
        they cover a passage of up to twice ``size``; a run not found rules out all
        runs that hold the words at which its search ended.
        """
        lengths = np.diff(np.append(self.first, len(self.text))) - 1
        last = self.first + lengths - size
        head, tail = self.search(self.first, size), self.search(last, size)
        whole = (head == size) & (tail == size) & (lengths <= 2 * size)
        begin = np.where(head == size, self.first + 1, self.first + size - head)
        rest = np.maximum(0, np.where(whole, 0, last - begin))
        more = np.repeat(begin, rest) + np.arange(rest.sum()) - np.repeat(np.cumsum(rest) - rest, rest)
        more = more[self.search(more, size) == size] if len(more) else more
        starts = np.concatenate((self.first[head == size], last[tail == size], more))
        change = np.zeros(len(self.text) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + size, -1)
        edge = np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0)
        return np.flatnonzero(edge > 0), np.flatnonzero(edge < 0)
