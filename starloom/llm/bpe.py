"""Byte-pair encoding and decoding with a word-end vocabulary.

Words are encoded from a contiguous rank array: the parts of a word lie side
by side with the merge rank of each adjacent pair.  The lowest rank is found
by a scan, the boundary inside that pair is deleted, and the ranks beside it
are refreshed, until no pair can merge.  Short words are few bytes long, so
scanning beats a heap; words of equal length are encoded together as the rows
of one array.  Runs of letters longer than ``SHORT_WORD`` bytes use a heap,
which gives the same parts without quadratic time.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer

from starloom.llm.words import mix, slices, span_hashes

SHORT_WORD = 48
#: Words whose parts a Python worker remembers before it starts anew; bounds memory, not results.
REMEMBERED_WORDS = 300_000
_NONE = np.int64(1 << 40)
_GAP, _LETTER, _NUMBER, _OTHER, _SPECIAL = range(5)

#: Letters and digits of Unicode 16, which Python's own tables may lack: first and last code points.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
NEW_DIGITS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9),
    (0x1E5F1, 0x1E5FA),
]
#: Scripts whose composition or case rules differ between Unicode versions; such texts go through the file's own normalizer.
RARE_SCRIPTS = re.compile("[\u07fd-\u1dff\ua7cb-\ua82c\U00010d24-\U0001e4ff]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


@lru_cache(1)
def character_kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point; surrogates stand for special tokens."""
    kinds = np.full(0x110000, _OTHER, np.uint8)
    for c in range(0x110000):
        group = unicodedata.category(chr(c))[0]
        if group in "LN":
            kinds[c] = _LETTER if group == "L" else _NUMBER
    for group, ranges in ((_LETTER, NEW_LETTERS), (_NUMBER, NEW_DIGITS)):
        for first, last in ranges:
            kinds[first : last + 1] = group
    kinds[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _GAP
    kinds[0xD800:0xE000] = _SPECIAL
    return kinds


class WordBpe:
    """A tokenizer read from a ``tokenizers`` JSON file with lower-casing, word ends and a byte-level alphabet.

    Special tokens written out in a text become their own ids.  Decoding joins
    the tokens by spaces, as the file, which names no decoder, asks for.
    """

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        self.special = [(t["content"], chr(0xD800 + k), t["id"]) for k, t in enumerate(spec["added_tokens"])]
        self.tokens = {i: t for t, i in vocab.items()} | {i: t for t, _, i in self.special}
        signs = byte_characters()
        self.inner = np.array([vocab[s] for s in signs])
        self.final = np.array([vocab[s + "</w>"] for s in signs])
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([(vocab[a] << 20) | vocab[b] for a, b in merges])
        self.made = np.array([vocab[a + b] for a, b in merges])
        self.rank_of = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.rank_of]
        self.forget()

    def forget(self) -> None:
        """Drop all remembered words."""
        self.known: dict[int, int] = {}
        self.parts = np.zeros(1 << 16, np.uint32)
        self.bounds = np.zeros((1 << 12, 2), np.int64)
        self.used = 0

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of parts, or ``_NONE``."""
        asked = (left << 20) | right
        at = np.minimum(np.searchsorted(self.pairs, asked), len(self.pairs) - 1)
        return np.where(self.pairs[at] == asked, self.rank_of[at], _NONE)

    def merge_words(self, parts: np.ndarray) -> list[np.ndarray]:
        """Final parts of words of equal length, given as rows of single-byte parts."""
        rows = np.arange(len(parts))
        out: list[np.ndarray] = [parts[:0]] * len(parts)
        ranks = self.ranks(parts[:, :-1], parts[:, 1:])
        while parts.shape[1] > 1 and len(rows):
            at = ranks.argmin(1)
            low = ranks[np.arange(len(rows)), at]
            over = low == _NONE
            if over.any():
                for r, p in zip(rows[over].tolist(), parts[over]):
                    out[r] = p
                rows, parts, ranks, at, low = (x[~over] for x in (rows, parts, ranks, at, low))
            if not len(rows):
                break
            each = np.arange(len(rows))
            parts[each, at] = self.made[low]
            behind = np.arange(parts.shape[1] - 1) > at[:, None]
            parts = np.where(behind, parts[:, 1:], parts[:, :-1])
            ranks = np.where(behind[:, :-1] | (np.arange(ranks.shape[1] - 1) == at[:, None]), ranks[:, 1:], ranks[:, :-1])
            for side in (at - 1, at):
                fits = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                left = side[fits]
                ranks[fits, left] = self.ranks(parts[fits, left], parts[fits, left + 1])
        for r, p in zip(rows.tolist(), parts):
            out[r] = p
        return out

    def merge_long(self, parts: np.ndarray) -> np.ndarray:
        """Final parts of one long word: the same merges, found through a heap of pairs."""
        ranks = self.ranks(parts[:-1], parts[1:])
        heap = [(int(r), i) for i, r in enumerate(ranks) if r != _NONE]
        heapq.heapify(heap)
        ids = parts.tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        current = dict((i, r) for r, i in heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if current.get(i) != rank:
                continue
            gone = after[i]
            ids[i], ids[gone] = int(self.made[rank]), -1
            after[i] = after[gone]
            current.pop(gone, None)
            current.pop(i, None)
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids):
                    rank = int(self.ranks(np.array([ids[a]]), np.array([ids[b]]))[0])
                    current.pop(a, None)
                    if rank != _NONE:
                        current[a] = rank
                        heapq.heappush(heap, (rank, a))
        return np.array([x for x in ids if x >= 0])

    def learn(self, hashes: list[int], words: list[str]) -> None:
        """Encode new words and remember their parts."""
        found: list[np.ndarray] = [None] * len(words)
        by_size: dict[int, list[int]] = {}
        special = {sign: i for _, sign, i in self.special}
        raw = [b"" if w in special else w.encode() for w in words]
        for k, b in enumerate(raw):
            if not b:
                found[k] = np.array([special[words[k]]])
            else:
                by_size.setdefault(len(b), []).append(k)
        for size, group in by_size.items():
            data = np.frombuffer(b"".join(raw[k] for k in group), np.uint8).reshape(-1, size)
            parts = self.inner[data]
            parts[:, -1] = self.final[data[:, -1]]
            merged = self.merge_words(parts) if size <= SHORT_WORD else [self.merge_long(p) for p in parts]
            for k, p in zip(group, merged):
                found[k] = p
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ends = self.used + np.cumsum(sizes)
        while ends[-1] > len(self.parts):
            self.parts = np.concatenate((self.parts, np.zeros_like(self.parts)))
        self.parts[self.used : ends[-1]] = np.concatenate(found)
        count = len(self.known)
        while count + len(found) > len(self.bounds):
            self.bounds = np.concatenate((self.bounds, np.zeros_like(self.bounds)))
        self.bounds[count : count + len(found)] = np.stack((ends - sizes, sizes), 1)
        self.known.update(zip(hashes, range(count, count + len(found))))
        self.used = int(ends[-1])

    def clean(self, text: str | None) -> str:
        """``text`` composed (NFC) and lower-cased character by character, special tokens as single signs."""
        text = text or ""
        if "<|" in text:
            for token, sign, _ in self.special:
                text = text.replace(token, sign)
        if RARE_SCRIPTS.search(text):
            special = re.split("([\ud800-\udfff])", text)
            return "".join(x if k % 2 else self.normalizer.normalize_str(x) for k, x in enumerate(special))
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    @cached_property
    def normalizer(self) -> Normalizer:
        """The normalizer that the file describes, from the ``tokenizers`` library."""
        return Tokenizer.from_file(self.path).normalizer

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row (unsigned 32-bit), and the offset at which each text's ids begin.

        A null or empty text has no ids.  ``texts`` should hold a few million characters at most.
        """
        texts = [self.clean(t) for t in texts]
        joined = "".join(texts)
        edges = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) for t in texts], out=edges[1:])
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        starts, ends = self.pieces(codes, edges)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        hashes = span_hashes(mix(codes.astype(np.uint64) + np.uint64(1)), starts, ends)
        unique, example, word = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        keys = unique.tolist()
        new = [k for k, h in enumerate(keys) if h not in self.known]
        if new:
            spots = [(int(starts[i]), int(ends[i])) for i in example[new]]
            self.learn([keys[k] for k in new], [joined[a:b] for a, b in spots])
        slot = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[word]
        begin, size = self.bounds[slot].T
        total = np.zeros(len(size) + 1, np.int64)
        np.cumsum(size, out=total[1:])
        ids = self.parts[np.repeat(begin - total[:-1], size) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, edges)]

    def pieces(self, codes: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word begins and ends: a run of letters, one digit, a run of signs, or an English contraction."""
        kind = character_kinds()[codes]
        n = len(codes)
        edge = np.zeros(n + 1, bool)
        edge[edges] = True
        begins = kind != _GAP
        begins[1:] &= (kind[1:] != kind[:-1]) | (kind[1:] == _NUMBER) | (kind[1:] == _SPECIAL) | edge[1:n]
        stops = kind != _GAP
        stops[:-1] &= begins[1:] | (kind[1:] == _GAP)
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        quote = np.flatnonzero((codes[starts] == 39) & (ends - starts == 1))
        quote = quote[quote + 1 < len(starts)]
        quote = quote[(starts[quote + 1] == ends[quote]) & ~edge[ends[quote]] & (kind[starts[quote + 1]] == _LETTER)] if len(quote) else quote
        if len(quote):
            one = codes[starts[quote + 1]]
            two = np.where(ends[quote + 1] - starts[quote + 1] > 1, codes[np.minimum(starts[quote + 1] + 1, n - 1)], 0)
            pair = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
            taken = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, np.where(pair, 2, 0))
            ends[quote] += taken
            starts[quote + 1] += taken
            full = ends > starts
            starts, ends = starts[full], ends[full]
        return starts, ends

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(2)
def tokenizer(path: str) -> WordBpe:
    """The tokenizer of a file, kept by the Python worker."""
    return WordBpe(path)


def encode_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns one row per row of ``docs``: its id, ``n_tokens``, ``token_ids``
    (binary, unsigned little-endian 32-bit) and ``decoded``.  A null text counts
    as empty: no tokens and an empty decoded text.  Rows repeat as given, and
    other columns are ignored.  Nothing is shuffled, and rows with long texts
    are handled one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(tokenizer_path)
        for batch in batches:
            for part in slices(batch, "text", 700_000):
                ids, offsets = bpe.encode(part["text"].to_pylist())
                spans = list(zip(offsets[:-1].tolist(), offsets[1:].tolist()))
                yield pa.record_batch(
                    {
                        "id": part["id"],
                        "n_tokens": pa.array(np.diff(offsets)),
                        "token_ids": pa.array([ids[a:b].astype("<u4").tobytes() for a, b in spans], pa.binary()),
                        "decoded": pa.array([bpe.decode(ids[a:b]) for a, b in spans], pa.string()),
                    }
                )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    encoded = rows.mapInArrow(run, f"id {kind}, n_tokens long, token_ids binary, decoded string")
    return encoded.withColumnRenamed("id", id_column)
