"""Toxicity scores from a weighted lexicon.

Texts are folded first: capitals, look-alike letters of other scripts,
full-width forms and digits that stand for letters become plain letters, and
invisible characters go.  Accents stay, since they tell words apart.  An Aho-Corasick automaton then finds all lexicon
entries in one pass over the text.  An entry is the beginning of a word or a
whole word; entries inside an exception phrase do not count.  The weights
found, per word of the text, give the score.

The lexicon, the exceptions and the final scale are learned from labelled
documents, a sample of at most ``SAMPLE_ROWS`` of them.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import written
from starloom.llm.words import slices

#: Most labelled documents that the lexicon is learned from.
SAMPLE_ROWS = 20_000
#: Most entries of a lexicon, and most exception phrases.
LEXICON_ROWS = 5_000

#: Letters of other scripts that look like Latin ones, and signs used in their place.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "ё": "e", "һ": "h", "і": "i", "ї": "i", "ј": "j", "к": "k", "м": "m",
    "н": "h", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k",
    "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ł": "l", "ø": "o", "đ": "d", "ß": "s",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}


@lru_cache(1)
def folding() -> np.ndarray:
    """For every code point, the code of the plain letter it folds to, a space, or 0 to drop it."""
    table = np.full(0x110000, 32, np.uint32)
    for c in (*range(0x10000), *range(0x1D400, 0x1D800)):
        sign = chr(c).lower()[0]
        base = unicodedata.normalize("NFKC", LOOK_ALIKES.get(sign, sign))[0].lower()[0]
        base = LOOK_ALIKES.get(base, base)
        if unicodedata.category(chr(c)) in ("Mn", "Me", "Cf"):
            table[c] = 0
        elif base.isalnum():
            table[c] = ord(base)
    table[0xFFFD] = 0xFFFD  # a damaged letter still belongs to its word
    return table


def fold(texts: list[str | None]) -> list[str]:
    """Each text as folded words between single-character gaps, with a space at either end."""
    out = []
    for text in texts:
        codes = folding()[np.frombuffer(unicodedata.normalize("NFC", text or "").encode("utf-32-le", "replace"), np.uint32)]
        out.append(" " + codes[codes != 0].astype("<u4").tobytes().decode("utf-32-le") + " ")
    return out


@dataclass
class Lexicon:
    """Learned entries with their weights, exception phrases, and the scale from weight per word to probability."""

    weights: dict[str, float]
    exceptions: list[str]
    slope: float = 1.0
    bias: float = -2.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (weight, len(entry)))
        for phrase in self.exceptions:
            found.add_word(phrase, (0.0, len(phrase)))
        if len(found):
            found.make_automaton()
        return found


def hits(automaton: ahocorasick.Automaton, text: str) -> list[tuple[int, int, float]]:
    """Entries found in a folded text outside exception phrases: first and last character, weight."""
    if not len(automaton):
        return []
    found = [(end - size + 1, end, weight) for end, (weight, size) in automaton.iter(text)]
    spared = [x for x in found if not x[2]]
    if not spared:
        return found
    starts = np.array(sorted(x[0] for x in spared))
    reach = np.maximum.accumulate([x[1] for x in sorted(spared)])
    inside = lambda a, b: (k := int(np.searchsorted(starts, a, "right")) - 1) >= 0 and reach[k] >= b
    return [x for x in found if x[2] and not inside(x[0], x[1])]


def density(automaton: ahocorasick.Automaton, text: str) -> float:
    """Weight found per hundred words, on a logarithmic scale."""
    weight = sum(x[2] for x in hits(automaton, text))
    return math.log1p(100 * weight / (len(text.split()) + 20)) if weight else 0.0


def entries(text: str) -> set[str]:
    """Everything in a folded text that could be a lexicon entry: whole words and their beginnings."""
    words = {w for w in text.split() if len(w) > 2}
    return {f" {w} " for w in words if len(w) < 16} | {f" {w[:n]}" for w in words for n in (4, 5, 6, 8) if len(w) > n}


def significance(toxic: Column, clean: Column, all_toxic: int, all_clean: int) -> Column:
    """Twice the log-likelihood gained by giving an entry its own rate among toxic documents."""
    n, share = toxic + clean, all_toxic / (all_toxic + all_clean)
    part = lambda x, p: F.when(x > 0, x * F.log(x / (n * F.lit(p)))).otherwise(0.0)
    return 2 * (part(toxic, share) + part(clean, 1 - share))


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """Learn a lexicon from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Rows with a null id or label teach nothing.  Without toxic or without
    clean examples the lexicon is empty, and every score is low.
    """
    spark = docs.sparkSession
    chosen = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows)
    )
    # At most ``sample_rows`` rows of two numbers, so the broadcast is bounded.
    sample = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled")
    counts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    if not toxic or not clean:
        return Lexicon({}, [])

    def count(batches: Iterator[pa.RecordBatch], units) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}

        def table() -> pa.RecordBatch:
            keys = list(seen[0].keys() | seen[1].keys())
            out = {"entry": pa.array(keys, pa.string())}
            out |= {n: pa.array([seen[k][x] for x in keys], pa.int64()) for k, n in enumerate(("clean", "toxic"))}
            seen[0].clear(), seen[1].clear()
            return pa.record_batch(out)

        for batch in batches:
            for text, label in zip(fold(batch["text"].to_pylist()), batch["toxic"].to_pylist()):
                if label in seen:
                    seen[label].update(units(text))
                    if len(seen[0]) + len(seen[1]) > 300_000:
                        yield table()
        yield table()

    kinds = "entry string, clean long, toxic long"
    tally = lambda units: (
        sample.mapInArrow(lambda b: count(b, units), kinds).groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    found = written(tally(entries).where("toxic > 2"), "entries")
    needed = 2 * math.log(max(1, found.count())) + 12
    rate = lambda c, n: (F.col(c) + 0.5) / (n + 1)
    strong = (
        found.withColumn("weight", F.log(rate("toxic", toxic)) - F.log(rate("clean", clean)))
        .where((F.col("weight") > 3.5) & (significance(F.col("toxic"), F.col("clean"), toxic, clean) > needed))
        .orderBy(F.desc("toxic"), "entry").limit(LEXICON_ROWS).collect()
    )
    weights: dict[str, float] = {}
    for row in sorted(strong, key=lambda r: (len(r["entry"]), r["entry"])):
        shorter = [weights[row["entry"][:n]] for n in range(4, len(row["entry"])) if row["entry"][:n] in weights]
        if not shorter or row["weight"] > max(shorter) + 1:
            weights[row["entry"]] = row["weight"]
    lexicon = Lexicon(weights, [])

    def phrases(text: str) -> set[str]:
        """The found words of a text, each with the word before it and with the word after it."""
        out = set()
        for a, b, _ in hits(matcher(lexicon), text):
            end = text.find(" ", max(a + 1, b))
            after, before = text.find(" ", end + 1), text.rfind(" ", 0, a)
            out |= {text[a : after + 1]} if after > 0 else set()
            out |= {text[before : end + 1]} if before >= 0 else set()
        return out

    if weights:
        harmless = tally(phrases).where("toxic = 0 and clean > 2").orderBy(F.desc("clean"), "entry").limit(LEXICON_ROWS)
        lexicon.exceptions = [r["entry"] for r in harmless.collect()]
    # At most ``sample_rows`` pairs of numbers fix the two parameters of the scale.
    final = Lexicon(lexicon.weights, lexicon.exceptions)
    pairs = sample.select(text_density("text", final).alias("x"), "toxic").groupBy("x", "toxic").count().collect()
    x, y, n = (np.array([r[k] for r in pairs], float) for k in range(3))
    final.slope, final.bias = fit_scale(x, y, n)
    return final


def fit_scale(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and bias of a logistic curve through labelled densities, by damped Newton steps."""
    design, beta = np.stack((x, np.ones_like(x)), 1), np.array([1.0, -2.0])
    loss = lambda b: (n * np.logaddexp(0, np.where(y > 0, -1, 1) * (design @ b))).sum() + 0.05 * (b @ b)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        slope = design.T @ (n * (p - y)) + 0.1 * beta
        step = np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), slope)
        size = 1.0
        while size > 1e-6 and loss(beta - size * step) > loss(beta):
            size /= 2
        beta = beta - size * step
        if np.abs(size * step).max() < 1e-9:
            break
    return float(beta[0]), float(beta[1])


_MATCHERS: dict[int, tuple[Lexicon, ahocorasick.Automaton]] = {}


def matcher(lexicon: Lexicon) -> ahocorasick.Automaton:
    """The automaton of ``lexicon``, built once for each task."""
    if id(lexicon) not in _MATCHERS:
        _MATCHERS.clear()
        _MATCHERS[id(lexicon)] = (lexicon, lexicon.automaton())
    return _MATCHERS[id(lexicon)][1]


def text_density(text: str | Column, lexicon: Lexicon) -> Column:
    """Column: weight of lexicon entries found in ``text``, for its length; 0 for a null or empty text."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        found = matcher(lexicon)
        return pa.array([density(found, t) for part in slices(pa.record_batch({"t": texts}), "t") for t in fold(part["t"].to_pylist())], pa.float64())

    return run(text)


def toxicity(text: str | Column, lexicon: Lexicon) -> Column:
    """Column: how likely ``text`` is toxic, from 0 to 1.

    It works row by row on whole texts, without a shuffle: repeated rows get
    equal scores, and a null or empty text scores as one without any entry.
    """
    return 1 / (1 + F.exp(-(text_density(text, lexicon) * lexicon.slope + lexicon.bias)))
