"""Aligned tokens against a plain comparison of all token pairs, on small made-up texts."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from starloom.llm import token_pairs
from starloom.llm.bpe import byte_characters

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["the cat sat on the mat", "the the the the", "Überraschung! 漢字 🙂", " two  spaces \n\ttab", "<|endoftext|> <0x41> </s>", "a", " ", "x" * 300, "a▁b", "", None, "the the the the", "é ½  "]
TEXTS += ["a ", "  a", "a\n b \n\n c", "x\u180e y\u00a0 z\x1c q", " \n", "  ", "caf\u00e9 ▁ x"]
TEXTS += [" ".join(np.random.default_rng(k).choice(["token", "alignment", "of", "the", "naïve", "123", "cats,"], 60)) for k in range(40)]


def plain(rows):
    """One row per document, from comparing every token of one tokenizer with every token of the other."""
    a, b = tokenizers.Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    signs = {c: k for k, c in enumerate(byte_characters())}
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    def spans(ids, raw):
        out, at = [], 0
        for i, r in zip(ids, raw):
            out.append((i, at, at + len(r)))
            at += len(r)
        return out

    found = []
    for key, text in rows:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        raw_a, raw_b = [bytes(signs[c] for c in a.id_to_token(i)) for i in ids_a], [piece(i) for i in ids_b]
        if not text or not b"".join(raw_a) == b"".join(raw_b) == (" " + text).encode():
            found.append((key, [], [], [], ""))
            continue
        x, y = spans(ids_a, raw_a), spans(ids_b, raw_b)
        links = [(i, j) for i, s, e in x for j, t, f in y if max(s, t) < min(e, f)]
        groups, before = [], 0
        for cut in sorted({e for _, _, e in x} & {e for _, _, e in y}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if before <= s and e <= cut) for side in (x, y)))
            before = cut
        found.append((key, x, y, links, ";".join(groups)))
    count = Counter(link for f in found for link in f[3])
    best = Counter()
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    return Counter(
        (k, len(x), len(y), len(g.split(";")) if g else 0, len(links), sum(count[p] == best[p[1]] for p in links), sum(count[p] for p in links), hashlib.sha256(g.encode()).hexdigest() if g else "")
        for k, x, y, links, g in found
    )


@pytest.mark.parametrize("chunk_pairs", [token_pairs.CHUNK_PAIRS, 50])
def test_alignment_equals_a_plain_comparison(spark, monkeypatch, chunk_pairs):
    monkeypatch.setattr(token_pairs, "CHUNK_PAIRS", chunk_pairs)
    rows = [(k, t) for k, t in enumerate(TEXTS)] + [(None, "no id"), (1, "the same id")]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, a string, chunk int").repartition(3)
    assert Counter(map(tuple, token_pairs.align_tokens(docs, A, B).collect())) == plain(rows)


def test_frequent_pairs_are_full_bitmaps(spark):
    """More documents than a chunk has, all with the same pairs, some of them several times."""
    docs = spark.range(0, 5000, 1, 1).selectExpr("id doc_id", "if(id % 2 = 0, 'the cat', 'the the cat the') text")
    index = token_pairs.pair_index(docs, A, B)
    assert index.where(f"length(bitmap) = {token_pairs.FULL}").count() > 0
    pairs = sorted((r["documents"], r["links"]) for r in token_pairs.pair_counts(index).collect())
    assert pairs == [(5000, 5000), (5000, 10_000)]
    got = {tuple(r)[5:7] for r in token_pairs.align_tokens(docs, A, B).collect()}
    assert got == {(2, 15_000), (4, 35_000)}


def test_no_documents_give_no_rows(spark):
    assert token_pairs.align_tokens(spark.createDataFrame([], "doc_id long, text string"), A, B).collect() == []
