"""Training-data operators against plain versions on small made-up rows, odd ones included."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm import bpe, importance, language_model, near_duplicates, packing, passages, pivot_search, toxicity, url_filter, vectors
from starloom.llm.address_labels import labelled_addresses
from starloom.operators.components import components

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, component_id string, score string"
RANDOM = np.random.default_rng(5)
WORDS = ["".join(RANDOM.choice(list("abcdefghilmnorstu"), RANDOM.integers(2, 9))) for _ in range(3000)]


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def frame(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "x", None) for k, t in texts], DOCS)


ODD = [(900, None), (901, ""), (902, " \t\n"), (903, "one"), (904, "one"), (905, prose(30_000, 9)), (None, prose(60, 8)), (906, "É\u0301 \u00a0 <|endoftext|> it's 12 漢字")]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_encoding_equals_the_tokenizers_library(spark):
    library = Tokenizer.from_file(VOCABULARY)
    texts = [*ODD, (1, "don't we'll 'sun 's's --'s ½² ΑΣ İ"), (2, "x" * 700), (3, "<|startoftext|>a<|endoftext|>")]
    got = {r["doc_id"]: r for r in bpe.encode_documents(frame(spark, texts), VOCABULARY).collect()}
    assert len(got) == len(texts)
    for key, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[key]["token_ids"], "<u4").tolist() == ids and got[key]["n_tokens"] == len(ids)
        assert got[key]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_packing_places_every_token_once(spark):
    texts = [*ODD, *((k, prose(int(k * 7 % 900), k)) for k in range(300))]
    rows = packing.pack_documents(frame(spark, texts), VOCABULARY, room=1000).toPandas()
    library = Tokenizer.from_file(VOCABULARY)
    sizes = {k: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for k, t in texts if k is not None}
    assert rows.groupby("doc_id").length.sum().to_dict() == sizes
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 1000
    assert rows.sequence_id.nunique() <= rows.length.sum() / 1000 * 1.02 + 1
    first = library.encode(texts[20][1], add_special_tokens=False).ids + [1]
    assert rows[(rows.doc_id == texts[20][0]) & (rows.piece == 0)].ids_crc32.iloc[0] == zlib.crc32(np.array(first[:1000], "<u4").tobytes())


def test_near_duplicates_link_similar_texts_only(spark):
    base = prose(400, 1).split()
    near = [[*base[:k], "changed", *base[k + 1 :]] for k in (50, 200, 390)]
    far = [w if k % 5 else "other" for k, w in enumerate(base)]
    texts = [(10, " ".join(base)), *((20 + k, " ".join(w)) for k, w in enumerate(near)), (30, " ".join(base)), (40, " ".join(far)), *ODD, (50, "a b " * 300), (51, "a b " * 310), (52, "a b " * 100)]
    got = {r["doc_id"]: (r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    assert all(got[k] == (10, k == 10) for k in (10, 20, 21, 22, 30)) and got[40] == (40, True)
    assert got[50] == (50, True) and got[51] == (50, False) and got[52] == (52, True)
    assert got[903] == (903, True) and got[904] == (903, False) and got[None] == (None, True)
    assert all(got[k] == (k, True) for k in (900, 901, 902, 905, 906))


def test_rows_that_share_an_id_are_judged_by_their_own_texts(spark):
    a, b, c = prose(300, 31), prose(300, 32), prose(300, 33)
    texts = [(7, a), (7, b), (7, a), (8, f"{b} end"), (9, a), (9, c), (900, None), (900, None), (None, a)]
    got = Counter(map(tuple, near_duplicates.near_duplicates(frame(spark, texts)).collect()))
    assert got == Counter({(7, 7, True): 2, (7, 7, False): 1, (8, 7, False): 1, (9, 7, False): 1, (9, 9, True): 1, (900, 900, True): 2, (None, None, True): 1})
    kept = corpus_pipeline.drop_near_duplicates(spark, frame(spark, texts), "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter([(7, a), (7, b), (9, c), (900, None), (900, None), (None, a)])


def test_links_between_followers_of_an_unlike_leader_are_found(spark):
    """Texts 2 to 4 share bands with the leader 1 but are only similar to one another, and 5 is similar to 1."""
    items = {1: range(100), 2: range(40, 140), 3: range(42, 142), 4: range(44, 144), 5: range(5, 100), 6: [*range(30), *range(500, 570)]}
    rows = [(k, k == 1, [] if k == 1 else [1], list(v)) for k, v in items.items()]
    table = spark.createDataFrame(rows, "doc_id long, leads boolean, leaders array<long>, items array<int>")
    found = {r["id"]: r["similarity"] for r in near_duplicates.leader_similarities(table).collect()}
    assert found == {k: len({*v} & {*items[1]}) / len({*v} | {*items[1]}) for k, v in items.items() if k != 1}
    placed = [(7, k, 1 if k == 5 else k, found.get(k, 1.0)) for k in items]
    open_ = near_duplicates.undecided(spark.createDataFrame(placed, "band long, id long, component_id long, similarity double"), 0.8)
    for block_size in (2, 400):
        links = near_duplicates.links_across(open_, table, 0.8, block_size).collect()
        groups = {r["id"]: r["component_id"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
        assert groups == {2: 2, 3: 2, 4: 2}


def test_signatures_estimate_weighted_similarity():
    common, own = np.arange(1, 301, dtype=np.uint64), np.arange(1000, 1100, dtype=np.uint64)
    shingles = np.concatenate((common, common, own))
    owners = np.repeat([0, 1, 1], [300, 300, 100])
    weights = np.concatenate((np.full(300, 3), np.full(300, 2), np.full(100, 1)))
    found = near_duplicates.signatures(shingles, owners, weights, 2, 4000)
    assert abs((found[0] == found[1]).mean() - 600 / 1000) < 0.04


def plain_removal(rows):
    first = {}
    for key, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = split(text)
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k : k + 50]), key)
    out = Counter()
    for key, text in rows:
        words = split(text)
        gone = [False] * len(words)
        for k in range(len(words) - 49):
            if key is not None and first[tuple(words[k : k + 50])] < key:
                gone[k : k + 50] = [True] * 50
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        out[(key, len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest())] += 1
    return out


def test_repeated_passages_equal_a_plain_search(spark):
    shared, other = prose(120, 2), prose(55, 3)
    texts = [(k, f"{prose(20 + k, 100 + k)} {shared if k % 2 else other} {prose(30, 200 + k)}") for k in range(12)]
    texts += [(20, texts[3][1]), (21, texts[3][1]), (21, texts[3][1]), (22, "in " * 400), (23, "in " * 90), (24, " ".join(shared.split()[:49])), *ODD]
    got = passages.repeated_passages(frame(spark, texts)).collect()
    assert Counter(map(tuple, got)) == plain_removal(texts)
    cut = {r["doc_id"]: r for r in passages.without_repeats(frame(spark, texts)).collect()}
    assert cut[0]["text"] == texts[0][1] and cut[0]["component_id"] == "x" and cut[900]["text"] is None
    assert split(cut[3]["text"]) == split(texts[3][1])[:23] + split(texts[3][1])[143:]


def test_vectors_link_at_the_threshold(spark):
    x = RANDOM.standard_normal((60, 16))
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(100 + k, (v + 0.1 * RANDOM.standard_normal(16)).tolist()) for k, v in enumerate(x[:20])]
    rows += [(200, x[0].tolist()), (201, x[0].tolist())]
    odd = [(300, None), (301, [0.0] * 16), (302, [None] * 16), (303, [float("nan")] * 16), (304, [float("inf")] * 16)]
    got = {r["vec_id"]: tuple(r)[1:] for r in vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), block_size=8).collect()}
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    ids = np.array([k for k, _ in rows])
    for k, row in zip(ids, near):
        assert got[k][0] == row.sum() - 1
    assert got[201][1:] == (0, False) and got[0][1:] == (0, True)
    assert all(got[k] == (0, k, True) for k, _ in odd)


def test_more_vectors_get_more_buckets_at_the_same_recall():
    before = 0
    for rows in (0, 2000, 10**6, 10**9):
        tables, bits = vectors.hash_sizes(rows, 0.9)
        assert 1 - (1 - (1 - np.arccos(0.9) / np.pi) ** bits) ** tables >= 0.99
        assert bits >= before and rows / 2**bits <= 64
        before = bits


@pytest.mark.parametrize("list_size", [3, 90])
def test_largest_products_equal_a_full_scan(spark, list_size):
    x = RANDOM.standard_normal((400, 12)) * RANDOM.uniform(0.1, 2, (400, 1))
    x[300:320] = x[0]  # ties
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)] + [(900, None), (950, [None] * 12)], "vec_id long, embedding array<double>")
    got = pivot_search.largest_products(rows, rows.where("vec_id % 50 = 0"), list_size=list_size).collect()
    whole = np.floor(256 * x)
    want = []
    for q in range(0, 400, 50):
        score = whole @ whole[q]
        order = [k for k in np.lexsort((np.arange(400), -score)) if k != q][:5]
        want += [(q, r + 1, k, int(score[k])) for r, k in enumerate(order)]
    assert sorted(map(tuple, got)) == want


def test_addresses_take_the_longest_rule(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow")], "host string, path string, verdict string")
    labelled = spark.createDataFrame([(f"http://casino{k}.com/win", "block") for k in range(9)] + [(f"http://library{k}.com/book", "allow") for k in range(9)], "url string, verdict string")
    urls = ["http://A.Example.NET/en/1?x=/fr/", "http://example.net/de/", "http://notexample.net/en/", "x://a.org/fr/#y", "http://net", "casino", None, "http://casino77.com/win", "http://library5.com/book", "http:///"]
    got = url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules, labelled)
    found = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in got.collect()}
    assert found == {
        0: ("a.example.net", "/en/1", "example.net/en/"), 1: ("example.net", "/de/", "net/"), 2: ("notexample.net", "/en/", "net/"), 3: ("a.org", "/fr/", "org/fr/"),
        4: ("net", "", None), 5: ("", "", None), 6: ("", "", None), 7: ("casino77.com", "/win", None), 8: ("library5.com", "/book", None), 9: ("", "/", None),
    }
    verdicts = {r["page_id"]: r["verdict"] for r in got.collect()}
    assert [verdicts[k] for k in (0, 1, 3, 7, 8)] == ["allow", "block", "allow", "block", "allow"]


def test_filter_learns_hosts_and_paths_it_was_not_given(spark):
    # Addresses made up for the test.
    unwanted = ["https://grandpokerclub.example/", "https://cdn.sexcams.example/en/7", "https://lindenstreet.example/casino-games/55", "https://lindenstreet.example/shop/viagra-pills.html"]
    wanted = ["https://citylibraries.example/", "https://old.schoolmuseum.example/en/7", "https://lindenstreet.example/science-museum/55", "https://lindenstreet.example/shop/garden-books.html"]
    labelled = labelled_addresses(spark)
    known = {part for r in labelled.collect() for part in re.fullmatch(r"https://([^/]*)(.*)", r["url"]).groups()}
    assert all({*re.fullmatch(r"https://([^/]*)(.*)", u).groups()} & known <= {"/"} for u in unwanted + wanted)
    assert labelled.distinct().count() <= url_filter.SAMPLE_ROWS
    pages = spark.createDataFrame(list(enumerate(unwanted + wanted)), "page_id long, url string")
    got = url_filter.judge(pages, spark.createDataFrame([], "host string, path string, verdict string"), labelled)
    assert {r["page_id"]: r["verdict"] for r in got.collect()} == {k: "block" if k < 4 else "allow" for k in range(8)}


def test_toxicity_learns_words_and_sees_through_disguise(spark):
    # Insults made up for the test.
    texts = [(k, prose(80, k) + (" you zorgling brat" if k % 4 == 0 else "")) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k, _ in texts if k < 300], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(frame(spark, texts), labels)
    new = frame(spark, [*texts[300:], (1000, prose(80, 1000) + " z0rgl1ng"), (1001, prose(80, 1001) + " Zоrgling"), *ODD])
    got = {r[0]: r[1] for r in new.select("doc_id", toxicity.toxicity("text", lexicon)).collect()}
    assert all((got[k] >= 0.5) == (k % 4 == 0) for k in range(300, 400))
    assert got[1000] >= 0.5 and got[1001] >= 0.5 and all(got[k] < 0.5 for k, _ in ODD)
    assert toxicity.learn_lexicon(frame(spark, []), labels).weights == {}


def test_resampling_keeps_what_resembles_good_documents(spark):
    texts = [(k, prose(90, k) if k % 5 else "!! ".join(prose(90, k).upper().split())) for k in range(300)]
    labels = spark.createDataFrame([(k, int(k % 5 > 0)) for k in range(200)], "doc_id long, good int")
    kept = {r["doc_id"] for r in importance.resample(frame(spark, texts), labels).collect()}
    good = {k for k, _ in texts if k % 5}
    assert len(kept & good) >= 0.97 * len(good) and len(kept - good) <= 3
    assert importance.resample(frame(spark, []), labels).count() == 0


def test_weights_and_draws_equal_a_plain_version(spark):
    texts = [*ODD, *((k, prose(60, k % 50)) for k in range(120)), (7, prose(60, 7))]
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(100)] + [(None, 1), (5, None)], "doc_id long, good int")

    def counts(chosen):
        out = np.zeros(importance.BUCKETS)
        for _, text in chosen:
            np.add.at(out, importance.ngrams(importance.pa.array([text], "string"))[0], 1)
        return out

    ratio = importance.log_ratio(counts(r for r in texts if r[0] is not None and r[0] < 100 and r[0] % 3), counts(texts))
    want = Counter((k, round(ratio[importance.ngrams(importance.pa.array([t], "string"))[0]].sum(), 6)) for k, t in texts)
    # With no bad documents the cut lets everything in, so all weights are seen.
    every = importance.importance_draws(frame(spark, texts), labels.where("good = 1"), ["doc_id"]).collect()
    assert Counter((r["row"]["doc_id"], round(r["log_weight"], 6)) for r in every) == want
    kept = importance.importance_draws(frame(spark, texts), labels, ["doc_id"]).collect()
    draws = sorted((r["draw"] for r in every), reverse=True)
    assert 0 < len(kept) <= len(every) and min(r["draw"] for r in kept) == draws[len(kept) - 1]


def test_filtering_stages_keep_columns_of_any_name(spark, scratch_dir):
    names = ["_id", "_row", "id", "text_row", "whole", "row", "log_weight", "draw", "noise", "bag", "number", "kept"]
    texts = [*ODD, *((k, prose(80, k // 2)) for k in range(60))]
    docs = frame(spark, texts).select("doc_id", "text", *[importance.F.concat(importance.F.lit(n), "text").alias(n) for n in names])
    labels = [(k, int(k % 5 > 0), int(k % 7 == 0)) for k in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    given = {tuple(r) for r in docs.collect()}
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.keep_good, corpus_pipeline.drop_near_duplicates):
        kept = stage(spark, docs, scratch_dir)
        assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} <= given
    assert kept.count() == len(ODD) - 1 + 30


def test_language_model_counts_and_beats_them(spark):
    texts = [(k, prose(60, k)) for k in range(40)] + [(100 + k, "the cat sat on the mat and " * 30) for k in range(20)] + ODD
    held = [k for k, _ in texts if k is not None and k % 7 == 2]
    rows = {r["doc_id"]: r for r in language_model.score_documents(frame(spark, texts), language_model.F.col("doc_id") % 7 == 2).collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {k: [*split((t or "").translate(lower)), None] for k, t in texts}
    counts = Counter(w for k, own in tokens.items() if k not in held for w in own)
    total = sum(counts.values())
    for k, own in tokens.items():
        want = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert rows[k]["base_score"] == pytest.approx(want) and rows[k]["n_known"] == sum(counts[w] > 0 for w in own)
        assert rows[k]["n_tokens"] == len(own) and rows[k]["train_tokens"] == total and rows[k]["held_out"] == (k in held)
    repeated = [k for k in held if 100 <= k < 120]
    assert all(rows[k]["score"] > rows[k]["base_score"] for k in repeated)


def test_components_of_chains_stars_and_rings(spark):
    links = [(k, k + 1) for k in range(0, 40)] + [(100, k) for k in range(101, 150)] + [(200, 201), (201, 202), (202, 200), (7, 7), (300, 300)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 150)} | {200: 200, 201: 200, 202: 200}


@pytest.mark.parametrize("run", [
    lambda d, s: bpe.encode_documents(d, VOCABULARY),
    lambda d, s: packing.pack_documents(d, VOCABULARY),
    lambda d, s: near_duplicates.near_duplicates(d),
    lambda d, s: passages.repeated_passages(d),
    lambda d, s: language_model.score_documents(d, language_model.F.lit(False)),
    lambda d, s: vectors.near_vectors(s.createDataFrame([], "vec_id long, embedding array<float>")),
    lambda d, s: pivot_search.largest_products(*[s.createDataFrame([], "vec_id long, embedding array<float>")] * 2),
])
def test_empty_tables_give_empty_results(spark, run):
    assert run(frame(spark, []), spark).count() == 0
