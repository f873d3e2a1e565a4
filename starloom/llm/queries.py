"""The operators applied to whole tables of a data folder, with production parameters.

Each function takes a session and the folder that holds ``documents.parquet``
and the other tables, and returns one frame over all rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe, importance, language_model, near_duplicates, packing, passages, pivot_search, token_pairs, url_filter, vectors
from starloom.llm import toxicity as tox
from starloom.llm.address_labels import labelled_addresses


def word_vocabulary() -> str:
    """The file of the word-end BPE vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: token count and digests of its token ids and of the text decoded from them."""
    encoded = bpe.encode_documents(table(spark, sf_dir, "documents"), word_vocabulary())
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as pieces placed in sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, sf_dir, "documents"), word_vocabulary())


def held_out(folds: int, fold: int):
    """Whether a document belongs to the fold kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from four fifths of the labels."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    lexicon = tox.learn_lexicon(docs, labels.where(~held_out(5, 0)))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), tox.toxicity("text", lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document: five-word shingles, weighted similarity of 0.8 or more."""
    return near_duplicates.near_duplicates(table(spark, sf_dir, "documents"))


def quality_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents kept by importance resampling towards those labelled good, with their weights."""
    labels = table(spark, sf_dir, "labels").withColumnRenamed("quality", "good")
    drawn = importance.importance_draws(table(spark, sf_dir, "documents"), labels, ["doc_id"])
    return drawn.select("row.doc_id", "log_weight", "draw")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 50-word passages that an earlier document has, as counts and a digest."""
    return passages.repeated_passages(table(spark, sf_dir, "documents"))


#: The web filter's rules: host, path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's address judged by the rules, or by a classifier learned from the labelled addresses."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge(table(spark, sf_dir, "pages"), rules, labelled_addresses(spark))


def near_vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.9 or more."""
    return vectors.near_vectors(table(spark, sf_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others."""
    rows = table(spark, sf_dir, "embeddings")
    return pivot_search.largest_products(rows, rows.where("vec_id % 50 = 0"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under the language model, learned from six sevenths of them."""
    return language_model.score_documents(table(spark, sf_dir, "documents"), held_out(7, 2))


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model line up in every document."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_pairs.align_tokens(table(spark, sf_dir, "documents"), *paths)
