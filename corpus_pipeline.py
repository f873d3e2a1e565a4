"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and works on all that its predecessor
kept.  All but the last return the columns of ``docs``.  ``labels`` in the
folder ``sf_dir`` teaches the two classifiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import importance, near_duplicates, packing, passages, toxicity
from starloom.llm.queries import table, word_vocabulary
from starloom.llm.tables import written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half; null, empty and blank texts stay."""
    lexicon = toxicity.learn_lexicon(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity("text", lexicon) < 0.5)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn for their likeness to those labelled good; null and empty texts weigh as much as average ones."""
    labels = table(spark, sf_dir, "labels").withColumnRenamed("quality", "good")
    return importance.resample(docs, labels).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, with the group's smallest id; null, empty and blank texts all stay."""
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; null and empty texts stay as they are, ``n_chars`` follows the text."""
    return passages.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences; a null or empty text is one end token."""
    return packing.pack_documents(docs, word_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
