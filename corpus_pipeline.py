"""Cleans a document table for training, stage by stage.

``STAGES`` names the stages in order. Each takes the session, the documents
that its predecessor kept, and the data folder; its result is written as
Parquet and read again before the next one starts, so a lost executor never
sends the work back by more than a stage. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import bpe, decontamination, language, line_dedup, simhash
from reelhouse.llm.texts import shared_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Score from which a predicted language replaces the stated one.
CERTAIN = 0.95


def with_text(docs: DataFrame, text: str) -> DataFrame:
    """The documents with another column as their text, and its length."""
    return docs.withColumn("text", F.col(text)).withColumn("n_chars", F.length("text").cast("bigint")).select(COLUMNS)


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter; correct the language where another one is certain, and fill in missing ones."""
    model = language.train(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(COLUMNS)
    found = language.with_language(docs.select(COLUMNS), model)
    known = found.where(F.col("lang_pred") != language.UNKNOWN)
    certain = F.when(F.col("score") >= CERTAIN, F.col("lang_pred"))
    return known.withColumn("lang", F.coalesce(certain, "lang", "lang_pred")).select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut long lines that many documents repeat; drop documents left without text."""
    kept = line_dedup.with_kept_text(docs.select(COLUMNS), line_dedup.keep_bitmaps(docs))
    return with_text(kept.where((F.col("n_dropped") == 0) | (F.trim("kept_text") != "")), "kept_text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each near-duplicate group."""
    groups = simhash.near_duplicates(docs, width=3, reach=2)
    spare = groups.where("component_id != doc_id").select("doc_id")
    return docs.join(spare, "doc_id", "left_anti").select(COLUMNS)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items; drop documents that mostly consist of them."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return with_text(decontamination.decontaminate(docs.select(COLUMNS), items), "text")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, ready for training, and the text that a model reads in them."""
    coded = bpe.with_tokens(docs.select("doc_id", "lang", "source", "text"), remembered=64 << 20)
    return coded.select("doc_id", "lang", "source", F.size("ids").cast("bigint").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("language", identify_language),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
