"""From raw documents to training sequences: reject poor texts, remove repeated lines, keep one document of
each near-duplicate group, remove benchmark passages' documents, and pack the rest.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written as Parquet and read
again as the next stage's ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, line_dedup, packing, quality, simhash
from quarry.llm.common import read, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from the labels, does not reject."""
    labels = read(spark, sf_dir, "labels")
    model = quality.fit_quality(docs, labels)
    scored = quality.quality_scores(docs, model, name="_quality")
    return scored.where("_quality >= 0.3").select(COLUMNS)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand earlier in the corpus. Those left without any line go."""
    deduped = line_dedup.dedupe_lines(docs)
    left = deduped.where("lines = lines_kept or trim(text) <> ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def unique_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_bits=4).select(COLUMNS)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark text."""
    # never null, and different for documents without an id
    docs = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    found = decontamination.benchmark_overlaps(docs, read(spark, sf_dir, "benchmark"), id_col="_key")
    leaked = stored(found.select(F.col("id").alias("_key")).distinct(), "leaked")
    return docs.join(leaked, "_key", "left_anti").select(COLUMNS)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", good_documents),
    ("lines", unrepeated_lines),
    ("near_duplicates", unique_documents),
    ("benchmarks", clean_of_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
