"""Turn raw documents into packed training sequences.

Toxic documents go, one document of each group of near duplicates stays, documents
that hold benchmark passages go, personal data is masked, and what is left is
packed. Each stage works on all that the one before it kept, written as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.decontamination import find_contamination, is_contaminated
from gridpulse.llm.near_duplicates import near_duplicate_groups
from gridpulse.llm.packing import pack, tokenized_pieces
from gridpulse.llm.personal_data import sanitised
from gridpulse.llm.storage import held, released, stored
from gridpulse.llm.toxicity import score_toxicity, train


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = train(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    rows = held(docs, "text")
    return score_toxicity(rows, model).where("toxicity < 0.5").select(*released(rows, docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the smallest id of each group of near duplicates."""
    extra = near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(stored(extra), "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    rows = held(docs, "text")
    found = find_contamination(rows, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.where(~is_contaminated(F.col("contamination"))).select(*released(rows, docs.columns))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Mask personal data; n_chars, where there is one, follows the text."""
    clean = sanitised(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the tokenized documents into sequences of 2048 tokens."""
    return pack(tokenized_pieces(docs, os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables))
    return docs
