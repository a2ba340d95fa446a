"""Builds packed training sequences from raw documents.

Documents without an identifiable language and toxic documents go, one document of
each group of equal and of near-duplicate texts stays, and what is left is tokenised
and packed.  Each stage writes its result and the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.batches import keep_rows
from ledgerloom.llm.exact_dedup import group_equal_texts
from ledgerloom.llm.language_id import keep_identified
from ledgerloom.llm.near_texts import group_near_texts
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.toxicity import keep_civil
from ledgerloom.session import run_folder
from ledgerloom.sources.tables import read_table


def drop_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, the one with the largest id."""
    return keep_rows(docs, group_equal_texts(docs, run_folder(spark, "equal-texts")).where(F.col("kept")))


def drop_near_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by near-duplicate texts, the one with the smallest id."""
    return keep_rows(docs, group_near_texts(docs, run_folder(spark, "near-texts")).where(F.col("kept")))


STAGES = [
    ("language", keep_identified),
    ("toxicity", keep_civil),
    ("exact duplicates", drop_equal_texts),
    ("near duplicates", drop_near_texts),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents below ``sf_dir``: the packed pieces."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
