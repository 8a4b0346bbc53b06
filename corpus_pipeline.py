"""From raw documents to packed training sequences, in four stages.

Each stage takes ``(spark, docs, source_dir)``.  All but the last return the
documents they keep, with the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnscope.llm.language_id import keep_identified
from vulnscope.llm.quality_rules import keep_documents
from vulnscope.llm.sequence_packing import pack_documents
from vulnscope.llm.shingle_join import keep_first_copies
from vulnscope.sources.staging import materialize


def in_known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return keep_identified(docs)


def of_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_documents(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares most five-word shingles."""
    return keep_first_copies(docs, words=5, percent=80)


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' tokens placed in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", in_known_language),
    ("quality", of_good_quality),
    ("near copies", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table, each result written before the next."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, source_dir))
    return STAGES[-1][1](spark, docs, source_dir)
