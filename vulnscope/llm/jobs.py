"""Corpus jobs over a folder of Parquet tables, each taking ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnscope.llm import language_id
from vulnscope.llm.backoff_scores import backoff_scores
from vulnscope.llm.chat_views import speaker_views
from vulnscope.llm.minhash_copies import minhash_copies
from vulnscope.llm.page_text import main_text
from vulnscope.llm.phrase_mining import collocations
from vulnscope.llm.piece_transducer import encode_pieces
from vulnscope.llm.quality_rules import judge_documents
from vulnscope.llm.sequence_packing import pack_documents
from vulnscope.llm.shingle_join import near_copies
from vulnscope.llm.source_divergence import source_divergences
from vulnscope.llm.url_rules import judge_urls
from vulnscope.llm.vector_search import nearest_vectors


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def conversation_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation from the view of each of its speakers."""
    return speaker_views(_table(spark, source_dir, "conversations"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rule ledger of every document with its verdict."""
    return judge_documents(_table(spark, source_dir, "documents"))


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return judge_urls(_table(spark, source_dir, "pages")).drop("url")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share nine in ten of their three-word shingles."""
    return near_copies(_table(spark, source_dir, "documents"), words=3, percent=90)


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's score under the n-gram counts of all others."""
    return backoff_scores(_table(spark, source_dir, "documents"))


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return nearest_vectors(_table(spark, source_dir, "embeddings"), every=50, k=5)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document."""
    docs = _table(spark, source_dir, "documents")
    return language_id.identify_languages(language_id.document_evidence(docs), language_id.text_model(docs))


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every web page, by a text model of the documents."""
    model = language_id.text_model(_table(spark, source_dir, "documents"))
    pages = language_id.page_evidence(_table(spark, source_dir, "pages"))
    return language_id.identify_languages(pages, model, id_col="page_id")


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subword piece ids of every document."""
    return encode_pieces(_table(spark, source_dir, "documents"))


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(_table(spark, source_dir, "pages"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents' tokens placed in sequences of 2048."""
    return pack_documents(_table(spark, source_dir, "documents"))


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest fixed phrases of each language of the documents."""
    return collocations(_table(spark, source_dir, "documents"))


def document_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the documents' sources differ in their use of words."""
    return source_divergences(_table(spark, source_dir, "documents"))


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near copies among the documents, and the one of each group that stays."""
    return minhash_copies(_table(spark, source_dir, "documents"))
