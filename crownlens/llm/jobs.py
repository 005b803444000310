"""The corpus operators as jobs over a folder of tables.

Every job takes a session and the folder that holds ``documents``, ``labels``,
``benchmark``, ``embeddings`` and ``pages``, one Parquet file or folder each,
reads its whole table and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crownlens.llm.contamination import leaked_items
from crownlens.llm.filter_audit import audit_filters
from crownlens.llm.infill import infill_documents, with_restored_text
from crownlens.llm.language import document_languages
from crownlens.llm.neighbours import nearest_neighbours
from crownlens.llm.passages import repeated_passages
from crownlens.llm.quality import fit_quality, score_quality
from crownlens.llm.sharding import shard_documents
from crownlens.llm.simhash import link_near_copies
from crownlens.llm.subwords import encode_documents, read_model
from crownlens.llm.urls import judge_urls
from crownlens.llm.vector_copies import link_vector_copies

#: The filter list that pages are judged by: a verdict, and a host with the beginning of a path.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def subword_model() -> bytes:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names, read once by the driver."""
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, as learned from the labelled ones."""
    docs = table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality(docs, table(spark, data_dir, "labels")))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword tokens of every document, checked by decoding."""
    return encode_documents(table(spark, data_dir, "documents"), subword_model())


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return repeated_passages(table(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """An even, random place in one of eight shards for every document."""
    return shard_documents(table(spark, data_dir, "documents"), shards=8)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), k=20, every=20)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the filter list, or what it teaches, allows or blocks each page's URL."""
    return judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, as learned from the labelled ones."""
    return document_languages(table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and component of near copies."""
    return link_near_copies(table(spark, data_dir, "documents"), words=4, max_bits=4)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return leaked_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle form and of the text restored from it."""
    made = with_restored_text(infill_documents(table(spark, data_dir, "documents")))
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("output", "restored")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each quality filter removes from each language, in every order of the filters."""
    return audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def near_vector_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings of equal label with a cosine of 0.93 or more."""
    return link_vector_copies(table(spark, data_dir, "embeddings"), similarity=0.93)
