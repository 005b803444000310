"""From raw documents to training tokens, in five stages.

Documents in no known language go; of each group of near copies one stays;
passages that an earlier document holds are cut; documents that hold a
benchmark item go; what is left is encoded. Each stage is a function of
``(spark, docs, data_dir)`` and works on what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crownlens.llm.contamination import drop_leaks
from crownlens.llm.jobs import subword_model, table
from crownlens.llm.language import keep_identified
from crownlens.llm.passages import cut_repeated_passages
from crownlens.llm.simhash import keep_one_of_each
from crownlens.llm.subwords import encode_documents
from crownlens.sources.sinks import stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or in a language that the model can't tell."""
    return keep_identified(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each component of near copies."""
    return keep_one_of_each(docs, words=4, max_bits=4)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds."""
    return cut_repeated_passages(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaks(docs, table(spark, data_dir, "benchmark"))


def subword_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode what is left."""
    return encode_documents(docs, subword_model())


STAGES = [
    ("language identification", known_language),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_items),
    ("subword encoding", subword_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each stage's result written before the next."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
