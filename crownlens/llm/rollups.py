"""Token totals of a changing corpus, kept up to date by signed changes.

The ledger is a folder. Each batch adds signed entries: what a document counted
before with a minus, what it counts now with a plus. Entries only add up, so
totals by source, language and tokenizer are sums of small per-batch deltas, and
no batch reads texts that did not change. A batch counts from the moment its
commit record is written, which comes last; one that stops earlier leaves files
that nobody reads, and one that is sent again changes nothing.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crownlens.llm.storage import small_batches
from crownlens.sources.sinks import stored

GROUP = ["source", "lang", "tokenizer"]
COUNTS = ["documents", "tokens"]
_ENTRY = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long"


@lru_cache(maxsize=2)
def _tokenizer(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The model as it is given, built once in each Python process."""
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def count_tokens(docs: DataFrame, model: bytes, tokenizer: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer, tokens`` for every row; a null text has none."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        words, out = _tokenizer(model), []
        for at in range(0, len(texts), 256):
            part = texts.iloc[at : at + 256]
            ids = words.encode(["" if t is None else t for t in part], num_threads=1)
            out += map(len, ids)
        return pd.Series(out, dtype="int64")

    return small_batches(docs).select(F.col("doc_id").cast("long"), "source", "lang", F.lit(tokenizer).alias("tokenizer"), count("text").alias("tokens"))


class TokenLedger:
    """A folder of signed token counts. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        spark.createDataFrame([], "batch string, attempt string").coalesce(1).write.mode("ignore").parquet(f"{self.root}/commits/none")
        for table in ("entries", "deltas"):
            spark.createDataFrame([], _ENTRY).coalesce(1).write.mode("ignore").parquet(f"{self.root}/{table}/attempt=none")

    def _commits(self) -> DataFrame:
        """One attempt for each committed batch."""
        found = self.spark.read.schema("batch string, attempt string").option("recursiveFileLookup", "true").parquet(f"{self.root}/commits")
        return found.groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def _committed(self, table: str) -> DataFrame:
        rows = self.spark.read.schema(f"{_ENTRY}, attempt string").parquet(f"{self.root}/{table}")
        return rows.join(self._commits().select("attempt"), "attempt").drop("attempt")

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Apply a batch of changes once; False if the batch was committed before.

        ``changes`` holds ``doc_id, source, lang, tokenizer, tokens`` and
        ``deleted``. For each document and tokenizer in it, all earlier counts
        give way to the batch's rows that aren't deletions; rows that repeat an
        id count together. Rows without an id add up and can't be revised.
        Null tokens count as none. Other columns are ignored.
        """
        if not self._commits().filter(F.col("batch") == batch).isEmpty():
            return False
        key = ["doc_id", "tokenizer"]
        changes = stored(changes.select("doc_id", *GROUP, "tokens", F.coalesce("deleted", F.lit(False)).alias("deleted")), "changes")
        new = changes.filter(~F.col("deleted")).select("doc_id", *GROUP, F.lit(1).cast("long").alias("documents"), F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"))
        touched = changes.select(*key).filter("doc_id is not null").distinct().toDF("touched_id", "touched_tokenizer")
        same = (F.col("doc_id") == F.col("touched_id")) & F.col("tokenizer").eqNullSafe(F.col("touched_tokenizer"))
        old = self._committed("entries").join(touched, same, "left_semi").select("doc_id", *GROUP, *[(-F.col(c)).alias(c) for c in COUNTS])
        signed = new.union(old).groupBy("doc_id", *GROUP).agg(*[F.sum(c).alias(c) for c in COUNTS]).filter("documents != 0 or tokens != 0")
        attempt = uuid.uuid4().hex
        signed.write.parquet(f"{self.root}/entries/attempt={attempt}")
        written = self.spark.read.schema(_ENTRY).parquet(f"{self.root}/entries/attempt={attempt}")
        delta = written.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in COUNTS])
        delta.select(F.lit(None).cast("long").alias("doc_id"), *GROUP, *COUNTS).write.parquet(f"{self.root}/deltas/attempt={attempt}")
        name = hashlib.sha256(batch.encode()).hexdigest()
        self.spark.createDataFrame([(batch, attempt)], "batch string, attempt string").coalesce(1).write.mode("append").parquet(f"{self.root}/commits/{name}")
        return True

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens`` over all committed batches."""
        return self._committed("deltas").groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in COUNTS]).filter("documents != 0")
