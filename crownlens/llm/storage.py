"""Column names and batch sizes for steps over whole documents."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(df: DataFrame, name: str) -> str:
    """A column name like ``name`` that the DataFrame doesn't have in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def small_batches(docs: DataFrame) -> DataFrame:
    """Have the session hand texts to Python in small batches, and return the documents.

    By default a batch holds 10,000 rows, which for long texts fills the memory
    of every Python worker.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    return docs
