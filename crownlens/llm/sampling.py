"""Bounded, repeatable samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the third of documents that models never learn from, by the id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def sample_ids(labelled: DataFrame, per_class: int) -> DataFrame:
    """About ``per_class`` rows ``doc_id, label`` of each label, or all if it has fewer; the same on every run.

    A label's share of the hash range follows from its number of rows, so each
    row is judged by itself and no task sees all rows of a label.
    """
    usable = labelled.select("doc_id", "label").filter(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
    share = usable.groupBy("label").agg((F.lit(float(per_class)) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    # There are few labels, and far fewer than rows: the join takes them to the rows.
    return usable.join(share, "label").filter(place < F.col("share")).select("doc_id", "label")
