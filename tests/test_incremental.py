"""Incremental ingest: resumable, idempotent and equal to a full rebuild."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from crownlens.operators import cleaning as C
from crownlens.streaming.ingest import incremental_ingest
from crownlens.streaming.store import BattleTableStore


def rows_of(df):
    return sorted(tuple(r) for r in df.select(*C.CLEAN_COLUMNS).collect())


def test_resume_after_stop_equals_full_rebuild(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "battle_log.parquet"))
    store = BattleTableStore(spark, tempfile.mkdtemp(prefix="store-"))
    first = incremental_ingest(raw, store, files_per_batch=2, max_batches=2)
    assert len(first.sources) == 4
    done = incremental_ingest(raw, store, files_per_batch=2)
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    assert done.sources == files
    assert rows_of(store.table()) == rows_of(C.clean_battles(raw))
    again = incremental_ingest(raw, store, files_per_batch=2)
    assert again.version == done.version


def test_later_rival_with_smaller_fields_wins(spark):
    from crownlens.sources.battles import RAW_SCHEMA_WITH_SOURCE
    from tests.rows import raw_row

    early = spark.createDataFrame([raw_row(tr1="5300", source="battles_2024-03-05.csv")], RAW_SCHEMA_WITH_SOURCE)
    late = spark.createDataFrame([raw_row(tr1="5100", source="battles_2024-03-06.csv")], RAW_SCHEMA_WITH_SOURCE)
    store = BattleTableStore(spark, tempfile.mkdtemp(prefix="store-"))
    incremental_ingest(early.unionByName(late), store, files_per_batch=1)
    rows = store.table().collect()
    assert len(rows) == 1 and rows[0]["p1_trophies"] == 5100


def test_rows_merged_again_change_nothing(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "battle_log.parquet")).filter(F.col("source_file") < "battles_2024-03-07")
    store = BattleTableStore(spark, tempfile.mkdtemp(prefix="store-"))
    for _ in range(2):
        store.merge(C.validated_rows(raw))
    assert rows_of(store.table()) == rows_of(C.clean_battles(raw))
