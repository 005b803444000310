"""Streaming ingest over a landing folder: a stop and restart give the rebuild."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from crownlens.operators import analytics as A
from crownlens.operators import cleaning as C
from crownlens.streaming.ingest import DailyUsageStore, stream_clean_battles
from crownlens.streaming.store import BattleTableStore


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_restart_reaches_the_full_rebuild(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "battle_log.parquet"))
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    root = tempfile.mkdtemp(prefix="stream-")
    landing = f"{root}/landing"
    for name in files[:5]:
        raw.filter(F.col("source_file") == name).coalesce(1).write.parquet(f"{landing}/{name}")
    args = (spark, landing, f"{root}/battles", f"{root}/progress", f"{root}/usage")
    stream_clean_battles(*args, files_per_trigger=2).awaitTermination()
    # more files arrive while the stream is stopped
    for name in files[5:8]:
        raw.filter(F.col("source_file") == name).coalesce(1).write.parquet(f"{landing}/{name}")
    stream_clean_battles(*args, files_per_trigger=3).awaitTermination()
    # a stream with a new progress folder counts its batches from 0 again, and still adds what is new
    for name in files[8:]:
        raw.filter(F.col("source_file") == name).coalesce(1).write.parquet(f"{landing}/{name}")
    stream_clean_battles(spark, landing, f"{root}/battles", f"{root}/progress-2", f"{root}/usage", files_per_trigger=6).awaitTermination()
    battles = BattleTableStore(spark, f"{root}/battles").table()
    rebuild = C.clean_battles(raw)
    assert rows_of(battles) == rows_of(rebuild.select(*C.CLEAN_COLUMNS))
    usage = DailyUsageStore(spark, f"{root}/usage").table()
    assert rows_of(usage) == rows_of(A.daily_card_usage(rebuild).select("match_date", "card_id", "card_count", "usage_pct"))
