"""Incremental and streaming upkeep of the clean battle table and daily usage.

- ``incremental_ingest`` applies raw log files that the table has not seen
  yet, a few files per commit, in name order. The applied file names are part
  of each commit, so a restart skips what is done and a rerun with no new file
  changes nothing.
- ``stream_clean_battles`` reads raw rows as a Structured Streaming source and
  merges every micro-batch into the same kind of table. Stream progress is in
  the query's checkpoint folder. Merging is idempotent, so a batch replayed
  after a stop, or by a stream with a new checkpoint folder, changes nothing.
- ``stream_daily_card_usage`` also keeps a per-day card usage table: after each
  merge it recomputes only the days that batch touched, from the clean table,
  so a battle repeated across batches still counts once and late rows update
  the day of their battle time.

No watermark is needed: state is the stored table itself, which holds every
day, so lateness never drops a row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crownlens.operators import analytics as A
from crownlens.operators import cleaning as C
from crownlens.session import new_work_subdir
from crownlens.sources.battles import RAW_SCHEMA_WITH_SOURCE
from crownlens.sources.sinks import write_parquet
from crownlens.streaming.store import BattleTableStore, TableState


def pending_files(raw: DataFrame, state: TableState) -> list[str]:
    """Source files present in ``raw`` and not yet applied, in name order."""
    names = [r["source_file"] for r in raw.select("source_file").distinct().collect()]
    done = set(state.sources)
    return sorted(n for n in names if n not in done)


def rows_by_file(raw: DataFrame, files: list[str]) -> DataFrame:
    """The valid typed rows of some log files, written once so that each file can be read by itself."""
    typed = C.coerce_types(raw.filter(F.col("source_file").isin(files)), "source_file")
    rows = typed.transform(C.valid_battles).transform(C.valid_decks)
    path = write_parquet(rows, new_work_subdir(raw.sparkSession, "rows-by-file"), partition_by=["source_file"])
    return raw.sparkSession.read.schema(rows.schema).parquet(path)


def incremental_ingest(raw: DataFrame, store: BattleTableStore, files_per_batch: int = 3, max_batches: int | None = None) -> TableState:
    """Apply the raw files the table has not seen, ``files_per_batch`` per commit.

    ``max_batches`` stops early (as a scheduler's time slot would); calling
    again resumes with the next unapplied file.
    """
    state = store.state()
    todo = pending_files(raw, state)
    if max_batches is not None:
        todo = todo[: max_batches * files_per_batch]
    if not todo:
        return state
    rows = rows_by_file(raw, todo)
    for start in range(0, len(todo), files_per_batch):
        batch = todo[start : start + files_per_batch]
        state = store.merge(rows.filter(F.col("source_file").isin(batch)).drop("source_file"), sources=batch)
    return state


def read_raw_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw log rows arriving as Parquet files under ``source_dir``."""
    return (
        spark.readStream.schema(RAW_SCHEMA_WITH_SOURCE)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )


class DailyUsageStore:
    """Per-day card usage kept next to a clean table; each day is one folder.

    Commits follow the same pattern as the battle store: day folders under a
    fresh id, then one log line naming the folder of every day.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.inner = BattleTableStore(spark, root)
        self.spark = spark

    def state(self) -> TableState:
        return self.inner.state()

    def table(self) -> DataFrame:
        st = self.state()
        if not st.days:
            return self.spark.createDataFrame([], "match_date date, card_id bigint, card_count bigint, usage_pct double")
        paths = [f"{self.inner.root}/{p}" for _, p in sorted(st.days.items())]
        return self.spark.read.schema("usage_date date, card_id bigint, card_count bigint, usage_pct double").parquet(*paths).select(
            F.col("usage_date").alias("match_date"), "card_id", "card_count", "usage_pct"
        )

    def refresh(self, battles: BattleTableStore, days: list[str]) -> TableState:
        """Recompute the usage of ``days`` from the clean table and commit."""
        st = self.state()
        after_days = dict(st.days)
        if days:
            usage = A.daily_card_usage(battles.table_of_days(days)).withColumn("usage_date", F.col("match_date"))
            out = f"data/commit={uuid.uuid4().hex}"
            usage.write.mode("errorifexists").partitionBy("match_date").parquet(f"{self.inner.root}/{out}")
            for d in days:
                after_days[d] = f"{out}/match_date={d}"
        after = TableState(st.version + 1, after_days, [])
        self.inner._commit(after)
        return after


def _merge_batch(store: BattleTableStore, usage: DailyUsageStore | None):
    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = C.validated_rows(batch).persist()
        try:
            days = sorted(r["d"] for r in rows.select(F.date_format("match_ts", "yyyy-MM-dd").alias("d")).distinct().collect())
            store.merge(rows)
        finally:
            rows.unpersist()
        if usage is not None:
            usage.refresh(store, days)

    return apply


def stream_clean_battles(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    checkpoint: str,
    usage_root: str | None = None,
    files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Start the streaming ingest; returns the running (or finished) query.

    With ``available_now`` the query processes what has arrived and stops,
    which is how a scheduled run catches up; without it, it keeps running.
    """
    store = BattleTableStore(spark, table_root)
    usage = DailyUsageStore(spark, usage_root) if usage_root else None
    writer = read_raw_stream(spark, source_dir, files_per_trigger).writeStream.foreachBatch(_merge_batch(store, usage)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
