"""A clean battle table kept current by merges, safe to stop at any point.

The table lives under one root folder on the shared file system:

- ``data/commit=<id>/match_date=<day>/``: the rows of each day rewritten by
  one commit;
- ``log/version=<n>/attempt=<id>/``: one JSON line describing the whole table after commit
  ``n``: the folder that holds each day and the source files applied.

A commit writes its day folders first and its log line last, each under a
fresh id, so nothing is ever overwritten or deleted. A stop before the log line
leaves the previous state in force and the half-written folders are never
read, so redoing the work is safe. Merging keeps, per battle key, the row
with the smallest remaining fields, which is the rule of a full rebuild, so the
final table equals a rebuild over the same rows whatever the batch order, and
applying the same rows twice changes nothing.

A merge touches only the days its new rows fall on: those days are read back,
unioned with the new rows, reduced by battle key and rewritten. Other days keep
their folders. Late rows land on the day of their battle time.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crownlens.operators import cleaning as C


@dataclass
class TableState:
    """The table as of one commit."""

    version: int = 0
    days: dict[str, str] = field(default_factory=dict)
    sources: list[str] = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps({"version": self.version, "days": self.days, "sources": self.sources}, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "TableState":
        d = json.loads(text)
        return TableState(int(d["version"]), dict(d["days"]), list(d["sources"]))


def clean_to_typed(battles: DataFrame) -> DataFrame:
    """The columns of clean or typed rows that de-duplication compares."""
    return battles.select(*C.BATTLE_KEY, *C.TIE_BREAK_FIELDS)


class BattleTableStore:
    """Merge-by-key storage of the clean battle table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # --- reading ------------------------------------------------------------

    def state(self) -> TableState:
        """The state of the last complete commit (an empty table before any)."""
        try:
            log = self.spark.read.text(f"{self.root}/log")
        except Exception as exc:  # the log folder does not exist yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return TableState()
            raise
        if "version" not in log.columns:
            return TableState()
        last = log.orderBy(F.col("version").desc()).select("value").first()
        return TableState.from_json(last["value"]) if last else TableState()

    def table(self, state: TableState | None = None) -> DataFrame:
        """The clean battle table of ``state`` (the latest by default)."""
        st = state or self.state()
        if not st.days:
            return self.spark.createDataFrame([], self._schema())
        paths = [f"{self.root}/{p}" for _, p in sorted(st.days.items())]
        return self.spark.read.schema(self._schema()).parquet(*paths).select(*C.CLEAN_COLUMNS)

    def table_of_days(self, days: list[str], state: TableState | None = None) -> DataFrame:
        """Only the given days of the table, reading just their folders."""
        st = state or self.state()
        kept = {d: p for d, p in st.days.items() if d in set(days)}
        return self.table(TableState(st.version, kept, st.sources))

    def _schema(self):
        return (
            "match_id bigint, match_ts timestamp_ntz, gamemode bigint, p1_tag string, p2_tag string, "
            "p1_trophies bigint, p2_trophies bigint, p1_crowns bigint, p2_crowns bigint, "
            "player_cards array<bigint>, opponent_cards array<bigint>, target_win tinyint, "
            "crown_diff bigint, trophy_diff bigint"
        )

    # --- writing ------------------------------------------------------------

    def merge(self, validated: DataFrame, sources: list[str] | None = None) -> TableState:
        """Merge validated typed rows (``cleaning.validated_rows``) and commit.

        ``sources`` are recorded as applied. Rows that were merged before change
        nothing, so a batch may be sent again. The rows are read twice, first for
        their days alone, so they should be stored or cached.
        """
        st = self.state()
        days = sorted(r["day"] for r in validated.select(F.date_format("match_ts", "yyyy-MM-dd").alias("day")).distinct().collect())
        days_after = dict(st.days)
        if days:
            rows = clean_to_typed(validated)
            old_paths = [f"{self.root}/{st.days[d]}" for d in days if d in st.days]
            if old_paths:
                rows = rows.unionByName(clean_to_typed(self.spark.read.schema(self._schema()).parquet(*old_paths)))
            # Repeats among the new rows and those already stored are folded in one step.
            merged = C.derive_outcome(C.dedupe_battles(rows)).withColumn("match_date", F.to_date("match_ts"))
            out = f"data/commit={uuid.uuid4().hex}"
            merged.write.mode("errorifexists").partitionBy("match_date").parquet(f"{self.root}/{out}")
            for d in days:
                days_after[d] = f"{out}/match_date={d}"
        applied = sorted(set(st.sources) | set(sources or []))
        after = TableState(st.version + 1, days_after, applied)
        self._commit(after)
        return after

    def _commit(self, state: TableState) -> None:
        self.spark.createDataFrame([(state.to_json(),)], "value string").coalesce(1).write.mode("errorifexists").text(
            f"{self.root}/log/version={state.version}/attempt={uuid.uuid4().hex}"
        )
