"""Headline figures of the clean battles after each daily log file, kept as a table.

Each file costs its own rows and the stored battles of the days they fall on.
What a file changes is written under a fresh id: battles that are new or that
replace a stored one (with the row replaced), players not seen before, and by
how much each card's decks grew. The file's line of figures comes last and
names that id, so a stop before it leaves nothing that is ever read, and the
file is applied again. One run at a time may add to a history.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from crownlens.operators import cleaning as C
from crownlens.streaming.ingest import rows_by_file

_REST = "p1_trophies bigint, p1_crowns bigint, player_cards array<bigint>, p2_trophies bigint, p2_crowns bigint, opponent_cards array<bigint>"
_CHANGES = {
    "battles": f"match_ts timestamp_ntz, p1_tag string, p2_tag string, gamemode bigint, {_REST}, replaced struct<{_REST.replace(' ', ':').replace(',:', ',')}>, match_date date",
    "players": "tag string",
    "cards": "card bigint, decks bigint",
}
FIGURES = ["source_file", "total_matches", "player1_win_rate", "avg_trophies", "unique_cards", "unique_players", "new_players"]
_LINE = (
    "source_file string, total_matches bigint, player1_win_rate double, avg_trophies double, unique_cards bigint, unique_players bigint, "
    "new_players bigint, wins bigint, trophies bigint, change string, number int"
)


class HeadlineHistory:
    """The figures after each applied file, and the changes they rest on, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def lines(self) -> list[Row]:
        """One line per applied file, in the order of application."""
        try:
            return self.spark.read.schema(_LINE).option("recursiveFileLookup", "true").parquet(f"{self.root}/figures").orderBy("number").collect()
        except AnalysisException as missing:
            if "PATH_NOT_FOUND" not in str(missing):
                raise
            return []

    def table(self) -> DataFrame:
        """One row per applied file, describing all battles up to and with it."""
        return self.spark.createDataFrame(self.lines(), _LINE).select(*FIGURES)

    def _changes(self, kind: str, lines: list[Row]) -> DataFrame:
        if not lines:
            return self.spark.createDataFrame([], _CHANGES[kind])
        paths = [f"{self.root}/{kind}/change={line.change}" for line in lines]
        return self.spark.read.schema(_CHANGES[kind]).option("basePath", f"{self.root}/{kind}").parquet(*paths)

    def apply(self, source_file: str, rows: DataFrame) -> None:
        """Add a file's valid battle rows and its line of figures."""
        before, change = self.lines(), uuid.uuid4().hex
        after = Row(change=change)

        def keep(kind: str, changes: DataFrame, *by: str) -> DataFrame:
            changes.write.partitionBy(*by).parquet(f"{self.root}/{kind}/change={change}")
            return self._changes(kind, [after])

        rest = F.struct(*C.TIE_BREAK_FIELDS)
        days = [r.day for r in rows.select(F.to_date("match_ts").alias("day")).distinct().collect()]
        held = C.dedupe_battles(self._changes("battles", before).filter(F.col("match_date").isin(days))).select(*C.BATTLE_KEY, rest.alias("replaced"))
        new = C.dedupe_battles(rows).join(held, C.BATTLE_KEY, "left").filter(F.col("replaced").isNull() | (rest < F.col("replaced")))
        battles = keep("battles", new.withColumn("match_date", F.to_date("match_ts")), "match_date")

        def grown(value: Column, replaced: Column) -> Column:
            return F.coalesce(F.sum(value - F.coalesce(replaced, F.lit(0))), F.lit(0))

        old = F.col("replaced")
        sums = battles.agg(
            F.count_if(old.isNull()).alias("battles"),
            grown((F.col("p1_crowns") > F.col("p2_crowns")).cast("int"), (old["p1_crowns"] > old["p2_crowns"]).cast("int")).alias("wins"),
            grown(F.col("p1_trophies") + F.col("p2_trophies"), old["p1_trophies"] + old["p2_trophies"]).alias("trophies"),
        ).first()
        added = battles.select(F.explode(F.concat("player_cards", "opponent_cards")).alias("card"), F.lit(1).alias("n"))
        removed = battles.select(F.explode(F.concat(old["player_cards"], old["opponent_cards"])).alias("card"), F.lit(-1).alias("n"))
        keep("cards", added.union(removed).groupBy("card").agg(F.sum("n").alias("decks")).filter("decks != 0"))
        cards = self._changes("cards", [*before, after]).groupBy("card").agg(F.sum("decks").alias("decks")).filter("decks > 0").count()
        tags = battles.filter(old.isNull()).select(F.explode(F.array("p1_tag", "p2_tag")).alias("tag")).distinct()
        players = keep("players", tags.join(self._changes("players", before), "tag", "left_anti")).count()

        last = before[-1] if before else Row(total_matches=0, unique_players=0, wins=0, trophies=0, number=0)
        total, wins, trophies = last.total_matches + sums.battles, last.wins + sums.wins, last.trophies + sums.trophies
        rates = (100.0 * wins / total, trophies / 2.0 / total) if total else (None, None)
        line = (source_file, total, *rates, cards, last.unique_players + players, players, wins, trophies, change, last.number + 1)
        self.spark.createDataFrame([line], _LINE).coalesce(1).write.parquet(f"{self.root}/figures/{change}")


def update_history(raw: DataFrame, history: HeadlineHistory, max_files: int | None = None) -> DataFrame:
    """Apply the log files that the history doesn't have, in name order, and return its table.

    ``max_files`` stops early; the next call goes on with the file after.
    """
    done = {line.source_file for line in history.lines()}
    todo = sorted(r.source_file for r in raw.select("source_file").distinct().collect() if r.source_file not in done)[:max_files]
    if todo:
        rows = rows_by_file(raw, todo)
        for name in todo:
            history.apply(name, rows.filter(F.col("source_file") == name).drop("source_file"))
    return history.table()
