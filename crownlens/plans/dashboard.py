"""All tables behind the dashboard pages, published together from one state of the battles."""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crownlens.operators import analytics as A
from crownlens.operators import strategy as S
from crownlens.plans.queries import card_rankings
from crownlens.plans.tables import Tables
from crownlens.session import new_work_subdir, work_dir
from crownlens.sources.sinks import write_manifest, write_parquet
from crownlens.streaming.history import HeadlineHistory, update_history


def published_tables(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """The latest complete run below ``root`` and the path of each of its tables (0 and none before any)."""
    try:
        runs = spark.read.text(f"{root}/runs")
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return 0, {}
    last = runs.orderBy(F.desc("run"), F.desc("value")).select("run", "value").first()
    return int(last["run"]), json.loads(last["value"])


def publish_dashboard(t: Tables, root: str) -> dict[str, str]:
    """Write every dashboard table below ``root`` and make them the current ones.

    A run writes to a folder of its own and names its tables last, in one
    step. Readers see the tables of the run before until then, and never a mix.
    """
    battles, lookup, cards = t.battles, t.lookup, t.cards
    out, paths = f"{root}/tables/{uuid.uuid4().hex}", {}

    def publish(name: str, table: DataFrame) -> DataFrame:
        paths[name] = write_parquet(table, f"{out}/{name}")
        return t.spark.read.parquet(paths[name])

    publish("match_overview", A.match_overview(battles))
    publish("distinct_counts", A.distinct_counts(battles))
    publish("crown_distribution", A.crown_distribution(battles))
    publish("card_usage", A.card_usage(battles, lookup))
    publish("archetype_stats", A.archetype_stats(battles, lookup))
    publish("composition_stats", A.composition_stats(battles, lookup))
    publish("feature_histograms", A.feature_histograms(battles, lookup))
    publish("popular_decks", A.popular_decks(battles, lookup))
    publish("daily_card_usage", A.daily_card_usage(battles, A.top_card_ids(battles, lookup, 5)))
    publish("top_decks", A.top_decks(A.deck_lookup(battles, lookup)))
    publish("archetype_matchups", S.archetype_matchups(battles, lookup))
    payoff = publish("payoff_matrix", S.payoff_matrix(battles, lookup))
    publish("strategy_dominance", S.dominance(payoff))
    publish("best_responses", S.best_responses(payoff))
    publish("strategy_summary", S.strategy_summary(payoff))
    publish("matchup_extremes", S.matchup_extremes(payoff))
    publish("equilibrium_mix", S.equilibrium_mix(payoff))
    publish("ranking_leaderboard", A.ranking_leaderboard(card_rankings(t), cards)[0])
    run, _ = published_tables(t.spark, root)
    write_manifest(t.spark, f"{root}/runs/run={run + 1}/attempt={uuid.uuid4().hex}", paths)
    return paths


def refresh_dashboard_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish all dashboard tables and return their names and row counts.

    ``root`` defaults to a folder of the shared work folder that belongs to the
    present battle log.
    """
    t = Tables(spark, data_dir)
    paths = publish_dashboard(t, root or f"{work_dir(spark)}/dashboard/{t.version}")
    counts = [(name, spark.read.parquet(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def dashboard_history(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """The headline figures after each daily log file, from files that the history doesn't have yet.

    ``history_dir`` names the history to continue; without it a new one starts.
    """
    history = HeadlineHistory(spark, history_dir or new_work_subdir(spark, "dashboard-history"))
    return update_history(Tables(spark, data_dir).raw("battle_log"), history)
