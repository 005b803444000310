"""End-to-end jobs over one data folder.

Each function takes a session and the folder holding the input tables
(``battle_log``, ``card_catalog``, ``deck_requests``, ``ranking_feed``,
``ranking_pages``, one Parquet each) and returns the job's result DataFrame.
Every job derives its inputs from those tables, so its work grows with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crownlens.functions import decks as D
from crownlens.operators import analytics as A
from crownlens.operators import cleaning as C
from crownlens.operators import features as FT
from crownlens.operators import sequences as SQ
from crownlens.plans.tables import Tables
from crownlens.sources import requests as RQ
from crownlens.session import new_work_subdir
from crownlens.sources.catalog import playable_cards as _playable
from crownlens.sources.sinks import write_csv, write_json_report, write_parquet


# --- cleaning and catalog -------------------------------------------------


def clean_battle_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).battles.select(*C.CLEAN_COLUMNS)


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cleaning_summary(Tables(spark, data_dir).battles)


def check_battle_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key check row, written as JSON; fails after that if ids are missing or repeated."""
    return report_battle_keys(Tables(spark, data_dir).battles, f"{new_work_subdir(spark, 'key-check')}/report")


def report_battle_keys(battles: DataFrame, path: str) -> DataFrame:
    row = C.check_battle_keys(battles).first()
    check = battles.sparkSession.createDataFrame([row], "rows bigint, distinct_ids bigint, null_ids bigint, passed boolean")
    write_json_report(check, path)
    if not row["passed"]:
        raise ValueError(f"battle ids are not unique: {row.asDict()}")
    return check


def read_card_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).cards


def playable_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return _playable(Tables(spark, data_dir).cards).select("card_id", "name", "elixir", "card_type", "rarity")


def card_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.card_vocabulary(Tables(spark, data_dir).battles)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return FT.catalog_coverage(FT.card_vocabulary(t.battles), t.cards)


def resolve_deck_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return RQ.resolve_deck_requests(t.requests, t.lookup)


# --- deck tables ----------------------------------------------------------


def deck_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.deck_keys(Tables(spark, data_dir).battles)


def deck_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return FT.deck_profiles(FT.deck_keys(t.battles), t.lookup)


def archetype_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return FT.archetypes_by_id(FT.deck_keys(t.battles), t.lookup)


def archetype_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return FT.archetypes_by_name(FT.deck_keys(t.battles), t.lookup)


def synergy_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.synergy_flags(FT.deck_keys(Tables(spark, data_dir).battles))


def deck_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return FT.deck_labels(FT.deck_keys(t.battles), t.lookup)


def matchup_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return FT.matchup_differences(t.battles, t.lookup)


# --- descriptive analytics ------------------------------------------------


def match_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.match_overview(Tables(spark, data_dir).battles)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.distinct_counts(Tables(spark, data_dir).battles)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.distinct_counts(Tables(spark, data_dir).battles, approximate=True)


def crown_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.crown_distribution(Tables(spark, data_dir).battles)


def card_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.card_usage(t.battles, t.lookup)


def deck_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.deck_usage(Tables(spark, data_dir).battles)


def card_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.card_win_rates(Tables(spark, data_dir).battles)


def card_win_rates_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card win rates with catalog names: which cards win most often."""
    t = Tables(spark, data_dir)
    names = t.lookup.name_map()
    return A.card_win_rates(t.battles).withColumn(
        "card_name", F.coalesce(F.try_element_at(names, F.col("card_id")), F.col("card_id").cast("string"))
    )


def card_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.card_extremes(A.card_win_rates(Tables(spark, data_dir).battles))


def win_rate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.win_rate_spread(A.card_win_rates(Tables(spark, data_dir).battles))


def deck_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.deck_win_rates(Tables(spark, data_dir).battles)


def archetype_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.archetype_stats(t.battles, t.lookup)


def synergy_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.synergy_prevalence(Tables(spark, data_dir).battles)


def describe_matchup_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    from crownlens.functions.rules import DIFF_FEATURES

    t = Tables(spark, data_dir)
    return A.describe_columns(FT.matchup_differences(t.battles, t.lookup), [n for n, _ in DIFF_FEATURES])


def composition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.composition_stats(t.battles, t.lookup)


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.feature_histograms(t.battles, t.lookup)


def daily_card_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.daily_card_usage(t.battles, A.top_card_ids(t.battles, t.lookup, 5))


def deck_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.deck_lookup(t.battles, t.lookup)


def popular_decks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.popular_decks(t.battles, t.lookup)


def browse_decks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    page, _ = A.browse_decks(A.all_deck_stats(t.battles, t.lookup))
    return page


def browse_deck_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    _, totals = A.browse_decks(A.all_deck_stats(t.battles, t.lookup))
    return totals


def top_decks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.top_decks(A.deck_lookup(t.battles, t.lookup))


def usage_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.usage_rankings(t.battles, t.cards)


# --- outside rankings -----------------------------------------------------


def extract_page_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    from crownlens.sources.rankings import extract_page_rankings as extract

    return extract(Tables(spark, data_dir).raw("ranking_pages"))


def _as_of(t: Tables):
    """The ranking snapshot date: the day of the latest battle in the data."""
    return t.battles.agg(F.to_date(F.max("match_ts")).alias("d")).first()["d"]


def refresh_card_rankings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ranking table as CSV and Parquet and return it."""
    out = out_dir or new_work_subdir(spark, "card-rankings")
    table = write_parquet(card_rankings(Tables(spark, data_dir)), f"{out}/table")
    written = spark.read.parquet(table)
    write_csv(written, f"{out}/csv")
    return written


def card_rankings(t: Tables) -> DataFrame:
    """The outside feed's rankings, or those of the battles if it has none."""
    from crownlens.sources.rankings import clean_rankings

    fallback = A.usage_rankings(t.battles, t.cards)
    return clean_rankings(t.raw("ranking_feed"), fallback, _as_of(t))


def ranking_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    board, _ = A.ranking_leaderboard(card_rankings(Tables(spark, data_dir)), Tables(spark, data_dir).cards)
    return board


def ranking_leaderboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, summary = A.ranking_leaderboard(card_rankings(Tables(spark, data_dir)), Tables(spark, data_dir).cards)
    return summary


def meta_card_count(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    resolved = RQ.resolve_deck_requests(t.requests, t.lookup)
    return A.meta_card_count(resolved, card_rankings(Tables(spark, data_dir)), t.lookup)


# --- matchups -------------------------------------------------------------


def _valid_sides(t: Tables) -> DataFrame:
    return RQ.resolve_deck_requests(t.requests, t.lookup).filter(F.col("error").isNull())


def _valid_pairs(t: Tables) -> DataFrame:
    return RQ.request_pairs(t.requests, t.lookup).filter(F.col("error").isNull() & F.col("opponent_cards").isNotNull())


# --- archetype strategy ---------------------------------------------------


def archetype_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    from crownlens.operators import strategy as S

    t = Tables(spark, data_dir)
    return S.archetype_matchups(t.battles, t.lookup)


def payoff_matrix(spark: SparkSession, data_dir: str, by: str | None = None) -> DataFrame:
    from crownlens.operators import strategy as S

    t = Tables(spark, data_dir)
    return S.payoff_matrix(t.battles, t.lookup, by)


def strategy_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    from crownlens.operators import strategy as S

    return S.dominance(payoff_matrix(spark, data_dir))


def best_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    from crownlens.operators import strategy as S

    return S.best_responses(payoff_matrix(spark, data_dir))


def strategy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from crownlens.operators import strategy as S

    return S.strategy_summary(payoff_matrix(spark, data_dir))


def matchup_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    from crownlens.operators import strategy as S

    return S.matchup_extremes(payoff_matrix(spark, data_dir))


def equilibrium_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    from crownlens.operators import strategy as S

    return S.equilibrium_mix(payoff_matrix(spark, data_dir))


def equilibrium_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The equilibrium mix of every match day, one fictitious-play solve per day."""
    from crownlens.operators import strategy as S

    return S.equilibrium_mix(payoff_matrix(spark, data_dir, by="date"))


def rating_band_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payoff grid of every 1,000-trophy band, with each label's share in the band's equilibrium mix."""
    from crownlens.operators import strategy as S

    # The grid feeds two steps, and a band has 100 rows, so it is written once.
    payoff = spark.read.parquet(write_parquet(payoff_matrix(spark, data_dir, by="trophy_band"), f"{new_work_subdir(spark, 'band-payoff')}/table"))
    mix = S.equilibrium_mix(payoff).withColumnRenamed("archetype", "p_arch")
    band = F.substring_index("segment", "-", 1).cast("bigint").alias("band")
    return payoff.join(mix, ["segment", "p_arch"]).select(band, "p_arch", "o_arch", "matches", "wins", "win_rate", "frequency", "tier")


# --- trends and records -----------------------------------------------------


def deck_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.deck_trends(Tables(spark, data_dir).battles)


def archetype_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.archetype_trends(t.battles, t.lookup)


def player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.player_profiles(Tables(spark, data_dir).battles)


def card_pair_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.card_pair_effects(Tables(spark, data_dir).battles)


def session_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of wins and losses in every player's sittings, beside what chance would give."""
    return SQ.session_streaks(Tables(spark, data_dir).battles)


def rating_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """How trophies move between players of different rating bands."""
    return SQ.rating_flow(Tables(spark, data_dir).battles)


# --- confidence -----------------------------------------------------------
