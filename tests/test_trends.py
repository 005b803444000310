"""Trends, player records and card pairs: worked by hand on a few battles, and by their laws on a table."""

from __future__ import annotations

from crownlens.operators import analytics as A
from crownlens.operators import cleaning as C
from crownlens.plans import queries
from crownlens.plans.tables import Tables
from crownlens.sources.battles import RAW_SCHEMA_WITH_SOURCE
from pyspark.sql import functions as F
from tests.rows import DECK_A, DECK_B, raw_row


def battles(spark):
    """Deck A beats B twice on 5 March and loses once on 6 March, with the seats swapped."""
    rows = [
        raw_row(time="20240305T100000.000Z"),
        raw_row(time="20240305T110000.000Z", tr1="5050"),
        raw_row(time="20240306T100000.000Z", t1="#BBBBBBBBB", tr1="5200", deck1=DECK_B, t2="#AAAAAAAAA", tr2="5020", deck2=DECK_A),
    ]
    return C.clean_battles(spark.createDataFrame(rows, RAW_SCHEMA_WITH_SOURCE))


def test_player_records_by_hand(spark):
    a, b = sorted(A.player_profiles(battles(spark)).collect(), key=lambda r: r["player_tag"])
    assert (a["battles"], a["wins"], a["last_trophies"], a["best_trophies"], a["decks"], a["favourite_games"]) == (3, 2, 5020, 5050, 1, 3)
    assert (b["battles"], b["wins"], b["last_trophies"], b["best_trophies"]) == (3, 1, 5200, 5200)
    assert str(a["first_ts"]) == "2024-03-05 10:00:00" and str(a["last_ts"]) == "2024-03-06 10:00:00"


def test_deck_trends_and_card_pairs_by_hand(spark):
    trend = A.deck_trends(battles(spark), min_matches=1).collect()
    assert sorted((str(r["match_date"]), r["deck_rank"], r["matches_played"], r["wins"], r["win_rate"]) for r in trend) == [("2024-03-05", 1, 2, 2, 100.0), ("2024-03-06", 2, 1, 1, 100.0)]
    pairs = {(r["relation"], r["card_id"], r["other_card_id"]): (r["games"], r["wins"], round(r["effect"], 6)) for r in A.card_pair_effects(battles(spark), min_games=1).collect()}
    first, second, other = int(DECK_A[0]), int(DECK_A[1]), int(DECK_B[0])
    assert pairs["together", first, second] == (3, 2, 0.0) and pairs["against", other, first] == (3, 1, 0.0)
    assert len(pairs) == 2 * 56 + 2 * 64


def test_daily_figures_add_up_to_the_overall_ones(spark, small_dir):
    t = Tables(spark, small_dir)
    daily = A.archetype_trends(t.battles, t.lookup)
    assert {round(r[1], 6) for r in daily.groupBy("match_date").agg(F.sum("pct")).collect()} == {100.0}
    summed = daily.groupBy("archetype").agg(F.sum("matches"), F.sum("wins"))
    assert sorted(map(tuple, summed.collect())) == sorted(map(tuple, A.archetype_stats(t.battles, t.lookup).select("archetype", "matches", "wins").collect()))
    decks = A.deck_trends(t.battles, 20).groupBy("deck_key").agg(F.sum("matches_played"), F.sum("wins"))
    assert sorted(map(tuple, decks.collect())) == sorted(map(tuple, A.deck_lookup(t.battles, t.lookup, 20).select("deck_key", "matches_played", "wins").collect()))


def test_band_payoff_has_whole_grids(spark, small_dir):
    rows = queries.rating_band_payoff(spark, small_dir).collect()
    bands = {r["band"] for r in rows}
    assert len(rows) == 100 * len(bands) and all(b % 1000 == 0 for b in bands)
    for band in bands:
        assert abs(sum(r["frequency"] for r in rows if r["band"] == band) / 10 - 1) < 1e-9
