"""Rules on decks, confidences, notes and rankings, each worked by hand on a made-up card list."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crownlens.functions import rules as R
from crownlens.operators import analytics, features, strategy
from crownlens.operators.serving import deck_features
from crownlens.sources.catalog import CardLookup, playable_cards, read_card_catalog
from crownlens.sources.requests import request_pairs, resolve_deck_requests

CARDS = [
    (1, "Hog Rider", 4, "troop"), (2, "Fireball", 4, "spell"), (3, "Musketeer", 4, "troop"), (4, "Cannon", 3, "building"),
    (5, "Ice Spirit", 1, "troop"), (6, "Skeletons", 1, "troop"), (7, "Ice Golem", 2, "troop"), (8, "The Log", 2, "spell"),
    (9, "Golem", 8, "troop"), (10, "Night Witch", 4, "troop"), (11, "Balloon", 5, "troop"), (12, "Lightning", 6, "spell"),
    (13, "Baby Dragon", 4, "troop"), (14, "Inferno Tower", 5, "building"), (15, "Tornado", 3, "spell"), (16, "Lumberjack", 4, "troop"),
]
HOG, GOLEM = list(range(1, 9)), list(range(9, 17))
LOOKUP = CardLookup({c[0]: c[2] for c in CARDS}, {c[0]: c[3] for c in CARDS}, {c[0]: c[1] for c in CARDS})


@pytest.fixture(scope="module")
def pairs(spark):
    return spark.createDataFrame([(1, HOG, GOLEM), (2, GOLEM, HOG), (3, HOG, HOG)], "query_id long, player_cards array<bigint>, opponent_cards array<bigint>").cache()


def ids(df, column="rule_ids"):
    return {r["query_id"]: r[column] for r in df.collect()}


def test_catalog_records_are_typed(spark):
    raw = spark.createDataFrame(
        [(" 26000000\t", "knight", "Knight", 3, "\tTroop ", None), ("abc", "x", "X", 1, "spell", None), ("", "y", "Y", 1, "spell", None), ("28000001", "arrows", "Party Arrows", None, "SPELL", ("pic",))],
        "id string, key string, name string, elixir int, type string, icon_urls struct<medium:string>",
    ).withColumns({c: F.lit("1") for c in ("rarity", "arena", "description")})
    cards = read_card_catalog(raw)
    assert {(r.card_id, r.elixir, r.card_type, r.icon_url) for r in cards.collect()} == {(26000000, 3, "troop", "cards/knight.png"), (28000001, None, "spell", "pic")}
    assert [r.name for r in playable_cards(cards).select("name").collect()] == ["Knight"]


def test_requests_are_resolved_by_id_and_name(spark):
    names = [c[1].upper() for c in CARDS[:8]]
    rows = [(1, [f" {n} " for n in names], None), (2, [str(i) for i in GOLEM], names[:7]), (3, names[:7] + ["Hog Rider"], None), (4, names[:7] + ["Nobody"], [str(i) for i in HOG])]
    asked = spark.createDataFrame(rows, "query_id long, cards array<string>, opponent_cards array<string>")
    got = {(r.query_id, r.side): (r.cards, r.error) for r in resolve_deck_requests(asked, LOOKUP).collect()}
    assert {k: v[1] for k, v in got.items()} == {
        (1, "player"): None, (2, "player"): None, (2, "opponent"): "wrong_size", (3, "player"): "duplicate_card", (4, "player"): "unknown_card", (4, "opponent"): None
    }
    assert sorted(got[1, "player"][0]) == HOG
    assert {r.query_id: (r.error, r.opponent_cards is None) for r in request_pairs(asked, LOOKUP).collect()} == {1: (None, True), 2: (None, True), 3: ("duplicate_card", True), 4: ("unknown_card", False)}


def test_features_of_a_battle(spark):
    vocab = list(range(1, 17))
    names = features.feature_names(vocab)
    battles = spark.createDataFrame([(7, HOG, GOLEM, 1), (8, HOG, GOLEM, None)], "match_id long, player_cards array<bigint>, opponent_cards array<bigint>, target_win int")
    row, = features.build_feature_table(battles, LOOKUP, vocab).collect()
    got = dict(zip(names, row.features))
    assert (row.match_id, row.label, len(row.features)) == (7, 1, 2 * 16 + 85)
    assert [got[n] for n in ("card_1", "card_9", "opp_card_1", "opp_card_9")] == [1, 0, 0, 1]
    player = dict(avg_elixir=2.625, low_cost_cards=5, medium_cost_cards=3, high_cost_cards=0, cycle_cards=4, cycle_ratio=0.5, troop_count=5, spell_count=2, building_count=1)
    opponent = dict(avg_elixir=4.875, low_cost_cards=1, medium_cost_cards=3, high_cost_cards=4, cycle_cards=0, cycle_ratio=0, troop_count=5, spell_count=2, building_count=1)
    assert {p: got[f"player_{p}"] for p in player} == player and {p: got[f"opp_{p}"] for p in opponent} == opponent
    assert all(got[name] == player[source] - opponent[source] for name, source in R.DIFF_FEATURES)
    # Costs above 4 and none of the id cascade's cards.
    assert got["opp_archetype_control"] == 1 and got["player_archetype_unknown"] == 1
    alone = deck_features(spark.createDataFrame([(1, HOG, None)], "query_id long, player_cards array<bigint>, opponent_cards array<bigint>"), LOOKUP, vocab).first()
    alone = dict(zip(names, alone.features))
    assert alone["player_avg_elixir"] == 2.625 and not any(v for n, v in alone.items() if n.startswith("opp_") or n in dict(R.DIFF_FEATURES))


def test_histograms_list_empty_bins(spark):
    df = spark.createDataFrame([(0.0, 5), (1.0, 5), (1.5, 5), (4.0, None)], "x double, y int")
    got = sorted((r.feature, r.bin, r.lo, r.hi, r["count"]) for r in analytics.histograms(df, {"x": 4, "y": 2}).collect())
    assert got == [("x", 0, 0.0, 1.0, 1), ("x", 1, 1.0, 2.0, 2), ("x", 2, 2.0, 3.0, 0), ("x", 3, 3.0, 4.0, 1), ("y", 0, 5.0, 5.0, 3), ("y", 1, 5.0, 5.0, 0)]


def test_leaderboard_and_meta_cards(spark):
    rankings = spark.createDataFrame([(2, "fireball ", 20.0), (1, "Hog Rider", 30.5), (None, "Nobody", 1.0)], "rank int, card_name string, usage_rate double")
    # A second card of the same name doesn't count.
    cards = spark.createDataFrame([(99, "HOG RIDER", 9, "spell", "Epic"), *[(*c, "Rare") for c in CARDS]], "card_id long, name string, elixir int, card_type string, rarity string")
    board, summary = analytics.ranking_leaderboard(rankings, cards)
    assert {(r["rank"], r.card_id, r.elixir) for r in board.collect()} == {(1, 1, 4), (2, 2, 4), (None, None, None)}
    assert tuple(summary.first()) == ("Hog Rider", 30.5, 3)
    decks = spark.createDataFrame([(1, "player", HOG, None), (2, "player", GOLEM, None), (3, "player", None, "wrong_size")], "query_id long, side string, cards array<bigint>, error string")
    held = analytics.meta_card_count(decks, rankings.withColumn("card_name", F.trim("card_name")), LOOKUP)
    assert {(r.query_id, r.meta_cards) for r in held.collect()} == {(1, 2), (2, 0)}


@pytest.mark.parametrize(
    ("grid", "mix"),
    [
        ([[50, 60], [40, 50]], [1, 0]),
        # 60 p + 30 (1 - p) = 40 p + 70 (1 - p) at p = 2/3.
        ([[60, 40], [30, 70]], [2 / 3, 1 / 3]),
        ([[50, 100, 0], [0, 50, 100], [100, 0, 50]], [1 / 3, 1 / 3, 1 / 3]),
    ],
)
def test_equilibrium_of_small_games(grid, mix):
    assert np.allclose(strategy.fictitious_play(np.array(grid, float), 20_000) / 20_000, mix, atol=0.02)
