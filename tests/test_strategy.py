"""Archetype labels of whole battle tables."""

from __future__ import annotations

from crownlens.functions.rules import NAME_CASCADE
from crownlens.operators.strategy import labelled_battles
from crownlens.sources.catalog import CardLookup


def test_the_mean_cost_of_a_deck_is_worked_out_once(spark):
    decks = [[1, 2, 3, 4, 5, 6, 7, 8], [11, 12, 13, 14, 15, 16, 17, 18]]
    cards = [c for deck in decks for c in deck]
    # These cards are in no deck; with them each step of the cascade that asks for the cost has cards to look for.
    sought = {100 + i: NAME_CASCADE[step][0] for i, step in enumerate(["cycle", "beatdown", "miner_control"])}
    lookup = CardLookup({c: 3 if c < 10 else 5 for c in cards}, {c: "troop" for c in cards}, {c: f"Card {c}" for c in cards} | sought)
    battles = spark.createDataFrame([(*decks, 1)], "player_cards array<bigint>, opponent_cards array<bigint>, target_win int")
    labelled = labelled_battles(battles, lookup)
    assert labelled.select("p_arch", "o_arch").first() == ("Control", "Unknown")
    assert labelled._jdf.queryExecution().optimizedPlan().toString().count("bround(") == 2
