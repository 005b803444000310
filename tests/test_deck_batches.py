"""Batches of decks get the same labels and features as one deck by itself."""

from __future__ import annotations

from pyspark.sql import functions as F

from crownlens.functions import deck_batches as B
from crownlens.functions import decks as D
from crownlens.functions import rules as R
from crownlens.operators.features import feature_names
from crownlens.operators.strategy import labelled_battles
from crownlens.plans.tables import Tables
from crownlens.sources.catalog import CardLookup


def _battles(spark, small_dir):
    """Played decks, then a battle without an opponent and one of cards that no catalog has, made up for the test."""
    t = Tables(spark, small_dir)
    odd = spark.createDataFrame([([26000021, 26000030], None), ([1, 2, 3], [])], "player_cards array<bigint>, opponent_cards array<bigint>")
    return t, t.battles.select("player_cards", "opponent_cards").limit(2000).unionByName(odd)


def test_labels_follow_the_name_cascade(spark, small_dir):
    t, battles = _battles(spark, small_dir)
    for lookup in (t.lookup, CardLookup()):
        one_by_one = D.archetype_by_name(F.col("player_cards"), lookup)
        labelled = labelled_battles(battles.withColumns({"target_win": F.lit(1), "gamemode": one_by_one}), lookup, by="gamemode")
        rows = labelled.select("segment", "p_arch").collect()
        assert [r.p_arch for r in rows] == [r.segment for r in rows]


def test_features_follow_the_deck_rules(spark, small_dir):
    t, battles = _battles(spark, small_dir)
    vocab = [26000021, 26000030, 28000004]
    for lookup in (t.lookup, CardLookup()):
        expected = {}
        for side, prefix, flag in (("player", "player_", "card_"), ("opponent", "opp_", "opp_card_")):
            cards = F.col(f"{side}_cards")
            expected |= {f"{flag}{i}": F.array_contains(cards, F.lit(i)) for i in vocab}
            expected |= D.profile_columns(cards, lookup, prefix) | D.synergy_flag_columns(cards, f"{prefix}syn_")
            label = D.archetype_by_id(cards, D.avg_elixir(cards, lookup))
            expected |= {f"{prefix}archetype_{R.snake(a)}": label == a for a in R.ARCHETYPES}
        expected |= {name: expected[f"player_{source}"] - expected[f"opp_{source}"] for name, source in R.DIFF_FEATURES}
        alone = F.col("opponent_cards").isNull()
        own = [n for n in feature_names(vocab) if n.startswith(("player_", "card_"))]
        each = [expected[n].cast("double") if n in own else F.when(alone, 0.0).otherwise(expected[n].cast("double")) for n in feature_names(vocab)]
        decks = (F.col("player_cards"), F.col("opponent_cards"))
        rows = battles.select(F.array(*each).alias("expected"), B.feature_values(*decks, lookup, vocab, fill_nulls=False).alias("values"), B.feature_values(*decks, lookup, vocab).alias("filled")).collect()
        assert [r["values"] for r in rows] == [r.expected for r in rows]
        assert [r.filled for r in rows] == [[v or 0.0 for v in r.expected] for r in rows]
