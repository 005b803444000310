"""Deck features and the model training table.

Deck-level tables (keys, profiles, archetypes, synergies, labels) are computed
on distinct decks. The training table is one projection over the clean
battles: the catalog and the card vocabulary are small and embedded as
literals, so building 2V + 85 features per battle needs no join and no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crownlens.functions import decks as D
from crownlens.functions import rules as R
from crownlens.functions.deck_batches import feature_values
from crownlens.sources.catalog import CardLookup

MAX_VOCABULARY = 20_000


def card_vocabulary(battles: DataFrame) -> DataFrame:
    """Every card id seen in any of the 16 slots, with its two feature names."""
    ids = battles.select(F.explode(F.concat("player_cards", "opponent_cards")).alias("card_id")).distinct()
    return ids.select(
        "card_id",
        F.concat(F.lit("card_"), F.col("card_id").cast("string")).alias("player_feature_column"),
        F.concat(F.lit("opp_card_"), F.col("card_id").cast("string")).alias("opponent_feature_column"),
    ).orderBy("card_id")


def collect_vocabulary(vocabulary: DataFrame) -> list[int]:
    """The vocabulary ids in order, after checking the vocabulary is card-sized."""
    rows = vocabulary.select("card_id").orderBy("card_id").limit(MAX_VOCABULARY + 1).collect()
    if len(rows) > MAX_VOCABULARY:
        raise ValueError(f"card vocabulary exceeds {MAX_VOCABULARY} ids")
    return [int(r["card_id"]) for r in rows]


def catalog_coverage(vocabulary: DataFrame, cards: DataFrame) -> DataFrame:
    """For each vocabulary card, the catalog's name, cost and type, and a status."""
    catalog_empty = cards.isEmpty()
    dim = cards.select(
        "card_id",
        F.col("name").alias("card_name"),
        F.col("elixir").alias("elixir_cost"),
        "card_type",
        F.lit(True).alias("_found"),
    ).dropDuplicates(["card_id"])
    joined = vocabulary.select("card_id").join(dim, "card_id", "left")
    if catalog_empty:
        status = F.lit("metadata_not_available_in_source")
    else:
        status = F.when(F.col("_found"), "fetched_from_api").otherwise("missing_for_card_id")
    return joined.select("card_id", "card_name", "elixir_cost", "card_type", status.alias("metadata_status"))


def deck_keys(battles: DataFrame) -> DataFrame:
    """Every distinct deck over both sides: its text key and sorted card list."""
    decks = battles.select(
        F.explode(F.array(F.array_sort("player_cards"), F.array_sort("opponent_cards"))).alias("card_ids")
    ).distinct()
    return decks.select(D.deck_key(F.col("card_ids")).alias("deck_key"), "card_ids")


def deck_profiles(decks: DataFrame, lookup: CardLookup, cards_col: str = "card_ids") -> DataFrame:
    """Cost, type and cycle descriptors of each deck."""
    cols = D.profile_columns(F.col(cards_col), lookup)
    return decks.select("deck_key", *[c.alias(n) for n, c in cols.items()])


def archetypes_by_id(decks: DataFrame, lookup: CardLookup, cards_col: str = "card_ids") -> DataFrame:
    withe = decks.select("deck_key", cards_col, D.avg_elixir(F.col(cards_col), lookup).alias("_e"))
    return withe.select("deck_key", D.archetype_by_id(F.col(cards_col), F.col("_e")).alias("archetype"))


def archetypes_by_name(decks: DataFrame, lookup: CardLookup, cards_col: str = "card_ids") -> DataFrame:
    return decks.select("deck_key", D.archetype_by_name(F.col(cards_col), lookup).alias("archetype"))


def synergy_flags(decks: DataFrame, cards_col: str = "card_ids") -> DataFrame:
    return decks.select("deck_key", D.synergy_list(F.col(cards_col)).alias("synergies"))


def deck_labels(decks: DataFrame, lookup: CardLookup, cards_col: str = "card_ids") -> DataFrame:
    return decks.select("deck_key", D.deck_name(F.col(cards_col), lookup).alias("deck_name"))


def with_side_profiles(battles: DataFrame, lookup: CardLookup) -> DataFrame:
    """Battles plus the nine profile values of both decks (``player_*``, ``opp_*``)."""
    cols = {}
    for prefix, src in (("player_", "player_cards"), ("opp_", "opponent_cards")):
        prof = D.profile_columns(F.col(src), lookup, prefix)
        cols.update({k: v for k, v in prof.items() if not k.endswith("cycle_cost")})
    return battles.withColumns(cols)


def matchup_differences(battles: DataFrame, lookup: CardLookup) -> DataFrame:
    """Nine player-minus-opponent deck differences per battle."""
    prof = with_side_profiles(battles.select("match_id", "player_cards", "opponent_cards"), lookup)
    return prof.select(
        "match_id", *[(F.col(f"player_{src}") - F.col(f"opp_{src}")).alias(name) for name, src in R.DIFF_FEATURES]
    )


def feature_names(vocab: list[int]) -> list[str]:
    """Ordered model feature names for a vocabulary."""
    names = [f"card_{i}" for i in vocab] + [f"opp_card_{i}" for i in vocab]
    names += [f"player_{p}" for p in R.PROFILE_FEATURES] + [f"opp_{p}" for p in R.PROFILE_FEATURES]
    names += [f"player_archetype_{R.snake(a)}" for a in R.ARCHETYPES]
    names += [f"opp_archetype_{R.snake(a)}" for a in R.ARCHETYPES]
    names += [f"player_syn_{s}" for s in R.SYNERGY_NAMES] + [f"opp_syn_{s}" for s in R.SYNERGY_NAMES]
    names += [name for name, _ in R.DIFF_FEATURES]
    return names


def build_feature_table(battles: DataFrame, lookup: CardLookup, vocab: list[int], *extra: str) -> DataFrame:
    """One labelled row per battle: ``match_id, label, features`` and any ``extra`` columns.

    NULL features become 0 and rows without a label are dropped. The battle id
    is never a feature.
    """
    features = feature_values(F.col("player_cards"), F.col("opponent_cards"), lookup, vocab)
    return battles.filter(F.col("target_win").isNotNull()).select(
        "match_id", F.col("target_win").cast("tinyint").alias("label"), features.alias("features"), *extra
    )


def assembled_wide_table(battles: DataFrame, lookup: CardLookup, vocab: list[int]) -> DataFrame:
    """The assembled table before training preparation, one column per feature.

    Holds the id, the label as ``target_win`` and every named feature with NULLs
    as they come.
    """
    flags = [F.array_contains("player_cards", F.lit(i)).alias(f"card_{i}") for i in vocab]
    flags += [F.array_contains("opponent_cards", F.lit(i)).alias(f"opp_card_{i}") for i in vocab]
    rest = feature_values(F.col("player_cards"), F.col("opponent_cards"), lookup, [], fill_nulls=False)
    return battles.select("match_id", "target_win", *flags, rest.alias("_rest")).select(
        "match_id",
        "target_win",
        *[F.col(c).cast("tinyint").alias(c) for c in feature_names(vocab)[: 2 * len(vocab)]],
        *[F.col("_rest")[i].alias(name) for i, name in enumerate(feature_names([]))],
    )


def feature_quality_report(wide: DataFrame, prepared: DataFrame, n_features: int, label: str = "target_win") -> DataFrame:
    """One-row report comparing the assembled table with the prepared training table.

    ``prepared`` is the training table (``match_id, label, features``); its wide
    form has ``2 + n_features`` columns. Missing cells are counted over all
    columns that can have any, in one aggregation per table.
    """
    from pyspark.sql import types as T

    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType, T.BooleanType)
    removed = sorted(f.name for f in wide.schema.fields if not isinstance(f.dataType, numeric))
    before = wide.agg(
        F.count(F.lit(1)).alias("rows_before"),
        # Card flags say whether a deck holds a card and are never NULL.
        sum((F.count_if(F.col(c).isNull()) for c in wide.columns if not re.fullmatch(r"(opp_)?card_\d+", c)), F.lit(0)).alias("missing_before"),
        F.count_distinct("match_id").alias("_distinct"),
    )
    nulls_in_features = F.aggregate("features", F.lit(0), lambda acc, x: acc + F.when(x.isNull(), 1).otherwise(0))
    after = prepared.agg(
        F.count(F.lit(1)).alias("rows_after"),
        (F.sum(nulls_in_features) + F.count_if(F.col("match_id").isNull()) + F.count_if(F.col("label").isNull())).alias("missing_after"),
    )
    return before.crossJoin(after).select(
        "rows_before",
        F.lit(len(wide.columns)).cast("int").alias("columns_before"),
        F.col("missing_before").cast("bigint"),
        "rows_after",
        F.lit(2 + n_features).cast("int").alias("columns_after"),
        F.coalesce(F.col("missing_after"), F.lit(0)).cast("bigint").alias("missing_after"),
        F.lit(label).alias("label_column"),
        (F.col("rows_before") - F.col("_distinct")).alias("duplicate_ids"),
        F.array(*[F.lit(c) for c in removed]).cast("array<string>").alias("removed_columns"),
    )
