"""Submitted decks: card names or ids resolved to validated id arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crownlens.operators.cleaning import INTEGER_PATTERN, strip_blanks
from crownlens.sources.catalog import CardLookup

DECK_SIZE = 8


def resolve_entries(entries: Column, lookup: CardLookup) -> Column:
    """Map each trimmed entry to an id: integer text passes through, names match ignoring case."""
    names = lookup.name_to_id_map()

    def one(e: Column) -> Column:
        t = strip_blanks(e)
        return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint")).otherwise(F.try_element_at(names, F.lower(t)))

    return F.transform(entries, one)


def resolve_deck(entries: Column, lookup: CardLookup, size: int = DECK_SIZE) -> tuple[Column, Column]:
    """(ids or NULL, error or NULL) for one deck column."""
    ids = resolve_entries(entries, lookup)
    unknown = F.exists(ids, lambda x: x.isNull())
    dup = F.size(F.array_distinct(ids)) != F.size(ids)
    error = (
        F.when(unknown, F.lit("unknown_card"))
        .when(dup, F.lit("duplicate_card"))
        .when(F.size(ids) != size, F.lit("wrong_size"))
    )
    return F.when(error.isNull(), ids), error


def resolve_deck_requests(requests: DataFrame, lookup: CardLookup) -> DataFrame:
    """One row per request and side; ``opponent`` rows only where one was given."""
    p_ids, p_err = resolve_deck(F.col("cards"), lookup)
    o_ids, o_err = resolve_deck(F.col("opponent_cards"), lookup)
    sides = F.array(
        F.struct(F.lit("player").alias("side"), p_ids.alias("cards"), p_err.alias("error")),
        F.struct(F.lit("opponent").alias("side"), o_ids.alias("cards"), o_err.alias("error")),
    )
    exploded = requests.select("query_id", F.col("opponent_cards").isNotNull().alias("_has_opp"), F.explode(sides).alias("s"))
    return exploded.filter((F.col("s.side") == "player") | F.col("_has_opp")).select(
        "query_id", "s.side", F.col("s.cards").cast("array<bigint>").alias("cards"), "s.error"
    )


def request_pairs(requests: DataFrame, lookup: CardLookup) -> DataFrame:
    """One row per request: the player deck and its error, and the opponent deck.

    ``opponent_cards`` is NULL when none was given or it is invalid (an invalid
    opponent side counts as absent). One projection of the request table.
    """
    p_ids, p_err = resolve_deck(F.col("cards"), lookup)
    o_ids, o_err = resolve_deck(F.col("opponent_cards"), lookup)
    return requests.select(
        "query_id",
        p_ids.cast("array<bigint>").alias("player_cards"),
        p_err.alias("error"),
        F.when(F.col("opponent_cards").isNotNull() & o_err.isNull(), o_ids).cast("array<bigint>").alias("opponent_cards"),
    )
