"""Column expressions over decks (arrays of card ids).

All of them are plain projections, so they run wherever the deck column is:
on the battle table, on distinct decks, or on submitted requests.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crownlens.functions import rules as R
from crownlens.sources.catalog import CardLookup, count_held, holds_any

DECK_SIZE = 8


def deck_key(cards: Column) -> Column:
    """Canonical text key: ids sorted numerically and joined by commas."""
    return F.array_join(F.sort_array(cards).cast("array<string>"), ",")


def parse_deck_key(key: Column) -> Column:
    """Inverse of ``deck_key``; empty parts are skipped, so '' gives []."""
    parts = F.filter(F.split(key, ","), lambda p: p != "")
    return F.transform(parts, lambda p: p.cast("bigint"))


def known_costs(cards: Column, lookup: CardLookup) -> Column:
    """Costs of the deck's cards that the catalog knows, in deck order."""
    costs = lookup.cost_map()
    return F.filter(F.transform(cards, lambda c: F.try_element_at(costs, c)), lambda x: x.isNotNull())


def avg_elixir(cards: Column, lookup: CardLookup) -> Column:
    """Mean known cost, unrounded; NULL when no cost is known."""
    if lookup.empty:
        return F.lit(None).cast("double")
    known = known_costs(cards, lookup)
    total = F.aggregate(known, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return F.when(F.size(known) > 0, total / F.size(known))


def rounded_avg_elixir(cards: Column, lookup: CardLookup) -> Column:
    """Mean known cost rounded half-even to 2 decimals, 0.0 when none is known."""
    return F.coalesce(F.bround(avg_elixir(cards, lookup), 2), F.lit(0.0))


def _ids_with_cost(lookup: CardLookup, pred) -> list[int]:
    return sorted(k for k, v in lookup.cost.items() if pred(v))


def cost_band_count(cards: Column, lookup: CardLookup, pred) -> Column:
    if lookup.empty:
        return F.lit(None).cast("int")
    return count_held(cards, _ids_with_cost(lookup, pred)).cast("int")


def type_count(cards: Column, lookup: CardLookup, card_type: str) -> Column:
    if lookup.empty:
        return F.lit(None).cast("int")
    return count_held(cards, lookup.ids_of_type(card_type)).cast("int")


def cycle_cost(cards: Column, lookup: CardLookup) -> Column:
    """Sum of the 4 lowest known costs; 0 with fewer than 4 known."""
    if lookup.empty:
        return F.lit(None).cast("int")
    known = known_costs(cards, lookup)
    four = F.slice(F.array_sort(known), 1, 4)
    return F.when(F.size(known) >= 4, F.aggregate(four, F.lit(0), lambda acc, x: acc + x)).otherwise(F.lit(0)).cast("int")


def profile_columns(cards: Column, lookup: CardLookup, prefix: str = "") -> dict[str, Column]:
    """Cost, type and cycle descriptors of a deck, keyed by (prefixed) name."""
    cycle = cost_band_count(cards, lookup, lambda v: v <= 2)
    cols = {
        "avg_elixir": avg_elixir(cards, lookup),
        "low_cost_cards": cost_band_count(cards, lookup, lambda v: v <= 3),
        "medium_cost_cards": cost_band_count(cards, lookup, lambda v: v == 4),
        "high_cost_cards": cost_band_count(cards, lookup, lambda v: v >= 5),
        "cycle_cards": cycle,
        "cycle_ratio": (cycle / F.lit(8.0)).cast("double"),
        "troop_count": type_count(cards, lookup, "troop"),
        "spell_count": type_count(cards, lookup, "spell"),
        "building_count": type_count(cards, lookup, "building"),
        "cycle_cost": cycle_cost(cards, lookup),
    }
    return {f"{prefix}{k}": v for k, v in cols.items()}


def archetype_by_id(cards: Column, e: Column) -> Column:
    """First-match archetype cascade on exact card ids; ``e`` is the mean cost."""
    def has(cid: int) -> Column:
        return F.array_contains(cards, F.lit(cid))

    bridge = count_held(cards, [R.DARK_PRINCE, R.PRINCE, R.MEGA_KNIGHT, R.WALL_BREAKERS])
    return (
        F.when((e <= 3.0) & has(R.HOG_RIDER), "Cycle")
        .when(holds_any(cards, [R.GOLEM, R.GIANT, R.LAVA_HOUND, R.ELIXIR_GOLEM, R.ELECTRO_GIANT]), "Beatdown")
        .when(has(R.X_BOW) | has(R.MORTAR), "Siege")
        .when(has(R.GOBLIN_BARREL) & (has(R.PRINCESS) | has(R.GOBLIN_GANG)), "Bait")
        .when(bridge >= 2, "Bridge Spam")
        .when(has(R.GRAVEYARD), "Graveyard")
        .when(has(R.MINER) & (e <= 3.5), "Miner Control")
        .when(has(R.BALLOON), "Loon")
        .when(has(R.SPARKY), "Sparky")
        .when(e > 4.0, "Control")
        .otherwise("Unknown")
    )


def archetype_by_name(cards: Column, lookup: CardLookup, e: Column | None = None) -> Column:
    """Second archetype cascade on lower-case card-name substrings.

    Each keyword is resolved once to the set of catalog ids whose name holds it,
    so the test per deck is an array overlap rather than string matching. ``e``
    is the deck's rounded mean cost; over many rows it should be a column of its
    own, as the cascade reads it up to four times.
    """
    if e is None:
        e = rounded_avg_elixir(cards, lookup)

    return name_cascade({group: holds_any(cards, ids) for group, ids in keyword_cards(lookup).items()}, e)


def keyword_cards(lookup: CardLookup) -> dict[str, list[int]]:
    """The catalog's ids for each group of name keywords."""
    return {group: sorted({i for w in words for i in lookup.ids_with_name_containing(w)}) for group, words in R.NAME_CASCADE.items()}


def name_cascade(has: dict[str, Column], e: Column) -> Column:
    """The label of a deck from the keyword groups that it has cards of and its rounded mean cost."""
    return (
        F.when((e <= 3.3) & has["cycle"], "Cycle")
        .when((e >= 4.3) & has["beatdown"], "Beatdown")
        .when(has["siege"], "Siege")
        .when(has["bait"], "Bait")
        .when(has["bridge_spam"], "Bridge Spam")
        .when(has["graveyard"], "Graveyard")
        .when(has["loon"], "Loon")
        .when(has["sparky"], "Sparky")
        .when(has["miner_control"] & (e <= 3.8), "Miner Control")
        .when(e <= 3.6, "Control")
        .otherwise("Unknown")
    )


def synergy_flag_columns(cards: Column, prefix: str = "") -> dict[str, Column]:
    """One boolean per fixed two-card combination."""
    return {
        f"{prefix}{name}": F.array_contains(cards, F.lit(a)) & F.array_contains(cards, F.lit(b))
        for name, a, b in R.SYNERGY_COMBOS
    }


def synergy_list(cards: Column) -> Column:
    """Names of the combinations the deck holds, in rule order."""
    flags = synergy_flag_columns(cards)
    return F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in flags.items()])).cast("array<string>")


def deck_name(cards: Column, lookup: CardLookup, sep: str = " | ") -> Column:
    """Card names in ascending id order, falling back to the id as text."""
    names = lookup.name_map()
    return F.array_join(
        F.transform(F.array_sort(cards), lambda c: F.coalesce(F.try_element_at(names, c), c.cast("string"))), sep
    )
