"""The card catalog: raw feed records to a typed dimension, and its lookups.

The catalog is a small dimension (one row per card in the game). Deck features
look cards up in it for every battle, so it is collected once, checked against
a hard size bound, and embedded into expressions as literal maps and id sets.
That keeps every deck feature a projection: no join and no shuffle against the
battle table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crownlens.operators.cleaning import INTEGER_PATTERN, strip_blanks

CARD_TYPES = ("troop", "spell", "building")

# A catalog larger than this is not a card dimension; refuse to embed it.
MAX_CATALOG_CARDS = 20_000


def read_card_catalog(raw: DataFrame) -> DataFrame:
    """Typed card dimension from raw catalog records.

    Records whose trimmed id is not integer text are skipped. ``card_type`` is
    the trimmed, lower-cased type. The icon is ``icon_urls.medium`` when given,
    else an address derived from the card's key.
    """
    cid = strip_blanks(F.col("id"))
    icon_field = "icon_urls" if "icon_urls" in raw.columns else "iconUrls"
    icon = F.col(icon_field).getField("medium") if icon_field in raw.columns else F.lit(None).cast("string")
    derived_icon = F.when(F.col("key").isNotNull(), F.concat(F.lit("cards/"), F.col("key"), F.lit(".png")))
    return raw.filter(cid.rlike(INTEGER_PATTERN)).select(
        cid.try_cast("bigint").alias("card_id"),
        F.col("name"),
        F.col("elixir").cast("int").alias("elixir"),
        F.lower(strip_blanks(F.col("type"))).alias("card_type"),
        F.col("rarity").cast("string").alias("rarity"),
        F.col("arena").cast("string").alias("arena"),
        F.col("description").cast("string").alias("description"),
        F.coalesce(icon, derived_icon).alias("icon_url"),
    ).filter(F.col("card_id").isNotNull())


def playable_cards(cards: DataFrame, banned: list[str] | None = None) -> DataFrame:
    """Catalog cards whose lower-case name contains none of the banned keywords."""
    from crownlens.functions.rules import BANNED_NAME_KEYWORDS

    words = BANNED_NAME_KEYWORDS if banned is None else banned
    lname = F.lower(F.col("name"))
    cond = F.lit(True)
    for w in words:
        cond = cond & ~F.coalesce(lname.contains(w), F.lit(False))
    return cards.filter(cond)


@dataclass(frozen=True)
class CardLookup:
    """The typed catalog held as Python dictionaries, for literal expressions."""

    cost: dict[int, int] = field(default_factory=dict)
    ctype: dict[int, str] = field(default_factory=dict)
    name: dict[int, str] = field(default_factory=dict)

    @staticmethod
    def from_catalog(cards: DataFrame) -> "CardLookup":
        """Collect the typed catalog after checking it is dimension-sized."""
        rows = cards.select("card_id", "name", "elixir", "card_type").limit(MAX_CATALOG_CARDS + 1).collect()
        if len(rows) > MAX_CATALOG_CARDS:
            raise ValueError(f"card catalog exceeds {MAX_CATALOG_CARDS} rows")
        cost, ctype, name = {}, {}, {}
        for r in sorted(rows, key=lambda r: r["card_id"]):
            cid = int(r["card_id"])
            if cid in name:
                continue
            name[cid] = r["name"]
            if r["elixir"] is not None:
                cost[cid] = int(r["elixir"])
            if r["card_type"] is not None:
                ctype[cid] = r["card_type"]
        return CardLookup(cost, ctype, name)

    @property
    def empty(self) -> bool:
        return not self.name

    def lower_names(self) -> dict[int, str]:
        return {k: v.strip().lower() for k, v in self.name.items() if v is not None}

    def ids_with_name_containing(self, word: str) -> list[int]:
        return sorted(k for k, v in self.lower_names().items() if word in v)

    def ids_named(self, name: str) -> list[int]:
        return sorted(k for k, v in self.lower_names().items() if v == name)

    def ids_of_type(self, card_type: str) -> list[int]:
        return sorted(k for k, v in self.ctype.items() if v == card_type)

    def cost_map(self) -> Column:
        return _literal_map(self.cost, "bigint", "int")

    def type_map(self) -> Column:
        return _literal_map(self.ctype, "bigint", "string")

    def name_map(self) -> Column:
        return _literal_map(self.name, "bigint", "string")

    def name_to_id_map(self) -> Column:
        """Lower-case name to id (the lowest id if a name repeats)."""
        inverse: dict[str, int] = {}
        for k in sorted(self.name):
            v = self.name[k]
            if v is not None:
                inverse.setdefault(v.lower(), k)
        return _literal_map(inverse, "string", "bigint")


def _literal_map(d: dict, key_type: str, value_type: str) -> Column:
    keys = [F.lit(k).cast(key_type) for k in d]
    values = [F.lit(v).cast(value_type) for v in d.values()]
    return F.map_from_arrays(
        F.array(*keys).cast(f"array<{key_type}>"), F.array(*values).cast(f"array<{value_type}>")
    )


def id_array(ids: list[int]) -> Column:
    """Literal ``array<bigint>`` of card ids."""
    return F.array(*[F.lit(int(i)) for i in ids]).cast("array<bigint>")


def holds_any(cards: Column, ids: list[int]) -> Column:
    """True when the deck holds at least one of ``ids``."""
    if not ids:
        return F.lit(False)
    return F.arrays_overlap(cards, id_array(ids))


def count_held(cards: Column, ids: list[int]) -> Column:
    """How many distinct ``ids`` the deck holds."""
    if not ids:
        return F.lit(0)
    return F.size(F.array_intersect(F.array_distinct(cards), id_array(ids)))
