"""What the input tables must hold before jobs read them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crownlens.sources.battles import RAW_FIELDS

REPORT_SCHEMA = "table_name string, column_name string, present boolean, nulls bigint, repeats bigint, passed boolean"


@dataclass(frozen=True)
class Requirements:
    """A table's required columns, those that are never NULL, and its key."""

    columns: tuple[str, ...]
    filled: tuple[str, ...]
    key: str | None = None


INPUT_TABLES = {
    "battle_log": Requirements((*RAW_FIELDS, "source_file"), ("source_file",)),
    "card_catalog": Requirements(("id", "key", "name", "elixir", "type", "rarity", "arena", "description", "icon_urls"), ("id", "key", "name"), "id"),
    "deck_requests": Requirements(("query_id", "cards", "opponent_cards", "submitted_at"), ("query_id", "cards", "submitted_at"), "query_id"),
    "ranking_feed": Requirements(("entry_id", "card_name", "usage_rate", "rank"), ("entry_id", "usage_rate"), "entry_id"),
    "ranking_pages": Requirements(("page_id", "fetched_at", "html"), ("page_id", "fetched_at", "html"), "page_id"),
}


def check_columns(name: str, table: DataFrame, needs: Requirements) -> list[tuple]:
    """One report row for each required column, from one pass over the table.

    Names match exactly, case included. A missing column has no counts. Columns
    pass if they are there, filled where they must be, and unique if the key.
    """
    place = {c: i for i, c in enumerate(table.columns)}
    found = [c for c in needs.columns if c in place]
    by_place = table.toDF(*[f"c{i}" for i in range(len(place))])
    counts = [F.count_if(F.col(f"c{place[c]}").isNull()).alias(f"nulls_{c}") for c in found]
    if needs.key in place:
        key = f"c{place[needs.key]}"
        counts.append((F.count(key) - F.count_distinct(key)).alias("repeats"))
    seen = by_place.agg(*counts).first().asDict() if counts else {}
    rows = []
    for c in needs.columns:
        nulls, repeats = seen.get(f"nulls_{c}"), seen.get("repeats") if c == needs.key else None
        passed = c in place and not (c in needs.filled and nulls) and not repeats
        rows.append((name, c, c in place, nulls, repeats, passed))
    return rows
