"""The stored clean battles as later jobs read them: Parquet, or the CSV copy where there is none.

``battles.parquet`` and ``battles.csv`` are copies of one table beside each other.
CSV holds no arrays, so there each card has a column of its own, in slot order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crownlens.sources.battles import CARD_SLOTS

#: Columns of the clean battle table with their types.
STORED_TYPES = {
    "match_id": "bigint",
    "match_ts": "timestamp_ntz",
    "gamemode": "bigint",
    "p1_tag": "string",
    "p2_tag": "string",
    "p1_trophies": "bigint",
    "p2_trophies": "bigint",
    "p1_crowns": "bigint",
    "p2_crowns": "bigint",
    "player_cards": "array<bigint>",
    "opponent_cards": "array<bigint>",
    "target_win": "tinyint",
    "crown_diff": "bigint",
    "trophy_diff": "bigint",
}
_CSV = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _slots(name: str) -> list[str]:
    """The CSV columns that hold a column: one for each card of a deck, else itself."""
    if not STORED_TYPES[name].startswith("array"):
        return [name]
    return [f"{name.removesuffix('s')}_{i}" for i in range(1, CARD_SLOTS + 1)]


def write_battles_csv(battles: DataFrame, root: str) -> str:
    """Write the CSV copy of clean battles below ``root``, in as many parts as the table has."""
    cells = []
    for name in STORED_TYPES:
        slots = _slots(name)
        cells += [(F.col(name) if len(slots) == 1 else F.col(name)[i]).cast("string").alias(slot) for i, slot in enumerate(slots)]
    battles.select(*cells).write.options(quoteAll="true", **_CSV).csv(f"{root}/battles.csv")
    return root


def _parquet_copy(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, Column]]:
    table = spark.read.parquet(f"{root}/battles.parquet")
    return table, {name: F.col(f"`{name}`") for name in table.columns}


def _csv_copy(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, Column]]:
    """Columns are found by the header's exact names, wherever they stand."""
    reader = spark.read.options(multiLine="true", **_CSV)
    header = reader.option("header", "false").csv(f"{root}/battles.csv").first() or ()
    place = {name: f"c{i}" for i, name in enumerate(header)}
    table = spark.read.options(multiLine="true", **_CSV).schema(", ".join(f"c{i} string" for i in range(len(header))) or "c0 string").csv(f"{root}/battles.csv")
    columns = {}
    for name, kind in STORED_TYPES.items():
        slots = [place.get(slot) for slot in _slots(name)]
        if all(slots):
            columns[name] = (F.col(slots[0]) if len(slots) == 1 else F.array(*slots)).cast(kind).alias(name)
    return table, columns


def read_stored_battles(
    spark: SparkSession, root: str, required: Sequence[str] = tuple(STORED_TYPES), columns: Sequence[str] | None = None, limit: int | None = None
) -> DataFrame:
    """Clean battles stored below ``root``, from the Parquet copy if there is one, else from CSV.

    Fails if neither copy exists, or if one of the ``required`` columns is missing. Returns
    ``columns`` (all required ones by default) of at most ``limit`` rows; other columns aren't read.
    """
    for open_copy in (_parquet_copy, _csv_copy):
        try:
            table, found = open_copy(spark, root)
            break
        except AnalysisException as missing:
            if "PATH_NOT_FOUND" not in str(missing):
                raise
    else:
        raise FileNotFoundError(f"no stored battles below {root}")
    wanted = list(columns if columns is not None else required)
    missing = [name for name in dict.fromkeys([*required, *wanted]) if name not in found]
    if missing:
        raise ValueError(f"stored battles lack the columns {', '.join(missing)}")
    rows = table.select(*[found[name] for name in wanted])
    return rows if limit is None else rows.limit(limit)
