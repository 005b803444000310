"""Cleaning of raw battle logs into the clean battle table.

The steps run in order: strip and null-normalise text, parse types, drop
invalid battles and decks, de-duplicate by battle key, then derive outcomes and
the battle id. All of it is column expressions plus one aggregation by the
battle key, so a full rebuild is one scan and one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crownlens.sources.battles import CARD_SLOTS
from crownlens.sources.sinks import stored

NULL_LIKE = ["", "null", "none", "nan", "na"]
TIME_PATTERN = r"^([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-5][0-9]\.[0-9]{3})Z\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

BATTLE_KEY = ["match_ts", "p1_tag", "p2_tag", "gamemode"]

P1_CARDS = [f"p1_card_{i}" for i in range(1, CARD_SLOTS + 1)]
P2_CARDS = [f"p2_card_{i}" for i in range(1, CARD_SLOTS + 1)]

# Fields compared, in table order, to pick one row among repeats of a key. The
# decks are compared as arrays, which order slot by slot.
TIE_BREAK_FIELDS = ["p1_trophies", "p1_crowns", "player_cards", "p2_trophies", "p2_crowns", "opponent_cards"]

CLEAN_COLUMNS = [
    "match_id",
    "match_ts",
    "gamemode",
    "p1_tag",
    "p2_tag",
    "p1_trophies",
    "p2_trophies",
    "p1_crowns",
    "p2_crowns",
    "player_cards",
    "opponent_cards",
    "target_win",
    "crown_diff",
    "trophy_diff",
]


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing spaces and tabs (plain ``trim`` keeps tabs)."""
    return F.btrim(c, F.lit(" \t"))


def normalize_null_text(c: Column) -> Column:
    """Stripped text, or NULL when it is empty or a null-like word in any case."""
    stripped = strip_blanks(c)
    return F.when(F.lower(stripped).isin(NULL_LIKE), F.lit(None)).otherwise(stripped)


def parse_integer(c: Column) -> Column:
    """BIGINT when the text is an integer, else NULL (also on overflow)."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_battle_time(c: Column) -> Column:
    """Parse ``yyyyMMdd'T'HHmmss.SSS'Z'`` to a zone-free UTC timestamp.

    The value is built from its fixed-width parts, so the result never depends
    on the session time zone; impossible dates or times give NULL.
    """
    def part(pos: int, n: int, t: str = "int") -> Column:
        return F.substring(c, pos, n).cast(t)

    ts = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), part(14, 6, "decimal(8,6)"))
    return F.when(c.rlike(TIME_PATTERN), ts)


def parse_deck(slots: list[str]) -> Column:
    """The deck's slot fields as one array of BIGINT, NULL where a slot is not integer text."""
    return F.array(*[parse_integer(F.col(c)) for c in slots])


def coerce_types(df: DataFrame, *extra: str | Column) -> DataFrame:
    """Typed battle rows: parsed time, normalised tags, integers and both decks.

    ``extra`` columns come first, as they are.

    The typed values are produced by a generator, so later filters run on the
    parsed columns instead of being pushed down and re-parsing every field.
    Each slot of a deck has an expression of its own: Spark compiles those, but
    interprets a function that is passed to ``transform``.
    """
    ints = ["game_mode", "p1_trophies", "p2_trophies", "p1_crowns", "p2_crowns"]
    typed = F.struct(
        parse_battle_time(normalize_null_text(F.col("battle_time"))).alias("match_ts"),
        normalize_null_text(F.col("p1_tag")).alias("p1_tag"),
        normalize_null_text(F.col("p2_tag")).alias("p2_tag"),
        *[parse_integer(F.col(name)).alias("gamemode" if name == "game_mode" else name) for name in ints],
        parse_deck(P1_CARDS).alias("player_cards"),
        parse_deck(P2_CARDS).alias("opponent_cards"),
    )
    return df.select(*extra, F.inline(F.array(typed)))


def valid_battles(df: DataFrame) -> DataFrame:
    """Keep battles with every field present, a decided 0-3 score and real players."""
    fields = ["match_ts", "gamemode", "p1_tag", "p2_tag", "p1_trophies", "p2_trophies", "p1_crowns", "p2_crowns"]
    cond = F.lit(True)
    for name in fields:
        cond = cond & F.col(name).isNotNull()
    cond = (
        cond
        & F.col("p1_crowns").between(0, 3)
        & F.col("p2_crowns").between(0, 3)
        & (F.col("p1_crowns") != F.col("p2_crowns"))
        & (F.col("p1_trophies") >= 0)
        & (F.col("p2_trophies") >= 0)
        & (F.col("p1_tag") != F.col("p2_tag"))
    )
    return df.filter(cond)


def valid_decks(df: DataFrame, size: int = CARD_SLOTS) -> DataFrame:
    """Keep battles where both decks hold ``size`` distinct known cards (no NULL slot)."""
    def ok(cards: str) -> Column:
        return F.size(F.array_distinct(F.array_compact(F.col(cards)))) == size

    return df.filter(ok("player_cards") & ok("opponent_cards"))


def rejection_reason(size: int = CARD_SLOTS) -> Column:
    """The first rule that a typed row breaks, or NULL for a valid battle.

    The valid rows are those that ``valid_battles`` and ``valid_decks`` keep.
    """
    fields = ["match_ts", "gamemode", "p1_tag", "p2_tag", "p1_trophies", "p2_trophies", "p1_crowns", "p2_crowns"]
    missing = F.exists("player_cards", lambda c: c.isNull()) | F.exists("opponent_cards", lambda c: c.isNull())
    for name in fields:
        missing = missing | F.col(name).isNull()
    p1, p2 = F.col("p1_crowns"), F.col("p2_crowns")
    short = [F.size(F.array_distinct(cards)) != size for cards in ("player_cards", "opponent_cards")]
    return (
        F.when(missing, "missing_value")
        .when(~(p1.between(0, 3) & p2.between(0, 3)), "bad_crowns")
        .when(p1 == p2, "draw")
        .when((F.col("p1_trophies") < 0) | (F.col("p2_trophies") < 0), "bad_trophies")
        .when(F.col("p1_tag") == F.col("p2_tag"), "same_player")
        .when(short[0] | short[1], "bad_deck")
    )


def dedupe_battles(df: DataFrame) -> DataFrame:
    """One row per battle key: the one whose remaining fields are smallest.

    Exact repeats collapse too, since they share the key. Partial minimums
    are taken before the shuffle, so repeats are folded map-side; the minimum
    of a struct is a sort-based aggregate, which spills rather than holding a
    group in memory, so a hot key costs no more than its rows.
    """
    rest = F.struct(*[F.col(c) for c in TIE_BREAK_FIELDS])
    best = df.groupBy(*BATTLE_KEY).agg(F.min(rest).alias("_best"))
    return best.select(*BATTLE_KEY, *[F.col(f"_best.{c}").alias(c) for c in TIE_BREAK_FIELDS])


def battle_id(*key: Column | str) -> Column:
    """Deterministic 64-bit id of a battle key."""
    return F.xxhash64(*key)


def unique_ids(battles: DataFrame, id_of: Callable[..., Column] = battle_id) -> DataFrame:
    """Clean battles of which no two share a ``match_id``.

    Of battles with the same id the first by key keeps it; the others get a new
    one from their key and the number of the attempt, until no id repeats. So
    ids depend on the battles alone, not on their order. Only the few battles
    that change are written and joined.
    """
    attempt = 0
    while True:
        repeated = battles.groupBy("match_id").count().filter("count > 1").select("match_id")
        if repeated.isEmpty():
            return battles
        attempt += 1
        place = F.row_number().over(Window.partitionBy("match_id").orderBy(*BATTLE_KEY))
        later = battles.join(repeated, "match_id").select("match_id", *BATTLE_KEY).withColumn("place", place).filter("place > 1")
        changed = stored(later.select(*BATTLE_KEY, id_of(F.lit(attempt), *BATTLE_KEY).alias("new_id")), "changed-ids")
        battles = battles.join(changed, BATTLE_KEY, "left").withColumn("match_id", F.coalesce("new_id", "match_id")).select(*CLEAN_COLUMNS)


def derive_outcome(df: DataFrame) -> DataFrame:
    """Add the id, outcome, score and rating gaps, and both decks in slot order."""
    return df.select(
        battle_id(*[F.col(c) for c in BATTLE_KEY]).alias("match_id"),
        "match_ts",
        "gamemode",
        "p1_tag",
        "p2_tag",
        "p1_trophies",
        "p2_trophies",
        "p1_crowns",
        "p2_crowns",
        "player_cards",
        "opponent_cards",
        (F.col("p1_crowns") > F.col("p2_crowns")).cast("tinyint").alias("target_win"),
        (F.col("p1_crowns") - F.col("p2_crowns")).alias("crown_diff"),
        (F.col("p1_trophies") - F.col("p2_trophies")).alias("trophy_diff"),
    )


def validated_rows(raw: DataFrame) -> DataFrame:
    """Raw rows after stripping, typing and the validity rules, before de-duplication."""
    return raw.transform(coerce_types).transform(valid_battles).transform(valid_decks)


def clean_battles(raw: DataFrame) -> DataFrame:
    """The clean battle table from raw all-string log rows."""
    return validated_rows(raw).transform(dedupe_battles).transform(derive_outcome)


def cleaning_summary(battles: DataFrame) -> DataFrame:
    """One row: battles kept, player-1 win share (a fraction) and mean trophy gap."""
    return battles.agg(
        F.count(F.lit(1)).alias("rows_after_cleaning"),
        F.avg("target_win").cast("double").alias("player1_win_rate"),
        F.avg("trophy_diff").cast("double").alias("avg_trophy_diff"),
    )


def check_battle_keys(battles: DataFrame, key: str = "match_id") -> DataFrame:
    """One row telling whether ``key`` is present and unique on every row."""
    return battles.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(key)).alias("distinct_ids"),
        F.count_if(F.col(key).isNull()).alias("null_ids"),
    ).withColumn("passed", (F.col("null_ids") == 0) & (F.col("distinct_ids") == F.col("rows")))


def assert_unique_key(battles: DataFrame, key: str = "match_id") -> DataFrame:
    """Fail unless ``key`` is present and unique; returns the check row."""
    row = check_battle_keys(battles, key).first()
    if not row["passed"]:
        raise ValueError(
            f"{key} is not a unique key: rows={row['rows']} distinct={row['distinct_ids']} nulls={row['null_ids']}"
        )
    return battles


def sides(battles: DataFrame, *extra: str) -> DataFrame:
    """Two rows per battle: ``(cards, opposing_cards, won)`` for each seat.

    Player 2's row has ``won = 1 - target_win``. ``extra`` columns ride along.
    """
    seat = F.explode(
        F.array(
            F.struct(
                F.col("player_cards").alias("cards"),
                F.col("opponent_cards").alias("opposing_cards"),
                F.col("target_win").cast("int").alias("won"),
                F.lit(1).alias("seat"),
            ),
            F.struct(
                F.col("opponent_cards").alias("cards"),
                F.col("player_cards").alias("opposing_cards"),
                (F.lit(1) - F.col("target_win")).cast("int").alias("won"),
                F.lit(2).alias("seat"),
            ),
        )
    )
    return battles.select(*extra, seat.alias("_s")).select(*extra, "_s.*")
