"""Players' battles in the order they were played: runs of results and moves of rating.

Battles meet by player in one exchange, and all further steps work on rows that
lie together. One account may play a large part of all battles, though, so no
step sorts the history of such a player in one task: those battles are ordered
within each hour, and what an hour passes on to the next, its last battle and
its totals, is one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

ORDER = ["match_ts", "opponent_tag", "gamemode"]

#: Battles of one player that a task may sort.
TASK_BATTLES = 1_000_000

#: Players are counted in this many groups, so that finding the busy ones costs next to nothing.
GROUPS = 1 << 16


def _within(by: list[str]) -> WindowSpec:
    return Window.partitionBy(*by).orderBy(*ORDER)


def _over_hours() -> WindowSpec:
    return Window.partitionBy("player_tag").orderBy("hour")


def player_battles(battles: DataFrame, task_battles: int = TASK_BATTLES) -> list[tuple[DataFrame, list[str]]]:
    """Every battle as each of its two players saw it, with that player's battle before.

    A battle logged from both seats counts once, as the row whose ``p1_tag`` comes
    first. ``previous`` holds time, ratings and result of the earlier battle, or NULL.
    Returns parts of different players, each with the columns whose rows lie
    together: the player, and for players in groups of more than
    ``task_battles`` battles the hour too.
    """
    def group(tag: str) -> Column:
        return F.pmod(F.xxhash64(tag), F.lit(GROUPS))

    seats = F.array(
        *[
            F.struct(
                F.col(f"{me}_tag").alias("player_tag"),
                F.col(f"{other}_tag").alias("opponent_tag"),
                (F.col("p1_tag") > F.col("p2_tag")).alias("turned"),
                F.lit(me == "p2").alias("second"),
                F.col("p1_trophies"),
                F.col("p2_trophies"),
                (F.col("target_win") == 1).alias("p1_won"),
            )
            for me, other in (("p1", "p2"), ("p2", "p1"))
        ]
    )
    seen = battles.select("match_ts", "gamemode", F.inline(seats))
    counted = battles.select(F.explode(F.array(group("p1_tag"), group("p2_tag"))).alias("group")).groupBy("group").count()
    busy = [r["group"] for r in counted.filter(F.col("count") > task_battles).collect()]
    if not busy:
        return [(_with_previous(seen, ["player_tag"]), ["player_tag"])]
    in_busy = group("player_tag").isin(busy)
    hour = F.substring(F.col("match_ts").cast("string"), 1, 13)
    hourly = ["player_tag", "hour"]
    return [
        (_with_previous(seen.filter(~in_busy), ["player_tag"]), ["player_tag"]),
        (_with_previous(seen.filter(in_busy).withColumn("hour", hour), hourly), hourly),
    ]


def _with_previous(seen: DataFrame, by: list[str]) -> DataFrame:
    """One row per player and battle, with the battle before; rows with the same ``by`` lie together."""
    row = F.min(F.struct("turned", "p1_trophies", "p2_trophies", "p1_won", "second")).alias("b")
    second = F.col("b.second")
    once = seen.repartition(*by).groupBy(*by, *ORDER).agg(row).select(
        *by,
        *ORDER,
        F.when(second, F.col("b.p2_trophies")).otherwise(F.col("b.p1_trophies")).alias("trophies"),
        F.when(second, F.col("b.p1_trophies")).otherwise(F.col("b.p2_trophies")).alias("opponent_trophies"),
        (F.col("b.p1_won") != second).alias("won"),
    )
    whole = F.struct(*ORDER, "trophies", "opponent_trophies", "won")
    followed = once.withColumn("previous", F.lag(whole).over(_within(by)))
    if "hour" not in by:
        return followed
    carried = once.groupBy(*by).agg(F.max(whole).alias("last")).select(*by, F.lag("last").over(_over_hours()).alias("carried"))
    return followed.join(carried, by).withColumn("previous", F.coalesce("previous", "carried")).drop("carried")


def session_streaks(battles: DataFrame, gap_minutes: int = 30, task_battles: int = TASK_BATTLES) -> DataFrame:
    """Runs of equal results in each player's sittings, with the number of runs that chance would give.

    A sitting ends when the player's next battle starts more than ``gap_minutes``
    after the last. One row per run, numbered from 1 in its sitting.
    """
    return reduce(DataFrame.union, [_streaks(rows, by, gap_minutes) for rows, by in player_battles(battles, task_battles)])


def _streaks(rows: DataFrame, by: list[str], gap_minutes: int) -> DataFrame:
    before = F.col("previous")
    pause = before.isNull() | (F.col("match_ts") > before["match_ts"] + F.make_dt_interval(mins=F.lit(gap_minutes)))
    marked = rows.select(*by, *ORDER, "won", pause.cast("int").alias("starts"), (pause | (F.col("won") != before["won"])).cast("int").alias("turns"))
    so_far = _within(by).rowsBetween(Window.unboundedPreceding, 0)
    numbered = marked.withColumns({"sitting": F.sum("starts").over(so_far), "turn": F.sum("turns").over(so_far)})
    if "hour" in by:
        earlier = _over_hours().rowsBetween(Window.unboundedPreceding, -1)
        totals = marked.groupBy(*by).agg(F.sum("starts").alias("starts"), F.sum("turns").alias("turns"))
        offsets = totals.select(*by, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("starts", "turns")])
        numbered = numbered.join(offsets, by).withColumns(
            {"sitting": F.col("sitting") + F.col("starts_before"), "turn": F.col("turn") + F.col("turns_before")}
        )
    runs = numbered.groupBy("player_tag", "sitting", "turn").agg(
        F.min("won").alias("won"), F.count(F.lit(1)).alias("length"), F.min("match_ts").alias("first_ts"), F.max("match_ts").alias("last_ts")
    )
    sitting = ["player_tag", "sitting"]
    figures = {
        "first_turn": F.min("turn"),
        "sitting_runs": F.count(F.lit(1)),
        "wins": F.sum(F.when(F.col("won"), F.col("length")).otherwise(0)),
        "games": F.sum("length"),
    }
    if "hour" in by:
        # A busy account may never pause, so its sittings are summed up before they meet their runs.
        described = runs.join(runs.groupBy(*sitting).agg(*[c.alias(name) for name, c in figures.items()]), sitting)
    else:
        described = runs.select("*", *[c.over(Window.partitionBy(*sitting)).alias(name) for name, c in figures.items()])
    expected = 1 + 2 * F.col("wins") * (F.col("games") - F.col("wins")) / F.col("games")
    return described.select(
        "player_tag",
        F.col("sitting").cast("int").alias("sitting"),
        (F.col("turn") - F.col("first_turn") + 1).cast("int").alias("run"),
        "won",
        "length",
        "first_ts",
        "last_ts",
        "sitting_runs",
        expected.alias("expected_runs"),
    )


def rating_flow(battles: DataFrame, band_width: int = 1000, task_battles: int = TASK_BATTLES) -> DataFrame:
    """Trophies that players of each rating band gained and lost against each other band.

    A battle's change is the player's rating in their next battle minus that in
    this one; each player's last battle has none.
    """
    def band(trophies: str):
        return F.col(trophies) - F.col(trophies) % band_width

    change = F.col("trophies") - F.col("previous.trophies")
    parts = [
        rows.filter(F.col("previous").isNotNull()).select(
            band("previous.trophies").alias("band"), band("previous.opponent_trophies").alias("opponent_band"), "previous.won", change.alias("change")
        )
        for rows, _ in player_battles(battles, task_battles)
    ]
    changes = reduce(DataFrame.union, parts)
    return changes.groupBy("band", "opponent_band").agg(
        F.count(F.lit(1)).alias("battles"),
        F.count_if("won").alias("wins"),
        F.sum(F.greatest("change", F.lit(0))).alias("gained"),
        F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("lost"),
        F.sum("change").alias("net_change"),
    )
