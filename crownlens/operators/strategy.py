"""Archetype strategy analysis: matchup grids, dominance, best responses, equilibria.

Every operator works per segment (``segment`` is NULL when none is asked for),
so one job analyses every day, mode or rating band of the full battle table.
Battle-level work is a projection plus one tiny aggregation by
(segment, player label, opponent label); everything after it runs on grids of
100 cells per segment.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crownlens.functions import decks as D
from crownlens.functions import rules as R
from crownlens.functions.deck_batches import name_facts

LABELS = R.KNOWN_ARCHETYPES


def _ordinal(label: Column) -> Column:
    m = F.create_map(*[x for i, a in enumerate(R.ARCHETYPES) for x in (F.lit(a), F.lit(i))])
    return F.element_at(m, label)


def segment_column(by: str | None) -> Column:
    """The segment label of a battle: match date, game mode or a 1,000-trophy band."""
    if by is None:
        return F.lit(None).cast("string")
    if by == "date":
        return F.to_date("match_ts").cast("string")
    if by == "gamemode":
        return F.col("gamemode").cast("string")
    if by == "trophy_band":
        lo = F.floor(F.col("p1_trophies") / 1000) * 1000
        return F.concat(lo.cast("string"), F.lit("-"), (lo + 999).cast("string"))
    raise ValueError(f"unknown segment {by}")


def labelled_battles(battles: DataFrame, lookup, by: str | None = None) -> DataFrame:
    """Battles with both decks labelled by the name cascade and a segment."""
    facts = {side: name_facts(F.col(f"{side}_cards"), lookup) for side in ("player", "opponent")}
    costs = {f"{side}_cost": F.coalesce(F.bround(F.col(f"{side}.cost"), 2), F.lit(0.0)) for side in facts}

    def label(side: str) -> Column:
        return D.name_cascade({name: F.col(f"{side}.{name}") for name in R.NAME_CASCADE}, F.col(f"{side}_cost"))

    return battles.select(segment_column(by).alias("segment"), *[c.alias(side) for side, c in facts.items()], "target_win").withColumns(costs).select(
        "segment",
        label("player").alias("p_arch"),
        label("opponent").alias("o_arch"),
        "target_win",
    )


def archetype_matchups(battles: DataFrame, lookup, min_matches: int = 20) -> DataFrame:
    """Games, wins and win rate per (player, opponent) label, Unknown included."""
    agg = labelled_battles(battles, lookup).groupBy("p_arch", "o_arch").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("target_win").cast("bigint").alias("wins")
    )
    return agg.filter(F.col("matches") >= min_matches).withColumn(
        "win_rate", (F.lit(100.0) * F.col("wins") / F.col("matches")).cast("double")
    )


def payoff_matrix(battles: DataFrame, lookup, by: str | None = None) -> DataFrame:
    """Full 10 x 10 grid of player-1 win rates per segment; unseen cells get NULL."""
    lab = labelled_battles(battles, lookup, by).filter((F.col("p_arch") != "Unknown") & (F.col("o_arch") != "Unknown"))
    agg = lab.groupBy("segment", "p_arch", "o_arch").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("target_win").cast("bigint").alias("wins")
    )
    cells = F.array(*[F.struct(F.lit(a).alias("p_arch"), F.lit(b).alias("o_arch")) for a in LABELS for b in LABELS])
    # A segment has at most one row per cell, so its grid fits one row and the battles are labelled once.
    cell = F.struct("p_arch", "o_arch")
    seen = agg.groupBy("segment").agg(F.map_from_entries(F.collect_list(F.struct(cell, F.struct("matches", "wins")))).alias("seen"))
    grid = seen.select("segment", F.explode(cells).alias("c"), "seen").select("segment", "c.*", F.try_element_at("seen", F.col("c")).alias("s"))
    return grid.select(
        "segment",
        "p_arch",
        "o_arch",
        F.coalesce("s.matches", F.lit(0)).cast("bigint").alias("matches"),
        F.coalesce("s.wins", F.lit(0)).cast("bigint").alias("wins"),
        F.when(F.col("s.matches") > 0, F.round(F.lit(100.0) * F.col("s.wins") / F.col("s.matches"), 2)).alias("win_rate"),
    )


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (the segment is NULL without ``by``)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _known(payoff: DataFrame) -> DataFrame:
    return payoff.filter(F.col("win_rate").isNotNull())


def dominance(payoff: DataFrame) -> DataFrame:
    """Mark rows that are dominant (3+ known cells, all >= 50) or dominated by another row."""
    known = _known(payoff)
    dom = known.groupBy("segment", F.col("p_arch").alias("archetype")).agg(
        ((F.count(F.lit(1)) >= 3) & F.bool_and(F.col("win_rate") >= 50)).alias("dominant")
    )
    me = known.select("segment", F.col("p_arch").alias("archetype"), "o_arch", F.col("win_rate").alias("mine"))
    other = known.select("segment", F.col("p_arch").alias("rival"), "o_arch", F.col("win_rate").alias("theirs"))
    cmp = join_on(me, other, ["segment", "o_arch"]).filter(F.col("archetype") != F.col("rival"))
    per_rival = cmp.groupBy("segment", "archetype", "rival").agg(
        F.count(F.lit(1)).alias("shared"),
        F.bool_and(F.col("theirs") >= F.col("mine")).alias("all_ge"),
        F.bool_or(F.col("theirs") > F.col("mine")).alias("any_gt"),
    )
    dominated = per_rival.groupBy("segment", "archetype").agg(
        F.bool_or((F.col("shared") >= 3) & F.col("all_ge") & F.col("any_gt")).alias("dominated")
    )
    rows = payoff.select("segment", F.col("p_arch").alias("archetype")).distinct()
    out = join_on(join_on(rows, dom, ["segment", "archetype"], "left"), dominated, ["segment", "archetype"], "left")
    return out.select(
        "segment", "archetype", F.coalesce("dominant", F.lit(False)).alias("dominant"), F.coalesce("dominated", F.lit(False)).alias("dominated")
    )


def best_responses(payoff: DataFrame) -> DataFrame:
    """The best known player label against each opponent label; ties to the earlier label."""
    known = _known(payoff)
    key = F.struct(F.col("win_rate"), (-_ordinal(F.col("p_arch"))).alias("o"))
    return known.groupBy("segment", F.col("o_arch").alias("opponent")).agg(
        F.max_by("p_arch", key).alias("best_response"), F.max("win_rate").alias("win_rate")
    )


def strategy_summary(payoff: DataFrame) -> DataFrame:
    """Per label: mean known payoff, best and worst opponents, and total games."""
    known = _known(payoff)
    best_key = F.struct(F.col("win_rate"), (-_ordinal(F.col("o_arch"))).alias("o"))
    worst_key = F.struct(F.col("win_rate"), _ordinal(F.col("o_arch")).alias("o"))
    stats = known.groupBy("segment", F.col("p_arch").alias("archetype")).agg(
        F.round(F.avg("win_rate"), 2).alias("mean_payoff"),
        F.max_by("o_arch", best_key).alias("best_opponent"),
        F.max("win_rate").alias("best_rate"),
        F.min_by("o_arch", worst_key).alias("worst_opponent"),
        F.min("win_rate").alias("worst_rate"),
    )
    games = payoff.groupBy("segment", F.col("p_arch").alias("archetype")).agg(F.sum("matches").cast("bigint").alias("total_games"))
    return join_on(stats, games, ["segment", "archetype"])


def matchup_extremes(payoff: DataFrame, k: int = 3) -> DataFrame:
    """Each label's k best and k worst known matchups, with whether a reason is on file."""
    known = _known(payoff).select("segment", F.col("p_arch").alias("archetype"), F.col("o_arch").alias("opponent"), "win_rate")
    part = Window.partitionBy("segment", "archetype")
    ordn = _ordinal(F.col("opponent"))
    best = known.withColumn("rank", F.row_number().over(part.orderBy(F.desc("win_rate"), ordn))).filter(F.col("rank") <= k).withColumn("list", F.lit("best"))
    worst = known.withColumn("rank", F.row_number().over(part.orderBy(F.asc("win_rate"), ordn))).filter(F.col("rank") <= k).withColumn("list", F.lit("worst"))
    reasons = F.array(*[F.lit(f"{w}>{l}") for w, l in R.STRATEGY_REASON_PAIRS])
    both = best.unionByName(worst)
    pair = F.when(F.col("list") == "best", F.concat_ws(">", "archetype", "opponent")).otherwise(F.concat_ws(">", "opponent", "archetype"))
    return both.select(
        "segment",
        "archetype",
        "list",
        F.col("rank").cast("int"),
        "opponent",
        "win_rate",
        (F.col("win_rate") - 50).alias("points"),
        F.array_contains(reasons, pair).alias("specific_reason"),
    )


def fictitious_play(a: np.ndarray, iterations: int) -> np.ndarray:
    """Own-strategy counts of fictitious play on payoff grid ``a`` (rows: own labels).

    Payoffs are scaled to integers, so the argmax and argmin steps compare exact
    values and ties go to the earliest label.
    """
    ai = np.rint(a * 100).astype(np.int64)
    n = ai.shape[0]
    own = np.zeros(n, dtype=np.int64)
    opp = np.ones(n, dtype=np.int64)
    row_score = ai @ opp
    col_score = own @ ai
    for _ in range(iterations):
        i = int(np.argmax(row_score))
        own[i] += 1
        col_score += ai[i]
        j = int(np.argmin(col_score))
        opp[j] += 1
        row_score += ai[:, j]
    return own


def equilibrium_mix(payoff: DataFrame, iterations: int = 10_000) -> DataFrame:
    """Approximate equilibrium mix of labels per segment, by fictitious play.

    Each segment's grid (100 cells) is one group of ``applyInPandas``; groups
    are independent and small, so segments spread over the cluster.
    """
    index = {a: i for i, a in enumerate(LABELS)}

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        a = np.full((len(LABELS), len(LABELS)), 50.0)
        for p, o, r in zip(pdf["p_arch"], pdf["o_arch"], pdf["win_rate"]):
            if r is not None and not pd.isna(r):
                a[index[p], index[o]] = float(r)
        own = fictitious_play(a, iterations)
        freq = own / float(iterations)
        top = freq.max()
        tier = ["strong" if f == top else ("viable" if f > 0.05 else "niche") for f in freq]
        seg = pdf["segment"].iloc[0]
        return pd.DataFrame({"segment": [seg] * len(LABELS), "archetype": LABELS, "frequency": freq, "tier": tier})

    return payoff.select("segment", "p_arch", "o_arch", "win_rate").groupBy("segment").applyInPandas(
        solve, "segment string, archetype string, frequency double, tier string"
    )
