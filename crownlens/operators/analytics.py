"""Descriptive analytics over the clean battle table.

Card- and archetype-level results are aggregates of at most a few hundred rows,
so their totals and ranks may use windows over the whole (small) result. Deck
results can approach battle-table size: their totals come from a one-row
aggregate joined by broadcast, and their top-k from ``orderBy().limit()``.
Hot keys (a popular deck or card) are folded by map-side partial aggregation
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crownlens.functions import decks as D
from crownlens.functions import rules as R
from crownlens.operators.cleaning import sides
from crownlens.sources.catalog import CardLookup


def with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach the columns of a one-row ``total`` to every row of ``df`` (broadcast)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one").drop("_one")


def _pct(part: Column, whole: Column) -> Column:
    return (F.lit(100.0) * part / whole).cast("double")


def match_overview(battles: DataFrame) -> DataFrame:
    """Battle count, wins per side, player-1 win rate (%) and mean rating."""
    agg = battles.agg(
        F.count(F.lit(1)).alias("total_matches"),
        F.coalesce(F.sum("target_win"), F.lit(0)).cast("bigint").alias("player1_wins"),
        F.avg((F.col("p1_trophies") + F.col("p2_trophies")) / 2.0).alias("avg_trophies"),
    )
    return agg.select(
        "total_matches",
        "player1_wins",
        (F.col("total_matches") - F.col("player1_wins")).alias("player2_wins"),
        F.when(F.col("total_matches") > 0, _pct(F.col("player1_wins"), F.col("total_matches"))).alias("player1_win_rate"),
        F.col("avg_trophies").cast("double"),
    )


def distinct_counts(battles: DataFrame, approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """Distinct cards over all 16 slots and distinct tags over both seats."""

    def count(c: str) -> Column:
        return F.approx_count_distinct(c, rsd).cast("bigint") if approximate else F.count_distinct(c)

    cards = battles.select(F.explode(F.concat("player_cards", "opponent_cards")).alias("card")).agg(count("card").alias("unique_cards"))
    players = battles.select(F.explode(F.array("p1_tag", "p2_tag")).alias("tag")).agg(count("tag").alias("unique_players"))
    return cards.crossJoin(players)  # one row each


def crown_distribution(battles: DataFrame) -> DataFrame:
    return battles.groupBy(F.col("p1_crowns").alias("crowns")).agg(F.count(F.lit(1)).alias("matches"))


def card_usage(battles: DataFrame, lookup: CardLookup, top_n: int | None = None) -> DataFrame:
    """Appearances of each card over both decks as a share of all 16 x battles slots."""
    counts = battles.select(F.explode(F.concat("player_cards", "opponent_cards")).alias("card_id")).groupBy("card_id").agg(
        F.count(F.lit(1)).alias("usage_count")
    )
    # Every battle contributes exactly 16 slots, so the card-sized sum is 16 x battles.
    slots = F.sum("usage_count").over(Window.partitionBy())
    names, types = lookup.name_map(), lookup.type_map()
    out = counts.select(
        "card_id",
        F.coalesce(F.try_element_at(names, F.col("card_id")), F.col("card_id").cast("string")).alias("card_name"),
        F.when(F.array_contains(F.map_keys(names), F.col("card_id")), F.try_element_at(types, F.col("card_id")))
        .otherwise(F.lit("unknown"))
        .alias("card_type"),
        "usage_count",
        _pct(F.col("usage_count"), slots).alias("usage_pct"),
    )
    if top_n is not None:
        out = out.orderBy(F.desc("usage_count"), "card_id").limit(top_n)
    return out


def deck_usage(battles: DataFrame, top_n: int | None = None) -> DataFrame:
    """Appearances of each exact deck over both seats as a share of 2 x battles."""
    decks = battles.select(
        F.explode(F.array(D.deck_key(F.col("player_cards")), D.deck_key(F.col("opponent_cards")))).alias("deck_key")
    )
    counts = decks.groupBy("deck_key").agg(F.count(F.lit(1)).alias("usage_count"))
    total = battles.agg((F.count(F.lit(1)) * 2).alias("_decks"))
    out = with_total(counts, total).select("deck_key", "usage_count", _pct(F.col("usage_count"), F.col("_decks")).alias("usage_pct"))
    if top_n is not None:
        out = out.orderBy(F.desc("usage_count"), "deck_key").limit(top_n)
    return out


def card_win_rates(battles: DataFrame) -> DataFrame:
    """Per card over both seats: sides holding it, sides won and the win rate (%)."""
    per_card = F.concat(
        F.transform("player_cards", lambda c: F.struct(c.alias("card_id"), F.col("target_win").cast("int").alias("won"))),
        F.transform("opponent_cards", lambda c: F.struct(c.alias("card_id"), (1 - F.col("target_win")).cast("int").alias("won"))),
    )
    exploded = battles.select(F.explode(per_card).alias("s")).select("s.card_id", "s.won")
    agg = exploded.groupBy("card_id").agg(F.count(F.lit(1)).alias("times_played"), F.sum("won").cast("bigint").alias("wins"))
    return agg.withColumn("win_rate", _pct(F.col("wins"), F.col("times_played")))


def card_extremes(rates: DataFrame, top_n: int = 15, min_games: int = 50) -> DataFrame:
    """Best and worst cards by win rate among cards with enough games."""
    ok = rates.filter(F.col("times_played") >= min_games)
    cols = ["card_id", "times_played", "wins", "win_rate"]
    best = ok.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("win_rate"), "card_id")))
    worst = ok.withColumn("rank", F.row_number().over(Window.orderBy(F.asc("win_rate"), "card_id")))
    return (
        best.filter(F.col("rank") <= top_n).select(F.lit("best").alias("list"), "rank", *cols)
        .unionByName(worst.filter(F.col("rank") <= top_n).select(F.lit("worst").alias("list"), "rank", *cols))
    )


def win_rate_spread(rates: DataFrame, min_games: int = 50) -> DataFrame:
    """Mean, min, max and upper median of card win rates (card-sized input)."""
    ok = rates.filter(F.col("times_played") >= min_games)
    agg = ok.agg(
        F.count(F.lit(1)).alias("cards"),
        F.avg("win_rate").alias("mean_win_rate"),
        F.min("win_rate").alias("min_win_rate"),
        F.max("win_rate").alias("max_win_rate"),
        F.array_sort(F.collect_list("win_rate")).alias("_sorted"),
    )
    return agg.select(
        "cards",
        F.col("mean_win_rate").cast("double"),
        F.col("min_win_rate").cast("double"),
        F.col("max_win_rate").cast("double"),
        F.when(F.col("cards") > 0, F.element_at("_sorted", (F.floor(F.col("cards") / 2) + 1).cast("int"))).cast("double").alias("median_win_rate"),
    )


def deck_win_rates(battles: DataFrame, min_appearances: int = 5) -> DataFrame:
    """Per exact deck over both seats, for decks played at least ``min_appearances`` times."""
    s = sides(battles.select("player_cards", "opponent_cards", "target_win"))
    agg = s.groupBy(D.deck_key(F.col("cards")).alias("deck_key")).agg(
        F.count(F.lit(1)).alias("times_played"), F.sum("won").cast("bigint").alias("wins")
    )
    return agg.filter(F.col("times_played") >= min_appearances).withColumn("win_rate", _pct(F.col("wins"), F.col("times_played")))


def player_archetypes(battles: DataFrame, lookup: CardLookup, classifier: str = "by_id", cards_col: str = "player_cards") -> Column:
    cards = F.col(cards_col)
    if classifier == "by_id":
        return D.archetype_by_id(cards, D.avg_elixir(cards, lookup))
    if classifier == "by_name":
        return D.archetype_by_name(cards, lookup)
    raise ValueError(f"unknown classifier {classifier}")


def archetype_stats(battles: DataFrame, lookup: CardLookup, classifier: str = "by_id") -> DataFrame:
    """Share and win rate of player-1 decks per archetype."""
    labelled = battles.select(player_archetypes(battles, lookup, classifier).alias("archetype"), "target_win")
    agg = labelled.groupBy("archetype").agg(F.count(F.lit(1)).alias("matches"), F.sum("target_win").cast("bigint").alias("wins"))
    total = F.sum("matches").over(Window.partitionBy())
    return agg.select(
        "archetype", "matches", _pct(F.col("matches"), total).alias("pct"), "wins", _pct(F.col("wins"), F.col("matches")).alias("win_rate")
    )


def synergy_prevalence(battles: DataFrame) -> DataFrame:
    """How many player-1 decks hold each fixed combination, all 18 listed."""
    flags = D.synergy_flag_columns(F.col("player_cards"))
    agg = battles.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(c).alias(n) for n, c in flags.items()]
    )
    long = agg.unpivot("_n", list(flags), "synergy", "decks")
    return long.select("synergy", F.col("decks").cast("bigint"), F.when(F.col("_n") > 0, _pct(F.col("decks"), F.col("_n"))).alias("pct"))


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, NULLs, mean, sample std, min, discrete quartiles and max per column."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "feature", "value")
    def q(p: float) -> Column:
        return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY value)")

    return long.groupBy("feature").agg(
        F.count("value").alias("count"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        q(0.25).cast("double").alias("q25"),
        q(0.5).cast("double").alias("q50"),
        q(0.75).cast("double").alias("q75"),
        F.max("value").alias("max"),
    )


def composition_stats(battles: DataFrame, lookup: CardLookup) -> DataFrame:
    """Mean and median player-1 deck cost, and mean type and cycle-card counts."""
    prof = D.profile_columns(F.col("player_cards"), lookup)
    p = battles.select(*[prof[k].alias(k) for k in ["avg_elixir", "troop_count", "spell_count", "building_count", "cycle_cards"]])
    return p.agg(
        F.avg("avg_elixir").cast("double").alias("mean_avg_elixir"),
        F.median("avg_elixir").cast("double").alias("median_avg_elixir"),
        F.avg("troop_count").cast("double").alias("mean_troops"),
        F.avg("spell_count").cast("double").alias("mean_spells"),
        F.avg("building_count").cast("double").alias("mean_buildings"),
        F.avg("cycle_cards").cast("double").alias("mean_cycle_cards"),
    )


def histograms(df: DataFrame, bins: dict[str, int]) -> DataFrame:
    """Equal-width histograms, min to max, with every bin listed (empty ones too)."""
    names = list(bins)
    long = df.select(*[F.col(c).cast("double").alias(c) for c in names]).unpivot([], names, "feature", "x").filter(F.col("x").isNotNull())
    nbins = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(bins[n]))])
    ranges = long.groupBy("feature").agg(F.min("x").alias("lo_all"), F.max("x").alias("hi_all")).withColumn(
        "bins", F.element_at(nbins, F.col("feature"))
    ).withColumn("width", (F.col("hi_all") - F.col("lo_all")) / F.col("bins"))
    binned = long.join(ranges, "feature").select(
        "feature",
        F.when(F.col("width") == 0, F.lit(0))
        .otherwise(F.least(F.floor((F.col("x") - F.col("lo_all")) / F.col("width")), F.col("bins") - 1))
        .cast("int")
        .alias("bin"),
    )
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("feature", "lo_all", "width", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    return grid.join(counts, ["feature", "bin"], "left").select(
        "feature",
        F.col("bin").cast("int"),
        (F.col("lo_all") + F.col("bin") * F.col("width")).alias("lo"),
        (F.col("lo_all") + F.col("bin") * F.col("width") + F.col("width")).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def feature_histograms(battles: DataFrame, lookup: CardLookup) -> DataFrame:
    prof = D.profile_columns(F.col("player_cards"), lookup)
    df = battles.select(prof["avg_elixir"].alias("avg_elixir"), prof["cycle_cards"].alias("cycle_cards"), "p1_trophies")
    return histograms(df, {"avg_elixir": 40, "cycle_cards": 9, "p1_trophies": 50})


def top_card_ids(battles: DataFrame, lookup: CardLookup, n: int = 5) -> list[int]:
    """The ``n`` most used cards over both seats, ties to the lower id."""
    rows = card_usage(battles, lookup, top_n=n).select("card_id").collect()
    return [int(r["card_id"]) for r in rows]


def daily_card_usage(battles: DataFrame, card_ids: list[int] | None = None) -> DataFrame:
    """Daily share of 16 x battles slots held by each chosen card (all cards if None)."""
    dated = battles.select(F.to_date("match_ts").alias("match_date"), "player_cards", "opponent_cards")
    per_day = dated.groupBy("match_date").agg(F.count(F.lit(1)).alias("_battles"))
    slots = F.concat("player_cards", "opponent_cards")
    if card_ids is not None:
        chosen = F.array(*[F.lit(int(i)) for i in card_ids]).cast("array<bigint>")
        slots = F.filter(slots, lambda c: F.array_contains(chosen, c))
    counts = dated.select("match_date", F.explode(slots).alias("card_id")).groupBy("match_date", "card_id").agg(
        F.count(F.lit(1)).alias("card_count")
    )
    return counts.join(per_day, "match_date").select(
        "match_date", "card_id", "card_count", _pct(F.col("card_count"), F.col("_battles") * 16).alias("usage_pct")
    )


def player_deck_stats(battles: DataFrame) -> DataFrame:
    """Games and wins of every player-1 deck (aggregate first, enrich later)."""
    return battles.groupBy(D.deck_key(F.col("player_cards")).alias("deck_key")).agg(
        F.count(F.lit(1)).alias("matches_played"), F.sum("target_win").cast("bigint").alias("wins")
    )


def _confidence(games: Column, high: int, medium: int) -> Column:
    return F.when(games >= high, "High").when(games >= medium, "Medium").otherwise("Low")


def _deck_descriptors(stats: DataFrame, lookup: CardLookup, high: int, medium: int) -> DataFrame:
    cards = D.parse_deck_key(F.col("deck_key"))
    staged = stats.withColumn("card_ids", cards)
    c = F.col("card_ids")
    return staged.withColumns(
        {
            "win_rate_raw": _pct(F.col("wins"), F.col("matches_played")),
            "confidence": _confidence(F.col("matches_played"), high, medium),
            "archetype": D.archetype_by_name(c, lookup),
            "avg_elixir": D.rounded_avg_elixir(c, lookup),
            "cycle_cost": D.cycle_cost(c, lookup),
            "troop_count": D.type_count(c, lookup, "troop"),
            "spell_count": D.type_count(c, lookup, "spell"),
            "building_count": D.type_count(c, lookup, "building"),
        }
    ).withColumn("win_rate", F.round(F.col("win_rate_raw"), 2))


DECK_STAT_COLUMNS = [
    "deck_key", "card_ids", "matches_played", "wins", "win_rate", "confidence", "archetype",
    "avg_elixir", "cycle_cost", "troop_count", "spell_count", "building_count",
]


def deck_lookup(battles: DataFrame, lookup: CardLookup, min_matches: int = 20) -> DataFrame:
    """Statistics and descriptors of player-1 decks with at least ``min_matches`` games."""
    stats = player_deck_stats(battles).filter(F.col("matches_played") >= min_matches)
    return _deck_descriptors(stats, lookup, 500, 100).select(*DECK_STAT_COLUMNS)


def _full_deck_stats(stats: DataFrame, lookup: CardLookup) -> DataFrame:
    return _deck_descriptors(stats, lookup, 1000, 200).withColumn("losses", F.col("matches_played") - F.col("wins"))


def all_deck_stats(battles: DataFrame, lookup: CardLookup) -> DataFrame:
    """Every player-1 deck with full statistics (the popular-deck table without a limit)."""
    return _full_deck_stats(player_deck_stats(battles), lookup)


def popular_decks(battles: DataFrame, lookup: CardLookup, limit: int = 1500) -> DataFrame:
    """The ``limit`` most played player-1 decks, ranked from 1; only those are described."""
    order = [F.desc("matches_played"), F.desc(_pct(F.col("wins"), F.col("matches_played"))), F.asc("deck_key")]
    top = _full_deck_stats(player_deck_stats(battles).orderBy(*order).limit(limit), lookup)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("matches_played"), F.desc("win_rate_raw"), "deck_key")))
    return ranked.select(
        F.col("rank").cast("int"), "deck_key", "card_ids", "matches_played", "wins", "losses", "win_rate", "win_rate_raw",
        "confidence", "archetype", "avg_elixir", "cycle_cost", "troop_count", "spell_count", "building_count",
    )


BROWSE_ORDERS = {
    "games": [("matches_played", False), ("win_rate_raw", False)],
    "win_rate": [("win_rate_raw", False), ("matches_played", False)],
    "cheap": [("avg_elixir", True), ("matches_played", False)],
    "heavy": [("avg_elixir", False), ("matches_played", False)],
    "cycle": [("cycle_cost", True), ("win_rate_raw", False)],
}


def browse_decks(
    decks: DataFrame,
    min_matches: int = 50,
    archetype: str | None = None,
    confidence: str | None = None,
    elixir_range: tuple[float, float] | None = None,
    sort: str = "games",
    top_n: int = 30,
) -> tuple[DataFrame, DataFrame]:
    """Filter and sort the deck table; returns (first ``top_n`` decks, totals of all kept)."""
    kept = decks.filter(F.col("matches_played") >= min_matches)
    if archetype is not None:
        kept = kept.filter(F.col("archetype") == archetype)
    if confidence is not None:
        kept = kept.filter(F.col("confidence") == confidence)
    if elixir_range is not None:
        kept = kept.filter(F.col("avg_elixir").between(elixir_range[0], elixir_range[1]))
    order = [F.asc(c) if up else F.desc(c) for c, up in BROWSE_ORDERS[sort]] + [F.asc("deck_key")]
    page = kept.orderBy(*order).limit(top_n)
    page = page.withColumn("position", F.row_number().over(Window.orderBy(*order))).select(
        F.col("position").cast("int"), "deck_key", "matches_played", "win_rate", "confidence", "archetype", "avg_elixir", "cycle_cost"
    )
    totals = kept.agg(
        F.count(F.lit(1)).alias("decks"), F.coalesce(F.sum("matches_played"), F.lit(0)).alias("games"), F.avg("win_rate_raw").alias("mean_win_rate")
    )
    return page, totals


def top_decks(lookup_table: DataFrame, min_matches: int = 50, archetype: str | None = None, top_k: int = 10) -> DataFrame:
    """Highest-winning decks with enough games, optionally of one archetype."""
    kept = lookup_table.filter(F.col("matches_played") >= min_matches)
    if archetype is not None:
        kept = kept.filter(F.col("archetype") == archetype)
    raw = F.col("wins") / F.col("matches_played")
    order = [F.desc("_raw"), F.desc("matches_played"), F.asc("deck_key")]
    top = kept.withColumn("_raw", raw).orderBy(*order).limit(top_k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "deck_key", "matches_played", "wins", "win_rate", "archetype"
    )


def usage_rankings(battles: DataFrame, cards: DataFrame) -> DataFrame:
    """Catalog cards ranked by the share of player-1 decks holding them."""
    counts = battles.select(F.explode("player_cards").alias("card_id")).groupBy("card_id").agg(F.count(F.lit(1)).alias("_n"))
    total = battles.agg(F.count(F.lit(1)).alias("_battles"))
    dim = cards.select("card_id", F.col("name").alias("card_name")).dropDuplicates(["card_id"])
    joined = with_total(counts.join(dim, "card_id"), total)
    rated = joined.select("card_id", "card_name", F.round(_pct(F.col("_n"), F.col("_battles")), 2).alias("usage_rate"))
    return rated.select(
        F.row_number().over(Window.orderBy(F.desc("usage_rate"), "card_id")).cast("int").alias("rank"), "card_id", "card_name", "usage_rate"
    )


def ranking_leaderboard(rankings: DataFrame, cards: DataFrame, top_n: int = 25) -> tuple[DataFrame, DataFrame]:
    """Top ranked cards with catalog details, plus a one-row summary."""
    top = rankings.orderBy(F.asc_nulls_last("rank"), "card_name").limit(top_n)
    # Of cards that share a name, the one with the lowest id counts.
    first = F.min(F.struct("card_id", "elixir", "card_type", "rarity")).alias("card")
    dim = cards.groupBy(F.lower(F.trim("name")).alias("_k")).agg(first).select("_k", "card.*")
    board = top.withColumn("_k", F.lower(F.trim("card_name"))).join(dim, "_k", "left").select(
        F.col("rank").cast("int"), "card_name", F.col("usage_rate").cast("double"), "card_id", "elixir", "card_type", "rarity"
    )
    summary = rankings.agg(
        F.min_by("card_name", F.struct(F.coalesce(F.col("rank"), F.lit(2**31 - 1)), F.col("card_name"))).alias("top_card"),
        F.max("usage_rate").alias("highest_usage_rate"),
        F.count(F.lit(1)).alias("ranked_cards"),
    )
    return board, summary


def meta_card_count(requests: DataFrame, rankings: DataFrame, lookup: CardLookup, top_n: int = 20) -> DataFrame:
    """How many of each valid deck's distinct cards are among the top-ranked cards."""
    ids = lookup.name_to_id_map()
    top = rankings.orderBy(F.asc_nulls_last("rank"), "card_name").limit(top_n).select(
        F.try_element_at(ids, F.lower(F.col("card_name"))).alias("card_id")
    ).filter(F.col("card_id").isNotNull())
    top_ids = top.agg(F.array_distinct(F.collect_list("card_id")).alias("_top"))
    valid = requests.filter(F.col("error").isNull())
    return with_total(valid, top_ids).select(
        "query_id", "side", F.size(F.array_intersect(F.array_distinct("cards"), F.col("_top"))).cast("int").alias("meta_cards")
    )


def deck_trends(battles: DataFrame, min_matches: int = 50) -> DataFrame:
    """Daily games and wins of player-1 decks with at least ``min_matches`` games in all."""
    daily = battles.groupBy(F.to_date("match_ts").alias("match_date"), D.deck_key(F.col("player_cards")).alias("deck_key")).agg(
        F.count(F.lit(1)).alias("matches_played"), F.sum("target_win").cast("bigint").alias("wins")
    )
    decks = daily.groupBy("deck_key").agg(F.sum("matches_played").alias("total")).filter(F.col("total") >= min_matches)
    # A deck's rank is the number of decks in busier totals plus its place among equals, so no task orders all decks.
    busier = Window.orderBy(F.desc("total")).rowsBetween(Window.unboundedPreceding, -1)
    before = decks.groupBy("total").count().select("total", F.coalesce(F.sum("count").over(busier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("total").orderBy("deck_key"))
    ranked = decks.withColumn("place", place).join(before, "total").select("deck_key", (F.col("before") + F.col("place")).cast("int").alias("deck_rank"))
    return daily.join(ranked, "deck_key").select("match_date", "deck_key", "deck_rank", "matches_played", "wins", _pct(F.col("wins"), F.col("matches_played")).alias("win_rate"))


def archetype_trends(battles: DataFrame, lookup: CardLookup) -> DataFrame:
    """Daily share and win rate of each player-1 archetype."""
    labelled = battles.select(F.to_date("match_ts").alias("match_date"), player_archetypes(battles, lookup, "by_id").alias("archetype"), "target_win")
    agg = labelled.groupBy("match_date", "archetype").agg(F.count(F.lit(1)).alias("matches"), F.sum("target_win").cast("bigint").alias("wins"))
    total = F.sum("matches").over(Window.partitionBy("match_date"))
    return agg.select(
        "match_date", "archetype", "matches", _pct(F.col("matches"), total).alias("pct"), "wins", _pct(F.col("wins"), F.col("matches")).alias("win_rate")
    )


def player_profiles(battles: DataFrame) -> DataFrame:
    """Record of every player over both seats: results, rating and favourite deck.

    Battles fold by player and deck before they meet by player, so one busy
    account costs as many rows as it has decks.
    """
    seats = F.array(
        F.struct(F.col("p1_tag").alias("player_tag"), F.col("p1_trophies").alias("trophies"), F.col("player_cards").alias("cards"), F.col("target_win").cast("bigint").alias("won")),
        F.struct(F.col("p2_tag").alias("player_tag"), F.col("p2_trophies").alias("trophies"), F.col("opponent_cards").alias("cards"), (1 - F.col("target_win")).cast("bigint").alias("won")),
    )
    seen = battles.select("match_ts", F.explode(seats).alias("s")).select("match_ts", "s.*").withColumn("deck_key", D.deck_key(F.col("cards")))
    by_deck = seen.groupBy("player_tag", "deck_key").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("won").alias("won"),
        F.min("match_ts").alias("first_ts"),
        F.max(F.struct("match_ts", "trophies")).alias("last"),
        F.max("trophies").alias("best"),
    )
    favourite = F.min(F.struct((-F.col("games")).alias("order"), "deck_key"))
    return (
        by_deck.groupBy("player_tag")
        .agg(
            F.sum("games").alias("battles"),
            F.sum("won").alias("wins"),
            F.min("first_ts").alias("first_ts"),
            F.max("last").alias("last"),
            F.max("best").alias("best_trophies"),
            F.count(F.lit(1)).alias("decks"),
            favourite.alias("favourite"),
        )
        .select(
            "player_tag", "battles", "wins", _pct(F.col("wins"), F.col("battles")).alias("win_rate"), "first_ts",
            F.col("last.match_ts").alias("last_ts"), F.col("last.trophies").alias("last_trophies"), "best_trophies", "decks",
            F.col("favourite.deck_key").alias("favourite_deck"), (-F.col("favourite.order")).alias("favourite_games"),
        )
    )


def card_pair_effects(battles: DataFrame, min_games: int = 50) -> DataFrame:
    """How each card fares beside and against every other card, next to its own win rate."""
    seen = sides(battles).withColumn("card_id", F.explode("cards"))
    others = {"together": F.array_remove("cards", F.col("card_id")), "against": F.col("opposing_cards")}
    counted = [
        seen.select("card_id", "won", F.explode(cards).alias("other_card_id"))
        .groupBy("card_id", "other_card_id")
        .agg(F.count(F.lit(1)).alias("games"), F.sum("won").alias("wins"))
        .select(F.lit(relation).alias("relation"), "*")
        for relation, cards in others.items()
    ]
    pairs = counted[0].union(counted[1]).filter(F.col("games") >= min_games)
    own = card_win_rates(battles).select("card_id", F.col("win_rate").alias("own_rate"))
    rate = _pct(F.col("wins"), F.col("games"))
    return pairs.join(own, "card_id").select("relation", "card_id", "other_card_id", "games", "wins", rate.alias("win_rate"), (rate - F.col("own_rate")).alias("effect"))
