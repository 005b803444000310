"""Jobs over submitted decks: scoring, confidence, attribution, notes, swaps and advice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crownlens.operators import analytics as A
from crownlens.operators import attribution as AT
from crownlens.operators import confidence as CF
from crownlens.operators import models as M
from crownlens.operators import notes as N
from crownlens.operators import recommend as RC
from crownlens.operators.matchups import estimate_win_rate, similar_decks as similar
from crownlens.operators.serving import ModelBundle, deck_features, score_decks, score_from_history
from crownlens.plans import modeling as MD
from crownlens.plans.tables import Tables
from crownlens.sources import requests as RQ
from crownlens.session import new_work_subdir
from crownlens.sources.catalog import playable_cards
from crownlens.sources.sinks import stored, write_parquet


def _pairs(t: Tables) -> DataFrame:
    """Valid requests with their (valid or absent) opponent deck."""
    return RQ.request_pairs(t.requests, t.lookup).filter(F.col("error").isNull())


def _matchups(t: Tables) -> DataFrame:
    return _pairs(t).filter(F.col("opponent_cards").isNotNull())


def _sides(t: Tables) -> DataFrame:
    return RQ.resolve_deck_requests(t.requests, t.lookup).filter(F.col("error").isNull())


def score_deck_requests(spark: SparkSession, data_dir: str, train: bool = True) -> DataFrame:
    """Win probability of every valid deck by the best saved model.

    Without a saved model one is trained, or with ``train`` off the past record
    of each deck or its nearest known neighbours answers.
    """
    t = Tables(spark, data_dir)
    bundle = MD.served_bundle(spark, data_dir, train=train)
    if bundle is None:
        return score_from_history(estimate_win_rate(_sides(t), A.popular_decks(t.battles, t.lookup)))
    return score_decks(_pairs(t), bundle, t.lookup)


def probability_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return CF.probability_confidence(score_deck_requests(spark, data_dir))


def _history(t: Tables) -> DataFrame:
    est = estimate_win_rate(_sides(t), A.popular_decks(t.battles, t.lookup))
    return est.filter(F.col("side") == "player").select(
        "query_id", F.col("win_rate").alias("history_win_rate"), F.col("confidence").alias("history_confidence")
    )


def _model_probabilities(spark: SparkSession, data_dir: str, t: Tables) -> DataFrame:
    """Every trained model's win probability for each request, and the name of the best model."""
    bundles = MD.trained_bundles(spark, data_dir)
    scores = [score_decks(_pairs(t), bundle, t.lookup).select("query_id", F.col("win_probability").alias(kind)) for kind, bundle in bundles.items()]
    best = M.select_best_model(MD.serving_metrics(spark, data_dir)).first()["model_name"]
    return reduce(lambda a, b: a.join(b, "query_id"), scores).select(
        "query_id", F.create_map(*[x for kind in bundles for x in (F.lit(kind), F.col(kind))]).alias("model_probabilities"), F.lit(best).alias("best_model")
    )


def ensemble_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return CF.ensemble_uncertainty(_model_probabilities(spark, data_dir, t))


def hybrid_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """One confidence for each request, from the agreement of all trained models and from past battles."""
    t = Tables(spark, data_dir)
    return _hybrid_confidence(spark, data_dir, t, _history(t))


def _hybrid_confidence(spark: SparkSession, data_dir: str, t: Tables, history: DataFrame) -> DataFrame:
    ens = CF.ensemble_uncertainty(_model_probabilities(spark, data_dir, t))
    rows = ens.join(history, "query_id").select(
        "query_id",
        "spread",
        F.size(F.map_keys("model_probabilities")).alias("model_count"),
        (F.lit(2.0) * F.abs(F.col("probability") - 0.5)).alias("probability_confidence"),
        F.col("history_confidence").alias("history_label"),
    )
    return CF.hybrid_confidence(rows).select("query_id", "model_score", "history_score", "score", "label")


def model_matchup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    bundle = MD.served_bundle(spark, data_dir)
    m = _matchups(t)
    alone = m.select("query_id", F.explode(F.array(
        F.struct(F.lit("a").alias("who"), F.col("player_cards").alias("player_cards")),
        F.struct(F.lit("b").alias("who"), F.col("opponent_cards").alias("player_cards")),
    )).alias("s")).select("query_id", "s.who", "s.player_cards", F.lit(None).cast("array<bigint>").alias("opponent_cards"))
    scored = score_decks(alone, bundle, t.lookup, keys=("query_id", "who"))
    wide = scored.groupBy("query_id").pivot("who", ["a", "b"]).agg(F.first("win_probability"))
    pct = F.when((F.col("a") + F.col("b")) == 0, F.lit(50.0)).otherwise(F.round(F.lit(100.0) * F.col("a") / (F.col("a") + F.col("b")), 2))
    out = wide.select("query_id", pct.alias("win_pct")).join(
        hybrid_confidence(spark, data_dir).select("query_id", F.col("label").alias("confidence")), "query_id", "left"
    )
    return out.select("query_id", "win_pct", F.round(F.lit(100.0) - F.col("win_pct"), 2).alias("opponent_pct"), "confidence")


def _attribution_rows(spark: SparkSession, data_dir: str, t: Tables) -> DataFrame:
    bundle = MD.served_bundle(spark, data_dir)
    return AT.attributions(_request_features(t, bundle), bundle)


def _request_features(t: Tables, bundle: ModelBundle) -> DataFrame:
    pairs = _pairs(t).select(F.col("query_id").alias("row_id"), "player_cards", "opponent_cards")
    return deck_features(pairs, t.lookup, bundle.vocab).select("row_id", "features")


def compare_model_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each published model relies on over all scored requests, with its expected and mean output."""
    t = Tables(spark, data_dir)
    return _compared(t, [MD.published_bundle(spark, data_dir, kind)[0] for kind in ("logistic", "forest", "boosted")])


def _compared(t: Tables, bundles: list[ModelBundle]) -> DataFrame:
    parts = []
    for bundle in bundles:
        rows = stored(_request_features(t, bundle), "explained-rows")
        p = F.col("probability_1")
        output = p if bundle.kind == "forest" else F.ln(p / (1 - p))
        mean = M.predict(bundle.model, rows).agg(F.avg(output)).first()[0]
        compared = AT.compare_attributions(AT.attributions(rows, bundle).withColumn("model_name", F.lit(bundle.kind)))
        parts.append(compared.withColumn("mean_output", F.lit(mean).cast("double")))
    return reduce(DataFrame.union, parts)


def shap_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attribution_rows(spark, data_dir, Tables(spark, data_dir))


def global_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return AT.global_attributions(shap_attributions(spark, data_dir))


def local_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return AT.local_attributions(shap_attributions(spark, data_dir))


def synergy_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return N.synergy_notes(_sides(t), t.lookup).select("query_id", "side", "rule_ids", "texts")


def counter_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return N.counter_notes(_matchups(t), t.lookup)


def weakness_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return N.weakness_notes(_sides(t), t.lookup).select("query_id", "side", "rule_ids", "texts")


def profile_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return N.profile_notes(_sides(t), t.lookup).select("query_id", "side", "rule_ids", "texts")


def matchup_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return N.matchup_notes(_matchups(t), t.lookup)


def attribution_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    local = AT.local_attributions(_attribution_rows(spark, data_dir, t))
    return N.attribution_notes(local, t.lookup).withColumnRenamed("row_id", "query_id")


def _explanations(spark: SparkSession, data_dir: str, t: Tables) -> DataFrame:
    pairs = _pairs(t)
    scored = score_decks(pairs, MD.served_bundle(spark, data_dir), t.lookup)
    local = AT.local_attributions(_attribution_rows(spark, data_dir, t))
    attr = N.attribution_ids(local, t.lookup).withColumnRenamed("row_id", "query_id").withColumnRenamed("rule_ids", "attr_ids")
    lk = t.lookup
    p, o = F.col("player_cards"), F.col("opponent_cards")
    has_opp = o.isNotNull()
    counter_ids, _ = N._ids_texts(N.counter_conditions(p, F.coalesce(o, F.array().cast("array<bigint>")), lk), 3)
    staged = pairs.select(
        "query_id",
        has_opp.alias("has_opp"),
        F.when(has_opp, N.matchup_ids(p, F.coalesce(o, F.array().cast("array<bigint>")), lk)).otherwise(N.profile_ids(p, lk)).alias("base_ids"),
        F.when(has_opp, F.transform(counter_ids, lambda i: F.concat(F.lit("counter:"), i.cast("string")))).otherwise(F.array().cast("array<string>")).alias("counter_ids"),
    )
    j = staged.join(scored.select("query_id", "win_probability"), "query_id").join(attr, "query_id", "left")
    notes = N.explain(F.col("base_ids"), F.col("counter_ids"), F.col("attr_ids"), F.col("win_probability"), F.col("has_opp"))
    return j.select("query_id", notes.alias("rule_ids")).withColumn("texts", F.transform("rule_ids", lambda i: N.note_text(i, lk)))


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _explanations(spark, data_dir, Tables(spark, data_dir))


def _pool(t: Tables) -> list[int]:
    return [int(r["card_id"]) for r in playable_cards(t.cards).select("card_id").collect()]


def swap_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    players = _sides(t).filter(F.col("side") == "player").select("query_id", "cards")
    return RC.swap_candidates(players, _pool(t))


def score_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return RC.score_swaps(_pairs(t), _pool(t), MD.served_bundle(spark, data_dir), t.lookup)


def rank_candidate_decks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    players = _sides(t).filter(F.col("side") == "player")
    from crownlens.functions.decks import parse_deck_key

    cands = similar(players, A.popular_decks(t.battles, t.lookup)).select("query_id", parse_deck_key(F.col("deck_key")).alias("cards"))
    return RC.rank_candidates(cands, _pairs(t), MD.served_bundle(spark, data_dir), t.lookup)


def advise_deck_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the advice table and return it: one row per request, invalid ones with their error alone."""
    t = Tables(spark, data_dir)
    all_requests = RQ.request_pairs(t.requests, t.lookup).select("query_id", "error")
    scored = score_decks(_pairs(t), MD.served_bundle(spark, data_dir), t.lookup).select("query_id", "win_probability")
    # Two columns rest on past battles, which are searched once.
    hist = stored(_history(t), "deck-history")
    conf = _hybrid_confidence(spark, data_dir, t, hist).select("query_id", F.col("label").alias("confidence"))
    notes = _explanations(spark, data_dir, t).select("query_id", F.col("rule_ids").alias("notes"))
    swaps = RC.score_swaps(_pairs(t), _pool(t), MD.served_bundle(spark, data_dir), t.lookup)
    swap_lists = swaps.groupBy("query_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "removed", "added", "delta"))), lambda s: F.struct(s["removed"].alias("removed"), s["added"].alias("added"), s["delta"].alias("delta"))).alias("swaps")
    )
    out = all_requests.join(scored, "query_id", "left").join(hist, "query_id", "left").join(conf, "query_id", "left")
    out = out.join(notes, "query_id", "left").join(swap_lists, "query_id", "left")
    advice = out.select("query_id", "error", "win_probability", "history_win_rate", "history_confidence", "confidence", "notes", "swaps")
    return spark.read.parquet(write_parquet(advice, f"{new_work_subdir(spark, 'deck-advice')}/table"))


def advise_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, verdict, confidence and notes for every valid deck from past battles alone."""
    t = Tables(spark, data_dir)
    # The deck rides along in the id, so that requests with the same id stay apart.
    decks = _sides(t).filter(F.col("side") == "player").withColumn("query_id", F.struct("query_id", "cards"))
    rate = F.col("win_rate")
    estimates = estimate_win_rate(decks, A.popular_decks(t.battles, t.lookup)).select(
        "query_id.*", rate, "matches", "source",
        F.when(F.abs(rate - 50) < 1, "even").when(rate > 50, "favourable").otherwise("unfavourable").alias("verdict"),
        F.lit(0).alias("model_count"),
        F.lit(None).cast("double").alias("spread"),
        (F.lit(2.0) * F.abs(rate / 100 - 0.5)).alias("probability_confidence"),
        F.col("confidence").alias("history_label"),
    )
    ids, texts = N.history_notes(F.col("cards"), F.col("source"), t.lookup)
    return CF.hybrid_confidence(estimates).select(
        "query_id", "win_rate", "matches", "source", "verdict", F.col("label").alias("confidence"), ids.alias("rule_ids"), texts.alias("texts")
    )
