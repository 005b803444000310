"""Which trained models answer, explain and count in confidences."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crownlens.operators.models import predict
from crownlens.operators.serving import deck_features, score_decks
from crownlens.plans import advice, modeling
from crownlens.plans.tables import Tables


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    """The small battle log with a few requests and one small model of each kind."""
    path = str(tmp_path_factory.mktemp("models"))
    for name in ("battle_log", "card_catalog", "ranking_feed"):
        os.symlink(f"{small_dir}/{name}.parquet", f"{path}/{name}.parquet")
    spark.read.parquet(f"{small_dir}/deck_requests.parquet").limit(12).write.parquet(f"{path}/deck_requests.parquet")
    modeling.train_bundle(spark, path, "boosted", {"rounds": 3, "depth": 3, "rate": 0.3}, 1_000, 0.5)
    modeling.train_bundle(spark, path, "forest", {"num_trees": 4, "max_depth": 4}, 1_000, 0.5)
    modeling.train_bundle(spark, path, "logistic", {"max_iter": 10}, 1_000, 0.48)
    return path


def test_every_kind_of_model_counts_and_labels_agree(spark, folder):
    spread = advice.ensemble_uncertainty(spark, folder).collect()
    assert spread and all(set(r.model_probabilities) == {"boosted", "forest", "logistic"} for r in spread)
    labels = {r.query_id: r.label for r in advice.hybrid_confidence(spark, folder).collect()}
    matchups = advice.model_matchup(spark, folder).collect()
    assert matchups and all(r.confidence == labels[r.query_id] for r in matchups)


def test_the_model_explained_is_the_one_that_answers(spark, folder):
    answers = {r.query_id: r.win_probability for r in advice.score_deck_requests(spark, folder).collect()}
    parts = advice.shap_attributions(spark, folder).groupBy("row_id").agg((F.sum("shap_value") + F.max("base_value")).alias("log_odds"))
    explained = {r.row_id: r.p for r in parts.select("row_id", (1 / (1 + F.exp(-F.col("log_odds")))).alias("p")).collect()}
    assert explained.keys() == answers.keys() and all(abs(explained[q] - p) < 1e-6 for q, p in answers.items())


@pytest.mark.parametrize("kind", ["boosted", "forest", "logistic"])
def test_batches_of_decks_get_the_models_own_probabilities(spark, folder, kind):
    t, bundle = Tables(spark, folder), modeling.served_bundle(spark, folder, (kind,))
    pairs = advice._pairs(t)
    want = {r.query_id: r.probability_1 for r in predict(bundle.model, deck_features(pairs, t.lookup, bundle.vocab)).collect()}
    got = {r.query_id: r.win_probability for r in score_decks(pairs, bundle, t.lookup).collect()}
    assert want and got == pytest.approx(want, abs=1e-12)
