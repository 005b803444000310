"""Jobs on small folders built here: stored tables follow their inputs, reports are written, models are reused."""

from __future__ import annotations

import os

import pytest

from crownlens.operators import features as FT
from crownlens.operators import models as M
from crownlens.operators.strategy import payoff_matrix
from crownlens.plans import advice, modeling, queries
from crownlens.plans.tables import Tables
from crownlens.sources.battles import RAW_SCHEMA_WITH_SOURCE
from crownlens.sources.rankings import parse_ranking_page
from tests.rows import raw_row


@pytest.fixture
def folder(spark, small_dir, tmp_path):
    """A data folder with its own battle log and the shared small tables."""
    for name in ("card_catalog", "deck_requests", "ranking_feed"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return tmp_path


def write_log(spark, folder, rows):
    spark.createDataFrame(rows, RAW_SCHEMA_WITH_SOURCE).toPandas().to_parquet(folder / "battle_log.parquet")


def test_a_replaced_log_changes_every_stored_table(spark, folder):
    write_log(spark, folder, [raw_row()])
    assert queries.match_overview(spark, str(folder)).first()["total_matches"] == 1
    assert modeling.training_table(Tables(spark, str(folder)))[0].count() == 1
    write_log(spark, folder, [raw_row(), raw_row(t1="#CCCCCCCCC")])
    assert queries.match_overview(spark, str(folder)).first()["total_matches"] == 2
    assert modeling.training_table(Tables(spark, str(folder)))[0].count() == 2


def test_failed_key_check_leaves_its_report(spark, tmp_path):
    battles = spark.createDataFrame([(1,), (1,), (None,)], "match_id long")
    with pytest.raises(ValueError):
        queries.report_battle_keys(battles, str(tmp_path / "report"))
    row = spark.read.json(str(tmp_path / "report")).first()
    assert (row["rows"], row["distinct_ids"], row["null_ids"], row["passed"]) == (3, 1, 1, False)


def test_rankings_are_written_as_csv_and_parquet(spark, small_dir, tmp_path):
    out = queries.refresh_card_rankings(spark, small_dir, str(tmp_path / "rankings"))
    n = out.count()
    assert n > 0 and spark.read.option("header", "true").csv(str(tmp_path / "rankings/csv")).count() == n
    assert spark.read.parquet(str(tmp_path / "rankings/table")).count() == n


def test_quality_report_counts_one_column_per_feature(spark, small_dir, tmp_path):
    row = modeling.feature_quality_report(spark, small_dir, str(tmp_path)).first()
    names = FT.feature_names(modeling.vocabulary(Tables(spark, small_dir)))
    assert row["columns_before"] == row["columns_after"] == len(names) + 2 and row["removed_columns"] == []
    assert spark.read.json(str(tmp_path / "report")).count() == 1


def test_nested_markup_keeps_its_order():
    html = '<div class="card"><span class="name"><b>Mini</b> Pekka</span><i class="usage"><i>12</i> of 100</i></div>'
    assert parse_ranking_page(html) == [(1, "Mini Pekka", 12.0)]


def test_scoring_uses_history_until_a_model_is_saved(spark, folder, small_dir, monkeypatch):
    os.symlink(os.path.join(small_dir, "battle_log.parquet"), folder / "battle_log.parquet")
    data = str(folder)
    before = advice.score_deck_requests(spark, data, train=False).collect()
    assert before and {r["source"] for r in before} == {"history"}
    modeling.train_bundle(spark, data, "logistic", {"max_iter": 5}, 1000, 0.48)
    # A later session has nothing in memory; it loads the saved model and trains none.
    monkeypatch.setattr(modeling, "_BUNDLES", {})
    monkeypatch.setattr(M, "train_boosted", None)
    after = advice.score_deck_requests(spark, data).collect()
    assert {r["source"] for r in after} == {"model"} and {r["query_id"] for r in after} == {r["query_id"] for r in before}
    best = modeling.select_best_model(spark, data).first()
    assert best["model_name"] == "logistic" and best["value"] is not None


def test_draws_differ_and_folds_keep_the_label_shares(spark):
    space = {"a": [1, 2, 3], "b": [4, 5]}
    draws = M.random_draws(space, 6)
    assert len({tuple(sorted(d.items())) for d in draws}) == 6 == len(M.random_draws(space, 99))
    rows = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1000)], "match_id long, label int")
    counts = {(r["fold"], r["label"]): r["count"] for r in M.fold_column(rows, 4).groupBy("fold", "label").count().collect()}
    assert counts == {(f, label): n for f in range(4) for label, n in ((0, 200), (1, 50))}


def test_payoff_grid_labels_the_battles_once(spark, small_dir):
    t = Tables(spark, small_dir)
    grid = payoff_matrix(t.battles, t.lookup)
    assert grid.count() == 100
    assert grid._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
