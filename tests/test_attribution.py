"""Contributions against their definition, and against the models' own outputs."""

from __future__ import annotations

import numpy as np
import pytest
from crownlens.plans import advice, modeling
from crownlens.plans.tables import Tables

FIELDS = [("id", int), ("value", float), ("rows", float), ("left", int), ("right", int), ("feature", int), ("threshold", float)]
#: A small tree that asks for feature 0 twice on one path.
TREE = np.rec.array([
    (0, 0.0, 10, 1, 6, 0, 0.5), (1, 0.0, 6, 2, 3, 1, 0.5), (2, 1.0, 2, -1, -1, -1, np.nan), (3, 0.0, 4, 4, 5, 0, 0.2),
    (4, -2.0, 1, -1, -1, -1, np.nan), (5, 3.0, 3, -1, -1, -1, np.nan), (6, 5.0, 4, -1, -1, -1, np.nan),
], dtype=FIELDS)


def expected(x, known, at=0):
    """The tree's output if only the ``known`` features of the row are."""
    node = TREE[at]
    if node["left"] < 0:
        return node["value"]
    left, right = node["left"], node["right"]
    if node["feature"] in known:
        return expected(x, known, left if x[node["feature"]] <= node["threshold"] else right)
    return sum(TREE[c]["rows"] * expected(x, known, c) for c in (left, right)) / node["rows"]


def test_contributions_of_every_kind_of_model_add_up_to_its_output(spark, small_dir):
    settings = {"boosted": {"rounds": 3, "depth": 3}, "forest": {"num_trees": 3, "max_depth": 6}, "logistic": {"max_iter": 5}}
    bundles = [modeling.train_bundle(spark, small_dir, kind, params, 2_000, 0.5)[0] for kind, params in settings.items()]
    rows = advice._compared(Tables(spark, small_dir), bundles).collect()
    for bundle in bundles:
        own = [r for r in rows if r["model_name"] == bundle.kind]
        assert sorted(r["feature"] for r in own) == sorted(bundle.names)
        assert own[0]["base_value"] + sum(r["mean_value"] for r in own) == pytest.approx(own[0]["mean_output"], abs=1e-6)
        assert sum(r["share"] for r in own) == pytest.approx(1)


def test_backtest_learns_from_earlier_days_alone(spark, small_dir):
    rows = modeling.backtest_win_model(spark, small_dir, test_days=2, rounds=2, depth=2).collect()
    days = {r[0]: r[1] for r in Tables(spark, small_dir).battles.selectExpr("to_date(match_ts) AS day").groupBy("day").count().collect()}
    assert [(r["match_date"], r["battles"]) for r in rows] == sorted(days.items())[-2:]
    assert all(0 <= v <= 1 for r in rows for v in r[2:])
    with pytest.raises(ValueError):
        modeling.backtest_win_model(spark, small_dir, test_days=len(days), rounds=1)
