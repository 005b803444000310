"""Exact samples and splits, and classification metrics against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from crownlens.operators import models as M


def table(spark, n, positives):
    rows = [(i * 7919 + 13, 1 if i < positives else 0) for i in range(n)]
    return spark.createDataFrame(rows, "match_id bigint, label tinyint")


def test_sample_is_exact_distinct_and_reproducible(spark):
    df = table(spark, 5000, 2000)
    a = [r["match_id"] for r in M.sample_rows(df, 1234, 42).collect()]
    b = [r["match_id"] for r in M.sample_rows(df.repartition(5), 1234, 42).collect()]
    assert len(a) == 1234 and len(set(a)) == 1234
    assert sorted(a) == sorted(b)
    assert set(a) <= {r["match_id"] for r in df.collect()}
    assert M.sample_rows(df, 10_000, 42).count() == 5000
    assert sorted(a) != sorted(r["match_id"] for r in M.sample_rows(df, 1234, 7).collect())


def test_split_keeps_label_proportions(spark):
    df = table(spark, 5000, 1501)
    rows = M.stratified_split(df, "label", 0.2, 42).collect()
    assert len(rows) == 5000 and len({r["match_id"] for r in rows}) == 5000
    for label, count in ((1, 1501), (0, 3499)):
        test = sum(1 for r in rows if r["label"] == label and r["split"] == "test")
        assert abs(test - round(0.2 * count)) <= 1
    again = M.stratified_split(df.repartition(4), "label", 0.2, 42).collect()
    assert sorted((r["match_id"], r["split"]) for r in rows) == sorted((r["match_id"], r["split"]) for r in again)


def brute_metrics(scored, threshold):
    tn = sum(1 for y, p in scored if y == 0 and p < threshold)
    fp = sum(1 for y, p in scored if y == 0 and p >= threshold)
    fn = sum(1 for y, p in scored if y == 1 and p < threshold)
    tp = sum(1 for y, p in scored if y == 1 and p >= threshold)
    pos = [p for y, p in scored if y == 1]
    neg = [p for y, p in scored if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return tn, fp, fn, tp, wins / (len(pos) * len(neg))


def test_evaluate_matches_brute_force(spark):
    rng = random.Random(3)
    # probabilities on a coarse grid, so that ties occur
    scored = [(rng.randint(0, 1), rng.randint(0, 20) / 20) for _ in range(400)]
    df = spark.createDataFrame(scored, "label int, probability_1 double")
    row = M.evaluate(df, 0.5).first()
    tn, fp, fn, tp, auc = brute_metrics(scored, 0.5)
    assert (row["tn"], row["fp"], row["fn"], row["tp"]) == (tn, fp, fn, tp)
    assert abs(row["accuracy"] - (tn + tp) / 400) < 1e-12
    assert abs(row["roc_auc"] - auc) < 1e-9


def test_evaluate_without_one_class_has_no_auc(spark):
    df = spark.createDataFrame([(1, 0.7), (1, 0.2)], "label int, probability_1 double")
    row = M.evaluate(df, 0.5).first()
    assert row["roc_auc"] is None and row["tp"] == 1 and row["fn"] == 1


def test_concurrent_search_matches_one_by_one(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        x = rng.random()
        rows.append((i, 1 if x + rng.random() * 0.6 > 0.8 else 0, [x, rng.random()]))
    df = spark.createDataFrame(rows, "match_id bigint, label tinyint, features array<double>")
    fits = [lambda d, it=it: M.train_logistic(d, max_iter=it) for it in (5, 20)]
    together = M.cross_validated_aucs(df, fits, 3, 42, parallelism=4)
    alone = [M.cross_validated_auc(df, f, 3, 42) for f in fits]
    assert all(abs(a - b) < 1e-9 for a, b in zip(together, alone))
    assert together[1] > 0.6


def test_evaluation_scores_every_row_once(spark):
    scored = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def probability(i):
        scored.add(1)
        return i / 10

    rows = spark.range(10).select((F.col("id") % 2).alias("label"), probability("id").alias("probability_1"))
    assert M.evaluate(rows).first().roc_auc == 0.6
    assert scored.value == 10


def test_a_forest_keeps_the_place_of_each_row_in_its_trees(spark):
    rows = spark.createDataFrame([(i % 2, [float(i % 2), float(i % 3)]) for i in range(60)], "label int, features array<double>")
    model = M.tree_model(M.train_forest(rows, num_trees=3, max_depth=3))
    assert model.getOrDefault("cacheNodeIds")
    assert M.evaluate(M.predict(M.train_forest(rows, num_trees=3, max_depth=3), rows)).first().accuracy == 1.0
