"""Win-probability models: exact samples and splits, MLlib training, evaluation,
persistence and scoring.

Samples and splits rank rows by a seeded 64-bit hash of their id. Rows are
counted per hash bucket (2^10 buckets, a small aggregate), whole buckets below
the cut are taken, and only the one boundary bucket is ordered, so an exact
``n``-row sample or an exact per-class test share never sorts the table or
funnels it through one task.
"""

from __future__ import annotations

import math
import random

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crownlens.sources.sinks import stored

BUCKET_BITS = 10


def _hash(key: Column, seed: int) -> Column:
    return F.xxhash64(key, F.lit(int(seed)))


def _bucket(h: Column) -> Column:
    return (F.shiftright(h, 64 - BUCKET_BITS) + F.lit(1 << (BUCKET_BITS - 1))).cast("int")


def _cut(counts: list[tuple[int, int]], target: int) -> tuple[int, int]:
    """(boundary bucket, rows still needed from it) to reach ``target`` rows."""
    taken = 0
    for b, c in sorted(counts):
        if taken + c >= target:
            return b, target - taken
        taken += c
    return (1 << BUCKET_BITS), 0


def sample_rows(df: DataFrame, n: int, seed: int = 42, key: str = "match_id") -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, uniform without replacement, fixed by ``seed``."""
    h = _hash(F.col(key), seed)
    tagged = df.withColumns({"_h": h, "_b": _bucket(h)})
    counts = [(r["_b"], r["count"]) for r in tagged.groupBy("_b").count().collect()]
    total = sum(c for _, c in counts)
    if n >= total:
        return df
    b, need = _cut(counts, n)
    below = tagged.filter(F.col("_b") < b)
    edge = tagged.filter(F.col("_b") == b).orderBy("_h", key).limit(need)
    return below.unionByName(edge).drop("_h", "_b")


def stratified_split(df: DataFrame, label: str = "label", test: float = 0.2, seed: int = 42, key: str = "match_id") -> DataFrame:
    """Add ``split`` (train / test); each label value sends ``round(test x count)`` rows to test."""
    h = _hash(F.col(key), seed)
    tagged = df.withColumns({"_h": h, "_b": _bucket(h)})
    counts = tagged.groupBy(label, "_b").count().collect()
    per_class: dict = {}
    for r in counts:
        per_class.setdefault(r[label], []).append((r["_b"], r["count"]))
    cuts = []
    for lab, cs in per_class.items():
        total = sum(c for _, c in cs)
        b, need = _cut(cs, int(round(test * total)))
        cuts.append((lab, b, need))
    spark = df.sparkSession
    cut_df = spark.createDataFrame(cuts, f"{label} {df.schema[label].dataType.simpleString()}, _cut int, _need long")
    j = tagged.join(F.broadcast(cut_df), label)
    inner = j.filter(F.col("_b") != F.col("_cut")).withColumn("split", F.when(F.col("_b") < F.col("_cut"), "test").otherwise("train"))
    edge = j.filter(F.col("_b") == F.col("_cut"))
    edge = edge.withColumn("_r", F.row_number().over(Window.partitionBy(label).orderBy("_h", key))).withColumn(
        "split", F.when(F.col("_r") <= F.col("_need"), "test").otherwise("train")
    ).drop("_r")
    return inner.unionByName(edge).drop("_h", "_b", "_cut", "_need")


#: Rows of a training sample that are worth a task of their own.
TASK_ROWS = 6_000


def spread(sample: DataFrame) -> DataFrame:
    """A cached training sample in as many partitions as its rows are worth.

    Tree learners run a few jobs for each level of each tree, so on a small
    sample idle tasks cost more than the work.
    """
    return sample.repartition(max(1, -(-sample.count() // TASK_ROWS))).cache()


def with_vector(df: DataFrame, features: str = "features") -> DataFrame:
    return df.withColumn("fv", array_to_vector(F.col(features)))


def balanced_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Class weights ``n / (2 x class size)``, from one small aggregate."""
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    n = sum(counts.values())
    w = F.lit(1.0)
    for lab, c in counts.items():
        w = F.when(F.col(label) == F.lit(lab), F.lit(n / (2.0 * c))).otherwise(w)
    return df.withColumn("weight", w)


BOOSTED_DEFAULTS = {"rounds": 500, "depth": 8, "rate": 0.03, "row_sample": 0.7}
FOREST_DEFAULTS = {"num_trees": 200, "max_depth": 15, "min_leaf": 2}


def boosted_estimator(rounds=500, depth=8, rate=0.03, row_sample=0.7, column_sample=1.0, child_weight=1, gamma=0.0, seed=42, **_ignored) -> GBTClassifier:
    """Gradient-boosted trees on log loss; unmatched settings map as closely as MLlib allows."""
    subset = "all" if column_sample >= 1.0 else str(column_sample)
    return GBTClassifier(
        featuresCol="fv",
        labelCol="label",
        maxIter=int(rounds),
        maxDepth=int(depth),
        stepSize=float(rate),
        subsamplingRate=float(row_sample),
        featureSubsetStrategy=subset,
        minInstancesPerNode=int(child_weight),
        minInfoGain=float(gamma),
        lossType="logistic",
        maxMemoryInMB=1024,
        seed=seed,
    )


def forest_estimator(num_trees=200, max_depth=15, min_leaf=2, seed=42) -> RandomForestClassifier:
    """Random forest on weighted rows.

    Each row's place in every tree is kept between steps. Otherwise all trees are
    sent to every task of every step, and each row walks down from their roots.
    """
    depth = 30 if max_depth is None else int(max_depth)
    return RandomForestClassifier(
        featuresCol="fv", labelCol="label", weightCol="weight", numTrees=int(num_trees), maxDepth=depth, minInstancesPerNode=int(min_leaf), maxMemoryInMB=1024, cacheNodeIds=True, seed=seed
    )


def train_boosted(train: DataFrame, **params) -> PipelineModel:
    rows = spread(with_vector(train).select("fv", "label"))
    try:
        return Pipeline(stages=[boosted_estimator(**{**BOOSTED_DEFAULTS, **params})]).fit(rows)
    finally:
        rows.unpersist()


def train_forest(train: DataFrame, **params) -> PipelineModel:
    rows = spread(balanced_weights(with_vector(train)).select("fv", "label", "weight"))
    try:
        return Pipeline(stages=[forest_estimator(**{**FOREST_DEFAULTS, **params})]).fit(rows)
    finally:
        rows.unpersist()


def train_logistic(train: DataFrame, max_iter: int = 1000) -> PipelineModel:
    """Standardised features, balanced class weights, decision threshold 0.48."""
    scaler = StandardScaler(inputCol="fv", outputCol="sfv", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="sfv", labelCol="label", weightCol="weight", maxIter=max_iter, threshold=0.48)
    return Pipeline(stages=[scaler, lr]).fit(balanced_weights(with_vector(train)))


def predict(model: PipelineModel, df: DataFrame, features: str = "features") -> DataFrame:
    """Add ``probability_1``, the model's probability of label 1."""
    scored = model.transform(with_vector(df, features))
    return scored.withColumn("probability_1", vector_to_array("probability")[1]).drop("fv", "sfv", "rawPrediction", "probability", "prediction")


def evaluate(scored: DataFrame, threshold: float = 0.5, label: str = "label", p: str = "probability_1") -> DataFrame:
    """Confusion counts, accuracy, class-1 precision/recall/F1, macro and weighted F1, exact ROC-AUC.

    The curve takes several passes over the probabilities, so they are written
    first: rows get their features and are scored once.
    """
    scored = stored(scored.select(label, p), "scored-rows")
    pred = (F.col(p) >= threshold).cast("int")
    y = F.col(label).cast("int")
    c = scored.agg(
        F.count_if((y == 0) & (pred == 0)).alias("tn"),
        F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"),
        F.count_if((y == 1) & (pred == 1)).alias("tp"),
    ).first()
    tn, fp, fn, tp = c["tn"], c["fp"], c["fn"], c["tp"]
    n = tn + fp + fn + tp

    def div(a, b):
        return a / b if b else 0.0

    def f1(prec, rec):
        return div(2 * prec * rec, prec + rec)

    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    f1_1, f1_0 = f1(p1, r1), f1(p0, r0)
    pos, neg = tp + fn, tn + fp
    auc = None
    if pos and neg:
        ev = BinaryClassificationEvaluator(rawPredictionCol=p, labelCol=label, metricName="areaUnderROC", numBins=0)
        auc = float(ev.evaluate(scored.select(F.col(p).cast("double"), F.col(label).cast("double"))))
    row = (tn, fp, fn, tp, div(tp + tn, n), p1, r1, f1_1, (f1_0 + f1_1) / 2, div(f1_0 * neg + f1_1 * pos, n), auc)
    schema = "tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, precision double, recall double, f1 double, macro_f1 double, weighted_f1 double, roc_auc double"
    return scored.sparkSession.createDataFrame([row], schema)


def roc_auc(scored: DataFrame, label: str = "label", p: str = "probability_1") -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol=p, labelCol=label, metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(scored.select(F.col(p).cast("double"), F.col(label).cast("double"))))


def tree_model(model: PipelineModel):
    return model.stages[-1]


def feature_importance(model: PipelineModel, names: list[str], top_n: int = 10) -> list[tuple[int, str, float]]:
    """The ``top_n`` named features by tree importance (ties by name)."""
    imp = tree_model(model).featureImportances.toArray()
    pairs = sorted(zip(names, (float(v) for v in imp)), key=lambda t: (-t[1], t[0]))
    return [(i + 1, n, v) for i, (n, v) in enumerate(pairs[:top_n])]


MODEL_PRIORITY = {"boosted": 0, "forest": 1, "logistic": 2}


def select_best_model(metrics: DataFrame, metric: str = "roc_auc") -> DataFrame:
    """The model with the highest metric; ties to boosted, forest, logistic, then name."""
    pri = F.coalesce(
        F.create_map(*[x for k, v in MODEL_PRIORITY.items() for x in (F.lit(k), F.lit(v))])[F.col("model_name")], F.lit(len(MODEL_PRIORITY))
    )
    ok = metrics.filter(F.col(metric).isNotNull())
    best = ok.orderBy(F.desc(metric), pri, "model_name").limit(1).select("model_name", F.col(metric).cast("double").alias("value")).first()
    row = (best["model_name"], metric, best["value"]) if best else (None, metric, None)
    return metrics.sparkSession.createDataFrame([row], "model_name string, metric string, value double")


def random_draws(space: dict, n: int, seed: int = 42) -> list[dict]:
    """``n`` different random settings from a grid (all, if it has fewer), reproducible from ``seed``."""
    size = math.prod(len(v) for v in space.values())
    out = []
    for place in random.Random(seed).sample(range(size), min(n, size)):
        setting = {}
        for k, v in space.items():
            place, i = divmod(place, len(v))
            setting[k] = v[i]
        out.append(setting)
    return out


def fold_column(df: DataFrame, folds: int, seed: int = 42, label: str = "label", key: str = "match_id") -> DataFrame:
    """Stratified fold ids: each class is dealt out in turn, in the order of a seeded hash.

    It ranks the rows of a class, so it is for the bounded samples that models learn from.
    """
    order = Window.partitionBy(label).orderBy(_hash(F.col(key), seed + 1), key)
    return df.withColumn("fold", ((F.row_number().over(order) - 1) % folds).cast("int"))


# Fits of a search that run at once. Each fit is a sequence of small Spark jobs,
# so running several keeps the cluster busy, as CrossValidator's parallelism does.
SEARCH_PARALLELISM = 4


def cross_validated_aucs(train: DataFrame, fits: list, folds: int, seed: int = 42, parallelism: int = SEARCH_PARALLELISM) -> list[float]:
    """Mean ROC-AUC over ``folds`` folds for each fit function, fitting concurrently.

    Every (setting, fold) pair is an independent fit on the same cached fold
    table; they are submitted from a small thread pool and Spark schedules
    their jobs side by side.
    """
    from concurrent.futures import ThreadPoolExecutor

    with_folds = fold_column(train, folds, seed).cache()
    try:
        def score(task: tuple[int, int]) -> float:
            i, k = task
            model = fits[i](with_folds.filter(F.col("fold") != k).drop("fold"))
            return roc_auc(predict(model, with_folds.filter(F.col("fold") == k).drop("fold")))

        tasks = [(i, k) for i in range(len(fits)) for k in range(folds)]
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
            results = list(pool.map(score, tasks))
    finally:
        with_folds.unpersist()
    return [sum(results[i * folds : (i + 1) * folds]) / folds for i in range(len(fits))]


def cross_validated_auc(train: DataFrame, fit, folds: int, seed: int = 42) -> float:
    """Mean ROC-AUC over ``folds`` folds."""
    return cross_validated_aucs(train, [fit], folds, seed)[0]
