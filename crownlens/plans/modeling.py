"""Model jobs: training table, samples and splits, training, evaluation and serving.

Models learn from a bounded sample of battles, and only the sampled battles get
features. Trained bundles are saved under the session's work folder
(``spark.checkpoint.dir``) for the present state of the battle log, where later
jobs and sessions find them.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crownlens.operators import features as FT
from crownlens.operators import models as M
from crownlens.operators.serving import ModelBundle
from crownlens.plans.tables import Tables
from crownlens.session import new_work_subdir, work_dir
from crownlens.sources.sinks import stored, write_json_report, write_manifest

# Settings of the models that answer deck-scoring requests when none is saved.
# They are smaller than the published training runs so that scoring jobs stay interactive.
SERVING_BOOSTED = {"rounds": 60, "depth": 5, "rate": 0.1, "row_sample": 0.7}
SERVING_SAMPLE = 200_000

_BUNDLES: dict[str, ModelBundle] = {}
_TABLES: dict[str, str] = {}
_VOCABULARIES: dict[str, list[int]] = {}


def vocabulary(t: Tables) -> list[int]:
    """Ids of all cards in the clean battles, in order."""
    if t.version not in _VOCABULARIES:
        _VOCABULARIES[t.version] = FT.collect_vocabulary(FT.card_vocabulary(t.battles))
    return _VOCABULARIES[t.version]


def _features(t: Tables, battles: DataFrame, name: str) -> DataFrame:
    """Labelled features of the given battles, written once for each state of the log."""
    memo = f"{work_dir(t.spark)}:{t.version}:{name}"
    if memo not in _TABLES:
        path = f"{new_work_subdir(t.spark, 'features')}/table"
        FT.build_feature_table(battles, t.lookup, vocabulary(t)).write.parquet(path)
        _TABLES[memo] = path
    return t.spark.read.parquet(_TABLES[memo])


def training_table(t: Tables) -> tuple[DataFrame, list[int], list[str]]:
    """Labelled features of every clean battle, their vocabulary and feature names."""
    return _features(t, t.battles, "all"), vocabulary(t), FT.feature_names(vocabulary(t))


def sampled_features(t: Tables, n: int, seed: int = 42) -> DataFrame:
    """Labelled features of a uniform sample of ``n`` battles."""
    return _features(t, M.sample_rows(t.battles.filter(F.col("target_win").isNotNull()), n, seed), f"{n}-{seed}")


def _split(t: Tables, n: int, seed: int = 42) -> tuple[DataFrame, DataFrame, int]:
    split = stored(M.stratified_split(sampled_features(t, n, seed), "label", 0.2, seed), "split")
    size = split.count()
    return split.filter(F.col("split") == "train").drop("split"), split.filter(F.col("split") == "test").drop("split"), size


def _key(data_dir: str, kind: str, params: dict, n: int) -> str:
    raw = json.dumps({"d": data_dir, "k": kind, "p": params, "n": n}, sort_keys=True)
    return hashlib.sha1(raw.encode()).hexdigest()[:16]


def saved_models(t: Tables) -> list[dict]:
    """Path, key and metrics row of every model saved for the present battle log."""
    try:
        found = t.spark.read.text(f"{_model_root(t)}/*/manifest").select("value", F.input_file_name().alias("file")).collect()
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return []
    models = [json.loads(r.value) | {"path": r.file.rsplit("/manifest/", 1)[0]} for r in found]
    return sorted((m for m in models if "row" in m["metrics"]), key=lambda m: m["path"])


def _model_root(t: Tables) -> str:
    return f"{work_dir(t.spark)}/models/{t.version}"


def _loaded(spark: SparkSession, path: str) -> ModelBundle:
    if path not in _BUNDLES:
        _BUNDLES[path] = ModelBundle.load(spark, path)
    return _BUNDLES[path]


def train_bundle(spark: SparkSession, data_dir: str, kind: str, params: dict, n: int, threshold: float) -> tuple[ModelBundle, DataFrame]:
    """Train a bundle of ``kind``, or load it if it is saved, and return it with its metrics row."""
    t = Tables(spark, data_dir)
    key = _key(t.version, kind, params, n)
    for saved in saved_models(t):
        if saved["metrics"]["key"] == key:
            return _loaded(spark, saved["path"]), spark.createDataFrame([tuple(saved["metrics"]["row"])], METRICS_SCHEMA)
    train, test, size = _split(t, n)
    fit = {
        "boosted": lambda d: M.train_boosted(d, **params),
        "forest": lambda d: M.train_forest(d, **params),
        "logistic": lambda d: M.train_logistic(d, **params),
    }[kind]
    start = time.time()
    model = fit(train)
    seconds = time.time() - start
    ev = M.evaluate(M.predict(model, test), threshold).first()
    row = (kind, int(size), float(threshold), float(seconds), ev["accuracy"], ev["f1"], ev["roc_auc"])
    names = FT.feature_names(vocabulary(t))
    bundle = ModelBundle(model, kind, vocabulary(t), names, {**params, "threshold": threshold}, {"key": key, "row": row, "evaluation": ev.asDict()})
    bundle.save(spark, f"{_model_root(t)}/{kind}-{uuid.uuid4().hex}")
    return bundle, spark.createDataFrame([row], METRICS_SCHEMA)


METRICS_SCHEMA = (
    "model_name string, sample_size bigint, threshold double, training_time_seconds double, "
    "accuracy double, f1_score double, roc_auc double"
)


#: Kinds of models that answer requests: those whose log-odds are a sum of parts, so that every answer can be explained.
SERVED_KINDS = ("boosted", "logistic")


def served_bundle(spark: SparkSession, data_dir: str, kinds: tuple[str, ...] = SERVED_KINDS, train: bool = True) -> ModelBundle | None:
    """The best saved model of the given kinds, by its saved metrics.

    Without one, a small boosted model is trained and saved, or None comes back
    if ``train`` is off.
    """
    saved = [m for m in saved_models(Tables(spark, data_dir)) if m["kind"] in kinds and m["metrics"]["row"][-1] is not None]
    if saved:
        best = min(saved, key=lambda m: (-m["metrics"]["row"][-1], M.MODEL_PRIORITY[m["kind"]], m["path"]))
        return _loaded(spark, best["path"])
    if not train:
        return None
    return train_bundle(spark, data_dir, "boosted", SERVING_BOOSTED, SERVING_SAMPLE, 0.5)[0]


def trained_bundles(spark: SparkSession, data_dir: str) -> dict[str, ModelBundle]:
    """The best saved model of every kind; small boosted and logistic ones are trained if there are none."""
    served_bundle(spark, data_dir, ("boosted",))
    kinds = {m["kind"] for m in saved_models(Tables(spark, data_dir))}
    if "logistic" not in kinds:
        train_bundle(spark, data_dir, "logistic", {"max_iter": 100}, SERVING_SAMPLE, 0.48)
    return {kind: served_bundle(spark, data_dir, (kind,)) for kind in sorted(kinds | {"logistic"})}


# --- registered jobs ------------------------------------------------------


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table, its feature manifest and quality report; return the table."""
    t = Tables(spark, data_dir)
    table, vocab, names = training_table(t)
    out = new_work_subdir(spark, "feature-table")
    write_manifest(spark, f"{out}/manifest", {"vocabulary": vocab, "features": names, "label": "target_win", "files": table.inputFiles()[:1]})
    feature_quality_report(spark, data_dir)
    return table


def feature_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the report on the training table as JSON and return it."""
    t = Tables(spark, data_dir)
    table, vocab, names = training_table(t)
    report = FT.feature_quality_report(FT.assembled_wide_table(t.battles, t.lookup, vocab), table, len(names))
    report = spark.createDataFrame(report.collect(), report.schema)
    write_json_report(report, f"{out_dir or new_work_subdir(spark, 'quality-report')}/report")
    return report


def sample_battles(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    return sampled_features(Tables(spark, data_dir), n, seed)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    battles = Tables(spark, data_dir).battles.filter(F.col("target_win").isNotNull())
    return M.stratified_split(battles.select("match_id", F.col("target_win").alias("label")), "label", 0.2, 42).select("match_id", "label", "split")


#: Settings, sample size and decision threshold of the published models.
PUBLISHED = {
    "boosted": (M.BOOSTED_DEFAULTS, 1_000_000, 0.5),
    "forest": (M.FOREST_DEFAULTS, 500_000, 0.5),
    "logistic": ({"max_iter": 1000}, 500_000, 0.48),
}


def published_bundle(spark: SparkSession, data_dir: str, kind: str) -> tuple[ModelBundle, DataFrame]:
    """The published model of a kind and its metrics row, trained unless it is saved."""
    params, n, threshold = PUBLISHED[kind]
    return train_bundle(spark, data_dir, kind, dict(params), n, threshold)


def train_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return published_bundle(spark, data_dir, "boosted")[1]


def train_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return published_bundle(spark, data_dir, "logistic")[1]


def train_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle, metrics = published_bundle(spark, data_dir, "forest")
    top = M.feature_importance(bundle.model, bundle.names, 10)
    spark.createDataFrame(top, "rank int, feature string, importance double").coalesce(1).write.json(
        f"{bundle.path}/top_features"
    )
    return metrics


def evaluate_model(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Metrics of the serving model on every battle that it wasn't fitted on."""
    t = Tables(spark, data_dir)
    bundle, _ = train_bundle(spark, data_dir, "boosted", SERVING_BOOSTED, SERVING_SAMPLE, 0.5)
    fitted, _, _ = _split(t, SERVING_SAMPLE)
    rest = t.battles.join(fitted.select("match_id"), "match_id", "left_anti")
    return M.evaluate(M.predict(bundle.model, FT.build_feature_table(rest, t.lookup, bundle.vocab)), threshold)


def backtest_win_model(spark: SparkSession, data_dir: str, test_days: int = 2, **settings) -> DataFrame:
    """Train the published model on earlier days, save it, and score the last ``test_days`` dates with the reloaded one.

    Card vocabulary and sample come from earlier battles alone. Returns one row
    of figures for each test date; fails if no date precedes them. ``settings``
    replace those of the published model.
    """
    t = Tables(spark, data_dir)
    dated = t.battles.withColumn("match_date", F.to_date("match_ts"))
    dates = [r.match_date for r in dated.select("match_date").distinct().orderBy(F.desc("match_date")).limit(test_days + 1).collect()]
    if len(dates) <= test_days:
        raise ValueError(f"no battles before the last {test_days} dates")
    earlier, later = (dated.filter(c) for c in (F.col("match_date") < dates[-2], F.col("match_date") >= dates[-2]))
    defaults, n, threshold = PUBLISHED["boosted"]
    params = {**defaults, **settings}
    vocab = FT.collect_vocabulary(FT.card_vocabulary(earlier))
    sample = stored(FT.build_feature_table(M.sample_rows(earlier, n), t.lookup, vocab), "backtest-sample")
    path = f"{new_work_subdir(spark, 'backtest')}/model"
    ModelBundle(M.train_boosted(sample, **params), "boosted", vocab, FT.feature_names(vocab), params).save(spark, path)
    return backtest_figures(later, ModelBundle.load(spark, path), t, threshold)


def backtest_figures(battles: DataFrame, bundle: ModelBundle, t: Tables, threshold: float = 0.5) -> DataFrame:
    """How a saved model's probabilities compare with the outcomes on each ``match_date``."""
    features = FT.build_feature_table(battles, t.lookup, bundle.vocab, "match_date")
    scored = stored(M.predict(bundle.model, features).select("match_date", "label", "probability_1"), "backtest-scores")
    means = scored.groupBy("match_date").agg(F.count("*").alias("n"), F.avg("label").alias("won"), F.avg("probability_1").alias("p")).collect()
    rows = []
    for day in sorted(means):
        ev = M.evaluate(scored.filter(F.col("match_date") == day.match_date), threshold).first()
        rows.append((*day, ev.accuracy, ev.f1, ev.roc_auc))
    return t.spark.createDataFrame(
        rows, "match_date date, battles bigint, actual_win_rate double, mean_probability double, accuracy double, f1 double, roc_auc double"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle = served_bundle(spark, data_dir, ("boosted", "forest"))
    return spark.createDataFrame(M.feature_importance(bundle.model, bundle.names, 10), "rank int, feature string, importance double")


def serving_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved metrics of every trained model; without any, of the model trained to serve."""
    served_bundle(spark, data_dir)
    return spark.createDataFrame([tuple(m["metrics"]["row"]) for m in saved_models(Tables(spark, data_dir))], METRICS_SCHEMA)


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.select_best_model(serving_metrics(spark, data_dir))


def tune_forest_model(spark: SparkSession, data_dir: str, n: int = 500_000, draws: int = 4, folds: int = 2, seed: int = 42) -> DataFrame:
    """Random search over forest settings by cross-validated ROC-AUC; the best is refit and saved."""
    from crownlens.functions.rules import FOREST_SPACE

    t = Tables(spark, data_dir)
    train, test, size = _split(t, n, seed)
    settings = M.random_draws(FOREST_SPACE, draws, seed)
    fits = [lambda d, s=s: M.train_forest(d, num_trees=s["num_trees"], max_depth=s["max_depth"]) for s in settings]
    aucs = M.cross_validated_aucs(train, fits, folds, seed)
    rows = [(i, s["num_trees"], s["max_depth"], auc) for i, (s, auc) in enumerate(zip(settings, aucs), start=1)]
    best = max(rows, key=lambda r: (r[3], -r[0]))
    model = M.train_forest(train, num_trees=best[1], max_depth=best[2])
    vocab, names = vocabulary(t), FT.feature_names(vocabulary(t))
    ev = M.evaluate(M.predict(model, test)).first()
    path = f"{new_work_subdir(spark, 'models')}/forest-tuned"
    ModelBundle(model, "forest", vocab, names, {"num_trees": best[1], "max_depth": best[2]}, {"evaluation": ev.asDict()}).save(spark, path)
    out = [(r[0], r[1], r[2], r[3], r[0] == best[0]) for r in rows]
    return spark.createDataFrame(out, "draw int, num_trees int, max_depth int, mean_auc double, best boolean")


def tune_boosted_model(spark: SparkSession, data_dir: str, n: int = 500_000, draws: int = 12, folds: int = 3, seed: int = 42) -> DataFrame:
    """Random search over boosted-tree settings by cross-validated ROC-AUC; the best is refit and saved.

    Leaf penalties (L1, L2) have no MLlib equivalent and are reported but not
    applied; column sampling, child weight and gamma map to feature subsets,
    minimum rows per node and minimum gain.
    """
    from crownlens.functions.rules import BOOSTED_SPACE

    t = Tables(spark, data_dir)
    train, test, size = _split(t, n, seed)
    settings = M.random_draws(BOOSTED_SPACE, draws, seed)
    fits = [lambda d, s=s: M.train_boosted(d, **s) for s in settings]
    aucs = M.cross_validated_aucs(train, fits, folds, seed)
    rows = [(i, json.dumps(s, sort_keys=True), auc) for i, (s, auc) in enumerate(zip(settings, aucs), start=1)]
    best = max(rows, key=lambda r: (r[2], -r[0]))
    params = json.loads(best[1])
    model = M.train_boosted(train, **params)
    vocab, names = vocabulary(t), FT.feature_names(vocabulary(t))
    ev = M.evaluate(M.predict(model, test)).first()
    path = f"{new_work_subdir(spark, 'models')}/boosted-tuned"
    ModelBundle(model, "boosted", vocab, names, params, {"evaluation": ev.asDict()}).save(spark, path)
    out = [(r[0], r[1], r[2], r[0] == best[0]) for r in rows]
    return spark.createDataFrame(out, "draw int, settings string, mean_auc double, best boolean")
