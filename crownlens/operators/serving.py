"""Model bundles (model, ordered feature names, vocabulary, metrics) and deck scoring.

Training and scoring share one feature builder, so a submitted deck is scored
on exactly the features its battles were trained on. Without an opponent the
opponent and difference features are 0.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crownlens.functions.deck_batches import deck_scores, feature_values
from crownlens.operators.batch_scoring import probability_function
from crownlens.session import new_work_subdir
from crownlens.sources.catalog import CardLookup
from crownlens.sources.sinks import read_manifest, write_manifest


@dataclass
class ModelBundle:
    model: PipelineModel
    kind: str
    vocab: list[int]
    names: list[str]
    params: dict = field(default_factory=dict)
    metrics: dict = field(default_factory=dict)
    path: str | None = None

    def save(self, spark: SparkSession, path: str) -> str:
        self.model.write().save(f"{path}/model")
        write_manifest(
            spark,
            f"{path}/manifest",
            {"kind": self.kind, "vocab": self.vocab, "names": self.names, "params": self.params, "metrics": self.metrics},
        )
        self.path = path
        return path

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ModelBundle":
        m = read_manifest(spark, f"{path}/manifest")
        model = PipelineModel.load(f"{path}/model")
        return ModelBundle(model, m["kind"], m["vocab"], m["names"], m.get("params", {}), m.get("metrics", {}), path)


def deck_features(pairs: DataFrame, lookup: CardLookup, vocab: list[int]) -> DataFrame:
    """Model features of rows with ``player_cards`` and an optional ``opponent_cards``.

    Every input column is kept, so keys of any shape ride along.
    """
    keep = [c for c in pairs.columns if c not in ("player_cards", "opponent_cards")]
    features = feature_values(F.col("player_cards"), F.col("opponent_cards"), lookup, vocab)
    return pairs.select(*keep, F.col("opponent_cards").isNotNull().alias("_has_opp"), features.alias("features"))


def score_decks(pairs: DataFrame, bundle: ModelBundle, lookup: CardLookup, keys: tuple[str, ...] = ("query_id",)) -> DataFrame:
    """Win probability of each player deck (against its opponent when given).

    A model that isn't saved yet is saved first, as its trees are read from there.
    """
    spark = pairs.sparkSession
    if bundle.path is None:
        bundle.save(spark, new_work_subdir(spark, "scoring-model"))
    probability = deck_scores(F.col("player_cards"), F.col("opponent_cards"), lookup, bundle.vocab, probability_function(spark, bundle))
    p = F.col("_probability")
    return pairs.select(*keys, probability.alias("_probability")).select(
        *keys,
        p.alias("win_probability"),
        (F.lit(1.0) - p).alias("opponent_win_probability"),
        F.format_string("%.1f%%", F.round(p * 100, 1)).alias("win_text"),
        F.lit("model").alias("source"),
    )


def score_from_history(estimates: DataFrame) -> DataFrame:
    """Fallback scores from historical estimates when no model is served."""
    p = F.col("win_rate") / 100.0
    return estimates.filter(F.col("side") == "player").select(
        "query_id",
        p.alias("win_probability"),
        (F.lit(1.0) - p).alias("opponent_win_probability"),
        F.format_string("%.1f%%", F.round(p * 100, 1)).alias("win_text"),
        F.lit("history").alias("source"),
    )
