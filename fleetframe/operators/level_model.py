"""Log level classifier trained on records that have an explicit level."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.log_levels import FALLBACK_LEVEL
from fleetframe.functions.text import concat_text, null_to_empty
from fleetframe.session import cached

# Feature hashing keeps the model size fixed regardless of the vocabulary size.
NUM_HASH_FEATURES = 1 << 16
SMOOTHING = 0.01


@dataclass(frozen=True)
class LevelModel:
    """Naive Bayes classifier over message terms. ``levels`` holds the labels seen in training."""

    levels: list[str]
    classifier: NaiveBayesModel | None

    def predict(self, records: DataFrame) -> DataFrame:
        """Add a ``predicted_level`` column based only on ``message``."""
        if self.classifier is None:
            return records.withColumn("predicted_level", F.lit(self.levels[0]))
        predicted_level = F.get(F.lit(self.levels), F.col("prediction").cast("int"))
        predictions = self.classifier.transform(_with_features(records))
        return predictions.select(
            *records.columns, predicted_level.alias("predicted_level")
        )


def train_level_model(labelled_df: DataFrame) -> LevelModel:
    """Fit a model to records with a ``message`` and a valid level as ``label``."""
    with cached(labelled_df.select("message", "label")) as training_df:
        levels = training_df.agg(F.sort_array(F.collect_set("label"))).first()[0]
        if len(levels) < 2:
            return LevelModel(levels or [FALLBACK_LEVEL], None)
        indexed_df = training_df.withColumn(
            "label", F.array_position(F.lit(levels), F.col("label")) - 1
        )
        estimator = NaiveBayes(
            smoothing=SMOOTHING, probabilityCol="", rawPredictionCol=""
        )
        return LevelModel(levels, estimator.fit(_with_features(indexed_df)))


def _with_features(records: DataFrame) -> DataFrame:
    """Add hashed term features from each message's words, indentation and leading word."""
    message = F.lower(null_to_empty("message"))
    words = F.regexp_extract_all(message, F.lit(r"\p{L}+:?"), 0)
    layout_terms = F.array(
        concat_text("indent:", F.regexp_extract(message, r"^\s*", 0)),
        concat_text("opening:", F.regexp_extract(message, r"^\s*\p{L}*", 0)),
    )
    hashing_tf = HashingTF(
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
        inputCol="terms",
        outputCol="features",
    )
    return hashing_tf.transform(
        records.withColumn("terms", F.concat(layout_terms, words))
    )
