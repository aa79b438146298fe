"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The lexicons of abusive words and stems are learned from the labels, so they work for any language.
A lexicon overfits its own training texts. To prevent target leakage into the trees, the examples
are split into folds and each is featurized with out-of-fold lexicons. One fold is held out from
tree training and used for calibration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from fleetframe.functions.text import null_to_empty, or_zero
from fleetframe.llm.tasks import slice_batches
from fleetframe.llm.text import shingle_hashes, words
from fleetframe.llm.toxicity_features import (
    STEM_LENGTHS,
    Lexicon,
    extract_text_features,
)
from fleetframe.session import materialize

MAX_TRAINING_ROWS = 20_000
NUM_FOLDS = 5
NUM_TREES = 20

# A term's weight is the toxic fraction of texts containing it, with this pseudocount of clean texts.
SMOOTHING = 2
MIN_WEIGHT = 0.4
# Calibration maps whole score ranges to one value; blending in the raw score breaks those ties.
RAW_SCORE_WEIGHT = 0.01

_ALL_FOLDS = NUM_FOLDS
_CALIBRATION_FOLD = 0
_FAMILY_SHINGLE_WORDS = 5
_FEATURE_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model.

    With too few labels, ``trees`` and ``calibration`` are None and every score is ``prior``.
    """

    word_lexicon: Lexicon
    stem_lexicon: Lexicon
    prior: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    trees: int = NUM_TREES,
) -> ToxicityModel:
    """Train a model on ``documents (doc_id, text)`` and ``labels (doc_id, toxic)``.

    At most ``max_rows`` labelled documents are sampled by a hash of the id, and the lexicons keep
    every predictive term in the sample. Null ids and labels are dropped, a document with conflicting
    labels is toxic, and near-duplicates count once. With fewer than two examples of either class,
    the model predicts only the prior.
    """
    examples = _assign_stratified_folds(
        materialize(_build_training_examples(documents, labels, max_rows))
    )
    label_counts = dict(examples.groupBy("label").count().collect())
    n_clean = label_counts.get(0, 0)
    n_toxic = label_counts.get(1, 0)
    model = ToxicityModel(
        *_fit_lexicons(examples), prior=n_toxic / max(n_clean + n_toxic, 1)
    )
    if min(n_clean, n_toxic) < 2:
        return model

    # Use one partition: the sample's feature matrix is small, and each tree level runs a Spark job.
    featurized = _with_features(examples, model).repartition(1)
    featurized = materialize(featurized.sortWithinPartitions("family", "label"))
    gbt = GBTClassifier(
        maxIter=trees, maxDepth=3, stepSize=0.2, minInstancesPerNode=2, seed=0
    )
    is_holdout = F.col("fold") == _CALIBRATION_FOLD
    gbt_model = gbt.fit(featurized.where(~is_holdout))
    isotonic = IsotonicRegression(featuresCol="raw_score", predictionCol="calibrated")
    calibration = isotonic.fit(_with_raw_score(featurized.where(is_holdout), gbt_model))
    return replace(model, trees=gbt_model, calibration=calibration)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score`` for each row of ``documents (doc_id, text)``, without a shuffle.

    The score is between 0 and 1, is never null, and depends only on the row's full text. Null text
    is treated as empty, and duplicate rows are each scored.
    """
    if model.trees is None:
        return documents.select("doc_id", F.lit(float(model.prior)).alias("score"))
    texts = documents.select(
        "doc_id", null_to_empty("text").alias("text"), F.lit(_ALL_FOLDS).alias("fold")
    )
    scored = _with_raw_score(_with_features(texts, model), model.trees)
    score = (1 - RAW_SCORE_WEIGHT) * F.col("calibrated") + RAW_SCORE_WEIGHT * F.col(
        "raw_score"
    )
    return model.calibration.transform(scored).select("doc_id", score.alias("score"))


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``family, label, text``, with one text per label and near-duplicate group (family)."""
    doc_labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").cast("double")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = documents.select("doc_id", null_to_empty("text").alias("text"))
    minhash = or_zero(
        F.array_min(shingle_hashes(words(F.lower("text")), _FAMILY_SHINGLE_WORDS))
    )
    labelled = texts.join(F.broadcast(sample), "doc_id").withColumn("family", minhash)
    row_num = F.row_number().over(
        Window.partitionBy("family", "label").orderBy(F.xxhash64("text"))
    )
    return (
        labelled.withColumn("place", row_num)
        .where("place = 1")
        .select("family", "label", "text")
    )


def _assign_stratified_folds(examples: DataFrame) -> DataFrame:
    """Add a ``fold`` column, assigned round-robin within each label to stratify the folds."""
    label_window = Window.partitionBy("label").orderBy(F.xxhash64("family"), "family")
    fold = (F.row_number().over(label_window) - 1) % NUM_FOLDS
    folds = examples.select("family", "label", fold.alias("fold"))
    return examples.join(F.broadcast(folds), ["family", "label"])


def _fit_lexicons(examples: DataFrame) -> tuple[Lexicon, Lexicon]:
    """Fit the word and stem lexicons. Version ``n`` excludes fold ``n``; the last uses all folds."""

    def extract_stems(word: Column) -> Column:
        return F.array(
            *(F.when(F.length(word) >= n, F.left(word, F.lit(n))) for n in STEM_LENGTHS)
        )

    all_words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}(?:\S*\p{L})?"), 0)
    distinct_words = F.array_distinct(all_words)
    distinct_stems = F.array_distinct(
        F.array_compact(F.flatten(F.transform(distinct_words, extract_stems)))
    )
    return _fit_lexicon(examples, distinct_words), _fit_lexicon(
        examples, distinct_stems
    )


def _fit_lexicon(examples: DataFrame, terms: Column) -> Lexicon:
    def term_weight(excluded_fold: int) -> Column:
        label = F.when(F.col("fold") != excluded_fold, F.col("label"))
        return or_zero(F.sum(label)) / (F.count(label) + SMOOTHING)

    version_cols = [f"version_{fold}" for fold in range(_ALL_FOLDS + 1)]
    table = (
        examples.select("fold", "label", F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(*(term_weight(fold).alias(name) for fold, name in enumerate(version_cols)))
        .where(F.greatest(*version_cols) >= MIN_WEIGHT)
        .toArrow()
    )
    weights = np.column_stack([table[name].to_numpy() for name in version_cols])
    return Lexicon(
        table["term"].combine_chunks().cast(pa.string()), weights.astype(np.float32)
    )


def _with_features(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` with ``features``, using the lexicons that exclude each row's ``fold``."""
    lexicons = model.word_lexicon, model.stem_lexicon

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _FEATURE_SLICE_BYTES):
            features = extract_text_features(
                batch["text"], batch["fold"].to_numpy(), *lexicons
            )
            yield batch.drop_columns("text").append_column(
                "features", pa.array(list(features))
            )

    schema = StructType(list(texts.drop("text").schema)).add(
        "features", ArrayType(DoubleType())
    )
    featurized = texts.mapInArrow(featurize, schema)
    return featurized.withColumn("features", array_to_vector(F.col("features")))


def _with_raw_score(featurized: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    raw_score = vector_to_array(F.col("probability"))[1]
    return trees.transform(featurized).select(
        *featurized.columns, raw_score.alias("raw_score")
    )
