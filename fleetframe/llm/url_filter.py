"""URL classification with explicit rules, falling back to a trained model when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path. Classification
needs no shuffle, so hosts with many pages do not cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.errors import FleetError
from fleetframe.functions.text import concat_text, null_to_empty
from fleetframe.llm.text import ascii_lower
from fleetframe.session import new_scratch_path

ALLOW, BLOCK = "allow", "block"

NGRAM_LENGTHS = (3, 4, 5)
NUM_HASH_FEATURES = 1 << 16
MAX_TRAINING_ROWS = 100_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def train_url_model(
    labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> PipelineModel:
    """Fit the model on at most ``max_rows`` rows of ``labelled (url, blocked)``, sampled by hash.

    Unlabelled and duplicate rows are dropped. The sample must contain both classes.
    """
    examples = labelled.select("url", F.col("blocked").cast("double").alias("label"))
    sample = (
        examples.dropna(subset="label").distinct().orderBy(F.xxhash64("url"), "label")
    )
    sample = sample.limit(max_rows)
    if sample.select("label").distinct().count() != 2:
        raise FleetError("TOO_FEW_LABELS", "the URLs need both labels")
    hashing_tf = HashingTF(
        inputCol="grams",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    classifier = LogisticRegression(regParam=0.002, standardization=False, maxIter=25)
    ngrams = sample.select("label", *_parse_host_and_path()).withColumn(
        "grams", _char_ngrams()
    )
    # Save and reload the model to drop its training summary. The summary references the
    # SparkSession, which cannot always be serialized to tasks.
    model_path = new_scratch_path(labelled.sparkSession, "url-model")
    classifier.fit(hashing_tf.transform(ngrams)).save(model_path)
    return PipelineModel([hashing_tf, LogisticRegressionModel.load(model_path)])


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: PipelineModel,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, score`` per row of ``pages (page_id, url)``.

    ``rules`` maps ``host/path`` to allow or block. A rule matches its host and all subdomains, by
    path prefix. The longest matching rule takes precedence, with ties going to the longer host. If
    no rule matches, a URL is blocked when the model's ``score`` is at least ``threshold``.

    The host is parsed after the first ``://`` and ASCII-lowercased. A URL that is null or has no
    ``://`` gets an empty host and path and falls back to the model. Rows are classified
    independently, and long hosts and paths are not truncated.
    """
    parsed = pages.select("page_id", *_parse_host_and_path())
    scored = model.transform(parsed.withColumn("grams", _char_ngrams()))
    score = vector_to_array(F.col("probability"))[1]
    with_rule = scored.select(
        *parsed.columns, _best_matching_rule(rules).alias("fit"), score.alias("score")
    )
    model_verdict = F.when(F.col("score") >= threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("fit.verdict", model_verdict)
    return with_rule.select(
        *parsed.columns, "fit.rule", verdict.alias("verdict"), "score"
    )


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def _char_ngrams() -> Column:
    """Return host and path character n-grams, prefixed by source. Digit runs are normalized to 0."""

    def extract_ngrams(col_name: str, n: int) -> Column:
        normalized = F.regexp_replace(F.lower(col_name), "[0-9]+", "0")
        ngrams = F.regexp_extract_all(
            concat_text(".", normalized, "."), F.lit(f"(?s)(?=(.{{{n}}}))")
        )
        return F.transform(ngrams, lambda ngram: concat_text(col_name[0], ngram))

    return F.concat(
        *(
            extract_ngrams(col_name, n)
            for col_name in ("host", "path")
            for n in NGRAM_LENGTHS
        )
    )


def _best_matching_rule(rules: Mapping[str, str]) -> Column:
    host, path = F.col("host"), F.col("path")
    matches = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), rule.find("/")), reverse=True
    ):
        domain, slash, path_prefix = rule.partition("/")
        if not domain or rules[rule] not in (ALLOW, BLOCK):
            raise FleetError("INVALID_URL_RULE", f"{rules[rule]} {rule}")
        host_matches = concat_text(".", host).endswith(ascii_lower(F.lit(f".{domain}")))
        result = F.struct(
            F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
        )
        matches.append(
            F.when(host_matches & path.startswith(slash + path_prefix), result)
        )
    return F.coalesce(*matches, F.lit(None).cast("struct<rule string, verdict string>"))
