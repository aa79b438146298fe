"""Tests for URL filter rules and the fallback classifier. All URLs are fictional."""

import math
import re
from functools import cache
from random import Random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from fleetframe.errors import FleetError
from fleetframe.llm.queries import URL_RULES, url_verdicts
from fleetframe.llm.url_examples import generate_labelled_urls
from fleetframe.llm.url_filter import classify_urls, train_url_model
from fleetframe.sources.tables import read_table
from tests.comparison import get_physical_plan, rows
from tests.llm.samples import with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string"


@pytest.fixture(scope="module")
def model(spark):
    """Train the model after using an Observation, which makes the session non-serialisable."""
    spark.range(1).observe(Observation(), F.count("*")).collect()
    return train_url_model(generate_labelled_urls(spark))


def test_parses_urls_and_applies_longest_matching_rule(table, model):
    cases = {
        "http://A.Example.COM/en/X?q=/a#b": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/"),
        "https://casino-poker.example.com/": ("casino-poker.example.com", "/", "com/"),
        "x://net/es/": ("net", "/es/", "net/es/"),
        "https://example.com?x=/en/": ("example.com", "", None),
        "https://example.com:80/en/": ("example.com:80", "/en/", None),
        "https://É.test/a\nb/http://x.com/": ("É.test", "/a\nb/http://x.com/", None),
        "https://a.test/" + "x" * 100_000: ("a.test", "/" + "x" * 100_000, None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    input_df = table(PAGES_SCHEMA, (None, None), (None, None), *enumerate(cases))
    classified_df = classify_urls(with_conflicting_columns(input_df), URL_RULES, model)
    assert rows(classified_df, "page_id", "host", "path", "rule") == [
        *[(None, "", "", None)] * 2,
        *((n, *expected) for n, expected in enumerate(cases.values())),
    ]
    for row in classified_df.collect():
        assert row.verdict == URL_RULES.get(
            row.rule, "block" if row.score >= 0.5 else "allow"
        )


def test_model_is_accurate_on_held_out_urls(spark, model):
    held_out_df = generate_labelled_urls(spark, 600, seed=1).subtract(
        generate_labelled_urls(spark)
    )
    classified_df = classify_urls(
        held_out_df.withColumnRenamed("blocked", "page_id"), {}, model
    )
    is_correct = (F.col("verdict") == "block") == F.col("page_id")
    assert classified_df.agg(F.avg(is_correct.cast("int"))).first()[0] >= 0.95


def test_query_classifies_every_page_without_shuffle(spark, sample_dir):
    verdicts_df = url_verdicts(spark, sample_dir)
    assert rows(verdicts_df, "page_id") == rows(
        read_table(spark, sample_dir, "pages"), "page_id"
    )
    assert set(rows(verdicts_df, "verdict")) == {("allow",), ("block",)}
    assert "Exchange" not in get_physical_plan(verdicts_df)


def test_handles_empty_input_too_few_labels_and_invalid_rules(table, model):
    assert classify_urls(table(PAGES_SCHEMA), URL_RULES, model).isEmpty()
    with pytest.raises(FleetError, match="TOO_FEW_LABELS"):
        train_url_model(
            table("url string, blocked boolean", ("x://a", True), ("x://b", None))
        )
    with pytest.raises(FleetError, match="INVALID_URL_RULE"):
        classify_urls(table(PAGES_SCHEMA), {"com/": "maybe"}, model)


def test_rules_and_scores_match_reference_implementation(table, model):
    hashing_tf, regression = model.stages
    weights = regression.coefficients.toArray()
    get_feature_index = cache(hashing_tf.indexOf)

    def reference_classify(url):
        host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
        host, slash, path = host_and_path.partition("/")
        host, path = host.encode().lower().decode(), slash + path
        labels = host.split(".")
        domains = [".".join(labels[n:]) for n in range(len(labels))]
        matching_rules = [
            r for r in URL_RULES if any(f"{d}{path}".startswith(r) for d in domains)
        ]
        feature_indices = set()
        for prefix, part in (("h", host), ("p", path)):
            text = f".{re.sub('[0-9]+', '0', part.lower())}."
            ngrams = (
                text[i : i + n] for n in (3, 4, 5) for i in range(len(text) - n + 1)
            )
            feature_indices |= {get_feature_index(prefix + ngram) for ngram in ngrams}
        score = 1 / (
            1 + math.exp(-regression.intercept - weights[list(feature_indices)].sum())
        )
        return (
            host,
            path,
            max(matching_rules, key=len, default=None),
            pytest.approx(score),
        )

    rng = Random(0)
    hosts = ["www.", "Example.", "example.", "casino7.", "É", ""], [
        "com",
        "NET",
        "org",
        "xcom",
    ]
    paths = ["/", "/en/", "/es/", "/fr", "/poker/12", "?q=/en/", "#", "://"]
    urls = [None, "", "com/"] + [
        "x://"
        + "".join([*rng.choices(hosts[0], k=2), rng.choice(hosts[1])])
        + "".join(rng.choices(paths, k=rng.randint(0, 2)))
        for _ in range(300)
    ]
    classified_df = classify_urls(
        table(PAGES_SCHEMA, *enumerate(urls)), URL_RULES, model
    )
    actual = rows(classified_df, "page_id", "host", "path", "rule", "score")
    assert actual == [(n, *reference_classify(url)) for n, url in enumerate(urls)]
