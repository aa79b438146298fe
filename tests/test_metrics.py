"""Tests for metric definitions, evaluation and delivery."""

import json

import pytest
from fleetframe.jobs.publish_metrics import publish_metrics
from fleetframe.operators.acknowledgements import summarize_deliveries
from tests.comparison import rows

METRICS_SCHEMA = "host string, metric_key string, metric_value string"


def test_failing_servers_do_not_affect_other_servers(spark, tmp_path):
    servers_df = spark.range(1, 31).selectExpr(
        "id AS server_id", "'host' AS server_name"
    )
    definitions = {
        "ratio": "SELECT 1 div (server_id % 2) FROM servers",
        "others": "FLEET:SELECT server_id, count(*) OVER () - 1 FROM servers",
    }
    result = publish_metrics(
        servers_df, [definitions], str(tmp_path), tables={"servers": servers_df}
    )
    assert rows(result.metrics.groupBy("metric_key", "metric_value").count()) == [
        ("others", "29", 30),
        ("ratio", "1", 15),
    ]
    assert rows(result.problems, "server_id") == list(zip(range(2, 31, 2)))


@pytest.mark.parametrize(
    "answer, status, processed",
    [
        ('[{"response":"success","info":"processed: 3"},{"a":1,"a":2}]', "success", 3),
        ('[{"info":"processed: 1234567890; processed: 7"}]', "not_success", 7),
        ('["{\\"response\\":\\"success\\"}"]', "bad_answer", None),
        ("[{'response':'success'}]", "bad_answer", None),
        ('[{"response":"success"}],1', "bad_answer", None),
    ],
)
def test_delivery_summary_handles_edge_case_responses(table, answer, status, processed):
    logs_df = table(
        "run_logs", {"message": f"answer {answer}"}, run_id=1, seq=1, batch_no=1
    )
    assert rows(summarize_deliveries(logs_df), "status", "processed") == [
        (status, processed)
    ]
