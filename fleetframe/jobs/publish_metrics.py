"""Evaluate metric definitions across the fleet and publish the values per host."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame

from fleetframe.functions.metric_text import host_name
from fleetframe.operators.evaluation import Evaluation, log_problems
from fleetframe.operators.joins import skew_join
from fleetframe.session import materialize
from fleetframe.sources.callbacks import BulkReceiver
from fleetframe.sources.definitions import DefinitionSet, load_definitions
from fleetframe.sources.filesystem import escape_glob
from fleetframe.sources.metric_sink import Delivery, deliver_metrics
from fleetframe.sources.tables import SERVER_KEY


@dataclass(frozen=True)
class PublishResult:
    """The published ``metrics``, and the ``problems`` by server and definition (null means all)."""

    metrics: DataFrame
    problems: DataFrame
    delivery: Delivery


def publish_metrics(
    servers: DataFrame,
    definitions: Iterable[DefinitionSet],
    output_folder: str,
    *,
    tables: Mapping[str, DataFrame] | None = None,
    script_folder: str = ".",
    custom: Mapping[str, Any] | None = None,
    host: Column | None = None,
    sender: BulkReceiver | None = None,
) -> PublishResult:
    """Evaluate every definition once per server, and publish the metrics.

    A SQL definition is written for one server and reads only that server's rows of ``tables``. A
    script receives the server's row and the ``custom`` values. A failing definition does not block
    anything else, however many servers it fails on. The host defaults to the server name unless
    ``host`` overrides it, and servers with an empty host are skipped.

    Creates ``output_folder`` with the sender's input in ``lines`` and the failures in ``problems``.
    """
    spark = servers.sparkSession
    loaded_definitions = load_definitions(spark, definitions, script_folder)
    servers = servers.withColumn(
        "host", host_name("server_name") if host is None else host
    )

    def materialize_with_host(metrics: DataFrame) -> DataFrame:
        metrics_with_host = skew_join(
            metrics, servers.select("server_id", "host"), SERVER_KEY, "left"
        )
        return materialize(
            metrics_with_host.select("server_id", "host", "metric_key", "metric_value")
        )

    evaluation = Evaluation(servers, SERVER_KEY, tables or {})
    metrics = evaluation.evaluate(loaded_definitions, custom, materialize_with_host)
    delivery = deliver_metrics(metrics, f"{output_folder}/lines", sender)

    problems = evaluation.problems()
    problems_path = f"{output_folder}/problems"
    problems.write.parquet(problems_path)
    stored_problems = spark.read.schema(problems.schema).parquet(
        escape_glob(problems_path)
    )
    log_problems(stored_problems, problems_path)
    return PublishResult(metrics, stored_problems, delivery)
