"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetframe.session import build_session
from fleetframe.sources.tables import SCHEMAS
from tests.awkward_fleet import write_edge_case_fleet

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # This zone has a DST transition in the test data's week, exposing any time zone dependence.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, data_root: Path) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_fleet(folder, like=data_root / "sf0.001")
    return str(folder)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a small DataFrame from a DDL schema or a fleet table name.

    Each row is a dict or a tuple of the leading columns. Keyword arguments set defaults for all
    rows, and omitted columns are null.
    """

    def create_df(schema: str, *rows: tuple | dict, **defaults: object) -> DataFrame:
        struct_type = StructType.fromDDL(SCHEMAS.get(schema, schema))
        row_dicts = [
            row if isinstance(row, dict) else dict(zip(struct_type.names, row))
            for row in rows
        ]
        records = [defaults | row for row in row_dicts]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
        )

    return create_df


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings until the end of the test."""
    original_settings: dict[str, str] = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
