"""Named state tables that persist across runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetframe.errors import FleetError
from fleetframe.sources.datasets import Dataset

_STATE_TABLE = "state"


class StateStore:
    """State tables namespaced by ``area``, so that unrelated jobs can share a root directory."""

    def __init__(self, spark: SparkSession, root: str, area: str) -> None:
        self._spark = spark
        self._folder = f"{root}/{_validate_name(area)}"

    def read(self, name: str) -> DataFrame | None:
        """Return the latest committed version of the table, or None if there is none."""
        dataset = self._dataset(name)
        version = dataset.latest()
        return dataset.read(version.tables[_STATE_TABLE]) if version else None

    def write(self, name: str, state: DataFrame) -> None:
        """Overwrite the table. ``state`` may be derived from the result of :meth:`read`."""
        self._dataset(name).write({_STATE_TABLE: state})

    def update(
        self, name: str, update_fn: Callable[[DataFrame | None], DataFrame]
    ) -> None:
        self.write(name, update_fn(self.read(name)))

    def _dataset(self, name: str) -> Dataset:
        return Dataset(self._spark, f"{self._folder}/{_validate_name(name)}")


def _validate_name(name: str) -> str:
    if name in ("", ".", "..") or "/" in name:
        raise FleetError("INVALID_STATE_NAME", repr(name))
    return name
