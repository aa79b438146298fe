"""Helpers for Python code in Spark tasks: size-bounded Arrow batches and per-worker singletons."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 2 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of a non-null column, plus one row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        slice_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // max_bytes
        start_indices = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*start_indices, len(lengths)]):
            yield batch.slice(start, end - start)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


class WorkerSingleton[Source, Built]:
    """Lazily evaluate ``build(source)`` once per Python worker and cache the result across tasks.

    ``source`` is broadcast, so it must be bounded in size and contain only built-in types.
    """

    def __init__(
        self, spark: SparkSession, source: Source, build: Callable[[Source], Built]
    ) -> None:
        self._shared = spark.sparkContext.broadcast({"source": source})
        self._build = build

    def get(self) -> Built:
        worker_cache = self._shared.value
        if "built" not in worker_cache:
            worker_cache["built"] = self._build(worker_cache["source"])
        return worker_cache["built"]
