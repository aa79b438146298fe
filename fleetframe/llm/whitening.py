"""PCA whitening: centre embeddings and scale their principal components to unit variance.

The covariance matrix is never formed. The vectors are materialized once as dense blocks, and each
matrix product the eigensolver needs is one pass over them, without shuffling the data. Only a few
columns of the embedding dimension are transferred, so memory stays bounded for many or wide vectors.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from fleetframe.llm.jacobi_davidson import BLOCK_SIZE, leading_eigenpairs
from fleetframe.session import materialize
from fleetframe.sources.filesystem import HadoopFileSystem

DEFAULT_NUM_COMPONENTS = 32
BLOCK_ENTRIES = 1 << 19
TASK_ENTRIES = 1 << 23
# Maximum number of partial results summed by one task or collected to the driver.
FAN_IN = 64

_ARRAY_SCHEMA = "type string, entries binary"


@dataclass(frozen=True)
class ShiftedMean:
    """A mean stored as a nearby ``origin`` plus an ``offset``, so a large mean loses no precision."""

    origin: np.ndarray
    offset: np.ndarray

    def subtract_from(self, vectors: np.ndarray) -> np.ndarray:
        centred = vectors - self.origin
        centred -= self.offset
        return centred


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted to ``n`` vectors, using the population covariance (divisor ``n``).

    ``components`` holds unit eigenvectors as columns, sorted by descending ``variances`` and signed
    so that the largest-magnitude entry is positive. ``identity_error`` is the maximum absolute
    difference between the measured covariance of the whitened vectors and the identity matrix.
    """

    n: int
    centre: ShiftedMean
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    @property
    def dimensions(self) -> int:
        return len(self.components)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new JSON file at full precision, so later vectors map into the same space."""
        HadoopFileSystem(spark).create_text(
            path, json.dumps(asdict(self), default=np.ndarray.tolist)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        params = json.loads(HadoopFileSystem(spark).read_text(path))
        centre = ShiftedMean(
            **{name: np.array(values) for name, values in params.pop("centre").items()}
        )
        variances = np.array(params.pop("variances"))
        components = np.reshape(
            params.pop("components"), (len(centre.origin), len(variances))
        )
        return cls(centre=centre, components=components, variances=variances, **params)


def fit_whitening(
    embeddings: DataFrame,
    components: int = DEFAULT_NUM_COMPONENTS,
    block_size: int = BLOCK_SIZE,
) -> WhiteningModel:
    """Fit the leading ``components`` on all valid vectors in ``embeddings (embedding)``.

    A vector is invalid if it is null or empty, contains a null or non-finite value, or does not have
    the most common length (ties go to the longer). Vectors are never truncated, and duplicate rows
    are kept. Zero-variance directions cannot be scaled, so too few or identical vectors give fewer
    components, or none. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    """
    vectors = embeddings.select("embedding").where(_is_finite())
    length_counts = vectors.groupBy(F.size("embedding").alias("length")).agg(
        F.count("*").alias("n"), F.first("embedding").alias("origin")
    )
    most_common = length_counts.orderBy(F.desc("n"), F.desc("length")).first()
    if most_common is None:
        return WhiteningModel(
            0, ShiftedMean(np.empty(0), np.empty(0)), np.empty((0, 0)), np.empty(0)
        )
    dimensions = most_common.length
    n = most_common.n
    origin = np.array(most_common.origin, float)
    blocks = _MatrixBlocks(embeddings, dimensions, n)

    centre = ShiftedMean(
        origin, blocks.mean(lambda block: (block - origin).sum(axis=0))
    )

    def apply_covariance(columns: np.ndarray) -> np.ndarray:
        def block_product(block: np.ndarray) -> np.ndarray:
            centred = centre.subtract_from(block)
            return centred.T @ (centred @ columns)

        return blocks.mean(block_product).reshape(columns.shape)

    variances, eigvecs = leading_eigenpairs(
        apply_covariance, dimensions, components, block_size
    )
    eigvecs = eigvecs * np.sign(
        eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(len(variances))]
    )

    def second_moments(block: np.ndarray) -> np.ndarray:
        centred = centre.subtract_from(block)
        whitened = centred @ eigvecs / np.sqrt(variances)
        return np.append(np.square(centred).sum(), whitened.T @ whitened)

    moments = blocks.mean(second_moments)
    identity_error = np.abs(moments[1:] - np.eye(len(variances)).ravel()).max(initial=0)
    return WhiteningModel(
        n, centre, eigvecs, variances, float(moments[0]), float(identity_error)
    )


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return ``vec_id, embedding, whitened`` for each valid input row, without a shuffle.

    ``whitened`` has one value per component. Null and duplicate ids are passed through unchanged.
    """

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in _iter_valid_batches(batches, model.dimensions):
            values = (
                model.centre.subtract_from(block)
                @ model.components
                / np.sqrt(model.variances)
            )
            offsets = np.arange(len(block) + 1) * len(model.variances)
            yield batch.append_column(
                "whitened", pa.ListArray.from_arrays(offsets, values.ravel())
            )

    vectors = embeddings.select("vec_id", "embedding")
    schema = StructType(list(vectors.schema)).add("whitened", ArrayType(DoubleType()))
    return vectors.mapInArrow(transform, schema)


def build_whitening_report(
    embeddings: DataFrame, components: int = DEFAULT_NUM_COMPONENTS
) -> DataFrame:
    """Fit and apply whitening, returning one row per valid vector and 1-based ``component``.

    Each row has ``vec_id``, the ``whitened`` value, the model's ``n`` and ``identity_error``, and
    the component's ``explained`` variance ratio. ``deviation`` is the vector's squared distance
    from the mean, multiplied by ``n`` squared. For vectors of longs it is an exact long, or null
    on overflow.
    """
    model = fit_whitening(embeddings, components)
    valid = embeddings.where(_is_finite() & (F.size("embedding") == model.dimensions))
    exploded = valid.select(F.posexplode("embedding"))
    sums = [
        total
        for _, total in sorted(exploded.groupBy("pos").agg(F.try_sum("col")).collect())
    ]

    def squared_deviation(value: Column, total: Column) -> Column:
        scaled_diff = F.try_subtract(
            F.try_multiply(value.cast(sum_type), F.lit(model.n)), total
        )
        return F.try_multiply(scaled_diff, scaled_diff)

    sum_type = exploded.select(F.sum("col")).schema[0].dataType
    squares = F.zip_with(
        "embedding", F.lit(sums).cast(ArrayType(sum_type)), squared_deviation
    )
    deviation = F.aggregate(squares, F.lit(0).cast(sum_type), F.try_add)
    variance_ratios = F.lit(
        [variance / model.total_variance for variance in model.variances.tolist()]
    )
    return (
        whiten(embeddings, model)
        .select("vec_id", "whitened", deviation.alias("deviation"))
        .select("vec_id", "deviation", F.posexplode("whitened"))
        .select(
            "vec_id",
            (F.col("pos") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            F.col("col").alias("whitened"),
            variance_ratios.cast("array<double>")[F.col("pos")].alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )


class _MatrixBlocks:
    """The ``n`` valid vectors as dense blocks, written to shared storage to survive executor loss."""

    def __init__(self, embeddings: DataFrame, dimensions: int, n: int) -> None:
        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, block in _iter_valid_batches(batches, dimensions):
                with np.errstate(over="ignore"):
                    downcast = block.astype(np.float32)
                yield _to_record_batch(
                    downcast if np.array_equal(downcast, block) else block
                )

        packed = materialize(
            embeddings.select("embedding").mapInArrow(pack_blocks, _ARRAY_SCHEMA)
        )
        self._tasks = ceil(n * dimensions / TASK_ENTRIES)
        self._packed = packed.coalesce(self._tasks)
        self._dimensions = dimensions
        self._n = n

    def mean(self, block_sum: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return the sum of ``block_sum(block)`` over all blocks, flattened and divided by ``n``."""
        dimensions = self._dimensions
        n_partitions = self._tasks
        partial_sums = _sum_per_partition(
            self._packed, lambda flat: block_sum(flat.reshape(-1, dimensions))
        )
        while n_partitions > FAN_IN:
            n_partitions = ceil(n_partitions / FAN_IN)
            partial_sums = _sum_per_partition(
                partial_sums.repartition(n_partitions), lambda x: x
            )
        return (
            sum(np.frombuffer(row.entries, row.type) for row in partial_sums.collect())
            / self._n
        )


def _to_record_batch(array: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"type": [array.dtype.str], "entries": [array.tobytes()]})


def _sum_per_partition(
    arrays: DataFrame, map_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(batch["entries"], batch["type"])
        )
        terms = (
            map_fn(np.frombuffer(entries.as_buffer(), dtype.as_py()))
            for entries, dtype in rows
        )
        if (first := next(terms, None)) is not None:
            yield _to_record_batch(sum(terms, first))

    return arrays.mapInArrow(sum_partition, _ARRAY_SCHEMA)


def _is_finite() -> Column:
    """Check that ``embedding`` is non-empty and all finite. Spark orders NaN above infinity."""
    has_no_nulls = F.size(F.array_compact("embedding")) == F.size("embedding")
    return (
        has_no_nulls
        & (F.array_min("embedding") > -np.inf)
        & (F.array_max("embedding") < np.inf)
    )


def _iter_valid_batches(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield size-bounded batches of rows with a valid ``embedding``, each with its dense matrix."""
    for batch in batches if dimensions else ():
        batch = batch.filter(
            pc.equal(pc.list_value_length(batch["embedding"]), dimensions)
        )
        rows_per_block = ceil(BLOCK_ENTRIES / dimensions)
        for start in range(0, len(batch), rows_per_block):
            chunk = batch.slice(start, rows_per_block)
            values = chunk["embedding"].flatten().to_numpy(zero_copy_only=False)
            block = values.astype(float).reshape(-1, dimensions)
            if (is_finite := np.isfinite(block).all(axis=1)).any():
                yield chunk.filter(is_finite), block[is_finite]
