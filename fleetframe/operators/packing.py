"""Bin packing of files onto volumes, where each placement reduces the space left for the next.

Packing is sequential within a request. Requests are independent, so they run in parallel across
the cluster, and each request's files are streamed to the algorithm in the order it specifies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.operators.copy_requests import file_bytes
from fleetframe.operators.placement import NO_VOLUME_ERROR
from fleetframe.operators.sequential import map_ordered_groups
from fleetframe.operators.volumes import ANY, DATA, LOG

_PLACEMENT_SCHEMA = """
    job_id bigint, file_no int, logical_name string, type_desc string,
    mount_point string, bytes_left bigint, error_code string
"""
_VOLUME_TYPES_BY_FILE_TYPE = {
    "ROWS": (ANY, DATA, DATA + LOG),
    "LOG": (ANY, LOG, DATA + LOG),
}


class File(Protocol):
    file_no: int
    logical_name: str
    type_desc: str
    size_bytes: int


@dataclass
class Volume:
    mount_point: str
    bytes_left: int
    files_allowed: str

    def can_hold(self, file: File) -> bool:
        is_type_allowed = self.files_allowed in _VOLUME_TYPES_BY_FILE_TYPE.get(
            file.type_desc, (ANY,)
        )
        return is_type_allowed and self.bytes_left >= file.size_bytes


Placements = Iterable[tuple[File, Volume | None]]


@dataclass(frozen=True)
class PackingAlgorithm:
    """A pluggable bin-packing algorithm.

    ``choose`` is called once per request, with its files sorted by the SQL expressions in
    ``file_order`` and its volumes sorted by mount point. It yields each file with a volume, or with
    None. The file's size is subtracted from the volume's ``bytes_left`` as soon as it is yielded.
    """

    choose: Callable[[Iterator[File], Sequence[Volume]], Placements]
    file_order: Sequence[str] = ("file_no",)


def _worst_fit(files: Iterator[File], volumes: Sequence[Volume]) -> Placements:
    for file in files:
        candidates = (volume for volume in volumes if volume.can_hold(file))
        yield file, max(candidates, key=attrgetter("bytes_left"), default=None)


def _best_fit(files: Iterator[File], volumes: Sequence[Volume]) -> Placements:
    for file in files:
        candidates = (volume for volume in volumes if volume.can_hold(file))
        yield file, min(candidates, key=attrgetter("bytes_left"), default=None)


WORST_FIT_DECREASING = PackingAlgorithm(
    _worst_fit, file_order=("-size_bytes", "logical_name", "file_no")
)
BEST_FIT = PackingAlgorithm(_best_fit)


def pack_files(
    moves: DataFrame,
    volumes: DataFrame,
    algorithm: PackingAlgorithm = WORST_FIT_DECREASING,
) -> DataFrame:
    """Assign each request's files to volumes, returning ``mount_point`` and remaining ``bytes_left``.

    ``volumes`` lists each request's candidates as ``job_id``, ``mount_point``, ``files_allowed`` and
    ``free_bytes``; volumes with unknown free space are skipped. A file that fits on no volume gets
    an ``error_code``, and the remaining files are still placed.
    """
    file_rows = moves.withColumn("size_bytes", file_bytes()).select(
        "job_id",
        F.lit(True).alias("is_file"),
        "file_no",
        "logical_name",
        "type_desc",
        "size_bytes",
    )
    volume_rows = volumes.where(F.col("free_bytes").isNotNull()).select(
        "job_id",
        F.lit(False).alias("is_file"),
        "mount_point",
        "free_bytes",
        "files_allowed",
    )

    def place_files(rows: Iterator[tuple]) -> Iterator[tuple]:
        job_volumes: list[Volume] = []
        for (job_id, is_file), group in groupby(rows, attrgetter("job_id", "is_file")):
            if not is_file:
                job_volumes = [
                    Volume(v.mount_point, v.free_bytes, v.files_allowed) for v in group
                ]
                continue
            for file, volume in algorithm.choose(group, job_volumes):
                file_fields = (job_id, file.file_no, file.logical_name, file.type_desc)
                if volume is None:
                    yield *file_fields, None, None, NO_VOLUME_ERROR
                else:
                    volume.bytes_left -= file.size_bytes
                    yield *file_fields, volume.mount_point, volume.bytes_left, None

    input_df = volume_rows.unionByName(file_rows, allowMissingColumns=True)
    sort_cols = ["is_file", "mount_point", *map(F.expr, algorithm.file_order)]
    return map_ordered_groups(
        input_df, ["job_id"], sort_cols, place_files, _PLACEMENT_SCHEMA
    )
