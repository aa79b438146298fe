"""Arrow shards of fixed-length token sequences, for random access during training.

Documents are concatenated in ``doc_id`` order and split into sequences. Each ``doc_id`` range is
written as one shard: an Arrow IPC file (the stream format plus a batch index) with these columns:

- ``input_ids``, a fixed-size list of uint16, or of uint32 for a larger vocabulary;
- ``attention_mask``, a fixed-size list that is false only for the padding at the end of a shard;
- ``document_end``, a fixed-size list that is true at the last token of each document;
- ``doc_ids``, the documents that end in the sequence.

Files are uncompressed with a fixed batch size, so memory mapping gives zero-copy sequence access.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetframe.errors import FleetError
from fleetframe.functions.text import null_to_empty
from fleetframe.llm.tasks import WorkerSingleton, slice_batches, to_utf8_bytes
from fleetframe.llm.tokenizer_files import (
    ENCODING_SLICE_BYTES,
    TOKEN_ID_DTYPE,
    library_encoder,
    pack_ids,
    read_tokenizer_json,
)
from fleetframe.sources.filesystem import HadoopFileSystem, escape_glob

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256

MANIFEST_FILE = "manifest.parquet"
_MANIFEST_SCHEMA = (
    "shard long, file string, n_sequences long, n_tokens long, n_documents long"
)
_BOUNDARY_CHARS = 32


@dataclass(frozen=True)
class _ShardLayout:
    sequence_length: int
    sequences_per_batch: int
    id_type: pa.DataType
    end_id: int

    @property
    def schema(self) -> pa.Schema:
        mask_type = pa.list_(pa.bool_(), self.sequence_length)
        columns = {
            "input_ids": pa.list_(self.id_type, self.sequence_length),
            "attention_mask": mask_type,
            "document_end": mask_type,
            "doc_ids": pa.list_(pa.int64()),
        }
        return pa.schema(
            columns, {"sequences_per_batch": str(self.sequences_per_batch)}
        )


def write_token_shards(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_batch: int = SEQUENCES_PER_BATCH,
    by_word: bool = False,
    shard_documents: int | None = None,
) -> DataFrame:
    """Tokenize ``documents (doc_id, text)`` into a new shared directory and return its manifest.

    Each text is encoded in full by the tokenizers library and followed by ``eos_id``, which is also
    the padding token. A null or empty text yields only that token. Rows are sorted by ``doc_id``
    (nulls first), then by text, and duplicates are kept. Empty input gives an empty manifest.
    ``by_word`` speeds up tokenizers that discard whitespace. Each shard holds about
    ``shard_documents`` documents; by default the session's shuffle settings set the shard count.

    Each task attempt writes a uniquely named file. The manifest is written last and lists only
    files from successful attempts, so orphaned files from a lost executor are never read.
    """
    spark = documents.sparkSession
    filesystem = HadoopFileSystem(documents.sparkSession)
    if filesystem.names_in(output_dir):
        raise FleetError("PATH_EXISTS", output_dir)
    definition = read_tokenizer_json(spark, tokenizer_path)
    max_token_id = max(eos_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_type = pa.uint16() if max_token_id < 1 << 16 else pa.uint32()
    layout = _ShardLayout(sequence_length, sequences_per_batch, id_type, eos_id)
    encoder = WorkerSingleton(
        spark, definition, partial(library_encoder, by_word=by_word)
    )
    filesystem.make_folder(output_dir)
    base_uri = filesystem.qualified(output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = chain.from_iterable(
            zip(
                batch["doc_id"].to_pylist(), encoder.get()(to_utf8_bytes(batch["text"]))
            )
            for batch in slice_batches(batches, "text", ENCODING_SLICE_BYTES)
        )
        if first := next(encoded, None):
            shard_id = TaskContext.get().partitionId()
            filename = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.arrow"
            counts = _write_shard(
                f"{base_uri}/{filename}", chain([first], encoded), layout
            )
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard_id, "file": filename, **counts}]
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    # Adding a text prefix to the range key preserves the sort order and avoids skew: many rows
    # with the same or a null doc_id can span shards.
    n_shards = [texts.count() // shard_documents + 1] if shard_documents else []
    partitioned = texts.repartitionByRange(
        *n_shards, "doc_id", F.substring("text", 1, _BOUNDARY_CHARS)
    )
    sorted_texts = partitioned.sortWithinPartitions("doc_id", "text")
    manifest = sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA)
    manifest.repartition(1).write.parquet(f"{output_dir}/{MANIFEST_FILE}")
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Return each shard's counts and its global ``first_sequence`` and ``first_token`` offsets."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        escape_glob(f"{shard_dir}/{MANIFEST_FILE}")
    )
    cumulative_window = Window.orderBy("shard")
    return manifest.withColumns(
        {
            "first_sequence": F.sum("n_sequences").over(cumulative_window)
            - F.col("n_sequences"),
            "first_token": F.sum("n_tokens").over(cumulative_window)
            - F.col("n_tokens"),
        }
    )


def read_token_documents(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Return ``doc_id, start, token_ids`` for each document in the shards under ``shard_dir``.

    ``start`` is the document's global token offset, excluding padding. ``token_ids`` includes the
    EOS token and is packed as little-endian unsigned 32-bit integers.
    """
    base_uri = HadoopFileSystem(spark).qualified(shard_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenShard(f"{base_uri}/{row['file']}") as shard:
                yield from _read_shard_documents(shard, row["first_token"])

    manifest = read_manifest(spark, shard_dir)
    partitioned = manifest.repartitionById(
        max(manifest.count(), 1), F.col("shard").cast("int")
    )
    return partitioned.mapInArrow(
        read_partition, "doc_id long, start long, token_ids binary"
    )


class TokenShard(AbstractContextManager):
    """Random-access reader for the sequences in one shard. Local files are memory-mapped."""

    def __init__(self, path: str) -> None:
        filesystem, file_path = _locate(path)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        self._source = (
            pa.memory_map(file_path)
            if is_local
            else filesystem.open_input_file(file_path)
        )
        self._file = pa.ipc.open_file(self._source)
        self._per_batch = int(self._file.schema.metadata[b"sequences_per_batch"])

    def __len__(self) -> int:
        last_index = self._file.num_record_batches - 1
        return last_index * self._per_batch + self._file.get_batch(last_index).num_rows

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return a sequence's token ids and attention mask as views into the file."""
        batch_index, row_index = divmod(range(len(self))[index], self._per_batch)
        batch = self._file.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values,
            batch["attention_mask"][row_index].values,
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        return map(self._file.get_batch, range(self._file.num_record_batches))

    def __exit__(self, *_: object) -> None:
        self._source.close()


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)
    # Map Hadoop's s3a and s3n schemes to Arrow's s3.
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _write_shard(
    path: str, documents: Iterable[tuple[int | None, bytes]], layout: _ShardLayout
) -> dict[str, int]:
    counts = {"n_sequences": 0, "n_tokens": 0, "n_documents": 0}
    filesystem, file_path = _locate(path)
    with filesystem.open_output_stream(file_path) as sink, pa.ipc.new_file(
        sink, layout.schema
    ) as writer:
        for batch in _pack_batches(documents, layout):
            writer.write_batch(batch)
            counts["n_sequences"] += batch.num_rows
            counts["n_tokens"] += batch["attention_mask"].flatten().true_count
            counts["n_documents"] += len(batch["doc_ids"].flatten())
    return counts


def _pack_batches(
    documents: Iterable[tuple[int | None, bytes]], layout: _ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Concatenate the encoded documents and yield each batch as it fills, then the remainder."""
    batch_bytes = (
        layout.sequence_length * layout.sequences_per_batch * TOKEN_ID_DTYPE.itemsize
    )
    eos_bytes = pack_ids([layout.end_id])
    buffer = bytearray()
    end_positions = []
    doc_ids = []
    for doc_id, packed in documents:
        buffer += packed + eos_bytes
        while len(buffer) > batch_bytes:
            yield _batch(buffer[:batch_bytes], end_positions, doc_ids, layout)
            del buffer[:batch_bytes]
            end_positions, doc_ids = [], []
        end_positions.append(len(buffer) // TOKEN_ID_DTYPE.itemsize - 1)
        doc_ids.append(doc_id)
    yield _batch(buffer, end_positions, doc_ids, layout)


def _batch(
    packed: bytearray,
    end_positions: list[int],
    doc_ids: list[int | None],
    layout: _ShardLayout,
) -> pa.RecordBatch:
    seq_len = layout.sequence_length
    token_ids = np.frombuffer(packed, TOKEN_ID_DTYPE)
    padded_ids = np.pad(
        token_ids, (0, -len(token_ids) % seq_len), constant_values=layout.end_id
    )
    is_end = np.zeros(len(padded_ids), bool)
    is_end[end_positions] = True
    attention_mask = np.arange(len(padded_ids)) < len(token_ids)
    flat_columns = (
        pa.array(padded_ids, layout.id_type),
        pa.array(attention_mask),
        pa.array(is_end),
    )
    offsets = np.searchsorted(end_positions, np.arange(0, len(padded_ids) + 1, seq_len))
    doc_id_lists = pa.ListArray.from_arrays(offsets, pa.array(doc_ids, pa.int64()))
    sequences = [
        pa.FixedSizeListArray.from_arrays(values, seq_len) for values in flat_columns
    ]
    return pa.record_batch([*sequences, doc_id_lists], schema=layout.schema)


def _read_shard_documents(
    shard: TokenShard, token_offset: int
) -> Iterator[pa.RecordBatch]:
    buffer = bytearray()
    for batch in shard.batches():
        end_positions = np.flatnonzero(
            batch["document_end"].flatten().to_numpy(zero_copy_only=False)
        )
        byte_offsets = np.append(
            0, len(buffer) + (end_positions + 1) * TOKEN_ID_DTYPE.itemsize
        )
        buffer += (
            batch["input_ids"].flatten().to_numpy().astype(TOKEN_ID_DTYPE).tobytes()
        )
        packed = [bytes(buffer[start:end]) for start, end in pairwise(byte_offsets)]
        doc_offsets = token_offset + byte_offsets // TOKEN_ID_DTYPE.itemsize
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": doc_offsets[:-1],
                "token_ids": pa.array(packed, pa.binary()),
            }
        )
        del buffer[: byte_offsets[-1]]
        token_offset = doc_offsets[-1]
