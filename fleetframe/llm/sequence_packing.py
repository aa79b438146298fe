"""Pack documents into training sequences, splitting only those too long for a single sequence.

Documents are tokenized once and their chunks materialized. Spark builds a histogram of chunk
lengths, vector best-fit bin packing runs on that histogram, and each chunk looks up its placement by
its rank among chunks of the same length. Packing is therefore global: no sequence is left underfilled
at a shard boundary, and the result does not depend on input partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetframe.functions.text import null_to_empty
from fleetframe.llm.best_fit import (
    SequenceCapacity,
    Placement,
    index_by_rank,
    pack_best_fit,
)
from fleetframe.llm.byte_level import exact_encoder
from fleetframe.llm.tasks import WorkerSingleton, slice_batches, to_utf8_bytes
from fleetframe.llm.tokenizer_files import (
    ENCODING_SLICE_BYTES,
    TOKEN_ID_DTYPE,
    count_packed_ids,
    pack_ids,
    read_tokenizer_json,
)
from fleetframe.operators.joins import skew_join
from fleetframe.operators.ordered import row_number, with_running_aggregates
from fleetframe.session import materialize_as_parquet

_PIECE_SCHEMA = "piece int, start long, token_ids binary"


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Tokenize and pack ``documents (doc_id, text)``, returning one row per chunk.

    Each document is encoded with ``tokenizer_file`` and terminated with ``eos_token_id``. Only
    documents longer than ``capacity.longest_piece`` are split, into chunks of that length, except
    that the first may be shorter. The output columns are ``doc_id``; ``piece``, the zero-based chunk
    index; ``start``, the token offset within the document; ``length``; the packed ``token_ids`` and
    their ``ids_crc32``; and ``sequence_id`` and the ``offset`` within that sequence, both contiguous
    from 0. Token ids are shuffled only if the caller selects them.

    Null or empty text yields one chunk containing only the EOS token, and long text is never
    truncated. Each row is a separate document, even if it is a duplicate or has a null id. Chunks of
    equal length are assigned in hash order, so results are deterministic. Empty input returns no rows.
    """
    spark = documents.sparkSession
    chunks = _encode_and_chunk(
        documents, tokenizer_file, eos_token_id, capacity.longest_piece
    )
    chunk_stats = {
        "length": count_packed_ids("token_ids"),
        "ids_crc32": F.crc32("token_ids"),
    }
    chunks = materialize_as_parquet(
        chunks.withColumns({**chunk_stats, "key": F.monotonically_increasing_id()})
    )

    length_counts = dict(chunks.groupBy("length").count().collect())
    stride, rank_index = index_by_rank(list(pack_best_fit(length_counts, capacity)))
    plan_cols = ("stretch", *Placement._fields)
    plan = np.array(
        [(rank_bucket, *placement) for rank_bucket, placement in rank_index], np.int64
    )
    placements = spark.createDataFrame(
        pa.table(list(plan.reshape(-1, len(plan_cols)).T), names=plan_cols)
    )

    sort_keys = chunks.select(
        "key", "length", F.xxhash64("doc_id", "piece", "ids_crc32").alias("lot")
    )
    ranked = with_running_aggregates(
        sort_keys, ["length"], ["lot", "key"], number=row_number()
    )
    rank = F.col("number") - 1
    ranked = ranked.withColumn("stretch", F.call_function("div", rank, F.lit(stride)))
    relative_rank = rank - F.col("first_rank")
    sequence_index = F.call_function("div", relative_rank, "per_sequence")
    slot_index = relative_rank % F.col("per_sequence")
    assignments = (
        skew_join(ranked, placements, ["length", "stretch"])
        .where("number > first_rank AND number <= end_rank")
        .select(
            "key",
            (F.col("first_sequence") + sequence_index).alias("sequence_id"),
            (F.col("first_offset") + slot_index * F.col("length")).alias("offset"),
        )
    )
    return chunks.join(assignments, "key").select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Assemble :func:`pack_documents` output into rows of ``sequence_id, token_ids, doc_ids, lengths``.

    The arrays are ordered by chunk offset, and ``lengths`` gives the attention mask block sizes.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    concatenated_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _encode_and_chunk(
    documents: DataFrame, tokenizer_file: str, eos_token_id: int, max_length: int
) -> DataFrame:
    spark = documents.sparkSession
    encoder = WorkerSingleton(
        spark, read_tokenizer_json(spark, tokenizer_file), exact_encoder
    )
    packed_eos = pack_ids([eos_token_id])
    max_chunk_bytes = max_length * TOKEN_ID_DTYPE.itemsize

    def iter_chunks(texts: pa.Array) -> Iterator[tuple[int, int, int, bytes]]:
        for row_index, ids in enumerate(encoder.get()(to_utf8_bytes(texts))):
            ids += packed_eos
            end_offsets = range(len(ids), 0, -max_chunk_bytes)[::-1]
            for chunk_index, (start, end) in enumerate(pairwise([0, *end_offsets])):
                yield row_index, chunk_index, start // TOKEN_ID_DTYPE.itemsize, ids[
                    start:end
                ]

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", ENCODING_SLICE_BYTES):
            row_indices, chunk_indices, starts, ids = zip(*iter_chunks(batch["text"]))
            columns = [
                batch["doc_id"].take(pa.array(row_indices)),
                pa.array(chunk_indices, pa.int32()),
            ]
            yield pa.record_batch(
                [*columns, pa.array(starts), pa.array(ids)], names=schema.names
            )

    texts = documents.select("doc_id", null_to_empty("text").alias("text"))
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    return texts.mapInArrow(chunk_batches, schema)
