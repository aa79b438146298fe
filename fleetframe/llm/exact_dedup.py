"""Exact deduplication that avoids skew when one text makes up much of the corpus.

Duplicates are aggregated in three stages: within each input partition, by digest and salt, and
across salts. Every stage groups by the full text as well as its digest, so the result is correct
even if digests collide.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.llm.rows import join_document_rows
from fleetframe.llm.text import ascii_lower
from fleetframe.operators.joins import skew_join
from fleetframe.session import materialize

NUM_SALTS = 32

TextFunction = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def find_exact_duplicates(
    documents: DataFrame,
    normalise: TextFunction = ascii_lower,
    digest: TextFunction = sha256,
    num_salts: int = NUM_SALTS,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, digest`` per row of ``documents (doc_id, text)``.

    Texts are duplicates if they are equal after ``normalise``, which by default lower-cases A-Z and
    treats null as empty. The largest ``doc_id`` of each group is kept; a null id sorts lowest.
    Identical rows each count towards ``group_size`` and get the same result. Empty input produces
    empty output.
    """
    texts = _normalise_and_hash(documents, normalise, digest)
    groups = _aggregate_by_content(texts, num_salts)
    survivors = materialize(groups.drop("content"))
    # Without collisions the digest alone is a valid join key, which avoids reshuffling the texts.
    if survivors.groupBy("digest").count().where("count > 1").isEmpty():
        joined = skew_join(texts.drop("content"), survivors, ["digest"], "left")
    else:
        joined = skew_join(texts, groups, ["digest", "content"], "left")
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return joined.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    documents: DataFrame,
    normalise: TextFunction = ascii_lower,
    num_salts: int = NUM_SALTS,
) -> DataFrame:
    """Return the full rows that :func:`find_exact_duplicates` keeps; identical rows appear once."""
    survivors = _aggregate_by_content(
        _normalise_and_hash(documents, normalise, sha256), num_salts
    )
    survivor_keys = survivors.select(
        F.struct(F.col("keep_id").alias("doc_id"), "digest").alias("key")
    )
    join_key = F.struct("doc_id", sha256(normalise(F.col("text"))).alias("digest"))
    return join_document_rows(documents, join_key, materialize(survivor_keys)).select(
        "row.*"
    )


def _normalise_and_hash(
    documents: DataFrame, normalise: TextFunction, digest: TextFunction
) -> DataFrame:
    texts = documents.select("doc_id", normalise(F.col("text")).alias("content"))
    return texts.withColumn("digest", digest(F.col("content")))


def _aggregate_by_content(texts: DataFrame, num_salts: int) -> DataFrame:
    """Aggregate to one row per distinct content.

    All rows of a partition share a salt, so the map-side partial aggregation emits one row per text
    and partition, however many duplicates the partition holds. The final aggregation receives at
    most ``num_salts`` rows per text.
    """
    salted_groups = (
        texts.withColumn("salt", F.spark_partition_id() % num_salts)
        .groupBy("digest", "salt", "content")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return salted_groups.groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
