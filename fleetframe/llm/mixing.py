"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated for several epochs if needed.
A document's virtual finish time is its source's cumulative word count at the end of the document,
divided by the source's target. Sorting all documents by that time interleaves the sources
proportionally throughout the mix, which ends when the word budget is exhausted.

Only ids and sizes are sorted. All prefix sums are range-partitioned, so neither a very large
source nor a very large number of sources ends up in a single partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.errors import FleetError
from fleetframe.llm.prefix_sums import with_prefix_sums
from fleetframe.llm.rows import join_document_rows
from fleetframe.llm.text import word_count
from fleetframe.operators.joins import skew_join
from fleetframe.session import materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling a corpus by source. All sizes are measured in words.

    ``weights`` maps sources to weights, and unlisted sources are excluded. If it is a sequence, the
    weights are assigned round-robin to the sources in code point order, nulls last. The total
    budget is ``budget`` times the corpus size. Each source is capped at ``max_epochs`` times its
    own size, and any shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.budget < 0 or self.max_epochs < 1:
            raise FleetError(
                "INVALID_MIXTURE", "needs weights, nothing negative, and an epoch"
            )

    def weight(self, source: Column, rank: Column) -> Column:
        if isinstance(self.weights, Mapping):
            cases = (
                F.when(source.eqNullSafe(name), float(w))
                for name, w in self.weights.items()
            )
            return F.coalesce(*cases, F.lit(0.0))
        return F.lit([float(w) for w in self.weights])[
            (rank % len(self.weights)).cast("int")
        ]


def plan_mix(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute how many words each row of ``documents (doc_id, source, text)`` adds to the mix.

    Returns ``doc_id, size, source_size, target, taken, source``, where ``taken`` is the document's
    word count in the mix, including repeats. Documents are selected whole, so a source deviates
    from its ``target`` by less than one document. A null source is treated like any other. Null or
    empty text has size 0 and is never selected. Each row is a separate document, even if it is a
    duplicate or has a null id. Long texts are never truncated, even if one alone exceeds its
    source's target. Ordering is hash-based and deterministic. Empty input gives an empty result.
    """
    queued_df, budget = _build_source_queues(documents, config)
    # The mix is a prefix of the sorted schedule, so its last entry is the cutoff for every row.
    (cutoff,) = (
        _schedule_documents(queued_df, budget, config)
        .agg(F.max(F.struct("finish", "slot")))
        .first()
    )
    cutoff_finish, cutoff_slot = cutoff or (0.0, 0)

    def is_selected(finish: Column) -> Column:
        return (finish < cutoff_finish) | (
            (finish == cutoff_finish) & (F.col("slot") <= cutoff_slot)
        )

    selected_words = F.col("size") * F.size(
        F.filter(_virtual_finish_times(config), is_selected)
    )
    return queued_df.select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        selected_words.alias("taken"),
        "queue.source",
    )


def mix_documents(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the full rows selected by :func:`plan_mix` in mix order, one per occurrence."""
    queued_df, budget = _build_source_queues(documents, config)
    selected_df = _schedule_documents(queued_df, budget, config).select(
        "key", "position"
    )
    return (
        join_document_rows(documents, _document_key(), selected_df)
        .orderBy("position")
        .select("row.*")
    )


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("source", "text").alias("hash"))


def _build_source_queues(
    documents: DataFrame, config: MixtureConfig
) -> tuple[DataFrame, float]:
    """Return the documents with source statistics and queue offset (``ahead``), and the budget."""
    queue = F.struct(F.isnull("source").alias("unnamed"), "source")
    # Duplicate rows are interchangeable, so any id works to spread them across range partitions.
    tiebreaker = F.monotonically_increasing_id().alias("copy")
    size = word_count("text").alias("size")
    sizes_df = materialize(
        documents.select(
            _document_key().alias("key"), queue.alias("queue"), size, tiebreaker
        )
    )
    targets_df, budget = _allocate_source_targets(sizes_df, config)
    hashed_df = sizes_df.withColumn("lot", F.xxhash64(F.lit(config.seed), "key"))
    slots_df = with_prefix_sums(hashed_df, ["queue", "lot", "key", "copy"], slot="size")
    queued_df = skew_join(slots_df.drop("lot", "copy"), targets_df, ["queue"], "left")
    queue_offset = F.col("slot") - F.col("first_slot")
    return (
        materialize(queued_df.withColumn("ahead", queue_offset).drop("first_slot")),
        budget,
    )


def _allocate_source_targets(
    sizes_df: DataFrame, config: MixtureConfig
) -> tuple[DataFrame, float]:
    """Return ``queue, source_size, first_slot, target`` per source, and the budget in words.

    Uses water-filling: sources saturate in order of their cap per unit weight. For each source,
    assuming that all earlier ones are saturated gives a candidate level, the words per unit weight
    left for the rest. The candidates rise while that assumption holds and fall afterwards, so
    their maximum is the true level.
    """
    sources_df = sizes_df.groupBy("queue").agg(F.sum("size").alias("source_size"))
    ranked_df = with_prefix_sums(
        sources_df.withColumn("one", F.lit(1).cast("long")),
        ["queue"],
        rank="one",
        first_slot="source_size",
    )
    weighted_df = ranked_df.withColumns(
        {
            "weight": config.weight(F.col("queue.source"), F.col("rank")),
            "most": F.col("source_size") * config.max_epochs,
        }
    ).withColumn("full_at", F.try_divide("most", "weight"))
    corpus_size, total_weight = weighted_df.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    budget = config.budget * (corpus_size or 0)

    cumulative_df = with_prefix_sums(
        weighted_df.where("weight > 0"),
        ["full_at", "rank"],
        given="most",
        used_weight="weight",
    )
    remaining_weight = F.greatest(F.lit(total_weight) - F.col("used_weight"), "weight")
    (fill_level,) = cumulative_df.agg(
        F.max((budget - F.col("given")) / remaining_weight)
    ).first()
    target = F.least(
        F.col("most").cast("double"), F.col("weight") * (fill_level or 0.0)
    )
    return (
        weighted_df.select(
            "queue", "source_size", "first_slot", target.alias("target")
        ),
        budget,
    )


def _virtual_finish_times(config: MixtureConfig) -> Column:
    """Return a document's virtual finish time per epoch, until its source reaches its target."""
    epochs = F.sequence(F.lit(0), F.lit(config.max_epochs - 1))
    start_offsets = F.transform(
        epochs, lambda epoch: epoch * F.col("source_size") + F.col("ahead")
    )
    below_target = F.filter(start_offsets, lambda offset: offset < F.col("target"))
    return F.transform(
        below_target, lambda offset: (offset + F.col("size")) / F.col("target")
    )


def _schedule_documents(
    queued_df: DataFrame, budget: float, config: MixtureConfig
) -> DataFrame:
    """Return one row per document occurrence in the mix, with its word offset as ``position``."""
    finish = F.explode(_virtual_finish_times(config)).alias("finish")
    candidates_df = queued_df.where("size > 0").select("key", "slot", "size", finish)
    ordered_df = with_prefix_sums(candidates_df, ["finish", "slot"], position="size")
    return ordered_df.where(F.col("position") + F.col("size") / 2 <= budget)
