"""From raw documents to a cleaned, deduplicated, mixed and encoded training corpus.

Every stage is a function of ``(spark, docs, sf_dir)``. All but the last return rows of ``docs``
with all columns preserved. The first stage drops null and empty texts and the second drops
duplicate rows, but every stage accepts such input, as well as null ids, null sources and an empty
table. See the operators' docstrings for how each case is handled.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.llm.bpe import round_trip, round_trip_digest_columns
from fleetframe.llm.exact_dedup import drop_exact_duplicates
from fleetframe.llm.mixing import mix_documents
from fleetframe.llm.quality import clean_documents
from fleetframe.llm.queries import MIXTURE, TOKENIZER
from fleetframe.llm.simhash import drop_near_duplicates
from fleetframe.llm.stored_order import with_storage_row_index
from fleetframe.llm.tokenizer_files import tokenizer_path
from fleetframe.session import build_session, new_scratch_path
from fleetframe.sources.filesystem import escape_glob
from fleetframe.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules, with failing lines removed."""
    return clean_documents(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the source mixture in order. A document sampled twice appears in two rows."""
    return mix_documents(docs, MIXTURE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed ``token_ids`` per row, with their count and digests of ids and decoded text.

    ``position`` is the row's zero-based index in the mixture. Sort by it to train in mixture order.
    """
    indexed_df = with_storage_row_index(docs.select("doc_id", "text"), "position")
    keyed_df = indexed_df.select(F.struct("doc_id", "position").alias("doc_id"), "text")
    encoded_df = round_trip(keyed_df, tokenizer_path(TOKENIZER), by_word=True)
    return encoded_df.select("doc_id.*", *round_trip_digest_columns(), "token_ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage's result is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back by
    the next stage, so losing an executor recomputes at most part of one stage. If ``output`` is
    given, the final result is written there instead.
    """
    checkpoint_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = (
            output if output and name == STAGES[-1][0] else f"{checkpoint_dir}/{name}"
        )
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(escape_glob(path))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded corpus")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output)


if __name__ == "__main__":
    main()
