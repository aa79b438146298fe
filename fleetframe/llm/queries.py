"""Predefined queries over a directory of corpus tables.

The tables are ``documents``, ``labels``, ``pages``, ``conversations`` and ``embeddings``. Each
query applies one operator to a full table. Large outputs such as token ids are summarised as counts
and digests, so results can be compared across runs or tools.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.llm.best_fit import SequenceCapacity
from fleetframe.llm.bpe import round_trip, round_trip_digest_columns
from fleetframe.llm.chat_windows import format_conversations, compute_window_digests
from fleetframe.llm.exact_dedup import find_exact_duplicates
from fleetframe.llm.html_examples import generate_labelled_pages
from fleetframe.llm.html_extraction import extract_main_text, train_block_tree
from fleetframe.llm.mixing import MixtureConfig, plan_mix
from fleetframe.llm.prefix_trie import build_prefix_trie, trie_report
from fleetframe.llm.quality import assess_quality
from fleetframe.llm.sequence_packing import pack_documents
from fleetframe.llm.simhash import find_near_duplicates
from fleetframe.llm.token_shards import read_token_documents, write_token_shards
from fleetframe.llm.tokenizer_files import count_packed_ids, tokenizer_path
from fleetframe.llm.toxicity import score_toxicity, train_toxicity_model
from fleetframe.llm.url_examples import generate_labelled_urls
from fleetframe.llm.url_filter import ALLOW, BLOCK, classify_urls, train_url_model
from fleetframe.llm.whitening import build_whitening_report
from fleetframe.session import new_scratch_path
from fleetframe.sources.tables import read_table

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
MIXTURE = MixtureConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)
TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    model = train_url_model(generate_labelled_urls(spark))
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES, model)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring ASCII case."""
    duplicates = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return duplicates.withColumnRenamed("digest", "text_sha256")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, keep flag, and removed line and word counts."""
    report = assess_quality(read_table(spark, data_dir, "documents"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    removed_line_cols = (
        "n_punctuation_lines",
        "n_navigation_lines",
        "n_boilerplate_lines",
    )
    return report.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        *removed_line_cols,
        "n_removed_words",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training windows and return digests of their contents."""
    return compute_window_digests(
        format_conversations(read_table(spark, data_dir, "conversations"))
    )


def token_shard_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    write_token_shards(
        documents, output_dir, tokenizer_path(TOKENIZER), EOS_TOKEN_ID, by_word=True
    )
    return read_token_documents(spark, output_dir).select(
        "doc_id",
        "start",
        count_packed_ids("token_ids").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate cluster."""
    clusters = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's contribution to a data mixture 1.5 times the size of the corpus."""
    return plan_mix(read_table(spark, data_dir, "documents"), MIXTURE)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    tree = train_block_tree(generate_labelled_pages(spark))
    texts = extract_main_text(read_table(spark, data_dir, "pages"), tree)
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with BPE, and return digests of both results."""
    documents = read_table(spark, data_dir, "documents")
    round_tripped = round_trip(documents, tokenizer_path(TOKENIZER), by_word=True)
    return round_tripped.select("doc_id", *round_trip_digest_columns())


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct conversation prefix and the tokens a prefix cache would save."""
    return trie_report(build_prefix_trie(read_table(spark, data_dir, "conversations")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 32 whitened components of each embedding."""
    return build_whitening_report(read_table(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the placement of each chunk."""
    documents = read_table(spark, data_dir, "documents")
    chunks = pack_documents(
        documents,
        tokenizer_path(PACKING_TOKENIZER),
        EOS_TOKEN_ID,
        SequenceCapacity(1024),
    )
    return chunks.drop("token_ids")
