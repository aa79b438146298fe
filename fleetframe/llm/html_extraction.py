"""Main text extraction from web pages, using a decision tree to classify flat text blocks.

The features follow Kohlschütter et al., "Boilerplate Detection using Shallow Text Features"
(2010): the word count and link density of a block and of its neighbours. Tags and class names are
additional features, since a comment or an advert can look just like article text. Their importance
is learnt along with the rest. Pages are processed within their input partition, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.errors import FleetError
from fleetframe.functions.text import null_to_empty
from fleetframe.llm.decision_tree import Tree, predict_tree, fit_tree
from fleetframe.llm.html_blocks import Block, extract_text_blocks
from fleetframe.llm.html_features import FEATURES, compute_block_features
from fleetframe.llm.tasks import slice_batches

MAX_TRAINING_BLOCKS = 50_000
MAX_DEPTH = 16
MIN_SAMPLES_LEAF = 2


def train_block_tree(
    labelled_df: DataFrame,
    max_blocks: int = MAX_TRAINING_BLOCKS,
    features: Sequence[str] = FEATURES,
) -> Tree:
    """Fit the tree on up to ``max_blocks`` blocks of ``labelled_df (html, text)``, sampled by hash.

    ``text`` is the page's main text with one block per line. Rows with a null in either column are
    dropped. Raises ``FleetError`` if the input contains no text blocks.
    """

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            pages, feature_columns = _featurize_pages(batch["html"])
            main_text_lines = (
                set(text.split("\n")) for text in batch["text"].to_pylist()
            )
            labels = [
                block.text in lines
                for page, lines in zip(pages, main_text_lines)
                for block in page
            ]
            yield pa.record_batch(
                {**feature_columns, "label": pa.array(labels, pa.bool_())}
            )

    schema = ", ".join([*(f"{name} double" for name in FEATURES), "label boolean"])
    blocks_df = (
        labelled_df.select("html", "text").dropna().mapInArrow(build_examples, schema)
    )
    sample = (
        blocks_df.orderBy(F.xxhash64(*blocks_df.columns)).limit(max_blocks).toArrow()
    )
    if not sample.num_rows:
        raise FleetError("TOO_FEW_LABELS", "the labelled pages have no text")
    columns = {name: sample[name].to_numpy() for name in features}
    return fit_tree(columns, sample["label"].to_numpy(), MAX_DEPTH, MIN_SAMPLES_LEAF)


def extract_main_text(pages_df: DataFrame, tree: Tree) -> DataFrame:
    """Return ``page_id, url, text`` for each row of ``pages_df (page_id, url, html)``.

    ``text`` holds the blocks classified as main text, one per line, in document order. It is empty
    if there are none, as for null or empty HTML. Pages are parsed one at a time and never
    truncated. Ids and URLs are passed through unchanged, including nulls and duplicates.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            pages, feature_columns = _featurize_pages(batch["html"])
            predictions = iter(predict_tree(tree, feature_columns))
            texts = [
                "\n".join(block.text for block in page if next(predictions))
                for page in pages
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    input_df = pages_df.select("page_id", "url", null_to_empty("html").alias("html"))
    return input_df.mapInArrow(
        extract_batches, input_df.withColumnRenamed("html", "text").schema
    )


def _featurize_pages(
    html_column: pa.Array,
) -> tuple[list[list[Block]], dict[str, np.ndarray]]:
    """Return the blocks of each page and the feature columns for all blocks, in the same order."""
    pages = [extract_text_blocks(html) for html in html_column.to_pylist()]
    feature_matrix = np.array(
        [row for page in pages for row in compute_block_features(page)], float
    )
    return pages, dict(zip(FEATURES, feature_matrix.reshape(-1, len(FEATURES)).T))
