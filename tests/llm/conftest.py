"""Shared document and tokenizer fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from fleetframe.llm.queries import TOKENIZER
from fleetframe.llm.tokenizer_files import read_tokenizer_json, tokenizer_path


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds a DataFrame from ``(doc_id, text, source)`` rows."""
    return lambda *rows: table("doc_id long, text string, source string", *rows)


@pytest.fixture(scope="session")
def word_tokenizer(spark):
    return Tokenizer.from_str(read_tokenizer_json(spark, tokenizer_path(TOKENIZER)))
