"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from fleetframe.llm.tokenizer_files import pack_ids
from fleetframe.session import materialize
from tests.comparison import rows
from tests.llm.replays import reference_mixture_ids
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns


def test_each_stage_processes_previous_stage_output(
    spark, documents, word_tokenizer, tmp_path
):
    long_text = generate_text(3000)
    clean_texts = {n: generate_text(60, seed=n) for n in range(10, 30)}
    input_df = documents(
        *[
            (0, long_text, "a"),
            (1, f"{long_text} The end.", "a"),
            (2, "Too short.", "a"),
        ],
        *[
            (3, f"Back to top\n{clean_texts[10]}", "b"),
            (4, " | ".join(long_text.split()), "b"),
        ],
        *((n, text, "bc"[n % 2]) for n, text in clean_texts.items()),
    )
    stage_df, ids_by_stage = input_df, []
    for _, stage in STAGES[:-1]:
        stage_df = materialize(stage(spark, stage_df, str(tmp_path)))
        ids_by_stage.append([doc_id for (doc_id,) in rows(stage_df, "doc_id")])
    assert ids_by_stage[:3] == [
        [0, 1, 3, *clean_texts],
        [0, 1, *clean_texts],
        [0, *clean_texts],
    ]
    assert set(Counter(ids_by_stage[3]).values()) == {1, 2}

    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    texts = clean_texts | {0: long_text}
    assert rows(run(spark, str(tmp_path)), "doc_id", "token_ids") == [
        (doc_id, pack_ids(word_tokenizer.encode(texts[doc_id]).ids))
        for doc_id in ids_by_stage[3]
    ]


def test_position_matches_mixture_order_across_multiple_files(
    spark, documents, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    input_rows = [
        (n, generate_text(55 + n % 90, seed=n), "aabc"[n % 4]) for n in range(150)
    ]
    documents(*input_rows).write.parquet(str(tmp_path / "documents.parquet"))
    encoded_df = run(spark, str(tmp_path))
    assert rows(encoded_df, "position", "doc_id") == list(
        enumerate(reference_mixture_ids(input_rows))
    )


@pytest.mark.parametrize(
    "name, doc_ids",
    [
        ("quality_rules", [None, 3, 3]),
        ("exact_dedup", [None, 2, 3]),
        ("simhash_near_dedup", [None, 1, 3]),
        ("source_mixing", [None, None, 3, 3, 3]),
        ("bpe_encoding", [None, 1, 2, 3, 3]),
    ],
)
def test_stage_handles_edge_case_rows(spark, documents, name, doc_ids):
    long_text = EDGE_CASE_TEXTS[-1]
    input_df = with_conflicting_columns(
        documents(
            (None, generate_text(60), "a"),
            (1, None, "a"),
            (2, "", "a"),
            *[(3, long_text, None)] * 2,
        )
    )
    result_df = dict(STAGES)[name](spark, input_df, "")
    assert rows(result_df, "doc_id") == list(zip(doc_ids))
    assert result_df.dtypes == input_df.dtypes or name == STAGES[-1][0]


def test_empty_input(spark, documents, tmp_path):
    documents().write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).isEmpty()
