"""Tests for toxicity features and scoring. All insults are fictional."""

import re
import string
from itertools import islice, product
from random import Random
from unicodedata import category

import numpy as np
import pyarrow as pa
import pytest

from fleetframe.llm.queries import toxicity_scores
from fleetframe.llm.toxicity import score_toxicity, train_toxicity_model
from fleetframe.llm.toxicity_features import (
    FEATURE_NAMES,
    LEETSPEAK_MAP,
    SECOND_PERSON_PRONOUNS,
    Lexicon,
    extract_text_features,
)
from fleetframe.sources.tables import read_table
from tests.comparison import get_physical_plan, rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def test_extracts_expected_features_per_text():
    word_lexicon = Lexicon(pa.array(["blorp"]), np.array([[0.0, 0.9]]))
    stem_lexicon = Lexicon(pa.array(["snar"]), np.array([[0.0, 0.6]]))
    texts = pa.array([" YOU bl0rp, snarkle! ok ", "", "so you", "blorp", "blorp"])
    features = extract_text_features(
        texts, np.array([1, 1, 1, 1, 0]), word_lexicon, stem_lexicon
    )
    toxic, empty, _, undirected, unknown = (
        dict(zip(FEATURE_NAMES, row)) for row in features
    )
    assert toxic == pytest.approx(
        {
            "log_words": np.log(4),
            "likely_word_density": 1 / 4,
            "certain_word_density": 1 / 4,
            "worst_word": 0.9,
            "likely_stem_density": 1 / 4,
            "certain_stem_density": 0,
            "worst_stem": 0.6,
            "second_person_density": 1 / 4,
            "directed_density": 2 / 4,
            "capital_rate": 3 / 19,
            "shouting_rate": 1 / 4,
            "punctuation_rate": 2 / 19,
            "exclamation_rate": 1 / 19,
            "obfuscation_rate": 1 / 4,
        }
    )
    assert not any(empty.values())
    assert (undirected["worst_word"], undirected["directed_density"]) == (0.9, 0)
    assert unknown["worst_word"] == 0


def reference_features(text, word_weights, stem_weights):
    words = split_words(text) or [""]
    letter = r"[^\W\d_]"
    obfuscation_pattern = rf"{letter}([0-9@$*#!]+|[._-]{letter}[._-]){letter}"
    chars = "".join(words)
    word_scores = []
    stem_scores = []
    is_second_person = []
    is_obfuscated = []
    for word in words:
        normalized = word.lower().strip(
            "".join(char for char in word.lower() if not char.isalpha())
        )
        is_obfuscated.append(bool(re.search(obfuscation_pattern, word)))
        decoded = (
            normalized.translate(str.maketrans(LEETSPEAK_MAP))
            if is_obfuscated[-1]
            else normalized
        )
        word_scores.append(
            max(word_weights.get(form, 0) for form in (normalized, decoded))
        )
        stem_scores.append(
            max(stem_weights.get(decoded[:length], 0) for length in (4, 5, 6))
        )
        is_second_person.append(normalized in SECOND_PERSON_PRONOUNS)
    is_directed = [
        max(scores) >= 0.5 and any(is_second_person[max(i - 5, 0) : i + 6])
        for i, scores in enumerate(zip(word_scores, stem_scores))
    ]

    def lexicon_features(scores):
        return *(
            np.mean(np.array(scores) >= threshold) for threshold in (0.5, 0.8)
        ), max(scores)

    def char_rate(predicate):
        return sum(map(predicate, chars)) / max(len(chars), 1)

    return [
        np.log(len(words)),
        *lexicon_features(word_scores),
        *lexicon_features(stem_scores),
        np.mean(is_second_person),
        np.mean(is_directed),
        char_rate(lambda char: category(char) == "Lu"),
        np.mean([word.isupper() and len(word) > 2 for word in words]),
        char_rate(lambda char: category(char)[0] in "PS"),
        char_rate(lambda char: char in "!?"),
        np.mean(is_obfuscated),
    ]


def test_features_match_reference_implementation():
    rng = Random(0)
    weights = ({"blorp": 0.9, "grak": 0.6}, {"snar": 0.6, "snarkl": 0.85})
    tokens = [
        "YOU",
        "tú",
        "blorp",
        "bl0rp",
        "GRAK",
        "sn@rkle",
        "snarf",
        "a.b",
        *"!,É",
        *" \n" * 6,
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 60))) for _ in range(300)]
    texts += EDGE_CASE_TEXTS[1:]
    lexicons = (
        Lexicon(pa.array(list(w)), np.array([list(w.values())]).T) for w in weights
    )
    actual = extract_text_features(
        pa.array(texts), np.zeros(len(texts), int), *lexicons
    )
    np.testing.assert_allclose(
        actual, [reference_features(text, *weights) for text in texts]
    )


def test_learns_all_toxic_terms_and_calibrates_with_two_examples_per_label(
    documents, table
):
    insults = [
        "".join(word)
        for word in islice(product(string.ascii_lowercase, repeat=4), 30_000)
    ]
    texts = [
        " ".join(insults),
        " ".join(reversed(insults)),
        generate_text(20, 1),
        generate_text(20, 2),
    ]
    labels_df = table(LABELS_SCHEMA, *enumerate([1, 1, 0, 0]))
    model = train_toxicity_model(documents(*enumerate(texts)), labels_df, trees=2)
    assert sorted(model.word_lexicon.terms.to_pylist()) == insults
    assert model.calibration is not None


def test_held_out_scores_are_accurate_and_calibrated(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = toxicity_scores(spark, data_dir)
    assert "Exchange" not in get_physical_plan(scores_df)
    held_out_df = scores_df.where("held_out").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    toxic, predicted, score = np.array(
        rows(held_out_df, "toxic", "predicted", "score")
    ).T
    assert 2 * (toxic * predicted).sum() / (toxic.sum() + predicted.sum()) >= 0.9
    assert score.mean() == pytest.approx(toxic.mean(), abs=0.02)


def test_handles_edge_case_rows_and_labels(documents, table):
    text_rows = [
        (n, generate_text(20, seed=n) + " You blorp!" * (n % 3 == 0))
        for n in range(150)
    ]
    label_rows = [(n, int(n % 3 == 0)) for n in range(150)]
    labels_df = table(
        LABELS_SCHEMA, *label_rows, (0, 0), (1, None), (None, 1), (999, 1), (150, 0)
    )
    model = train_toxicity_model(
        with_conflicting_columns(documents(*text_rows, *text_rows[:9], (150, None))),
        with_conflicting_columns(labels_df),
        trees=8,
    )
    insult = generate_text(20, seed=999) + " You bl0rp!"
    input_df = documents(*enumerate(EDGE_CASE_TEXTS), (None, insult), (None, insult))
    (_, first), (_, second), *others = rows(
        score_toxicity(with_conflicting_columns(input_df), model)
    )
    assert 0.5 <= first == second <= 1
    assert len(others) == len(EDGE_CASE_TEXTS)
    assert all(0 <= score <= 1 for _, score in others)
    assert others[0][1] == others[1][1] < 0.5
    assert score_toxicity(documents(), model).isEmpty()


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)])
def test_too_few_labels_give_a_constant_score(documents, table, labels, score):
    input_df = documents((1, "some text"), (2, None))
    model = train_toxicity_model(input_df, table(LABELS_SCHEMA, *labels))
    assert rows(score_toxicity(input_df, model)) == [(1, score), (2, score)]
