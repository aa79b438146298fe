"""Dense text features for the toxicity model, vectorized over Arrow batches.

Word-level features are computed once per distinct word in a batch, then aggregated for each
text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEM_LENGTHS = (4, 5, 6)
LIKELY, CERTAIN = 0.5, 0.8
PROXIMITY_WINDOW_WORDS = 5

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself you're u ur du dich dir dein deine euch "
    "tu toi ton vous votre tú usted ustedes vosotros"
).split()
# Characters substituted for letters in obfuscated words.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

FEATURE_NAMES = (
    "log_words",
    "likely_word_density",
    "certain_word_density",
    "worst_word",
    "likely_stem_density",
    "certain_stem_density",
    "worst_stem",
    "second_person_density",
    "directed_density",
    "capital_rate",
    "shouting_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

_OBFUSCATION_PATTERN = r"\pL[0-9@$*#!]+\pL|\pL[._-]\pL[._-]\pL"
_TRIM_NON_LETTERS_PATTERN = r"^\PL+|\PL+$"


@dataclass(frozen=True)
class Lexicon:
    """Term weights between 0 and 1, with one row per term and one column per lexicon version."""

    terms: pa.Array
    weights: np.ndarray

    def look_up(self, terms: pa.Array) -> np.ndarray:
        """Return the row of weights for each term, or zeros if the term is out of vocabulary."""
        row_indices = (
            pc.index_in(terms, self.terms).fill_null(len(self.terms)).to_numpy()
        )
        return np.pad(self.weights, ((0, 1), (0, 0)))[row_indices]


def extract_text_features(
    texts: pa.Array, versions: np.ndarray, word_lexicon: Lexicon, stem_lexicon: Lexicon
) -> np.ndarray:
    """Return one row per text in FEATURE_NAMES order, using each text's given lexicon version."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(texts.cast(pa.string()))
    )
    # An empty text splits into one empty word, so every text has at least one word.
    n_words = word_lists.value_lengths().to_numpy()
    text_offsets = np.cumsum(n_words) - n_words
    text_indices = np.repeat(np.arange(len(texts)), n_words)
    dict_encoded = word_lists.flatten().dictionary_encode()
    vocab = dict_encoded.dictionary
    vocab_indices = dict_encoded.indices.to_numpy()

    def expand_to_words(vocab_values: pa.Array) -> np.ndarray:
        return vocab_values.to_numpy(zero_copy_only=False)[vocab_indices]

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values, text_offsets, dtype=np.int64)

    is_obfuscated = pc.match_substring_regex(vocab, _OBFUSCATION_PATTERN)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(vocab), _TRIM_NON_LETTERS_PATTERN, ""
    )
    deobfuscated = pc.replace_with_mask(
        normalized, is_obfuscated, _deobfuscate(normalized.filter(is_obfuscated))
    )
    stems = [
        pc.utf8_slice_codeunits(deobfuscated, 0, length) for length in STEM_LENGTHS
    ]
    word_table = np.maximum(
        word_lexicon.look_up(normalized), word_lexicon.look_up(deobfuscated)
    )
    stem_table = np.maximum.reduce([stem_lexicon.look_up(stem) for stem in stems])
    word_weight, stem_weight = (
        table[vocab_indices, versions[text_indices]]
        for table in (word_table, stem_table)
    )

    is_second_person = expand_to_words(
        pc.is_in(normalized, pa.array(SECOND_PERSON_PRONOUNS))
    )
    is_abusive = np.maximum(word_weight, stem_weight) >= LIKELY
    word_lengths = expand_to_words(pc.utf8_length(vocab))
    n_chars = np.maximum(sum_per_text(word_lengths), 1)

    def char_rate(pattern: str) -> np.ndarray:
        return (
            sum_per_text(expand_to_words(pc.count_substring_regex(vocab, pattern)))
            / n_chars
        )

    features = {
        "log_words": np.log(n_words),
        "likely_word_density": sum_per_text(word_weight >= LIKELY) / n_words,
        "certain_word_density": sum_per_text(word_weight >= CERTAIN) / n_words,
        "worst_word": np.maximum.reduceat(word_weight, text_offsets),
        "likely_stem_density": sum_per_text(stem_weight >= LIKELY) / n_words,
        "certain_stem_density": sum_per_text(stem_weight >= CERTAIN) / n_words,
        "worst_stem": np.maximum.reduceat(stem_weight, text_offsets),
        "second_person_density": sum_per_text(is_second_person) / n_words,
        "directed_density": sum_per_text(
            is_abusive & _is_near_marked_word(is_second_person, text_indices)
        )
        / n_words,
        "capital_rate": char_rate(r"\p{Lu}"),
        "shouting_rate": sum_per_text(
            expand_to_words(pc.utf8_is_upper(vocab)) & (word_lengths > 2)
        )
        / n_words,
        "punctuation_rate": char_rate(r"[\pP\pS]"),
        "exclamation_rate": char_rate("[!?]"),
        "obfuscation_rate": sum_per_text(expand_to_words(is_obfuscated)) / n_words,
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES])


def _deobfuscate(words: pa.Array) -> pa.Array:
    for leet_char, letter in LEETSPEAK_MAP.items():
        words = pc.replace_substring(words, leet_char, letter)
    return words


def _is_near_marked_word(is_marked: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words within PROXIMITY_WINDOW_WORDS of a marked word in the same text."""
    positions = np.flatnonzero(is_marked)[:, None]
    windows = np.clip(
        positions + np.arange(-PROXIMITY_WINDOW_WORDS, PROXIMITY_WINDOW_WORDS + 1),
        0,
        len(is_marked) - 1,
    )
    is_near = np.zeros(len(is_marked), bool)
    is_near[windows[text_indices[windows] == text_indices[positions]]] = True
    return is_near
