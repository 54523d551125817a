"""Dense features for toxicity classification, computed only from the text and the lexicon."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfworth.llm.lexicon import (
    GRADE_THRESHOLDS,
    Lexicon,
    find_obfuscated_letters,
    normalize_words,
    stems,
)
from shelfworth.llm.texts import Spans, TextBatch, byte_class

# Common insults and second-person pronouns in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch cretin disgusting dumb dumbass fool fuck fucking idiot idiots imbecile jerk loser losers
    moron morons pathetic scum scumbag shit stupid worthless
    arschloch blödmann depp dummkopf mistkerl trottel vollidiot
    abruti connard connasse crétin imbécile salaud salope
    cabrón estúpido gilipollas idiota imbécil pendejo
"""
SECOND_PERSON = "you your yours yourself du dich dir dein deine euch tu toi vous votre tú usted ustedes vosotros"

NEAR_WORDS, BURST_WORDS = 5, 50
_LEXICONS = (
    "insults",
    *(f"grade_{grade + 1}" for grade in range(len(GRADE_THRESHOLDS))),
    "stems",
    "any",
)
FEATURES = (
    *(
        f"{lexicon}_{metric}"
        for lexicon in _LEXICONS
        for metric in ("density", "burst")
    ),
    "second_person_density",
    "addressed_density",
    "second_person_closeness",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "disguise_rate",
    "stretch_rate",
    "log_words",
)

_CAPITALS = byte_class(rb"[A-Z]")
_LETTERS = byte_class(rb"[A-Za-z]")
_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
_EXCLAMATIONS = byte_class(rb"[!?]")


def hash_word_list(word_list: str) -> pa.Array:
    """Normalize and hash a word list for lookup in ``compute_dense_features``."""
    return pa.array(normalize_words(TextBatch.of(pa.array([word_list]))).hashes)


_INSULTS = hash_word_list(INSULTS)
_SECOND_PERSON = hash_word_list(SECOND_PERSON)


def compute_dense_features(
    column: pa.Array, folds: np.ndarray, lexicon: Lexicon
) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text, using out-of-fold lexicon grades.

    Density is the fraction of words that match. Burst is the maximum hit count in any 50-word window, which detects
    local toxicity regardless of text length. A hit counts as addressed if within five words of a second-person pronoun.
    """
    texts = TextBatch.of(column)
    words = normalize_words(texts)
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.diff(texts.bounds)
    is_insult, is_pronoun = (
        pc.is_in(words.hashes, value_set=term_hashes).to_numpy(zero_copy_only=False)
        for term_hashes in (_INSULTS, _SECOND_PERSON)
    )
    grades, stem_grades = (
        lexicon.grade(terms, folds[words.owner])
        for terms in (words.hashes, stems(words))
    )
    grade_masks = [grades > grade for grade in range(len(GRADE_THRESHOLDS))]
    in_any_lexicon = is_insult | (grades + stem_grades > 0)
    hits = [
        np.flatnonzero(mask)
        for mask in (is_insult, *grade_masks, stem_grades > 1, in_any_lexicon)
    ]
    pronoun_distances = _distance_to_nearest(
        words, hits[-1], np.flatnonzero(is_pronoun)
    )

    data = np.frombuffer(texts.raw, np.uint8)
    triple_byte_idx = np.flatnonzero((data[2:] == data[1:-1]) & (data[2:] == data[:-2]))
    triple_letter_idx = triple_byte_idx[
        np.frombuffer(_LETTERS, bool)[data[triple_byte_idx]]
    ]
    features = [
        *(
            metric
            for hit_idx in hits
            for metric in (
                words.count(hit_idx) / n_words,
                _max_hits_in_window(words, hit_idx),
            )
        ),
        words.count(is_pronoun) / n_words,
        words.count(hits[-1][pronoun_distances <= NEAR_WORDS]) / n_words,
        _max_per_text(words, hits[-1], 1 / (1 + pronoun_distances)),
        *(
            texts.count(class_table) / n_bytes
            for class_table in (_CAPITALS, _PUNCTUATION, _EXCLAMATIONS)
        ),
        *(
            np.diff(np.searchsorted(positions, texts.bounds)) / n_words
            for positions in (find_obfuscated_letters(texts), triple_letter_idx)
        ),
        np.log1p(words.counts),
    ]
    return np.column_stack(features)


def _max_hits_in_window(words: Spans, hits: np.ndarray) -> np.ndarray:
    padded_idx = hits + BURST_WORDS * words.owner[hits]
    return _max_per_text(
        words,
        hits,
        np.searchsorted(padded_idx, padded_idx + BURST_WORDS) - np.arange(len(hits)),
    )


def _distance_to_nearest(
    words: Spans, hits: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return each hit's distance in words to the nearest target in the same text, or infinity if there is none."""
    if not len(targets):
        return np.full(len(hits), np.inf)
    next_idx = np.searchsorted(targets, hits)
    neighbours = targets[np.clip([next_idx - 1, next_idx], 0, len(targets) - 1)]
    return np.where(
        words.owner[neighbours] == words.owner[hits], np.abs(neighbours - hits), np.inf
    ).min(axis=0)


def _max_per_text(words: Spans, hits: np.ndarray, values: np.ndarray) -> np.ndarray:
    max_values = np.zeros(len(words.counts))
    np.maximum.at(max_values, words.owner[hits], values.astype(float))
    return max_values
