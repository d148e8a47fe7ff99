"""Vectorized extraction of dense toxicity features for a batch of texts."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from depthline.llm.batches import lengths_to_offsets, split_words
from depthline.llm.expressions import WHITESPACE_WORD_PATTERN

# Common English insults and swear words, which provide a signal even when labels are scarce.
SEED_WORDS = (
    "asshole bastard bitch crap disgusting dumb fool fuck fucking hate idiot idiots imbecile jerk "
    "loser moron pathetic scum shit stupid trash ugly worthless"
).split()
# Second-person forms in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself you're u ur du dich dir dein deine tu toi vous votre tú usted eres"
).split()
# Maps leetspeak characters back to letters and removes separators.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*")

STEM_CHARS = 5
PROXIMITY_WORDS = 5

_EDGE_PUNCTUATION = string.punctuation + "¡¿«»‘’“”…"


class Lexicon(NamedTuple):
    """Learned terms, with one column of `weights` for each variant of the lexicon.

    A term is a word or a stem: the first `STEM_CHARS` characters of a longer word followed by `*`.
    """

    terms: pa.Array
    weights: np.ndarray


class _Tokens:
    """A tokenized batch of texts. Token properties are computed once per distinct spelling."""

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(texts, WHITESPACE_WORD_PATTERN, lower=False)
        encoded = words.values.cast(pa.string()).dictionary_encode()
        self.spellings = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.n_words = np.diff(words.bounds)
        self.rows = np.repeat(np.arange(len(texts)), self.n_words)

        normalized = pc.utf8_trim(pc.utf8_lower(self.spellings), _EDGE_PUNCTUATION)
        is_non_alpha = pc.invert(pc.utf8_is_alpha(normalized))
        candidates = normalized.filter(is_non_alpha)
        is_leet = pc.match_substring_regex(candidates, r"^\pL+([013457@$!*._]+\pL+)+$")
        self.obfuscated = pc.replace_with_mask(is_non_alpha, is_non_alpha, is_leet)
        decoded = [
            word.translate(LEETSPEAK_TABLE)
            for word in candidates.filter(is_leet).to_pylist()
        ]
        self.words = pc.replace_with_mask(
            normalized, self.obfuscated, pa.array(decoded, pa.string())
        )
        prefixes = pc.utf8_slice_codeunits(self.words, 0, STEM_CHARS)
        stems = pc.binary_join_element_wise(prefixes, "*", "")
        self.stems = pc.if_else(
            pc.greater(pc.utf8_length(self.words), STEM_CHARS), stems, ""
        )

    def each(self, per_spelling: pa.Array) -> np.ndarray:
        """Expand per-spelling values to one value per token."""
        return per_spelling.to_numpy(zero_copy_only=False)[self.codes]

    def among(self, words: Sequence[str]) -> np.ndarray:
        """Return a mask of the tokens whose normalized form is in `words`."""
        return self.each(pc.is_in(self.words, pa.array(words)))

    def total(self, per_token: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.bincount(self.rows, per_token, len(self.n_words))

    def rate(self, per_token: np.ndarray) -> np.ndarray:
        """Average per-token values for each text, returning 0 for texts with no tokens."""
        return self.total(per_token) / np.maximum(self.n_words, 1)


def distinct_terms(texts: pa.Array) -> pa.ListArray:
    """Return the distinct words and stems of each text, normalized as lexicon terms."""
    tokens = _Tokens(texts)
    terms = pa.concat_arrays([tokens.words, tokens.stems]).dictionary_encode()
    n_terms = max(len(terms.dictionary), 1)
    term_ids = terms.indices.to_numpy().reshape(2, -1)[:, tokens.codes]
    rows, term_ids = np.divmod(_distinct(tokens.rows * n_terms + term_ids), n_terms)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts))).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, terms.dictionary.take(term_ids))


def dense_features(
    texts: pa.Array, variants: np.ndarray, lexicon: Lexicon
) -> dict[str, np.ndarray]:
    """Compute all features for each text, using the lexicon variant given for it in `variants`."""
    tokens = _Tokens(texts)
    is_offensive = tokens.among(SEED_WORDS)
    features = {
        "seed_density": tokens.rate(is_offensive),
        "seed_count": tokens.total(is_offensive),
    }
    for name, terms in (("word", tokens.words), ("stem", tokens.stems)):
        term_ids = tokens.each(pc.index_in(terms, lexicon.terms).fill_null(-1))
        matched = np.flatnonzero(term_ids >= 0)
        weights = np.zeros(len(term_ids))
        weights[matched] = lexicon.weights[
            term_ids[matched], variants[tokens.rows[matched]]
        ]
        is_offensive = is_offensive | (weights > 0)
        features[f"{name}_density"] = tokens.rate(weights)
        top_sums = _sum_top_weights(
            tokens.rows[matched], term_ids[matched], weights[matched], len(texts)
        )
        features |= {f"{name}_top_{n}": sums for n, sums in enumerate(top_sums.T, 1)}

    is_second_person = tokens.among(SECOND_PERSON)
    punctuation_counts = pc.count_substring_regex(tokens.spellings, "[[:punct:]]")
    return features | {
        "second_person_rate": tokens.rate(is_second_person),
        "second_person_proximity": tokens.total(
            is_offensive * _proximity_scores(is_second_person, tokens.rows)
        ),
        "capitals_rate": tokens.rate(tokens.each(pc.utf8_is_upper(tokens.spellings))),
        "exclamation_rate": tokens.rate(
            tokens.each(pc.count_substring(tokens.spellings, "!"))
        ),
        "punctuation_rate": tokens.rate(tokens.each(punctuation_counts)),
        "obfuscation_rate": tokens.rate(tokens.each(tokens.obfuscated)),
        "log_words": np.log1p(tokens.n_words),
    }


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values, axis=None)
    return sorted_values[np.diff(sorted_values, prepend=-1) > 0]


def _sum_top_weights(
    rows: np.ndarray, term_ids: np.ndarray, weights: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return the summed weights of the top one, two and three distinct terms in each text."""
    order = np.lexsort((term_ids, -weights, rows))
    rows = rows[order]
    term_ids = term_ids[order]
    weights = weights[order]
    is_first = (np.diff(rows, prepend=-1) != 0) | (np.diff(term_ids, prepend=-1) != 0)
    rows, weights = rows[is_first], weights[is_first]
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    top_weights = np.zeros((n_rows, 3))
    top_weights[rows[ranks < 3], ranks[ranks < 3]] = weights[ranks < 3]
    return top_weights.cumsum(axis=1)


def _proximity_scores(is_target: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return each token's inverse distance to the nearest other target token in the same text.

    The score is 0 if there is none within `PROXIMITY_WORDS` tokens.
    """
    scores = np.zeros(len(is_target))
    positions = np.flatnonzero(is_target)
    for distance in range(PROXIMITY_WORDS, 0, -1):
        for shifted in (positions - distance, positions + distance):
            in_bounds = (shifted >= 0) & (shifted < len(rows))
            scores[
                shifted[in_bounds][
                    rows[shifted[in_bounds]] == rows[positions[in_bounds]]
                ]
            ] = (1 / distance)
    return scores
