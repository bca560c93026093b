"""Vectorized extraction of dense features for the toxicity model."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself you're u ur
    du dich dir dein deine ihr euch euer
    tu te toi ton ta tes vous votre vos
    tú ti tus usted ustedes vosotros
""".split()

# Digits and symbols commonly substituted for letters.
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

STEM_LENGTHS = (4, 5, 6)
PROXIMITY_WINDOW_WORDS = 5

# Minimum weights for weak, medium and strong lexicon terms.
WEIGHT_THRESHOLDS = (0.2, 0.45, 0.75)

_EDGE_PUNCTUATION_PATTERN = r"^[^\pL\pN]+|[^\pL\pN]+$"
_REPEATED_LETTER_PATTERN = "|".join(
    letter * 3 for letter in "abcdefghijklmnopqrstuvwxyz"
)
_OBFUSCATION_PATTERN = rf"\pL[0-9@$*._-]+\pL|^[0-9]\pL\pL|{_REPEATED_LETTER_PATTERN}"
_DEOBFUSCATION_TABLE = str.maketrans(LEETSPEAK_MAP | dict.fromkeys("*._-"))


class Tokens:
    """Whitespace-tokenized texts, dictionary-encoded so each distinct token is processed once."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
        encoded = token_lists.flatten().dictionary_encode()
        self.counts = token_lists.value_lengths().to_numpy()
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)
        self.spelling_of = encoded.indices.to_numpy().astype(np.intp)
        self.spellings = encoded.dictionary

        lowered = pc.utf8_lower(self.spellings)
        has_symbols = pc.invert(pc.utf8_is_alnum(lowered))
        trimmed = pc.replace_substring_regex(
            lowered.filter(has_symbols), _EDGE_PUNCTUATION_PATTERN, ""
        )
        normalized = pc.replace_with_mask(lowered, has_symbols, trimmed)
        self.disguised = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
        deobfuscated = pa.array(
            map(_deobfuscate, normalized.filter(self.disguised).to_pylist()),
            normalized.type,
        )
        self.words = pc.replace_with_mask(normalized, self.disguised, deobfuscated)

    def terms(self) -> Iterator[pa.Array]:
        """Yield lexicon lookup terms per distinct token: the word, then stems ending in `*`."""
        yield self.words
        for length in STEM_LENGTHS:
            yield pc.utf8_replace_slice(self.words, length, 2**31, "*")

    def total(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum over each text's tokens, given one value per distinct token."""
        return self.per_text(
            np.add, np.asarray(vocab_values).astype(np.int32)[self.spelling_of]
        )

    def per_text(self, reduction: np.ufunc, token_values: np.ndarray) -> np.ndarray:
        """Reduce token values per text. An empty text has a single empty token."""
        return reduction.reduceat(token_values, np.cumsum(self.counts) - self.counts)


def features(
    texts: pa.Array, terms: pa.Array, weights: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute all features for non-null `texts`, given a lexicon's `terms` and `weights`."""
    tokens = Tokens(texts)
    padded_weights = np.append(weights, 0.0)
    word_weights, *weights_by_stem_length = (
        padded_weights[np.asarray(pc.index_in(lookup_terms, terms).fill_null(-1))]
        for lookup_terms in tokens.terms()
    )
    stem_weights = np.max(weights_by_stem_length, axis=0)
    return {
        "words": np.log(tokens.counts),
        **_lexicon_features(tokens, "word", word_weights),
        **_lexicon_features(tokens, "stem", stem_weights),
        **_second_person_features(
            tokens, np.maximum(word_weights, stem_weights) >= WEIGHT_THRESHOLDS[1]
        ),
        **_style_features(tokens),
    }


def _deobfuscate(word: str) -> str:
    return re.sub(r"(.)\1\1+", r"\1", word.translate(_DEOBFUSCATION_TABLE))


def _lexicon_features(
    tokens: Tokens, prefix: str, weights: np.ndarray
) -> dict[str, np.ndarray]:
    result = {
        f"{prefix}_strongest": tokens.per_text(np.maximum, weights[tokens.spelling_of])
    }
    for tier, threshold in enumerate(WEIGHT_THRESHOLDS):
        result[f"{prefix}_density_{tier}"] = (
            tokens.total(weights >= threshold) / tokens.counts
        )
    return result


def _second_person_features(
    tokens: Tokens, is_offensive: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the rate of second-person pronouns and their proximity to offensive words."""
    is_pronoun = np.asarray(pc.is_in(tokens.words, pa.array(SECOND_PERSON_PRONOUNS)))
    hits = np.flatnonzero(is_offensive[tokens.spelling_of])
    offsets = np.delete(
        np.arange(-PROXIMITY_WINDOW_WORDS, PROXIMITY_WINDOW_WORDS + 1),
        PROXIMITY_WINDOW_WORDS,
    )
    window_indices = np.clip(hits[:, None] + offsets, 0, len(tokens.text_of) - 1)
    same_text = tokens.text_of[window_indices] == tokens.text_of[hits, None]
    proximity = (
        (is_pronoun[tokens.spelling_of[window_indices]] & same_text) / np.abs(offsets)
    ).max(axis=1)
    return {
        "second_person_rate": tokens.total(is_pronoun) / tokens.counts,
        "second_person_proximity": np.bincount(
            tokens.text_of[hits], proximity, len(tokens.counts)
        ),
    }


def _style_features(tokens: Tokens) -> dict[str, np.ndarray]:
    vocab = tokens.spellings
    lengths = pc.utf8_length(tokens.spellings)
    char_counts = np.maximum(tokens.total(lengths), 1)
    needs_regex = ~np.asarray(pc.and_(pc.utf8_is_alpha(vocab), pc.utf8_is_lower(vocab)))

    def compute_match_rate(pattern: str) -> np.ndarray:
        matches = np.zeros(len(vocab), np.int32)
        matches[needs_regex] = pc.count_substring_regex(
            vocab.filter(needs_regex), pattern
        )
        return tokens.total(matches) / char_counts

    is_all_caps = pc.and_(pc.utf8_is_upper(vocab), pc.greater(lengths, 2))
    return {
        "capital_rate": compute_match_rate(r"\p{Lu}"),
        "shouted_rate": tokens.total(is_all_caps) / tokens.counts,
        "punctuation_rate": compute_match_rate(r"[\pP\pS]"),
        "exclamation_rate": compute_match_rate("[!?]"),
        "obfuscation_rate": tokens.total(tokens.disguised) / tokens.counts,
    }
