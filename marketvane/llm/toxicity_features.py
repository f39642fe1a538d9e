"""Dense features for toxicity classification, computed from the text alone."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from marketvane.llm.arrays import to_byte_buffer, lookup_indices, iter_text_slices
from marketvane.llm.words import TokenizedTexts, split_on_punctuation, translate

# Common abusive English words by category. The learned lexicon covers other languages and slang.
WORD_LISTS = {
    "insult": (
        "clown creep cretin degenerate disgusting dumb fool freak idiot idiots imbecile jerk loser"
        " losers moron morons pathetic scum stupid trash ugly useless vermin worthless"
    ),
    "profanity": "arse ass asshole bastard bitch bullshit crap damn dick fuck fucking piss shit",
    "threat": "beat burn choke destroy die hang hate hurt kill murder punch shoot stab strangle",
}
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = "you your yours yourself u ur du dich dir dein deine euch tu toi vous votre tú usted vosotros"
# Maps the digits and symbols used in obfuscated words back to the letters they replace.
LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")

STEM_BYTES = (None, 6, 4)
SCORE_TIERS = (0.4, 0.55, 0.7, 0.85)
PROXIMITY_WINDOW_WORDS = 5
BURST_WINDOW_WORDS = 100
LOWER = 1
CAPITAL = 2
MASK = 3
OUTCRY = 4
PUNCTUATION = 5
BYTE_CLASS_TABLE = bytes(
    {
        **dict.fromkeys(string.punctuation, PUNCTUATION),
        **dict.fromkeys("!?", OUTCRY),
        **dict.fromkeys(string.digits + "@$*#", MASK),
        **dict.fromkeys(string.ascii_uppercase, CAPITAL),
        **dict.fromkeys(string.ascii_lowercase, LOWER),
    }.get(chr(byte), 0)
    for byte in range(256)
)


@dataclass(frozen=True)
class Lexicon:
    """Fingerprints of words and word prefixes, each with a toxicity strength from 0 to 1."""

    terms: np.ndarray
    strengths: np.ndarray


def extract_terms(words: TokenizedTexts) -> list[np.ndarray]:
    """Return every word's term hash for each length in `STEM_BYTES`, salted by that length."""
    return [
        words.fingerprints(size).view(np.int64) + (size or 0) for size in STEM_BYTES
    ]


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into words after normalizing leetspeak."""
    return split_on_punctuation(texts, LEETSPEAK_TABLE)


def build_feature_matrix(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of `extract_features` values per text. Requires at least one text."""
    batches = (
        extract_features(texts[row_slice], lexicon)
        for row_slice in iter_text_slices(texts)
    )
    return np.vstack([np.column_stack(list(features.values())) for features in batches])


def extract_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Return all features by name, with one value per text. An empty text gets all zeros."""
    return _word_features(tokenize_normalized(texts), lexicon) | _character_features(
        texts
    )


def _word_features(words: TokenizedTexts, lexicon: Lexicon) -> dict[str, np.ndarray]:
    def text_indices(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(words.bounds, positions, "right") - 1

    def density(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, words.bounds)) / np.maximum(
            words.counts, 1
        )

    def max_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(words.counts))
        np.maximum.at(result, text_indices(positions), values)
        return result

    def offset_by_text(positions: np.ndarray) -> np.ndarray:
        """Offset word positions by text index so that no window spans two texts."""
        return positions + (text_indices(positions) << 32)

    terms = extract_terms(words)
    builtin_words = tokenize_normalized(
        pa.array([SECOND_PERSON_PRONOUNS, *WORD_LISTS.values()])
    )
    term_idx = lookup_indices(terms[0], extract_terms(builtin_words)[0])
    builtin_hits = np.flatnonzero(term_idx >= 0)
    category = (
        np.searchsorted(builtin_words.bounds, term_idx[builtin_hits], "right") - 1
    )
    features = {
        name: density(builtin_hits[category == i])
        for i, name in enumerate(WORD_LISTS, 1)
    }

    abusive_hits = builtin_hits[category > 0]
    for size, stems in zip(STEM_BYTES, terms):
        term_idx = lookup_indices(stems, lexicon.terms)
        lexicon_hits = np.flatnonzero(term_idx >= 0)
        strength = lexicon.strengths[term_idx[lexicon_hits]]
        name = f"stem_{size}" if size else "word"
        features |= {
            f"{name}_above_{tier}": density(lexicon_hits[strength >= tier])
            for tier in SCORE_TIERS
        }
        features[f"strongest_{name}"] = max_per_text(lexicon_hits, strength)
        abusive_hits = np.union1d(
            abusive_hits, lexicon_hits[strength >= SCORE_TIERS[-2]]
        )

    abuse_pos = offset_by_text(abusive_hits)
    pronoun_pos = np.concatenate(
        [[-(2**60)], offset_by_text(builtin_hits[category == 0]), [2**60]]
    )
    next_idx = np.searchsorted(pronoun_pos, abuse_pos)
    distance = np.minimum(
        pronoun_pos[next_idx] - abuse_pos, abuse_pos - pronoun_pos[next_idx - 1]
    )
    burst_counts = np.searchsorted(
        abuse_pos, abuse_pos + BURST_WINDOW_WORDS
    ) - np.arange(len(abuse_pos))
    return features | {
        "abuse_burst": max_per_text(abusive_hits, burst_counts),
        "second_person": density(builtin_hits[category == 0]),
        "abuse_near_second_person": density(
            abusive_hits[distance <= PROXIMITY_WINDOW_WORDS]
        ),
        "second_person_closeness": max_per_text(
            abusive_hits, (distance < 2**31) / (1 + distance)
        ),
    }


def _character_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    byte_classes = translate(data, BYTE_CLASS_TABLE)
    special_pos = np.flatnonzero(byte_classes > LOWER)
    special_class = byte_classes[special_pos]

    def rate(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, offsets)) / np.maximum(
            np.diff(offsets), 1
        )

    def adjacent_classes(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the classes of the previous and next bytes, or 0 past a text boundary."""
        text_idx = np.searchsorted(offsets, positions, "right") - 1
        before = byte_classes[positions - 1] * (positions > offsets[text_idx])
        return before, byte_classes.take(positions + 1, mode="clip") * (
            positions + 1 < offsets[text_idx + 1]
        )

    upper_pos = special_pos[special_class == CAPITAL]
    symbol_pos = special_pos[(special_class == MASK) | (special_class == OUTCRY)]
    before, after = adjacent_classes(symbol_pos)
    within_word = np.isin(before, (LOWER, CAPITAL)) & np.isin(
        after, (LOWER, CAPITAL, MASK)
    )
    return {
        "capitals": rate(upper_pos),
        "shouting": rate(upper_pos[adjacent_classes(upper_pos)[0] == CAPITAL]),
        "outcries": rate(special_pos[special_class == OUTCRY]),
        "punctuation": rate(special_pos[special_class >= OUTCRY]),
        "obfuscation": rate(symbol_pos[within_word]),
    }
