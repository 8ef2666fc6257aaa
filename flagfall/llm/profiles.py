"""Vectorized feature extraction for the quality classifier, one block of texts at a time.

Unlike the rule-based filter's statistics, these features describe byte and word distributions, so the two filters
have different failure modes.
"""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flagfall.llm.blocks import split_words, to_string_list, segment_sums

# Each of these features is the fraction of a text's bytes that belong to the class.
_BYTE_CLASSES = {
    "lower_case": ascii_lowercase.encode(),
    "upper_case": ascii_uppercase.encode(),
    "vowels": b"aeiouAEIOU",
    "digits": digits.encode(),
    "line_breaks": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(128, 256)),
}

PROFILE_FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "words",
    "mean_word_length",
    "short_words",
    "long_words",
    "commonest_word",
    "distinct_words",
    "distinct_pairs",
    "distinct_fours",
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_profiles(texts: pa.Array) -> np.ndarray:
    """Compute one row of `PROFILE_FEATURES` per text, without truncation. Empty texts produce all zeros."""
    return np.column_stack([*_byte_statistics(texts), *_word_statistics(texts)])


def _byte_statistics(texts: pa.Array) -> list[np.ndarray]:
    encoded = to_string_list(texts.cast(pa.binary()))
    counts = np.stack(
        [np.bincount(np.frombuffer(data, np.uint8), minlength=256) for data in encoded]
    )
    sizes = np.maximum(counts.sum(axis=1), 1)
    entropy = (
        np.log2(sizes) - (counts * np.log2(np.maximum(counts, 1))).sum(axis=1) / sizes
    )
    return [
        *(
            counts[:, list(byte_class)].sum(axis=1) / sizes
            for byte_class in _BYTE_CLASSES.values()
        ),
        entropy,
    ]


def _word_statistics(texts: pa.Array) -> list[np.ndarray]:
    vocabulary, word_ids, offsets = split_words(texts)
    n_words = np.diff(offsets)
    lengths = pc.utf8_length(vocabulary).to_numpy()[word_ids]
    totals = [
        segment_sums(values, offsets)
        for values in (lengths, (lengths > 1) & (lengths < 4), lengths > 15)
    ]

    # Identical n-grams have identical hashes, so sorting within a text makes duplicates adjacent.
    unigrams = word_ids.astype(np.uint64)
    bigrams = unigrams[:-1] << 32 | unigrams[1:]
    fourgrams = bigrams[:-2] * _HASH_MULTIPLIER + bigrams[2:]
    diversity = np.zeros((4, len(texts)))
    for text_idx, (start, end) in enumerate(
        zip(offsets.tolist(), offsets[1:].tolist())
    ):
        if start < end:
            word_counts = np.unique(unigrams[start:end], return_counts=True)[1]
            diversity[:2, text_idx] = word_counts.max(), len(word_counts)
            for row, ngrams, n in ((2, bigrams, 2), (3, fourgrams, 4)):
                sorted_ngrams = np.sort(ngrams[start : max(start, end - n + 1)])
                diversity[row, text_idx] = (
                    end
                    - start
                    - np.count_nonzero(sorted_ngrams[1:] == sorted_ngrams[:-1])
                )
    return [
        n_words,
        *(total / np.maximum(n_words, 1) for total in (*totals, *diversity)),
    ]
