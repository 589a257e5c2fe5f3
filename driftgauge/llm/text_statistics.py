"""Language-independent document statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from driftgauge.llm.words import iter_text_chunks, get_bytes_and_offsets, split_words

_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "sentence_end_share": ".!?",
    "pause_share": ",;:",
    "symbol_share": "#$%&*+<=>@\\^_`{}~",
    "separator_share": "|/-[]()\"'",
    "line_break_share": "\n",
}

STATISTICS = (
    *_BYTE_CLASSES,
    "non_ascii_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "stutter_share",
    "short_word_share",
    "alphabetic_word_share",
    "log_word_length",
    "log_words",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of :data:`STATISTICS` per text. Null or empty texts produce all zeros.

    Shares are square-root transformed to stabilize their variance across short and long texts.
    """
    return np.concatenate(
        [
            np.empty((0, len(STATISTICS))),
            *map(_compute_statistics, iter_text_chunks(texts)),
        ]
    )


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    n_texts = len(texts)
    n_classes = len(_BYTE_CLASSES) + 2
    byte_to_class = np.full(256, n_classes - 1, np.int32)
    byte_to_class[128:] = n_classes - 2
    for class_id, characters in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(characters.encode())] = class_id
    data, offsets = get_bytes_and_offsets(texts)
    n_bytes = np.diff(offsets)
    bin_indices = (
        np.repeat(np.arange(n_texts) * n_classes, n_bytes) + byte_to_class[data]
    )
    class_counts = np.bincount(bin_indices, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )

    words = split_words(texts)
    row_indices = words.owners
    codes = words.codes
    n_words = np.maximum(words.counts, 1)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[codes]
    is_alphabetic = pc.utf8_is_alpha(words.vocabulary).to_numpy(zero_copy_only=False)[
        codes
    ]

    def average_per_word(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(indices, values, n_texts) / n_words

    vocab_size = max(len(words.vocabulary), 1)
    word_keys = row_indices * vocab_size + codes
    unique_keys, term_counts = np.unique(word_keys, return_counts=True)
    max_term_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_term_counts, unique_keys // vocab_size, term_counts)
    starts = words.window_starts(2)
    bigram_keys, bigram_counts = np.unique(
        word_keys[starts] * vocab_size + codes[starts + 1], return_counts=True
    )

    shares = np.column_stack(
        [
            class_counts[:, :-1] / np.maximum(n_bytes, 1)[:, None],
            np.maximum(max_term_counts - 1, 0) / n_words,
            average_per_word(unique_keys // vocab_size, term_counts - 1),
            average_per_word(bigram_keys // vocab_size**2, bigram_counts - 1),
            average_per_word(row_indices[starts], codes[starts] == codes[starts + 1]),
            average_per_word(row_indices, lengths <= 3),
            average_per_word(row_indices, is_alphabetic),
        ]
    )
    length_features = np.log1p(average_per_word(row_indices, lengths)), np.log1p(
        words.counts
    )
    return np.column_stack([np.sqrt(shares), *length_features])
