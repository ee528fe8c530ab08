"""Hashed word features for linear text classifiers."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leafmill.llm.arrays import SLICE_BYTES, RaggedArray, slice_texts
from leafmill.llm.logistic import SparseMatrix

FEATURE_BITS = 22

# Smoothing term added to each text's word count, so that a single word can't dominate a very short text.
_PRIOR_WORDS = 50

# Prefixes of these byte lengths are hashed in addition to whole words, so that inflected forms share features.
_STEM_BYTE_LENGTHS = (4, 5, 6)
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def extract_word_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> SparseMatrix:
    """Return one row per text with the square root of the frequency of each word, stem and punctuation sequence.

    Features are case-insensitive. ``feature_mask`` is a boolean mask over all features that selects which to keep.
    """
    parts = [(np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.float32))]
    for start, end in slice_texts(texts, SLICE_BYTES // 2):
        features, n_words = _hash_words(texts[start:end])
        cells = (
            np.repeat(np.arange(end - start) << FEATURE_BITS, n_words)[:, None]
            | features
        )
        cells, counts = np.unique(
            cells if feature_mask is None else cells[feature_mask.take(features)],
            return_counts=True,
        )
        rows, columns = np.divmod(cells, 1 << FEATURE_BITS)
        values = np.sqrt(counts / (n_words[rows] + _PRIOR_WORDS))
        parts.append(
            (
                (rows + start).astype(np.int32),
                columns.astype(np.int32),
                values.astype(np.float32),
            )
        )
    return SparseMatrix(
        *map(np.concatenate, zip(*parts)), (len(texts), 1 << FEATURE_BITS)
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of feature indices per word, and the word count of each text."""
    separated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    content = RaggedArray.of_bytes(pc.utf8_lower(separated))
    data = content.values
    in_word = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    lengths = ends - starts

    # Identify each word by its first eight bytes, its last eight bytes and its length.
    byte_windows = np.ndarray(
        len(data) + 1, "<u8", data.tobytes() + bytes(8), strides=1
    )
    masks = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
    mask = masks.take(np.minimum(lengths, 8))
    prefix = byte_windows[starts] & mask
    suffix = byte_windows[starts + np.maximum(lengths - 8, 0)] & mask
    word_key = prefix + (suffix + lengths.view(np.uint64)) * _HASH_MULTIPLIERS[1]
    # Trailing punctuation and repetition of the previous word are signals of shouting and spam.
    first_word_indices = np.searchsorted(starts, content.offsets)
    gaps = (
        np.minimum(
            np.append(starts, len(data))[1:],
            np.repeat(content.offsets[1:], np.diff(first_word_indices)),
        )
        - ends
    )
    is_repeat = np.append(word_key == np.roll(word_key, 1), False)
    is_repeat[first_word_indices] = False
    style_key = (byte_windows[ends] & masks.take(np.minimum(gaps, 3))) * 2 + is_repeat[
        :-1
    ]
    keys = [
        word_key,
        style_key,
        *(prefix & masks[n_bytes] for n_bytes in _STEM_BYTE_LENGTHS),
    ]

    features = np.empty((len(starts), len(keys)), np.int32)
    for feature_type, key in enumerate(keys):
        mixed = (key + np.uint64(feature_type << 60)) * _HASH_MULTIPLIERS[0]
        features[:, feature_type] = (
            (mixed ^ (mixed >> 32)) * _HASH_MULTIPLIERS[1]
        ) >> (64 - FEATURE_BITS)
    return features, np.diff(first_word_indices)
