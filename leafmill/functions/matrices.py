"""Conversions between Arrow list columns and NumPy matrices, for code that runs on executors."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a float64 matrix with one row per vector. Vectors must be non-null and of equal length."""
    values = _combine_chunks(vectors).flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(
        len(vectors), len(values) // max(len(vectors), 1)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))
    return matrix / np.where(norms > 0, norms, 1)


def to_vectors(matrix: np.ndarray, missing: pa.Array | None = None) -> pa.ListArray:
    """Convert each matrix row to an Arrow list, or to null where ``missing`` is true."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=missing)


class TokenOccurrences(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts: occurrence ``i`` is ``words[word[i]]`` in text ``row[i]``."""

    row: np.ndarray
    word: np.ndarray
    words: pa.Array


def factorize_tokens(token_lists: pa.Array | pa.ChunkedArray) -> TokenOccurrences:
    """Dictionary-encode a batch so that each distinct token is processed once. Null lists are treated as empty."""
    token_lists = _combine_chunks(token_lists)
    encoded = token_lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(token_lists).fill_null(0).to_numpy()
    return TokenOccurrences(
        np.repeat(np.arange(len(lengths)), lengths),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def lookup_tokens(
    token_lists: pa.Array | pa.ChunkedArray, vocabulary: pa.Array
) -> TokenOccurrences:
    """Map tokens to their vocabulary indices, dropping out-of-vocabulary tokens."""
    encoded = factorize_tokens(token_lists)
    token_ids = (
        pc.index_in(encoded.words, value_set=vocabulary)
        .fill_null(-1)
        .to_numpy()[encoded.word]
    )
    return TokenOccurrences(
        encoded.row[token_ids >= 0], token_ids[token_ids >= 0], vocabulary
    )


def sum_by_label(
    labels: np.ndarray, rows: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Add each ``rows[i]`` to ``totals[labels[i]]`` in place and return ``totals``."""
    for dim in range(rows.shape[1]):
        totals[:, dim] += np.bincount(
            labels, weights=rows[:, dim], minlength=len(totals)
        )
    return totals


def positions_in_runs(labels: np.ndarray) -> np.ndarray:
    """Return each label's zero-based position within its run of consecutive equal labels."""
    indices = np.arange(len(labels))
    return indices - np.maximum.accumulate(
        np.where(labels != np.roll(labels, 1), indices, 0)
    )
