"""Model-free text embeddings using signed feature hashing of tokens (Weinberger et al., 2009).

Tokenization runs in Spark. Only the aggregation into dense vectors runs in NumPy, per Arrow batch, because
doing it in SQL requires either shuffling every token or looping over all dimensions for each token.
"""

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from leafmill.functions.matrices import factorize_tokens, to_vectors, normalize_rows
from leafmill.functions.text import tokens
from leafmill.functions.vectors import DIMENSIONS

# Maps a text column to an array<float> column. Must return null for null text without doing any work.
Embedder = Callable[[Column], Column]

# Embedding size for text search, where hash collisions matter more than storage.
TEXT_DIMENSIONS = 256


def hashed_word_counts(
    token_lists: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Return signed counts, one row per text. A token's first 32 MD5 bits set its bucket and the next bit its sign."""
    encoded = factorize_tokens(token_lists)
    digests = b"".join(
        hashlib.md5(word.encode(), usedforsecurity=False).digest()
        for word in encoded.words.to_pylist()
    )
    hashes = np.frombuffer(digests, dtype=">u4").reshape(-1, 4).astype(np.int64)
    buckets = hashes[:, 0] % dimensions
    signs = 1.0 - 2.0 * (hashes[:, 1] >> 31)
    flat_indices = encoded.row * dimensions + buckets[encoded.word]
    counts = np.bincount(
        flat_indices,
        weights=signs[encoded.word],
        minlength=len(token_lists) * dimensions,
    )
    return counts.reshape(len(token_lists), dimensions)


def embed_tokens(words: Column, dimensions: int) -> Column:
    """Return L2-normalized hashed token counts. An empty array gives a zero vector, and null gives null."""

    @F.arrow_udf("array<float>")
    def embed(token_lists: pa.Array) -> pa.Array:
        vectors = normalize_rows(hashed_word_counts(token_lists, dimensions))
        return to_vectors(vectors.astype(np.float32), missing=token_lists.is_null())

    return embed(words)


def hashed_embedding(text: Column, dimensions: int = DIMENSIONS) -> Column:
    """Embed text by feature hashing, ignoring case, punctuation and word order. This is the default embedder."""
    return embed_tokens(tokens(text), dimensions)
