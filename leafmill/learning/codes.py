"""Product quantisation of embeddings (Jégou, Douze and Schmid, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.functions.matrices import to_vectors
from leafmill.functions.vectors import DIMENSIONS, is_usable
from leafmill.learning.kmeans import (
    improve,
    find_nearest_centres,
    split_subvectors,
    select_seeds,
    unit_vectors,
)
from leafmill.sources.locations import Location

_CODEWORDS_PER_BYTE = 256


@dataclass(frozen=True)
class Codebook:
    """Codewords for each subspace (one per code byte), with shape ``(code_bytes, codewords, subvector_dim)``."""

    words: np.ndarray

    @classmethod
    def learn(
        cls,
        entries: DataFrame,
        code_bytes: int = 16,
        n_iter: int = 4,
        dimensions: int = DIMENSIONS,
    ) -> Codebook:
        """Train a codebook on the L2-normalised embeddings of all valid entries."""
        if dimensions % code_bytes:
            raise ValueError(
                f"{dimensions} positions can't be shared evenly among {code_bytes} bytes."
            )
        valid_entries = entries.filter(is_usable(F.col("embedding"), dimensions))
        seeds = select_seeds(
            valid_entries, F.xxhash64("search_id"), _CODEWORDS_PER_BYTE
        )
        codewords = split_subvectors(seeds, code_bytes).astype(np.float32)
        for _ in range(n_iter if codewords.size else 0):
            codewords = improve(valid_entries, codewords).means
        return cls(codewords)

    def save(self, location: Location) -> None:
        location.write_json({"words": self.words.tolist()})

    @classmethod
    def load(cls, location: Location) -> Codebook:
        return cls(np.array(location.read_json()["words"], dtype=np.float32))

    def encode(self, embedding: Column) -> Column:
        """Encode a valid embedding as a product quantisation code."""
        codewords = self.words

        @F.arrow_udf("binary")
        def encode(embeddings: pa.Array) -> pa.Array:
            subvecs = split_subvectors(unit_vectors(embeddings), len(codewords))
            codes = np.column_stack(
                [find_nearest_centres(*pair) for pair in zip(subvecs, codewords)]
            ).astype(np.uint8)
            return pa.array([code.tobytes() for code in codes], pa.binary())

        return encode(embedding)

    def decode(self, code: Column) -> Column:
        """Reconstruct the approximate vector from a code."""
        codewords = self.words

        @F.arrow_udf("array<float>")
        def decode(codes: pa.Array) -> pa.Array:
            indices = np.frombuffer(
                b"".join(codes.to_pylist()), dtype=np.uint8
            ).reshape(len(codes), len(codewords))
            return to_vectors(
                codewords[np.arange(len(codewords)), indices].reshape(len(codes), -1)
            )

        return decode(code)

    def compress(self, entries: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
        """Return valid entries with ``code``, its reconstruction ``restored`` and ``fidelity`` (cosine similarity)."""

        @F.arrow_udf("double")
        def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array((unit_vectors(left) * unit_vectors(right)).sum(axis=1))

        return (
            entries.filter(is_usable(F.col("embedding"), dimensions))
            .withColumn("code", self.encode(F.col("embedding")))
            .withColumn("restored", self.decode(F.col("code")))
            .withColumn("fidelity", cosine_similarity("restored", "embedding"))
        )
