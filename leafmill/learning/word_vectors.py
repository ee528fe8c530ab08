"""Text embeddings trained on the passages using latent semantic analysis.

Words that co-occur in passages get similar vectors, and a text is embedded by summing its word vectors. The vectors
span the leading singular subspace of the degree-normalised passage-word matrix (Dhillon, 2001), computed by subspace
iteration (Halko, Martinsson and Tropp, 2011) with one pass over the passages per iteration.

Feature hashing (Weinberger et al., 2009) maps words to a fixed number of buckets, which bounds the model size
without dropping any words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafmill.functions.matrices import (
    lookup_tokens,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from leafmill.functions.text import tokens
from leafmill.functions.vectors import DIMENSIONS
from leafmill.learning.sums import sum_over_rows
from leafmill.sources.locations import Location
from leafmill.sources.staging import materialize

# At 64 dimensions, a full table with this many buckets takes 64 MB.
HASH_BUCKETS = 1 << 18

_SHAPE_FILE = "_shape.json"


@dataclass(frozen=True)
class WordVectors:
    """The hash bucket count (``slots``), the occupied buckets (``used``), and one vector per occupied bucket."""

    slots: int
    used: pa.Array
    vectors: np.ndarray

    @classmethod
    def learn(
        cls,
        passages: DataFrame,
        dimensions: int = DIMENSIONS,
        slots: int = HASH_BUCKETS,
    ) -> WordVectors:
        """Train on the ``text`` column of all passages."""
        return cls.from_slots(passages, _slots(F.col("text"), slots), slots, dimensions)

    @classmethod
    def from_slots(
        cls,
        passages: DataFrame,
        bucket_ids: Column,
        slots: int,
        dimensions: int = DIMENSIONS,
        n_iter: int = 2,
    ) -> WordVectors:
        """Train on an array column of each passage's hash bucket ids, all less than ``slots``."""
        # Materialize so that texts are tokenized only once and no pass needs a second Python worker for the tokenizer.
        bags = materialize(passages.select(F.array_distinct(bucket_ids).alias("bag")))
        doc_freqs = (
            bags.select(F.explode("bag").alias("slot"))
            .groupBy("slot")
            .count()
            .toArrow()
            .sort_by("slot")
        )
        used_buckets = doc_freqs["slot"].combine_chunks()
        weight = doc_freqs["count"].to_numpy()[:, None] ** -0.5

        basis = np.random.default_rng(0).standard_normal(
            (len(used_buckets), dimensions)
        )
        for _ in range(n_iter if len(used_buckets) else 0):
            orthonormal_basis, _ = np.linalg.qr(
                weight * _sum_context_vectors(bags, used_buckets, weight * basis)
            )
            basis = np.pad(
                orthonormal_basis,
                ((0, 0), (0, dimensions - orthonormal_basis.shape[1])),
            )
        return cls(slots, used_buckets, (weight * basis).astype(np.float32))

    def save(self, location: Location) -> None:
        """Write the model as a Parquet table of ``slot, vector``, with its shape in a JSON sidecar file."""
        table = pa.table({"slot": self.used, "vector": to_vectors(self.vectors)})
        location.spark.createDataFrame(table).write.parquet(location.path)
        (location / _SHAPE_FILE).write_json(
            {"slots": self.slots, "dimensions": self.vectors.shape[1]}
        )

    @classmethod
    def load(cls, location: Location) -> WordVectors:
        table = location.spark.read.parquet(location.path).toArrow()
        shape = (location / _SHAPE_FILE).read_json()
        vectors = to_matrix(table["vector"]).reshape(-1, shape["dimensions"])
        return cls(
            shape["slots"], table["slot"].combine_chunks(), vectors.astype(np.float32)
        )

    def embed(self, text: Column) -> Column:
        """Embed text as a unit vector. Returns zeros if all words are out of vocabulary, and null for null input."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(
            (self.used, np.asfortranarray(self.vectors))
        )

        @F.arrow_udf("array<float>")
        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary, vectors = broadcast_model.value
            for bags in batches:
                matches = lookup_tokens(bags, vocabulary)
                sums = _sparse_matmul(vectors, matches.word, matches.row, len(bags))
                yield to_vectors(
                    normalize_rows(sums).astype(np.float32), missing=bags.is_null()
                )

        return embed(F.array_distinct(_slots(text, self.slots)))


def _slots(text: Column, slots: int) -> Column:
    return F.transform(
        tokens(text), lambda word: F.pmod(F.xxhash64(word), F.lit(slots)).cast("int")
    )


def _sparse_matmul(
    values: np.ndarray, sources: np.ndarray, targets: np.ndarray, n_rows: int
) -> np.ndarray:
    """Compute a sparse matrix product by adding each ``values[sources[i]]`` to output row ``targets[i]``."""
    return np.array(
        [
            np.bincount(targets, weights=column[sources], minlength=n_rows)
            for column in values.T
        ]
    ).T


def _sum_context_vectors(
    bags: DataFrame, vocabulary: pa.Array, vectors: np.ndarray
) -> np.ndarray:
    """For each word, sum the word vectors of all passages containing it, scaling each passage by 1/sqrt(length)."""
    broadcast_model = bags.sparkSession.sparkContext.broadcast(
        (vocabulary, np.asfortranarray(vectors, dtype=np.float32))
    )

    def add_batch(batch: pa.RecordBatch, totals: np.ndarray) -> None:
        known_words, embeddings = broadcast_model.value
        matches = lookup_tokens(batch["bag"], known_words)
        lengths = np.bincount(matches.row, minlength=batch.num_rows)[:, None]
        contexts = _sparse_matmul(
            embeddings, matches.word, matches.row, batch.num_rows
        ) / np.sqrt(np.maximum(lengths, 1))
        word_ids, inverse = np.unique(matches.word, return_inverse=True)
        totals[word_ids] += _sparse_matmul(
            contexts, matches.row, inverse, len(word_ids)
        )

    totals = sum_over_rows(bags, vectors.shape, add_batch)
    broadcast_model.destroy()
    return totals
