"""Lloyd's k-means over a table's L2-normalised ``embedding`` column. Each iteration is one aggregation.

Centres have shape ``(n_subspaces, k, dim)``: each vector is split into subvectors that are clustered independently
in the same pass. Cell partitioning uses one subspace and product quantisation uses many. Unlike MLlib's k-means,
this accepts initial centres, which makes results independent of how the rows are partitioned.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.functions.matrices import sum_by_label, to_matrix, normalize_rows
from leafmill.learning.sums import sum_over_rows

# Rows fetched per requested seed, so that enough remain after deduplication.
_SEED_OVERSAMPLING = 2
_AFFINITY_BATCH_SIZE = 1 << 20


class IterationResult(NamedTuple):
    """The mean and size of each cluster, and the number of reassigned subvectors."""

    means: np.ndarray
    sizes: np.ndarray
    changed: int


def unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalize_rows(to_matrix(vectors))


def split_subvectors(vectors: np.ndarray, n_subspaces: int) -> np.ndarray:
    """Split vectors into equal-length subvectors, returning shape ``(n_subspaces, rows, dim)``."""
    return vectors.reshape(
        len(vectors), n_subspaces, vectors.shape[1] // n_subspaces
    ).swapaxes(0, 1)


def select_seeds(df: DataFrame, sort_key: Column, k: int) -> np.ndarray:
    """Select up to k distinct unit vectors as initial centres, in ``sort_key`` order."""
    seeds = unit_vectors(
        df.orderBy(sort_key)
        .select("embedding")
        .limit(k * _SEED_OVERSAMPLING)
        .toArrow()["embedding"]
    )
    return (
        seeds[np.sort(np.unique(seeds, axis=0, return_index=True)[1])[:k]]
        if len(seeds)
        else seeds
    )


def select_random_seeds(
    df: DataFrame, id_col: str, k: int, row_count: int
) -> np.ndarray:
    """Run :func:`select_seeds` over ``row_count`` rows in a deterministic pseudorandom order.

    Rows late in that order are filtered out during the scan. Otherwise, every task would send its own top rows to
    a single task.
    """
    sort_key = F.abs(F.xxhash64(id_col) / 2.0**63)
    return select_seeds(
        df.filter(sort_key * row_count <= 2 * _SEED_OVERSAMPLING * k + 100), sort_key, k
    )


def _quantize(values: np.ndarray, dtype: np.dtype) -> np.ndarray:
    step = 2.0 ** -((np.finfo(dtype).nmant - 1) // 2)
    return (np.rint(values / step) * step).astype(dtype)


def iter_affinities(
    vectors: np.ndarray, centres: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield ``(row_slice, affinity)`` for each batch of vectors. Nearer centres have higher affinity.

    Both inputs are quantised so that multiplication and addition are exact in the centres' dtype. Identical vectors
    therefore always get the same centre, regardless of the linear algebra library's summation order.
    """
    vectors = _quantize(vectors, centres.dtype)
    centres = _quantize(centres, centres.dtype)
    half_squared_norms = np.square(centres).sum(axis=1) / 2
    batch_size = max(64, _AFFINITY_BATCH_SIZE // len(centres))
    for start in range(0, len(vectors), batch_size):
        row_slice = slice(start, start + batch_size)
        dot_products = vectors[row_slice] @ centres.T
        yield row_slice, np.subtract(dot_products, half_squared_norms, out=dot_products)


def find_nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centre for each vector. ``centres`` has shape ``(k, dim)``."""
    return np.concatenate(
        [affinity.argmax(axis=1) for _, affinity in iter_affinities(vectors, centres)]
    )


def improve(
    df: DataFrame, centres: np.ndarray, prev_centres: np.ndarray | None = None
) -> IterationResult:
    """Run one iteration, counting reassignments against ``prev_centres``. Empty clusters keep their centre."""
    n_subspaces, k, dim = centres.shape
    broadcast_centres = df.sparkSession.sparkContext.broadcast((centres, prev_centres))

    def add_batch(batch: pa.RecordBatch, totals: np.ndarray) -> None:
        current, previous = broadcast_centres.value
        for subspace, subvecs in enumerate(
            split_subvectors(unit_vectors(batch["embedding"]), n_subspaces)
        ):
            labels = find_nearest_centres(subvecs, current[subspace])
            changed = labels != (
                labels
                if previous is None
                else find_nearest_centres(subvecs, previous[subspace])
            )
            sum_by_label(
                labels,
                np.column_stack([subvecs, np.ones(len(labels)), changed]),
                totals[subspace],
            )

    totals = sum_over_rows(df.select("embedding"), (n_subspaces, k, dim + 2), add_batch)
    broadcast_centres.destroy()
    sizes = totals[..., [dim]]
    means = np.where(sizes > 0, totals[..., :dim] / np.maximum(sizes, 1), centres)
    return IterationResult(
        means.astype(centres.dtype),
        sizes[..., 0].astype(np.int64),
        int(totals[..., -1].sum()),
    )
