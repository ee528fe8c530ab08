"""Aggregation of fixed-size statistics over all rows of a table, the only distributed step in training each model."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from leafmill.functions.matrices import to_matrix, to_vectors

_CHUNK_SIZE = 2_048
_TASKS_PER_CORE = 4


def sum_over_rows(
    df: DataFrame,
    shape: tuple[int, ...],
    add_batch: Callable[[pa.RecordBatch, np.ndarray], None],
) -> np.ndarray:
    """Aggregate ``df`` into an array of the given shape, using ``add_batch`` to accumulate each batch in place.

    Each task computes partial sums, which Spark merges chunk by chunk so that only the final array is collected.
    The input is coalesced to at most a few tasks per core, so shuffle size scales with the cluster, not the data.
    """
    size = math.prod(shape)
    n_chunks = math.ceil(size / _CHUNK_SIZE)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros((n_chunks, _CHUNK_SIZE))
        for batch in batches:
            add_batch(batch, partial_sums.ravel()[:size].reshape(shape))
        nonzero_chunks = np.flatnonzero(partial_sums.any(axis=1))
        yield pa.record_batch(
            {"chunk": nonzero_chunks, "sums": to_vectors(partial_sums[nonzero_chunks])}
        )

    chunk_sums = (
        df.coalesce(_TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(sum_partition, "chunk bigint, sums array<double>")
        .groupBy("chunk")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
        .toArrow()
    )
    totals = np.zeros((n_chunks, _CHUNK_SIZE))
    if chunk_sums.num_rows:
        totals[chunk_sums["chunk"].to_numpy()] = to_matrix(chunk_sums["sums"])
    return totals.ravel()[:size].reshape(shape)
