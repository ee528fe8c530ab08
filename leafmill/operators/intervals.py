"""Compute the minimum active value at each point in time, for values with validity intervals."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Sentinel end value for an open-ended interval.
OPEN_END = 2**63 - 1


def min_over_intervals(
    intervals: DataFrame, key: str, value_cols: list[str]
) -> DataFrame:
    """Trim ``[start, end)`` intervals to the segments where their value is the minimum for their key.

    Adjacent segments with equal values are merged. A running minimum would not work, since it cannot evict a value
    whose interval has ended. Partial results can replace their input intervals, however, so the reduction runs both
    before and after the shuffle. Each key shuffles at most one interval per task and distinct timestamp.
    """

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            min_intervals = _compute_min_intervals(
                pa.concat_batches([*pending, batch]), key, value_cols
            )
            # Buffer the last key, since its rows may continue in the next batch.
            last_key_offset = pc.index(
                min_intervals[key], min_intervals[key][-1]
            ).as_py()
            yield min_intervals.slice(0, last_key_offset)
            pending = [min_intervals.slice(last_key_offset)]
        yield from pending

    pre_aggregated = intervals.sortWithinPartitions(key).mapInArrow(
        reduce_batches, intervals.schema
    )
    return (
        pre_aggregated.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(reduce_batches, intervals.schema)
    )


def _compute_min_intervals(
    batch: pa.RecordBatch, key: str, value_cols: list[str]
) -> pa.RecordBatch:
    batch = batch.sort_by([(name, "ascending") for name in (key, *value_cols)])
    num_rows = batch.num_rows

    def change_mask(name: str) -> np.ndarray:
        return np.r_[
            True,
            pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(
                zero_copy_only=False
            ),
        ]

    # An interval's rank is the index of the first row with its key and value, so equal values have equal ranks.
    is_group_start = np.logical_or.reduce(
        [change_mask(name) for name in (key, *value_cols)]
    )
    rank = np.maximum.accumulate(np.where(is_group_start, np.arange(num_rows), 0))

    # Coordinate compression: map each (key, timestamp) pair onto one axis, with a disjoint range per key.
    times, time_idx = np.unique(
        np.r_[batch["start"].to_numpy(), batch["end"].to_numpy()], return_inverse=True
    )
    axis, axis_idx = np.unique(
        np.tile(np.cumsum(change_mask(key)), 2) * len(times) + time_idx,
        return_inverse=True,
    )
    min_rank = _range_minimum(
        axis_idx[:num_rows], axis_idx[num_rows:], rank, size=len(axis), vacant=num_rows
    )

    boundaries = np.flatnonzero(np.diff(min_rank, prepend=num_rows))
    is_covered = min_rank[boundaries[:-1]] < num_rows
    result = batch.take(min_rank[boundaries[:-1]][is_covered])
    for name, positions in (("start", boundaries[:-1]), ("end", boundaries[1:])):
        idx = result.schema.get_field_index(name)
        result = result.set_column(
            idx,
            result.field(idx),
            pa.array(times[axis[positions[is_covered]] % len(times)]),
        )
    return result


def _range_minimum(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray, size: int, vacant: int
) -> np.ndarray:
    """Return the minimum value of the ``[start, end)`` ranges covering each position, or ``vacant`` if none do.

    Uses a reverse sparse table: each range is split into two overlapping blocks whose length is a power of two, and
    each block propagates its minimum to its two halves.
    """
    levels = np.log2(ends - starts).astype(np.int64)
    minimums = np.full(size, vacant)
    for level in range(levels.max(), -1, -1):
        mask, block_size = levels == level, 1 << level
        np.minimum.at(minimums, starts[mask], values[mask])
        np.minimum.at(minimums, ends[mask] - block_size, values[mask])
        if half := block_size // 2:
            minimums[half:] = np.minimum(minimums[half:], minimums[:-half])
    return minimums
