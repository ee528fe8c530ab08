"""Vectorised operations on batches of texts and id lists within tasks, avoiding per-word or per-token Python loops."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Bytes of text processed at a time. Intermediate arrays are tens of times larger.
SLICE_BYTES = 2 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class RaggedArray(NamedTuple):
    """Lists stored contiguously: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | Sequence[int]
    ) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: Sequence[Sequence[int]]) -> RaggedArray:
        return cls.of_lengths(
            np.fromiter(chain.from_iterable(lists), np.uint32),
            [len(row) for row in lists],
        )

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> RaggedArray:
        """Create a zero-copy byte view of an Arrow string or binary array. Nulls become empty lists."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def concat(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        values, lengths = zip(*((array.values, array.lengths) for array in arrays))
        return cls.of_lengths(np.concatenate(values), np.concatenate(lengths))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the lists at the given indices, in that order."""
        indices = indices.astype(np.intp, copy=False)
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return RaggedArray.of_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def regroup(self, offsets: np.ndarray) -> RaggedArray:
        """Concatenate the lists in each range ``offsets[i]:offsets[i + 1]`` into a single list."""
        return RaggedArray(self.values, self.offsets[offsets])

    def enclosed(self, prefix: Sequence[int], suffix: Sequence[int]) -> RaggedArray:
        """Add a prefix and a suffix to every list."""
        added = np.array([*prefix, *suffix], self.values.dtype)
        bounds = np.stack([self.offsets[:-1], self.offsets[1:]], axis=1)
        indices = np.repeat(bounds, [len(prefix), len(suffix)], axis=1).ravel()
        return RaggedArray.of_lengths(
            np.insert(self.values, indices, np.tile(added, len(bounds))),
            self.lengths + len(added),
        )

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding the raw bytes of each list."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    def to_ids(self, packed: bool) -> pa.Array:
        """Convert to a token id column of the type given by :func:`ids_type`."""
        if packed:
            return RaggedArray(
                self.values.astype("<u4", copy=False), self.offsets
            ).to_binary()
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.astype(np.int32)
        )


def ids_type(packed: bool) -> str:
    """Return the Spark type for token ids: an int array, or binary of little-endian uint32 values if packed."""
    return "binary" if packed else "array<int>"


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    ends = np.cumsum(lengths, dtype=np.int64)
    positions = np.repeat(starts - ends + lengths, lengths)
    positions += np.arange(len(positions))
    return positions


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive ``(start, end)`` ranges of total size at most ``limit``. Oversized items get their own."""
    prefix_sums = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` ranges of texts totalling about ``limit`` bytes, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds up to about ``limit`` bytes of the given string or binary column."""
    for batch in batches:
        for start, end in slice_texts(batch[column], limit):
            yield batch.slice(start, end - start)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless already configured, since several copies of a batch are held in memory."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(4 * SLICE_BYTES))


def releasing_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a generator to release unused memory to the OS once it is exhausted.

    Python workers are reused across tasks, and the Arrow and libc allocators would each retain their peak allocation.
    """

    @wraps(task)
    def wrapper(*args: object, **kwargs: object) -> Iterator:
        yield from task(*args, **kwargs)
        pa.default_memory_pool().release_unused()
        if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
            malloc_trim(0)

    return wrapper


def split_texts(
    texts: RaggedArray, is_chunk_start: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each flagged byte. Returns the flattened chunks and each text's offset into them."""
    is_boundary = np.append(is_chunk_start, True)
    is_boundary[texts.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return RaggedArray(texts.values, bounds).to_binary(), np.searchsorted(
        bounds, texts.offsets
    )


class ChunkIndexer:
    """Assigns sequential ids to distinct chunks in first-seen order."""

    def __init__(self) -> None:
        self.chunks = pa.array([], pa.binary())

    def __len__(self) -> int:
        return len(self.chunks)

    def number(self, chunks: pa.Array) -> np.ndarray:
        n_indexed = len(self.chunks)
        encoded = pc.dictionary_encode(pa.concat_arrays([self.chunks, chunks]))
        self.chunks = encoded.dictionary
        return encoded.indices.to_numpy()[n_indexed:]
