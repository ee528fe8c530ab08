"""Compressed serialisation of uint32 arrays, so thousands of integers can be shuffled as one binary value."""

import numpy as np
import zstandard

from leafmill.llm.arrays import RaggedArray

_CONTINUATION_BIT = 0x80


def pack_numbers(values: np.ndarray, level: int = 9) -> bytes:
    """Varint-encode and compress integers. Bytes are grouped into planes by significance to improve compression."""
    planes, remaining = [], values
    while len(remaining):
        has_more = remaining >= _CONTINUATION_BIT
        planes.append(
            (remaining.astype(np.uint8) & (_CONTINUATION_BIT - 1))
            | (has_more.view(np.uint8) << 7)
        )
        remaining = remaining[has_more] >> 7
    return len(values).to_bytes(4) + zstandard.compress(b"".join(planes), level)


def unpack_numbers(packed: bytes) -> np.ndarray:
    """Deserialise the output of :func:`pack_numbers`."""
    count = int.from_bytes(packed[:4])
    planes = np.frombuffer(zstandard.decompress(packed[4:]), np.uint8)
    plane, planes = np.split(planes, [count])
    values = (plane & (_CONTINUATION_BIT - 1)).astype(np.uint32)
    pending = np.flatnonzero(plane >= _CONTINUATION_BIT)
    shift = 7
    while len(pending):
        plane, planes = np.split(planes, [len(pending)])
        values[pending] |= (plane & (_CONTINUATION_BIT - 1)).astype(np.uint32) << shift
        pending = pending[plane >= _CONTINUATION_BIT]
        shift = shift + 7
    return values


def pack(array: RaggedArray, level: int = 9) -> bytes:
    """Serialise a ragged integer array, compressing its values at the given Zstandard level."""
    packed_lengths = pack_numbers(array.lengths, level=1)
    return (
        len(packed_lengths).to_bytes(4)
        + packed_lengths
        + pack_numbers(array.values, level)
    )


def unpack(packed: bytes, dtype: type = np.uint32) -> RaggedArray:
    """Deserialise the output of :func:`pack`."""
    values_start = 4 + int.from_bytes(packed[:4])
    return RaggedArray.of_lengths(
        unpack_numbers(packed[values_start:]).astype(dtype, copy=False),
        unpack_numbers(packed[4:values_start]),
    )
