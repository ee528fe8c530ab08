"""Column expression for the Hilbert curve index of a grid cell (based on Hamilton, Compact Hilbert Indices, 2006)."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from leafmill.llm.columns import let

MAX_DIMENSIONS = 8


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of coordinates from 0 to ``2**bits - 1``. Cells with consecutive indices share a face.

    At each level, starting with the coarsest, the cell's corner of the current hypercube is transformed into the
    curve's reference frame, where corners are visited in Gray code order. This gives the next digit of the index and
    the frame of the next hypercube.
    """
    n_dims = len(coords)
    if not (1 <= n_dims <= MAX_DIMENSIONS and 1 <= bits <= 30 and n_dims * bits <= 62):
        raise ValueError(
            f"A curve takes 1 to {MAX_DIMENSIONS} dimensions of 1 to 30 bits each and 62 bits in all."
        )
    n_corners = 1 << n_dims
    corner_to_digit = F.lit(sorted(range(n_corners), key=_gray_code))
    digit_to_entry = F.lit(
        [_gray_code((digit - 1) // 2 * 2) if digit else 0 for digit in range(n_corners)]
    )
    digit_to_axis = F.lit(
        [
            _trailing_ones(digit - 1 + digit % 2) if digit else 0
            for digit in range(n_corners)
        ]
    )

    def rotate_left(corner: Column, n_bits: Column) -> Column:
        return _shift_right(corner * (n_corners + 1), n_dims - n_bits).bitwiseAND(
            n_corners - 1
        )

    def descend(state: Column, level: Column) -> Column:
        corner = reduce(
            operator.add,
            (
                _shift_right(coord, level).bitwiseAND(1) * (1 << axis)
                for axis, coord in enumerate(coords)
            ),
        )
        transformed_corner = rotate_left(
            corner.cast("int").bitwiseXOR(state.entry), n_dims - state.turn
        )
        return let(
            corner_to_digit[transformed_corner],
            lambda digit: F.struct(
                (state["index"] * n_corners + digit).alias("index"),
                state.entry.bitwiseXOR(
                    rotate_left(digit_to_entry[digit], state.turn)
                ).alias("entry"),
                ((state.turn + digit_to_axis[digit] + 1) % n_dims).alias("turn"),
            ),
        )

    initial_state = F.struct(
        F.lit(0).cast("bigint").alias("index"),
        F.lit(0).alias("entry"),
        F.lit(0).alias("turn"),
    )
    return F.aggregate(F.lit(list(reversed(range(bits)))), initial_state, descend)[
        "index"
    ]


def _gray_code(number: int) -> int:
    return number ^ (number >> 1)


def _trailing_ones(number: int) -> int:
    return (number ^ (number + 1)).bit_length() - 1


def _shift_right(value: Column, n_bits: Column) -> Column:
    return F.call_function("shiftright", value, n_bits)
