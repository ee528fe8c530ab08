"""Canonical, length-limited Huffman codes for token ids, with vectorized encoding and decoding."""

from functools import cached_property

import numpy as np

# Decoding reads 32 bits from a byte boundary, up to 7 of which precede the code.
MAX_CODE_BITS = 24

_LENGTH_BITS = 5
_TOKEN_BATCH_SIZE = 1 << 16


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits`` using package-merge (Larmore and Hirschberg, 1990).

    Ids that never occur get length 0 and no code. If only one id occurs, it gets a one-bit code. When counts tie, the
    smaller id never gets the shorter code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids can't be coded in {max_bits} bits; up to {MAX_CODE_BITS} are supported."
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids].astype(np.uint64)

    # Each level merges the leaves with the packages (pairs) from the level below. Only its leaf mask is stored.
    leaf_masks, items = [], leaves[:0]
    for _ in range(max_bits):
        merged = np.concatenate([leaves, items[0:-1:2] + items[1::2]])
        order = np.argsort(merged, kind="stable")
        leaf_masks.append(order < len(leaves))
        items = merged[order]

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code, fully defined by its code lengths. Codes are assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.width = max(1, int(lengths.max(initial=0)))
        used_ids = np.flatnonzero(lengths)
        self._ordered = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        # Number of consecutive values that each code covers when padded to the full width.
        self._spans = 1 << (self.width - lengths[self._ordered].astype(np.int64))

    @cached_property
    def codes(self) -> np.ndarray:
        """The code for each id, left-aligned in 64 bits."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ordered] = (np.cumsum(self._spans) - self._spans).astype(
            np.uint64
        ) << (64 - self.width)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table that maps the next ``width`` bits to the first decoded id and its code length."""
        return np.repeat(
            ((self._ordered << _LENGTH_BITS) | self.lengths[self._ordered]).astype(
                np.uint32
            ),
            self._spans,
        )

    def encode(self, ids: np.ndarray, block_tokens: int) -> tuple[bytes, np.ndarray]:
        """Encode ids and return the packed bitstream (MSB first) and the starting bit offset of each block."""
        lengths = self.lengths.take(ids)
        if not lengths.all():
            raise ValueError(f"Id {ids[lengths.argmin()]} has no code.")
        offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        words = np.zeros(offsets[-1] // 32 + 2, np.uint32)
        for batch_start in range(0, len(ids), _TOKEN_BATCH_SIZE):
            batch = ids[batch_start : batch_start + _TOKEN_BATCH_SIZE]
            starts = offsets[batch_start : batch_start + len(batch)]
            # Codes that start in the same word don't overlap, so their sum is that word plus the overflow into the next.
            first_word = int(starts[0]) >> 5
            word_pairs = np.zeros((int(starts[-1]) >> 5) - first_word + 1, np.uint64)
            np.add.at(
                word_pairs,
                (starts >> 5) - first_word,
                self.codes.take(batch) >> (starts & 31).view(np.uint64),
            )
            words[first_word : first_word + len(word_pairs)] |= (
                word_pairs >> 32
            ).astype(np.uint32)
            words[
                first_word + 1 : first_word + len(word_pairs) + 1
            ] |= word_pairs.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            offsets[:-1:block_tokens],
        )

    def decode(
        self, bitstream: bytes, checkpoints: np.ndarray, block_tokens: int
    ) -> np.ndarray:
        """Decode the block at each checkpoint into a row of ids. Values past the end of a partial last block are garbage.

        Blocks are independent, so they are decoded in lockstep with one table lookup per id.
        """
        padded = bytes(bitstream) + bytes(4)
        windows = np.ndarray(len(bitstream) + 1, ">u4", padded, strides=1).astype(
            np.uint32
        )
        positions = checkpoints.astype(np.int64)
        entries = np.empty((block_tokens, len(positions)), np.uint32)
        for row in entries:
            lookahead = windows.take(positions >> 3, mode="clip") << (
                positions & 7
            ).astype(np.uint32)
            self._table.take(lookahead >> (32 - self.width), mode="clip", out=row)
            positions += row & ((1 << _LENGTH_BITS) - 1)
        entries >>= _LENGTH_BITS
        return entries.T
