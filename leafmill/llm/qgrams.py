"""Approximate passage matching within an edit budget: a q-gram filter over diagonal bands, then banded alignment.

By the q-gram lemma (Jokinen and Ukkonen, 1991), a text that contains a passage of ``m`` characters with at most ``k``
edits shares at least ``m + 1 - q * (k + 1)`` of its q-grams. They lie on at most ``k + 1`` adjacent diagonals, so
counting them in overlapping diagonal bands (Rasmussen, Stoye and Myers, 2006) prunes nearly all candidates with no
false negatives.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from leafmill.llm.arrays import RaggedArray

_WINDOW_CHARS = 1 << 18
_HITS_AT_ONCE = 1 << 21
_BAND_BATCH_SIZE = 4096
_PRUNING_INTERVAL = 8
_SENTINEL_CODE_POINT = 0xFFFFFFFF


class Matches(NamedTuple):
    """Each match's text index, passage index, edit distance and end offset in the concatenated texts."""

    text: np.ndarray
    passage: np.ndarray
    edits: np.ndarray
    end: np.ndarray


class PassageIndex:
    """Q-gram hash index over passages, each a list of code points with its own edit budget."""

    def __init__(self, passages: RaggedArray, budgets: np.ndarray, q: int):
        self.passages = passages
        self.budgets = budgets
        self.q = q
        self.needed = passages.lengths + 1 - q * (budgets + 1)
        if (self.needed < 1).any():
            raise ValueError(
                "The edit budget leaves no q-gram that a match is sure to have. Use a smaller q."
            )
        # A band spans two adjacent bins of diagonals. The bin width is the largest edit budget.
        self._bin = max(1, int(budgets.max()))
        self._longest = int(passages.lengths.max())

        passage_ids = np.repeat(np.arange(len(budgets)), passages.lengths)
        positions = np.arange(len(passage_ids)) - passages.offsets[passage_ids]
        starts = np.flatnonzero(positions + q <= passages.lengths[passage_ids])
        self._slot_bits = min(len(starts).bit_length() + 4, 23)
        slots = self._slots(passages.values)[starts]
        order = starts[np.argsort(slots)]
        self._postings = RaggedArray.of_lengths(
            (passage_ids[order] << 32) + (self._longest - positions[order]),
            np.bincount(slots, minlength=1 << self._slot_bits),
        )
        self._occupied = self._postings.lengths > 0

    def search(self, texts: RaggedArray) -> Matches:
        """Find all passages that occur in the texts within their edit budget. A (text, passage) pair may repeat."""
        matches = [np.empty((4, 0), np.int64)]
        bands = np.unique(
            np.hstack(
                [np.empty((3, 0), np.int64), *self._filter(texts, 0, len(texts.values))]
            ),
            axis=1,
        )
        for batch_start in range(0, bands.shape[1], _BAND_BATCH_SIZE):
            text, passage, diagonal = bands[
                :, batch_start : batch_start + _BAND_BATCH_SIZE
            ]
            edits, end = self._align(texts, text, passage, diagonal)
            matches.append(
                np.stack([text, passage, edits, end])[:, edits <= self.budgets[passage]]
            )
        return Matches(*np.hstack(matches))

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position to a table slot. Collisions can only increase the hit counts."""
        count = max(0, len(code_points) - self.q + 1)
        hashes = np.zeros(count, np.uint32)
        for offset in range(self.q):
            hashes += code_points[offset : offset + count]
            hashes *= 0x9E3779B1
        return hashes >> (32 - self._slot_bits)

    def _filter(self, texts: RaggedArray, start: int, end: int) -> Iterator[np.ndarray]:
        """Yield the text, passage and lowest diagonal of bands with enough hits, for matches starting in the range."""
        overlap = self._longest + self._bin
        if end - start <= _WINDOW_CHARS:
            slots = self._slots(texts.values[start : end + overlap])
            positions = np.flatnonzero(self._occupied.take(slots))
            slots = slots.take(positions).astype(np.intp)
            hit_count = (
                self._postings.offsets.take(slots + 1)
                - self._postings.offsets.take(slots)
            ).sum()
            if hit_count <= _HITS_AT_ONCE or end - start <= overlap:
                yield self._full_bands(
                    texts, start, positions, self._postings.take(slots)
                )
                return
        middle = (start + end) // 2
        yield from self._filter(texts, start, middle)
        yield from self._filter(texts, middle, end)

    def _full_bands(
        self, texts: RaggedArray, start: int, positions: np.ndarray, hits: RaggedArray
    ) -> np.ndarray:
        positions = np.repeat(positions, hits.lengths)
        diagonals = (hits.values + positions).astype(np.uint32)
        bins = (hits.values & (-1 << 32)) | (diagonals // self._bin)
        unique_bins, counts = np.unique(bins, return_counts=True)
        counts[:-1] += counts[1:] * (np.diff(unique_bins) == 1)
        candidates = unique_bins[counts >= self.needed[unique_bins >> 32]]

        # A band may span several texts, so verify it against each text that has a hit in it.
        bin_mask = np.zeros(int(diagonals.max(initial=0)) // self._bin + 2, bool)
        bin_mask[candidates.astype(np.uint32)] = bin_mask[
            candidates.astype(np.uint32) + 1
        ] = True
        hit_idx = np.flatnonzero(bin_mask.take(bins.astype(np.uint32)))
        bands = np.concatenate([bins[hit_idx], bins[hit_idx] - 1])
        hit_offsets = np.tile(positions[hit_idx] + start, 2)
        is_candidate = np.isin(bands, candidates)
        bands = bands[is_candidate]
        text = np.searchsorted(texts.offsets, hit_offsets[is_candidate], "right") - 1
        pairs = np.unique(np.searchsorted(candidates, bands) << 32 | text)
        bands = candidates[pairs >> 32]
        text = pairs & 0xFFFFFFFF
        return np.stack(
            [
                text,
                bands >> 32,
                (bands & 0xFFFFFFFF) * self._bin - self._longest + start,
            ]
        )

    def _align(
        self,
        texts: RaggedArray,
        text: np.ndarray,
        passage: np.ndarray,
        diagonal: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum edit distance and match end offset for each band, padded by one bin on either side.

        A band's minimum cost never decreases, so it is pruned once that cost exceeds the budget (Ukkonen, 1985). Such
        bands report an edit distance greater than any budget.
        """
        width = 4 * self._bin
        min_diagonal = diagonal - self._bin
        positions = min_diagonal + np.arange(self._longest + width)[:, None]
        in_bounds = (positions >= texts.offsets[text]) & (
            positions < texts.offsets[text + 1]
        )
        chars = np.where(
            in_bounds, texts.values.take(positions, mode="clip"), _SENTINEL_CODE_POINT
        )
        lengths = self.passages.lengths[passage]
        starts = self.passages.offsets[passage]
        budgets = self.budgets[passage]

        # One row per diagonal and one column per active band. A match may begin anywhere, so all costs start at zero.
        costs, bands = np.zeros((width, len(text)), np.int16), np.arange(len(text))
        final_costs = np.full_like(costs, self._bin + 1)
        for row in range(lengths.max()):
            if row and row % _PRUNING_INTERVAL == 0:
                is_active = (lengths[bands] > row) & (
                    costs.min(axis=0) <= budgets[bands]
                )
                if not is_active.any():
                    break
                bands, costs, chars = (
                    values.compress(is_active, axis=-1)
                    for values in (bands, costs, chars)
                )
            best = costs + (
                chars[row : row + width]
                != self.passages.values.take(starts[bands] + row, mode="clip")
            )
            np.minimum(best[:-1], costs[1:] + 1, out=best[:-1])
            for gap in (1 << power for power in range(self._bin.bit_length())):
                np.minimum(best[gap:], best[:-gap] + gap, out=best[gap:])
            costs, is_finished = best, lengths[bands] == row + 1
            final_costs[:, bands[is_finished]] = costs[:, is_finished]
        end = np.minimum(
            min_diagonal + final_costs.argmin(axis=0) + lengths, texts.offsets[text + 1]
        )
        return final_costs.min(axis=0), end
