"""Benchmark decontamination: find documents that contain an exact or approximate match of a benchmark passage.

The benchmark is measured and split into blocks of bounded size. Each block's q-gram index is broadcast and the
documents are searched map-side, so they are never shuffled.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.llm.arrays import (
    RaggedArray,
    configure_arrow_batch_size,
    concat_ranges,
    slice_texts,
)
from leafmill.llm.columns import select_id_and_text
from leafmill.llm.qgrams import PassageIndex
from leafmill.sources.staging import measure

_LEAK_FIELDS = ("item_id", "passages", "edits", "start", "end")
_LEAKS = "array<struct<" + ", ".join(f"{name}: bigint" for name in _LEAK_FIELDS) + ">>"
_SPACE_CODE_POINT = ord(" ")


@dataclass(frozen=True)
class LeakSettings:
    """Leak detection settings. Text is lowercased and non-alphanumeric runs are collapsed to a space before matching.

    A leak is a match of an item's passage with at most ``error_rate`` edits per character. There are two passage types:

    - equal-length parts, as many as possible with at least ``passage_chars`` characters each, so a full copy within
      the error rate is always detected, however its edits are distributed;
    - sliding windows of ``passage_chars`` characters that start at most ``stride`` apart, so any excerpt of
      ``passage_chars + stride`` characters contains a full window.

    Items shorter than ``min_chars`` are ignored because they are too likely to match by chance. ``q`` and
    ``block_bytes`` (the total size of the passages searched for in one pass) only affect performance.
    """

    error_rate: float = 0.1
    passage_chars: int = 80
    stride: int = 20
    min_chars: int = 40
    q: int = 8
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not (
            1 <= self.q <= self.min_chars <= self.passage_chars <= 8000
            and 0 <= self.error_rate < 1 / self.q
        ):
            raise ValueError(
                "Keep 1 <= q <= min_chars <= passage_chars <= 8000, and error_rate below 1 / q."
            )
        if self.stride < 1:
            raise ValueError("The stride must be positive.")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return ``doc_id, item_id, passages, edits, start, end`` for each document span that leaks a benchmark item.

    The benchmark has columns ``item_id, text``. Each passage is matched to the document substring with the lowest edit
    distance, taking the first on ties. Overlapping matches of an item are merged into one span: ``passages`` is the
    number of matches and ``edits`` is their minimum exact edit distance. ``end`` is an exclusive character offset, and
    ``start`` is accurate to within the number of edits.

    Text is never truncated. Null or empty text in either table matches nothing, and an empty table produces no rows.
    Duplicate items count once, and items without an id are reported with a null ``item_id``. Documents are searched
    independently, so duplicate rows and null ids are preserved. Other columns are ignored.
    """
    texts = select_id_and_text(docs)
    block_results = (
        texts.select("doc_id", F.inline(leaks))
        for leaks in _iter_block_searches(benchmark, F.col("text"), settings)
    )
    return reduce(
        DataFrame.union,
        block_results,
        texts.limit(0).select("doc_id", F.inline(F.lit(None).cast(_LEAKS))),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` detects a leak, preserving all columns."""
    for leaks in _iter_block_searches(
        benchmark, F.col("text").cast("string"), settings
    ):
        docs = docs.filter(F.size(leaks) == 0)
    return docs


def _iter_block_searches(
    benchmark: DataFrame, text: Column, settings: LeakSettings
) -> Iterator[Column]:
    """Yield one array column per benchmark block, holding that block's leaks in ``text``."""
    configure_arrow_batch_size(benchmark.sparkSession)
    columns = F.col("item_id").cast("bigint"), F.col("text").cast("string")
    items = measure(
        benchmark.select(*columns)
        .filter(F.length("text") >= settings.min_chars)
        .distinct()
    )
    passage_bytes = items.size * (2 + settings.passage_chars // settings.stride)
    n_blocks = min(items.count, math.ceil(passage_bytes / settings.block_bytes))
    for block in range(n_blocks):
        block_items = items.rows.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        ).toArrow()
        passages, item_idx = _extract_passages(
            block_items["text"].combine_chunks(), settings
        )
        if len(item_idx):
            max_edits = np.floor(passages.lengths * settings.error_rate + 1e-9).astype(
                np.int64
            )
            labels = pa.record_batch(
                {
                    "item_id": block_items["item_id"].combine_chunks().take(item_idx),
                    "item": item_idx,
                }
            )
            yield _search_block(
                benchmark, PassageIndex(passages, max_edits, settings.q), labels, text
            )


def _search_block(
    benchmark: DataFrame, index: PassageIndex, labels: pa.RecordBatch, text: Column
) -> Column:
    # Unlike default broadcast pickling, cloudpickle includes the index's code, so executors don't need it installed.
    broadcast_tables = benchmark.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps((index, labels, _build_folding_table()))
    )

    @F.arrow_udf(_LEAKS)
    def find_leaks_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = cloudpickle.loads(broadcast_tables.value)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _find_batch_leaks(texts[start:end], *tables)
                    for start, end in slice_texts(texts)
                ]
            )

    return find_leaks_udf(text)


def _find_batch_leaks(
    texts: pa.Array,
    index: PassageIndex,
    labels: pa.RecordBatch,
    folding_table: np.ndarray,
) -> pa.Array:
    original = _to_code_points(texts)
    normalized, source_positions = _normalize_texts(original, folding_table)
    matches = np.stack(index.search(normalized))
    matches = matches[:, np.lexsort(matches[::-1])]
    text_idx, passage_idx, edits, end = matches[
        :, np.unique(matches[0] << 32 | matches[1], return_index=True)[1]
    ]

    start = np.maximum(
        end - index.passages.lengths[passage_idx], normalized.offsets[text_idx]
    )
    order, run_starts = _group_overlapping_spans(
        text_idx << 32 | labels["item"].to_numpy()[passage_idx], start, end
    )
    text_idx, passage_idx, start = (
        values[order[run_starts]] for values in (text_idx, passage_idx, start)
    )
    edits = np.minimum.reduceat(edits[order], run_starts)
    end = np.maximum.reduceat(end[order], run_starts)

    span = (
        source_positions[start] - original.offsets[text_idx],
        source_positions[end - 1] + 1 - original.offsets[text_idx],
    )
    columns = [
        labels["item_id"].take(passage_idx),
        np.diff(run_starts, append=len(order)),
        edits,
        *span,
    ]
    leaks = pa.StructArray.from_arrays(columns, _LEAK_FIELDS)
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)).astype(np.int32), leaks
    )


def _group_overlapping_spans(
    group: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort spans by group and start, and the sorted position where each overlapping run starts."""
    order = np.lexsort((start, group))
    # Shift each group past the end of the previous ones so a single running maximum works across all groups.
    shift = np.unique(group[order], return_inverse=True)[1] * (end.max(initial=0) + 1)
    running_max_end = np.maximum.accumulate(np.append(-1, end[order] + shift))
    return order, np.flatnonzero(start[order] + shift > running_max_end[:-1])


def _extract_passages(
    texts: pa.Array, settings: LeakSettings
) -> tuple[RaggedArray, np.ndarray]:
    """Return the items' normalized passages and the source row index of each passage."""
    items, _ = _normalize_texts(_to_code_points(texts), _build_folding_table())
    starts = items.offsets[:-1] + (
        items.values[items.offsets[:-1]] == _SPACE_CODE_POINT
    )
    lengths = (
        items.offsets[1:]
        - (items.values[items.offsets[1:] - 1] == _SPACE_CODE_POINT)
        - starts
    )
    item_idx, offsets, sizes = np.hstack(
        [_split_evenly(lengths, settings), _windows(lengths, settings)]
    )
    return (
        RaggedArray.of_lengths(
            items.values[concat_ranges(starts[item_idx] + offsets, sizes)], sizes
        ),
        item_idx,
    )


def _split_evenly(lengths: np.ndarray, settings: LeakSettings) -> np.ndarray:
    """Split items of the given lengths evenly and return each part's item index, start offset and length."""
    counts = np.where(
        lengths >= settings.min_chars,
        np.maximum(1, lengths // settings.passage_chars),
        0,
    )
    item_idx, part_idx = _expand_counts(counts)
    start, end = (
        lengths[item_idx] * (part_idx + step) // counts[item_idx] for step in (0, 1)
    )
    return np.stack([item_idx, start, end - start])


def _windows(lengths: np.ndarray, settings: LeakSettings) -> np.ndarray:
    """Like :func:`_split_evenly`, but for sliding windows spaced evenly across each item."""
    max_start = lengths - settings.passage_chars
    n_steps = -(-max_start // settings.stride)
    item_idx, window_idx = _expand_counts(np.where(max_start > 0, n_steps + 1, 0))
    return np.stack(
        [
            item_idx,
            max_start[item_idx] * window_idx // n_steps[item_idx],
            np.full_like(item_idx, settings.passage_chars),
        ]
    )


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(
        np.zeros_like(counts), counts
    )


@cache
def _build_folding_table() -> np.ndarray:
    """Build a lookup table that maps alphanumeric code points to lowercase and all others to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(char.lower()[0]) if char.isalnum() else _SPACE_CODE_POINT
            for char in characters
        ),
        np.uint32,
    )


def _to_code_points(texts: pa.Array) -> RaggedArray:
    strings = texts.fill_null("").to_pylist()
    return RaggedArray.of_lengths(
        np.frombuffer("".join(strings).encode("utf-32-le"), "<u4"),
        list(map(len, strings)),
    )


def _normalize_texts(
    texts: RaggedArray, folding_table: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Apply the folding table and collapse repeated spaces. Return the texts and each character's original position."""
    folded = folding_table.take(texts.values)
    keep_mask = np.ones(len(folded) + 1, bool)
    keep_mask[1:-1] = (folded[1:] != _SPACE_CODE_POINT) | (
        folded[:-1] != _SPACE_CODE_POINT
    )
    keep_mask[texts.offsets] = True
    source_positions = np.flatnonzero(keep_mask[:-1])
    return (
        RaggedArray(
            folded.take(source_positions),
            np.searchsorted(source_positions, texts.offsets),
        ),
        source_positions,
    )
