"""What a task does with its block of queries: choose their cells, and score the entries of those.

The stored cells and entries are read a batch at a time, and only from the row groups that some query visits. A query's
best matches so far stay in the task, so nothing is shuffled or written for a visit.
"""

from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from leafmill.functions.matrices import positions_in_runs
from leafmill.learning.kmeans import unit_vectors
from leafmill.search.matching import (
    MAX_SCORES_PER_BATCH,
    SCORE_SCALE,
    Ranking,
    quantize_scores,
)
from leafmill.sources.folders import open_file

_ROWS_PER_BATCH = 8_192


class Stored(NamedTuple):
    """Some columns of a Parquet table, named so that a task can read them."""

    files: list[str]
    columns: list[str]

    @classmethod
    def of(cls, table: DataFrame) -> "Stored":
        return cls(sorted(map(unquote, table.inputFiles())), table.columns)

    def rows(self, key: str, wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The rows whose key is among the wanted, which are sorted."""

        def any_wanted(
            least: np.ndarray | int, greatest: np.ndarray | int
        ) -> np.ndarray:
            return np.searchsorted(wanted, least) < np.searchsorted(
                wanted, greatest, "right"
            )

        for location in self.files:
            with open_file(location) as source:
                file = pq.ParquetFile(source)
                column = [part.path for part in file.schema].index(key)
                spans = [
                    file.metadata.row_group(at).column(column).statistics
                    for at in range(file.num_row_groups)
                ]
                for group in (
                    at
                    for at, span in enumerate(spans)
                    if span is None or any_wanted(span.min, span.max)
                ):
                    for batch in file.iter_batches(
                        _ROWS_PER_BATCH, [group], self.columns, use_threads=False
                    ):
                        keys = batch[key].to_numpy()
                        if (chosen := any_wanted(keys, keys)).any():
                            yield batch.filter(chosen)


class Visits(NamedTuple):
    """Query ``asker[i]`` of a block visits the region or cell ``target[i]``. The targets are sorted."""

    asker: np.ndarray
    target: np.ndarray

    @classmethod
    def of(cls, asker: np.ndarray, target: np.ndarray) -> "Visits":
        order = np.argsort(target)
        return cls(asker[order], target[order].astype(np.int64, copy=False))


class QueryBlock:
    """The unit vectors and owners of as many queries as a task can hold."""

    def __init__(self, queries: pa.Table):
        self.vectors = unit_vectors(queries["embedding"])
        self.owners = queries["owner"].to_numpy()

    def nearest_cells(self, regions: pa.ListArray, cells: Stored, count: int) -> Visits:
        """The ``count`` nearest cells in each query's regions. Of equally near ones, the lower numbers come first."""
        looks = Visits.of(
            regions.value_parent_indices().to_numpy(), regions.flatten().to_numpy()
        )
        listed = cells._replace(columns=["region", "cell"]).rows("region", looks.target)
        numbers = np.sort(
            pa.chunked_array([batch["cell"] for batch in listed], pa.int64()).to_numpy()
        )
        best = np.full((len(self.vectors), count), -np.inf)
        for batch in cells.rows("region", looks.target):
            batch = batch.sort_by("region")
            places = np.searchsorted(numbers, batch["cell"].to_numpy())
            for askers, rows, steps in self._scores(looks, batch, "region"):
                merits = np.hstack([best[askers], steps * len(numbers) - places[rows]])
                merits.partition(-count, axis=1)
                best[askers] = merits[:, -count:]
        found = best > -np.inf
        return Visits.of(
            np.flatnonzero(found) // count,
            numbers[-best[found].astype(np.int64) % len(numbers)],
        )

    def matches(
        self, visits: Visits, entries: Stored, ranking: Ranking
    ) -> Iterator[pa.Table]:
        """``_asker``, the entry's other columns and ``score`` for the matches that the ranking gives in these cells."""
        floor = np.full(
            len(self.vectors), np.rint(max(ranking.min_score, -1) * SCORE_SCALE)
        )
        contenders = self._contenders(visits, entries, ranking, floor)
        if ranking.k is None:
            yield from contenders
            return

        def winners(tables: list[pa.Table]) -> pa.Table:
            rows = pa.concat_tables(tables)
            rows = rows.filter(
                rows["score"].to_numpy()
                >= floor[rows["_asker"].to_numpy()] / SCORE_SCALE
            )
            order = [
                ("_asker", "ascending"),
                ("score", "descending"),
                *((tie, "ascending") for tie in ranking.ties),
            ]
            rows = rows.combine_chunks().sort_by(order)
            return rows.filter(positions_in_runs(rows["_asker"].to_numpy()) < ranking.k)

        held, count = [], 0
        for found in contenders:
            held.append(found)
            count += found.num_rows
            if count > ranking.k * len(self.vectors):
                held, count = [winners(held)], 0
        if held:
            yield winners(held)

    def _contenders(
        self, visits: Visits, entries: Stored, ranking: Ranking, floor: np.ndarray
    ) -> Iterator[pa.Table]:
        """The matches that reach their query's ``floor``, which is raised to its k-th best score so far."""
        best = np.repeat(floor[:, None], ranking.k or 0, axis=1)
        for batch in entries.rows("cell", visits.target):
            batch = batch.sort_by(
                [(name, "ascending") for name in ("cell", *ranking.ties)]
            )
            found, count = [], 0
            for askers, rows, steps in self._scores(visits, batch, "cell"):
                hopeful = np.flatnonzero(steps.max(axis=1) >= floor[askers])
                if not len(hopeful):
                    continue
                askers, steps = askers[hopeful], steps[hopeful]
                if ranking.k:
                    best[askers] = np.partition(
                        np.hstack([best[askers], steps]), -ranking.k, axis=1
                    )[:, -ranking.k :]
                    floor[askers] = best[askers, 0]
                asker, entry = np.nonzero(steps >= floor[askers, None])
                found.append((askers[asker], rows.start + entry, steps[asker, entry]))
                count += len(asker)
                if count >= MAX_SCORES_PER_BATCH:
                    yield _build_match_table(batch, found)
                    found, count = [], 0
            if found:
                yield _build_match_table(batch, found)

    def _scores(
        self, visits: Visits, batch: pa.RecordBatch, key: str
    ) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
        """For each run of rows with one key: its visitors, the rows, and the cosines in steps, a slice at a time."""
        vectors = unit_vectors(batch["embedding"])
        owners = batch["owner"].to_numpy()
        targets, starts, sizes = np.unique(
            batch[key].to_numpy(), return_index=True, return_counts=True
        )
        firsts, ends = (
            np.searchsorted(visits.target, targets, side) for side in ("left", "right")
        )
        for start, size, first, end in np.column_stack(
            [starts, sizes, firsts, ends]
        ).tolist():
            rows = slice(start, start + size)
            at_once = max(1, MAX_SCORES_PER_BATCH // size)
            for at in range(first, end, at_once):
                askers = visits.asker[at : min(at + at_once, end)]
                steps = quantize_scores(self.vectors[askers] @ vectors[rows].T)
                steps[self.owners[askers, None] == owners[rows]] = -np.inf
                yield askers, rows, steps


def rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of the batches, gathered or cut into tables of at most this many."""
    held = []
    for batch in batches:
        rows = pa.Table.from_batches([*held, batch])
        while rows.num_rows >= size:
            yield rows[:size]
            rows = rows[size:]
        held = rows.to_batches() if rows.num_rows else []
    if held:
        yield pa.Table.from_batches(held)


def _build_match_table(
    entries: pa.RecordBatch, found: list[tuple[np.ndarray, ...]]
) -> pa.Table:
    asker, entry, steps = map(np.concatenate, zip(*found))
    matched = entries.drop_columns(["cell", "embedding", "owner"]).take(entry)
    score = steps.astype(np.int64) / SCORE_SCALE
    return pa.table(
        [asker, *matched.columns, score], ["_asker", *matched.column_names, "score"]
    )
