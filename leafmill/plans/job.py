"""The end-to-end job that builds a searchable index and its assistant from the files in a volume."""

import logging
import time
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leafmill.functions.embedding import Embedder, hashed_embedding
from leafmill.functions.filetypes import IMAGES, Detector, detect_mime_type
from leafmill.functions.vectors import DIMENSIONS
from leafmill.operators.changes import get_live_rows
from leafmill.operators.conversion import Converter
from leafmill.operators.deployments import (
    BRONZE_NAME,
    DEFAULT_VOLUME,
    GOLD_NAME,
    INDEX_NAME,
    SILVER_NAME,
    VOLUMES_ROOT,
)
from leafmill.operators.entries import get_desired_entries
from leafmill.operators.parsers import BuiltInParser, Parser
from leafmill.plans.assistant_setup import AssistantSettings, JobAssistant
from leafmill.plans.gold_feed import GoldChangeFeed
from leafmill.plans.index import VectorIndex
from leafmill.sources.locations import Location
from leafmill.sources.tables import AmendableTable, AppendTable
from leafmill.sources.volumes import FolderVolume, Volume
from leafmill.streaming.layers import (
    IMAGE_CONVERTERS,
    bronze_table,
    failed_parses,
    flatten,
    gold_table,
    ingest_new_paths,
    parse,
    retry_failed_parses,
    silver_table,
)

log = logging.getLogger(__name__)


class MedallionTables(NamedTuple):
    bronze: AppendTable
    silver: AmendableTable
    gold: AppendTable


class RunReport(NamedTuple):
    """Metrics for one run: rows written to each table and the resulting index size.

    ``failed_parses`` counts this run's files that produced no document. ``unembedded`` counts all entries that are
    still missing an embedding.
    """

    bronze_added: int
    silver_added: int
    gold_added: int
    index_inserted: int
    index_updated: int
    index_rows: int
    failed_parses: int = 0
    unembedded: int = 0
    assistant_action: str | None = None
    assistant_updated_ms: int | None = None


class RepairReport(NamedTuple):
    """Counts of repaired files and entries, and of content hashes and entries that still fail."""

    parsed: int
    embedded: int
    failed_contents: int
    unembedded: int


class IndexingJob:
    """Incrementally ingests, parses, flattens and indexes a volume. Run it whenever new files arrive.

    Tables are stored under ``<warehouse>/<catalog>/<schema>``. Unless ``files`` is provided, the volume is the
    directory ``<volumes_root>/<catalog>/<schema>/<volume>``. The three layers and their checkpoints form a
    *generation*. A full refresh writes a new generation alongside the current one, so nothing is deleted and the
    index stays searchable throughout.

    Gold changes are published to ``feed``, which spans all generations and is the only source for index syncs. If
    ``assistant`` settings are provided, each run ends by requesting that the assistant be created, or synced when due.
    """

    def __init__(
        self,
        spark: SparkSession,
        catalog: str,
        schema: str,
        volume: str = DEFAULT_VOLUME,
        *,
        warehouse: str,
        volumes_root: str = VOLUMES_ROOT,
        files: Volume | None = None,
        detect: Detector = detect_mime_type,
        mime_pattern: str = IMAGES,
        converters: Sequence[Converter] = IMAGE_CONVERTERS,
        parser: Parser | None = None,
        embed: Embedder = hashed_embedding,
        dimensions: int = DIMENSIONS,
        assistant: AssistantSettings | None = None,
    ):
        for setting, name in {
            "catalog": catalog,
            "schema": schema,
            "volume": volume,
        }.items():
            if not name:
                raise ValueError(f"The {setting} name is required.")
            if "/" in name or name in (".", ".."):
                raise ValueError(
                    f"The {setting} name {name!r} can't be the name of a folder."
                )
        self.spark = spark
        self.home = Location(spark, warehouse) / catalog / schema
        self.files = files or FolderVolume(
            Location(spark, volumes_root) / catalog / schema / volume
        )
        self.detect = detect
        self.mime_pattern = mime_pattern
        self.converters = converters
        self.parser = parser or BuiltInParser()
        self.index = VectorIndex(self.home / INDEX_NAME, embed, dimensions)
        self.feed = GoldChangeFeed(self.home / f"{GOLD_NAME}_changes")
        self.assistant = assistant and JobAssistant(
            self.home / "assistant", catalog, schema, volume, assistant
        )
        columns = (
            f"{name} {'string' if name == 'assistant_action' else 'bigint'}"
            for name in RunReport._fields
        )
        self.ledger = AppendTable(
            self.home / "runs", ", ".join(["label string", *columns])
        )
        self._generations = self.home / "layers"

    def generation(self) -> int:
        return max(map(int, self._generations.names()), default=0)

    def layers(self) -> MedallionTables:
        """Return the bronze, silver and gold tables of the current generation."""
        folder = self._generations / str(self.generation())
        return MedallionTables(
            bronze_table(folder / BRONZE_NAME),
            silver_table(folder / SILVER_NAME),
            gold_table(folder / GOLD_NAME),
        )

    def run(self, label: str | None = None, now_ms: int | None = None) -> RunReport:
        """Run each stage until its backlog is empty. A failed stage aborts the run.

        Embeddings that failed in earlier runs are retried. Labeled runs are also recorded in the ledger table.
        ``now_ms`` overrides the current time when choosing the assistant action, e.g. when replaying past arrivals.
        """
        layers = self.layers()
        initial_counts = [table.row_count() for table in layers]
        last_batch_id = layers.silver.last_batch()
        self.index.embed_missing()
        self._fill(layers)
        sync_counts = self._sync()

        added = [
            table.row_count() - count for table, count in zip(layers, initial_counts)
        ]
        failed = sum(
            layers.silver.summary(batch)["failed"]
            for batch in layers.silver.batches()
            if batch > last_batch_id
        )
        index_stats = sync_counts["inserted"], sync_counts["updated"], self.index.size()
        report = RunReport(
            *added,
            *index_stats,
            failed,
            self.index.count_unembedded(),
            *self._tend_assistant(now_ms),
        )
        log.log(
            logging.WARNING if report.unembedded else logging.INFO,
            "Run finished: %s",
            report,
        )
        if label is not None:
            entry = pa.Table.from_pylist([{"label": label, **report._asdict()}])
            self.ledger.append(
                self.spark.createDataFrame(entry, self.ledger.schema),
                self.ledger.last_batch() + 1,
            )
        return report

    def repair(self) -> RepairReport:
        """Retry only the failed parses and embeddings, and propagate the results to the index."""
        layers = self.layers()
        embedded_count = self.index.embed_missing()
        parsed_count = retry_failed_parses(
            layers.bronze, layers.silver, self.files, self.parser, self.converters
        )
        self._flatten(layers)
        self._sync()
        failure_counts = (
            self.failed_parses().select("content_hash").distinct().count(),
            self.index.count_unembedded(),
        )
        report = RepairReport(parsed_count, embedded_count, *failure_counts)
        log.log(
            logging.WARNING if any(failure_counts) else logging.INFO,
            "Repair finished: %s",
            report,
        )
        return report

    def failed_parses(self) -> DataFrame:
        """Return ``content_hash, path, attempts, problems`` for files that have no parsed document yet."""
        return failed_parses(self.layers().silver)

    def full_refresh(self) -> DataFrame:
        """Rebuild all layers from the volume's current contents, and return the action taken for each index entry.

        Incremental runs never reprocess a path, so this is how overwritten and deleted files propagate to the index.
        If the refresh is interrupted, the next run completes it.
        """
        (self._generations / str(self.generation() + 1)).make_folder()
        self._fill(self.layers())
        return self.index.reconcile(get_live_rows(self.feed.read()), self._position())

    def register(self, namespace: str) -> None:
        """Register the layers as Spark catalog tables under ``namespace``. Call this again after a full refresh."""
        for name, table in zip((BRONZE_NAME, SILVER_NAME, GOLD_NAME), self.layers()):
            table.register(f"{namespace}.{name}")

    def _fill(self, layers: MedallionTables) -> None:
        ingest_new_paths(self.files, layers.bronze, self.detect)
        parse(
            layers.bronze.stream(),
            layers.silver,
            self.files,
            self.parser,
            self.converters,
            self.mime_pattern,
        )
        self._flatten(layers)

    def _flatten(self, layers: MedallionTables) -> None:
        flatten(layers.silver.stream(), layers.gold)
        self.feed.publish(layers.gold, self.generation())

    def _position(self) -> dict:
        return {"commit_version": self.feed.version()}

    def _sync(self) -> dict:
        last_synced = self.index.table.position().get("commit_version", 0)
        position = self._position()
        if last_synced == position["commit_version"]:
            return {"inserted": 0, "updated": 0}
        if self.feed.only_grew(after=last_synced):
            return self.index.extend(
                self.feed.read(after=last_synced),
                position,
                self.feed.row_count(after=last_synced),
            )
        desired_df = get_desired_entries(get_live_rows(self.feed.read()))
        return self.index.apply(
            self.index.plan(desired_df, self.index.entries()), position
        )

    def _tend_assistant(self, now_ms: int | None) -> tuple[str | None, int | None]:
        if self.assistant is None:
            return None, None
        action = self.assistant.keep_current(
            time.time_ns() // 1_000_000 if now_ms is None else now_ms
        )
        return action, self.assistant.last_update_ms()
