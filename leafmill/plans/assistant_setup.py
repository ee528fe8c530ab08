"""Build the requests that create and sync assistants. A separate service client is responsible for sending them."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.functions.polls import SYNC_INTERVAL_MS
from leafmill.operators.assistants import plan_assistant_actions
from leafmill.operators.deployments import resolve
from leafmill.sources.locations import Location
from leafmill.sources.reports import write_report
from leafmill.sources.staging import materialize


@dataclass(frozen=True)
class AssistantPrompts:
    """The description, instructions and knowledge source descriptions for a new assistant."""

    description: str = (
        "Answers questions from the uploaded documents and images, and cites the files it used."
    )
    instructions: str = ""
    files: str = "The uploaded text, HTML, PDF and office files."
    index: str = (
        "Passages that were read from the uploaded images, searchable by meaning."
    )


@dataclass(frozen=True)
class AssistantSettings:
    """The prompts and file sync interval for a job's assistant."""

    wording: AssistantPrompts = AssistantPrompts()
    sync_interval_ms: int = SYNC_INTERVAL_MS


class JobAssistant:
    """Manages a job's assistant. The outbox has one JSON Lines folder per request, named ``<number>_<action>_<ms>``.

    These folders are the only state and each is committed atomically, so no run can request a duplicate assistant.
    """

    def __init__(
        self,
        outbox: Location,
        catalog: str,
        schema: str,
        volume: str,
        settings: AssistantSettings,
    ):
        self.outbox = outbox
        self.settings = settings
        self._names = {
            "catalog_name": catalog,
            "schema_name": schema,
            "volume_name": volume,
        }

    def requests(self) -> list[Location]:
        """List the existing requests, oldest first. The first is the create request."""
        return [
            self.outbox / name
            for name in self.outbox.names()
            if not name.startswith("_")
        ]

    def last_update_ms(self) -> int | None:
        """Return the time of the latest create or sync request in epoch milliseconds, or None if there is none."""
        requests = self.requests()
        return int(requests[-1].path.rpartition("_")[2]) if requests else None

    def keep_current(self, now_ms: int) -> str:
        """Write the request that is due at ``now_ms``, if any, and return ``create``, ``sync`` or ``skip``."""
        last_update = self.last_update_ms()
        if last_update is None:
            action = "create"
            request = build_create_requests(
                self._decision("create"), self.settings.wording
            )
        elif last_update < now_ms - self.settings.sync_interval_ms:
            action = "sync"
            request = self._decision("sync").select("assistant_name")
        else:
            return "skip"
        staging_dir = self.outbox / f"_{uuid.uuid4().hex}"
        request.write.json(staging_dir.path)
        staging_dir.move_to(
            self.outbox / f"{len(self.requests()):010d}_{action}_{now_ms}"
        )
        return action

    def _decision(self, action: str) -> DataFrame:
        null_fields = dict.fromkeys(
            ["deployment_id", "bundle_name", "target_name", "sync_interval_ms"]
        )
        columns = (
            F.lit(value).cast("string").alias(name)
            for name, value in (self._names | null_fields).items()
        )
        deployment = self.outbox.spark.range(1, numPartitions=1).select(*columns)
        return resolve(deployment).withColumn("action", F.lit(action))


def build_create_requests(
    decisions: DataFrame, prompts: AssistantPrompts = AssistantPrompts()
) -> DataFrame:
    """Return ``deployment_id, request`` for each assistant to create, with a files source and an index source."""

    def build_source(
        name: str, source_type: str, description: str, /, **options: Column | str
    ) -> Column:
        details = F.struct(
            F.lit(name).alias("name"),
            F.lit(source_type).alias("type"),
            F.lit(description).alias("description"),
            F.struct(
                *(F.lit(value).alias(key) for key, value in options.items())
            ).alias(source_type),
        )
        return F.to_variant_object(F.struct(details.alias(f"{source_type}_source")))

    files_source = build_source(
        "files", "files", prompts.files, path=F.col("volume_path")
    )
    index_cols = {"doc_uri_col": "path", "text_col": "text"}
    index_source = build_source(
        "vector_search_index",
        "index",
        prompts.index,
        name=F.col("index_name"),
        **index_cols,
    )
    request = F.struct(
        F.col("assistant_name").alias("name"),
        F.lit(prompts.description).alias("description"),
        F.lit(prompts.instructions).alias("instructions"),
        F.array(files_source, index_source).alias("knowledge_sources"),
    )
    return decisions.filter(F.col("action") == "create").select(
        "deployment_id", request.alias("request")
    )


def set_up(
    deployments: DataFrame,
    tiles: DataFrame,
    polls: DataFrame,
    outbox: Location,
    prompts: AssistantPrompts = AssistantPrompts(),
) -> DataFrame:
    """Plan the assistant action for each deployment, write the requests and return the decisions.

    Two new JSON Lines folders are written to the outbox: ``create``, and ``sync``, which is deduplicated by tile
    across deployments. Invalid and ambiguous deployments are reported in ``problems``.
    """
    decisions = materialize(plan_assistant_actions(resolve(deployments), tiles, polls))
    action = F.col("action")
    build_create_requests(decisions, prompts).write.json((outbox / "create").path)
    decisions.filter(action == "sync").select("tile_id").distinct().write.json(
        (outbox / "sync").path
    )
    problems = decisions.filter(action.isin("invalid", "ambiguous")).select(
        "deployment_id", "assistant_name", "action"
    )
    write_report(
        problems,
        outbox / "problems",
        "deployments are invalid or match several assistants",
    )
    return decisions
