"""Queries over deployments and their assistants."""

from pyspark.sql import DataFrame, SparkSession

from leafmill.operators.assistants import evaluate_polls, compute_source_statistics
from leafmill.operators.deployments import resolve
from leafmill.plans.assistant_setup import AssistantPrompts, set_up
from leafmill.sources.inputs import read_input
from leafmill.sources.locations import output_folder


def resource_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each deployment's settings and derive its volume path and its index, endpoint and assistant names."""
    return resolve(read_input(spark, data_dir, "deployments"))


def refresh_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine for each status poll whether the assistant's file sources are due for a sync."""
    return (
        evaluate_polls(read_input(spark, data_dir, "assistant_polls"))
        .drop("fetched_at")
        .distinct()
    )


def source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each assistant's knowledge sources were up to date, and their maximum staleness."""
    return compute_source_statistics(read_input(spark, data_dir, "assistant_polls"))


def set_up_assistants(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    wording: AssistantPrompts = AssistantPrompts(),
) -> DataFrame:
    """Decide whether to create, sync or skip each deployment's assistant, and write the requests to ``out``."""
    inputs = (
        read_input(spark, data_dir, name)
        for name in ("deployments", "assistant_tiles", "assistant_polls")
    )
    decisions_df = set_up(
        *inputs, output_folder(spark, out, "assistant_requests"), wording
    )
    return decisions_df.select(
        "deployment_id", "assistant_name", "tile_id", "last_update_ms", "action"
    )
