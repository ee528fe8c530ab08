"""Job options, resolved from explicit values first, then the Spark session config, then defaults."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

from leafmill.functions.polls import SYNC_INTERVAL_MS
from leafmill.operators.deployments import DEFAULT_VOLUME, VOLUMES_ROOT
from leafmill.plans.assistant_setup import AssistantSettings, AssistantPrompts
from leafmill.plans.job import IndexingJob

# Option name -> (description, default). Options with a default of None are required.
JOB_OPTIONS = {
    "catalog": ("the catalog of the volume and the tables", None),
    "schema": ("their schema", None),
    "volume": ("the volume that files are uploaded to", DEFAULT_VOLUME),
    "warehouse": ("the folder that holds the tables of all catalogs", None),
    "volumes_root": ("the folder that holds the volumes of all catalogs", VOLUMES_ROOT),
    "sync_interval_ms": (
        "how old the assistant's files may get before a sync is due",
        str(SYNC_INTERVAL_MS),
    ),
    "description": ("what a new assistant is said to do", AssistantPrompts.description),
    "instructions": (
        "what a new assistant is told to do",
        AssistantPrompts.instructions,
    ),
    "files_description": (
        "what a new assistant is told about the files",
        AssistantPrompts.files,
    ),
    "index_description": (
        "what a new assistant is told about the index",
        AssistantPrompts.index,
    ),
}


def resolve_job_options(
    spark: SparkSession, overrides: Mapping[str, object]
) -> dict[str, str]:
    """Each option as it was given, else as the setting ``spark.leafmill.<option>`` has it. An empty one is unset."""
    options = {}
    for name, (_, default) in JOB_OPTIONS.items():
        candidates = overrides.get(name), spark.conf.get(f"spark.leafmill.{name}", None)
        options[name] = next(
            (str(value) for value in candidates if value not in (None, "")), default
        )
        if options[name] is None:
            raise ValueError(
                f"Give the {name} as --{name} or as the setting spark.leafmill.{name}."
            )
    if not re.fullmatch("[0-9]{1,18}", options["sync_interval_ms"]):
        raise ValueError(
            f"sync_interval_ms must be a whole number, and not {options['sync_interval_ms']!r}."
        )
    return options


def build_job_from_options(
    spark: SparkSession, overrides: Mapping[str, object], **job_kwargs
) -> IndexingJob:
    """Build a job and its assistant from the resolved options. ``job_kwargs`` are passed to :class:`IndexingJob`."""
    options = resolve_job_options(spark, overrides)
    prompts = AssistantPrompts(
        *map(
            options.pop,
            ("description", "instructions", "files_description", "index_description"),
        )
    )
    assistant = AssistantSettings(prompts, int(options.pop("sync_interval_ms")))
    return IndexingJob(spark, **options, assistant=assistant, **job_kwargs)
