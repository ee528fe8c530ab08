"""Deployment settings and the resource names derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.functions.polls import SYNC_INTERVAL_MS
from leafmill.functions.text import snake_case

# Defaults and fixed components of a deployment's resource names.
DEFAULT_TARGET = "dev"
PRODUCTION_TARGET = "prod"
DEFAULT_VOLUME = "files"
VOLUMES_ROOT = "/Volumes"
BRONZE_NAME = "file_ingest"
SILVER_NAME = "file_parse"
GOLD_NAME = "file_index"
INDEX_NAME = "file_index_search_index"
ENDPOINT_SUFFIX = "_search"
ASSISTANT_SUFFIX = "knowledge_assistant"


def _setting_or_default(name: str, default: Column | str | None = None) -> Column:
    """Return the setting's raw value, or the default if it is null or empty."""
    return F.when(F.col(name) != "", F.col(name)).otherwise(default)


def resolve(deployments: DataFrame) -> DataFrame:
    """Return ``deployment_id, valid, interval_ms, volume_path, index_name, endpoint_name, assistant_name``.

    A deployment is valid if it specifies a catalog and its sync interval, if set, is a non-negative integer. Invalid
    deployments are kept, with nulls in the derived columns.
    """
    catalog = _setting_or_default("catalog_name")
    interval = _setting_or_default("sync_interval_ms", str(SYNC_INTERVAL_MS))
    target = _setting_or_default("target_name", DEFAULT_TARGET)
    schema = _setting_or_default(
        "schema_name",
        F.concat_ws("_", "bundle_name", F.when(target != PRODUCTION_TARGET, target)),
    )
    gold_table = F.concat_ws(".", catalog, schema, F.lit(GOLD_NAME))
    derived_columns = {
        "interval_ms": interval.try_cast("bigint"),
        "volume_path": F.concat_ws(
            "/",
            F.lit(VOLUMES_ROOT),
            catalog,
            schema,
            _setting_or_default("volume_name", DEFAULT_VOLUME),
        ),
        "index_name": F.concat_ws(".", catalog, schema, F.lit(INDEX_NAME)),
        "endpoint_name": F.concat(snake_case(gold_table), F.lit(ENDPOINT_SUFFIX)),
        "assistant_name": snake_case(
            F.concat_ws("_", catalog, schema, F.lit(ASSISTANT_SUFFIX))
        ),
    }
    validated = deployments.withColumn(
        "valid", catalog.isNotNull() & interval.rlike(r"^[0-9]{1,18}\z")
    )
    output_columns = [
        F.when(F.col("valid"), value).alias(name)
        for name, value in derived_columns.items()
    ]
    return validated.select("deployment_id", "valid", *output_columns)
