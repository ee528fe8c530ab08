"""Session settings for tuning operator performance. They do not affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    name: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum measured size for a broadcast join. Larger inputs use a shuffle join.
BROADCAST_BYTES = Setting("spark.leafmill.broadcastBytes", 32 << 20)

# Number of rows per join key that each task of a salted join receives.
ROWS_PER_SALT_BUCKET = Setting("spark.leafmill.rowsPerShare", 20_000)

# Number of rows on each side (queries and entries) of a search tile.
ROWS_PER_TILE = Setting("spark.leafmill.rowsPerTile", 8_192)

# Bytes that a stage reads from its upstream table per batch, which bounds reprocessing after a restart.
BYTES_PER_BATCH = Setting("spark.leafmill.bytesPerBatch", 1 << 40)

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def defaulting_to(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark settings without overriding values already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
