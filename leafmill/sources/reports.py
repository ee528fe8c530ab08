"""Report rows that need manual review without failing the job."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafmill.sources.locations import Location
from leafmill.sources.staging import write_and_observe

log = logging.getLogger(__name__)


def write_report(df: DataFrame, target: Location, message: str) -> int:
    """Write all rows to a new Parquet directory, and log a warning with the row count and message if there are any."""
    count = write_and_observe(df, target, count=F.count("*"))["count"]
    if count:
        log.warning("%d %s; see %s", count, message, target)
    return count
