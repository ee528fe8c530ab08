"""Change type classification for two versions of a row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def change_kind(old: Column, new: Column) -> Column:
    """Return ``insert``, ``delete`` or ``update``, or null if unchanged. A null input means the row is absent."""
    return (
        F.when(old.isNull() & new.isNotNull(), "insert")
        .when(old.isNotNull() & new.isNull(), "delete")
        .when(old != new, "update")
    )
