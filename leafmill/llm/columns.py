"""Column expressions shared by several operators."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SPACE_PATTERN = r"[\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SPACE_PATTERN), "")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint"), text.alias("text"))


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def indices(count: Column, step: int = 1) -> Column:
    """Return the array ``0, step, 2 * step, ...`` below ``count``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1, F.lit(step))).otherwise(
        F.array().cast("array<int>")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns. Unlike with ``struct.*``, downstream filters do not re-evaluate it."""
    return F.inline(F.array(struct))


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
