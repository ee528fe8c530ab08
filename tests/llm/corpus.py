"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

_SYLLABLES = (
    "ba de fi go hu ja ke li mo nu pa re si to vu wa xe yo zu är öl éa ño".split()
)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, num_partitions: int = 3
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).repartition(num_partitions)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a ``doc_id, text`` DataFrame, with extra columns to test for name collisions inside operators."""
    return table(spark, rows, "doc_id bigint, text string").withColumns(
        {name: F.lit(name) for name in extra_columns}
    )


def generate_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate ``num_words`` synthetic words, with seven words per sentence and three sentences per line."""
    separators = (
        ".\n" if position % 21 == 0 else ". " if position % 7 == 0 else " "
        for position in count(1)
    )
    return (
        "".join(
            word + sep for word, sep in zip(generate_words(seed, num_words), separators)
        ).rstrip(". \n")
        + "."
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two  Words ",
    "trailing space ",
    "it's John's, isn't it? 3.14, 1,000!\n\n\n  indented\r\nline\t\ttabs",
    "ÀÉÎ İstanbul ẞ ﬁ ① e\u0301 日本語のテキスト。 😀🎉 \u00a0 no\u00a0break\u2003em \u0085 next \x00 nul �",
    "▁marker▁▁inside ▁ <s> </s> <unk> <0x0A> <|endoftext|> a<|endoftext|>.b",
    " " * 70 + "x" * 3000 + " " * 33,
]


def sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as plain tuples, sorted by ``repr`` for a null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
