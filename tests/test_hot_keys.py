"""Tests that the large-table code paths return exact results on skewed data with ties and hot keys."""

import random

import pytest
from pyspark.sql import functions as F

from leafmill.operators.components import connected_components
from leafmill.operators.skew import lookup_join
from leafmill.queries import stages
from tests.brute_force import group_by
from tests.comparison import assert_matches_sql, assert_rows, collect_rows
from tests.samples import generate_skewed_volume
from tests.test_sql_agreement import REFERENCE_SQL

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_parse_files_matches_sql_with_few_files_and_many_replies(spark, inputs):
    tables = generate_skewed_volume(1)
    data_dir = inputs.add(**tables | {"volume_files": tables["volume_files"][:12]})
    assert_matches_sql(
        stages.parse_files(spark, data_dir), REFERENCE_SQL[stages.parse_files], data_dir
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_and_null_keys(spark, how):
    skewed_df = spark.range(90).withColumn(
        "key", F.when(F.col("id") < 30, 0).when(F.col("id") < 60, F.col("id") % 9)
    )
    lookup_df = spark.range(8).select(
        (F.col("id") % 6).alias("key"), F.col("id").alias("value")
    )
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], how, spread_by=["id"])
    assert_rows(joined_df, collect_rows(skewed_df.join(lookup_df, "key", how)))
    rows_by_key = group_by(
        collect_rows(joined_df.withColumn("task", F.spark_partition_id())), "key"
    )
    assert all(
        len(group_by(rows_by_key[key], "task")) > 1
        for key in rows_by_key.keys() & {0, None}
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = [f"link {i}" for i in random.Random(0).sample(range(60), 60)]
    star = [f"ray {i}" for i in range(30)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        ("a", "b"),
        ("b", "a"),
        ("c", None),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "left string, right string")
    )
    members = [
        sorted(row["node"] for row in rows)
        for rows in group_by(collect_rows(components_df), "component").values()
    ]
    assert sorted(members) == [["a", "b"], sorted(chain), sorted(star)]
