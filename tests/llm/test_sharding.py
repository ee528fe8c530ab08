import random
import zlib
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from leafmill.llm.hilbert import hilbert_index
from leafmill.llm.inputs import read_corpus
from leafmill.llm.queries import hilbert_shards
from leafmill.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import sorted_rows, table


def assert_shards_contiguous_on_curve(rows: list) -> None:
    ordered = sorted(rows, key=lambda row: (row.shard, row.slot))
    sort_keys = [
        (row.curve_index, -1 if row.doc_id is None else row.doc_id) for row in ordered
    ]
    assert sort_keys == sorted(sort_keys)
    shard_sizes = Counter(row.shard for row in ordered).values()
    assert [row.slot for row in ordered] == [
        slot for size in shard_sizes for slot in range(size)
    ]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    columns = [f"axis_{axis}" for axis in range(dimensions)]
    cells = table(
        spark,
        product(range(1 << bits), repeat=dimensions),
        ", ".join(f"{name} int" for name in columns),
    )
    visited = sorted(
        cells.select(hilbert_index(list(map(F.col, columns)), bits), *columns).collect()
    )
    assert [row[0] for row in visited] == list(range(1 << dimensions * bits))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:])) == 1
        for prev, curr in pairwise(visited)
    )


def test_shards_are_balanced_with_skew_and_edge_case_rows(spark):
    rows = [(doc_id, "hot", 1.0) for doc_id in range(60)] + [
        (60 + i, f"s{i % 7}", i / 3) for i in range(30)
    ]
    rows += [
        (None, None, None),
        (5, "hot", 1.0),
        (91, "", float("nan")),
        (92, "é" * 50_000, float("-inf")),
    ]
    input_df = table(spark, rows, "doc_id bigint, `the.source` string, value double")
    name_collision_df = input_df.withColumns(
        {name: F.lit(name) for name in ("rank", "given", "shard")}
    )
    assignments = assign_shards(
        name_collision_df, ["the.source", "value"], 9, bits=3
    ).collect()
    assert sorted(repr(row[:5]) for row in assignments) == sorted(
        repr((*row, "rank", "given")) for row in rows
    )
    assert (
        sorted(Counter(row.shard for row in assignments).values())
        == [10] * 5 + [11] * 4
    )
    assert_shards_contiguous_on_curve(assignments)


def test_weighted_shards_are_within_one_row_of_the_mean(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.randrange(9), rng.choice([None, 0, 5, 40, 90]))
        for doc_id in range(300)
    ]
    assignments = assign_shards(
        table(spark, rows, "doc_id bigint, x int, size int"), ["x"], 5, weight="size"
    ).collect()
    shard_weights = [
        sum(row.size or 1 for row in assignments if row.shard == shard)
        for shard in range(5)
    ]
    assert all(abs(weight - sum(shard_weights) / 5) <= 90 for weight in shard_weights)
    assert_shards_contiguous_on_curve(assignments)


def test_written_shards_support_data_skipping_on_either_dimension(spark, out):
    rows = [
        (doc_id, x * x, f"{y:02}", "text")
        for doc_id, (x, y) in enumerate(product(range(16), repeat=2))
    ]
    docs = table(spark, rows, "doc_id bigint, x int, y string, text string")
    shard_stats = write_shards(docs, out.path, ["x", "y"], 16, bits=4).collect()
    assert [shard.n_rows for shard in shard_stats] == [16] * 16
    assert sum(shard.x["min"] <= 25 <= shard.x["max"] for shard in shard_stats) == 4
    assert sum(shard.y["min"] <= "09" <= shard.y["max"] for shard in shard_stats) == 4
    assert sorted_rows(
        spark.read.parquet(out.path).select(docs.columns)
    ) == sorted_rows(rows)


@pytest.mark.parametrize("size", [0, 2])
def test_handles_fewer_rows_than_shards(spark, size):
    assignments_df = assign_shards(
        table(
            spark, [(doc_id, None) for doc_id in range(size)], "doc_id bigint, x int"
        ),
        ["x"],
        24,
    )
    assert (
        sorted_rows(assignments_df.select("doc_id", "shard", "slot"))
        == [(0, 0, 0), (1, 12, 0)][:size]
    )


def test_assigns_every_document_to_a_shard(spark, data_dir):
    assignments = hilbert_shards(spark, data_dir).collect()
    contents = {
        row.doc_id: (row.text or "").encode()
        for row in read_corpus(spark, data_dir, "documents").collect()
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in contents.items()
    ]
    assert sorted(row[:3] for row in assignments) == sorted(expected)
    shard_sizes = Counter(row.shard for row in assignments)
    assert (
        sorted(shard_sizes) == list(range(24))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert_shards_contiguous_on_curve(assignments)
