"""Tests for model quality and for consistent results after saving and reloading."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from leafmill.learning.codes import Codebook
from leafmill.learning.file_types import FileTypeModel
from leafmill.learning.partitioning import PartitioningStore, partition
from leafmill.learning.word_vectors import WordVectors
from leafmill.operators.files import extract_file_metadata
from leafmill.queries import models
from leafmill.queries.indexing_sql import SYNC_PLAN_SQL
from leafmill.sources.inputs import read_input
from tests.brute_force import (
    compute_cosine_scores,
    group_by,
    kth_best_score,
    table,
    normalize,
    get_valid_vectors,
)
from tests.comparison import assert_rows, collect_rows, run_sql
from tests.samples import (
    WORDS,
    make_timestamp,
    make_change_row,
    generate_skewed_index,
    entry,
    make_pdf,
    make_png,
    sha256,
    svg_file,
    write,
)


@pytest.fixture(params=["given", "crowded"])
def index_dir(request, data_dir, inputs) -> str:
    return (
        data_dir
        if request.param == "given"
        else inputs.add(**generate_skewed_index(12, size=600))
    )


def collect_columns_in_key_order(df, vectors: dict) -> dict[str, np.ndarray]:
    """Return each column as an array ordered by search_id, asserting exactly one row per valid vector."""
    rows = collect_rows(df.orderBy("search_id"))
    assert [row["search_id"] for row in rows] == list(vectors)
    return {name: np.array([row[name] for row in rows]) for name in df.columns}


def assert_functional_dependency(
    determinant: np.ndarray, dependent: np.ndarray
) -> None:
    pairs = {
        (key.tobytes(), value.tobytes()) for key, value in zip(determinant, dependent)
    }
    assert len(pairs) == len(dict(pairs))


def test_partitioning_converges_and_improves_on_initial_centroids(
    spark, index_dir, out
):
    def compute_centroid_distances(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cell_ids, centroid_indices = np.unique(cells, return_inverse=True)
        centroids = np.array(
            [matrix[cells == cell_id].mean(axis=0) for cell_id in cell_ids]
        )
        distances = np.linalg.norm(matrix[:, None] - centroids, axis=2)
        return distances[np.arange(len(cells)), centroid_indices], distances.min(axis=1)

    vectors = get_valid_vectors(table(index_dir, "index_entries"), "search_id")
    matrix = np.array(list(vectors.values()))
    assignments = collect_columns_in_key_order(
        models.partition_vectors(spark, index_dir, out.path), vectors
    )
    assigned_distances, nearest_distances = compute_centroid_distances(
        assignments["cell"]
    )
    initial_distances, _ = compute_centroid_distances(
        (matrix @ matrix[:64].T).argmax(axis=1)
    )

    np.testing.assert_allclose(assignments["distance"], assigned_distances, atol=1e-9)
    assert np.mean(assigned_distances <= nearest_distances + 1e-6) >= 0.97
    assert np.square(assigned_distances).sum() <= np.square(initial_distances).sum()
    assert_functional_dependency(matrix, assignments["cell"])

    cell_sizes = {
        int(cell): int(size)
        for cell, size in zip(*np.unique(assignments["cell"], return_counts=True))
    }
    assert set(cell_sizes) <= set(range(64))
    assert_rows(
        spark.read.parquet((out / "centres").path).select("cell", "entries"),
        cell_sizes.items(),
    )
    partition_dirs = Path(out.path).glob("entries/commits/*/cell=*")
    assert {partition_dir.name for partition_dir in partition_dirs} == {
        f"cell={cell}" for cell in cell_sizes
    }


def test_search_reads_only_probed_cells(spark, inputs, out):
    tables = generate_skewed_index(13, size=600)
    tables["standing_questions"] = (
        tables["standing_questions"][:3] + tables["standing_questions"][-3:]
    )
    data_dir = inputs.add(**tables)
    entries_by_cell = group_by(
        collect_rows(models.partition_vectors(spark, data_dir, out.path)), "cell"
    )
    centroids = {
        row["cell"]: row["centre"]
        for row in collect_rows(spark.read.parquet((out / "centres").path))
    }
    questions = get_valid_vectors(table(data_dir, "standing_questions"), "question_id")

    expected, unprobed_cells = [], set(centroids)
    for question_id, scores in compute_cosine_scores(
        questions, get_valid_vectors(table(data_dir, "index_entries"), "search_id")
    ).items():
        probed_cells = sorted(
            centroids,
            key=lambda cell: np.linalg.norm(questions[question_id] - centroids[cell]),
        )[:4]
        unprobed_cells -= set(probed_cells)
        ranked = sorted(
            (-scores[row["search_id"]], row["search_id"])
            for cell in probed_cells
            for row in entries_by_cell[cell]
        )
        expected += [
            (question_id, rank, key, -score)
            for rank, (score, key) in enumerate(ranked[:3], start=1)
        ]
    for cell in unprobed_cells:
        for part_file in Path(out.path).glob(
            f"entries/commits/*/cell={cell}/*.parquet"
        ):
            part_file.write_text("spoilt by the test, so that reading it would fail")

    assert_rows(
        models.search_cells(spark, data_dir, out.path, k=3, probes=4).drop(
            "path", "text"
        ),
        expected,
    )


def test_approximate_search_meets_recall_threshold(spark, data_dir):
    entries = get_valid_vectors(table(data_dir, "index_entries"), "search_id")
    exact_scores = compute_cosine_scores(
        get_valid_vectors(table(data_dir, "standing_questions"), "question_id"), entries
    )
    results = collect_rows(models.search_cells(spark, data_dir))
    assert len(results) == 10 * len(exact_scores)
    assert (
        np.mean(
            [
                row["score"]
                >= kth_best_score(exact_scores[row["question_id"]].values(), 10)
                for row in results
            ]
        )
        >= 0.9
    )


def test_partitioning_raises_if_not_converged(spark, data_dir):
    with pytest.raises(RuntimeError, match="not settled"):
        partition(
            read_input(spark, data_dir, "index_entries"), unsettled=0, most_passes=1
        )


def test_sync_assigns_new_vectors_to_nearest_cell_and_is_idempotent(
    spark, data_dir, out
):
    plan = run_sql(SYNC_PLAN_SQL, data_dir)
    old_vectors = get_valid_vectors(table(data_dir, "index_entries"), "search_id")
    new_vectors = get_valid_vectors(plan, "search_id")
    actions = {row["search_id"]: row["action"] for row in plan}
    old_cells = {
        row["search_id"]: row["cell"]
        for row in collect_rows(models.partition_vectors(spark, data_dir, out.path))
    }
    centroids = {
        row["cell"]: row["centre"]
        for row in collect_rows(PartitioningStore(out).centres)
    }

    sync_rows = collect_rows(models.sync_cells(spark, data_dir, out.path))
    assert sorted(row["search_id"] for row in sync_rows) == sorted(
        {*old_vectors, *new_vectors}
    )
    for key, action, old_cell, new_cell, distance in (
        row.values() for row in sync_rows
    ):
        assert (action, old_cell, new_cell is None) == (
            actions[key],
            old_cells.get(key),
            key not in new_vectors,
        )
        if key in new_vectors:
            distances = {
                cell: np.linalg.norm(new_vectors[key] - centroid)
                for cell, centroid in centroids.items()
            }
            assert distance == pytest.approx(distances[new_cell], abs=1e-6)
            assert (
                new_cell == old_cell
                if action in ("keep", "update")
                else distance <= min(distances.values()) + 1e-6
            )

    store = PartitioningStore(out)
    assigned_rows = [row for row in sync_rows if row["new_cell"] is not None]
    new_cells = [(row["search_id"], row["new_cell"]) for row in assigned_rows]
    assert_rows(store.read().entries.select("search_id", "cell"), new_cells)
    cell_sizes = {
        cell: len(rows) for cell, rows in group_by(assigned_rows, "new_cell").items()
    }
    assert_rows(store.read().centres.select("cell", "entries"), cell_sizes.items())
    commits = store.table.commits()
    assert (
        models.sync_cells(spark, data_dir, out.path)
        .filter("action != 'keep' OR old_cell != new_cell")
        .isEmpty()
    )
    assert store.table.commits() == commits


def test_sync_leaves_new_entries_unassigned_without_centroids(spark, inputs):
    inputs.add(index_changes=[make_change_row("new", "/a", "text", "insert", 1)])
    assert_rows(
        models.sync_cells(spark, inputs.path), [("new", "insert", None, None, None)]
    )


def test_compressed_vectors_meet_size_and_fidelity_targets(spark, index_dir, out):
    vectors = get_valid_vectors(table(index_dir, "index_entries"), "search_id")
    matrix = np.array(list(vectors.values()))
    compressed_df = models.compress_vectors(spark, index_dir, out.path)
    encoded = collect_columns_in_key_order(compressed_df, vectors)

    fidelity = [
        normalize(reconstructed) @ vector
        for reconstructed, vector in zip(encoded["restored"], matrix)
    ]
    np.testing.assert_allclose(encoded["fidelity"], fidelity, atol=1e-9)
    assert np.mean(fidelity) >= 0.93 and encoded["code"].itemsize == 16
    assert_functional_dependency(matrix, encoded["code"])
    assert_functional_dependency(encoded["code"], encoded["restored"])

    codebook_location = out / "codebook.json"
    assert Path(codebook_location.path).stat().st_size <= 1_000_000
    recompressed_df = Codebook.load(codebook_location).compress(
        read_input(spark, index_dir, "index_entries")
    )
    assert_rows(
        recompressed_df.select(*compressed_df.columns), collect_rows(compressed_df)
    )


def test_trained_embedding_scores_same_document_passages_higher(spark, data_dir):
    embeddings = {
        row["search_id"]: row["embedding"]
        for row in collect_rows(models.learn_text_embedding(spark, data_dir))
    }
    entries = table(data_dir, "index_entries")
    rng = random.Random(0)
    is_correct = []
    documents = [
        rows for rows in group_by(entries, "content_hash").values() if len(rows) > 1
    ]
    while len(is_correct) < 5_000:
        triplet = *rng.sample(rng.choice(documents), 2), rng.choice(entries)
        if triplet[0]["content_hash"] != triplet[2]["content_hash"]:
            anchor, positive, negative = (
                np.array(embeddings[row["search_id"]]) for row in triplet
            )
            is_correct.append(anchor @ positive > anchor @ negative)
    assert len(embeddings) == len(entries) and np.mean(is_correct) >= 0.85


def test_saved_model_embeds_new_texts(spark, inputs, out):
    texts = ["red leaf", "RED, leaf!", "blue sea", "...", ""]
    data_dir = inputs.add(
        index_entries=[entry(str(i), text, "/a", None) for i, text in enumerate(texts)]
    )
    embedded_rows = collect_rows(
        models.learn_text_embedding(spark, data_dir, out.path).orderBy("search_id")
    )
    vectors = np.array([row["embedding"] for row in embedded_rows])
    np.testing.assert_allclose(
        np.linalg.norm(vectors, axis=1), [1, 1, 1, 0, 0], atol=1e-6
    )
    assert vectors.shape == (5, 64) and (vectors[0] == vectors[1]).all()

    questions_df = spark.createDataFrame(
        [("Blue unheard sea?",), ("unheard",), (None,)], "text string"
    )
    expected = [
        ("Blue unheard sea?", vectors[2].tolist()),
        ("unheard", [0.0] * 64),
        (None, None),
    ]
    assert_rows(
        questions_df.select(
            "text", WordVectors.load(out / "word_vectors").embed(F.col("text"))
        ),
        expected,
    )


def test_fixed_size_model_embeds_every_training_word(spark):
    passages_df = spark.range(500).select(F.concat(F.lit("once"), "id").alias("text"))
    model = WordVectors.learn(passages_df, slots=11)
    vectors = [
        row["vector"]
        for row in collect_rows(
            passages_df.select(model.embed(F.col("text")).alias("vector"))
        )
    ]
    assert len(model.vectors) == 11
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), np.ones(500), atol=1e-6)


def test_file_type_model_raises_on_too_many_labels(spark):
    training_df = spark.range(4).select(
        F.lit(bytes(160)).alias("fingerprint"),
        F.col("id").cast("string").alias("label"),
    )
    assert FileTypeModel.learn(training_df, most_labels=4).labels == [
        "0",
        "1",
        "2",
        "3",
    ]
    with pytest.raises(ValueError, match="more than 3 different labels"):
        FileTypeModel.learn(training_df, most_labels=3)


def test_file_type_model_meets_accuracy_threshold_on_test_split(spark, data_dir, out):
    predictions = collect_rows(models.learn_file_type(spark, data_dir, out.path))
    is_correct = [
        row["predicted"] == row["label"]
        for row in predictions
        if row["split"] == "test"
    ]
    assert np.mean(is_correct) >= 0.85
    assert (out / "accuracy.json").read_json() == {
        "test_rows": len(is_correct),
        "accuracy": pytest.approx(np.mean(is_correct)),
    }


def test_file_type_model_uses_only_valid_training_labels_and_supports_ingestion(
    spark, inputs, out
):
    file_factories = {
        "image/png": lambda word: make_png(word.encode()),
        "image/svg+xml": svg_file,
    }
    files = {
        f"{mime_type} {word}": (mime_type, make_file(word))
        for mime_type, make_file in file_factories.items()
        for word in WORDS
    }
    labels, expected = [], []
    for path, (mime_type, content) in files.items():
        labels += [
            (path, make_timestamp(), raw_label)
            for raw_label in (mime_type, f" {mime_type.upper()}", "/")
        ]
        expected.append(
            (
                path,
                make_timestamp(),
                mime_type,
                "test" if sha256(content) < "4" else "train",
                mime_type,
            )
        )
    held_out = next(
        make_pdf(b"%d" % i) for i in range(99) if sha256(make_pdf(b"%d" % i)) < "4"
    )
    writes = [write(path, content) for path, (_, content) in files.items()] * 2
    writes += [
        write("disputed", make_png()),
        write("unlabelled", svg_file("new")),
        write("report", held_out),
    ]
    labels += [
        ("disputed", make_timestamp(), "a/b"),
        ("disputed", make_timestamp(), "c/d"),
        ("unlabelled", make_timestamp(), "a/b/c"),
    ]
    labels += [
        ("unlabelled", make_timestamp(1), "a/b"),
        ("unlabelled", make_timestamp(), None),
        ("report", make_timestamp(), "application/pdf"),
    ]
    expected += [
        ("disputed", make_timestamp(), None, "none", "image/png"),
        ("unlabelled", make_timestamp(), None, "none", "image/svg+xml"),
    ]

    predictions_df = models.learn_file_type(
        spark, inputs.add(volume_files=writes, type_labels=labels), out.path
    )
    assert_rows(predictions_df.filter(F.col("path") != "report"), expected)

    model = FileTypeModel.load(out / "model.json")
    assert sorted(model.labels) == sorted(file_factories)
    metadata_df = extract_file_metadata(
        read_input(spark, inputs.path, "volume_files"), model.detect
    ).distinct()
    assert_rows(
        metadata_df.select("path", F.col("mime_type").alias("predicted")),
        collect_rows(predictions_df["path", "predicted"]),
    )


def test_word_vector_training_tokenizes_each_passage_once(spark):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("array<int>", useArrow=False)
    def compute_slots(passage_id: int) -> list[int]:
        call_count.add(1)
        return [passage_id % 5, 5 + passage_id % 3]

    model = WordVectors.from_slots(
        spark.range(40), compute_slots("id"), 8, dimensions=4
    )
    assert call_count.value == 40 and model.used.to_pylist() == list(range(8))
