"""Model training queries. Each saves its model in ``out`` and returns the rows the model was applied to."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafmill.learning.codes import Codebook
from leafmill.learning.file_types import (
    FileTypeModel,
    held_out_accuracy,
    build_labelled_examples,
)
from leafmill.learning.partitioning import Partitioning, PartitioningStore, partition
from leafmill.learning.word_vectors import WordVectors
from leafmill.operators.changes import get_live_rows
from leafmill.operators.deployments import INDEX_NAME
from leafmill.operators.entries import get_desired_entries
from leafmill.plans.index import VectorIndex
from leafmill.search.approximate import nearest_in_cells
from leafmill.sources.inputs import read_input
from leafmill.sources.locations import Location, output_folder
from leafmill.sources.staging import materialize

log = logging.getLogger(__name__)


def _build_stored_cells(
    data_dir: str, folder: Location, cells: int = 64
) -> PartitioningStore:
    if PartitioningStore.exist(folder):
        return PartitioningStore(folder)
    return PartitioningStore.save(
        partition(read_input(folder.spark, data_dir, "index_entries"), cells), folder
    )


def partition_vectors(
    spark: SparkSession, data_dir: str, out: str | None = None, cells: int = 64
) -> DataFrame:
    """Cluster similar entries into cells, writing ``<out>/centres`` and ``<out>/entries`` (partitioned by cell)."""
    partitioning = partition(read_input(spark, data_dir, "index_entries"), cells)
    store = PartitioningStore.save(
        partitioning, output_folder(spark, out, "vector_cells")
    )
    return store.read().entries.select("search_id", "cell", "distance")


def search_cells(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    k: int = 10,
    probes: int = 8,
) -> DataFrame:
    """Return the top k entries for each standing question, scanning only its nearest stored cells.

    Uses the cells that :func:`partition_vectors` saved in ``out``, building them first if they don't exist.
    """
    centroids, entries = _build_stored_cells(
        data_dir, output_folder(spark, out, "vector_cells")
    ).read()
    candidates = entries.select("search_id", "path", "text", "embedding", "cell")
    questions = read_input(spark, data_dir, "standing_questions")
    return nearest_in_cells(questions, Partitioning(centroids, candidates), k, probes)


def sync_cells(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Apply the change feed to a copy of the index entries and to their stored cells, without retraining."""
    folder = output_folder(spark, out, "vector_cells")
    store = _build_stored_cells(data_dir, folder)
    index = VectorIndex(folder / INDEX_NAME)
    index.adopt(read_input(spark, data_dir, "index_entries"))
    desired_entries = get_desired_entries(
        get_live_rows(read_input(spark, data_dir, "index_changes"))
    )
    plan = materialize(index.plan(desired_entries, index.entries()))
    # Sync the cells before the index. If interrupted in between, a rerun gets the same plan and this sync is a no-op.
    cell_changes = store.sync(plan)
    index.apply(plan)
    return cell_changes


def compress_vectors(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quantize each usable vector to 16 bytes (16x compression) and report the reconstruction quality."""
    entries = read_input(spark, data_dir, "index_entries").select(
        "search_id", "embedding"
    )
    codebook = Codebook.learn(entries)
    codebook.save(output_folder(spark, out, "vector_codes") / "codebook.json")
    return codebook.compress(entries).drop("embedding")


def learn_text_embedding(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train word vectors on the entry text and use them to embed every entry."""
    entries = read_input(spark, data_dir, "index_entries")
    model = WordVectors.learn(entries.select("text"))
    model.save(output_folder(spark, out, "text_embedding") / "word_vectors")
    return entries.select("search_id", model.embed(F.col("text")).alias("embedding"))


def learn_file_type(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Learn file types from people's labels and type every version. ``<out>/accuracy.json`` has the held-out score."""
    folder = output_folder(spark, out, "file_types")
    versions = read_input(spark, data_dir, "volume_files")
    labels = read_input(spark, data_dir, "type_labels")
    examples = materialize(build_labelled_examples(versions, labels))
    model = FileTypeModel.learn(examples.filter(F.col("split") == "train"))
    model.save(folder / "model.json")

    predictions = examples.withColumn(
        "predicted", model.predict(F.col("fingerprint"))
    ).drop("fingerprint")
    accuracy = held_out_accuracy(predictions)
    (folder / "accuracy.json").write_json(accuracy)
    log.info(
        "The file type model is right on a share of %(accuracy)s of %(test_rows)d held-out rows",
        accuracy,
    )
    return predictions
