"""A file type classifier trained on human-labelled files.

Each file is reduced to a compact fingerprint in the task that reads it. The model is ridge regression on the
fingerprint bits. Its normal equations are sums over the rows, so training takes a single pass and tolerates some
label noise.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.functions.filetypes import content_hash, parse_mime
from leafmill.functions.per_value import per_value
from leafmill.functions.text import BYTE_ORDER_MARK
from leafmill.learning.sums import sum_over_rows
from leafmill.sources.locations import Location

# A fingerprint has five planes of 256 bits; see `_compute_fingerprint`.
_PLANES = 5
_BITS = _PLANES * 256
_HEAD_BYTES = 4
_TAIL_BYTES = 48
_RIDGE_PENALTY = 10.0

# Files whose content hash starts with one of these digits are held out, so duplicates never leak between splits.
_HELD_OUT_DIGITS = ["0", "1", "2", "3"]


def _compute_fingerprint(content: bytes) -> bytes:
    """Compute bit features for present bytes, frequent bytes, line-start bytes, and the file's head and tail."""
    data = np.frombuffer(content, dtype=np.uint8)
    counts = np.bincount(data, minlength=256)
    head = np.frombuffer(
        content.removeprefix(BYTE_ORDER_MARK).lstrip()[:_HEAD_BYTES].lower(),
        dtype=np.uint8,
    )
    tail = data[-_TAIL_BYTES:].astype(np.int64)

    planes = np.zeros((_PLANES, 256), dtype=bool)
    planes[0] = counts > 0
    planes[1] = counts * 32 > len(data)
    planes[2, data[1:][data[:-1] == ord("\n")]] = True
    planes[3, (head + 67 * np.arange(len(head))) % 256] = True
    planes[4, (tail[:-1] * 31 + tail[1:]) % 256] = True
    return np.packbits(planes).tobytes()


def fingerprint(content: Column) -> Column:
    """Return the 160-byte content fingerprint used as the model's input features."""
    return per_value(_compute_fingerprint, "binary")(F.coalesce(content, F.lit(b"")))


def _design_matrix(fingerprints: pa.Array) -> np.ndarray:
    """Unpack each fingerprint into a row of bits and append an intercept column."""
    bits = np.unpackbits(
        np.frombuffer(b"".join(fingerprints.to_pylist()), dtype=np.uint8)
    ).reshape(-1, _BITS)
    return np.pad(bits, ((0, 0), (0, 1)), constant_values=1).astype(np.float32)


@dataclass(frozen=True)
class FileTypeModel:
    """Linear classifier with one column of weights per label."""

    labels: list[str]
    weights: np.ndarray

    @classmethod
    def learn(cls, examples: DataFrame, most_labels: int = 4_096) -> FileTypeModel:
        """Train on ``fingerprint, label`` rows. Raises above ``most_labels`` labels, as each takes 10 KB per task."""
        label_counts = (
            examples.groupBy("label")
            .count()
            .orderBy(F.desc("count"), "label")
            .limit(most_labels + 1)
        )
        labels = [row["label"] for row in label_counts.collect()]
        if len(labels) > most_labels:
            raise ValueError(
                f"There are more than {most_labels} different labels. Merge some, or raise most_labels."
            )
        dim = _BITS + 1

        def add_batch(batch: pa.RecordBatch, totals: np.ndarray) -> None:
            features = _design_matrix(batch["fingerprint"])
            label_ids = (
                pc.index_in(batch["label"], value_set=pa.array(labels, pa.string()))
                .fill_null(-1)
                .to_numpy()
            )
            totals[:, :dim] += features.T @ features
            totals[:, dim:] += features.T @ (
                label_ids[:, None] == np.arange(len(labels))
            )

        totals = sum_over_rows(
            examples.select("fingerprint", "label"), (dim, dim + len(labels)), add_batch
        )
        return cls(
            labels,
            np.linalg.solve(
                totals[:, :dim] + _RIDGE_PENALTY * np.eye(dim), totals[:, dim:]
            ),
        )

    def save(self, location: Location) -> None:
        location.write_json({"labels": self.labels, "weights": self.weights.tolist()})

    @classmethod
    def load(cls, location: Location) -> FileTypeModel:
        saved = location.read_json()
        return cls(saved["labels"], np.array(saved["weights"]))

    def predict(self, fingerprints: Column) -> Column:
        """Return the highest-scoring label for each fingerprint, or null if the training set was empty."""
        labels, weights = self.labels, self.weights
        if not labels:
            return F.lit(None).cast("string")

        @F.arrow_udf("string")
        def predict(batch: pa.Array) -> pa.Array:
            # Round the scores so that ties are broken by label order rather than floating-point noise.
            return pa.array(labels).take(
                np.round(_design_matrix(batch) @ weights, 9).argmax(axis=1)
            )

        return predict(fingerprints)

    def detect(self, content: Column) -> Column:
        """Predict the label from raw file content. Can replace the built-in detection rules during ingestion."""
        return self.predict(fingerprint(content))


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return ``path, modification_time, label`` for file versions whose well-formed MIME labels all agree."""
    mime = F.col("mime")
    label = F.lower(mime["mime_value"])
    return (
        labels.withColumn("mime", parse_mime(F.col("mime_type")))
        .filter((mime["main_type"] != "") & (mime["sub_type"] != ""))
        .groupBy("path", "modification_time")
        .agg(F.when(F.min(label) == F.max(label), F.min(label)).alias("label"))
        .filter(F.col("label").isNotNull())
    )


def build_labelled_examples(versions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return deduplicated versions with ``fingerprint``, ``label`` and ``split`` (``train``, ``test`` or ``none``)."""
    key_cols = ["path", "modification_time"]
    is_held_out = F.substring(content_hash(F.col("content")), 1, 1).isin(
        _HELD_OUT_DIGITS
    )
    split = (
        F.when(F.col("label").isNull(), "none")
        .when(F.col("held_out"), "test")
        .otherwise("train")
    )
    return (
        versions.select(
            *key_cols,
            is_held_out.alias("held_out"),
            fingerprint(F.col("content")).alias("fingerprint"),
        )
        .dropDuplicates(key_cols)
        .join(get_consistent_labels(labels), key_cols, "left")
        .select(*key_cols, "label", split.alias("split"), "fingerprint")
    )


def held_out_accuracy(predictions: DataFrame) -> dict:
    """Return the row count and the accuracy of ``predicted`` against ``label`` for the ``test`` split."""
    is_correct = (F.col("predicted").eqNullSafe(F.col("label"))).cast("int")
    test_set = predictions.filter(F.col("split") == "test")
    return (
        test_set.agg(
            F.count("*").alias("test_rows"), F.avg(is_correct).alias("accuracy")
        )
        .first()
        .asDict()
    )
