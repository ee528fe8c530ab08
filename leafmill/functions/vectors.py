"""Validation of stored embeddings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dimensionality of the vectors in the index.
DIMENSIONS = 64


def is_finite(vector: Column) -> Column:
    """Check that no element is null, NaN or infinite. Returns false for a null or empty vector."""
    # array_contains returns null instead of false when there is no match and the array contains a null.
    no_missing = ~F.array_contains(vector, F.lit(float("nan")).cast("float"))
    is_bounded = (F.array_max(vector) < float("inf")) & (
        F.array_min(vector) > float("-inf")
    )
    return F.coalesce(no_missing & is_bounded, F.lit(False))


def is_zero(vector: Column) -> Column:
    """Check whether every element is zero."""
    return (F.array_max(vector) == 0) & (F.array_min(vector) == 0)


def is_well_formed(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """Check whether the vector has exactly ``dimensions`` elements, all finite. Returns false for null."""
    return (F.array_size(vector) == dimensions) & is_finite(vector)


def is_usable(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """Check whether the vector is well formed and non-zero, as cosine similarity requires. Returns false for null."""
    return is_well_formed(vector, dimensions) & ~is_zero(vector)


def norm(vector: Column) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(
        F.aggregate(
            vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
        )
    )
