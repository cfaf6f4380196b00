"""Validation and arithmetic for vectors stored as numeric arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dimensionality of the embeddings produced by the two-tower model and stored in the index.
TOWER_DIMENSIONS = 24


def vector_status(vector: Column, dimensions: int = TOWER_DIMENSIONS) -> Column:
    """Return the first validation failure that makes a vector unusable for cosine search, or 'valid'."""
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    infinity = F.lit(float("inf")).cast("float")
    # NaN sorts above infinity, so one comparison catches both. With no match, array_contains is null if any element is.
    has_non_finite = (
        (max_value >= infinity)
        | (min_value <= -infinity)
        | F.array_contains(vector, infinity).isNull()
    )
    return (
        F.when(vector.isNull(), "missing")
        .when(F.size(vector) != dimensions, "wrong_length")
        .when(has_non_finite, "not_finite")
        .when((min_value == 0) & (max_value == 0), "zero")
        .otherwise("valid")
    )


def is_valid_vector(vector: Column, dimensions: int = TOWER_DIMENSIONS) -> Column:
    """Return true if the vector has the expected dimensions and its values are finite and not all zero."""
    return vector_status(vector, dimensions) == "valid"


def dot_product(left: Column, right: Column) -> Column:
    """Compute the dot product in double precision."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def norm(vector: Column) -> Column:
    """Compute the Euclidean (L2) norm."""
    return F.sqrt(dot_product(vector, vector))


def cosine(left: Column, right: Column) -> Column:
    """Compute the cosine similarity; null if either vector is null or zero."""
    return F.try_divide(dot_product(left, right), norm(left) * norm(right))
