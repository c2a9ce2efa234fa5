"""Column expressions over embedding vectors stored as ``array<float>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Documented width of the embedding vector.
VECTOR_WIDTH = 512


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_finite(vector: str | Column) -> Column:
    """True when no element is NaN or infinite (null for a null vector)."""
    v = _col(vector)
    return F.forall(v, lambda x: ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))) & x.isNotNull())


def is_valid_vector(vector: str | Column = "bottleneck", width: int = VECTOR_WIDTH) -> Column:
    """Non-null, exactly ``width`` elements, all finite. Never null."""
    v = _col(vector)
    return F.coalesce(v.isNotNull() & (F.size(v) == F.lit(width)) & all_finite(v), F.lit(False))


def invalid_reason(vector: str | Column = "bottleneck", width: int = VECTOR_WIDTH) -> Column:
    """``null_vector``, ``wrong_length``, ``non_finite`` or null for a valid vector."""
    v = _col(vector)
    return (
        F.when(v.isNull(), F.lit("null_vector"))
        .when(F.size(v) != F.lit(width), F.lit("wrong_length"))
        .when(~all_finite(v), F.lit("non_finite"))
    )


def as_doubles(vector: str | Column = "bottleneck") -> Column:
    """Exact widening of every element to double."""
    return F.transform(_col(vector), lambda x: x.cast("double"))
