"""Arithmetic on `array<double>` columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablefit.functions.text import is_finite


def vector_literal(values: Iterable[float]) -> Column:
    """Build a vector literal, serialized as one string because `lit` makes a JVM call per value."""
    serialized = ",".join(repr(float(value)) for value in values)
    return (F.split(F.lit(serialized), ",") if serialized else F.array()).cast(
        "array<double>"
    )


def dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b
    )


def unrolled_dot(left: str, right: str, width: int) -> Column:
    """Compute the dot product of two named columns with at least `width` elements.

    Several times faster than `dot` on many rows, as the first `width` products are unrolled for
    code generation. Delegating the rest to `dot` also keeps the sum out of the whole-stage codegen
    method, which would otherwise be too large to JIT-compile.
    """
    head = F.expr(
        " + ".join(["0D", *(f"{left}[{i}] * {right}[{i}]" for i in range(width))])
    )
    return head + dot(
        *(F.slice(name, width + 1, F.size(name)) for name in (left, right))
    )


def squared_norm(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)


def cosine(left: Column, right: Column) -> Column:
    """Return the cosine similarity of two vectors, or null if either is all zeros."""
    norm_product = F.sqrt(squared_norm(left) * squared_norm(right))
    similarity = F.try_divide(dot(left, right), norm_product)
    return F.when(
        norm_product > 0, F.greatest(F.least(similarity, F.lit(1.0)), F.lit(-1.0))
    )


def all_finite(vector: Column) -> Column:
    """Check that no element is NaN or infinite, ignoring nulls."""
    return F.coalesce(
        is_finite(F.array_min(vector)) & is_finite(F.array_max(vector)), F.lit(True)
    )


def is_nonzero(vector: Column) -> Column:
    return (F.array_min(vector) != 0) | (F.array_max(vector) != 0)


def count_negative(vector: Column) -> Column:
    return F.size(F.filter(vector, lambda value: value < 0))


def zero_negative(vector: Column) -> Column:
    """Replace the negative elements of `vector` with 0."""
    return F.transform(vector, lambda value: F.when(value < 0, 0.0).otherwise(value))


def format_preview(vector: Column, length: int) -> Column:
    """Format the first `length` elements of a vector for display, such as `77.0,149.0,....`."""
    head = F.slice(vector, 1, length).cast("array<string>")
    return F.concat(F.array_join(head, ","), F.lit(",...."))


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))
