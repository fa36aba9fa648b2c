"""Per-feature summary statistics for vector columns."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.operators.blocks import VectorBlocks
from tablefit.runtime import create_dataframe


def summarise_columns(vectors: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute each feature's count, range, mean, sample variance, norms and non-zero count by group.

    Also supports streaming DataFrames.
    """
    value = F.col("value")
    has_variance = F.min(value) < F.max(value)
    return (
        vectors.select(*group_cols, F.posexplode("features").alias("feature", "value"))
        .groupBy(*group_cols, "feature")
        .agg(
            F.count("*").alias("n"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean"),
            F.when(has_variance, F.var_samp(value)).otherwise(0.0).alias("variance"),
            F.sum(F.abs(value)).alias("norm_l1"),
            F.sqrt(F.sum(value * value)).alias("norm_l2"),
            F.count_if(value != 0).alias("nnz"),
        )
    )


def profile_missing(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Profile how imputing `missing` values and clipping at 0 affect each feature."""
    value = F.col("value")
    is_missing = F.col("missing")[F.col("feature")]
    return (
        df.select(
            *group_cols, "missing", F.posexplode("features").alias("feature", "value")
        )
        .groupBy(*group_cols, "feature")
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_missing).alias("n_missing"),
            F.count_if(value < 0).alias("n_negative"),
            F.avg(F.when(~is_missing, value)).alias("mean_observed"),
            F.avg(value).alias("mean_filled"),
            F.avg(F.greatest(value, F.lit(0.0))).alias("mean_clipped"),
        )
    )


def mean_vector(width: int) -> Column:
    """Return an aggregate expression for the element-wise mean of `features`."""
    means = ", ".join(f"avg(features[{i}])" for i in range(width))
    return F.expr(f"array({means})").cast("array<double>")


def group_means(vectors: DataFrame, key_col: str, width: int) -> DataFrame:
    """Return the mean vector for each non-null value of `key_col` as `id, features`."""
    groups = vectors.dropna(subset=key_col).groupBy(F.col(key_col).alias("id"))
    return groups.agg(mean_vector(width).alias("features"))


def shape(vectors: DataFrame) -> DataFrame:
    """Return `n_rows, n_cols` of the `features` matrix. The query fails if vector lengths differ."""
    is_binary = dict(vectors.dtypes)["features"] == "binary"
    width = F.octet_length("features") if is_binary else F.size("features")
    length_error = F.raise_error("the vectors differ in length")
    return vectors.agg(
        F.count("*").alias("n_rows"),
        F.when(F.min(width) < F.max(width), length_error)
        .otherwise(F.max(width))
        .alias("n_cols"),
    )


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for the mean and variance of a set of vectors, mergeable with `+`."""

    SCHEMA = """
        feature int, n bigint, mean double, variance double,
        total double, squares double, low double, high double
    """

    count: int
    total: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Moments":
        total = vectors.sum(axis=0)
        centred = vectors - total / max(1, len(vectors))
        return cls(
            len(vectors),
            total,
            np.einsum("ij,ij->j", centred, centred),
            vectors.min(axis=0, initial=np.inf),
            vectors.max(axis=0, initial=-np.inf),
        )

    def __add__(self, other: "Moments") -> "Moments":
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        between_group_squares = (self.mean - other.mean) ** 2 * (
            self.count * other.count / count
        )
        return Moments(
            count,
            self.total + other.total,
            self.squares + other.squares + between_group_squares,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    @property
    def mean(self) -> np.ndarray:
        return np.where(
            self.low == self.high, self.low, self.total / max(1, self.count)
        )

    @property
    def variance(self) -> np.ndarray:
        """The sample variance. Exactly 0 for a constant feature, regardless of rounding error."""
        return np.where(
            self.low < self.high, self.squares / max(1, self.count - 1), 0.0
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        feature_stats = zip(
            self.mean, self.variance, self.total, self.squares, self.low, self.high
        )
        rows = (
            (feature, self.count, *values)
            for feature, values in enumerate(feature_stats)
        )
        return create_dataframe(spark, rows, self.SCHEMA)

    @classmethod
    def from_table(cls, df: DataFrame) -> "Moments":
        arrow_table = df.toArrow().sort_by("feature")
        columns = (
            arrow_table[name].to_numpy() for name in ("total", "squares", "low", "high")
        )
        return cls(arrow_table["n"][0].as_py() if arrow_table.num_rows else 0, *columns)


def compute_moments(blocks: VectorBlocks) -> Moments:
    return blocks.reduce(lambda block: Moments.of(block.vectors))
