"""Feature encoders that are fitted on one DataFrame and can be applied to any other."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.vectors import vector_literal
from tablefit.operators.blocks import VectorBlocks
from tablefit.operators.joins import join_dimension
from tablefit.operators.ranking import with_running_totals
from tablefit.operators.statistics import Moments, compute_moments
from tablefit.runtime import checkpoint, create_dataframe


@dataclass(frozen=True)
class Scaler:
    """Standardizes features to zero mean and unit sample variance. Constant features become 0."""

    SCHEMA = "feature int, mean double, deviation double"

    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def fit(cls, blocks: VectorBlocks) -> "Scaler":
        return cls.of(compute_moments(blocks))

    @classmethod
    def of(cls, moments: Moments) -> "Scaler":
        return cls(moments.mean, np.sqrt(moments.variance))

    @property
    def width(self) -> int:
        return len(self.mean)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) / np.where(
            self.deviation > 0, self.deviation, np.inf
        )

    def scaled(self, vector: Column) -> Column:
        mean = vector_literal(self.mean)
        stddev = vector_literal(self.deviation)
        return F.transform(
            vector,
            lambda x, i: F.when(stddev[i] > 0, (x - mean[i]) / stddev[i]).otherwise(
                0.0
            ),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("features", self.scaled(F.col("features")))

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = zip(range(self.width), self.mean, self.deviation)
        return create_dataframe(spark, rows, self.SCHEMA)

    @classmethod
    def from_table(cls, df: DataFrame) -> "Scaler":
        stats = df.toArrow().sort_by("feature")
        return cls(stats["mean"].to_numpy(), stats["deviation"].to_numpy())


def index_categories(df: DataFrame) -> DataFrame:
    """Return `category, idx, n_examples`, indexed from 0 in byte order for determinism."""
    counts_df = df.groupBy("category").agg(
        F.count("*").alias("n_examples"), F.lit(1).alias("one")
    )
    return with_running_totals(counts_df, [], [F.col("category")], ["one"]).select(
        "category", (F.col("running_one") - 1).cast("int").alias("idx"), "n_examples"
    )


@dataclass(frozen=True)
class OneHot:
    """Appends one binary feature per known category, without dropping a reference category."""

    dictionary: DataFrame
    width: int

    @classmethod
    def fit(cls, df: DataFrame) -> "OneHot":
        return cls.from_table(checkpoint(index_categories(df)))

    @classmethod
    def from_table(cls, dictionary_df: DataFrame) -> "OneHot":
        return cls(dictionary_df, dictionary_df.count())

    def transform(self, df: DataFrame) -> DataFrame:
        """Append the encoded `category` to `features`, which is null for unknown categories."""
        idx = F.col("idx")
        encoded_features = F.concat(
            "features",
            F.array_repeat(F.lit(0.0), idx),
            F.array(F.lit(1.0)),
            F.array_repeat(F.lit(0.0), self.width - 1 - idx),
        )
        indexed_df = join_dimension(
            df, self.dictionary.select("category", "idx"), "category"
        )
        return indexed_df.withColumn("features", encoded_features).drop("idx")
