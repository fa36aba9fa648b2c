"""Factor model for looking up user and movie vectors and predicting ratings."""

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefit.functions.vectors import unrolled_dot
from tablefit.operators.factorization.vector_files import VectorFiles, can_map_files
from tablefit.operators.joins import TableSize, join_dimension
from tablefit.runtime import (
    get_broadcast_threshold,
    get_default_parallelism,
    create_dataframe,
)
from tablefit.tasks import (
    Batches,
    split_batches,
    coalesce_batches,
    map_batches,
    to_arrow,
)

# `support` is an id's rating count, or its distinct partner count for implicit feedback.
FACTOR_SCHEMA = "side string, id bigint, support bigint, features array<double>"

# Approximate number of values per vector file or lookup batch (64 MiB as doubles).
VALUE_BATCH_SIZE = 2**23
# Dot products are computed in chunks small enough to fit in the CPU cache.
PRODUCT_ROWS = 512

_PREDICTION_SCHEMA = (
    "known_user boolean not null, known_movie boolean not null, prediction double"
)


@dataclass(frozen=True)
class FactorModel:
    """A `FACTOR_SCHEMA` DataFrame of latent factors, with their rank and the id count per side.

    `files` holds the same vectors for lookup within tasks, for the sides written to disk so far.
    """

    factors: DataFrame
    rank: int
    n_ids: dict[str, int]
    files: dict[str, VectorFiles] = field(default_factory=dict)

    @classmethod
    def from_table(cls, factors_df: DataFrame) -> "FactorModel":
        stats = (
            factors_df.groupBy("side")
            .agg(F.count("*"), F.max(F.size("features")))
            .collect()
        )
        n_ids = {"user": 0, "movie": 0} | {side: count for side, count, _ in stats}
        return cls(factors_df, max((rank for _, _, rank in stats), default=0), n_ids)

    def vectors(self, side: str) -> DataFrame:
        """Return `id, features` for every id on the given side (`user` or `movie`)."""
        return self.factors.filter(F.col("side") == side).select("id", "features")

    def one_vector(self, side: str, lookup_id: int) -> DataFrame:
        """Return `id, features` for one id, if it has a vector, without a full file scan."""
        if side not in self.files:
            return self.vectors(side).filter(F.col("id") == lookup_id)
        id_df = create_dataframe(self.factors.sparkSession, [(lookup_id,)], "id bigint")
        return self.with_vectors(side, id_df)

    def vectors_of(self, side: str, ids_df: DataFrame) -> DataFrame:
        """Return the vectors for the distinct ids in the single-column `ids_df`.

        If the ids can be broadcast, no vectors are shuffled. A plain join would shuffle the entire
        side, and in a streaming query would do so for every micro-batch.
        """
        return join_dimension(self.vectors(side), ids_df.toDF("id"), "id", "semi")

    def with_vectors(self, side: str, df: DataFrame) -> DataFrame:
        """Inner join vectors on `id` as `features`. File-backed vectors are not shuffled."""
        if side in self.files:
            return _attach_from_files(df, self.files[side])
        return df.join(self.vectors(side).hint("merge"), "id").select(
            *df.columns, "features"
        )

    def predict(self, pairs_df: DataFrame) -> DataFrame:
        """Add `known_user`, `known_movie` and `prediction`, which is null unless both are known.

        `pairs_df` is read once, and is not shuffled if the vectors can be broadcast or
        memory-mapped from the shared directory. Otherwise, the join assumes that hot keys in the
        training data are also hot in `pairs_df`.
        """
        spark = pairs_df.sparkSession
        row_bytes = 8 * self.rank + 32
        if max(self.n_ids.values()) * row_bytes > get_broadcast_threshold(
            spark
        ) and can_map_files(spark):
            files = {side: self._stored(side) for side in ("user", "movie")}
            return _predict_from_files(pairs_df, files)
        # Join the larger side first, so its shuffle doesn't include the other side's vectors.
        for side in sorted(self.n_ids, key=self.n_ids.get, reverse=True):
            vectors_df = self.vectors(side).toDF(f"{side}_id", f"{side}_vector")
            size = TableSize(self.n_ids[side], self.n_ids[side] * row_bytes, row_bytes)
            key_counts_df = self.factors.filter(F.col("side") == side).select(
                "id", "support"
            )
            pairs_df = join_dimension(
                pairs_df, vectors_df, f"{side}_id", size=size, loads=key_counts_df
            )
        return pairs_df.withColumns(
            {
                "known_user": F.isnotnull("user_vector"),
                "known_movie": F.isnotnull("movie_vector"),
                "prediction": unrolled_dot("user_vector", "movie_vector", self.rank),
            }
        ).drop("user_vector", "movie_vector")

    def _stored(self, side: str) -> VectorFiles:
        """Return a side's vector files, written on first use and reused for later predictions."""
        if side not in self.files:
            min_partitions = math.ceil(self.n_ids[side] * self.rank / VALUE_BATCH_SIZE)
            n_partitions = max(
                min_partitions, get_default_parallelism(self.factors.sparkSession)
            )
            self.files[side] = VectorFiles.of(
                self.vectors(side), self.rank, n_partitions
            )
        return self.files[side]


def _attach_from_files(df: DataFrame, files: VectorFiles) -> DataFrame:
    schema = StructType(
        df.schema.fields + StructType.fromDDL("features array<double>").fields
    )

    def attach_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors, vector_idx = files.take(batch["id"].cast(pa.int64()).to_numpy())
        features = to_arrow(
            vectors[vector_idx[vector_idx >= 0]].astype(float, copy=False)
        )
        return batch.filter(vector_idx >= 0).append_column("features", features)

    def process_partition(batches: Batches) -> Batches:
        return split_batches(
            map(
                attach_features,
                coalesce_batches(batches, VALUE_BATCH_SIZE // max(1, files.rank)),
            ),
            files.rank,
        )

    return map_batches(df.dropna(subset="id"), process_partition, schema)


def _predict_from_files(
    pairs_df: DataFrame, files: dict[str, VectorFiles]
) -> DataFrame:
    schema = StructType(
        pairs_df.schema.fields + StructType.fromDDL(_PREDICTION_SCHEMA).fields
    )
    input_col_idx = range(len(pairs_df.columns))
    for side in files:
        pairs_df = pairs_df.withColumn(f"_{side}", F.col(f"{side}_id").cast("bigint"))

    def lookup_vectors(
        batch: pa.RecordBatch, side: str
    ) -> tuple[np.ndarray, np.ndarray]:
        id_column = batch[f"_{side}"]
        unique_ids, inverse_idx = np.unique_inverse(id_column.drop_null().to_numpy())
        non_null_idx = np.flatnonzero(
            id_column.is_valid().to_numpy(zero_copy_only=False)
        )
        vectors, lookup_idx = files[side].take(unique_ids)
        vector_idx = np.full(len(batch), -1)
        vector_idx[non_null_idx] = lookup_idx[inverse_idx]
        return vectors, vector_idx

    def predict_partition(batches: Batches) -> Batches:
        for batch in coalesce_batches(
            batches, VALUE_BATCH_SIZE // max(1, files["user"].rank)
        ):
            (user_vectors, user_idx), (movie_vectors, movie_idx) = lookup_vectors(
                batch, "user"
            ), lookup_vectors(batch, "movie")
            is_known = (user_idx >= 0) & (movie_idx >= 0)
            known_idx = np.flatnonzero(is_known)
            predictions = np.zeros(len(batch))
            for start in range(0, len(known_idx), PRODUCT_ROWS):
                chunk = known_idx[start : start + PRODUCT_ROWS]
                products = np.multiply(
                    user_vectors[user_idx[chunk]],
                    movie_vectors[movie_idx[chunk]],
                    dtype=float,
                )
                # Sum from left to right to match `unrolled_dot` exactly.
                predictions[chunk] += products.cumsum(axis=1)[:, -1]
            prediction_cols = [
                user_idx >= 0,
                movie_idx >= 0,
                pa.array(predictions, mask=~is_known),
            ]
            yield pa.record_batch(
                [*batch.select(input_col_idx).columns, *prediction_cols], schema.names
            )

    return map_batches(pairs_df, predict_partition, schema)
