"""Top-k and running totals that avoid moving an entire group into a single task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablefit.operators.joins import join_dimension
from tablefit.runtime import checkpoint
from tablefit.tasks import Batches, map_batches


def top_k(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank` column.

    Filtering on the rank immediately lets every task limit each group to `k` rows before the
    shuffle, so a very large group costs no more to shuffle than a small one.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    value_columns: Sequence[str],
) -> DataFrame:
    """Add each group's cumulative sum, `running_<name>`, and `total_<name>` for every value column.

    `value_columns` must hold integers, and `order_by` must be unique within a group. Rows are
    shuffled once into sorted range partitions and summed locally. Computing the partition offsets
    then takes only one row per group and partition.
    """

    def add_cumulative_sums(batches: Batches) -> Batches:
        sums = dict.fromkeys(value_columns, [0])
        for batch in batches:
            for name in value_columns:
                sums[name] = sums[name][-1] + np.cumsum(
                    batch[name].to_numpy(), dtype=np.int64
                )
                batch = batch.append_column(f"running_{name}", pa.array(sums[name]))
            yield batch

    running_fields = [StructField(f"running_{c}", LongType()) for c in value_columns]
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    group_partition_key = F.struct(*group_by, F.spark_partition_id().alias("_range"))
    local_sums_df = checkpoint(
        map_batches(
            sorted_df, add_cumulative_sums, StructType([*df.schema, *running_fields])
        ).withColumns(
            {"_stretch": group_partition_key, "_place": F.monotonically_increasing_id()}
        )
    )
    subtotals_df = local_sums_df.groupBy("_stretch").agg(
        *[F.sum(c).alias(c) for c in value_columns],
        *[
            F.max_by(f"running_{c}", "_place").alias(f"_last_{c}")
            for c in value_columns
        ],
    )
    group_window = Window.partitionBy(
        F.lit(0), *[F.col("_stretch")[name] for name in group_by]
    )
    running_window = group_window.orderBy("_stretch._range").rowsBetween(
        Window.unboundedPreceding, 0
    )
    offsets_df = subtotals_df.select(
        "_stretch",
        *[
            (F.sum(c).over(running_window) - F.col(f"_last_{c}")).alias(f"_shift_{c}")
            for c in value_columns
        ],
        *[F.sum(c).over(group_window).alias(f"total_{c}") for c in value_columns],
    )
    return join_dimension(local_sums_df, offsets_df, "_stretch").select(
        *df.columns,
        *[f"total_{c}" for c in value_columns],
        *[
            (F.col(f"running_{c}") + F.col(f"_shift_{c}")).alias(f"running_{c}")
            for c in value_columns
        ],
    )
