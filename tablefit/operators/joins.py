"""Skew-aware joins of a large fact table to a dimension table with a unique join key."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tablefit.runtime import get_broadcast_threshold, checkpoint

# A key with more rows than this would overload the single task that a shuffle sends it to.
HOT_KEY_ROW_THRESHOLD = 200_000


class TableSize(NamedTuple):
    rows: int
    total_bytes: int
    widest_row: int


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_key: str,
    how: str = "left",
    size: TableSize | None = None,
    hot_rows: int = HOT_KEY_ROW_THRESHOLD,
    loads: DataFrame | None = None,
) -> DataFrame:
    """Join `fact_df` to `dim_df` with a `left`, `inner`, `semi` or `anti` join.

    `join_key` must be unique in `dim_df`. The dimension is measured, unless its `size` is given,
    and broadcast if it is within the broadcast threshold. Otherwise both sides are shuffled and
    skewed keys are salted: their fact rows are spread across several tasks, each with a copy of the
    dimension row. `loads` holds each key and its approximate number of fact rows. If omitted, the
    counts are computed from `fact_df`.
    """
    if size is None:
        dim_df = checkpoint(dim_df)
        size = measure(dim_df)
    broadcast_threshold = get_broadcast_threshold(fact_df.sparkSession)
    if size.total_bytes <= broadcast_threshold:
        return fact_df.join(F.broadcast(dim_df), join_key, how)

    skewed_df = _find_skewed_keys(
        fact_df.groupBy(join_key).count() if loads is None else loads,
        hot_rows,
        broadcast_threshold,
    )
    n_salts = F.coalesce("_lanes", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            F.broadcast(skewed_df), F.col(join_key).eqNullSafe(F.col("_key")), "left"
        )
        return joined_df.withColumn("_lane", salt).drop("_key", "_lanes")

    salted_fact_df = add_salt(fact_df, F.spark_partition_id() % n_salts)
    salted_dim_df = add_salt(dim_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_fact_df.join(
        salted_dim_df.hint("merge"), [join_key, "_lane"], how
    ).drop("_lane")


def _find_skewed_keys(
    loads: DataFrame, hot_rows: int, broadcast_threshold: int
) -> DataFrame:
    """Return each skewed `_key` with its number of salt buckets, `_lanes`.

    The row limit per bucket is raised if needed to keep the result small enough to broadcast.
    """
    skewed_df = checkpoint(loads.toDF("_key", "rows").filter(F.col("rows") > hot_rows))
    size = measure(skewed_df)
    if size.total_bytes > broadcast_threshold:
        # The keys that exceed this row count are guaranteed to fit within the broadcast threshold.
        hot_rows = (
            skewed_df.agg(F.sum("rows")).first()[0]
            * size.widest_row
            / broadcast_threshold
        )
    n_salts = F.ceil(F.col("rows") / hot_rows).alias("_lanes")
    return skewed_df.select("_key", n_salts).filter(F.col("_lanes") > 1)


def measure(df: DataFrame) -> TableSize:
    """Estimate a DataFrame's in-memory size, which file sizes understate."""
    row_bytes = sum(
        _estimate_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    n_rows, total_bytes, max_row_bytes = df.agg(
        F.count("*"), F.sum(row_bytes), F.max(row_bytes)
    ).collect()[0]
    return TableSize(n_rows, total_bytes or 0, max_row_bytes or 0)


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, (StringType, BinaryType)):
        n_bytes = F.octet_length(value)
    elif isinstance(kind, ArrayType):
        zero = F.lit(0).cast("bigint")
        n_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
        )
    elif isinstance(kind, StructType):
        n_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in kind
        )
    else:
        return F.lit(8)
    return 8 + F.coalesce(n_bytes, F.lit(0))
