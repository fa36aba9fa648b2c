"""Joins queries to the items of the cells they probe, using salted groups of bounded size."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tablefit.operators.joins import join_dimension, measure
from tablefit.operators.search.shard import Shard
from tablefit.operators.search.space import Space
from tablefit.runtime import (
    get_broadcast_threshold,
    checkpoint,
    get_default_parallelism,
)

# Approximate size limit per group, applied separately to items and queries.
MAX_GROUP_BYTES = 32 * 2**20
GROUPS_PER_TASK = 16
GROUP_KEYS = ("cell", "shard", "lane")


def max_group_rows(df: DataFrame, space: Space) -> int:
    """Return the maximum number of vectors a task may hold in memory at once."""
    return 1 + min(MAX_GROUP_BYTES, get_broadcast_threshold(df.sparkSession)) // (
        8 + 8 * space.width
    )


def search_cells(
    queries: DataFrame, items: DataFrame, space: Space, k: int
) -> DataFrame:
    """Return `id, match, score` candidates for each query's top `k` items within its `cells`.

    Both sides are salted to handle skew. A cell with many items is split into shards, and its
    queries are replicated to every shard. A cell with many queries is split into lanes, and its
    items are replicated to every lane. Matches below a query's optional `floor` may be omitted.
    """
    query_cols = [
        name
        for name in ("id", "features", "banned", "floor")
        if name in queries.columns
    ]
    probes = queries.select(*query_cols, F.explode("cells").alias("cell"))
    num_salts = F.ceil(F.count("*") / max_group_rows(items, space))
    salt_counts = checkpoint(
        items.groupBy("cell")
        .agg(num_salts.alias("shards"))
        .join(probes.groupBy("cell").agg(num_salts.alias("lanes")), "cell")
    )
    size = measure(salt_counts)
    items = join_dimension(items, salt_counts, "cell", "inner", size).withColumn(
        "shard", _hash_salt("shards")
    )
    probes = join_dimension(probes, salt_counts, "cell", "inner", size).select(
        *query_cols,
        "cell",
        _explode_salts("shards").alias("shard"),
        _hash_salt("lanes").alias("lane")
    )
    items = items.select(
        "id", "features", "cell", "shard", _explode_salts("lanes").alias("lane")
    )

    def search_group(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        shard = Shard.of(item_table, space)
        columns = [column.combine_chunks() for column in query_table.columns]
        hits = shard.search(pa.record_batch(columns, names=query_table.column_names), k)
        ids = query_table["id"].take(hits.queries)
        matches = shard.ids.take(hits.items)
        return pa.table({"id": ids, "match": matches, "score": hits.scores})

    schema = (
        StructType()
        .add("id", probes.schema["id"].dataType)
        .add("match", items.schema["id"].dataType)
        .add("score", DoubleType())
    )
    # Groups are small but CPU-intensive, so set the partition count instead of leaving it to Spark.
    (num_groups,) = salt_counts.agg(
        F.zeroifnull(F.sum(salt_counts.shards * salt_counts.lanes))
    ).collect()[0]
    num_partitions = max(
        2 * get_default_parallelism(items.sparkSession), num_groups // GROUPS_PER_TASK
    )
    query_df, item_df = (
        df.repartition(num_partitions, *GROUP_KEYS) for df in (probes, items)
    )
    cogrouped = query_df.groupBy(*GROUP_KEYS).cogroup(item_df.groupBy(*GROUP_KEYS))
    return cogrouped.applyInArrow(search_group, schema)


def _hash_salt(count_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(count_col))


def _explode_salts(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))
