"""Tests for joins, rankings and reductions under key skew."""

from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablefit.operators import blocks
from tablefit.operators.blocks import VectorBlocks
from tablefit.operators.joins import join_dimension, measure
from tablefit.operators.ranking import with_running_totals, top_k
from tablefit.operators.statistics import Moments, compute_moments, shape
from tablefit.runtime import checkpoint, get_shared_dir
from tablefit.sources.ratings import read_stored_ratings
from tests.helpers import assert_same_rows, get_executed_plan, make_vector_df


@pytest.fixture(scope="module")
def skewed(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 2 WHEN id % 7 = 0 THEN NULL ELSE id % 500 END AS key"
    )
    return spark.range(3000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_dimension_join_over_broadcast_budget_matches_plain_join(
    spark, skewed, tight_budget, how
):
    dim_df = spark.range(0, 800, 2).selectExpr(
        "id AS key", "repeat('x', id % 9) AS name"
    )
    joined_df = join_dimension(skewed, dim_df, "key", how, hot_rows=100)
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(dim_df, "key", how))


def test_dimension_join_is_correct_when_hot_keys_exceed_limit(spark, tight_budget):
    fact_df = spark.range(0, 9000, 1, 4).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    dim_df = spark.range(1000).selectExpr("id AS key", "string(id) AS name")
    assert_same_rows(
        join_dimension(fact_df, dim_df, "key", hot_rows=2),
        fact_df.join(dim_df, "key", "left"),
    )


def test_small_dimension_join_does_not_shuffle(spark, skewed):
    joined_df = join_dimension(skewed, spark.range(10).toDF("key"), "key")
    assert "hashpartitioning" not in get_executed_plan(joined_df)


def test_size_estimate_includes_strings_and_arrays(spark):
    rows = [(1, "é" * 500, [1.0] * 100), (2, None, None)]
    size = measure(
        spark.createDataFrame(rows, "id long, text string, values array<double>")
    )
    assert size == (2, 1848, 1824)


def test_top_k_limits_groups_before_shuffle(skewed):
    top_df = top_k(skewed, ["key"], [F.desc("id")], 2)
    assert "Partial" in get_executed_plan(top_df).partition("Exchange")[2]
    assert [row.id for row in top_df.filter("key = 2").orderBy("rank").collect()] == [
        2997,
        2994,
    ]


@pytest.mark.parametrize("by", [[], ["key"]])
def test_range_partitioned_running_totals_match_single_window(spark, skewed, by):
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, False)
    try:
        actual_df = with_running_totals(skewed, by, [F.desc("id")], ["id"])
    finally:
        spark.conf.unset(config_key)
    window = Window.partitionBy(*by)
    expected_columns = {
        "total_id": F.sum("id").over(window),
        "running_id": F.sum("id").over(window.orderBy(F.desc("id"))),
    }
    assert_same_rows(actual_df, skewed.withColumns(expected_columns))


def test_block_reduce_preserves_input_partition_count(spark):
    df = spark.range(0, 100, 1, 100).selectExpr("array(1d) AS features")
    partition_ids = VectorBlocks.of(df, 1).reduce(
        lambda _: {TaskContext.get().partitionId()}, set.union
    )
    assert len(partition_ids) == 100


def test_tree_reduce_merges_partial_moments(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    vectors = np.random.default_rng(0).normal(1e6, 1, (200, 3))
    moments = compute_moments(
        VectorBlocks.of(make_vector_df(spark, vectors).repartition(50), 3)
    )
    assert moments.count == 200
    np.testing.assert_allclose(moments.variance, vectors.var(axis=0, ddof=1), rtol=1e-8)


@given(
    arrays(float, (12, 3), elements=st.integers(-50, 50).map(lambda n: n / 10)),
    st.integers(0, 12),
)
def test_moments_merge_correctly_for_any_split(vectors, split_index):
    merged = Moments.of(vectors[:split_index]) + Moments.of(vectors[split_index:])
    np.testing.assert_allclose(merged.mean, vectors.mean(axis=0), atol=1e-12)
    np.testing.assert_allclose(merged.variance, vectors.var(axis=0, ddof=1), atol=1e-12)
    assert not merged.variance[np.ptp(vectors, axis=0) == 0].any()


def test_rejects_ragged_vectors(spark):
    ragged_df = spark.createDataFrame(
        [([1.0],), ([1.0, 2.0, 3.0],)], "features array<double>"
    )
    with pytest.raises(Exception, match="differ in length"):
        shape(ragged_df).collect()
    with pytest.raises(Exception, match="must hold 2 values"):
        compute_moments(VectorBlocks.of(ragged_df.coalesce(1), 2))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
