"""Tests for the shuffle volume of factor models, measured with Spark stage metrics."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tablefit.operators.factorization import FactorModel, vector_files
from tablefit.operators.factorization.layout import arrange
from tests.helpers import column, collect_records


def count_shuffled_rows(spark, action) -> int:
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    store = context.statusStore()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteRecords() for stage_id in stage_ids
    )


def make_duplicated_ratings(spark):
    """Build ratings where 100 users each rate 60 movies three times, once per partition."""
    return spark.range(0, 18_000, 1, 3).selectExpr(
        "id % 100 - 50 AS user_id",
        "id DIV 100 % 60 AS movie_id",
        "id % 7 / 2 AS rating",
    )


@pytest.mark.parametrize("routed", [False, True])
def test_partitioning_ratings_does_not_shuffle_individual_pairs(spark, routed):
    def partition_ratings():
        with arrange(make_duplicated_ratings(spark), 3000, routed):
            pass

    assert count_shuffled_rows(spark, partition_ratings) < 1000


@pytest.mark.parametrize("block_pairs", [3000, 200])
def test_duplicates_across_partitions_are_summed_in_one_block(spark, block_pairs):
    ratings_df = make_duplicated_ratings(spark)
    totals = Counter()
    for user_id, movie_id, rating in ratings_df.collect():
        totals[user_id, movie_id] += rating
    with arrange(ratings_df, block_pairs, routed=False) as layout:
        blocks_by_side = {
            side: collect_records(blocks) for side, blocks in layout.blocks.items()
        }
    for side, blocks in blocks_by_side.items():
        actual = []
        for block in blocks:
            ids = np.repeat(block["ids"], np.diff(block["bounds"]))
            partner_ids = np.take(block["partner_ids"], block["partners"])
            pairs = zip(ids, partner_ids) if side == "user" else zip(partner_ids, ids)
            actual += zip(pairs, block["counts"], block["totals"])
        assert sorted(actual) == sorted(
            (pair, 3, total) for pair, total in totals.items()
        )


def test_numpy_and_sql_partition_assignments_match_and_are_balanced(spark):
    ids = [-(2**63), 2**63 - 1, -1, *range(-24_000, 24_000, 24)]
    df = spark.createDataFrame(zip(ids), "id bigint")
    rows = collect_records(
        df.withColumn("home", vector_files.home_partition_column("id", 24))
    )
    partition_ids = vector_files.compute_home_partitions(column(rows, "id"), 24)
    assert np.array_equal(partition_ids, column(rows, "home"))
    assert np.bincount(partition_ids).max() < 1.5 * len(ids) / 24


@pytest.fixture(scope="module")
def grid_source(spark, odd, tmp_path_factory) -> dict[str, str]:
    ratings_path = str(tmp_path_factory.mktemp("grid") / "ratings.parquet")
    make_duplicated_ratings(spark).write.parquet(ratings_path)
    return {path.stem: str(path) for path in Path(odd).glob("*.parquet")} | {
        "ratings": ratings_path
    }


class RatingsPartitioned(Exception):
    """Raised to stop a job once its ratings have been partitioned into blocks."""


def test_vector_lookup_does_not_shuffle_factors(spark, request):
    factors_df = spark.range(0, 5000, 1, 2).selectExpr(
        "'user' AS side", "id", "1L AS support", "array(double(id)) AS features"
    )
    model = FactorModel(factors_df, 1, {"user": 5000, "movie": 0})
    actual = []
    requested_ids_df = spark.range(-5, 6000, 5, 2)
    # Simulate IDs from a large table, which Spark would not broadcast automatically.
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold_key, -1)
    request.addfinalizer(lambda: spark.conf.unset(threshold_key))

    def collect_vectors():
        actual.extend(collect_records(model.vectors_of("user", requested_ids_df), "id"))

    assert count_shuffled_rows(spark, collect_vectors) < 10
    assert actual == [
        {"id": user_id, "features": [user_id]} for user_id in range(0, 5000, 5)
    ]
    request.getfixturevalue("tight_budget")
    assert collect_records(model.vectors_of("user", requested_ids_df), "id") == actual
