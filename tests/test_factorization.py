import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from tablefit.operators.factorization import (
    FactorModel,
    FactorSettings,
    fit_factors,
    training,
)
from tablefit.operators.factorization.layout import arrange
from tablefit.runtime import create_dataframe
from tablefit.sources.ratings import read_stored_ratings
from tests.helpers import column, get_executed_plan, collect_records, stored_rating_rows

SCHEMA = "user_id bigint, movie_id bigint, rating double"
COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


def matrices(model) -> list[np.ndarray]:
    return [
        column(collect_records(model.vectors(side), "id"), "features")
        for side in ("user", "movie")
    ]


def fit_dense_reference(rows: list[dict], settings: FactorSettings) -> list[np.ndarray]:
    """Fit ALS on dense user-by-movie matrices as a reference for the distributed implementation."""
    user_ids, user_idx = np.unique(column(rows, "user_id"), return_inverse=True)
    movie_ids, movie_idx = np.unique(column(rows, "movie_id"), return_inverse=True)
    counts, rating_sums = np.zeros((2, len(user_ids), len(movie_ids)))
    np.add.at(counts, (user_idx, movie_idx), 1)
    np.add.at(rating_sums, (user_idx, movie_idx), column(rows, "rating"))
    terms = np.array([counts, rating_sums, counts])
    if settings.implicit:
        confidence = 1 + settings.alpha * np.abs(rating_sums)
        terms = np.array([confidence, confidence * (rating_sums > 0), rating_sums > 0])

    def solve_factors(fixed, terms):
        ridge = settings.reg * np.eye(settings.rank)
        return np.array(
            [
                np.linalg.lstsq(
                    (fixed.T * weights) @ fixed + reg_counts.sum() * ridge,
                    targets @ fixed,
                )[0]
                for weights, targets, reg_counts in zip(*terms)
            ]
        )

    mean_abs_rating = (
        np.abs(rating_sums[counts > 0] / counts[counts > 0]).mean().round(1)
    )
    user_factors = training.initialize_factors(user_ids, settings, mean_abs_rating)
    for _ in range(settings.iterations):
        movie_factors = solve_factors(user_factors, terms.mT)
        user_factors = solve_factors(movie_factors, terms)
    return [user_factors, movie_factors]


@pytest.mark.parametrize("implicit", [False, True])
@pytest.mark.parametrize("block_pairs", [10_000, 120, 40])
def test_fit_matches_dense_reference_across_block_sizes(
    spark, odd, implicit, block_pairs
):
    settings = FactorSettings(
        rank=8, iterations=5, reg=0.05, implicit=implicit, alpha=2.0
    )
    model = fit_factors(read_stored_ratings(spark, odd), settings, block_pairs)
    for actual, expected in zip(
        matrices(model), fit_dense_reference(stored_rating_rows(odd), settings)
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-4)


def test_block_size_is_bounded_with_skewed_user_and_movie(spark):
    ratings = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS user_id",
        "if(id % 3 = 1, -1, id) AS movie_id",
        "3d AS rating",
    )
    with arrange(ratings.union(ratings), block_pairs=2000) as layout:
        blocks = [
            block
            for side_df in layout.blocks.values()
            for block in collect_records(side_df)
        ]
    assert sum(sum(block["counts"]) for block in blocks) == 2 * 60_000
    assert max(len(block["counts"]) for block in blocks) < 2 * 2000


def test_half_step_shuffles_only_vectors_to_dependent_blocks(spark):
    ratings = spark.range(2000).selectExpr(
        "id AS user_id", "id % 100 AS movie_id", "3d AS rating"
    )
    with arrange(ratings, block_pairs=200) as layout:
        user_routes = layout.blocks["user"].selectExpr(
            "inline(arrays_zip(ids, targets))"
        )
        vectors = user_routes.selectExpr("ids", "array(1d)", "array(targets)").collect()
        vectors = create_dataframe(
            spark, vectors, "id long, features array<double>, targets array<int>"
        )
        movie_factors = training.half_step(
            layout, "movie", vectors, FactorSettings(rank=1, reg=0.5)
        )
        assert [row.features for row in movie_factors.collect()] == [[2.0]] * 100
    assert vectors.count() == 2000
    plan_above_cache = get_executed_plan(movie_factors).partition("InMemoryTableScan")[
        0
    ]
    assert "CoGroup" in plan_above_cache and "Exchange" not in plan_above_cache


@pytest.mark.usefixtures("tight_budget")
def test_prediction_reads_its_pairs_once_and_spreads_a_dominant_user(spark):
    factors = spark.range(600).selectExpr(
        "if(id < 200, 'user', 'movie') AS side",
        "id",
        "if(id = 0, 1600000L, 1L) AS support",
        "array(double(id + 1)) AS features",
    )
    model = FactorModel.from_table(spark.createDataFrame(factors.toArrow()))
    pairs = spark.range(0, 3000, 1, 8).selectExpr(
        "0L AS user_id", "200 + id % 400 AS movie_id"
    )
    predictions = model.predict(pairs).selectExpr("*", "spark_partition_id() AS task")
    assert get_executed_plan(predictions).count("Range (") == 1
    spark.conf.set(COALESCE_PARTITIONS_KEY, False)
    try:
        rows = collect_records(predictions.select("*"))
    finally:
        spark.conf.unset(COALESCE_PARTITIONS_KEY)
    assert np.array_equal(column(rows, "prediction"), column(rows, "movie_id") + 1)
    assert len(rows) == 3000 and np.bincount(column(rows, "task")).max() <= 1500


def test_training_loss_is_comparable_to_mllib_als(spark, small):
    ratings = read_stored_ratings(spark, small).selectExpr(
        "bigint(hash(user_id)) AS user_id",
        "bigint(hash(movie_id)) AS movie_id",
        "rating",
    )
    estimator = ALS(
        rank=50, regParam=0.1, userCol="user_id", itemCol="movie_id", seed=1
    )
    mllib_model = estimator.fit(ratings)
    model = fit_factors(ratings, FactorSettings(reg=0.1))

    def compute_loss(*factor_dfs):
        users, movies = (
            {row.id: np.array(row.features) for row in df.collect()}
            for df in factor_dfs
        )
        return sum(
            (rating - users[u] @ movies[m]) ** 2
            + 0.1 * (users[u] @ users[u] + movies[m] @ movies[m])
            for u, m, rating in ratings.collect()
        )

    max_loss = 1.02 * compute_loss(mllib_model.userFactors, mllib_model.itemFactors)
    assert compute_loss(model.vectors("user"), model.vectors("movie")) < max_loss


def test_recovers_low_rank_matrix_on_held_out_pairs(spark):
    rng = np.random.default_rng(1)
    truth = rng.normal(size=(80, 3)) @ rng.normal(size=(3, 60))
    train_mask = rng.random(truth.shape) < 0.5
    train_df, test_df = (
        create_dataframe(spark, zip(*mask.nonzero(), truth[mask]), SCHEMA)
        for mask in (train_mask, ~train_mask)
    )
    rows = collect_records(
        fit_factors(train_df, FactorSettings(rank=3)).predict(test_df)
    )
    assert (
        np.mean((column(rows, "rating") - column(rows, "prediction")) ** 2)
        < 0.01 * truth.var()
    )


@pytest.mark.parametrize("implicit", [False, True])
def test_factors_are_finite_with_single_extreme_outlier(spark, small, implicit):
    ratings = read_stored_ratings(spark, small).drop("rated_at")
    ratings_with_outlier = ratings.union(
        spark.createDataFrame([(1, 567, 1e80)], SCHEMA)
    )
    model = fit_factors(ratings_with_outlier, FactorSettings(implicit=implicit))
    assert all(np.isfinite(factors).all() for factors in matrices(model))


def test_fit_raises_on_rating_overflow(spark):
    with pytest.raises(Exception, match="too large to factorise"):
        fit_factors(
            spark.createDataFrame([(1, 1, 1e300), (2, 1, 3.0)], SCHEMA),
            FactorSettings(2),
        )


@pytest.mark.parametrize("implicit", [False, True])
def test_factors_are_finite_with_large_ratings(spark, implicit):
    rows = [
        (user, movie, 1e15 if user == 1 else 3.0)
        for user in range(4)
        for movie in range(3)
    ]
    model = fit_factors(
        spark.createDataFrame(rows, SCHEMA), FactorSettings(implicit=implicit)
    )
    assert all(np.isfinite(factors).all() for factors in matrices(model))
