"""Jobs that query user rating histories and evaluate recommender baselines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.metrics import average_precision
from tablefit.operators.joins import join_dimension
from tablefit.operators.ranking import top_k
from tablefit.operators.ratings import with_titles
from tablefit.runtime import checkpoint
from tablefit.sources.inputs import Source
from tablefit.sources.movies import movie_titles
from tablefit.sources.outputs import Output
from tablefit.sources.ratings import (
    RATING_COLUMNS,
    read_delivered_ratings,
    read_requested_ids,
    read_stored_ratings,
)
from tablefit.sources.records import filter_valid

# Each baseline predicts the mean stored rating grouped by this column (None for the global mean).
BASELINE_GROUP_KEYS = {
    "global_mean": None,
    "user_mean": "user_id",
    "movie_mean": "movie_id",
}


def user_ratings(
    spark: SparkSession, source: Source, *, user_id: int | None = None
) -> DataFrame:
    """Return all stored ratings for the requested users, or only for `user_id` if provided."""
    ratings = read_stored_ratings(spark, source).select(*RATING_COLUMNS)
    return join_dimension(
        ratings,
        read_requested_ids(spark, source, "user_id", user_id),
        "user_id",
        "semi",
    )


def top_rated_titles(spark: SparkSession, source: Source, *, k: int = 10) -> DataFrame:
    """Return each user's top `k` ratings with their movie titles."""
    ratings = read_stored_ratings(spark, source).select(*RATING_COLUMNS)
    top_ratings = top_k(ratings, ["user_id"], [F.desc("rating"), "movie_id"], k)
    return with_titles(top_ratings, movie_titles(spark, source)).select(
        "user_id", "rank", "movie_id", "rating", "title", "title_order"
    )


def baseline_rating_mse(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the MSE of the global, user and movie mean baselines on stored and new ratings.

    A group's MSE is its variance plus the squared difference between its mean and the prediction,
    so one grouped aggregation is enough and the means need not be joined back to the ratings.
    """
    datasets = {
        "stored": read_stored_ratings(spark, source),
        "new": filter_valid(read_delivered_ratings(spark, source)),
    }
    stored_ratings, new_ratings = (
        df.select("user_id", "movie_id", F.col("rating").alias(name))
        for name, df in datasets.items()
    )
    group_keys = [
        F.struct(
            F.lit(name).alias("predictor"),
            (F.col(key) if key else F.lit(0)).alias("key"),
        )
        for name, key in BASELINE_GROUP_KEYS.items()
    ]
    group_errors = (
        stored_ratings.unionByName(new_ratings, allowMissingColumns=True)
        .select(*datasets, F.inline(F.array(*group_keys)))
        .groupBy("predictor", "key")
        .agg(*[_group_error(name).alias(name) for name in datasets])
    )
    metric_structs = [
        _baseline_error(predictor, name)
        for predictor in BASELINE_GROUP_KEYS
        for name in datasets
    ]
    return group_errors.agg(F.array(*metric_structs).alias("rows")).select(
        F.inline("rows")
    )


def _group_error(dataset: str) -> Column:
    """Aggregate a group's rating count and sum of squared errors for `dataset`.

    The error is null if the group has no stored mean.
    """
    mse = F.var_pop(dataset) + F.pow(F.avg(dataset) - F.avg("stored"), 2)
    return F.struct(
        F.count(dataset).alias("n"), (F.count(dataset) * mse).alias("error")
    )


def _baseline_error(predictor: str, dataset: str) -> Column:
    group = F.when(F.col("predictor") == predictor, F.col(dataset))
    n_scored = F.sum(F.when(group["error"].isNotNull(), group["n"]))
    return F.struct(
        F.lit(predictor).alias("predictor"),
        F.lit(dataset).alias("dataset"),
        F.zeroifnull(n_scored).alias("n_scored"),
        F.zeroifnull(F.sum(F.when(group["error"].isNull(), group["n"]))).alias(
            "n_cold"
        ),
        F.try_divide(F.sum(group["error"]), n_scored).alias("mse"),
    )


def popularity_apk(
    spark: SparkSession, source: Source, output: str | None = None, *, k: int = 10
) -> DataFrame:
    """Compute per-user average precision at `k` for a baseline recommending the most rated movies.

    Writes `result` and `summary`, with the mean over users (MAP@k).
    """
    ratings = read_stored_ratings(spark, source)
    popular_movies = (
        ratings.groupBy("movie_id").count().orderBy(F.desc("count"), "movie_id").take(k)
    )
    popular_ids = F.lit([row.movie_id for row in popular_movies]).cast("array<bigint>")
    position = F.col("position")
    user_metrics = checkpoint(
        ratings.select(
            "user_id",
            F.array_position(popular_ids, F.col("movie_id")).alias("position"),
        )
        .unionByName(
            read_requested_ids(spark, source, "user_id"), allowMissingColumns=True
        )
        .groupBy("user_id")
        .agg(
            F.count(position).alias("n_actual"),
            F.sort_array(F.collect_set(F.when(position > 0, position))).alias("hits"),
        )
        .select(
            "user_id",
            "n_actual",
            F.size("hits").alias("n_hits"),
            average_precision(F.col("hits"), F.col("n_actual"), k).alias("apk"),
        )
    )
    out = Output(spark, output)
    out.report(
        "summary",
        user_metrics.agg(F.count("*").alias("n_users"), F.avg("apk").alias("mean_apk")),
    )
    return out.result(user_metrics)
