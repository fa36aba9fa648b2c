"""Streaming jobs for rating lines and recommendation requests. Late data is never dropped."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.dates import to_utc_date
from tablefit.functions.metrics import squared_error
from tablefit.operators.factorization import FACTOR_SCHEMA, FactorModel
from tablefit.operators.joins import join_dimension
from tablefit.operators.ranking import top_k
from tablefit.operators.ratings import PAIR, latest_ratings
from tablefit.operators.search import Space, build_index, without_spare_copies
from tablefit.plans.recommender import rating_model
from tablefit.sources.inputs import SCHEMAS, Source
from tablefit.sources.outputs import Output
from tablefit.sources.ratings import RATING_COLUMNS, parse_ratings, read_stored_ratings
from tablefit.sources.records import filter_valid
from tablefit.sources.tables import (
    AppendTable,
    UpsertTable,
    VersionedTable,
    load_or_compute_table,
)
from tablefit.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    process_with_quarantine,
    open_stream,
)

RESPONSE_SCHEMA = """
    request_id bigint, user_id bigint, requested_at timestamp,
    known_user boolean, recommended array<bigint>
"""
DAILY_ERROR_SCHEMA = """
    received_day date, n_scored bigint, n_cold bigint,
    baseline_squares double, squares double, baseline_rmse double, rmse double
"""


def stream_merge_ratings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest rating per user and movie. Late records never overwrite newer ratings.

    Writes `latest_ratings` and `quarantine/rating_lines`.
    """
    out = Output(spark, output)
    table = UpsertTable(
        out,
        "latest_ratings",
        f"{SCHEMAS['ratings']}, n_lines bigint",
        keys=PAIR,
        merge=lambda df: latest_ratings(df, F.sum("n_lines").alias("n_lines")),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            batch_df.selectExpr(*RATING_COLUMNS, "rated_at", "1L AS n_lines"), batch_id
        )

    lines_df = open_stream(source, "rating_lines", out, files_per_batch)
    process_with_quarantine(lines_df, parse_ratings, "rating_lines", out, upsert_batch)
    return table.read()


def stream_top_rated(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    k: int = 10,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each user's highest ratings, storing at most `k` rows per user.

    Writes `top_rated`.
    """
    out = Output(spark, output)

    def select_top_ratings(df: DataFrame) -> DataFrame:
        return top_k(df, ["user_id"], [F.desc("rating"), "movie_id", "line_id"], k)

    ratings_df = _read_rating_stream(source, out, files_per_batch).select(
        "user_id",
        F.lit(None).cast("int").alias("rank"),
        "movie_id",
        "rating",
        "line_id",
    )
    table = UpsertTable(
        out, "top_rated", ratings_df.schema, keys=["user_id"], merge=select_top_ratings
    )
    process_available_batches(ratings_df, out, table.upsert)
    return table.read()


def stream_recommend(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    k: int = 10,
    model: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Recommend the user's top `k` movies for each request. Unknown users get an empty list.

    Writes `answers` and `factors`.
    """
    out = Output(spark, output)
    factor_model = _load_model_snapshot(source, out, model)
    movie_vectors = without_spare_copies(factor_model.vectors("movie"), k)
    index = build_index(movie_vectors, Space(factor_model.rank, "dot"))
    responses_table = AppendTable(out, "answers", RESPONSE_SCHEMA)

    def process_requests(batch_df: DataFrame, batch_id: int) -> None:
        user_vectors = factor_model.vectors_of(
            "user", batch_df.select("user_id").distinct()
        )
        recommendations_df = index.search(user_vectors, k).selectExpr(
            "id AS user_id", "matches"
        )
        responses_df = join_dimension(batch_df, recommendations_df, "user_id").select(
            "request_id",
            "user_id",
            "requested_at",
            F.col("matches").isNotNull().alias("known_user"),
            F.coalesce("matches", F.array()).alias("recommended"),
        )
        responses_table.append(responses_df, batch_id)

    process_available_batches(
        open_stream(source, "rating_requests", out, files_per_batch),
        out,
        process_requests,
    )
    return responses_table.read()


def stream_rating_error(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    model: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Monitor the factor model's daily RMSE and cold-start count, which indicate when to retrain.

    `baseline_rmse` is the error from always predicting the mean stored rating. Writes
    `daily_errors`, `factors` and `mean_rating`.
    """
    out = Output(spark, output)
    factor_model = _load_model_snapshot(source, out, model)
    training_mean_df = read_stored_ratings(spark, source).agg(
        F.avg("rating").alias("mean")
    )
    (mean_rating,) = load_or_compute_table(
        out, "mean_rating", "mean double", lambda: training_mean_df
    ).collect()[0]
    errors_table = VersionedTable(out, "daily_errors", DAILY_ERROR_SCHEMA)
    rating = F.col("rating")
    prediction = F.col("prediction")
    metric_columns = {
        "n_scored": prediction.isNotNull().cast("bigint"),
        "n_cold": prediction.isNull().cast("bigint"),
        "baseline_squares": squared_error(
            rating, F.when(prediction.isNotNull(), mean_rating)
        ),
        "squares": squared_error(rating, prediction),
    }

    def update_daily_errors(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = factor_model.predict(batch_df).withColumn(
            "received_day", to_utc_date(F.col("received_at"))
        )
        totals_df = (
            errors_table.read(before=batch_id)
            .unionByName(
                scored_df.withColumns(metric_columns), allowMissingColumns=True
            )
            .groupBy("received_day")
            .agg(*[F.sum(name).alias(name) for name in metric_columns])
            .withColumn(
                "baseline_rmse", F.sqrt(F.try_divide("baseline_squares", "n_scored"))
            )
            .withColumn("rmse", F.sqrt(F.try_divide("squares", "n_scored")))
        )
        errors_table.store(totals_df, batch_id)

    process_available_batches(
        _read_rating_stream(source, out, files_per_batch), out, update_daily_errors
    )
    return errors_table.read().drop("baseline_squares", "squares")


def _read_rating_stream(source: Source, out: Output, files_per_batch: int) -> DataFrame:
    return filter_valid(
        parse_ratings(open_stream(source, "rating_lines", out, files_per_batch))
    )


def _load_model_snapshot(source: Source, out: Output, model: str | None) -> FactorModel:
    """Load the factors saved on the job's first run, so restarts don't change predictions.

    The run that trains the model reuses the files written during training for vector lookups.
    """
    factor_files = {}

    def load_or_fit_factors() -> DataFrame:
        factor_model = rating_model(out.spark, source, model)
        factor_files.update(factor_model.files)
        return factor_model.factors

    factors_df = load_or_compute_table(
        out, "factors", FACTOR_SCHEMA, load_or_fit_factors
    )
    return replace(FactorModel.from_table(factors_df), files=factor_files)
