"""Readers and parsers for the stored rating log and newly delivered rating lines.

Each line has a tab-separated user id, movie id, rating and optional timestamp in Unix seconds.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.text import as_integer, as_number, is_finite, matches, trim_text
from tablefit.runtime import create_dataframe, ensure_parallelism
from tablefit.sources.inputs import SCHEMAS, Source, read_input
from tablefit.sources.records import (
    filter_valid,
    null_unless_valid,
    with_column_evaluated_once,
    with_status,
)

RATING_COLUMNS = ("user_id", "movie_id", "rating")
UNIX_SECONDS_PATTERN = "[0-9]{1,10}"


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse raw lines, adding `status`, `user_id`, `movie_id`, `rating` and `rated_at`.

    Requires a `received_at` column, which is used when a line's timestamp is missing or invalid.
    """
    fields = F.col("fields")
    user_id, movie_id, rating = map(F.col, RATING_COLUMNS)
    unix_seconds = F.get(fields, 3)
    typed_df = with_column_evaluated_once(
        lines, "fields", F.split(trim_text(F.col("line")), "\t")
    ).withColumns(
        {
            "user_id": as_integer(F.get(fields, 0)),
            "movie_id": as_integer(F.get(fields, 1)),
            "rating": as_number(F.get(fields, 2)),
        }
    )
    validated_df = with_status(
        typed_df,
        has_fields=F.size(fields) >= len(RATING_COLUMNS),
        has_values=user_id.isNotNull() & movie_id.isNotNull() & is_finite(rating),
    )
    rated_at = F.when(
        matches(unix_seconds, UNIX_SECONDS_PATTERN),
        F.timestamp_seconds(unix_seconds.try_cast("bigint")),
    ).otherwise(F.col("received_at"))
    columns = null_unless_valid(
        user_id=user_id, movie_id=movie_id, rating=rating, rated_at=rated_at
    )
    return validated_df.withColumns(columns).drop("fields")


def read_delivered_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Read and parse all delivered rating lines, including invalid ones."""
    return parse_ratings(
        ensure_parallelism(read_input(spark, source, "rating_lines"), "line_id")
    )


def read_stored_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Read the rating log (table or text files), dropping null ids and non-finite ratings."""
    log_df = read_input(spark, source, "ratings")
    if "line" in log_df.columns:
        return filter_valid(parse_ratings(log_df)).select(*RATING_COLUMNS, "rated_at")
    return log_df.filter(
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & is_finite(F.col("rating"))
    )


def union_ratings(stored_df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Union stored and delivered ratings without deduplicating."""
    return stored_df.select(*RATING_COLUMNS).union(delivered_df.select(*RATING_COLUMNS))


def rating_requests(
    spark: SparkSession,
    source: Source,
    user_id: int | None = None,
    movie_id: int | None = None,
) -> DataFrame:
    """Read the requests table, or build a single request if either id is given."""
    if user_id is None and movie_id is None:
        return read_input(spark, source, "rating_requests")
    return create_dataframe(
        spark, [(0, user_id, movie_id, None)], SCHEMAS["rating_requests"]
    )


def read_requested_ids(
    spark: SparkSession, source: Source, id_column: str, id_override: int | None = None
) -> DataFrame:
    """Return the distinct requested `user_id` or `movie_id` values, or `id_override` if given."""
    return (
        rating_requests(spark, source, **{id_column: id_override})
        .select(id_column)
        .dropna()
        .distinct()
    )
