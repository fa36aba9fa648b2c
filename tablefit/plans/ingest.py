"""Jobs that parse raw files into typed tables and validate them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.text import parent_path
from tablefit.operators.ratings import PAIR, latest_ratings, merge_latest
from tablefit.runtime import cached, checkpoint, run_concurrently
from tablefit.sources import movies, pages, ratings
from tablefit.sources.inputs import IMAGE_INPUTS, SCHEMAS, Source, read_input
from tablefit.sources.outputs import Output
from tablefit.sources.records import (
    STATUS_BLANK,
    STATUS_OK,
    MalformedInputError,
    filter_valid,
    filter_rejected,
)
from tablefit.sources.tables import AppendTable, UpsertTable

PARSERS = {
    "page_lines": pages.parse_pages,
    "page_feed": pages.parse_feed,
    "rating_lines": ratings.parse_ratings,
    "movie_lines": movies.parse_movies,
    "genre_lines": movies.parse_genres,
}


def load_page_examples(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse the training pages and return every line with its parse status.

    Writes `examples` and `quarantine/page_lines`.
    """
    parsed = pages.parse_pages(pages.page_lines(spark, source), mark_missing=True)
    with_missing_count = parsed.withColumn(
        "n_missing", F.size(F.array_remove("missing", False))
    )
    return _load_parsed_input(
        with_missing_count.drop("missing"),
        "page_lines",
        "examples",
        Output(spark, output),
    )


def load_rating_lines(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse the incoming ratings and return every line with its parse status.

    Writes `ratings` and `quarantine/rating_lines`.
    """
    parsed = ratings.read_delivered_ratings(spark, source).drop(
        "received_at", "rated_at"
    )
    return _load_parsed_input(parsed, "rating_lines", "ratings", Output(spark, output))


def _load_parsed_input(
    parsed: DataFrame, input_name: str, table_name: str, out: Output
) -> DataFrame:
    with cached(parsed):
        valid_df, rejected_df = run_concurrently(
            out.spark,
            lambda: out.write(table_name, filter_valid(parsed)),
            lambda: out.quarantine(input_name, parsed),
        )
    return valid_df.select(
        "line_id", F.lit(STATUS_OK).alias("status"), *valid_df.columns[1:]
    ).unionByName(rejected_df.drop("line"), allowMissingColumns=True)


def load_movie_catalogue(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the title and genre flags from the latest catalogue record for each movie.

    Writes `movies` and `quarantine/movie_lines`.
    """
    out = Output(spark, output)
    with cached(
        movies.parse_movies(read_input(spark, source, "movie_lines"))
    ) as parsed:
        out.quarantine("movie_lines", parsed)
        return out.write("movies", movies.current_movies(parsed))


def load_genre_dictionary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the genre name from the latest dictionary record for each flag position."""
    return movies.current_genres(
        movies.parse_genres(read_input(spark, source, "genre_lines"))
    )


def decode_genres(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Map each movie's genre flags to genre names.

    Writes `result` and `unknown_flags`, the movies with a flag missing from the genre dictionary.
    """
    out = Output(spark, output)
    movie_genres = checkpoint(movies.movie_genres(spark, source))
    out.write("unknown_flags", movie_genres.filter("genres IS NULL").drop("genres"))
    return out.result(movie_genres.drop("unknown_positions"))


def list_image_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count the files and bytes in each image folder without decoding the images.

    Writes `result` and `summary`, with the totals.
    """
    listings = (
        read_input(spark, source, name).select("path", "length")
        for name in IMAGE_INPUTS
    )
    folder_stats = checkpoint(
        reduce(DataFrame.union, listings)
        .groupBy(parent_path(F.col("path")).alias("folder"))
        .agg(
            F.count("*").alias("n_files"),
            F.sum("length").alias("n_bytes"),
            F.min("path").alias("first_path"),
        )
    )
    totals = [F.zeroifnull(F.sum(name)).alias(name) for name in ("n_files", "n_bytes")]
    out = Output(spark, output)
    out.report("summary", folder_stats.agg(F.count("*").alias("n_folders"), *totals))
    return out.result(folder_stats)


def validate_inputs(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Count the lines of each delimited input by parse status to show what training would exclude.

    With `strict`, raise `MalformedInputError` for any invalid line other than a blank genre line.
    """
    statuses = (
        parse(read_input(spark, source, name))
        .select("status", "line_id")
        .withColumn("source", F.lit(name))
        for name, parse in PARSERS.items()
    )
    status_counts = (
        reduce(DataFrame.union, statuses)
        .groupBy("source", "status")
        .agg(F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )
    if strict:
        status_counts = checkpoint(status_counts)
        errors = [
            f"{name}: {n_lines} x {status}, first in line {first_line_id}"
            for name, status, n_lines, first_line_id in sorted(status_counts.collect())
            if status != STATUS_OK and (name, status) != ("genre_lines", STATUS_BLANK)
        ]
        if errors:
            raise MalformedInputError("; ".join(errors))
    return status_counts


def merge_ratings(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert incoming ratings into a table of the latest rating per user and movie.

    Maintains `latest_ratings` and `quarantine/rating_lines`. The first run initializes the table
    from the rating log. Later runs with the same `output` merge into the existing table, so the
    upsert is idempotent.
    """
    out = Output(spark, output)
    table = UpsertTable(out, "latest_ratings", SCHEMAS["ratings"], PAIR, latest_ratings)
    table.upsert(ratings.read_stored_ratings(spark, source), batch=0)
    batch_id = table.next_batch()
    parsed = checkpoint(ratings.read_delivered_ratings(spark, source))
    rejected_df = filter_rejected(parsed)
    incoming_df = latest_ratings(filter_valid(parsed))
    AppendTable(out, "quarantine/rating_lines", rejected_df.schema).append(
        rejected_df, batch_id
    )
    merged_df = checkpoint(merge_latest(table.read(), incoming_df))
    table.upsert(merged_df.filter(F.col("action") != "kept").drop("action"), batch_id)
    return merged_df
