"""Resolve and read a job's raw inputs.

A job's `source` is either a directory containing each input under its name, or a mapping from
input names to locations. Locations ending in `.parquet` are read as Parquet tables. Other locations
are read as text files for line inputs and as image directories for image inputs.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit import storage
from tablefit.sources.files import read_files, read_lines

Source = str | Mapping[str, str]

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp",
    "rating_lines": "line_id bigint, received_at timestamp, line string",
    "rating_requests": "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp",
    "movie_lines": "line_id bigint, line string",
    "genre_lines": "line_id bigint, line string",
    "page_lines": "line_id bigint, line string",
    "page_feed": "line_id bigint, crawled_at timestamp, line string",
    "face_files": "path string, modified_at timestamp, content binary",
    "face_uploads": "path string, modified_at timestamp, content binary",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
}

# Inputs that may be text files, mapped to the column populated from the file modification time.
LINE_INPUTS = {
    "ratings": "received_at",
    "rating_lines": "received_at",
    "movie_lines": None,
    "genre_lines": None,
    "page_lines": None,
    "page_feed": "crawled_at",
}
IMAGE_INPUTS = ("face_files", "face_uploads")
SUFFIXES = (".parquet", ".tsv", ".txt")


def resolve_input_path(spark: SparkSession, source: Source, name: str) -> str:
    """Return the path of input `name`. In a directory, try each of `SUFFIXES`, then no suffix."""
    if isinstance(source, Mapping):
        if name not in source:
            raise ValueError(f"this job needs a location for {name}")
        return source[name]
    candidates = (f"{source}/{name}{suffix}" for suffix in SUFFIXES)
    return next(
        (path for path in candidates if storage.exists(spark, path)), f"{source}/{name}"
    )


def is_parquet_input(name: str, location: str) -> bool:
    """Return whether input `name` is stored as Parquet at `location`."""
    supports_raw_files = name in LINE_INPUTS or name in IMAGE_INPUTS
    return location.rstrip("/").endswith(".parquet") or not supports_raw_files


def read_input(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read input `name` with its `SCHEMAS` entry or as numbered lines. Images also get `length`."""
    location = resolve_input_path(spark, source, name)
    if is_parquet_input(name, location):
        df = spark.read.schema(SCHEMAS[name]).parquet(location)
        if name in IMAGE_INPUTS:
            return df.withColumn(
                "length", F.coalesce(F.octet_length("content"), F.lit(0))
            )
        return df
    if name in IMAGE_INPUTS:
        return read_files(spark, location)
    lines = read_lines(spark, location)
    time_col = LINE_INPUTS[name]
    return (
        lines.withColumnRenamed("modified_at", time_col)
        if time_col
        else lines.drop("modified_at")
    )
