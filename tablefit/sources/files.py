"""Read text files as numbered lines and binary files as one row per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit import storage
from tablefit.java import call_java
from tablefit.operators.joins import join_dimension
from tablefit.operators.ranking import with_running_totals
from tablefit.runtime import checkpoint, get_default_parallelism


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the text files at `location` as `line_id, modified_at, line`.

    `line_id` starts at 1 and increases across files in path order, because later lines supersede
    earlier ones. Computing it sorts only one row per file split; the lines are not shuffled.
    """
    lines = checkpoint(
        spark.read.text(location, lineSep="\n").select(
            F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
                "split"
            ),
            F.monotonically_increasing_id().alias("serial"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    split_stats = lines.groupBy("split").agg(
        F.count("*").alias("n"), F.max("serial").alias("last")
    )
    offsets = with_running_totals(split_stats, [], [F.col("split")], ["n"]).select(
        "split", (F.col("running_n") - F.col("last")).alias("shift")
    )
    return join_dimension(lines, offsets, "split").select(
        (F.col("serial") + F.col("shift")).alias("line_id"), "modified_at", "line"
    )


def read_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively read a directory or directory glob as `path, modified_at, length, content`.

    Content is read only if it is selected. Spark's scan skips empty files, so they are added
    separately with a null `modified_at`.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    empty_files = _list_empty_files(spark, location).withColumns(
        {"length": F.lit(0), "content": F.lit(b"")}
    )
    return files.withColumnRenamed("modificationTime", "modified_at").unionByName(
        empty_files, allowMissingColumns=True
    )


def _list_empty_files(spark: SparkSession, location: str) -> DataFrame:
    """Return the `path` of each empty file, distributing the directory listing across tasks."""

    def expand_paths(paths: DataFrame, step: str) -> DataFrame:
        listing = call_java(spark, "EmptyFiles", "array<string>", "path", F.lit(step))
        return paths.select(F.explode(listing).alias("path"))

    pattern = F.lit(storage.qualify_path(spark, location)).alias("path")
    paths = expand_paths(spark.range(1).select(pattern), "matches")
    for step in ("children", "descendants"):
        paths = expand_paths(
            paths.repartition(get_default_parallelism(spark), "path"), step
        )
    return paths
