"""Write job output tables and quarantine rejected rows."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablefit.runtime import cached, checkpoint, new_temp_path
from tablefit.sources.records import MalformedInputError, filter_valid, filter_rejected

log = logging.getLogger(__name__)


class Output:
    """A job's output directory, containing one Parquet table per name.

    Defaults to a new path in the cluster's shared directory. Existing tables are never
    overwritten: writing one again raises an error. If `strict`, rejected input rows also raise.
    """

    def __init__(self, spark: SparkSession, location: str | None, strict: bool = False):
        self.spark = spark
        self._strict = strict
        self._is_named = bool(location)
        self.location = (
            str(location).rstrip("/") if location else new_temp_path(spark, "output")
        )

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def write(self, name: str, df: DataFrame, **options: str) -> DataFrame:
        """Write a table and read it back so that downstream steps don't recompute it."""
        df.write.options(**options).parquet(self.path(name))
        log.info("wrote %s", self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_factors(self, name: str, df: DataFrame) -> DataFrame:
        """Write factor vectors with zstd, as Snappy compresses their trailing zero bits poorly."""
        return self.write(name, df, compression="zstd")

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a model or summary, whose size doesn't grow with the data, as a single file."""
        return self.write(name, df.coalesce(1))

    def result(self, df: DataFrame) -> DataFrame:
        """Write `df` as `result` if a location was given; otherwise return it unevaluated."""
        return self.write("result", df) if self._is_named else df

    def quarantine(self, name: str, parsed_df: DataFrame) -> DataFrame:
        """Quarantine the rejected rows of input `name` with their reasons and report the count."""
        rejected_df = self.write(f"quarantine/{name}", filter_rejected(parsed_df))
        if count := rejected_df.count():
            message = (
                f"{name}: {count} rows rejected, see {self.path('quarantine')}/{name}"
            )
            if self._strict:
                raise MalformedInputError(message)
            log.warning(message)
        return rejected_df

    def sift(self, name: str, parsed_df: DataFrame) -> DataFrame:
        """Checkpoint parsed input `name`, quarantine its rejected rows, and return all rows."""
        checkpointed_df = checkpoint(parsed_df)
        self.quarantine(name, checkpointed_df)
        return checkpointed_df

    @contextmanager
    def screened(self, name: str, parsed_df: DataFrame) -> Iterator[DataFrame]:
        """Cache parsed input `name`, quarantine its rejected rows, and yield the valid rows."""
        with cached(parsed_df):
            self.quarantine(name, parsed_df)
            yield filter_valid(parsed_df)
