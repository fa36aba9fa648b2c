"""Parquet tables with idempotent writes keyed by batch id.

Each batch is written to a hidden staging directory and committed atomically by renaming it. Like
Spark's streaming checkpoints, this requires a file system with atomic renames and a single writer.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefit import storage
from tablefit.runtime import create_dataframe
from tablefit.sources.outputs import Output

# The number of hash buckets in an upsert table. A bucket can contain any number of files.
NUM_BUCKETS = 16


class _PartitionDirectories:
    """Base class for tables stored as `<kind>=<number>` partition directories."""

    def __init__(self, out: Output, name: str, schema: StructType | str):
        self._spark = out.spark
        self._location = out.path(name)
        self._schema = schema

    def _folder(self, kind: str, value: int) -> str:
        return f"{self._location}/{kind}={value}"

    def _numbers(self, kind: str) -> list[int]:
        name_parts = (
            name.partition("=")
            for name in storage.list_names(self._spark, self._location)
        )
        return sorted(int(value) for prefix, _, value in name_parts if prefix == kind)

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _commit(self, df: DataFrame, target_path: str, **options) -> None:
        # Evaluate replayed batches too, since that is what advances the streaming state.
        staging_path = f"{self._location}/_staging-{uuid.uuid4().hex}"
        df.write.save(staging_path, "parquet", **options)
        if storage.exists(self._spark, target_path):
            storage.remove(self._spark, staging_path)
        else:
            storage.rename(self._spark, staging_path, target_path)


class AppendTable(_PartitionDirectories):
    """An append-only table that commits each batch exactly once."""

    def batches(self) -> list[int]:
        return self._numbers("batch")

    def append(self, df: DataFrame, batch: int, **options) -> DataFrame:
        """Append a batch unless it is already committed, and return its stored rows."""
        self._commit(df, self._folder("batch", batch), **options)
        return self._read([self._folder("batch", batch)])

    def read(self) -> DataFrame:
        return self._read([self._folder("batch", batch) for batch in self.batches()])


class VersionedTable(_PartitionDirectories):
    """A model or report table that stores a full snapshot for each batch."""

    def versions(self) -> list[int]:
        return self._numbers("version")

    def store(self, df: DataFrame, batch: int) -> None:
        self._commit(df, self._folder("version", batch))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest prior to batch `before`. Empty if none exists."""
        versions = [n for n in self.versions() if before is None or n < before]
        return self._read([self._folder("version", n) for n in versions[-1:]])


class UpsertTable(_PartitionDirectories):
    """A keyed table that supports upserts, readable by any Parquet reader between batches.

    Rows are hash-partitioned on `keys` into `bucket=N` directories. `merge` reduces existing and
    incoming rows to the current records, and a batch rewrites only the affected buckets. These are
    committed atomically to the journal directory `_batch-N`, then swapped into place. The next
    read or upsert completes an interrupted swap.

    Replaced buckets are deleted only if this instance wrote them. Those from earlier runs are
    archived in the batch's journal directory and never read again.
    """

    def __init__(
        self,
        out: Output,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(out, name, schema)
        self._bucket = F.pmod(F.hash(*keys), F.lit(NUM_BUCKETS)).alias("bucket")
        self._merge = merge
        self._written: set[int] = set()

    def next_batch(self) -> int:
        """Return the last committed batch id plus one, or 0 for a new table."""
        name_parts = (
            name.partition("-")
            for name in storage.list_names(self._spark, self._location)
        )
        return (
            max(
                (int(n) for prefix, _, n in name_parts if prefix == "_batch"),
                default=-1,
            )
            + 1
        )

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Merge a batch into the table unless it is already committed."""
        self._swap_in()
        if batch < self.next_batch():
            return
        affected_buckets = set(df.agg(F.collect_set(self._bucket)).first()[0])
        existing_paths = [
            self._folder("bucket", n)
            for n in self._numbers("bucket")
            if n in affected_buckets
        ]
        merged_df = self._merge(
            self._read(existing_paths).unionByName(df) if existing_paths else df
        )
        self._commit(
            merged_df.select("*", self._bucket),
            self._journal(batch),
            partitionBy="bucket",
        )
        self._swap_in()
        self._written |= affected_buckets

    def read(self) -> DataFrame:
        self._swap_in()
        return self._read([self._folder("bucket", n) for n in self._numbers("bucket")])

    def _journal(self, batch: int) -> str:
        return f"{self._location}/_batch-{batch}"

    def _swap_in(self) -> None:
        """Move any pending buckets from the last committed batch into place."""
        journal_path = self._journal(self.next_batch() - 1)
        for name in storage.list_names(self._spark, journal_path):
            kind, _, bucket_id = name.partition("=")
            if kind != "bucket":
                continue
            bucket_path = self._folder("bucket", int(bucket_id))
            if int(bucket_id) in self._written:
                storage.remove(self._spark, bucket_path)
            elif storage.exists(self._spark, bucket_path):
                storage.rename(
                    self._spark, bucket_path, f"{journal_path}/replaced={bucket_id}"
                )
            storage.rename(self._spark, f"{journal_path}/{name}", bucket_path)


def load_or_compute_table(
    out: Output, name: str, schema: StructType | str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Compute and store a table on the job's first run, and reuse it on resumed runs."""
    table = VersionedTable(out, name, schema)
    if not table.versions():
        table.store(compute(), 0)
    return table.read()
