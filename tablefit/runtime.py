"""Spark runtime helpers for shared storage, broadcast limits, caching and parallelism."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
BROADCAST_BYTES_CONF_KEY = "spark.tablefit.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20


def is_local_mode(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every machine of the cluster can reach, named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting unset. It then gets a temporary folder,
    which goes when the program ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tablefit-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame, release_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory so that it survives executor loss.

    Set `release_shuffles` in long chains of large shuffles to delete upstream shuffle files.
    Otherwise Spark keeps them until garbage collection, by which time they may fill the disks.
    """
    get_shared_dir(frame.sparkSession)
    # Aliasing assigns new expression IDs, so the result can be joined back to its source.
    aliased_df = frame.toDF(*frame.columns)
    checkpointed_df = aliased_df.checkpoint()
    if release_shuffles:
        aliased_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` within the block. Lineage is preserved, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a table or model that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF_KEY, str(DEFAULT_BROADCAST_BYTES)))


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with too few partitions across all cores before expensive per-row work.

    Large inputs already have enough partitions and are returned without a shuffle.
    """
    parallelism = get_default_parallelism(df.sparkSession)
    return (
        df.repartition(parallelism, *keys)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that their Spark jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from model or report rows. Values may be NumPy scalars or arrays."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(struct_type)
    arrow_table = pa.table(
        [pa.array(column) for column in columns], names=struct_type.names
    )
    return spark.createDataFrame(arrow_table, struct_type)
