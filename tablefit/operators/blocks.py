"""Block-wise map-reduce over a vector table, for algorithms that produce model-sized aggregates.

Training scans the same vectors many times. Caching them as matrices lets tasks receive them as raw
bytes, and a single matrix multiplication then serves every model trained in that pass.
"""

import operator
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from tablefit.runtime import cached, get_default_parallelism
from tablefit.tasks import (
    Batches,
    split_batches,
    map_batches,
    serialize_payloads,
    to_matrix,
    unpack,
)

Summary = TypeVar("Summary")
Transform = Callable[[np.ndarray], np.ndarray]

# Below this many cached values, task startup overhead exceeds the cost of the scan.
MIN_TASK_VALUES = 2**18
# Maximum number of partial summaries collected to the driver.
FAN_IN = 64
# Run several tasks per core to balance the load when task sizes are skewed.
TASKS_PER_CORE = 4

_SUMMARY_SCHEMA = StructType().add("payload", BinaryType())


class Block(NamedTuple):
    """A batch of rows as a matrix. `labels` is None unless a label column was specified."""

    vectors: np.ndarray
    labels: np.ndarray | None


@dataclass(frozen=True)
class VectorBlocks:
    """A view of a DataFrame's `features` and optional label column as a sequence of matrices.

    `partitions` is an upper bound on the partition count of `frame`, if known.
    """

    frame: DataFrame
    read: Callable[[Batches], Iterator[Block]]
    no_rows: Block
    partitions: int | None
    transforms: tuple[Transform, ...] = ()

    @classmethod
    def of(
        cls,
        table: DataFrame,
        width: int,
        label: str | None = None,
        partitions: int | None = None,
    ) -> "VectorBlocks":
        """Create uncached blocks that rescan `table` on every pass, with one task per partition."""

        def read_blocks(batches: Batches) -> Iterator[Block]:
            for batch in split_batches(batches, width):
                labels = batch[label].to_numpy() if label else None
                yield Block(to_matrix(batch["features"], width), labels)

        empty_block = Block(np.empty((0, width)), np.empty(0, int) if label else None)
        df = table.select("features", *([label] if label else []))
        return cls(df, read_blocks, empty_block, partitions)

    @property
    def width(self) -> int:
        return _apply_transforms(self.no_rows, self.transforms).vectors.shape[1]

    def map(self, transform: Transform) -> "VectorBlocks":
        """Return a view that lazily applies `transform` to each matrix."""
        return replace(self, transforms=(*self.transforms, transform))

    def reduce(
        self,
        summarize: Callable[[Block], Summary],
        combine: Callable[[Summary, Summary], Summary] = operator.add,
    ) -> Summary:
        """Summarize each block and combine the results, merging on executors unless there are few.

        An empty table returns the summary of an empty block.
        """
        read_blocks = self.read
        transforms = self.transforms

        def aggregate_partition(batches: Batches) -> Batches:
            summaries = (
                summarize(_apply_transforms(block, transforms))
                for block in read_blocks(batches)
            )
            return _combine_summaries(summaries, combine)

        def merge_partials(batches: Batches) -> Batches:
            return _combine_summaries(unpack(batches), combine)

        partials = map_batches(self.frame, aggregate_partition, _SUMMARY_SCHEMA)
        if self.partitions is None or self.partitions > FAN_IN:
            keyed_partials = partials.withColumn(
                "merger", F.spark_partition_id() % FAN_IN
            )
            partials = map_batches(
                keyed_partials.repartition("merger"), merge_partials, _SUMMARY_SCHEMA
            )
        summaries = list(unpack(partials.toArrow().to_batches()))
        return reduce(
            combine,
            summaries or [summarize(_apply_transforms(self.no_rows, transforms))],
        )


@contextmanager
def cached_blocks(
    table: DataFrame, width: int, label: str | None = None
) -> Iterator[VectorBlocks]:
    """Materialize the blocks once and keep them cached until the context exits."""
    blocks = VectorBlocks.of(table, width, label)
    read_blocks = blocks.read

    def serialize_blocks(batches: Batches) -> Batches:
        for block in read_blocks(batches):
            yield pa.record_batch(
                {"values": [block.vectors.size], "payload": serialize_payloads([block])}
            )

    with cached(
        map_batches(blocks.frame, serialize_blocks, "values bigint, payload binary")
    ) as serialized:
        block_sizes = serialized.select(
            "values", F.spark_partition_id().alias("partition")
        )
        n_values, max_partition_id = (
            block_sizes.agg(F.sum("values"), F.max("partition")).fillna(0).collect()[0]
        )
        # Each task emits a summary per pass, so scale the task count with cores rather than rows.
        max_tasks = max(
            FAN_IN, TASKS_PER_CORE * get_default_parallelism(table.sparkSession)
        )
        n_tasks = min(1 + max_partition_id, 1 + n_values // MIN_TASK_VALUES, max_tasks)
        yield replace(
            blocks, frame=serialized.coalesce(n_tasks), read=unpack, partitions=n_tasks
        )


def add_each(left: list, right: list) -> list:
    """Add two lists of summaries element-wise."""
    return [a + b for a, b in zip(left, right, strict=True)]


def _apply_transforms(block: Block, transforms: tuple[Transform, ...]) -> Block:
    vectors = block.vectors.astype(float, copy=False)
    for transform in transforms:
        vectors = transform(vectors)
    return Block(vectors, block.labels)


def _combine_summaries(summaries: Iterator, combine: Callable) -> Batches:
    first = next(summaries, None)
    if first is not None:
        yield pa.record_batch(
            {"payload": serialize_payloads([reduce(combine, summaries, first)])}
        )
