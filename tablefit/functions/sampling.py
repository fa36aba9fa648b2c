"""Deterministic hash-based sampling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_uniform(key: Column, seed: int) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on `key` and `seed`."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(2**53)


def assign_split(key: Column, train_fraction: float = 0.6, seed: int = 123) -> Column:
    """Assign each key to the `train` or `test` split.

    Unlike `randomSplit`, this is stable across repartitioning, reordering and task retries.
    """
    return F.when(hash_uniform(key, seed) < train_fraction, "train").otherwise("test")
