"""Partition rated pairs into blocks of bounded size, once by user and once by movie.

An id normally has all its pairs in one block. Hot keys are salted: their pairs are spread across
several blocks by a hash of the partner id. Pairs reach their blocks in a single shuffle as
compressed arrays, which is much smaller and faster than shuffling one row per pair.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.operators.factorization.vector_files import compute_home_partitions
from tablefit.operators.hashing import mix_hash64
from tablefit.runtime import (
    cached,
    checkpoint,
    run_concurrently,
    get_default_parallelism,
)
from tablefit.tasks import Batches, coalesce_batches, map_batches, to_list_array

SIDES = ("user", "movie")

# Bounds on the mean number of pairs per block. One id may use a quarter of the maximum block size.
MAX_BLOCK_PAIRS = 1_000_000
MIN_BLOCK_PAIRS = 75_000

# Each row holds one input batch's `Pairs` for one block. `side` is an index into `SIDES`.
_PARTITIONED_PAIRS_SCHEMA = "side int, block int, size bigint, pairs binary"

_BASE_BLOCK_SCHEMA = """
    side string, block int, ids array<bigint>, is_split array<boolean>, bounds array<bigint>,
    partners array<int>, counts array<bigint>, totals array<double>,
"""
_ROUTED_BLOCK_SCHEMA = (
    _BASE_BLOCK_SCHEMA + "n_targets array<bigint>, targets array<int>"
)
_UNROUTED_BLOCK_SCHEMA = _BASE_BLOCK_SCHEMA + "partner_ids array<bigint>"


class Pairs(NamedTuple):
    """User-movie pairs keyed by one side's ids, with the rating count and sum for each pair."""

    ids: np.ndarray
    partners: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    def summed(self) -> "Pairs":
        """Aggregate duplicate pairs and sort by id and partner."""
        ids, id_idx = np.unique(self.ids, return_inverse=True)
        partner_ids, partner_idx = np.unique(self.partners, return_inverse=True)
        keys, key_idx = np.unique(
            id_idx * len(partner_ids) + partner_idx, return_inverse=True
        )
        id_idx, partner_idx = np.divmod(keys, len(partner_ids))
        counts = np.bincount(key_idx, self.counts).astype(np.int64)
        return Pairs(
            ids[id_idx],
            partner_ids[partner_idx],
            counts,
            np.bincount(key_idx, self.totals),
        )

    @classmethod
    def merged(cls, chunks: Sequence["Pairs"]) -> "Pairs":
        return cls(*map(np.concatenate, zip(*chunks))).summed()

    def compressed(self) -> bytes:
        """Compress with zstd, byte-shuffling first because most byte positions barely vary."""
        byte_planes = np.stack(
            [array.view(np.uint8).reshape(-1, 8).T for array in self]
        )
        return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)

    @classmethod
    def decompressed(cls, data: bytes, n_pairs: int) -> "Pairs":
        shape = len(cls._fields), 8, n_pairs
        byte_planes = np.frombuffer(
            pa.decompress(data, math.prod(shape), "zstd"), np.uint8
        )
        ids, partner_ids, counts, totals = (
            byte_planes.reshape(shape).mT.copy().view(np.int64)[:, :, 0]
        )
        return cls(ids, partner_ids, counts, totals.view(np.float64))


class RatingBlock(NamedTuple):
    """Pairs for a subset of one side's ids. Ids split across multiple blocks come last.

    The pairs of `ids[i]` span `bounds[i]:bounds[i + 1]`. For each pair, `partners` holds an index
    into the block's sorted distinct partner ids. When vectors are routed, `targets` lists the
    opposite-side blocks that need each id's vector, with `n_targets[i]` entries for `ids[i]`.
    Otherwise the block looks up the vectors for `partner_ids`.
    """

    ids: np.ndarray
    is_split: np.ndarray
    bounds: np.ndarray
    partners: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    n_targets: np.ndarray | None = None
    targets: np.ndarray | None = None
    partner_ids: np.ndarray | None = None

    @classmethod
    def from_row(cls, row: pa.Table | pa.RecordBatch) -> "RatingBlock":
        arrays = {
            name: pc.list_flatten(row[name])
            for name in row.column_names
            if name != "block"
        }
        return cls(
            **{
                name: array.to_numpy(zero_copy_only=False)
                for name, array in arrays.items()
            }
        )


class SideStats(NamedTuple):
    """Rating statistics for one side (users or movies).

    `busy` lists `id, n` for hot keys, whose rating count exceeds a quarter of the block size. There
    are therefore at most four times as many hot keys as blocks.
    """

    n_ids: int = 0
    n_ratings: int = 0
    busiest: int = 0
    typical_rating: float = 0.0
    busy: Sequence[tuple[int, int]] = ()


class Placement(NamedTuple):
    """Partitioner for one side's pairs. `slices` is the salt count for each sorted split id."""

    n_blocks: int
    split_ids: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(
        cls,
        stats: SideStats,
        opposite_stats: SideStats,
        n_blocks: int,
        pairs_per_slice: int,
    ) -> "Placement":
        ids, n_ratings = np.array(sorted(stats.busy), np.int64).reshape(-1, 2).T
        # Regardless of its rating count, an id has at most one pair per opposite-side id.
        n_slices = np.ceil(
            np.minimum(n_ratings, opposite_stats.n_ids) / pairs_per_slice
        ).astype(np.uint64)
        return cls(n_blocks, ids[n_slices > 1], n_slices[n_slices > 1])

    def blocks(self, ids: np.ndarray, partner_ids: np.ndarray) -> np.ndarray:
        """Return each pair's block id: its id's home partition, offset by a salt for split ids."""
        block_ids = compute_home_partitions(ids, self.n_blocks)
        is_split = np.isin(ids, self.split_ids)
        n_slices = self.slices[self.split_ids.searchsorted(ids[is_split])]
        block_ids[is_split] += (mix_hash64(partner_ids[is_split]) % n_slices).astype(
            np.int32
        )
        return block_ids % self.n_blocks


class BlockLayout(NamedTuple):
    """One DataFrame per side, where partition i holds the single `RatingBlock` row for block i."""

    blocks: dict[str, DataFrame]
    n_blocks: int
    census: dict[str, SideStats]
    split_sides: set[str]


@contextmanager
def arrange(
    observations: DataFrame, block_pairs: int = MAX_BLOCK_PAIRS, routed: bool = True
) -> Iterator[BlockLayout]:
    """Aggregate duplicate pairs into blocks that stay cached until the context exits.

    If `routed` is true, vectors will be shuffled to the blocks; otherwise the blocks look them up.
    """
    pairs_per_slice = max(1, block_pairs // 4)
    stats = _collect_side_stats(observations, pairs_per_slice)
    parallelism = get_default_parallelism(observations.sparkSession)
    n_blocks = _choose_num_blocks(stats["user"].n_ratings, block_pairs, parallelism)
    placements = [
        Placement.of(stats[side], stats[opposite_side], n_blocks, pairs_per_slice)
        for side, opposite_side in (SIDES, SIDES[::-1])
    ]
    split_sides = {
        side for side, placement in zip(SIDES, placements) if placement.split_ids.size
    }

    ratings_df = observations.selectExpr(
        "bigint(user_id)", "bigint(movie_id)", "double(rating)"
    )
    partition_ratings = partial(
        _partition_ratings, placements=placements, block_pairs=block_pairs
    )
    # Give each block its own task, which hash partitioning on the block id would not guarantee.
    partitioned_df = map_batches(
        ratings_df, partition_ratings, _PARTITIONED_PAIRS_SCHEMA
    ).repartitionById(n_blocks, "block")
    build_blocks = partial(
        _build_blocks, placements=placements, block_pairs=block_pairs, routed=routed
    )
    schema = _ROUTED_BLOCK_SCHEMA if routed else _UNROUTED_BLOCK_SCHEMA
    blocks_df = checkpoint(
        map_batches(partitioned_df, build_blocks, schema), release_shuffles=True
    )
    side_dfs = [blocks_df.filter(F.col("side") == side).drop("side") for side in SIDES]
    if routed:
        # Caching preserves partitioning, so later cogroups don't reshuffle the ratings.
        side_dfs = [df.repartitionById(n_blocks, "block") for df in side_dfs]
    user_blocks_df, movie_blocks_df = side_dfs
    with cached(user_blocks_df), cached(movie_blocks_df):
        run_concurrently(
            observations.sparkSession, user_blocks_df.count, movie_blocks_df.count
        )
        yield BlockLayout(
            {"user": user_blocks_df, "movie": movie_blocks_df},
            n_blocks,
            stats,
            split_sides,
        )


def _collect_side_stats(
    observations: DataFrame, pairs_per_slice: int
) -> dict[str, SideStats]:
    mean_abs_rating = F.round(F.sum("stars") / F.sum("n"), 1)
    hot_keys = F.collect_list(F.when(F.col("n") > pairs_per_slice, F.struct("id", "n")))
    rows = (
        observations.selectExpr(
            "stack(2, 0, user_id, 1, movie_id) AS (side, id)", "rating"
        )
        .groupBy("side", "id")
        .agg(F.count("*").alias("n"), F.sum(F.abs("rating")).alias("stars"))
        .groupBy("side")
        .agg(F.count("*"), F.sum("n"), F.max("n"), mean_abs_rating, hot_keys)
        .collect()
    )
    return dict.fromkeys(SIDES, SideStats()) | {
        SIDES[row.side]: SideStats(*row[1:]) for row in rows
    }


def _choose_num_blocks(n_pairs: int, block_pairs: int, parallelism: int) -> int:
    """Return a block count that keeps the mean block size within `block_pairs`.

    Rounds up to a multiple of `parallelism` unless that would make the blocks too small.
    """
    min_blocks = math.ceil(n_pairs / block_pairs)
    preferred_blocks = min(
        parallelism * math.ceil(min_blocks / parallelism),
        math.ceil(n_pairs / MIN_BLOCK_PAIRS),
    )
    return max(1, min_blocks, preferred_blocks)


def _partition_ratings(
    batches: Batches, placements: list[Placement], block_pairs: int
) -> Batches:
    """Convert ratings to `_PARTITIONED_PAIRS_SCHEMA`, about `block_pairs` ratings at a time."""
    for batch in coalesce_batches(batches, block_pairs):
        user_ids, movie_ids, ratings = (column.to_numpy() for column in batch.columns)
        by_user = Pairs(user_ids, movie_ids, np.ones_like(user_ids), ratings).summed()
        by_movie = by_user._replace(ids=by_user.partners, partners=by_user.ids)
        for side, pairs in enumerate((by_user, by_movie)):
            pair_block_ids = placements[side].blocks(pairs.ids, pairs.partners)
            block_ids, sizes = np.unique(pair_block_ids, return_counts=True)
            order = np.argsort(pair_block_ids, kind="stable")
            chunks = (np.split(array[order], sizes.cumsum()[:-1]) for array in pairs)
            data = pa.array(
                [Pairs(*arrays).compressed() for arrays in zip(*chunks)], pa.binary()
            )
            sides = np.full_like(block_ids, side)
            yield pa.record_batch(
                {"side": sides, "block": block_ids, "size": sizes, "pairs": data}
            )


def _build_blocks(
    batches: Batches, placements: list[Placement], block_pairs: int, routed: bool
) -> Batches:
    """Build a block for each side, aggregating duplicates incrementally to bound memory use."""
    buffers = defaultdict(list)
    unmerged_counts = Counter()
    for batch in batches:
        for row in batch.to_pylist():
            key = row["side"], np.int32(row["block"])
            buffers[key].append(Pairs.decompressed(row["pairs"], row["size"]))
            unmerged_counts[key] += row["size"]
            if unmerged_counts[key] > 2 * block_pairs:
                buffers[key], unmerged_counts[key] = [Pairs.merged(buffers[key])], 0
    for side, block_id in list(buffers):
        pairs = Pairs.merged(buffers.pop((side, block_id)))
        opposite_placement = placements[1 - side] if routed else None
        fields = (
            _build_rating_block(pairs, placements[side], opposite_placement)
            ._asdict()
            .items()
        )
        arrays = {
            name: to_list_array([len(array)], array)
            for name, array in fields
            if array is not None
        }
        yield pa.record_batch({"side": [SIDES[side]], "block": [block_id], **arrays})


def _build_rating_block(
    pairs: Pairs, placement: Placement, opposite_placement: Placement | None
) -> RatingBlock:
    """Build a block from `Pairs.summed` output, with routes if `opposite_placement` is given."""
    order = np.argsort(np.isin(pairs.ids, placement.split_ids), kind="stable")
    pairs = Pairs(*(array[order] for array in pairs))
    is_first = np.append(True, pairs.ids[1:] != pairs.ids[:-1])
    partner_ids, partner_idx = np.unique(pairs.partners, return_inverse=True)
    block = RatingBlock(
        ids=pairs.ids[is_first],
        is_split=np.isin(pairs.ids[is_first], placement.split_ids),
        bounds=np.flatnonzero(np.append(is_first, True)),
        partners=partner_idx.astype(np.int32),
        counts=pairs.counts,
        totals=pairs.totals,
    )
    if opposite_placement is None:
        return block._replace(partner_ids=partner_ids)

    id_idx = is_first.cumsum() - 1
    routes = np.sort(
        id_idx << 32 | opposite_placement.blocks(pairs.partners, pairs.ids)
    )
    routes = routes[np.diff(routes, prepend=-1) > 0]
    return block._replace(
        n_targets=np.bincount(routes >> 32), targets=routes.astype(np.int32)
    )
