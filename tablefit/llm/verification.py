"""Verify the similarity of candidate sets that share a bucket, without enumerating all pairs.

The result has the same connected components as an all-pairs comparison within every bucket.

1. Compare each set with one pivot, the most central set that it shares a bucket with. This resolves
   a near-duplicate cluster of any size with one comparison per member.
2. Buckets whose members don't all match the same pivot remain unresolved. Prune members that have
   too many unique shingles to be similar to any other. This resolves any number of texts that only
   share a template, with one count per shingle.
3. In groups that still have many unresolved members (`is_stray`), pick one as an additional pivot.
   This resolves the next large near-duplicate cluster, and repeats while their number keeps falling.
4. Compare the remaining unresolved members with all other members, in tiles of bounded size that
   each return only a spanning forest.
"""

import math
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.llm.arrays import flatten_lists, parent_indices, run_start_mask
from tablefit.llm.corpus import checkpoint_and_cleanup

# Target number of shingles on each side of a tile. Each set counts as at least SET_LOAD shingles,
# which also bounds the number of sets.
SLICE_LOAD = 2**18
SET_LOAD = 256
SHINGLES_PER_PRODUCT = 2048

# With up to CROWD unresolved members in a group, tiling is cheaper than another pivot. Pivot rounds
# continue while they cut the unresolved count in larger groups by at least the fraction
# MIN_PROGRESS. They only reduce tiling work and never change the result.
CROWD = 2 * SLICE_LOAD // SET_LOAD
MIN_PROGRESS = 0.05

MEMBER_KEYS = ["group", "node"]


def verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges `a`, `b` between sets whose Jaccard similarity is at least `threshold`.

    `candidates` has each `node`'s shared `buckets` and `centrality`; `sets` has its `shingles`.
    """
    priority = F.struct("centrality", "node")
    members = candidates.select(
        "node", priority.alias("standing"), F.explode("buckets").alias("bucket")
    )
    pivot_matches = _match_pivots(members, sets, threshold)
    cluster_key = F.coalesce("pivot", priority).alias("camp")
    clusters = checkpoint_and_cleanup(
        candidates.join(pivot_matches, "node", "left").select(
            "node", cluster_key, "buckets"
        )
    )
    pruned, extra_edges = _prune_large_groups(
        _prune_by_upper_bound(_build_unresolved_groups(clusters), sets, threshold),
        sets,
        threshold,
    )
    tile_edges = (
        _tiles(pruned, sets)
        .groupBy("group", "row", "column")
        .applyInArrow(
            lambda tile: _find_tile_edges(tile, threshold), "a bigint, b bigint"
        )
    )
    return reduce(
        DataFrame.union,
        [tile_edges, pivot_matches.select("node", "pivot.node"), *extra_edges],
    )


def _is_similar(overlap, total_size, threshold: Fraction):
    """Check the Jaccard threshold with integer math, given intersection and summed set sizes."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _can_reach_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Check if a set of `size` can match one of at least `smallest` by sharing `overlap` shingles."""
    return _is_similar(
        overlap, F.col("size") + F.greatest("smallest", overlap), threshold
    )


def _filter_similar(
    pivot: Column, df: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the rows whose `node` is similar to the `pivot` node."""
    pivot_sets = sets.select(
        F.col("node").alias("pivot_node"), F.col("shingles").alias("theirs")
    )
    overlap = F.size(F.array_intersect("shingles", "theirs")).cast("bigint")
    return checkpoint_and_cleanup(
        df.join(sets, "node")
        .join(pivot_sets, pivot == F.col("pivot_node"))
        .filter(_is_similar(overlap, F.size("shingles") + F.size("theirs"), threshold))
        .select(df.columns)
    )


def _match_pivots(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Assign each node a `pivot` and return the nodes similar to theirs, excluding self-matches."""
    bucket_leaders = checkpoint_and_cleanup(
        members.groupBy("bucket").agg(F.max("standing").alias("leader"))
    )
    pivots = (
        members.join(bucket_leaders, "bucket")
        .groupBy("node")
        .agg(F.max("leader").alias("pivot"))
    )
    pivot = F.col("pivot.node")
    return _filter_similar(
        pivot, pivots.filter(F.col("node") != pivot), sets, threshold
    )


def _build_unresolved_groups(clusters: DataFrame) -> DataFrame:
    """Return the members of buckets that span more than one cluster (`camp`).

    Buckets with the same highest-priority cluster overlap, so they are merged into one `group`.
    """
    members = clusters.select("node", "camp", F.explode("buckets").alias("bucket"))
    unresolved_buckets = checkpoint_and_cleanup(
        members.groupBy("bucket")
        .agg(F.max("camp").alias("leading"), F.min("camp").alias("trailing"))
        .filter(F.col("leading") != F.col("trailing"))
        .select("bucket", F.col("leading.node").alias("group"))
    )
    is_unresolved = (F.col("camp.node") != F.col("group")).alias("is_stray")
    return (
        members.join(unresolved_buckets, "bucket")
        .select("group", "node", is_unresolved)
        .distinct()
    )


def _prune_by_upper_bound(
    groups: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the members whose similarity upper bound reaches `threshold`, with their `size`.

    The bound assumes a set with every shingle that the member shares with any other member, and as
    few additional shingles as the group's minimum set size allows.
    """
    members = checkpoint_and_cleanup(
        groups.join(sets.select("node", F.size("shingles").alias("size")), "node")
    )
    min_sizes = checkpoint_and_cleanup(
        members.groupBy("group").agg(F.min("size").alias("smallest"))
    )
    unique_counts = (
        sets.join(members, "node", "semi")
        .select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("unshared"))
    )
    max_overlap = F.col("size") - F.zeroifnull("unshared")
    return checkpoint_and_cleanup(
        members.join(min_sizes, "group")
        .join(unique_counts, "node", "left")
        .filter(_can_reach_threshold(max_overlap, threshold))
        .select(members.columns)
    )


def _prune_large_groups(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, list[DataFrame]]:
    """Use additional pivots to reduce the number of unresolved members in large groups.

    Return the same members with `is_stray` updated, and the edges found in each round.
    """
    edges, previous_count = [], math.inf
    while True:
        sampled_pivot = F.min_by("node", F.xxhash64("node", F.lit(len(edges)))).alias(
            "pivot"
        )
        groups = (
            members.filter("is_stray")
            .groupBy("group")
            .agg(F.count("*").alias("strays"), sampled_pivot)
        )
        large_groups = groups.filter(F.col("strays") > CROWD)
        unresolved_count = large_groups.agg(F.sum("strays")).first()[0]
        if (
            not unresolved_count
            or unresolved_count > (1 - MIN_PROGRESS) * previous_count
        ):
            return members, edges
        large_groups = checkpoint_and_cleanup(large_groups.drop("strays"))
        large_group_members = checkpoint_and_cleanup(
            members.join(large_groups, "group")
        )
        pivot_matches = _filter_similar(
            F.col("pivot"), large_group_members, sets, threshold
        )
        resolved = _find_resolved_members(
            large_group_members, pivot_matches, sets, threshold
        ).withColumn("is_stray", F.lit(False))
        reclassified = (
            large_group_members.drop("pivot", "is_stray")
            .join(resolved, MEMBER_KEYS, "left")
            .fillna(True)
        )
        members = checkpoint_and_cleanup(
            reclassified.unionByName(members.join(large_groups, "group", "anti"))
        )
        edges = [*edges, pivot_matches.select("node", "pivot")]
        previous_count = unresolved_count


def _find_resolved_members(
    members: DataFrame, pivot_matches: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return a subset of each group in which every pair is already connected or can't be similar.

    If at most CROWD previously resolved members fail to match the new pivot, `pivot_matches` replaces
    the resolved subset. Otherwise the subset is kept, and extended with the pivot matches that share
    too few shingles with all the unmatched members combined to be similar to any of them.
    """
    previously_resolved = members.filter(~F.col("is_stray"))
    unmatched = checkpoint_and_cleanup(
        previously_resolved.join(pivot_matches, MEMBER_KEYS, "anti")
    )
    retained_groups = checkpoint_and_cleanup(
        unmatched.groupBy("group")
        .agg(F.count("*").alias("rivals"), F.min("size").alias("smallest"))
        .filter(F.col("rivals") > CROWD)
    )

    def explode_shingles(df: DataFrame) -> DataFrame:
        with_sets = df.join(retained_groups, "group").join(sets, "node")
        return with_sets.select(
            *MEMBER_KEYS, "size", "smallest", F.explode("shingles").alias("shingle")
        )

    unmatched_shingles = checkpoint_and_cleanup(
        explode_shingles(unmatched).select("group", "shingle").distinct()
    )
    shared_shingles = (
        explode_shingles(pivot_matches)
        .join(unmatched_shingles, unmatched_shingles.columns)
        .groupBy(*MEMBER_KEYS, "size", "smallest")
    )
    ambiguous = shared_shingles.count().filter(
        _can_reach_threshold(F.col("count"), threshold)
    )
    resolved_matches = pivot_matches.join(ambiguous, MEMBER_KEYS, "anti").select(
        MEMBER_KEYS
    )
    return checkpoint_and_cleanup(
        resolved_matches.union(
            previously_resolved.join(retained_groups, "group").select(MEMBER_KEYS)
        ).distinct()
    )


def _tiles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Hash-partition groups into slices and pair each unresolved slice with all in its group."""
    is_unresolved = F.col("is_stray")
    load = F.greatest("size", F.lit(SET_LOAD))
    slice_counts = checkpoint_and_cleanup(
        members.groupBy("group")
        .agg(
            F.ceil(F.sum(F.when(is_unresolved, load)) / SLICE_LOAD).alias("strays"),
            F.ceil(F.sum(F.when(~is_unresolved, load)) / SLICE_LOAD).alias("settled"),
        )
        .dropna(subset="strays")
        .fillna(0, "settled")
    )
    n_unresolved = F.col("strays")
    n_resolved = F.col("settled")
    node_hash = F.xxhash64("node")
    slice_id = F.when(is_unresolved, F.pmod(node_hash, n_unresolved)).otherwise(
        n_unresolved + F.pmod(node_hash, n_resolved)
    )
    n_paired_slices = F.when(is_unresolved, n_unresolved + n_resolved).otherwise(
        n_unresolved
    )
    return (
        members.join(slice_counts, "group")
        .select(
            "group", "node", slice_id.alias("slice"), n_paired_slices.alias("partners")
        )
        .join(sets, "node")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .select(
            "group",
            F.least("slice", "partner").alias("row"),
            F.greatest("slice", "partner").alias("column"),
            "slice",
            "node",
            "shingles",
        )
    )


def _find_tile_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    left, right = (
        np.flatnonzero(pc.equal(tile["slice"], tile[side]).to_numpy())
        for side in ("row", "column")
    )
    shingles, bounds = flatten_lists(tile["shingles"])
    sizes = np.diff(bounds)
    overlaps = intersection_sizes(shingles, bounds, left, right)
    a, b = np.nonzero(
        _is_similar(overlaps, sizes[left, None] + sizes[right], threshold)
    )
    roots = _find_component_roots(len(tile), left[a], right[b])
    nodes = tile["node"].to_numpy()
    is_non_root = roots != np.arange(len(tile))
    return pa.table({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def intersection_sizes(
    elements: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes of `left` and `right` sets. Not valid for self-pairs."""
    order = np.argsort(elements)
    is_run_start = run_start_mask(elements[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    set_ids = parent_indices(bounds)[order[is_shared]]
    element_ids = np.cumsum(is_run_start[is_shared]) - 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for first_id in range(0, element_ids.max(initial=-1) + 1, SHINGLES_PER_PRODUCT):
        start, end = np.searchsorted(
            element_ids, [first_id, first_id + SHINGLES_PER_PRODUCT]
        )
        incidence = np.zeros(
            (len(bounds) - 1, element_ids[end - 1] - first_id + 1), np.float32
        )
        incidence[set_ids[start:end], element_ids[start:end] - first_id] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given edges (`a`, `b`)."""
    roots = np.arange(n_nodes)
    while (needs_merge := a != b).any():
        a, b = a[needs_merge], b[needs_merge]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        a, b = roots[a], roots[b]
    return roots
