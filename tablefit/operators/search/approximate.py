"""Approximate neighbours within one table, by the same route at every size.

About the square root of the items are drawn as landmarks, and every item joins the cell of its
closest landmark. A query then looks only in the cells of its few closest landmarks.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.functions.sampling import hash_uniform
from tablefit.operators.blocks import Block, VectorBlocks
from tablefit.operators.ranking import top_k
from tablefit.operators.search.exact import (
    ExactIndex,
    banning_self,
    build_index,
    without_spare_copies,
)
from tablefit.operators.search.results import with_matches
from tablefit.operators.search.space import Space
from tablefit.operators.search.visits import search_cells
from tablefit.runtime import checkpoint

SEED = 7
INITIAL_TRIAL_PROBES = 64


@dataclass(frozen=True)
class LandmarkIndex:
    """Items with their `cell`, and an index of the landmarks, whose ids are the cell numbers."""

    space: Space
    landmarks: ExactIndex
    items: DataFrame
    n_cells: int

    @classmethod
    def build(cls, items: DataFrame, space: Space) -> "LandmarkIndex":
        draw = hash_uniform(F.col("features"), SEED)
        count, lowest = items.agg(F.count("*"), F.min(draw)).first()
        drawn = items.filter(
            draw <= (max(lowest, 1 / math.sqrt(count)) if count else 0)
        )
        drawn = drawn.select("features").distinct()
        landmarks = checkpoint(drawn.withColumn("id", F.monotonically_increasing_id()))
        index = build_index(landmarks, space)
        placed = index.search(items, 1, keep_features=True)
        placed = checkpoint(placed.selectExpr("id", "features", "matches[0] AS cell"))
        return cls(space, index, placed, landmarks.count())

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Replace `features` with the `matches` and `scores` from each query's `probes` cells."""
        # Banned ids are those of items, so the search among landmarks must not see them.
        travellers = queries.withColumnRenamed("banned", "banned_items")
        found = self.landmarks.search(travellers, probes, keep_features=True)
        names = {"matches": "cells"} | dict(zip(travellers.columns, queries.columns))
        routed = checkpoint(found.drop("scores").withColumnsRenamed(names))
        candidates = self._candidates(routed, k, probes)
        return with_matches(routed.drop("cells", "banned", "features"), candidates, k)

    def _candidates(self, routed: DataFrame, k: int, probes: int) -> DataFrame:
        """Visit each query's closest cell first. The others need only give what can beat it."""
        at_home = routed.withColumn("cells", F.slice("cells", 1, 1))
        near = search_cells(at_home, self.items, self.space, k)
        if probes == 1:
            return near
        near = checkpoint(top_k(near, ["id"], [F.desc("score"), "match"], k))
        floors = near.filter(F.col("rank") == k).selectExpr("id", "score AS floor")
        onward = routed.withColumn("cells", F.slice("cells", 2, probes - 1))
        onward = onward.join(floors.hint("shuffle_hash"), "id", "left")
        return near.drop("rank").union(search_cells(onward, self.items, self.space, k))

    def probes_needed(self, k: int, recall: float, trial_queries: int) -> int:
        """How many cells some items, as trial queries, must visit to meet `recall`."""
        drawn = self.items.select("id", "features").orderBy(
            hash_uniform(F.col("id"), SEED)
        )
        trials = checkpoint(drawn.limit(trial_queries))
        # A trial's best match is itself, which proves nothing.
        homes = self._cells_of_true_matches(trials, k + 1)[:, 1:]
        probes = INITIAL_TRIAL_PROBES
        while True:
            routes = (
                self.landmarks.search(trials, probes).toArrow().sort_by("id")["matches"]
            )
            places = [
                route.index(cell) + 1 if cell in route else self.n_cells
                for route, cells in zip(routes.to_pylist(), homes)
                for cell in cells
            ]
            needed = int(np.quantile(places or [1], recall, method="higher"))
            if needed <= probes:
                return needed
            probes *= 4

    def _cells_of_true_matches(self, trials: DataFrame, k: int) -> np.ndarray:
        """For the trial queries in id order, where their best `k` items lie, from a full pass."""
        space = self.space
        points = space.read(trials.toArrow().sort_by("id")["features"].combine_chunks())

        def best(
            scores: np.ndarray, cells: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            order = np.argsort(-scores)[:, :k]
            return np.take_along_axis(scores, order, 1), np.take_along_axis(
                cells, order, 1
            )

        def summarise(block: Block) -> tuple[np.ndarray, np.ndarray]:
            scores = space.score_table(points, space.place(block.vectors))
            return best(scores, np.broadcast_to(block.labels, scores.shape))

        items = VectorBlocks.of(self.items, space.width, label="cell")
        return items.reduce(summarise, lambda a, b: best(*map(np.hstack, zip(a, b))))[1]


def approximate_neighbours(
    vectors: DataFrame,
    space: Space,
    k: int,
    recall: float = 0.97,
    trial_queries: int = 400,
    probes: int | None = None,
) -> DataFrame:
    """Replace `features` with `matches` and `scores`, about `recall` of which are the true best k.

    Scores are exact. Each row visits `probes` cells. Unless given, that is the number with which
    `trial_queries` rows, drawn by a hash of their ids, reach `recall` against a full search. Rows
    whose cells hold fewer than `k` others are searched exactly.
    """
    if space.metric == "dot":
        raise ValueError(
            "approximate search needs a metric in which a vector is closest to itself"
        )
    queries = banning_self(vectors)
    items = checkpoint(without_spare_copies(vectors, k + 1))
    index = LandmarkIndex.build(items, space)
    probes = probes or index.probes_needed(k, recall, trial_queries)
    found = checkpoint(index.search(queries, k, probes))
    is_short = F.size("matches") < k
    if found.filter(is_short).isEmpty():
        return found
    short = queries.join(found.filter(is_short).select("id"), "id", "semi")
    return found.filter(~is_short).unionByName(
        build_index(items, space).search(short, k)
    )
