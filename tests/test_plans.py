"""Tests for the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest

from tablefit.jobs import JOBS
from tests.helpers import get_executed_plan


@pytest.mark.parametrize(
    "name",
    ["feature_auc", "category_index", "top_rated_titles", "similar_vectors"],
)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(spark, small, name):
    plan = get_executed_plan(JOBS[name](spark, small))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|BatchEvalPython", plan)


def test_user_ratings_prunes_scan_and_avoids_shuffle(spark, small):
    plan = get_executed_plan(JOBS["user_ratings"](spark, small))
    assert "IsNotNull(user_id)" in plan and "rated_at" not in plan
    assert "hashpartitioning" not in plan


def test_ranking_and_ordering_titles_share_one_shuffle(spark, small):
    assert (
        get_executed_plan(JOBS["top_rated_titles"](spark, small)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )
