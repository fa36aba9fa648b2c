"""Test reports against hand-computed values on minimal inputs."""

import pytest

from tablefit.plans import diagnostics, features, histories
from tests.odd_inputs import (
    timestamp_at_hour,
    number_lines,
    make_page_line,
    write_inputs,
)


def test_mean_baseline_mse(spark, tmp_path):
    # The global mean is 3, the user means are 2 and 5, and both movie means are 3.
    source = write_inputs(
        tmp_path,
        ratings=[(1, 10, 1.0, None), (1, 20, 3.0, None), (2, 10, 5.0, None)],
        rating_lines=[
            (1, timestamp_at_hour(0), "2\t20\t4"),
            (2, timestamp_at_hour(0), "3\t30\t1"),
        ],
    )
    assert {
        row[:2]: row[2:]
        for row in histories.baseline_rating_mse(spark, source).collect()
    } == {
        ("global_mean", "stored"): pytest.approx((3, 0, 8 / 3)),
        ("global_mean", "new"): pytest.approx((2, 0, 5 / 2)),
        ("user_mean", "stored"): pytest.approx((3, 0, 2 / 3)),
        ("user_mean", "new"): pytest.approx((1, 1, 1)),
        ("movie_mean", "stored"): pytest.approx((3, 0, 8 / 3)),
        ("movie_mean", "new"): pytest.approx((1, 1, 1)),
    }


def test_threshold_curve_for_single_feature(spark, tmp_path):
    # Scores increase with the feature value and are 0 at the feature mean, which is 0.
    labels_by_value = {1: [1, 1, 0], 0: [1, 0], -1: [0, 0, 0]}
    lines = [
        make_page_line([value], label)
        for value, labels in labels_by_value.items()
        for label in labels
    ]
    source = write_inputs(tmp_path, page_lines=number_lines(lines))
    low, middle, high = sorted(diagnostics.threshold_curve(spark, source).collect())
    assert middle.score_level == 0 < high.score_level == -low.score_level - 1
    assert high[1:] == pytest.approx((2, 1, 2 / 3, 2 / 3, 1 / 5))
    assert middle[1:] == pytest.approx((3, 2, 3 / 5, 1, 2 / 5))
    assert low[1:] == pytest.approx((3, 5, 3 / 8, 1, 1))


def test_missing_value_profile_reports_imputation_and_clipping(spark, tmp_path):
    lines = [make_page_line([value, "?"], 1) for value in ("?", -2, 8, 0)] + [
        make_page_line([3], 0)
    ]
    source = write_inputs(tmp_path, page_lines=number_lines(lines))
    profile = {
        row[:2]: row[2:]
        for row in features.missing_value_profile(spark, source).collect()
    }
    assert profile[1, 0] == (4, 1, 1, 2.0, 1.5, 2.0)
    assert profile[1, 1] == (4, 4, 0, None, 0.0, 0.0)
    assert profile[0, 0] == (1, 0, 0, 3.0, 3.0, 3.0)
