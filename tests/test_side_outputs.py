"""Tests for the side output tables that jobs write in addition to their main results."""

from collections import Counter

import pytest

from tablefit.jobs import JOBS
from tests.helpers import (
    column,
    feed_rows,
    page_rows,
    run_duckdb_query,
    collect_records,
)

REJECTED_RATING_LINE_COUNTS = {"blank": 3, "field_count": 3, "bad_value": 7}


def test_pages_with_unknown_categories_are_reported(spark, odd, tmp_path):
    JOBS["encode_new_pages"](spark, odd, str(tmp_path))
    unseen_line_ids = [
        page["line_id"] for page in feed_rows(odd) if page["category"] == "unseen"
    ]
    expected = [
        {"line_id": line_id, "category": "unseen"} for line_id in unseen_line_ids
    ]
    assert (
        unseen_line_ids
        and collect_records(tmp_path / "unknown_categories", "line_id") == expected
    )


def test_category_dictionary_is_saved(spark, odd, tmp_path):
    JOBS["compare_category_feature"](spark, odd, str(tmp_path))
    counts = sorted(Counter(page["category"] for page in page_rows(odd)).items())
    expected = [[category, i, count] for i, (category, count) in enumerate(counts)]
    assert [
        [*row.values()] for row in collect_records(tmp_path / "categories", "category")
    ] == expected


@pytest.mark.parametrize("name", ["popularity_apk"])
def test_summary_reports_mean_average_precision_over_users(spark, odd, tmp_path, name):
    apk_scores = column(collect_records(JOBS[name](spark, odd, str(tmp_path))), "apk")
    expected = {
        "n_users": len(apk_scores),
        "mean_apk": pytest.approx(apk_scores.mean()),
    }
    assert apk_scores.any() and collect_records(tmp_path / "summary") == [expected]


@pytest.mark.parametrize(
    ("name", "table", "reasons"),
    [
        ("load_rating_lines", "rating_lines", REJECTED_RATING_LINE_COUNTS),
        ("merge_ratings", "rating_lines", REJECTED_RATING_LINE_COUNTS),
        (
            "load_movie_catalogue",
            "movie_lines",
            {"blank": 2, "field_count": 2, "bad_value": 2},
        ),
    ],
)
def test_rejected_lines_are_quarantined_with_reasons(
    spark, odd, tmp_path, name, table, reasons
):
    JOBS[name](spark, odd, str(tmp_path))
    lines = {
        row["line_id"]: row["line"]
        for row in collect_records(run_duckdb_query(odd, f"FROM {table}"))
    }
    quarantined = collect_records(tmp_path / "quarantine" / table)
    assert Counter(row["status"] for row in quarantined) == reasons
    assert all(row["line"] == lines[row["line_id"]] for row in quarantined)


def test_unreadable_uploads_are_quarantined_and_counted(spark, odd, tmp_path, caplog):
    JOBS["jpeg_pixel_vectors"](spark, odd, str(tmp_path))
    assert collect_records(tmp_path / "quarantine" / "face_uploads", "path") == [
        {"path": "no_folder", "status": "empty"},
        {"path": "up/a/cut.jpg", "status": "cut_off"},
    ]
    assert "face_uploads: 2 rows rejected" in caplog.text
