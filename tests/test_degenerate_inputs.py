"""Test that every job handles empty inputs and inputs with a single valid row."""

import math

import numpy as np
import pytest

from tablefit.jobs import JOBS
from tablefit.sources.inputs import SCHEMAS
from tests.helpers import collect_records
from tests.odd_inputs import timestamp_at_hour, make_page_line, write_inputs
from tests.picture_files import encode_jpeg, encode_png


@pytest.fixture(scope="module", params=["empty", "single"])
def scanty(request, spark, tmp_path_factory):
    raster = np.full((3, 3, 3), 90, np.uint8)
    single_row_tables = {
        "ratings": [(1, 567, 4.0, None)],
        "rating_lines": [(1, timestamp_at_hour(0), "1\t567\t2")],
        "rating_requests": [(1, 1, 567, timestamp_at_hour(0))],
        "movie_lines": [(1, "567|Title")],
        "genre_lines": [(1, "Drama|0")],
        "page_lines": [(1, make_page_line([1], 1))],
        "page_feed": [(1, timestamp_at_hour(0), make_page_line([2], 0))],
        "face_files": [("a.png", timestamp_at_hour(0), encode_png(raster))],
        "face_uploads": [("a.jpg", timestamp_at_hour(0), encode_jpeg(spark, raster))],
        "embeddings": [(1, [0.5] * 64, None)],
    }
    tables = (
        single_row_tables if request.param == "single" else dict.fromkeys(SCHEMAS, [])
    )
    return write_inputs(tmp_path_factory.mktemp(request.param), **tables)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", JOBS)
def test_job_returns_finite_values_and_releases_caches(spark, scanty, name):
    for row in collect_records(JOBS[name](spark, scanty)):
        for value in row.values():
            entries = value if isinstance(value, list) else [value]
            assert all(
                math.isfinite(entry) for entry in entries if isinstance(entry, float)
            )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
