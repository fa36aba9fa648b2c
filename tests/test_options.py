"""Tests that job options have their documented effects."""

import numpy as np
import pytest

from tablefit.jobs import JOBS
from tablefit.plans import classifiers, components, pictures
from tablefit.sources.records import MalformedInputError
from tests import brute_force
from tests.helpers import column, page_rows, collect_records
from tests.odd_inputs import timestamp_at_hour, write_inputs
from tests.picture_files import encode_png


def test_image_jobs_support_custom_dimensions(spark, tmp_path):
    rasters = np.random.default_rng(0).integers(0, 256, (9, 2, 5, 1), np.uint8)
    files = [
        (str(i), timestamp_at_hour(0), encode_png(raster))
        for i, raster in enumerate(rasters)
    ]
    source = write_inputs(tmp_path, face_files=files)
    vectors = rasters.reshape(9, 10)
    centered = vectors - vectors.mean(axis=0)
    loadings = brute_force.svd(centered, 2)[1]

    def collect_column(job, name, *sort_keys, **options):
        return column(
            collect_records(
                job(spark, source, width=5, height=2, **options), *sort_keys
            ),
            name,
        )

    thumbnails = collect_records(
        pictures.image_gray_resize(spark, source, width=5, height=2), "path"
    )
    assert [[*row["pixels"]] for row in thumbnails] == vectors.tolist()
    assert np.array_equal(
        collect_column(pictures.image_pixel_vectors, "features", "path"), vectors
    )
    assert np.allclose(
        collect_column(pictures.mean_center, "features", "path"), centered
    )
    assert np.allclose(
        collect_column(components.pca_fit, "loadings", "component", k=2), loadings.T
    )
    projections = collect_column(
        components.eigen_images, "projection", "path", "component", k=2
    )
    assert np.allclose(projections, (centered @ loadings).ravel())


def test_regularized_trainers_match_expected_weights_after_one_iteration(spark, odd):
    pages = page_rows(odd)
    vectors = column(pages, "features")
    signs = 2 * column(pages, "label") - 1
    logistic = 0.3 * (signs / 2) @ brute_force.standardize(vectors) / len(pages)
    expected = {
        classifiers.svm_fit: 0.3 * signs @ vectors / len(pages),
        classifiers.logistic_fit_l2: logistic,
        classifiers.logistic_fit_l1: np.sign(logistic)
        * (np.abs(logistic) - 0.3 * 0.1).clip(0),
    }
    for job, weights in expected.items():
        rows = collect_records(
            job(spark, odd, reg=0.1, step=0.3, iterations=1), "feature"
        )
        np.testing.assert_allclose(column(rows, "weight"), weights, atol=1e-12)


@pytest.mark.parametrize(
    "name",
    [name for name, job in JOBS.items() if "strict" in (job.__kwdefaults__ or {})],
)
def test_strict_mode_raises_on_malformed_rows(spark, odd, name):
    with pytest.raises(MalformedInputError):
        JOBS[name](spark, odd, strict=True)
