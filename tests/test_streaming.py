"""Tests for streaming checkpoint recovery and online model training."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tablefit.jobs import JOBS
from tablefit.operators.blocks import VectorBlocks
from tablefit.operators.online import OnlineKMeans
from tablefit.sources.inputs import SCHEMAS
from tablefit.streaming import pages
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    column,
    feed_rows,
    page_rows,
    collect_records,
    make_vector_df,
)
from tests.odd_inputs import make_page_line, write_inputs


def run_interrupted(spark, job, input_dir: str, input_name: str, tmp_path):
    """Process one file, delete the batch's checkpoint commit, and restart with a second file."""
    landing_dir = tmp_path / "landing.parquet"
    output_dir = tmp_path / "output"
    source = {table: f"{input_dir}/{table}.parquet" for table in SCHEMAS} | {
        input_name: str(landing_dir)
    }
    rows = pq.read_table(f"{input_dir}/{input_name}.parquet")
    landing_dir.mkdir()
    pq.write_table(rows[len(rows) // 2 :], landing_dir / "first.parquet")
    job(spark, source, str(output_dir))
    for commit_file in (output_dir / "progress" / "commits").iterdir():
        commit_file.unlink()
    pq.write_table(rows[: len(rows) // 2], landing_dir / "second.parquet")
    return job(spark, source, str(output_dir))


@pytest.mark.parametrize(
    ("job", "name"),
    [
        ("stream_column_summary", "page_feed"),
        ("stream_classify_pages", "page_feed"),
        ("stream_daily_metrics", "page_feed"),
        ("stream_naive_bayes", "page_feed"),
        ("stream_merge_ratings", "rating_lines"),
        ("stream_top_rated", "rating_lines"),
        ("stream_rating_error", "rating_lines"),
        ("stream_recommend", "rating_requests"),
        ("stream_mean_face", "face_files"),
    ],
)
def test_resumed_stream_matches_uninterrupted_run(spark, odd, tmp_path, job, name):
    resumed_df = run_interrupted(spark, JOBS[job], odd, name, tmp_path)
    assert_same_rows(resumed_df, JOBS[job](spark, odd, str(tmp_path / "undisturbed")))
    assert (
        len(list((tmp_path / "undisturbed" / "progress" / "commits").glob("[0-9]")))
        == 3
    )


def test_stream_merge_writes_deduplicated_parquet_table(spark, odd, tmp_path):
    result_df = run_interrupted(
        spark, JOBS["stream_merge_ratings"], odd, "rating_lines", tmp_path
    )
    stored_df = spark.read.parquet(f"{tmp_path}/output/latest_ratings")
    assert_same_rows(stored_df.drop("bucket"), result_df)
    assert (
        stored_df.count() == stored_df.select("user_id", "movie_id").distinct().count()
    )
    assert (
        len(collect_records(tmp_path / "output" / "quarantine" / "rating_lines")) == 13
    )


def test_files_per_batch_controls_micro_batch_size(spark, odd, tmp_path):
    landing_dir = tmp_path / "landing.parquet"
    landing_dir.mkdir()
    for i in range(5):
        pq.write_table(
            pq.read_table(f"{odd}/page_feed.parquet")[i::5],
            landing_dir / f"{i}.parquet",
        )
    source = {"page_lines": f"{odd}/page_lines.parquet", "page_feed": str(landing_dir)}
    pages.stream_logistic_fit(spark, source, str(tmp_path / "out"), files_per_batch=3)
    assert len(list(tmp_path.glob("out/model/version=*"))) == 2


def test_online_models_process_each_page_exactly_once_across_restarts(
    spark, odd, tmp_path_factory
):
    feed = feed_rows(odd)
    labeled = [page for page in feed if page["label"] is not None]
    for job, expected_pages in (
        (pages.stream_kmeans, feed),
        (pages.stream_logistic_fit, labeled),
    ):
        model_df = run_interrupted(
            spark, job, odd, "page_feed", tmp_path_factory.mktemp("stream")
        )
        assert set(column(collect_records(model_df), "n_seen")) == {len(expected_pages)}


def test_malformed_feed_lines_are_quarantined_exactly_once(spark, odd, tmp_path):
    run_interrupted(spark, pages.stream_classify_pages, odd, "page_feed", tmp_path)
    quarantined_ids = column(
        collect_records(tmp_path / "output" / "quarantine" / "page_feed"), "line_id"
    )
    assert len(quarantined_ids) == len(set(quarantined_ids)) == 21


@pytest.mark.parametrize("folder", ["small", "medium"])
def test_online_models_approximate_batch_models(spark, request, folder):
    source = request.getfixturevalue(folder)
    feed = feed_rows(source)
    train_vectors = column(page_rows(source), "features")
    vectors = brute_force.standardize(column(feed, "features"), train_vectors)

    centroids = collect_records(pages.stream_kmeans(spark, source))
    cost = (
        brute_force.squared_distances(vectors, column(centroids, "center"))
        .min(axis=1)
        .sum()
    )
    assert len(centroids) == 5 and column(centroids, "size").sum() == len(feed)
    assert cost <= 0.9 * vectors.var(axis=0).sum() * len(feed)

    labels = column(feed, "label").astype(float)
    vectors, labels = vectors[~np.isnan(labels)], labels[~np.isnan(labels)]
    weights = column(
        collect_records(pages.stream_logistic_fit(spark, source), "feature"), "weight"
    )
    online_loss_reduction, batch_loss_reduction = (
        math.log(2) - brute_force.logistic_loss(vectors, labels, candidate)
        for candidate in (weights, brute_force.gradient_descent(vectors, labels))
    )
    assert online_loss_reduction >= 0.8 * batch_loss_reduction


def test_centroids_are_initialized_incrementally_from_distinct_pages(
    spark, odd, tmp_path
):
    feed = [(i, None, make_page_line([100 * i], "?")) for i in range(1, 4)]
    write_inputs(tmp_path, page_feed=feed)
    source = {
        "page_lines": f"{odd}/page_lines.parquet",
        "page_feed": f"{tmp_path}/page_feed.parquet",
    }
    sizes = column(
        collect_records(pages.stream_kmeans(spark, source), "cluster"), "size"
    )
    assert sorted(sizes) == [0, 0, 1, 1, 1]


def test_centroid_is_reassigned_to_distant_vector(spark):
    model = OnlineKMeans(np.array([[0.0], [1.0], [10.0]]), np.array([30, 10, 40]))
    updated = model.update(VectorBlocks.of(make_vector_df(spark, [[10], [500]]), 1))
    assert updated.centres.tolist() == [[0.25], [500], [10]]
    assert updated.sizes.tolist() == [40, 1, 41]
