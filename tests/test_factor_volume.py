"""Tests for the shuffle volume, write volume and compute cost of factor model jobs."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tablefit import storage
from tablefit.jobs import JOBS
from tablefit.operators import blocks
from tablefit.operators.factorization import FactorSettings, fit_factors, training
from tablefit.operators.factorization.layout import Pairs, arrange
from tablefit.operators.factorization.vector_files import VectorFiles
from tablefit.runtime import checkpoint
from tablefit.sources.ratings import read_stored_ratings
from tests.helpers import assert_same_rows, collect_records

N_USERS = 20_000
N_MOVIES = 600
N_RATINGS = 100_000
N_REQUESTS = 30
RANK = FactorSettings.rank


@pytest.fixture(scope="module")
def cinema(spark, odd, tmp_path_factory) -> dict[str, str]:
    """Write synthetic inputs: five random ratings per user, plus a new rating for a few users."""
    timestamp_sql = "timestamp'2024-01-01 12:00:00'"
    tables = {
        "ratings": spark.range(0, N_RATINGS, 1, 2).selectExpr(
            f"id DIV {N_RATINGS // N_USERS} AS user_id",
            f"pmod(xxhash64(id), {N_MOVIES}) AS movie_id",
            "double(1 + pmod(hash(id), 5)) AS rating",
            f"{timestamp_sql} AS rated_at",
        ),
        "rating_lines": spark.range(0, 200, 1, 1).selectExpr(
            "id AS line_id",
            f"{timestamp_sql} AS received_at",
            "concat_ws('\t', 7 * id, 3 * id, 4) AS line",
        ),
        "rating_requests": spark.range(0, N_REQUESTS, 1, 1).selectExpr(
            "id AS request_id",
            "11 * id AS user_id",
            "5 * id AS movie_id",
            f"{timestamp_sql} AS requested_at",
        ),
        "movie_lines": spark.range(0, N_MOVIES, 1, 1).selectExpr(
            "id AS line_id", "concat(id, '|Film ', id, '|||', repeat('|0', 19)) AS line"
        ),
    }
    input_dir = tmp_path_factory.mktemp("cinema")
    for name, df in tables.items():
        df.write.parquet(str(input_dir / f"{name}.parquet"))
    return {
        path.stem: str(path)
        for directory in (odd, input_dir)
        for path in Path(directory).glob("*.parquet")
    }


@pytest.fixture(scope="module")
def trained(spark, cinema):
    return fit_factors(read_stored_ratings(spark, cinema), FactorSettings(iterations=1))


@pytest.fixture
def model(trained, monkeypatch):
    """Stub training with a copy of the pretrained model so that job metrics exclude training."""
    model_copy = replace(trained, files=dict(trained.files))
    monkeypatch.setattr(training, "fit_factor_models", lambda *args: [model_copy])
    return model_copy


def sum_stage_metric(spark, metric: str, action) -> tuple[int, object]:
    """Run `action` and return `metric` summed over its Spark stages, along with its result."""
    spark_context = spark.sparkContext._jsc.sc()
    first_job_id = spark_context.dagScheduler().numTotalJobs()
    result = action()
    spark_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, spark_context.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    store = spark_context.statusStore()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return (
        sum(
            getattr(store.lastStageAttempt(stage_id), metric)()
            for stage_id in stage_ids
        ),
        result,
    )


def test_vector_file_lookup_matches_join(spark, model):
    ids_df = spark.createDataFrame(
        enumerate([3, None, 3, -1, 0, N_MOVIES]), "place int, id bigint"
    )
    lookup_rows = collect_records(model.with_vectors("movie", ids_df), "place")
    assert [row["place"] for row in lookup_rows] == [0, 2, 4]
    assert lookup_rows == collect_records(
        replace(model, files={}).with_vectors("movie", ids_df), "place"
    )


def get_parquet_size_bytes(directory: Path) -> int:
    return sum(file.stat().st_size for file in directory.rglob("*.parquet"))


@pytest.mark.usefixtures("model")
def test_stream_scoring_reuses_vector_files_from_training(spark, cinema, request):
    expected = JOBS["stream_rating_error"](spark, cinema).toArrow()
    assert expected["n_scored"].to_pylist() == [200]
    request.getfixturevalue("tight_budget")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            VectorFiles, "of", lambda *args: pytest.fail("vectors stored again")
        )
        assert_same_rows(JOBS["stream_rating_error"](spark, cinema), expected)


def make_collinear_points(spark, start: int, end: int):
    return spark.range(start, end, 1, 2).selectExpr(
        "id", "array(double(id)) AS features"
    )


@pytest.fixture
def replaced_files(monkeypatch) -> list[pa.Table]:
    """Capture the contents of the vector files deleted during training."""
    tables, original_remove = [], storage.remove

    def capture_and_remove(spark, directory: str) -> None:
        files = Path(directory.removeprefix("file:")).glob("*.arrow")
        tables.extend(pa.ipc.open_file(file.read_bytes()).read_all() for file in files)
        original_remove(spark, directory)

    monkeypatch.setattr(storage, "remove", capture_and_remove)
    return tables


def with_row_counter(df, accumulator):
    """Wrap `df` so that each evaluation adds its row count to `accumulator`."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def test_block_layout_shuffles_under_ten_bytes_per_rating(spark, cinema):
    def collect_block_counts():
        with arrange(read_stored_ratings(spark, cinema), routed=False) as layout:
            return [
                collect_records(blocks_df.select("counts"))
                for blocks_df in layout.blocks.values()
            ]

    shuffle_bytes, sides = sum_stage_metric(
        spark, "shuffleWriteBytes", collect_block_counts
    )
    assert [sum(sum(block["counts"]) for block in side) for side in sides] == [
        N_RATINGS
    ] * 2
    assert shuffle_bytes < 10 * N_RATINGS


@pytest.mark.parametrize("size", [1, 3])
def test_pair_compression_is_lossless(size):
    ids = np.array([-(2**63), 2**63 - 1, 0])
    totals = np.array([-0.1, 1e300, 5e-324])
    pairs = Pairs(
        *(values[:size] for values in (ids, ~ids, np.array([1, 2**40, 3]), totals))
    )
    for original, restored in zip(pairs, Pairs.decompressed(pairs.compressed(), size)):
        np.testing.assert_array_equal(restored, original, strict=True)


@pytest.fixture
def vectors_scanned(spark, trained, monkeypatch) -> dict:
    """Return accumulators that count the user and movie factor rows a job scans."""
    accumulators = {
        side: spark.sparkContext.accumulator(0) for side in ("user", "movie")
    }
    users_df, movies_df = (
        with_row_counter(
            trained.factors.filter(f"side = '{side}'"), accumulator
        ).selectExpr(f"'{side}' AS side", "id", "support", "features")
        for side, accumulator in accumulators.items()
    )
    instrumented_model = replace(trained, factors=users_df.union(movies_df))
    monkeypatch.setattr(
        training, "fit_factor_models", lambda *args: [instrumented_model]
    )
    return accumulators


def test_movie_cosine_scans_movie_vectors_once(spark, cinema, vectors_scanned):
    rows = collect_records(JOBS["movie_cosine"](spark, cinema, movie_id=7), "movie_id")
    assert len(rows) == N_MOVIES and rows[7]["similarity"] == pytest.approx(1)
    assert not collect_records(JOBS["movie_cosine"](spark, cinema, movie_id=N_MOVIES))
    assert (vectors_scanned["user"].value, vectors_scanned["movie"].value) == (
        0,
        N_MOVIES,
    )


def test_multi_batch_vector_file_round_trip(spark, trained):
    users_df = trained.vectors("user")
    stored_df = VectorFiles.of(users_df, RANK, 1).table(
        spark, "id bigint, features array<double>"
    )
    lookup_df = trained.with_vectors("user", spark.range(N_USERS))
    assert collect_records(stored_df, "id") == collect_records(lookup_df, "id")
