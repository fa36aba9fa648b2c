"""Factor models move each vector once, however many ratings or blocks refer to it."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tablefit import storage
from tablefit.operators.factorization import (
    FactorModel,
    FactorSettings,
    fit_factors,
    fold_in,
)
from tablefit.sources.ratings import read_stored_ratings
from tests import test_factorization
from tests.helpers import assert_same_rows, get_executed_plan, collect_records


@pytest.fixture
def unmounted(monkeypatch):
    """Makes the shared folder count as an object store."""
    for module in ("training", "model"):
        target = f"tablefit.operators.factorization.{module}.can_map_files"
        monkeypatch.setattr(target, lambda spark: False)


def read_ids(folder: str) -> list[int]:
    files = Path(folder.removeprefix("file:")).glob("*.arrow")
    return sorted(
        row["id"]
        for file in files
        for row in collect_records(pa.ipc.open_file(file).read_all())
    )


@pytest.fixture
def discarded(monkeypatch) -> list[list[int]]:
    """The ids in each folder of vectors, noted as it is removed."""
    folders, remove = [], storage.remove

    def note(spark, folder: str) -> None:
        if ids := read_ids(folder):
            folders.append(ids)
        remove(spark, folder)

    monkeypatch.setattr(storage, "remove", note)
    return folders


def make_dense_ratings(spark):
    """Each of 40 users rates each of 30 movies."""
    return spark.range(1200).selectExpr(
        "id DIV 30 AS user_id", "id % 30 AS movie_id", "double(1 + id % 7) AS rating"
    )


def count_shuffles(spark, work) -> int:
    context = spark.sparkContext._jsc.sc()
    first = context.newShuffleId()
    work()
    return context.newShuffleId() - first - 1


@pytest.mark.parametrize("implicit", [False, True])
def test_further_iterations_shuffle_nothing(spark, implicit):
    def shuffles(iterations: int) -> int:
        settings = FactorSettings(4, iterations, implicit=implicit)
        return count_shuffles(
            spark, lambda: fit_factors(make_dense_ratings(spark), settings, 200)
        )

    assert shuffles(3) == shuffles(1)


@pytest.mark.parametrize("block_pairs", [10_000, 100])
def test_more_blocks_make_no_more_copies_of_a_vector(spark, discarded, block_pairs):
    model = fit_factors(
        make_dense_ratings(spark), FactorSettings(4, iterations=2), block_pairs
    )
    users, movies = list(range(40)), list(range(30))
    assert discarded == [users, movies, users]
    assert [read_ids(files.address) for files in model.files.values()] == [
        users,
        movies,
    ]


@pytest.mark.parametrize("implicit", [False, True])
def test_an_unmounted_store_gives_the_same_fit(spark, odd, request, implicit):
    settings = FactorSettings(rank=8, iterations=4, reg=0.05, implicit=implicit)
    mapped = fit_factors(read_stored_ratings(spark, odd), settings, 40)
    request.getfixturevalue("unmounted")
    shuffled = fit_factors(read_stored_ratings(spark, odd), settings, 40)
    assert_same_rows(mapped.factors.drop("features"), shuffled.factors.drop("features"))
    for sides in zip(*map(test_factorization.matrices, (mapped, shuffled))):
        np.testing.assert_allclose(*sides, atol=1e-5)


def test_a_model_beyond_the_budget_predicts_without_moving_the_pairs(spark, request):
    factors = spark.range(500).selectExpr(
        "if(id < 200, 'user', 'movie') AS side",
        "if(id < 200, id, id + 9007199254741000) AS id",
        "1L AS support",
        "array(sin(id), cos(id), 1 / (id + 3)) AS features",
    )
    model = FactorModel.from_table(spark.createDataFrame(factors.toArrow()))
    pairs = spark.range(0, 3000, 1, 3).selectExpr(
        "id",
        "nullif(id % 211, 5) AS user_id",
        "nullif(190 + id % 317, 300) + 9007199254741000 AS movie_id",
    )
    expected = collect_records(model.predict(pairs), "id")
    request.getfixturevalue("tight_budget")
    predicted = model.predict(pairs)
    assert "Exchange" not in get_executed_plan(predicted)
    assert collect_records(predicted, "id") == expected
    assert len({(row["known_user"], row["known_movie"]) for row in expected}) == 4


def test_a_trained_model_beyond_the_budget_predicts_without_any_shuffle(spark, request):
    ratings, found = make_dense_ratings(spark), []
    model = fit_factors(ratings, FactorSettings(4, iterations=1), block_pairs=100)
    expected = collect_records(model.predict(ratings), "user_id", "movie_id")
    request.getfixturevalue("tight_budget")
    assert (
        count_shuffles(
            spark, lambda: found.extend(collect_records(model.predict(ratings)))
        )
        == 0
    )
    assert found == expected


@pytest.mark.usefixtures("unmounted", "tight_budget")
def test_prediction_on_an_unmounted_store_spreads_a_dominant_user(spark):
    test_factorization.test_prediction_reads_its_pairs_once_and_spreads_a_dominant_user(
        spark
    )


def test_folding_in_stores_each_vector_once(spark, request):
    ratings = make_dense_ratings(spark)
    model = fit_factors(ratings, FactorSettings(4, iterations=1))
    mapped = fold_in(ratings, model, block_pairs=100)
    stored = [read_ids(files.address) for files in mapped.files.values()]
    assert stored == [list(range(40)), list(range(30))]
    request.getfixturevalue("unmounted")
    assert_same_rows(mapped.factors, fold_in(ratings, model, block_pairs=100).factors)
