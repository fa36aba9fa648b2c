"""Tests for face recognition against a brute-force leave-one-out reference."""

import numpy as np
import pytest

from tablefit.operators.templates import fit_templates, classify_leave_one_out
from tablefit.plans.recognition import recognize_faces
from tests import brute_force
from tests.helpers import column, run_duckdb_query, collect_records, make_vector_df
from tests.picture_files import to_grayscale_vector, encode_png, decode_with_spark

PREDICTION_COLUMNS = ("predicted", "distance", "own_distance")


def assert_nearest_templates(
    rows: list[dict], vectors: np.ndarray, labels: np.ndarray
) -> None:
    assert len(rows) == len(vectors)
    for i, row in enumerate(rows):
        train_vectors, train_labels = np.delete(vectors, i, axis=0), np.delete(
            labels, i
        )
        distances = {
            label: np.linalg.norm(
                train_vectors[train_labels == label].mean(axis=0) - vectors[i]
            )
            for label in sorted(set(train_labels.tolist()))
        }
        nearest_label = min(distances, key=distances.get)
        expected = [nearest_label, distances[nearest_label], distances.get(labels[i])]
        assert [row[name] for name in PREDICTION_COLUMNS] == pytest.approx(
            expected, abs=1e-5
        )


def test_both_image_sizes_match_brute_force(spark, source, tmp_path, tmp_path_factory):
    files = {
        row["path"]: row["content"]
        for row in collect_records(run_duckdb_query(source, "FROM face_files"))
    }
    rasters = decode_with_spark(spark, tmp_path_factory.mktemp("faces"), files)
    labels = np.array([path.rpartition("/")[0] for path in rasters])
    result = collect_records(recognize_faces(spark, source, str(tmp_path)), "path")
    summary = collect_records(tmp_path / "summary", "width")
    assert [(row["width"], row["height"]) for row in summary] == [(20, 25), (50, 50)]
    for size in summary:
        gray = np.array(
            [
                to_grayscale_vector(x, size["width"], size["height"])
                for x in rasters.values()
            ]
        )
        centered = gray - gray.mean(axis=0)
        rows = [row for row in result if row["width"] == size["width"]]
        assert_nearest_templates(rows, centered @ brute_force.svd(centered)[1], labels)
        eval_mask = [(labels == label).sum() > 1 for label in labels]
        assert size["share"] == pytest.approx(
            (column(rows, "predicted") == labels)[eval_mask].mean()
        )
    assert len(collect_records(tmp_path / "templates")) == 2 * len(set(labels))
    assert len(collect_records(tmp_path / "mean_faces")) == 2500 + 500
    assert {
        len(row["loadings"]) for row in collect_records(tmp_path / "components")
    } == {2500, 500}


def test_ties_between_identical_images_resolve_to_lowest_label_with_a_template(
    spark, tmp_path
):
    for name in ("a/1.png", "b/1.png", "b/2.png", "c/1.png"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(encode_png(np.full((3, 3, 1), 7, np.uint8)))
    result_df = recognize_faces(
        spark, {"face_files": str(tmp_path)}, widths=[2], heights=[3]
    )
    assert [
        (row["predicted"][-1], row["distance"], row["own_distance"])
        for row in collect_records(result_df, "path")
    ] == [("b", 0, None), ("a", 0, 0), ("a", 0, 0), ("a", 0, None)]


def test_classifies_correctly_when_templates_exceed_broadcast_budget(
    spark, tight_budget
):
    rng = np.random.default_rng(3)
    labels = np.r_[np.zeros(100, int), rng.integers(1, 150, 200)]
    vectors = rng.normal(size=(150, 6))[labels] + rng.normal(0, 0.5, (300, 6))
    df = make_vector_df(spark, vectors, labels=labels)
    predictions_df = classify_leave_one_out(
        df, fit_templates(df, "label", 6), "label", 6
    )
    assert_nearest_templates(collect_records(predictions_df, "id"), vectors, labels)


def test_rejects_mismatched_widths_and_heights(spark, odd):
    with pytest.raises(ValueError, match="height"):
        recognize_faces(spark, odd, widths=[5])
