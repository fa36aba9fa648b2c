"""Tests for cross-validation against independent fits of each candidate and fold."""

import numpy as np
import pytest

from tablefit.plans.experiments import cross_validate_classifiers
from tests import brute_force
from tests.helpers import column, page_rows, collect_records
from tests.odd_inputs import make_page_line, write_inputs

MODELS = ["logistic", "l2", "l1", "svm"]


def run_gradient_descent(
    vectors, labels, model: str, step: float, max_rounds: int, **_
) -> np.ndarray:
    weights = np.zeros(vectors.shape[1])
    signs = 2 * labels - 1
    l2_reg = {"l2": 0.1, "svm": 0.01}.get(model, 0)
    for t in range(1, max_rounds + 1):
        margins = signs * (vectors @ weights)
        lr = step / t**0.5
        prev_weights = weights
        grad_scale = (
            margins < 1 if model == "svm" else np.exp(-np.logaddexp(0, margins))
        )
        weights = weights + lr * (
            (signs * grad_scale) @ vectors / len(labels) - l2_reg * weights
        )
        if model == "l1":
            weights = np.sign(weights) * np.maximum(0, np.abs(weights) - 0.01 * lr)
        if t > 1 and np.linalg.norm(weights - prev_weights) < 0.001 * max(
            np.linalg.norm(weights), 1
        ):
            break
    return weights


def test_all_candidates_and_best_model_match_independent_fits(spark, source, tmp_path):
    report = collect_records(
        cross_validate_classifiers(spark, source, str(tmp_path)), "rank"
    )
    pages = page_rows(source)
    vectors, labels, ids = (
        column(pages, name) for name in ("features", "label", "line_id")
    )
    for row in report:
        predicted = np.zeros(len(pages), bool)
        for train in (ids % 5 != fold for fold in range(5)):
            scaled = brute_force.standardize(vectors, vectors[train])
            predicted[~train] = (
                scaled[~train]
                @ run_gradient_descent(scaled[train], labels[train], **row)
                > 0
            )
        counts = [row[name] for name in ("tp", "fp", "fn", "tn")]
        assert counts == brute_force.confusion_counts(predicted, labels)

    sort_keys = [
        (
            -row["tp"] - row["tn"],
            row["max_rounds"],
            row["step"],
            MODELS.index(row["model"]),
        )
        for row in report
    ]
    assert sort_keys == sorted(set(sort_keys)) and list(column(report, "rank")) == list(
        range(1, 81)
    )
    best_model = collect_records(tmp_path / "chosen_model", "feature")
    weights = run_gradient_descent(
        brute_force.standardize(vectors), labels, **report[0]
    )
    assert column(best_model, "weight") == pytest.approx(weights, abs=1e-8)
    assert column(best_model, "mean") == pytest.approx(vectors.mean(axis=0))
    assert collect_records(tmp_path / "quarantine" / "page_lines")


def test_fold_without_training_data_is_predicted_negative(spark, tmp_path):
    lines = [
        (-5, make_page_line([1], 1)),
        (0, make_page_line([2], 1)),
        (5, make_page_line([-1], 0)),
    ]
    source = write_inputs(tmp_path, page_lines=lines)
    report = collect_records(
        cross_validate_classifiers(spark, source, steps=[1], limits=[3]), "rank"
    )
    assert list(column(report, "model")) == MODELS
    assert {(row["tp"], row["fp"], row["fn"], row["tn"]) for row in report} == {
        (0, 0, 2, 1)
    }


def test_supports_text_input_and_custom_param_grid(spark, tmp_path):
    file = tmp_path / "pages.tsv"
    file.write_text("\n".join(make_page_line([i % 2], i % 2) for i in range(30)))
    grid = {
        "models": ["l1", "svm"],
        "steps": [0.5],
        "limits": [2],
        "l1_reg": 9.0,
        "folds": 3,
    }
    report = collect_records(
        cross_validate_classifiers(spark, {"page_lines": str(file)}, **grid), "rank"
    )
    assert [(row["model"], row["tp"], row["tn"]) for row in report] == [
        ("svm", 15, 15),
        ("l1", 0, 15),
    ]
