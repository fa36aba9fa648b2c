"""Cross-validation of linear classifiers, sharing each data pass across all folds and candidates.

Candidates that differ only in `max_iterations` share one gradient descent run, whose weights are
recorded at each candidate's limit. The number of passes is the largest limit plus two.
"""

import operator
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.operators.blocks import Block, VectorBlocks, add_each, cached_blocks
from tablefit.operators.encoding import Scaler
from tablefit.operators.evaluation import compute_confusion_matrix
from tablefit.operators.linear import (
    GradientDescentConfig,
    LinearModel,
    loss_derivatives,
)
from tablefit.operators.statistics import Moments


def cross_validate(
    examples: DataFrame,
    width: int,
    candidates: Sequence[GradientDescentConfig],
    fold_key: Column,
    num_folds: int = 5,
) -> np.ndarray:
    """Return each candidate's out-of-fold `tp, fp, fn, tn` counts on `features, label`.

    Each example is held out once, in the fold given by the integer `fold_key` modulo `num_folds`.
    Each fold is scored with a scaler and weights fitted only on the other folds. If those are
    empty, the prediction is 0.
    """
    if num_folds < 2 or not candidates:
        raise ValueError("cross-validation takes at least two folds and one candidate")
    if any(
        candidate.view is not GradientDescentConfig.view for candidate in candidates
    ):
        raise ValueError(
            "candidates are scaled per fold, and can't have views of their own"
        )
    fold_encoded = examples.withColumn(
        "label", 2 * F.pmod(fold_key, num_folds).cast("int") + F.col("label")
    )
    with cached_blocks(fold_encoded, width, "label") as blocks:
        train_moments = _training_moments(blocks, num_folds)
        scalers = [Scaler.of(moments) for moments in train_moments]
        weights = _fit_folds(
            blocks, candidates, scalers, [moments.count for moments in train_moments]
        )

        def evaluate_block(block: Block) -> np.ndarray:
            held_out = (
                _select_fold_rows(block, fold, held_out=True)
                for fold in range(num_folds)
            )
            return sum(
                compute_confusion_matrix(
                    scaler.apply(vectors) @ fold_weights.T > 0, labels
                )
                for (vectors, labels), scaler, fold_weights in zip(
                    held_out, scalers, weights
                )
            )

        return blocks.reduce(evaluate_block)


def _select_fold_rows(block: Block, fold: int, held_out: bool) -> Block:
    """Return the rows in `fold` if `held_out`, otherwise all other rows, with labels decoded."""
    fold_ids, labels = np.divmod(block.labels, 2)
    mask = (fold_ids == fold) == held_out
    return Block(block.vectors[mask], labels[mask])


def _training_moments(blocks: VectorBlocks, num_folds: int) -> list[Moments]:
    """For each fold, return the combined moments of all other folds."""

    def summarise_folds(block: Block) -> list[Moments]:
        return [
            Moments.of(_select_fold_rows(block, fold, held_out=True).vectors)
            for fold in range(num_folds)
        ]

    fold_moments = blocks.reduce(summarise_folds, add_each)
    return [
        reduce(operator.add, fold_moments[:fold] + fold_moments[fold + 1 :])
        for fold in range(num_folds)
    ]


def _fit_folds(
    blocks: VectorBlocks,
    candidates: Sequence[GradientDescentConfig],
    scalers: list[Scaler],
    train_counts: list[int],
) -> np.ndarray:
    """Fit all candidates and return their weights, indexed by held-out fold and candidate."""
    run_configs = [
        _longest_equivalent_config(candidate, candidates) for candidate in candidates
    ]
    initial_models = [
        LinearModel(config, np.zeros(blocks.width))
        for config in dict.fromkeys(run_configs)
    ]
    active_models = [initial_models if count else [] for count in train_counts]
    weights = np.zeros((len(train_counts), len(candidates), blocks.width))
    while any(active_models):
        for fold, gradient_sums in enumerate(
            _sum_fold_gradients(blocks, active_models, scalers)
        ):
            updated_models = {
                model.settings: model.advance(gradient_sum / train_counts[fold])
                for model, gradient_sum in zip(active_models[fold], gradient_sums)
            }
            for i, model in enumerate(map(updated_models.get, run_configs)):
                if model and model.iterations <= candidates[i].max_iterations:
                    weights[fold, i] = model.weights
            active_models[fold] = [
                model for model in updated_models.values() if not model.finished
            ]
    return weights


def _longest_equivalent_config(
    candidate: GradientDescentConfig, candidates: Sequence[GradientDescentConfig]
) -> GradientDescentConfig:
    limit = candidate.max_iterations
    equivalent = (
        other
        for other in candidates
        if replace(other, max_iterations=limit) == candidate
    )
    return max(equivalent, key=lambda other: other.max_iterations)


def _sum_fold_gradients(
    blocks: VectorBlocks, active_models: list[list[LinearModel]], scalers: list[Scaler]
) -> list[np.ndarray]:
    """For each fold, return gradients summed over its training rows, one row per active model."""

    def sum_gradients(block: Block, fold: int) -> np.ndarray:
        models = active_models[fold]
        if not models:
            return np.empty(0)
        vectors, labels = _select_fold_rows(block, fold, held_out=False)
        scaled = scalers[fold].apply(vectors)
        margins = np.array([model.weights for model in models]) @ scaled.T
        losses = (model.settings.loss for model in models)
        return (
            np.array([loss_derivatives(*pair, labels) for pair in zip(losses, margins)])
            @ scaled
        )

    return blocks.reduce(
        lambda block: [
            sum_gradients(block, fold) for fold in range(len(active_models))
        ],
        add_each,
    )
