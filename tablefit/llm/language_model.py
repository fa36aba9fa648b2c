"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek, Mercer, 1980).

A token's probability is a weighted mean of a uniform estimate and the maximum-likelihood estimates
of each order. The weights depend on the frequency of the token's context. They are fitted by
expectation-maximization (EM) on a split of the training data that is deleted from the counts.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.llm.corpus import document_id, text_or_empty
from tablefit.llm.ngram_counts import (
    Block,
    SplitRole,
    count_ngrams,
    map_blocks_with_counts,
    pack_blocks,
)

# Number of binary exponents used to bucket counts and probability estimates.
NUM_EXPONENTS = 64
MAX_ORDER = 5
EM_STEPS = 200


class CorpusTotals(NamedTuple):
    """Document, token and vocabulary totals for the corpus used to compute n-gram counts."""

    documents: int
    tokens: int
    distinct_tokens: int


def score_texts(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    deleted_share: float = 0.1,
) -> DataFrame:
    """Train on the rows that aren't `held_out` and return every row's log10 probability as `score`.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. The
    output also has `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `base_score` (from an add-one smoothed unigram model) and `perplexity`.

    Each row is a document, so duplicates are counted and scored separately. Null and empty texts
    yield only the end token. A null `held_out` means false. Without training rows all scores are 0.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    is_deleted = F.pmod(F.xxhash64(document_id()), F.lit(2**20)) < deleted_share * 2**20
    role = (
        F.when(F.lit(False) if held_out is None else held_out, SplitRole.HELD_OUT.value)
        .when(is_deleted, SplitRole.DELETED.value)
        .otherwise(SplitRole.RETAINED.value)
    )
    blocks_df = pack_blocks(
        docs.select(document_id(), text_or_empty().alias("text"), role.alias("role"))
    )
    split_sizes = _count_by_role(blocks_df)
    counts = count_ngrams(blocks_df, order, int(split_sizes[:, 1].sum()))
    vocab_sizes = (
        counts[0].agg(F.sum("n_trained"), F.sum("n_retained")).fillna(0).first()
    )
    trained = CorpusTotals(
        *(split_sizes[SplitRole.RETAINED] + split_sizes[SplitRole.DELETED]).tolist(),
        vocab_sizes[0],
    )
    retained = CorpusTotals(*split_sizes[SplitRole.RETAINED].tolist(), vocab_sizes[1])
    weights = fit_weights(*_collect_tuning_events(blocks_df, counts, retained))

    scored_df = map_blocks_with_counts(
        blocks_df,
        [counts_df.drop("retained") for counts_df in counts],
        lambda block: _score_block(block, weights, trained),
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double",
    )
    return scored_df.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def fit_weights(
    bucket: np.ndarray, estimates: np.ndarray, events: np.ndarray
) -> np.ndarray:
    """Fit each bucket's mixture weights with EM to maximize the likelihood of the events.

    Row i represents `events[i]` tokens in `bucket[i]` with component probabilities `estimates[i]`.
    Every component whose context was seen gets a pseudocount of one, so its weight stays above 0.
    """
    n_components = estimates.shape[1]
    bucket_orders = np.arange(n_components * NUM_EXPONENTS) // NUM_EXPONENTS
    prior = (np.arange(n_components) <= bucket_orders[:, None]).astype(float)
    weights = prior / prior.sum(axis=1, keepdims=True)
    for _ in range(EM_STEPS):
        responsibilities = weights[bucket] * estimates
        responsibilities *= (events / responsibilities.sum(axis=1))[:, None]
        expected_counts = prior + np.stack(
            [np.bincount(bucket, r, len(prior)) for r in responsibilities.T], axis=1
        )
        weights, prev_weights = (
            expected_counts / expected_counts.sum(axis=1, keepdims=True),
            weights,
        )
        if np.abs(weights - prev_weights).max() < 1e-6:
            break
    return weights


def _count_by_role(blocks_df: DataFrame) -> np.ndarray:
    """Count the documents and tokens for each split role."""
    split_sizes = np.zeros((len(SplitRole), 2), np.int64)
    lengths_df = blocks_df.select("role", F.explode("lengths").alias("length"))
    for role, *totals in (
        lengths_df.groupBy("role").agg(F.count("*"), F.sum("length")).collect()
    ):
        split_sizes[role] = totals
    return split_sizes


def _estimate_probabilities(
    block: Block, order: int, count_col: str, totals: CorpusTotals
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and probability estimates, from uniform up to `order`.

    The bucket encodes the highest order whose context was seen and the exponent of its count.
    """
    bucket = np.zeros(len(block.codes), np.int32)
    estimates = [np.broadcast_to(1 / (totals.distinct_tokens + 1), bucket.shape)]
    context_counts = np.full(bucket.shape, float(totals.tokens))
    for n in range(1, order + 1):
        counts = block.counts(n, count_col)
        estimates.append(counts / np.maximum(context_counts, 1))
        bucket = np.where(
            context_counts > 0, n * NUM_EXPONENTS + np.frexp(context_counts)[1], bucket
        )
        # Every word is followed by a token, so an n-gram's count is also its count as a context.
        context_counts = block.shifted(counts, totals.documents)
    return bucket, estimates


def _collect_tuning_events(
    blocks_df: DataFrame, counts: list[DataFrame], retained: CorpusTotals
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the inputs to `fit_weights` from the tokens in the deleted split.

    Tokens are grouped by bucket and by the exponents of their estimates, and the estimates are
    averaged per group. The number of groups is bounded regardless of corpus size.
    """
    estimate_cols = [f"estimate_{n}" for n in range(len(counts) + 1)]

    def aggregate_block(block: Block) -> pa.Table:
        bucket, estimates = _estimate_probabilities(
            block, len(estimate_cols) - 1, "retained", retained
        )
        group_key = bucket.astype(np.int64)
        for estimate in estimates[1:]:
            group_key = group_key * NUM_EXPONENTS + np.where(
                estimate > 0, 2 - np.frexp(estimate)[1], 0
            )
        unique_keys, group_idx = np.unique(group_key, return_inverse=True)
        sums = {
            name: np.bincount(group_idx, estimate)
            for name, estimate in zip(estimate_cols, estimates)
        }
        return pa.table({"key": unique_keys, "events": np.bincount(group_idx), **sums})

    partial_sums_df = map_blocks_with_counts(
        blocks_df.filter(F.col("role") == SplitRole.DELETED.value),
        [
            counts_df.filter(F.length("retained") > 0).drop("trained")
            for counts_df in counts
        ],
        aggregate_block,
        ", ".join(
            [
                "key bigint",
                "events bigint",
                *(f"{name} double" for name in estimate_cols),
            ]
        ),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ["events", *estimate_cols]]
    table = partial_sums_df.groupBy("key").agg(*sum_exprs).toArrow().sort_by("key")
    events = table["events"].to_numpy()
    means = np.stack(
        [table[name].to_numpy() / events for name in estimate_cols], axis=1
    )
    return table["key"].to_numpy() // NUM_EXPONENTS ** len(counts), means, events


def _score_block(block: Block, weights: np.ndarray, trained: CorpusTotals) -> pa.Table:
    bucket, estimates = _estimate_probabilities(
        block, weights.shape[1] - 1, "trained", trained
    )
    probability = sum(
        weight[bucket] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    counts = np.rint(estimates[1] * trained.tokens)
    add_one_probability = (counts + 1) / (trained.tokens + trained.distinct_tokens + 1)
    doc_starts = block.bounds[:-1]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": np.full(len(doc_starts), block.role == SplitRole.HELD_OUT),
            "n_tokens": np.diff(block.bounds),
            "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
            "train_tokens": np.full(len(doc_starts), trained.tokens),
            "base_score": np.add.reduceat(np.log10(add_one_probability), doc_starts),
            "score": np.add.reduceat(np.log10(probability), doc_starts),
        }
    )
