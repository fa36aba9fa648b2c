"""Train a toxicity lexicon on labeled documents in any language.

Words and stems that are far more frequent in toxic texts become candidate terms. A sparse logistic
regression then fits their weights and drops those that only co-occur with the truly toxic terms.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.llm.arrays import lengths_to_offsets, parent_indices, run_start_mask
from tablefit.llm.corpus import (
    TEXT_BATCH_BYTES,
    document_id,
    checkpoint_and_cleanup,
    split_text_batches,
    text_or_empty,
)
from tablefit.llm.folding import normalize_texts
from tablefit.llm.toxicity import Lexicon, length_divisor, lexicon_hits
from tablefit.llm.words import split_words
from tablefit.tasks import Batches, map_batches

STEM_LENGTHS = (4, 5, 6, 7)

# A candidate term's minimum number of toxic texts and minimum toxic-to-clean frequency ratio.
MIN_TOXIC_TEXTS = 3
MIN_LIFT = 4

MIN_WEIGHT = 0.05
MAX_WEIGHT = 64.0
NUM_SWEEPS = 40


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    prior: Lexicon = Lexicon(),
    rows_per_label: int = 20_000,
    max_terms: int = 2_000,
    penalty: float = 0.3,
) -> Lexicon:
    """Extend and refit `prior` to predict `labels`, which has `doc_id` and `toxic` columns.

    Training samples at most `rows_per_label` documents per class by id hash and considers at most
    `max_terms` new terms. `penalty` is the strength of the L1 regularization of each weight toward
    its prior value.

    Null ids and labels are ignored. An id with both labels is treated as toxic, and an id with
    multiple texts uses the last in sort order. Texts are deduplicated within each label.
    Returns `prior` unless both labels have examples.
    """
    examples_df, label_counts = _sample_examples(docs, labels, rows_per_label)
    sample_counts = dict(examples_df.groupBy("toxic").count().collect())
    if len(sample_counts) < 2:
        return prior
    candidates = _candidates(
        examples_df, sample_counts[True], sample_counts[False], max_terms
    )
    initial_weights = {
        **prior.weights,
        **{term: 0.0 for term in candidates if term not in prior.weights},
    }

    hits = lexicon_hits(docs.sparkSession, replace(prior, weights=initial_weights))
    table = (
        examples_df.select("doc_id", "toxic", hits.alias("found"))
        .select(
            "doc_id",
            "toxic",
            length_divisor(F.col("found.n_words")).alias("divisor"),
            F.map_keys("found.hits").alias("terms"),
            "found.strengths",
        )
        .toArrow()
        .sort_by("doc_id")
    )
    features = _build_feature_columns(table, list(initial_weights))
    *weights, bias = _fit_logistic(
        features,
        table["toxic"].to_numpy(),
        [*initial_weights.values(), prior.bias],
        penalty,
    )
    # Sampling the labels at different rates shifts the log-odds by a constant.
    bias += np.log(
        label_counts[True]
        / label_counts[False]
        * sample_counts[False]
        / sample_counts[True]
    )
    selected_weights = {
        term: float(weight)
        for term, weight in zip(initial_weights, weights)
        if weight >= MIN_WEIGHT
    }
    return replace(prior, weights=selected_weights, bias=float(bias))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> tuple[DataFrame, dict[bool, int]]:
    """Return a deduplicated sample of labeled texts and the total number of ids per label."""
    unique_labels_df = checkpoint_and_cleanup(
        labels.select(document_id(), F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    toxic_df, clean_df = (
        unique_labels_df.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
        for label in (True, False)
    )
    examples_df = (
        docs.select(document_id(), text_or_empty().alias("text"))
        .join(F.broadcast(toxic_df.union(clean_df)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return checkpoint_and_cleanup(examples_df), dict(
        unique_labels_df.groupBy("toxic").count().collect()
    )


def _candidates(
    examples_df: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> list[str]:
    """Return the most discriminative terms, strongest first."""
    lift = (F.col("toxic") / n_toxic) / ((F.col("clean") + 0.5) / n_clean)
    count_cols = ["toxic_texts", "toxic", "clean"]
    schema = ", ".join(["term string", *(f"{name} bigint" for name in count_cols)])
    top_terms_df = (
        map_batches(examples_df, _count_terms, schema)
        .groupBy("term")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .filter((F.col("toxic_texts") >= MIN_TOXIC_TEXTS) & (lift >= MIN_LIFT))
        .orderBy(F.desc(F.col("toxic") * F.log(lift)), F.desc(F.length("term")), "term")
        .limit(limit)
    )
    return [row.term for row in top_terms_df.collect()]


def _count_terms(batches: Batches) -> Batches:
    """Count each word and stem in the toxic and clean texts of each batch.

    A word counts once per text, even if repeated. A stem counts once per distinct matching word.
    """
    for batch in split_text_batches(batches, 4 * TEXT_BATCH_BYTES):
        words = split_words(pa.array(normalize_texts(batch["text"]), pa.large_string()))
        vocabulary = pa.array(words.vocabulary, pa.string())
        word_idx, text_idx = _distinct_pairs(words.codes, parent_indices(words.bounds))
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_idx]
        for word_forms in [
            vocabulary,
            *(_extract_stems(vocabulary, length) for length in STEM_LENGTHS),
        ]:
            terms = word_forms.dictionary_encode(null_encoding="encode")
            term_idx, n_terms = terms.indices.to_numpy()[word_idx], len(
                terms.dictionary
            )
            occurrences = {
                "toxic_texts": _distinct_pairs(term_idx[is_toxic], text_idx[is_toxic])[
                    0
                ],
                "toxic": term_idx[is_toxic],
                "clean": term_idx[~is_toxic],
            }
            counts = {
                name: np.bincount(indices, minlength=n_terms)
                for name, indices in occurrences.items()
            }
            yield pa.record_batch({"term": terms.dictionary, **counts}).drop_null()


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    return np.divmod(pairs[run_start_mask(pairs)], 2**32)


def _extract_stems(vocabulary: pa.Array, length: int) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(vocabulary), length), stems, None)


def _build_feature_columns(
    table: pa.Table, terms: list[str]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build sparse (rows, values) columns of length-normalized term strengths, with the bias last."""
    row_idx = parent_indices(
        lengths_to_offsets(pc.list_value_length(table["terms"]).to_numpy())
    )
    term_idx = pc.index_in(
        pc.list_flatten(table["terms"]), pa.array(terms, pa.string())
    ).to_numpy()
    values = (
        pc.list_flatten(table["strengths"]).to_numpy()
        / table["divisor"].to_numpy()[row_idx]
    )
    sort_order = np.argsort(term_idx, kind="stable")
    offsets = lengths_to_offsets(np.bincount(term_idx, minlength=len(terms)))
    features = [
        (row_idx[indices], values[indices])
        for indices in np.split(sort_order, offsets[1:])[:-1]
    ]
    return [*features, (np.arange(len(table)), np.ones(len(table)))]


def _fit_logistic(
    features: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    priors: list[float],
    penalty: float,
) -> list[float]:
    """Minimize penalized log loss by coordinate descent. Only the last weight may be negative."""
    weights = list(priors)
    margins = np.zeros(len(labels))
    for (rows, values), weight in zip(features, weights):
        margins[rows] += weight * values
    for _ in range(NUM_SWEEPS):
        prev_weights = list(weights)
        for i, (rows, values) in enumerate(features):
            partial_margins = margins[rows] - weights[i] * values
            lower_bound = -MAX_WEIGHT if i == len(features) - 1 else 0.0
            new_weight = _optimize_weight(
                partial_margins, values, labels[rows], priors[i], lower_bound, penalty
            )
            weights[i], margins[rows] = (
                new_weight,
                partial_margins + new_weight * values,
            )
        if np.allclose(weights, prev_weights, atol=0.01):
            break
    return weights


def _optimize_weight(
    partial_margins: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    prior: float,
    lower_bound: float,
    penalty: float,
) -> float:
    """Find the weight that minimizes the L1-penalized log loss, using bisection."""

    def gradient(weight: float) -> float:
        return values @ (
            0.5 + 0.5 * np.tanh(0.5 * (partial_margins + weight * values)) - labels
        )

    prior_gradient = gradient(prior)
    if abs(prior_gradient) <= penalty:
        return prior
    low, high, target = (
        (lower_bound, prior, penalty)
        if prior_gradient > 0
        else (prior, MAX_WEIGHT, -penalty)
    )
    while high - low > 1e-3:
        middle = (low + high) / 2
        low, high = (middle, high) if gradient(middle) < target else (low, middle)
    return low
