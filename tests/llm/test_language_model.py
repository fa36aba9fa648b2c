import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablefit.llm import jobs, language_model, varints
from tablefit.llm.language_model import NUM_EXPONENTS, fit_weights, score_texts
from tests.helpers import get_executed_plan
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    split_lowercase_words,
    read_texts_by_id,
)

START, END = " start", " end"


def tokens_with_contexts(text, order):
    """Yield each token with its n-gram contexts, from length 0 to `order - 1`."""
    tokens = [START] * order + split_lowercase_words(text) + [END]
    for pos in range(order, len(tokens)):
        yield tokens[pos], [tuple(tokens[pos - n : pos]) for n in range(order)]


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.order = order
        pairs = [
            (c, token)
            for text in texts
            for token, contexts in tokens_with_contexts(text, order)
            for c in contexts
        ]
        self.counts = Counter(pairs)
        self.contexts = Counter(context for context, _ in pairs)
        self.distinct = len({token for _, token in pairs})

    def base(self, text):
        counts = [self.counts[(), token] for token, _ in tokens_with_contexts(text, 1)]
        total = self.contexts[()]
        score = sum(
            math.log10((count + 1) / (total + self.distinct + 1)) for count in counts
        )
        return len(counts), sum(map(bool, counts)), total, score

    def events(self, text):
        for token, contexts in tokens_with_contexts(text, self.order):
            context_counts = [
                self.contexts[context] for context in contexts if self.contexts[context]
            ]
            probs = [self.counts[c, token] / max(1, self.contexts[c]) for c in contexts]
            yield len(context_counts) * NUM_EXPONENTS + context_counts[
                -1
            ].bit_length(), [1 / (self.distinct + 1), *probs]

    def score(self, text, weights):
        return sum(
            math.log10(weights[bucket] @ probs) for bucket, probs in self.events(text)
        )


def generate_markov_text(seed):
    """Generate text from a noisy second-order Markov chain."""
    rng, states = random.Random(seed), [0, 1]
    for _ in range(rng.randint(0, 60)):
        next_state = (states[-1] + 3 * states[-2]) % 23
        states.append(next_state if rng.random() < 0.7 else int(rng.expovariate(0.08)))
    return " ".join(f"W{state}" for state in states[2:])


@given(st.lists(st.lists(st.integers(0, 2**64 - 1), max_size=6), max_size=6))
@settings(deadline=None)
def test_varint_round_trip_is_lossless(lists):
    values = np.array(sum(lists, []), np.uint64)
    offsets = np.cumsum([0, *map(len, lists)])
    decoded_values, decoded_offsets = varints.unpack(varints.pack(values, offsets))
    assert np.array_equal(decoded_values, values) and np.array_equal(
        decoded_offsets, offsets
    )


def test_expectation_maximization_recovers_mixture_weights_per_bucket():
    components = np.array([[0.25] * 4, [0.7, 0.1, 0.1, 0.1], [0.0, 0.9, 0.1, 0.0]])
    mixtures = {
        2 * NUM_EXPONENTS + 1: [0.6, 0.3, 0.1],
        2 * NUM_EXPONENTS + 9: [0.2, 0.1, 0.7],
    }
    event_counts = np.concatenate(
        [1e6 * np.array(mixture) @ components for mixture in mixtures.values()]
    )
    weights = fit_weights(
        np.repeat(list(mixtures), 4), np.tile(components.T, (2, 1)), event_counts
    )
    assert weights[list(mixtures)] == pytest.approx(
        np.array(list(mixtures.values())), abs=0.01
    )
    assert (
        weights.sum(axis=1) == pytest.approx(1) and weights[NUM_EXPONENTS + 5, 2] == 0
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_and_weights_match_brute_force(spark, monkeypatch, order):
    fitted_weights = []

    def spy_fit_weights(*args):
        fitted_weights.append(fit_weights(*args))
        return fitted_weights[0]

    monkeypatch.setattr(language_model, "fit_weights", spy_fit_weights)
    texts = {doc_id: generate_markov_text(doc_id) for doc_id in range(600)}
    docs = documents(spark, texts.items())
    results = collect_by_doc_id(
        score_texts(docs, F.col("doc_id") >= 500, order, deleted_share=0.25)
    )
    model = ReferenceLanguageModel([texts[doc_id] for doc_id in range(500)], order)
    for doc_id, text in texts.items():
        assert results[doc_id][2:6] == pytest.approx(model.base(text))
        assert results[doc_id].score == pytest.approx(
            model.score(text, fitted_weights[0])
        )

    validation_docs = collect_by_doc_id(
        docs.filter("doc_id < 500 AND pmod(xxhash64(doc_id), 1048576) < 262144")
    )
    retained_model = ReferenceLanguageModel(
        [texts[doc_id] for doc_id in range(500) if doc_id not in validation_docs], order
    )
    buckets, probs = zip(
        *(
            event
            for doc_id in validation_docs
            for event in retained_model.events(texts[doc_id])
        )
    )
    expected_weights = fit_weights(
        np.array(buckets), np.array(probs), np.ones(len(buckets))
    )
    assert fitted_weights[0] == pytest.approx(expected_weights, abs=0.05)


def test_count_lookup_uses_two_exchanges_without_hash_partitioning(spark):
    plan = get_executed_plan(
        score_texts(documents(spark, [(1, "a b"), (2, "b a")]), order=2)
    )
    assert plan.count("Exchange") == 2 and "hashpartitioning" not in plan


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    results = score_texts(odd_docs, F.col("doc_id") == 6).collect()
    model = ReferenceLanguageModel(
        [text for doc_id, text, _ in EDGE_CASE_ROWS if doc_id != 6], 1
    )
    expected = [
        (doc_id, doc_id == 6, *model.base(text)) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert Counter((*row[:5], round(row[5], 3)) for row in results) == Counter(
        (*row[:5], round(row[5], 3)) for row in expected
    )
    assert all(-math.inf < row.score < 0 for row in results)
    untrained_results = score_texts(odd_docs, F.lit(True)).collect()
    assert {(row.n_known, row.base_score, row.score) for row in untrained_results} == {
        (0, 0.0, 0.0)
    }
    assert score_texts(no_docs).count() == 0


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, medium):
    texts = read_texts_by_id(medium)
    results = collect_by_doc_id(jobs.language_scores(spark, medium))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    model = ReferenceLanguageModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 1
    )
    for doc_id, text in texts.items():
        assert results[doc_id].held_out == (doc_id in held_out_ids)
        assert results[doc_id][2:6] == pytest.approx(model.base(text))
    assert sum(results[i].score for i in held_out_ids) > 0.95 * sum(
        results[i].base_score for i in held_out_ids
    )
