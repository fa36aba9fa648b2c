import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tablefit.llm import jobs, jobs_sql, verification
from tablefit.llm.components import connected_components
from tablefit.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tablefit.llm.sketches import EMPTY_BIN, compute_sketches
from tests.helpers import assert_same_rows, run_duckdb_query
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    split_lowercase_words,
    generate_prose,
)


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(texts, width):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_lowercase_words(text)
        num_shingles = max(len(words) - width + 1, min(len(words), 1))
        shingles[doc_id] = {
            tuple(words[pos : pos + width]) for pos in range(num_shingles)
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    return {
        i: (i, len(shingles[i]), root, i == root)
        for i, root in find_component_roots(shingles, edges).items()
    }


def test_sketches_fill_all_bins_and_union_is_elementwise_min():
    elements = np.random.default_rng(0).integers(0, 2**64, 3000, np.uint64)
    sketches = compute_sketches(elements, np.array([0, 1, 1, 4, 3000]), 180)
    assert (sketches[1] == EMPTY_BIN).all() and (sketches[[0, 2, 3]] != EMPTY_BIN).all()
    assert np.array_equal(
        compute_sketches(elements, np.array([0, 3000]), 180)[0], sketches.min(axis=0)
    )
    assert np.array_equal(
        compute_sketches(elements[:4], np.array([0, 4]), 180)[0],
        sketches[:3].min(axis=0),
    )


@pytest.mark.parametrize("size", [9, 90, 1800])
def test_jaccard_estimate_is_unbiased_with_variance_comparable_to_minhash(size):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(300):
        union = rng.integers(0, 2**64, size * 10 // 9, np.uint64)
        a, b = compute_sketches(
            np.concatenate([union[:size], union[-size:]]), np.arange(3) * size, 180
        )
        estimates.append((a == b).mean())
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.006)
    assert np.std(estimates) < 1.1 * np.sqrt(0.8 * 0.2 / 180)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(1000, 1060), 60)
    edges = [*zip(chain, chain[1:]), *((5000, node) for node in range(2000, 2300))]
    edges += [tuple(rng.sample(range(300), 2)) for _ in range(170)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert dict(components_df.collect()) == find_component_roots(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize("slice_load", [verification.SLICE_LOAD, 4000])
def test_groups_with_many_near_threshold_members_match_brute_force(
    spark, monkeypatch, slice_load
):
    monkeypatch.setattr(verification, "SLICE_LOAD", slice_load)
    rng = random.Random(1)
    texts = [generate_prose(seed, 110) for seed in range(8)]
    for seed in range(500):
        base_text = rng.choice(texts) if seed % 2 else texts[0]
        texts.append(replace_random_words(base_text, seed, rng.randint(0, 4)))
    texts += ["", None, " ", "a b", "A\tB", "b a", "É", "é", "w " * 9, "w " * 30]
    texts = dict(zip(rng.sample(range(10**6), len(texts)), texts))
    groups_df = group_near_duplicates(
        documents(spark, texts.items()), SimilarityConfig(width=4)
    )
    assert {
        row.doc_id: tuple(row) for row in groups_df.collect()
    } == brute_force_near_duplicates(texts, 4)


@pytest.fixture
def tiled(monkeypatch):
    """Capture the member rows passed to the tiled pairwise comparison."""
    rows, make_tiles = [], verification._tiles

    def spy_tiles(members, sets):
        rows.extend(members.collect())
        return make_tiles(members, sets)

    monkeypatch.setattr(verification, "_tiles", spy_tiles)
    return rows


def test_large_disconnected_clusters_sharing_bands_leave_few_outliers(
    spark, monkeypatch, tiled
):
    monkeypatch.setattr(verification, "CROWD", 40)
    versions = [
        f"{generate_prose(0, 160)} {generate_prose(version, 40)}"
        for version in (1, 2, 3)
    ]
    texts = {doc_id: f"{versions[doc_id % 3]} visitor{doc_id}" for doc_id in range(600)}
    texts |= {
        i: replace_random_words(versions[i % 3], i, 2 + i % 7) for i in range(600, 630)
    }
    results = group_near_duplicates(documents(spark, texts.items())).collect()
    assert {row.doc_id: tuple(row) for row in results} == brute_force_near_duplicates(
        texts, 5
    )
    assert max(Counter(row.group for row in tiled if row.is_stray).values()) <= 40


def test_finds_single_edge_between_two_large_clusters(spark, monkeypatch, tiled):
    monkeypatch.setattr(verification, "CROWD", 10)
    shingles = [[*range(i % 2 * 24, i % 2 * 24 + 100), -i - 1] for i in range(80)]
    shingles += [list(range(8, 108)), list(range(16, 116))]
    members = [(node, [7], int(node == 0)) for node in range(82)]
    candidates_df = spark.createDataFrame(members, ["node", "buckets", "centrality"])
    shingles_df = spark.createDataFrame(enumerate(shingles), ["node", "shingles"])
    edges = verification.verify_candidates(
        candidates_df, shingles_df, Fraction(4, 5)
    ).collect()
    assert set(find_component_roots(range(82), edges).values()) == {0}
    assert [row.node for row in tiled if row.is_stray] == [81]


def test_texts_sharing_only_boilerplate_are_pruned_before_tiled_comparison(
    spark, tiled
):
    texts = {
        doc_id: f"{generate_prose(0, 160)} {generate_prose(doc_id, 26)}"
        for doc_id in range(1, 3000)
    }
    texts[3000] = replace_random_words(texts[7], 1, 2)
    duplicates = (
        group_near_duplicates(documents(spark, texts.items()))
        .filter("NOT kept")
        .collect()
    )
    assert [(row.doc_id, row.component_id) for row in duplicates] == [(3000, 7)]
    assert len(tiled) < 50


def test_links_similar_bucket_members_when_pivot_has_no_match(spark):
    members = [(1, [7], 9), (2, [7], 2), (3, [7], 2)]
    shingles = [
        (1, list(range(50, 150))),
        (2, list(range(100))),
        (3, list(range(5, 100))),
    ]
    candidates_df = spark.createDataFrame(members, ["node", "buckets", "centrality"])
    shingles_df = spark.createDataFrame(shingles, ["node", "shingles"])
    edges_df = verification.verify_candidates(
        candidates_df, shingles_df, Fraction(4, 5)
    )
    assert [sorted(edge) for edge in edges_df.collect()] == [[2, 3]]


def test_similarity_threshold_is_inclusive(spark):
    def make_text(seed, num_words):
        return " ".join(f"w{seed}x{n}" for n in range(num_words))

    texts = [make_text(1, 104), make_text(1, 84), make_text(2, 104), make_text(2, 83)]
    results = collect_by_doc_id(
        group_near_duplicates(documents(spark, enumerate(texts)))
    )
    assert [results[doc_id].component_id for doc_id in range(4)] == [0, 0, 2, 3]


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    results = group_near_duplicates(odd_docs).collect()
    assert len(results) == len(EDGE_CASE_ROWS) and all(row.kept for row in results)
    deduped_df = drop_near_duplicates(odd_docs)
    assert (
        deduped_df.dtypes == odd_docs.dtypes
        and deduped_df.count() == len(EDGE_CASE_ROWS) - 1
    )
    assert group_near_duplicates(no_docs).count() == 0

    text = generate_prose(1, 300)
    rows = [
        (None, text),
        (4, replace_random_words(text, 1, 1)),
        (4, replace_random_words(text, 2, 1)),
        (9, text),
    ]
    assert [
        row.doc_id for row in drop_near_duplicates(documents(spark, rows)).collect()
    ] == [4]


def test_job_matches_reference_sql(spark, medium):
    expected = run_duckdb_query(medium, jobs_sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(jobs.near_duplicate_groups(spark, medium), expected)
