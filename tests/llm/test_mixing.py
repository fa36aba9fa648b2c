from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablefit.llm import jobs
from tablefit.llm.mixing import MixConfig, mix, plan_mix
from tests.llm.texts import EDGE_CASE_ROWS, documents, read_texts_by_id, split_words


def brute_force_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        uncapped = [name for name in names if name not in capped]
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if weights[name] * scale > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: weights[name] * scale for name in uncapped}
        capped |= newly_capped


def assert_meets_targets(plan, ties=1):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        name: sum(row.size for row in rows) for name, rows in rows_by_source.items()
    }
    for name, target in brute_force_targets(sizes).items():
        rows = rows_by_source[name]
        assert all(row.source_size == sizes[name] for row in rows)
        assert all(row.target == pytest.approx(target) for row in rows)
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        abs_error = abs(sum(row.taken for row in rows) - target)
        assert abs_error <= ties * max(row.size for row in rows) / 2 + 1e-6


def test_job_meets_source_targets(spark, medium):
    plan = jobs.source_mix(spark, medium).collect()
    texts = read_texts_by_id(medium)
    assert {row.doc_id: row.size for row in plan} == {
        i: len(split_words(t)) for i, t in texts.items()
    }
    assert_meets_targets(plan)


@pytest.mark.usefixtures("tight_budget")
def test_mix_of_many_skewed_sources_is_independent_of_partitioning(spark):
    rows = [
        (i, "w " * (1 + i % 40), f"site{i % 300 if i % 3 else 2}") for i in range(3000)
    ]
    plan = plan_mix(documents(spark, rows, 2)).collect()
    assert_meets_targets(plan)
    copy_counts = Counter(
        row.doc_id for row in mix(documents(spark, rows[::-1], 7)).collect()
    )
    assert copy_counts == {row.doc_id: row.copies for row in plan if row.copies}


def test_sampling_rates_match_inclusion_probabilities(spark):
    docs = documents(spark, [(i, "five words in a text", "only") for i in range(9000)])
    docs = docs.withColumn(
        "quality", F.lit([0.0, 1.0, 4.0])[(F.col("doc_id") % 3).cast("int")]
    )
    plan = plan_mix(
        docs, MixConfig({"only": 1}, budget=1.3, preference="quality")
    ).collect()
    assert sum(row.copies for row in plan) == 11_700
    for quality_tier, probability in enumerate([0, 0.18, 0.72]):
        rows = [row for row in plan if row.doc_id % 3 == quality_tier]
        assert rows[0].inclusion == pytest.approx(probability)
        assert sum(row.copies - 1 for row in rows) / 3000 == pytest.approx(
            probability, abs=0.02
        )


def test_excludes_unlisted_sources_and_enforces_max_copies(spark):
    docs = documents(
        spark, [(1, "a b", "named"), (2, "a b", None), (3, "a b", "other")]
    )
    mixed_df = mix(docs, MixConfig({"named": 1, None: 3}, budget=50, max_copies=3))
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 3, 2: 3}


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    plan = plan_mix(odd_docs).collect()
    assert len(plan) == len(EDGE_CASE_ROWS)
    assert_meets_targets(plan, ties=2)
    mixed_df = mix(odd_docs)
    assert mixed_df.dtypes == odd_docs.dtypes and mixed_df.count() == sum(
        row.copies for row in plan
    )
    assert plan_mix(no_docs).count() == 0
    assert plan_mix(documents(spark, [(1, None, None)])).first()[:5] == (
        1,
        0,
        0,
        0.0,
        0,
    )
