import random
import re
from collections import Counter

import pyarrow.parquet as pq

from tablefit.llm import jobs, jobs_sql
from tablefit.llm.quality import QualityRule, apply_rules
from tests.helpers import assert_same_rows, get_executed_plan, run_duckdb_query
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    generate_prose,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + k
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "b\n", "\U0001f600\t", "#", "\r\n", "\x0b"]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(200)]
    results = collect_by_doc_id(apply_rules(documents(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        assert tuple(
            results[doc_id][name] for name in COUNT_COLUMNS
        ) == brute_force_counts(text)


def test_each_low_quality_text_fails_only_expected_rule(spark):
    words = generate_prose(1, 80).split()
    texts = {
        "too_short": generate_prose(1, 9),
        "repeated_phrases": f"{generate_prose(1, 30)} {generate_prose(1, 30)}",
        "word_length": " ".join(word * 4 for word in words[:20]),
        "symbols": "# ".join(words[:20]),
        "capitals": generate_prose(1, 80).upper(),
        "stop_words": " ".join(f"{word}x" for word in words),
        "repeated_lines": "\nmenu\n".join(
            generate_prose(seed, 20) for seed in range(6)
        ),
        "bullet_lines": "\n".join(f"• {generate_prose(seed, 9)}" for seed in range(5)),
        "ellipsis_lines": "\n".join(
            f"{generate_prose(seed, 9)}..." for seed in range(5)
        ),
    }
    results = collect_by_doc_id(
        apply_rules(
            documents(spark, enumerate([generate_prose(2, 80), *texts.values()]))
        )
    )
    assert results[0].kept and results[0].failed_rules == []
    for doc_id, rule_name in enumerate(texts, 1):
        assert not results[doc_id].kept and results[doc_id].failed_rules == [rule_name]


def test_ratio_thresholds_are_inclusive(spark):
    docs = documents(spark, [(n, "#" * n + " w" * 99) for n in (28, 29, 30)])
    results = collect_by_doc_id(
        apply_rules(
            docs, [QualityRule("exact", "n_symbols", "n_words", low=0.29, high=0.29)]
        )
    )
    assert [results[n].kept for n in (28, 29, 30)] == [False, True, False]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    results = apply_rules(odd_docs).select("doc_id", *COUNT_COLUMNS).collect()
    expected = [
        (doc_id, *brute_force_counts(text)) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert Counter(map(tuple, results)) == Counter(expected)
    assert apply_rules(no_docs).count() == 0


def test_job_plan_has_no_python_udfs_or_shuffles(spark, small):
    plan = get_executed_plan(jobs.quality_report(spark, small))
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
    assert plan.count("regexp_extract_all(coalesce(text") <= 3


def test_job_matches_reference_sql_and_quality_labels(spark, medium):
    report_df = jobs.quality_report(spark, medium)
    assert_same_rows(report_df, run_duckdb_query(medium, jobs_sql.QUALITY_REPORT))
    results = collect_by_doc_id(report_df)
    labels = pq.read_table(f"{medium}/labels.parquet").to_pylist()
    label_matches = [
        results[label["doc_id"]].kept == label["quality"] for label in labels
    ]
    assert sum(label_matches) / len(label_matches) > 0.95
