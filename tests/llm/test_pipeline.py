from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.texts import (
    documents,
    replace_random_words,
    generate_prose,
    read_texts_by_id,
)


def run_stages(spark, docs, data_dir, output_dir):
    """Run each stage on the previous stage's Parquet output and return results by stage name."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{output_dir}/{name}")
        docs = results[name] = spark.read.parquet(f"{output_dir}/{name}")
    return results


def test_each_stage_removes_only_expected_documents(spark, small, tmp_path):
    texts = {doc_id: generate_prose(doc_id, 150) for doc_id in range(60)}
    # Add synthetic cases: toxic text, exact and near duplicates, and benchmark contamination.
    texts[100] = f"{generate_prose(100, 80)} you stúpid 1d10t, worthless loser"
    texts[101], texts[102] = texts[1], replace_random_words(texts[2], 1, 2)
    texts[103] = f"{generate_prose(103, 80)} {read_texts_by_id(small, 'benchmark')[0]}"
    docs = documents(spark, [(i, text, f"source{i % 3}") for i, text in texts.items()])
    results = run_stages(spark, docs, small, tmp_path)
    id_counts = {
        name: Counter(row.doc_id for row in df.collect())
        for name, df in results.items()
    }
    assert id_counts["toxicity"] == Counter([*range(60), 101, 102, 103])
    assert id_counts["near_duplicates"] == Counter([*range(60), 103])
    assert id_counts["decontamination"] == Counter(range(60))
    assert Counter(doc_id % 3 for doc_id in id_counts["mixing"].elements()) == {
        0: 40,
        1: 33,
        2: 17,
    }
    assert id_counts["token_files"] == id_counts["mixing"]


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_handles_edge_case_rows_and_empty_input(spark, small, tmp_path, request, table):
    docs = request.getfixturevalue(table)
    *filtered_dfs, tokens_df = run_stages(spark, docs, small, tmp_path).values()
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    assert tokens_df.count() == filtered_dfs[-1].count()


def test_end_to_end_run_produces_contiguous_token_offsets(spark, small):
    rows = corpus_pipeline.run(spark, small).orderBy("start").collect()
    assert rows[0].start == 0 and len(rows) > 100
    for row, next_row in zip(rows, rows[1:]):
        assert (
            row.start + row.n_tokens == next_row.start and row.doc_id <= next_row.doc_id
        )
