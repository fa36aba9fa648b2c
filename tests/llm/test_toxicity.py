"""Toxicity scoring tests. All insults and obfuscated spellings are synthetic test data."""

import math
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablefit.llm import jobs
from tablefit.llm.folding import normalize_texts
from tablefit.llm.lexicon_training import fit_lexicon
from tablefit.llm.toxicity import Lexicon, drop_toxic, score_toxicity
from tests.helpers import get_executed_plan
from tests.llm.texts import EDGE_CASE_ROWS, collect_by_doc_id, documents, generate_prose


def get_lexicon_hits(text, lexicon=Lexicon()):
    return dict(lexicon.match(pa.array([text]))[0]["hits"].as_py())


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.mark.parametrize(
    "spelling",
    ["IDIOT!!", "1d10t", "id!ot", "іdіоt", "ídíöt", "ｉｄｉｏｔ", "id​iot", "@idiot$$"],
)
def test_normalizes_obfuscated_spellings(spelling):
    assert normalize_texts(pa.array([f"You, {spelling}"])) == [" you idiot "]


def test_normalization_preserves_text_boundaries_and_numbers():
    texts = pa.array([None, "", "$tup1d", "4", "55 in 2015"])
    assert normalize_texts(texts) == [" ", " ", " stupid ", " 4 ", " 55 in 2015 "]


def test_terms_match_whole_words_stems_and_phrases():
    assert (
        get_lexicon_hits("A closer look at the oxymoron of Scunthorpe's foolscap") == {}
    )
    assert get_lexicon_hits("1oser loser, IDIOTS. Shut\n up") == {
        "loser": 2,
        "idiot*": 1,
        "shut up": 1,
    }


def test_exception_phrases_suppress_only_hits_they_contain():
    assert get_lexicon_hits("An idiot-proof trash can for clown fish") == {}
    assert get_lexicon_hits("trash trash can idiot") == {"trash": 1, "idiot*": 1}
    assert get_lexicon_hits("idiot", Lexicon({}, [])) == {}


def test_score_uses_length_normalized_hit_weights(spark):
    docs_df = documents(
        spark,
        [(n, f"stupid moron {generate_prose(1, n - 2)}") for n in (10, 600, 20_000)],
    )
    for n, row in collect_by_doc_id(score_toxicity(docs_df)).items():
        assert row.score == pytest.approx(
            1 / (1 + math.exp(3 - 7 / math.sqrt(1 + n / 200)))
        )
        assert row.terms == ["moron*", "stupid"]


def test_training_learns_new_terms_without_overfitting_to_duplicates(spark):
    rows = [
        (i, generate_prose(i, 60) + f" brux{i} quaffle" * (i % 5 == 0))
        for i in range(300)
    ]
    rows += [(1000 + 5 * i, "bystander quaffle quaffle") for i in range(12)]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    )
    lexicon = fit_lexicon(documents(spark, rows), labels_df, rows_per_label=150)
    texts = [
        f"{generate_prose(900, 60)} qu4ffle bruxing",
        f"{generate_prose(901, 60)} bystander",
        "you stupid idiot",
    ]
    scored_by_id = collect_by_doc_id(
        score_toxicity(documents(spark, enumerate(texts)), lexicon)
    )
    assert [scored_by_id[doc_id].score >= 0.5 for doc_id in range(3)] == [
        True,
        False,
        True,
    ]


def test_repeated_word_has_lower_weight_than_distinct_words():
    texts = ["bruxa " * 4, "bruxa bruxe bruxi bruxo", "zork " * 9 + "bruxa"]
    matches = Lexicon({"zork": 1.0, "brux*": 2.0}).match(pa.array(texts))
    assert matches.field("strengths").to_pylist() == [[2], [4], [1, 3]]
    assert matches.field("weight").to_pylist() == [4, 8, 5]


def test_duplicates_of_mislabelled_text_add_no_terms(spark):
    rows = [(i, generate_prose(i, 40)) for i in range(100)]
    rows += [(i, "perfectly ordinary bystander") for i in range(100, 110)]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id >= 100)) for doc_id, _ in rows]
    )
    assert fit_lexicon(documents(spark, rows), labels_df).weights == Lexicon().weights


def test_handles_edge_case_rows_and_empty_inputs(spark, odd_docs, no_docs):
    labels_df = make_labels_df(
        spark, [(1, 0), (2, None), (None, 1), (5, 0), (5, 1), (6, 0), (99, 1)]
    )
    scored_rows = score_toxicity(odd_docs, fit_lexicon(odd_docs, labels_df)).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 < row.score < 0.5 for row in scored_rows
    )
    assert (
        fit_lexicon(odd_docs, make_labels_df(spark, []))
        == fit_lexicon(no_docs, labels_df)
        == Lexicon()
    )
    filtered_df = drop_toxic(odd_docs, Lexicon({"one": 9.0}))
    assert (
        filtered_df.dtypes == odd_docs.dtypes
        and filtered_df.count() == len(EDGE_CASE_ROWS) - 1
    )
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert score_toxicity(no_docs).count() == 0


def test_job_is_accurate_on_holdout_without_label_leakage(spark, medium, tmp_path):
    labels = pq.read_table(f"{medium}/labels.parquet").to_pylist()
    holdout_rows = [
        row for row in labels if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    scored_by_id = collect_by_doc_id(jobs.toxicity_scores(spark, medium))
    assert all(scored_by_id[row["doc_id"]].held_out for row in holdout_rows)
    is_correct = [
        scored_by_id[row["doc_id"]].predicted == row["toxic"] for row in holdout_rows
    ]
    assert sum(is_correct) / len(is_correct) > 0.95

    for row in holdout_rows:
        row["toxic"] = 1 - row["toxic"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    source = {
        "documents": f"{medium}/documents.parquet",
        "labels": f"{tmp_path}/labels.parquet",
    }
    assert collect_by_doc_id(jobs.toxicity_scores(spark, source)) == scored_by_id
