import numpy as np
import pytest

from tablefit.llm import jobs
from tablefit.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tablefit.llm.simhash import HammingIndex, compute_fingerprints
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_prose,
    read_texts_by_id,
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id bigint, text string")


def test_fingerprints_match_bitwise_majority_per_window():
    hashes = np.random.default_rng(0).integers(0, 2**64, 9000, np.uint64)
    windows = {
        1: np.array([0, 8999]),
        15: np.arange(0, 8980, 97),
        255: np.array([3, 4095, 8745]),
    }
    for size, fingerprints in compute_fingerprints(hashes, windows).items():
        for start, fingerprint in zip(windows[size], fingerprints):
            bit_counts = [
                int((hashes[start : start + size] >> bit & 1).sum())
                for bit in range(64)
            ]
            assert fingerprint == sum(
                1 << bit for bit in range(64) if 2 * bit_counts[bit] > size
            )


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 300, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 15, False)) for n in range(3000)
    ]
    queries = rng.choice(indexed, 3000) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ indexed) <= radius)
    assert np.array_equal(
        HammingIndex(indexed, radius).within_radius(queries), expected
    )


def test_detects_items_across_lengths_and_offsets(spark):
    items = {
        length: generate_prose(length, length) for length in [*range(5, 64), 150, 400]
    }
    texts = {
        length * 100
        + offset: f"{generate_prose(-1, offset)} {item} {generate_prose(-2, 17 - offset)}".strip()
        for length, item in items.items()
        for offset in range(18)
    }
    results = collect_by_doc_id(
        find_contamination(
            documents(spark, texts.items()), make_benchmark_df(spark, items.items())
        )
    )
    for doc_id, text in texts.items():
        (match,) = results[doc_id].matches
        assert (match.item_id, match.similarity) == (doc_id // 100, 1.0)
        assert text[match.start : match.end] == items[match.item_id]


def test_detects_reformatted_and_lightly_edited_items(spark):
    item = generate_prose(100, 58)
    words = item.split()
    passages = {
        1: item.upper().replace(" ", "!!\n“"),
        2: replace_random_words(item, 1, 1),
        3: " ".join([*words[:30], "inserted", *words[30:]]),
        4: " ".join(words[:25]),
        5: " ".join(reversed(words)),
        6: generate_prose(101, 58),
    }
    docs = documents(
        spark,
        [
            (i, f"{generate_prose(i, 90)} {p} {generate_prose(9, 9)}")
            for i, p in passages.items()
        ],
    )
    results = collect_by_doc_id(
        find_contamination(docs, make_benchmark_df(spark, [(7, item)]))
    )
    assert {doc_id for doc_id, row in results.items() if row.contaminated} == {1, 2, 3}
    assert results[3].similarity == pytest.approx(50 / 54)


def test_downweights_preamble_shared_by_all_items(spark):
    preamble = generate_prose(200, 40)
    items = [(i, f"{preamble} {generate_prose(300 + i, 8)}") for i in range(30)]
    docs = documents(
        spark, [(1, f"{preamble} {generate_prose(1, 30)}"), (2, items[4][1])]
    )
    results = collect_by_doc_id(
        find_contamination(
            docs, make_benchmark_df(spark, items), MatchConfig(radius=19)
        )
    )
    assert not results[1].contaminated
    assert [match.item_id for match in results[2].matches] == [4]


@pytest.mark.usefixtures("tight_budget")
def test_benchmark_over_broadcast_limit_is_searched_in_batches(spark):
    items = [(i, generate_prose(400 + i, 20)) for i in range(3)]
    docs = documents(
        spark, [(1, " ".join(text for _, text in items)), (2, generate_prose(2, 50))]
    )
    results = collect_by_doc_id(
        find_contamination(docs, make_benchmark_df(spark, items))
    )
    assert [match.item_id for match in results[1].matches] == [0, 1, 2]
    assert results[2].matches == []


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    leaked_text = " ".join(EDGE_CASE_ROWS[-1][1].split()[-30:])
    items = [
        (1, leaked_text),
        (1, leaked_text),
        (None, generate_prose(7, 20)),
        (2, None),
        (3, ""),
        (4, "One"),
    ]
    benchmark = make_benchmark_df(spark, items)
    results = find_contamination(odd_docs, benchmark).collect()
    assert len(results) == len(EDGE_CASE_ROWS)
    flagged = sorted(
        (row.doc_id, match.item_id) for row in results for match in row.matches
    )
    assert flagged == [(6, None), (2**63 - 1, 1)]
    clean_df = drop_contaminated(odd_docs, benchmark)
    assert (
        clean_df.dtypes == odd_docs.dtypes
        and clean_df.count() == len(EDGE_CASE_ROWS) - 2
    )
    assert drop_contaminated(odd_docs, make_benchmark_df(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
    assert find_contamination(no_docs, benchmark).count() == 0


def test_job_flags_documents_containing_benchmark_items(spark, medium):
    items = read_texts_by_id(medium, "benchmark")
    results = collect_by_doc_id(jobs.benchmark_leaks(spark, medium))
    for doc_id, text in read_texts_by_id(medium).items():
        expected_ids = {item_id for item_id, item in items.items() if item in text}
        assert {match.item_id for match in results[doc_id].matches} == expected_ids
