from collections import Counter

import numpy as np

from tablefit.llm import jobs
from tablefit.llm.substrings import (
    GEAR_TABLE,
    GEAR_BITS,
    ChunkingConfig,
    find_chunk_offsets,
    remove_repeats,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    generate_prose,
    read_texts_by_id,
)


def get_chunk_boundaries(*texts, radius=24):
    encoded = [text.encode() for text in texts]
    offsets = np.cumsum([0, *map(len, encoded)])
    return find_chunk_offsets(
        np.frombuffer(b"".join(encoded), np.uint8), offsets, radius
    ).tolist()


def text_without_spans(text, spans):
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return "".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))


def test_chunk_boundaries_match_reference_gear_hash():
    text = generate_prose(1, 400)
    hashes = []
    rolling_hash = 0
    for byte in text.encode():
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**GEAR_BITS
        hashes.append(rolling_hash)
    expected = [
        pos + 1
        for pos in range(24 + GEAR_BITS - 1, len(hashes) - 24)
        if min(hashes[pos - 24 : pos]) >= hashes[pos] <= min(hashes[pos + 1 : pos + 25])
    ]
    assert get_chunk_boundaries(text) == [0, *expected, len(hashes)]
    assert all(get_chunk_boundaries("x" * length)[-1] == length for length in range(60))


def test_chunk_boundaries_shift_with_insertion_and_ignore_adjacent_texts():
    text = generate_prose(2, 400)
    baseline = get_chunk_boundaries(text)
    assert {offset + 9 for offset in baseline[1:]} <= set(
        get_chunk_boundaries("inserted " + text)
    )
    assert get_chunk_boundaries("before", "", text, "after")[1:-1] == [
        offset + 6 for offset in baseline
    ]


def test_removes_only_later_occurrences_of_duplicate_passages(spark):
    passages = [generate_prose(1000 + n, 51) for n in range(40)]
    parts = {
        i: (
            generate_prose(i, 20 + i % 7),
            passages[i % 40],
            generate_prose(i + 500, 30),
        )
        for i in range(120)
    }
    texts = {i: " ".join(doc_parts) for i, doc_parts in parts.items()}
    texts |= {
        i: f"{generate_prose(i, 40)} {generate_prose(7000, 9)} {generate_prose(i + 500, 40)}"
        for i in range(200, 220)
    }
    for doc_id, row in collect_by_doc_id(
        remove_repeats(documents(spark, texts.items()))
    ).items():
        assert row.text == text_without_spans(texts[doc_id], row.removed)
        assert row.removed_chars == len(texts[doc_id]) - len(row.text)
        assert row.has_repeats == (doc_id < 120)
        assert bool(row.removed) == (40 <= doc_id < 120)
        if row.removed:
            assert row.text.startswith(parts[doc_id][0]) and row.text.endswith(
                parts[doc_id][2]
            )


def test_deduplicates_within_document_and_in_text_without_spaces(spark):
    cjk_text = "".join(chr(0x4E00 + n * n % 5003) for n in range(400))
    texts = {
        1: f"{generate_prose(1, 200)} between {generate_prose(1, 200)}",
        2: cjk_text,
        3: f"序{cjk_text}終",
    }
    results = collect_by_doc_id(remove_repeats(documents(spark, texts.items())))
    assert (
        results[1].text.startswith(f"{generate_prose(1, 200)} between")
        and results[1].removed_chars > 1000
    )
    assert results[2].text == cjk_text
    assert results[3].removed_chars > 300 and results[3].text == text_without_spans(
        texts[3], results[3].removed
    )


def test_deduplicates_long_runs_of_one_word_or_character(spark):
    runs = {1: "Der " * 60, 2: "Der " * 75, 3: "é" * 100_000 + " ", 4: "Der " * 12}
    texts = {
        i: f"{generate_prose(i, 30)} {run}{generate_prose(i + 500, 30)}"
        for i, run in runs.items()
    }
    for doc_id, row in collect_by_doc_id(
        remove_repeats(documents(spark, texts.items()))
    ).items():
        assert row.has_repeats == (doc_id != 4)
        assert row.text == text_without_spans(texts[doc_id], row.removed)
        assert row.text.startswith(generate_prose(doc_id, 30)) and row.text.endswith(
            generate_prose(doc_id + 500, 30)
        )
        assert len(runs[doc_id]) - row.removed_chars < 80


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    results = remove_repeats(odd_docs).collect()
    assert Counter(row[:2] for row in results) == Counter(
        row[:2] for row in EDGE_CASE_ROWS
    )
    results = collect_by_doc_id(
        remove_repeats(
            documents(
                spark, [(None, generate_prose(1, 99)), (8, generate_prose(1, 99))]
            )
        )
    )
    assert (results[None].text, results[8].text) == ("", generate_prose(1, 99))
    assert remove_repeats(no_docs).count() == 0


def test_job_removes_only_previously_seen_text(spark, small):
    results = collect_by_doc_id(jobs.repeated_passages(spark, small))
    previous_texts = []
    for doc_id, text in sorted(read_texts_by_id(small).items()):
        if text in previous_texts and len(text) >= ChunkingConfig().min_bytes:
            assert results[doc_id].text == ""
        for start, end in results[doc_id].removed:
            seen_text = "\0".join([*previous_texts, text[: end - 1]])
            samples = [text[pos : pos + 12] for pos in range(start, end - 12, 12)]
            assert sum(sample in seen_text for sample in samples) >= 0.7 * len(samples)
        previous_texts.append(text)
