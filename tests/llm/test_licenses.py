import random

import pyarrow as pa
import pytest

from tablefit.llm import jobs
from tablefit.llm.license_templates import MIT_GRANT, TEMPLATES, LicenseTemplate
from tablefit.llm.licenses import LicenseScanner, align, scan_licenses, winnow
from tablefit.llm.words import split_normalized_words
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    replace_random_words,
    generate_prose,
    read_texts_by_id,
)

SCANNER = LicenseScanner(TEMPLATES, 0.75, 12)


def scan(text):
    return SCANNER.scan(pa.array([text]))[0].as_py()


def test_shared_trigram_produces_shared_fingerprint():
    for seed in range(100):
        trigram = generate_prose(seed, 3)
        texts = [
            trigram,
            f"{generate_prose(seed + 100, 9)} {trigram} {generate_prose(seed + 200, 9)}",
        ]
        trigram_fingerprints, doc_fingerprints = (
            set(winnow(split_normalized_words(pa.array([text])))[1]) for text in texts
        )
        assert trigram_fingerprints and trigram_fingerprints <= doc_fingerprints


def test_wide_band_alignment_matches_full_smith_waterman():
    rng = random.Random(0)
    for _ in range(200):
        a, b = (rng.choices(range(4), k=rng.randint(0, 14)) for _ in "ab")
        scores = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                diagonal = scores[i][j] + (2 if x == y else -1)
                scores[i + 1][j + 1] = max(
                    0, diagonal, scores[i][j + 1] - 1, scores[i + 1][j] - 1
                )
        score, pairs = align(a, b, 0, 20)
        assert score == max(map(max, scores)) and all(a[i] == b[j] for i, j in pairs)


def test_each_template_matches_its_license_with_full_coverage():
    for template in TEMPLATES:
        text = (
            f"{generate_prose(1, 30)}\n{template.text.upper()}\n{generate_prose(2, 30)}"
        )
        (match,) = scan(text)
        assert (match["license"], match["coverage"]) == (template.license, 1.0)
        assert text[match["start"] : match["end"]] == template.text.upper().strip(
            " \n./"
        )


def test_edits_reduce_coverage_and_fragments_do_not_match():
    grant = " ".join(MIT_GRANT.split())
    (match,) = scan(
        replace_random_words(grant, 1, 8).replace(
            " copy, ", " copy, and what is more, to "
        )
    )
    assert match["license"] == "MIT" and 0.85 < match["coverage"] < 0.95
    assert scan(grant[:250]) == []


def test_unknown_licenses_and_versions_do_not_match_similar_templates():
    assert (
        scan("Licensed under the Zlib License. Filed under the general public notices.")
        == []
    )
    assert (
        scan("This work is licensed under the GNU General Public License, version 7.")
        == []
    )


def test_reports_all_adjacent_notices_in_order():
    text = "All rights reserved. All rights reserved. Released under the MIT License."
    assert [match["start"] for match in scan(text)] == [0, 21, 42]
    assert SCANNER.scan(pa.array(["All rights", "reserved", None])).to_pylist() == [
        [],
        [],
        [],
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    suffix = " ".join(EDGE_CASE_ROWS[-1][1].split()[-40:])
    results = scan_licenses(odd_docs, [LicenseTemplate("own", suffix)]).collect()
    assert len(results) == len(EDGE_CASE_ROWS)
    assert [(row.doc_id, row.licenses) for row in results if row.matches] == [
        (2**63 - 1, ["own"])
    ]
    assert scan_licenses(no_docs).count() == 0
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(odd_docs, [LicenseTemplate("short", "two words")])


def test_job_detects_license_notices_in_corpus(spark, medium):
    notices = {
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "GNU General Public License, version 3": "GPL-3.0",
        "Apache License, Version 2.0": "Apache-2.0",
        "under the MIT License": "MIT",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    results = collect_by_doc_id(jobs.license_report(spark, medium))
    for doc_id, text in read_texts_by_id(medium).items():
        assert set(results[doc_id].licenses) == {
            name for notice, name in notices.items() if notice in text
        }
