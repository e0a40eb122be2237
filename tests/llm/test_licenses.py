"""Tests that LSH banding finds the same license notices as a brute-force sliding-window search."""

import random

import pyarrow as pa
import pytest

from tablewright.llm import jobs
from tablewright.llm.license_templates import LICENSE_TEMPLATES
from tablewright.llm.licenses import LicenseIndex, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_random_words,
    run_sql,
    with_clashing_columns,
)
from tests.support import to_multiset


def shingles(words):
    return list(zip(words, words[1:], words[2:]))


def max_containment_reference(text, template):
    text_shingles = shingles(text)
    template_shingles = set(shingles(template))
    windows = (
        text_shingles[i : i + int(len(template_shingles) / 0.8)]
        for i in range(len(text_shingles))
    )
    return max(len(template_shingles.intersection(window)) for window in windows) / len(
        template_shingles
    )


@pytest.mark.parametrize("rows_per_band", [1, 2])
def test_search_matches_brute_force_for_edited_templates_of_any_size(rows_per_band):
    rng = random.Random(13)
    templates = {
        f"made-up-{size}": make_random_words(rng, size)
        for size in (3, 7, 18, 35, 70, 150)
    }
    texts, expected = [], []
    for name, template in [*templates.items()] * 25:
        edited = [word if rng.random() > 0.05 else "other" for word in template]
        texts.append(
            make_random_words(rng, rng.randrange(90))
            + edited
            + make_random_words(rng, rng.randrange(9))
        )
        containment = max_containment_reference(texts[-1], template)
        expected.append([(name, containment)] if containment >= 0.8 else [])
    template_texts = {name: [" ".join(words)] for name, words in templates.items()}
    results = LicenseIndex(template_texts, rows_per_band=rows_per_band).search(
        pa.array(map(" ".join, texts))
    )
    assert [
        [(match.license, match.containment) for match in matches] for matches in results
    ] == expected


def test_each_builtin_template_matches_only_its_own_license():
    cases = [
        (name, template)
        for name, templates in LICENSE_TEMPLATES.items()
        for template in templates
    ]
    texts = pa.array(
        [
            f"Intro.\n * {template.upper().replace(' ', '\n * ')}"
            for _, template in cases
        ]
    )
    actual = [
        [match.license for match in matches] for matches in LicenseIndex().search(texts)
    ]
    assert actual == [[name] for name, _ in cases]
    with pytest.raises(ValueError, match="fewer than 3 words"):
        LicenseIndex({"short": ["two words"]})


def test_offsets_are_code_points_for_long_and_edge_case_rows(spark):
    rows = [
        (1, "😀\xe9 All rights reserved, CC BY-NC 4.0"),
        (2, "x " * 600_000 + "the MIT license"),
    ]
    docs = with_clashing_columns(
        make_documents(spark, rows + EDGE_CASE_ROWS), "licenses"
    )
    expected = [
        (1, [("LicenseRef-Proprietary", 3, 22, 1.0), ("CC-BY-NC-4.0", 24, 36, 1.0)]),
        (2, [("MIT", 1_200_000, 1_200_015, 1.0)]),
        *((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS),
    ]
    assert to_multiset(scan_licenses(docs).select("doc_id", "licenses")) == to_multiset(
        expected
    )
    assert scan_licenses(make_documents(spark, [])).isEmpty()


def test_job_flags_documents_that_mention_a_license(spark, medium_dir):
    expected_sql = "SELECT doc_id, regexp_matches(text, '(?i)license|rights\\W+reserved') FROM documents"
    actual = jobs.license_notices(spark, medium_dir).selectExpr(
        "doc_id", "n_matches > 0"
    )
    assert to_multiset(actual) == to_multiset(run_sql(medium_dir, expected_sql))
