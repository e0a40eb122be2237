"""Tests that secrets are reported for every path without rescanning blobs. All secrets are fake."""

import hashlib
import re

import pytest

from tablewright import Warehouse
from tablewright.llm import frames, jobs
from tablewright.llm.secret_scan import BASE_RULES, Rule, SecretLedger, redact
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    run_sql,
    with_clashing_columns,
)
from tests.support import to_multiset, make_df

HEX_DIGITS = "0123456789abcdef"

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def scan_reference(text):
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def test_findings_match_reference_for_every_row(spark, warehouse, as_if_large):
    texts = [
        f'😀\xe9 PassWord\' :  "{HEX_DIGITS}" and {HEX_DIGITS[1:]}',
        "token=secret = long-enough-but-inside-a-failed-match",
        f"AKIA{'A' * 13} AKIA{'1' * 16} to\N{KELVIN SIGN}en=not-an-ascii-name",
        "filler " * 200_000 + HEX_DIGITS,
        *[f"copied {HEX_DIGITS}"] * 30,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, HEX_DIGITS)]
    docs = with_clashing_columns(make_documents(spark, rows), "findings")
    actual = (
        SecretLedger(warehouse, BASE_RULES)
        .scan(docs)
        .select("doc_id", "blob", "findings")
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, "blob", scan_reference(text)) for doc_id, text in rows
    )
    assert warehouse.read("blob_scans").count() == len({text or "" for _, text in rows})


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, warehouse):
    def make_history(*revisions):
        return make_df(spark, "path string, revision int, text string", revisions)

    initial_rows = [("a", 1, HEX_DIGITS), ("a", 2, "clean"), ("b", 2, HEX_DIGITS)]
    full_history = make_history(
        *initial_rows, ("c", 3, HEX_DIGITS), ("c", 4, HEX_DIGITS[:10])
    )
    assert SecretLedger(warehouse, BASE_RULES).scan(make_history()).isEmpty()
    assert (
        SecretLedger(warehouse, BASE_RULES).update(make_history(*initial_rows)) == 2 * 3
    )
    reopened_ledger = SecretLedger(Warehouse(spark, warehouse.root), BASE_RULES)
    assert [
        reopened_ledger.update(full_history),
        reopened_ledger.update(full_history),
    ] == [3, 0]

    revised_ledger = SecretLedger(
        warehouse, [*BASE_RULES[:2], Rule("hex", "[0-9]{10}")]
    )
    assert revised_ledger.update(full_history) == 3
    flagged = (
        revised_ledger.scan(full_history)
        .filter("size(findings) > 0")
        .select("path", "revision", "findings")
    )
    locations = [("a", 1), ("b", 2), ("c", 3), ("c", 4)]
    assert to_multiset(flagged) == to_multiset(
        (*location, [("hex", 0, 10)]) for location in locations
    )


@pytest.mark.parametrize("bitmap_words", [1, 2**20])
def test_each_blob_is_scanned_once_despite_bitmap_collisions(
    spark, warehouse, monkeypatch, bitmap_words
):
    monkeypatch.setattr(frames, "_BITMAP_WORDS", bitmap_words)
    texts = [f"{HEX_DIGITS} {i}" for i in range(100)]
    ledger = SecretLedger(warehouse, BASE_RULES)
    ledger.update(make_documents(spark, enumerate(texts[:20])))
    ledger.update(make_documents(spark, enumerate(texts + texts[10:40])))
    scans = warehouse.read("blob_scans").selectExpr(
        "blob", "size(rules)", "size(found)"
    )
    assert to_multiset(scans) == to_multiset(
        (hashlib.sha256(text.encode()).digest(), 3, 1) for text in texts
    )


def test_redaction_replaces_overlapping_findings_once(spark, warehouse):
    key = "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    texts = [
        f"\xe9 token={HEX_DIGITS} x {HEX_DIGITS}",
        f"a {key} b",
        f"ghp_{'Z' * 36}",
        "db://me:made-up@host",
        None,
    ]
    expected = [
        "\xe9 [SECRET] x [SECRET]",
        "a [SECRET] b",
        "[SECRET]",
        "db[SECRET]host",
        None,
    ]
    scanned = SecretLedger(warehouse).scan(make_documents(spark, enumerate(texts)))
    assert to_multiset(redact(scanned)) == to_multiset(enumerate(expected))


def test_job_matches_regex_reference(spark, medium_dir):
    expected = []
    for doc_id, text in to_multiset(
        run_sql(medium_dir, "SELECT doc_id, text FROM documents")
    ):
        findings = scan_reference(text)
        spans = ",".join(":".join(map(str, finding)) for finding in findings)
        counts = (
            sum(finding[0] == rule[0] for finding in findings)
            for rule in REFERENCE_RULES
        )
        expected.append((doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest()))
    assert to_multiset(
        jobs.secret_findings(spark, medium_dir).drop("spans")
    ) == to_multiset(expected)
