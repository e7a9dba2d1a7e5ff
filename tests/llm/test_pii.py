"""All addresses, numbers and keys in this file are synthetic test data."""

import hashlib
import random
import re

from tallygrid.llm import jobs, pii
from tests.llm.support import documents, read_sample_rows
from tests.support import assert_same_rows, rows_by_key, collect_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, candidate):
    digits = [int(char) for char in candidate if char.isdigit()]
    luhn_terms = (
        d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(spark, texts):
    pii_by_doc = rows_by_key(
        pii.find_pii(documents(spark, enumerate(texts))).select("doc_id", "pii"), 1
    )
    return [pii_by_doc[index,][0] for index in range(len(texts))]


def test_optimised_patterns_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [
        *"a.@- +(é😀0189",
        "x.y",
        "@b.c",
        "255",
        "256.",
        "1.",
        "4111111111111111",
        "+4915",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(5000)]
    actual = [
        [(s["kind"], s["start"], s["end"]) for s in spans]
        for spans in detect_spans(spark, texts)
    ]
    actual = [
        [span for span in spans if span[0] in REFERENCE_PATTERNS] for spans in actual
    ]
    assert actual == list(map(plain_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_PATTERNS)


def test_checksum_validation_and_context_scoring(spark):
    cases = {
        "to GB82 WEST 1234 5698 7654 32 now": [("iban", 0.9)],
        "to GB83 WEST 1234 5698 7654 32 now": [],
        "Bank: BE68 5390 0754 7034 ASAP": [("iban", 1.0)],
        "4111 1111 1111 1111": [("card", 0.85)],
        "4111 1111 1111 1112": [],
        "my Visa 4111 1111 1111 1111": [("card", 1.0)],
        "4111111111111111": [("card", 0.85)],
        "4111111111111111 12 2030": [("bare_card", 0.6)],
        "+1 (202) 555-0100": [("phone", 0.85)],
        "+1 (202) 555-0100 192.0.2.1": [("local_phone", 0.6), ("ip", 0.85)],
        "call (202) 555-0100": [("local_phone", 0.95)],
        "version 1.2.3.4": [("ip", 0.5)],
        "123-45-6789": [],
        "SSN 123-45-6789": [("ssn", 0.75)],
        "SSN 666-45-6789": [],
        'token = "9f8e7d6c5b4a39281706f5e4"': [("secret", 0.65)],
        'colour = "9f8e7d6c5b4a39281706f5e4"': [],
    }
    actual = [
        [(s["kind"], s["score"]) for s in spans]
        for spans in detect_spans(spark, list(cases))
    ]
    assert dict(zip(cases, actual)) == cases


def test_masking_preserves_edge_case_rows(spark):
    long_runs = "7" * 300_000 + " " + "a" * 300_000 + " 1.1.1." + "9" * 9000
    rows = [
        (1, "😀 a@b.cc, 10.0.0.1@x.yy!"),
        (None, None),
        (2, ""),
        (2, ""),
        (3, long_runs + " z@y.x"),
    ]
    masked = [(1, "😀 [EMAIL], [EMAIL]!"), *rows[1:4], (3, long_runs + " [EMAIL]")]
    assert_same_rows(pii.mask_pii(documents(spark, rows)), documents(spark, masked))
    assert detect_spans(spark, [None, ""]) == [[], []]
    assert collect_rows(pii.find_pii(documents(spark, []))) == []


def test_job_counts_and_hashes_spans(spark, sample_dir):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        spans = plain_spans(text)
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialised.encode()).hexdigest())
        )
    assert_same_rows(jobs.personal_data(spark, sample_dir).drop("spans"), expected)
