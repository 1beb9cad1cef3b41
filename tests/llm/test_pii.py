"""All addresses, numbers and accounts here are synthetic or are published test values."""

import hashlib
import re
from random import Random

from moundwork.llm.pii import find_pii, redact_pii
from moundwork.llm.queries import personal_data_findings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    keeps_clashes,
    records,
    with_conflicting_columns,
)

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Maps each input text to its expected PII spans as (kind, matched text, score).
CASES = {
    "😀 jo@example.com.": [("email", "jo@example.com", 0.7)],
    "Contact: jo@example.com": [("email", "jo@example.com", 1.0)],
    "server 192.0.2.1, not 192.0.2.256": [("ip", "192.0.2.1", 0.9)],
    "version 1.2.3.4": [("ip", "1.2.3.4", 0.3)],
    "4111 1111-1111 1111": [("card", "4111 1111-1111 1111", 0.7)],
    "card 4111 1111 1111 1112": [],
    "4111111111111111 4111111111111111": [],
    "call +1 (202) 555-0100.": [("phone", "+1 (202) 555-0100", 0.9)],
    "phone (202) 555-0100": [("local_phone", "(202) 555-0100", 0.6)],
    "room (202) 555-0100": [],
    "IBAN GB82 WEST 1234 5698 7654 32 OK": [
        ("iban", "GB82 WEST 1234 5698 7654 32", 1.0)
    ],
    "IBAN GB83 WEST 1234 5698 7654 32": [],
    "Amex 3782 822463 10005": [("short_card", "3782 822463 10005", 0.7)],
    "parcel 3782 822463 10005": [],
    "SSN 219-09-9999, not 000-12-3456": [("ssn", "219-09-9999", 0.7)],
    "at 12:30:45 from 2001:db8::ff": [("ipv6", "2001:db8::ff", 0.6)],
    "a" * 500_000 + " @ " + "7" * 500_000: [],
    "1.1.1." + "9" * 5000: [],
}


def reference_spans(text):
    for kind, pattern in BASE_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(c) for c in reversed(match[0]) if c.isdigit()]
            luhn_sum = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield f"{kind}:{match.start()}:{match.end()}"


def test_detection_uses_checksums_and_context(spark):
    docs_df = with_conflicting_columns(
        make_documents(spark, [*enumerate(CASES), *EDGE_CASE_ROWS])
    )
    rows = records(find_pii(docs_df))
    assert len(rows) == len(CASES) + len(EDGE_CASE_ROWS)
    for row in rows:
        text = row["text"]
        spans = [
            (s["kind"], text[s["start"] : s["end"]], s["score"])
            for s in row["pii_spans"]
        ]
        assert spans == CASES.get(text, [])
        assert keeps_clashes(row)


def test_base_spans_match_reference_patterns(spark, tmp_path):
    rng = Random(4)
    fragments = [
        *"a.@+-( é😀\n07",
        "b.c",
        "@d.e",
        ".25",
        ".0256",
        "1.2",
        "+49",
        "4111",
        "1111" * 3,
    ]
    texts = [None, *("".join(rng.choices(fragments, k=40)) for _ in range(4000))]
    make_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = records(personal_data_findings(spark, str(tmp_path)))
    assert len(report) == len(texts)
    assert all(any(row[f"n_{kind}"] for row in report) for kind in BASE_PATTERNS)
    for row in report:
        expected_spans = ",".join(reference_spans(texts[row["doc_id"]]))
        assert row["base_sha256"] == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert row["spans"].startswith(expected_spans)
        assert all(
            row[f"n_{kind}"] == expected_spans.count(kind) for kind in BASE_PATTERNS
        )


def test_overlapping_spans_are_redacted_once(spark):
    texts = [
        "é jo@192.0.2.1.example.org or +44 20 7946 0000!",
        "nothing in 2024",
        "",
        None,
    ]
    redacted_df = redact_pii(make_documents(spark, enumerate(texts))).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == [
        "é <EMAIL> or <PHONE>!",
        *texts[1:],
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_pii(make_documents(spark, [])).collect() == []
