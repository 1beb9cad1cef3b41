from collections import Counter

import duckdb

from moundwork.llm.line_dedup import drop_repeated_lines
from moundwork.llm.queries import deduplicated_lines
from moundwork.sql_specs import load_sql_spec
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    keeps_clashes,
    records,
    count_row_occurrences,
    with_conflicting_columns,
)

FOOTER_LINE = "Subscribe to our newsletter, it is free!"
SHORT_LINE = "é" * 39
RARE_LINE = "This line is only ever found in four of the documents"
ACCENTED_LINE = "é is lower-cased only if it is one of A to Z"

# Each case is (doc_id, input text, expected text, expected number of dropped lines).
CASES = [
    (1, f"a\n{FOOTER_LINE}\n\nb\n{FOOTER_LINE}\n", "a\n\nb\n", 2),
    (2, f" \t{FOOTER_LINE.upper()}\x0b\x0c\r\nc\r", "c\r", 1),
    (3, FOOTER_LINE, "", 1),
    (3, FOOTER_LINE, "", 1),
    (3, f"d\n{FOOTER_LINE}", "d", 1),
    (4, f"{FOOTER_LINE}\n\u00a0{FOOTER_LINE}", f"\u00a0{FOOTER_LINE}", 1),
    (5, f"{FOOTER_LINE}\ne\n{FOOTER_LINE} ", f"{FOOTER_LINE}\ne\n{FOOTER_LINE} ", 0),
    (None, f"f\n{FOOTER_LINE}", "f", 1),
    (0, f"{FOOTER_LINE}\ng\n" * 20_000, "g\n" * 20_000, 20_000),
    *[(n, SHORT_LINE, SHORT_LINE, 0) for n in range(10, 16)],
    *[
        (n, f"{RARE_LINE}\n{RARE_LINE}", f"{RARE_LINE}\n{RARE_LINE}", 0)
        for n in (20, 21, 22, 23, 23, None)
    ],
    *[(n, ACCENTED_LINE, ACCENTED_LINE, 0) for n in range(30, 34)],
    (34, ACCENTED_LINE.upper(), ACCENTED_LINE.upper(), 0),
    *[(doc_id, text, text, 0) for doc_id, text in EDGE_CASE_ROWS],
]


def test_line_deduplication_matches_expected_output(spark, no_broadcasts):
    docs_df = with_conflicting_columns(
        make_documents(spark, [case[:2] for case in CASES])
    )
    rows = records(drop_repeated_lines(docs_df))
    assert all(map(keeps_clashes, rows))
    actual = Counter(
        (r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in rows
    )
    assert actual == Counter(
        (doc_id, expected_text, (text or "").count("\n") + 1, n_dropped)
        for doc_id, text, expected_text, n_dropped in CASES
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_documents(spark, [])).collect() == []


def test_report_matches_sql_spec(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(load_sql_spec("deduplicated_lines")).fetchall()
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert count_row_occurrences(deduplicated_lines(spark, sample_dir)) == Counter(
        expected
    )
