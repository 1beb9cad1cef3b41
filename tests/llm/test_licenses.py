import textwrap

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from moundwork.llm.license_templates import TEMPLATES, Template
from moundwork.llm.licenses import TemplateIndex, align, scan_licenses, winnow
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    keeps_clashes,
    generate_text,
    records,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def scan():
    return TemplateIndex(TEMPLATES, 0.8).matches


def render_template(template):
    return template.text.replace("[", "").replace("]", "").strip()


def test_distinguishes_each_template_from_similar_templates(scan):
    for template in TEMPLATES:
        comment_block = textwrap.indent(
            textwrap.fill(render_template(template).upper(), 60), " * "
        )
        matches = scan(
            f"{generate_text(50, 1)}\n{comment_block}\n{generate_text(50, 2)}"
        )
        assert [match[:3] for match in matches] == [
            (template.license, template.form, 1.0)
        ]


def test_reports_coverage_and_span_of_edited_license(scan):
    original = render_template(TEMPLATES[0])
    edited = (
        original.replace("AUTHORS OR COPYRIGHT HOLDERS", "ACME TOOL COMPANY OF NOWHERE")
        .replace("free of charge, ", "")
        .replace("subject to", "and without asking us first, subject to")
    )
    text = f"😀 {generate_text(30, 1)}. {edited} {generate_text(30, 2)}"
    (match,) = scan(text)
    assert (match.license, match.coverage) == ("MIT", pytest.approx(156 / 163))
    assert text[match.start : match.end] == edited.rstrip(".")


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Acme License",
        "Licensed under the GNU General Public License, version 9",
        "Some rights reserved",
        render_template(TEMPLATES[0])[:500],
    ],
)
def test_near_misses_are_not_reported(scan, text):
    assert scan(text) == []


def test_each_occurrence_is_reported(scan):
    assert [m.start for m in scan("All rights reserved. " * 3000)] == list(
        range(0, 63_000, 21)
    )


def test_rejects_template_below_minimum_length():
    with pytest.raises(ValueError, match="3 words"):
        TemplateIndex([Template("MIT", "notice", "MIT License")], 0.8)


@given(st.lists(st.integers(0, 50), min_size=4))
def test_winnowing_selects_fingerprint_in_every_window(hashes):
    selected_indices = winnow(np.array(hashes), 4)
    assert max(np.diff([-1, *selected_indices, len(hashes)])) <= 4


@given(st.text("abc", max_size=9), st.text("abc", max_size=9))
def test_wide_band_finds_optimal_alignment(template, text):
    score_matrix = np.zeros((len(template) + 1, len(text) + 1))
    for i, a in enumerate(template):
        for j, b in enumerate(text):
            diagonal_score = score_matrix[i, j] + (3 if a == b else -1)
            score_matrix[i + 1, j + 1] = max(
                0,
                diagonal_score,
                score_matrix[i, j + 1] - 1,
                score_matrix[i + 1, j] - 1,
            )
    score, pairs = align(tuple(template), (None,) * 9 + tuple(text), 9)
    assert score == score_matrix.max()
    assert all(template[i] == text[j - 9] for i, j in pairs)


def test_handles_edge_cases_and_empty_input(spark):
    long_text = f"{generate_text(40_000, 3)}\nLicensed under CC BY-NC 4.0."
    rows = records(
        scan_licenses(
            with_conflicting_columns(
                make_documents(spark, [*EDGE_CASE_ROWS, (1, long_text), (1, long_text)])
            )
        )
    )
    assert len(rows) == len(EDGE_CASE_ROWS) + 2
    assert all(map(keeps_clashes, rows))
    matches = [
        (r["doc_id"], m["license"], m["end"])
        for r in rows
        for m in r["license_matches"]
    ]
    assert matches == [(1, "CC-BY-NC-4.0", len(long_text) - 1)] * 2
    assert scan_licenses(make_documents(spark, [])).collect() == []
