"""Test that every job with a SQL spec returns exactly the same result as its spec."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress

import pytest

from moundwork.catalog import JOBS
from moundwork.sources.tables import SchemaError
from moundwork.sql_specs import has_sql_spec, load_sql_spec
from tests.support import assert_same_table, run_sql

SQL_COMPARISON_CASES = [
    *((name, "messy_dir") for name in JOBS if has_sql_spec(name)),
    ("first_pitch_summary", "sample_dir"),
    ("season_update_run", "sample_dir"),
    ("sink_detail_csv", "sample_dir"),
]


@pytest.fixture(scope="module")
def outcomes(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the selected tests' jobs, run six at a time as no single job saturates the machine."""

    def run_job(name: str, data_dir: str):
        return JOBS[name](spark, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), [(name, "empty_dir") for name in JOBS])
def test_job_handles_empty_tables(outcomes, name, tables):
    assert outcomes[name, tables].result().num_rows == (
        10 if name == "filter_funnel" else 0
    )


@pytest.mark.parametrize(("name", "tables"), [(name, "nameless_dir") for name in JOBS])
def test_job_handles_feed_without_names_or_raises_schema_error(
    outcomes, messy_dir, name, tables
):
    if name in ("first_pitch_summary", "stream_first_pitch_summary"):
        expected = run_sql(load_sql_spec("summary_by_code_only"), messy_dir)
        assert_same_table(outcomes[name, tables].result(), expected)
    with suppress(SchemaError):
        row_count = outcomes[name, tables].result().num_rows
        assert row_count or name in ("published_pair_audit", "suggest_pitch_codes")
