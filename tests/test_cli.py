"""Tests for the command-line interface."""

from datetime import date, datetime

from moundwork import cli
from moundwork.catalog import JOBS
from moundwork.season import Season
from moundwork.streaming.arrivals import StreamSource
from tests.support import (
    make_pitch,
    read_published_files,
    make_roster,
    collect_sorted_rows,
    write_tables,
)


def parse_job_options(command: str) -> dict:
    return cli.job_options(cli.build_parser().parse_args(command.split()))


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_each_job_gets_only_its_own_options():
    assert parse_job_options("pa_order in") == {}
    assert parse_job_options("predict_opening_pitch in --as-of 2026-07-01") == {
        "as_of": date(2026, 7, 1)
    }
    assert parse_job_options("stream_feed_health in --landing-dir new") == {
        "arrivals": StreamSource("new")
    }
    assert parse_job_options(
        "incremental_season_update in --cutoffs 2026-05-01 now"
    ) == {
        "cutoffs": [datetime(2026, 5, 1), None],
        "season": Season(),
    }


def test_job_publishes_and_saves_result(spark, tmp_path):
    pitches = [make_pitch(), make_pitch(game_pk=11, game_type="S", pitch_name="Cutter")]
    data_dir = write_tables(tmp_path / "in", pitches=pitches, roster=make_roster(1))
    options = [
        "--game-type",
        "S",
        "--out-dir",
        str(tmp_path),
        "--save",
        f"{tmp_path}/records",
    ]
    cli.main(["sink_summary_csv", data_dir, *options])

    assert read_published_files(tmp_path, "summary")[1].endswith(
        "\nBatter_1,Cutter,1,100.0\n"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/records"), "record_number"
    ) == [(1,), (2,)]
