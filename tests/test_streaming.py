"""Tests that streaming jobs match batch results regardless of arrival order or interruptions."""

import random
import shutil
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from moundwork import streaming
from moundwork.season import Season
from moundwork.streaming.arrivals import StreamSource
from tests.support import (
    append_table_file,
    make_pitch,
    get_published_paths,
    read_published_files,
    make_feed_response,
    make_roster,
    collect_sorted_rows,
    write_tables,
)

ONE_FILE_PER_BATCH = StreamSource(bytes_per_batch=1)


def test_replayed_batch_quarantines_rows_exactly_once(spark, tmp_path, stop_at):
    data_dir = write_tables(
        tmp_path / "in", pitches=[make_pitch(), make_pitch(pitch_number=None)]
    )
    with stop_at("pitches/versions/1.json"):
        streaming.stream_pitch_ingest(spark, data_dir, str(tmp_path))

    assert streaming.stream_pitch_ingest(spark, data_dir, str(tmp_path)).count() == 1
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_sorted_rows(quarantine_df, "missing_columns") == [("pitch_number",)]


def test_existing_output_dir_rejects_different_season_or_checkpoint(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", pitches=[make_pitch()], roster=make_roster(1)
    )
    out_dir = f"{tmp_path}/out"
    copy_dir = f"{tmp_path}/copy"
    streaming.stream_first_pitch_detail(spark, data_dir, out_dir)

    shutil.copytree(out_dir, copy_dir, ignore=shutil.ignore_patterns("checkpoint"))
    with pytest.raises(StreamingQueryException, match="use a new folder"):
        streaming.stream_first_pitch_detail(spark, data_dir, copy_dir)
    with pytest.raises(ValueError, match="use a new folder"):
        streaming.stream_first_pitch_detail(
            spark, data_dir, out_dir, Season(game_type="S")
        )


def test_roster_change_applies_without_rewriting_data_files(spark, tmp_path):
    pitches = [make_pitch(pitcher=pitcher) for pitcher in (1, 2, 3)]
    data_dir = write_tables(tmp_path / "in", pitches=pitches, roster=make_roster(1, 2))
    streaming.stream_first_pitch_summary(spark, data_dir, f"{tmp_path}/out")
    paths_before = set(tmp_path.glob("out/*/data/*/*"))

    (tmp_path / "in" / "roster.parquet" / "part-000.parquet").unlink()
    append_table_file(data_dir, "roster", make_roster(2, 3))
    summary_df = streaming.stream_first_pitch_summary(
        spark, data_dir, f"{tmp_path}/out"
    )
    assert collect_sorted_rows(summary_df) == [
        (n, f"Pitcher_{n}", "Batter_1", "Sinker", 1, 100.0) for n in (2, 3)
    ]
    assert set(tmp_path.glob("out/*/data/*/*")) == paths_before


def test_republishes_only_pitchers_whose_selected_fetch_changed(
    spark, tmp_path, stop_before_summaries
):
    april, may = date(2026, 4, 13), date(2026, 5, 11)
    responses = [
        make_feed_response(pitcher, [make_pitch()], pitcher=pitcher, attempt=2)
        for pitcher in (1, 2, 3)
    ]
    data_dir = write_tables(
        tmp_path / "in", feed_responses=responses, roster=make_roster(1, 2, 3)
    )
    streaming.stream_refresh_outputs(spark, data_dir, str(tmp_path))
    paths_before = get_published_paths(tmp_path, "detail")

    cutter_pitches = [make_pitch(pitch_name="Cutter")]
    late_responses = [
        # An older run and a synthetic error page have no effect.
        make_feed_response(4, cutter_pitches, pitcher=1, run_date=april),
        make_feed_response(5, [], pitcher=1) | {"csv_text": "<html>"},
        # A first attempt with no pitches supersedes the second attempt.
        make_feed_response(6, [], pitcher=2),
        make_feed_response(7, cutter_pitches, pitcher=2, run_date=april),
        make_feed_response(8, [], pitcher=3),
    ]
    append_table_file(data_dir, "feed_responses", late_responses)
    with stop_before_summaries():
        streaming.stream_refresh_outputs(spark, data_dir, str(tmp_path))
    result_df = streaming.stream_refresh_outputs(spark, data_dir, str(tmp_path))

    expected = [(1, may, "Sinker"), (2, april, "Cutter")]
    assert (
        collect_sorted_rows(result_df, "pitcher", "run_date", "pitch_name") == expected
    )
    assert get_published_paths(tmp_path, "detail")[1] == paths_before[1]
    assert (
        read_published_files(tmp_path, "detail")[3]
        == "game_pk,game_date,bucket,pitch_name\n"
    )
