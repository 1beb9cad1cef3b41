"""Test the exact contents of the per-pitcher files and which files each job overwrites."""

from datetime import date, datetime

import pytest

from moundwork import jobs, quality
from moundwork.storage.published import DETAIL_CSV, PublishedFolder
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

DETAIL_HEADER = "game_pk,game_date,bucket,pitch_name\n"
SUMMARY_HEADER = "bucket,pitch_name,count,pct\n"
APRIL = date(2026, 4, 13)
MAY = date(2026, 5, 11)
JUNE = date(2026, 6, 15)


def test_csv_contents_and_row_order(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxRecordsPerFile", 2)
    pitches = [
        make_pitch(game_pk=9, game_date=date(2026, 4, 8), pitch_name='Slider, "gyro"'),
        make_pitch(game_pk=20),
        make_pitch(game_pk=20, at_bat_number=2, pitch_name="", pitch_type=" SL"),
        make_pitch(game_pk=100, pitch_name="Cambio rápido"),
        make_pitch(pitcher=2, pitch_name=" ", pitch_type=None),
    ]
    data_dir = write_tables(
        tmp_path / "in", pitches=pitches, roster=make_roster(1, 2, 3)
    )
    jobs.sink_detail_csv(spark, data_dir, str(tmp_path))
    jobs.sink_summary_csv(spark, data_dir, str(tmp_path))

    assert read_published_files(tmp_path, "detail") == {
        1: DETAIL_HEADER + "20,2026-04-01,Batter_2, SL\n"
        "20,2026-04-01,Batter_1,Sinker\n"
        "100,2026-04-01,Batter_1,Cambio rápido\n"
        '9,2026-04-08,Batter_1,"Slider, ""gyro"""\n',
        2: DETAIL_HEADER + "10,2026-04-01,Batter_1,\n",
    }
    assert read_published_files(tmp_path, "summary") == {
        1: SUMMARY_HEADER + "Batter_1,Cambio rápido,1,33.3\n"
        "Batter_1,Sinker,1,33.3\n"
        'Batter_1,"Slider, ""gyro""",1,33.3\n'
        "Batter_2, SL,1,100.0\n",
        2: SUMMARY_HEADER,
    }


def test_reads_multiline_records_when_input_splits_start_inside_quotes(
    spark, tmp_path, set_conf
):
    names = ["Sinker", "a\n" * 60 + "z", 'b"\r\n\n"c', "d\re"]
    pitches = [
        make_pitch(game_pk=game_pk, pitch_name=names[game_pk % 4])
        for game_pk in range(20)
    ]
    data_dir = write_tables(tmp_path / "in", pitches=pitches, roster=make_roster(1))
    jobs.sink_detail_csv(spark, data_dir, str(tmp_path))

    set_conf("spark.sql.files.maxPartitionBytes", 50)
    folder = PublishedFolder(spark, str(tmp_path))
    records = collect_sorted_rows(folder.records(DETAIL_CSV), "record_number", "record")
    assert [record_number for record_number, _ in records] == list(range(1, 22))
    assert (
        "".join(f"{text}\n" for _, text in records)
        == read_published_files(tmp_path, "detail")[1]
    )
    expected = [(game_pk, names[game_pk % 4]) for game_pk in range(20)]
    assert (
        collect_sorted_rows(folder.read(DETAIL_CSV), "game_pk", "pitch_name")
        == expected
    )


def test_update_run_reports_reason_for_every_skipped_pitcher(spark, tmp_path):
    responses = [
        make_feed_response(1, [make_pitch()], pitcher=1, run_date=APRIL),
        make_feed_response(2, [], pitcher=2) | {"csv_text": "<html>"},
        make_feed_response(3, [], pitcher=3),
        make_feed_response(4, [make_pitch(inning=7)], pitcher=4),
        make_feed_response(5, [make_pitch(balls=1)], pitcher=5),
        make_feed_response(6, [], pitcher=6) | {"csv_text": None},
        make_feed_response(
            7,
            [make_pitch(), make_pitch(), make_pitch(game_pk=11)],
            pitcher=6,
            attempt=2,
        ),
        make_feed_response(8, [make_pitch()], pitcher=99),
    ]
    roster = make_roster(*range(1, 7))
    data_dir = write_tables(tmp_path / "in", feed_responses=responses, roster=roster)
    report_df = jobs.season_update_run(spark, data_dir, str(tmp_path))

    assert collect_sorted_rows(report_df.drop("pitcher_name")) == [
        (1, "not_fetched", 0, 0, 0, 0),
        (2, "fetch_failed", 0, 0, 0, 0),
        (3, "no_pitches", 0, 0, 0, 0),
        (4, "no_starts", 1, 0, 0, 0),
        (5, "no_buckets", 1, 1, 0, 0),
        (6, "written", 3, 2, 2, 1),
    ]
    assert (
        get_published_paths(tmp_path, "detail").keys()
        == get_published_paths(tmp_path, "summary").keys()
        == {6}
    )


def test_refresh_overwrites_only_pitchers_with_newer_rows(spark, tmp_path):
    def refresh(run_name: str, responses: list[dict]) -> list[tuple]:
        data_dir = write_tables(
            tmp_path / run_name, feed_responses=responses, roster=make_roster(1, 2)
        )
        detail_df = jobs.refresh_outputs(spark, data_dir, str(tmp_path))
        return collect_sorted_rows(detail_df, "pitcher", "run_date", "game_pk")

    refresh(
        "may",
        [
            make_feed_response(1, [make_pitch()]),
            make_feed_response(2, [make_pitch()], pitcher=2),
        ],
    )
    paths_before = {
        kind: get_published_paths(tmp_path, kind) for kind in ("detail", "summary")
    }
    june_responses = [
        make_feed_response(
            3, [make_pitch(game_pk=11, pitch_name="Cutter")], run_date=JUNE
        ),
        make_feed_response(4, [], pitcher=2, run_date=JUNE),
        make_feed_response(5, [make_pitch(game_pk=12)], pitcher=2, run_date=APRIL),
    ]

    assert (
        refresh("june", june_responses)
        == refresh("june again", june_responses)
        == [(1, JUNE, 11), (2, MAY, 10)]
    )
    assert (
        read_published_files(tmp_path, "summary")[1]
        == SUMMARY_HEADER + "Batter_1,Cutter,1,100.0\n"
    )
    assert all(
        get_published_paths(tmp_path, kind)[2] == paths_before[kind][2]
        for kind in paths_before
    )


def test_refresh_leaves_one_file_per_partition_and_removes_stale_checksums(
    spark, tmp_path
):
    partition_dir = tmp_path / "detail" / "pitcher=1"
    spark.range(1).write.csv(str(partition_dir))
    assert list(partition_dir.glob(".*.crc"))

    responses = [
        make_feed_response(1, [make_pitch()]),
        make_feed_response(2, [make_pitch(game_pk=11)], run_date=JUNE),
    ]
    data_dir = write_tables(
        tmp_path / "in", feed_responses=responses, roster=make_roster(1)
    )
    detail_df = jobs.refresh_outputs(spark, data_dir, str(tmp_path))

    assert collect_sorted_rows(detail_df, "pitcher", "run_date", "game_pk") == [
        (1, JUNE, 11)
    ]
    for kind in ("detail", "summary"):
        path = get_published_paths(tmp_path, kind)[1]
        assert list(path.parent.iterdir()) == [path]
    assert list((tmp_path / "runs").glob(".*.crc"))


def test_output_is_not_overwritten_by_older_run_or_different_source(spark, tmp_path):
    def publish(run_date: date, game_pk: int) -> list[tuple]:
        responses = [
            make_feed_response(1, [make_pitch(game_pk=game_pk)], run_date=run_date)
        ]
        tables = {
            "feed_responses": responses,
            "pitches": [make_pitch()],
            "roster": make_roster(1),
        }
        data_dir = write_tables(tmp_path / str(run_date), **tables)
        return collect_sorted_rows(
            jobs.season_update_run(spark, data_dir, str(tmp_path)), "status"
        )

    assert publish(JUNE, 11) == [("written",)]
    latest_paths = get_published_paths(tmp_path, "detail")
    assert publish(MAY, 12) == [("superseded",)]
    with pytest.raises(ValueError, match="was begun with .*responses"):
        jobs.resume_season_update(spark, f"{tmp_path}/{MAY}", str(tmp_path))
    assert get_published_paths(tmp_path, "detail") == latest_paths


def test_audit_raises_on_missing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        quality.published_pair_audit(spark, f"{tmp_path}/misspelt")


def test_resume_completes_interrupted_update_without_rewriting_finished_files(
    spark, tmp_path, stop_before_summaries
):
    pitches = [
        make_pitch(),
        make_pitch(pitcher=2, pitch_name=" ", pitch_type=None),
        make_pitch(pitcher=3),
    ]
    data_dir = write_tables(
        tmp_path / "in", pitches=pitches, roster=make_roster(1, 2, 3, 4)
    )
    output_dir = tmp_path / "out"
    jobs.resume_season_update(spark, data_dir, str(output_dir))
    summary_paths = get_published_paths(output_dir, "summary")

    append_table_file(
        data_dir, "pitches", [make_pitch(pitcher=3, game_pk=11), make_pitch(pitcher=4)]
    )
    with stop_before_summaries():
        jobs.resume_season_update(spark, data_dir, str(output_dir))
    # Simulate the partial staging file left by an interrupted write.
    staging_dir = output_dir / "summary" / ".spark-staging-1" / "pitcher=4"
    staging_dir.mkdir(parents=True)
    (staging_dir / "part-0.csv").write_text(SUMMARY_HEADER + "Batter_1,Sin")
    detail_paths = get_published_paths(output_dir, "detail")
    problems_df = quality.published_pair_audit(spark, str(output_dir))
    assert collect_sorted_rows(problems_df, "pitcher", "problem") == [
        (3, "count"),
        (4, "missing"),
    ]

    counts_df = jobs.resume_season_update(spark, data_dir, str(output_dir))
    expected = [(1, 1, 1), (2, 1, 0), (3, 2, 2), (4, 1, 1)]
    assert (
        collect_sorted_rows(counts_df, "pitcher", "detail_rows", "summary_count")
        == expected
    )
    assert quality.published_pair_audit(spark, str(output_dir)).isEmpty()
    assert get_published_paths(output_dir, "detail") == detail_paths
    assert all(
        get_published_paths(output_dir, "summary")[pitcher] == summary_paths[pitcher]
        for pitcher in (1, 2)
    )


def test_corrections_republish_changed_pitchers_who_still_have_rows(
    spark, tmp_path, monkeypatch
):
    pitches = [make_pitch(pitcher=i, game_pk=i) for i in (1, 2, 3)]
    corrected_at = datetime(2026, 5, 1)
    corrections = [
        pitches[0]
        | {"correction_id": 1, "change_kind": "upsert", "pitch_name": "Cutter"},
        pitches[1] | {"correction_id": 2, "change_kind": "delete"},
    ]
    data_dir = write_tables(
        tmp_path / "in",
        pitches=pitches,
        pitch_corrections=[
            correction | {"corrected_at": corrected_at} for correction in corrections
        ],
        roster=make_roster(1, 2, 3),
    )
    original_write = PublishedFolder.write
    path_snapshots = []

    def write_and_record_paths(*args, **kwargs):
        original_write(*args, **kwargs)
        path_snapshots.append(get_published_paths(tmp_path, "summary"))

    monkeypatch.setattr(PublishedFolder, "write", write_and_record_paths)
    jobs.summary_changes_after_corrections(spark, data_dir, str(tmp_path))

    paths_before, paths_after = path_snapshots
    assert [
        pitcher
        for pitcher in (1, 2, 3)
        if paths_before[pitcher] != paths_after[pitcher]
    ] == [1]
    assert paths_after[1].read_text() == SUMMARY_HEADER + "Batter_1,Cutter,1,100.0\n"
