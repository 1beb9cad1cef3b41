"""Test reading stored tables, raw responses and archived files.

The malformed responses and files in these tests are synthetic.
"""

from datetime import date

import pyarrow.parquet as pq
import pytest

from moundwork import jobs, plans
from moundwork.quality.outputs import describe_archive
from moundwork.schema import DECLARED_SCHEMA, ROSTER_SCHEMA
from moundwork.sources.archive import read_flat_folder
from moundwork.sources.csv_files import validate_files
from moundwork.sources.tables import SchemaError
from tests.support import (
    make_arrow_table,
    make_dataframe,
    make_pitch,
    make_feed_response,
    make_roster,
    collect_sorted_rows,
    write_tables,
)

CSV_HEADER = ",".join(list(DECLARED_SCHEMA)[1:])
CSV_ROW = "10,2026-04-01,R,1,Top,1,1,0,0,SI,Sinker"


def test_schema_error_lists_missing_columns_and_type_mismatches(spark, tmp_path):
    schema = DECLARED_SCHEMA | {"inning": "double"}
    del schema["balls"]
    pq.write_table(
        make_arrow_table([make_pitch()], schema), tmp_path / "pitches.parquet"
    )
    with pytest.raises(
        SchemaError, match="inning is double, expected int; balls is missing"
    ):
        jobs.scan_pitches(spark, str(tmp_path))


def test_feed_without_names_or_lookup_falls_back_to_built_in_codes(spark, tmp_path):
    schema = {
        name: dtype for name, dtype in DECLARED_SCHEMA.items() if name != "pitch_name"
    }
    pitches = [make_pitch(pitch_type=None), make_pitch(pitch_number=2, pitch_type="FS")]
    pq.write_table(make_arrow_table(pitches, schema), tmp_path / "pitches.parquet")
    pq.write_table(
        make_arrow_table(make_roster(1), ROSTER_SCHEMA), tmp_path / "roster.parquet"
    )
    summary_df = plans.first_pitch_summary(spark, str(tmp_path))
    assert collect_sorted_rows(summary_df, "bucket", "pitch_name") == [
        ("Batter_1", "Splitter")
    ]


def test_scan_quarantines_null_keys_and_filters_to_selected_pitchers(spark, tmp_path):
    pitches = [
        make_pitch(),
        make_pitch(pitcher=2),
        make_pitch(pitcher=2),
        make_pitch(game_pk=None, inning=None),
    ]
    data_dir = write_tables(tmp_path / "in", pitches=pitches, roster=make_roster(1))
    selected_pitchers_df = make_dataframe(spark, make_roster(2), ROSTER_SCHEMA)
    scanned_df = jobs.scan_pitches(
        spark, data_dir, f"{tmp_path}/out", pitchers=selected_pitchers_df
    )

    assert collect_sorted_rows(scanned_df, "pitcher") == [(2,), (2,)]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert collect_sorted_rows(quarantine_df, "missing_columns") == [
        ("game_pk,inning",)
    ]


def test_response_validation_is_all_or_nothing(spark, tmp_path):
    cases = [
        (None, "empty"),
        ("\ufeff\r\n\n", "empty"),
        (f"{CSV_HEADER}\n{CSV_ROW}\n10,2026-04", "unparseable"),
        (f"{CSV_HEADER}\n{CSV_ROW},surplus", "unparseable"),
        (f'{CSV_HEADER}\n{CSV_ROW}"\n{CSV_ROW}"', "unparseable"),
        (f'{CSV_HEADER},"open', "unparseable"),
        (CSV_HEADER.replace("balls", " balls"), "unparseable"),
        (CSV_HEADER, "ok"),
        (f"\ufeff{CSV_HEADER}\r\n\r\n{CSV_ROW}", "ok"),
    ]
    responses = [
        make_feed_response(i, [], attempt=i) | {"csv_text": text}
        for i, (text, _) in enumerate(cases)
    ]
    result_df = plans.classify_feed_responses(
        spark, write_tables(tmp_path, feed_responses=responses)
    )
    expected = [
        (i, status, text == CSV_HEADER) for i, (text, status) in enumerate(cases)
    ]
    assert collect_sorted_rows(result_df, "response_id", "status", "used") == expected


def test_fields_are_resolved_by_header_name(spark, tmp_path):
    header = (
        '"pitch_type",who,strikes,balls,pitch_number,at_bat_number,inning_topbot,inning'
    )
    text = f"{header},game_type,game_date,game_pk,inning\n"
    text += 'FS,"Oak, J.",x,0.0,"",3.0, Top,2,R,2026-04-01,7000000001.0,9\n'
    data_dir = write_tables(
        tmp_path, feed_responses=[make_feed_response(1, []) | {"csv_text": text}]
    )
    assert collect_sorted_rows(
        plans.scan_csv_tolerant(spark, data_dir), *DECLARED_SCHEMA
    ) == [
        (
            1,
            7000000001,
            date(2026, 4, 1),
            "R",
            2,
            " Top",
            3,
            None,
            0,
            None,
            "FS",
            "Splitter",
        )
    ]


def test_csv_feed_skips_malformed_files_entirely(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 300)
    valid_csv = f"pitcher,{CSV_HEADER}\n" + f"1,{CSV_ROW}\n" * 20
    reordered_lines = [
        ",".join(f"2.0,{CSV_ROW}".split(",")[-2::-1]),
        ",".join(list(DECLARED_SCHEMA)[-2::-1]),
    ]
    file_contents = {
        "sound.csv": valid_csv,
        "no names.csv": "\ufeff" + "\r\n".join(reversed(reordered_lines)),
        "cut off.csv": valid_csv + "1,10,2026",
        "unclosed.csv": valid_csv + f'1,{CSV_ROW}"',
        "error.csv": "<html>Timed out</html>",
        "empty.csv": "",
    }
    (tmp_path / "pitches.csv").mkdir()
    for name, text in file_contents.items():
        (tmp_path / "pitches.csv" / name).write_text(text, encoding="utf-8")

    expected = [make_pitch()] * 20 + [make_pitch(pitcher=2)]
    result_df = plans.filter_regular_season(spark, str(tmp_path))
    assert collect_sorted_rows(result_df) == [
        tuple(row[name] for name in DECLARED_SCHEMA) for row in expected
    ]
    validation_df = validate_files(spark, f"{tmp_path}/pitches.csv")
    assert dict(validation_df.groupBy("sound").count().collect()) == {True: 2, False: 3}


def test_flat_archive_directory_can_be_audited(spark, tmp_path):
    text = "game_pk,game_date,bucket,pitch_name\n5,2024-05-01,Batter_1,Sinker\n"
    (tmp_path / "J.T. Oak_first_pitch.csv").write_text(text)
    (tmp_path / "Bo_Reed_first_pitch.csv").write_text(text + "6,2024-05")
    (tmp_path / "JT_Oak_first_pitch_summary.csv").write_text(
        "bucket,pitch_name,count,pct\n"
    )
    roster_df = make_dataframe(
        spark, [{"pitcher": 3, "pitcher_name": "JT_Oak"}], ROSTER_SCHEMA
    )

    assert collect_sorted_rows(
        describe_archive(read_flat_folder(spark, str(tmp_path)), roster_df)
    ) == [
        ("Bo_Reed_first_pitch.csv", None, "none", False, None, None, None),
        ("J.T. Oak_first_pitch.csv", 3, "folded", True, 1, date(2024, 5, 1), False),
    ]
