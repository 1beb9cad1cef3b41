"""Tests for tables persisted between job runs and for intermediate storage."""

import os
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from moundwork import jobs
from moundwork.sql_specs import load_sql_spec
from moundwork.storage import files
from moundwork.storage.versioned import VersionedTable
from moundwork.storage.workspace import (
    materialize,
    release,
    get_checkpoint_dir,
    temporary_steps,
)
from tests.support import (
    append_table_file,
    assert_matches_sql,
    make_pitch,
    make_feed_response,
    make_roster,
    collect_sorted_rows,
    write_tables,
)

UPDATE_JOBS = {
    "load": lambda *args: jobs.incremental_season_update(*args, cutoffs=[None]),
    "corrections": jobs.merge_pitch_corrections,
    "refetch": jobs.merge_refetched_seasons,
}


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    """Create a table with keys 1 and 2 written in separate versions, so each has its own file."""
    schema = {"id": "bigint", "value": "int"}
    table = VersionedTable(spark, f"{tmp_path}/a table", schema, indexed_by="id")
    for key in (1, 2):
        row_df = spark.range(key, key + 1, numPartitions=1).withColumn("value", lit(10))
        table.revise(key, row_df.select("id"), lambda _, row_df=row_df: row_df)
    return table


def overwrite_preserving_mtime(path: Path, content: bytes) -> None:
    original_stat = path.stat()
    path.write_bytes(content)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def add_one(stored):
    return stored.withColumn("value", col("value") + 1)


def test_revise_rewrites_only_files_with_matching_keys(spark, table):
    table.revise(3, spark.range(2, 3), add_one)

    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 11)]
    assert collect_sorted_rows(table.read(2)) == [(1, 10), (2, 10)]
    assert collect_sorted_rows(table.written_by(3)) == [(2, 11)]
    assert collect_sorted_rows(table.count_changes(3, ["value"])) == [(10, -1), (11, 1)]
    assert collect_sorted_rows(spark.read.parquet(*table.superseded_files())) == [
        (2, 10)
    ]


def test_revise_is_atomic_and_idempotent(spark, table, stop_at):
    with stop_at("versions/3.json"):
        table.revise(3, spark.range(1, 3), add_one)
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 10)]

    for _ in range(2):
        table.revise(3, spark.range(1, 3), add_one)
    assert collect_sorted_rows(table.read()) == [(1, 11), (2, 11)]


def test_metadata_files_are_write_once_and_latest_number_is_found(spark, tmp_path):
    for number in range(1, 12):
        assert files.get_latest_metadata_number(spark, str(tmp_path)) == number - 1
        files.write_note(spark, f"{tmp_path}/{number}.json", {"number": number})
    with pytest.raises(FileExistsError):
        files.write_note(spark, f"{tmp_path}/3.json", {})
    assert files.read_metadata(spark, f"{tmp_path}/3.json") == {"number": 3}


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_steps_removes_only_its_own_intermediate_results(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with temporary_steps(spark):
        materialize(existing_df)
        assert set(checkpoint_dir.iterdir()) > paths_before
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert existing_df.count() == 3


def test_release_deletes_only_intermediate_results(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/table")
    source_df = spark.read.parquet(f"{tmp_path}/table")
    with temporary_steps(spark) as keep:
        intermediate_df = keep(materialize(source_df))
    assert intermediate_df.count() == 3
    release(source_df, intermediate_df)
    assert source_df.count() == 3
    assert not any(files.exists(spark, path) for path in intermediate_df.inputFiles())


def test_cluster_requires_checkpoint_dir():
    # Stub a cluster session with no checkpoint directory configured.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_compaction_never_overwrites_input_and_is_idempotent(
    spark, messy_dir, tmp_path
):
    with pytest.raises(FileExistsError, match="already exists"):
        jobs.latest_pitches(spark, messy_dir, messy_dir)
    compacted_df = jobs.latest_pitches(spark, messy_dir, str(tmp_path))
    assert collect_sorted_rows(
        jobs.latest_pitches(spark, str(tmp_path))
    ) == collect_sorted_rows(compacted_df)
    with pytest.raises(FileExistsError, match="this job's input"):
        jobs.latest_pitches(spark, str(tmp_path), str(tmp_path))


@pytest.mark.parametrize(
    "job",
    [
        jobs.scan_pitches,
        jobs.merge_roster_edits,
        jobs.latest_pitches,
        jobs.summary_from_detail_files,
        jobs.migrate_archived_files,
    ],
)
def test_one_off_job_can_rerun_with_same_output_dir(spark, messy_dir, tmp_path, job):
    first_run_rows = collect_sorted_rows(job(spark, messy_dir, str(tmp_path)))
    assert collect_sorted_rows(job(spark, messy_dir, str(tmp_path))) == first_run_rows


@pytest.mark.parametrize("name", UPDATE_JOBS)
def test_update_ingests_late_files_without_rereading_old_files(spark, tmp_path, name):
    pitches = [
        make_pitch(game_pk=game, game_date=date(2026, 4, game)) for game in range(1, 21)
    ]
    data_dir = write_tables(
        tmp_path / "a feed, 100% new", pitches=pitches, roster=make_roster(1)
    )
    run_update = UPDATE_JOBS[name]
    out_dir = tmp_path / "out"
    run_update(spark, data_dir, str(out_dir))

    # Temporarily corrupt the files for earlier dates so that reading any of them would fail.
    # Keep the feed file's Parquet footer intact because the job reads the schema from it.
    tables = ("candidates", "detail", "pitches")
    data_files = [
        path for table in tables for path in out_dir.glob(f"{table}/data/*/*.parquet")
    ]
    backups = {
        path: path.read_bytes()
        for path in [*data_files, *Path(data_dir).glob("pitches.*/*")]
    }
    for path, content in backups.items():
        footer = (
            b""
            if path in data_files
            else content[-8 - int.from_bytes(content[-8:-4], "little") :]
        )
        overwrite_preserving_mtime(path, footer.rjust(len(content), b"\0"))
    for day in (1, 2, 3):
        late_pitch = make_pitch(game_pk=30 + day, fetched_at=datetime(2026, 4, day, 6))
        append_table_file(
            data_dir, "pitches", [late_pitch | {"game_date": date(2026, 3, 30)}]
        )
    result_df = run_update(spark, data_dir, str(out_dir))
    for path, content in backups.items():
        overwrite_preserving_mtime(path, content)
    assert sum(row.asDict().get("count", 1) for row in result_df.collect()) == 23

    paths_before = set(out_dir.rglob("*"))
    assert collect_sorted_rows(
        run_update(spark, data_dir, str(out_dir))
    ) == collect_sorted_rows(result_df)
    assert set(out_dir.rglob("*")) == paths_before


def test_refetch_merge_handles_new_responses_roster_changes_and_rewritten_files(
    spark, tmp_path
):
    def run_merge() -> list[tuple]:
        result_df = jobs.merge_refetched_seasons(spark, data_dir, f"{tmp_path}/out")
        return collect_sorted_rows(result_df, "pitcher", "game_pk")

    responses = [
        make_feed_response(n, [make_pitch(game_pk=20)], pitcher=n, attempt=2)
        for n in (1, 2)
    ]
    pitches = [make_pitch(pitcher=n) for n in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path / "in",
        pitches=pitches,
        feed_responses=responses,
        roster=make_roster(1, 2),
    )
    assert run_merge() == [(1, 20), (2, 20)]

    # An empty first attempt supersedes pitcher 1's fetch; pitcher 2's fetch overrides the new game.
    append_table_file(data_dir, "feed_responses", [make_feed_response(3, [])])
    append_table_file(data_dir, "pitches", [make_pitch(pitcher=2, game_pk=11)])
    append_table_file(data_dir, "roster", make_roster(3))
    assert run_merge() == [(1, 10), (2, 20), (3, 10)]
    next(Path(data_dir).glob("pitches.*/part-000*")).touch()
    assert run_merge() == [(1, 10), (2, 20), (3, 10)]


@pytest.mark.parametrize(
    "job", [jobs.merge_pitch_corrections, jobs.merge_refetched_seasons]
)
def test_merge_is_idempotent(spark, messy_dir, tmp_path, job):
    job(spark, messy_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, messy_dir, str(tmp_path)), load_sql_spec(job.__name__), messy_dir
    )


@pytest.mark.parametrize(
    ("job", "place", "reasons"),
    [
        (
            jobs.merge_pitch_corrections,
            "quarantine",
            {"incomplete_address", "unknown_kind", "incomplete_pitch"},
        ),
        (
            jobs.merge_roster_edits,
            "quarantine",
            {"no_pitcher", "unknown_kind", "no_name"},
        ),
        (
            jobs.migrate_archived_files,
            "left_behind",
            {"unreadable", "unmatched", "ambiguous"},
        ),
    ],
)
def test_invalid_records_are_quarantined_with_reason(
    spark, messy_dir, tmp_path, job, place, reasons
):
    job(spark, messy_dir, str(tmp_path))
    assert {
        row.problem for row in spark.read.parquet(f"{tmp_path}/{place}").collect()
    } == reasons


def test_interrupted_load_completes_before_next_load_starts(spark, tmp_path, stop_at):
    data_dir = write_tables(
        tmp_path / "in", pitches=[make_pitch(at_bat_number=3)], roster=make_roster(1)
    )

    def run_update() -> list[tuple]:
        summary_df = jobs.incremental_season_update(
            spark, data_dir, str(tmp_path), cutoffs=[None]
        )
        return collect_sorted_rows(summary_df, "bucket", "pitch_name", "count")

    assert run_update() == [("Batter_1", "Sinker", 1)]
    late_pitch = make_pitch(
        at_bat_number=2, pitch_name="Cutter", fetched_at=datetime(2026, 6, 1)
    )
    append_table_file(data_dir, "pitches", [late_pitch])
    with stop_at("summary/versions/2.json"):
        run_update()
    append_table_file(
        data_dir,
        "pitches",
        [make_pitch(pitch_name=None, fetched_at=datetime(2026, 7, 1))],
    )

    assert (
        run_update()
        == run_update()
        == [("Batter_2", "Cutter", 1), ("Batter_3", "Sinker", 1)]
    )
    assert files.get_latest_metadata_number(spark, f"{tmp_path}/loads") == 3


def test_backfill_overwrites_only_requested_season_partitions(spark, tmp_path):
    def list_partition_files(year: int) -> set[Path]:
        return set(tmp_path.glob(f"*/season={year}/part-*"))

    pitches = [make_pitch(), make_pitch(game_pk=5, game_date=date(2025, 5, 1))]
    data_dir = write_tables(tmp_path / "in", pitches=pitches, roster=make_roster(1))
    jobs.backfill_season_summaries(spark, data_dir, str(tmp_path))
    paths_before = list_partition_files(2025)
    append_table_file(
        data_dir, "pitches", [row | {"game_pk": row["game_pk"] + 1} for row in pitches]
    )

    summary_df = jobs.backfill_season_summaries(
        spark, data_dir, str(tmp_path), years=[2026]
    )
    assert collect_sorted_rows(summary_df, "season", "count") == [(2025, 1), (2026, 2)]
    assert len(paths_before) == 2
    assert list_partition_files(2025) == paths_before

    only_2025_dir = write_tables(
        tmp_path / "emptied", pitches=pitches[1:], roster=make_roster(1)
    )
    summary_df = jobs.backfill_season_summaries(
        spark, only_2025_dir, str(tmp_path), years=[2026]
    )
    assert collect_sorted_rows(summary_df, "season", "count") == [(2025, 1)]
