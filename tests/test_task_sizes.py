"""A large feed is processed in many small tasks, even with low session parallelism."""

import random

import pytest

from moundwork.catalog import JOBS
from moundwork.operators import corrections, sequence, versions
from moundwork.operators.ranking import first_rows
from moundwork.plans.feed import Feed
from moundwork.sources.tables import Tables
from moundwork.sql_specs import load_sql_spec
from tests.messy_league import generate_messy_tables
from tests.support import (
    append_table_file,
    assert_matches_sql,
    assert_same_table,
    write_tables,
)
from tests.test_plans import largest_partition_share

FEED_BYTES = 48 * 2**20
FEED_FILE_COUNT = 12


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    """Write the messy league dataset, inflating its size with random synthetic play text."""
    tables = generate_messy_tables(seed=1)
    rng = random.Random(0)
    length = FEED_BYTES // len(tables["pitches"]) // 2
    pitches = [
        row | {"play_text": rng.randbytes(length).hex()}
        for row in tables.pop("pitches")
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("large"), **tables)
    for offset in range(FEED_FILE_COUNT):
        append_table_file(data_dir, "pitches", pitches[offset::FEED_FILE_COUNT])
    return data_dir


@pytest.fixture
def task_shares(monkeypatch, set_conf, large_dir):
    """Record the largest partition's row share before and after each sort of the large feed."""
    set_conf("spark.sql.files.openCostInBytes", 0)
    set_conf("spark.sql.shuffle.partitions", 1)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    shares = []

    def top_n_spy(df, *args):
        top_n_df = first_rows(df, *args)
        if any(f"{large_dir}/pitches.parquet" in path for path in df.inputFiles()):
            shares.extend(map(largest_partition_share, (df, top_n_df)))
        return top_n_df

    for module in (corrections, sequence, versions):
        monkeypatch.setattr(module, "first_rows", top_n_spy)
    return shares


def test_large_feed_is_partitioned_on_one_core_without_changing_session_conf(
    spark, large_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    original_conf = session.conf.getAll

    assert largest_partition_share(Tables(session, large_dir).pitches) < 0.25
    assert session.conf.getAll == original_conf


def test_conf_for_smaller_partitions_is_preserved(spark, large_dir, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "5m")
    set_conf("spark.sql.shuffle.partitions", 40)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    pitches = Tables(spark, large_dir).pitches

    assert largest_partition_share(pitches) < 0.1
    assert pitches.groupBy("game_pk").count().rdd.getNumPartitions() == 40


def test_large_feed_is_compacted_in_small_tasks(spark, large_dir, task_shares):
    compacted = JOBS["latest_pitches"](spark, large_dir)
    assert max(task_shares) < 0.3
    assert_matches_sql(compacted, load_sql_spec("latest_pitches"), large_dir)


def test_corrected_pitches_are_sequenced_in_small_tasks(spark, large_dir, task_shares):
    feed = Feed(spark, large_dir)
    valid = corrections.filter_valid_corrections(feed.corrections)
    sequence.select_opener_candidates(
        corrections.apply_pitch_corrections(feed.current_named(), valid)
    )
    assert max(task_shares) < 0.3


@pytest.mark.parametrize(
    "name",
    [
        "count_sequence_errors",
        "impute_unnamed_pitches",
        "count_on_base_values",
        "plate_appearance_sequences",
        "opener_transitions",
        "opening_pitch_outcomes",
        "discover_pitcher_arsenals",
        "opening_mix_splits",
        "merge_pitch_corrections",
        "predict_opening_pitch",
        "frequent_pitch_sequences",
        "catcher_influence",
        "summary_changes_after_corrections",
        "tracking_outages",
        "approx_distinct_matchups",
        "adjusted_first_strike_ratings",
        "filter_fresh_count",
    ],
)
def test_result_is_independent_of_task_size(
    spark, large_dir, messy_dir, task_shares, name
):
    result = JOBS[name](spark, large_dir)
    assert max(task_shares) < 0.3
    assert_same_table(result.toArrow(), JOBS[name](spark, messy_dir).toArrow())
