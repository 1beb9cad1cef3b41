"""Test query plan structure, and behaviour under data skew and with broadcast joins disabled."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from moundwork import plans
from moundwork.catalog import JOBS
from moundwork.operators.joins import lookup_join
from tests.support import make_pitch, make_roster, collect_sorted_rows, write_tables


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 2000)

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def no_broadcasts(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)


def largest_partition_share(rows: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in rows.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_summary_scans_once_and_reduces_pitches_before_any_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(plans.first_pitch_summary(spark, sample_dir))
    (scan,) = re.findall(r"FileScan.*pitches\.parquet.*", plan)

    assert "EqualTo(game_type,R)" in scan
    assert "GreaterThanOrEqual(game_date,2026-03-01)" in scan
    assert "batter" not in scan
    assert plan.count("Exchange hashpartitioning") == 4
    assert re.search(
        r"WindowGroupLimit.*Partial", plan.rsplit("Exchange hashpartitioning")[-1]
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("season_mix_shift", "batter"),
        ("opening_pitches", "play_text"),
        ("mix_by_count", "stand"),
    ],
)
def test_irrelevant_tie_breaker_columns_are_pruned(
    spark, sample_dir, plan_of, name, unread
):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<pitcher.*", plan_of(JOBS[name](spark, sample_dir))
    )
    assert unread not in read_schema


def test_key_conflict_check_prefilters_to_appearances_with_duplicates(
    spark, tmp_path, plan_of
):
    unique_pitches = [
        make_pitch(at_bat_number=2, pitch_number=pitch_number)
        for pitch_number in (-63, 1, 65)
    ]
    duplicate_pitches = [
        make_pitch(at_bat_number=3, pitch_number=pitch_number)
        for pitch_number in (-1, 64)
    ] * 2
    pitches = [
        make_pitch(),
        make_pitch(),
        make_pitch(balls=None),
        make_pitch(pitch_number=2),
        *unique_pitches,
        *duplicate_pitches,
    ]
    conflicts_df = JOBS["pitch_key_conflicts"](
        spark, write_tables(tmp_path, pitches=pitches)
    )

    assert "LeftSemi" in plan_of(conflicts_df).rsplit("HashAggregate")[-1]
    columns = [
        "at_bat_number",
        "pitch_number",
        "copies",
        "versions",
        "differing_columns",
    ]
    expected = [(1, 1, 3, 2, "balls"), (3, -1, 2, 1, ""), (3, 64, 2, 1, "")]
    assert collect_sorted_rows(conflicts_df, *columns) == expected


def test_large_lookup_is_salted_instead_of_broadcast(spark, plan_of, no_broadcasts):
    skewed_df = spark.range(20_000).withColumn(
        "key", lit(7) + (col("id") < 5).cast("bigint")
    )
    lookup_df = spark.range(8).toDF("key").withColumn("value", col("key") * 2)
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], "left", spread=["id"])

    assert "Broadcast" not in plan_of(joined_df)
    assert dict(joined_df.groupBy("value").count().collect()) == {14: 19_995, None: 5}
    assert largest_partition_share(joined_df) < 0.4


def test_duplicate_pitches_are_flagged_once_without_partition_skew(
    spark, tmp_path, no_broadcasts
):
    flagged_df = plans.first_pitch_flag(
        spark, write_tables(tmp_path, pitches=[make_pitch()] * 20_000)
    )
    assert dict(flagged_df.groupBy("first_pitch").count().collect()) == {
        True: 1,
        False: 19_999,
    }
    assert largest_partition_share(flagged_df) < 0.2


@pytest.mark.parametrize("name", ["join_roster", "scan_pitches", "semi_join_starts"])
def test_joins_preserve_duplicates_without_partition_skew(
    spark, tmp_path, no_broadcasts, name
):
    data_dir = write_tables(
        tmp_path, pitches=[make_pitch()] * 20_000, roster=make_roster(1)
    )
    result_df = JOBS[name](spark, data_dir)
    assert result_df.count() == 20_000
    assert largest_partition_share(result_df) < 0.4


def test_large_rule_table_is_not_inlined_in_plan(spark, tmp_path, plan_of):
    rules = [
        {
            "rule_id": n,
            "rule_set": f"set {n % 2}",
            "bucket_label": f"rule {n}",
            "inning_min": 2,
        }
        for n in range(20_000)
    ]
    rules[-1]["inning_min"] = None
    pitches = [make_pitch(), make_pitch(at_bat_number=90, inning=14)]
    data_dir = write_tables(
        tmp_path, pitches=pitches, roster=make_roster(1), bucket_rules=rules
    )
    summary_df = plans.custom_bucket_summary(spark, data_dir)

    expected = [("set 0", "rule 0"), ("set 1", "rule 1"), ("set 1", "rule 19999")]
    assert collect_sorted_rows(summary_df, "rule_set", "bucket") == expected
    assert "rule 0" not in plan_of(summary_df)
