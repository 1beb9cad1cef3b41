"""Test the season job's business rules against hand-computed results."""

import random
from datetime import date

import pytest

from moundwork import plans
from moundwork.functions.buckets import BucketRule
from moundwork.operators import sequence
from moundwork.operators.detail import build_roster_detail
from moundwork.operators.starts import filter_pitches_in_starts, filter_season_pitches
from moundwork.plans.feed import Feed
from moundwork.schema import DECLARED_SCHEMA
from moundwork.season import DEFAULT_SEASON, Season
from tests.support import make_pitch, make_roster, collect_sorted_rows, write_tables

FIELDS = ["pitcher", "inning", "inning_topbot", "at_bat_number", "pitch_number"]
FIELDS += ["balls", "strikes", "pitch_type", "pitch_name"]

MULTI_PITCHER_GAME = [
    (1, 1, "Top", 1, 1, 0, 0, "SI", "Sinker"),
    (1, 1, "Top", 1, 2, 0, 1, "SL", "Slider"),
    (1, 1, "Top", 2, 1, 0, 0, "SI", " Sinker "),
    (1, 1, "Top", 3, 1, 0, 0, "FS", " "),
    (1, 1, "Top", 4, 1, 0, 0, "SI", "Sinker"),
    (1, 2, "Top", 8, 1, 0, 0, "ST", " "),
    (1, 3, "Top", 15, 1, 0, 0, None, " "),
    (1, 4, "Top", 22, 1, 0, 0, "SI", "Sinker"),
    # A pitch with a code but a null name is skipped, and the next pitch is still at 0-0.
    (2, 1, "Bot", 5, 1, 0, 0, "FF", None),
    (2, 1, "Bot", 5, 2, 0, 0, "CH", "Changeup"),
    # A first-inning relief appearance counts as a start; a second-inning one does not.
    (3, 1, "Bot", 6, 1, 0, 0, "FC", "Cutter"),
    (4, 2, "Bot", 11, 1, 0, 0, "SI", "Sinker"),
]

# The first two leadoffs have no named pitch at 0-0, so the second qualifying one is in the fourth inning.
INCOMPLETE_DATA_GAME = [
    (1, 1, "Top", 1, 1, 0, 0, None, None),
    (1, 1, "Top", 1, 2, 1, 0, "SI", "Sinker"),
    (1, 2, "Top", 7, 2, 0, 1, "SL", "Slider"),
    (1, 3, "Top", 13, 1, 0, 0, "CU", "Curveball"),
    (1, 4, "Top", 19, 1, 0, 0, "SI", "Sinker"),
]


def make_game_pitches(rows: list[tuple], **game_fields: object) -> list[dict]:
    return [
        make_pitch(**dict(zip(FIELDS, row, strict=True)), **game_fields) for row in rows
    ]


PITCHES = [
    *make_game_pitches(MULTI_PITCHER_GAME, game_pk=10),
    *make_game_pitches(INCOMPLETE_DATA_GAME, game_pk=11, game_date=date(2026, 4, 7)),
    make_pitch(game_pk=12, game_date=date(2026, 3, 10), game_type="S"),
    make_pitch(game_pk=13, game_date=date(2025, 9, 28)),
]

DETAIL_COLUMNS = ["pitcher", "game_pk", "at_bat_number", "bucket", "pitch_name"]
EXPECTED_DETAIL_ROWS = [
    (1, 10, 1, "Batter_1", "Sinker"),
    (1, 10, 2, "Batter_2", "Sinker"),
    (1, 10, 3, "Batter_3", "Splitter"),
    (1, 10, 8, "Inning_2_leadoff", "ST"),
    (1, 10, 15, "Inning_3_leadoff", None),
    (1, 11, 13, "Inning_3_leadoff", "Curveball"),
    (1, 11, 19, "Leadoff_2nd_PA", "Sinker"),
    (2, 10, 5, "Batter_1", "Changeup"),
    (3, 10, 6, "Batter_1", "Cutter"),
]


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("worked")
    return write_tables(data_dir, pitches=PITCHES, roster=make_roster(1, 2, 3, 4))


def test_detail_matches_expected_rows(spark, worked_dir):
    assert (
        collect_sorted_rows(
            plans.first_pitch_detail(spark, worked_dir), *DETAIL_COLUMNS
        )
        == EXPECTED_DETAIL_ROWS
    )


def test_null_names_are_excluded_from_denominators(spark, worked_dir):
    expected = [
        (pitcher, f"Pitcher_{pitcher}", bucket, name, 1, 100.0)
        for pitcher, _, _, bucket, name in EXPECTED_DETAIL_ROWS
        if name
    ]
    assert collect_sorted_rows(plans.first_pitch_summary(spark, worked_dir)) == expected


def test_slot_seq_increments_only_for_leadoffs_at_0_0_count(spark, worked_dir):
    slots_df = plans.slot_seq(spark, worked_dir).filter("game_pk = 11")
    assert collect_sorted_rows(slots_df, "at_bat_number", "slot_seq") == [
        (1, -1),
        (7, -1),
        (13, 0),
        (19, 1),
    ]


def test_appearance_with_null_pitch_name_counts_towards_batter_order(spark, tmp_path):
    pitches = [make_pitch(pitch_name=None), make_pitch(at_bat_number=7)]
    data_dir = write_tables(tmp_path, pitches=pitches, roster=make_roster(1))
    assert collect_sorted_rows(plans.first_pitch_detail(spark, data_dir), "bucket") == [
        ("Batter_2",)
    ]


def test_detail_is_invariant_to_row_order_duplicates_and_other_pitchers(
    spark, tmp_path
):
    other_pitcher_rows = [
        row | {"pitcher": 9, "at_bat_number": row["at_bat_number"] - 1}
        for row in PITCHES
    ]
    pitches = PITCHES * 3 + other_pitcher_rows
    random.Random(0).shuffle(pitches)
    data_dir = write_tables(
        tmp_path, pitches=pitches, roster=make_roster(1, 2, 3, 4, 9)
    )
    detail_df = plans.first_pitch_detail(spark, data_dir).filter("pitcher <> 9")
    assert collect_sorted_rows(detail_df, *DETAIL_COLUMNS) == EXPECTED_DETAIL_ROWS


@pytest.mark.parametrize(
    ("season", "games"),
    [
        (Season(game_type="S"), {12}),
        (Season(date(2025, 9, 28), date(2026, 4, 1)), {10, 13}),
        (Season(date(2026, 4, 2), None, None), {11}),
    ],
)
def test_season_is_configurable_with_inclusive_dates(spark, worked_dir, season, games):
    detail_df = plans.first_pitch_detail(spark, worked_dir, season)
    assert {row.game_pk for row in detail_df.collect()} == games


def test_season_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        Season(date(2026, 5, 2), date(2026, 5, 1))


def test_bucket_rules_are_configurable_and_first_match_wins(spark, worked_dir):
    feed = Feed(spark, worked_dir)
    rules = [
        BucketRule("second slot", innings=(3, None), slot=1),
        BucketRule("late", (4, None)),
    ]
    detail_df = build_roster_detail(feed.pitches, feed.roster, feed.codes, rules=rules)
    assert collect_sorted_rows(detail_df, "game_pk", "bucket") == [
        (10, "late"),
        (11, "second slot"),
    ]


def test_start_filter_matches_window_based_start_flag(spark, messy_dir):
    pitches_df = filter_season_pitches(
        Feed(spark, messy_dir).pitches, DEFAULT_SEASON
    ).select(*DECLARED_SCHEMA)
    window_filtered_df = sequence.with_start_flag(pitches_df).filter("in_start")
    assert collect_sorted_rows(
        filter_pitches_in_starts(pitches_df)
    ) == collect_sorted_rows(window_filtered_df, *DECLARED_SCHEMA)
