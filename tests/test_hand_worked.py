"""Test reports and data quality checks against hand-computed results for a small league."""

import math
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime

import pytest

from moundwork.catalog import JOBS
from tests.support import (
    append_table_file,
    assert_same_rows,
    make_pitch,
    make_feed_response,
    make_roster,
    collect_sorted_rows,
    write_tables,
)

S, C = "Sinker", "Cutter"
B1 = "Batter_1"
B2 = "Batter_2"
B3 = "Batter_3"
I2 = "Inning_2_leadoff"
I3 = "Inning_3_leadoff"
ONE = "Pitcher_1"
TWO = "Pitcher_2"
NAMESAKE = "Pitcher.2"
ARCHIVED = date(2024, 5, 1)
LAST_YEAR = date(2025, 5, 1)
APRIL, MAY = date(2026, 4, 1), date(2026, 5, 1)
FIRST_RUN = date(2026, 4, 13)
SECOND_RUN = date(2026, 5, 11)
EARLY = datetime(2026, 4, 1, 23)
FETCHED = datetime(2026, 4, 2, 6)

CUTTER = {"pitch_type": "FC", "pitch_name": C}
UNTRACKED = {"pitch_type": None, "pitch_name": None}
MAY_GAME = {"game_pk": 11, "game_date": MAY, "catcher": 8}
BOTTOM_OF_INNING = {"inning_topbot": "Bot", "at_bat_number": 5}
SPRING_TRAINING_GAME = {"game_pk": 6, "game_type": "S"}

PITCHES = [
    # In April the leadoff batter singles. The row for his second plate appearance is duplicated.
    make_pitch(catcher=7, batter=50, pitch_result="called_strike", release_speed=90.0),
    make_pitch(
        pitch_number=2, strikes=1, pitch_type=None, pitch_name=C, pa_result="single"
    ),
    make_pitch(
        at_bat_number=2, catcher=7, batter=51, pitch_result="swinging_strike", **CUTTER
    )
    | {"release_speed": 0.0, "pa_result": "strikeout"},
    *[
        make_pitch(
            at_bat_number=3,
            inning=2,
            catcher=7,
            batter=50,
            pitch_result="ball",
            **CUTTER,
        )
    ]
    * 2,
    # Thirty days later: a blank pitch name, a count other than 0-0, and a null pitch name.
    make_pitch(pitch_name=" ", release_speed=99.0, **MAY_GAME),
    make_pitch(at_bat_number=2, balls=1, **MAY_GAME),
    make_pitch(at_bat_number=3, pitch_type="XX", pitch_name=None, **MAY_GAME),
    # The other April starter's only pitch has two versions, and a non-roster reliever takes over.
    make_pitch(pitcher=2, batter=51, **BOTTOM_OF_INNING, **CUTTER),
    make_pitch(pitcher=2, fetched_at=EARLY, **BOTTOM_OF_INNING),
    make_pitch(pitcher=3, pitch_number=3, balls=4, **BOTTOM_OF_INNING),
    make_pitch(game_pk=5, game_date=LAST_YEAR),
    # Spring training: a blank pitch name separates runs of five and four untracked pitches.
    *[
        make_pitch(at_bat_number=n, **SPRING_TRAINING_GAME, **UNTRACKED)
        for n in (1, 2, 3, 4, 5, 7, 8, 9, 10)
    ],
    make_pitch(at_bat_number=6, pitch_number=2, pitch_name=" ", **SPRING_TRAINING_GAME),
]
ARCHIVED_CSV = (
    "game_pk,game_date,bucket,pitch_name\n"
    "4,2024-05-01,Batter_1,Cutter\n4,2024-05-01,Batter_2,\n5,2025-05-01,Batter_1,Cutter\n"
)
INPUT_TABLES = {
    "pitches": [row | {"p_throws": "R"} for row in PITCHES],
    "roster": [*make_roster(1, 2), {"pitcher": 4, "pitcher_name": NAMESAKE}],
    "feed_responses": [
        make_feed_response(
            1, [make_pitch(), make_pitch(at_bat_number=2)], run_date=FIRST_RUN
        ),
        make_feed_response(
            2,
            [make_pitch(**CUTTER), make_pitch(at_bat_number=3), make_pitch(**MAY_GAME)],
        ),
        make_feed_response(3, [make_pitch()], pitcher=2, run_date=FIRST_RUN),
    ],
    "archived_files": [
        {
            "file_name": f"{ONE}_first_pitch.csv{suffix}",
            "modified_at": EARLY,
            "csv_text": ARCHIVED_CSV,
        }
        for suffix in ("", ".bak")
    ],
    "bucket_rules": [
        {"rule_id": 2, "rule_set": "a", "bucket_label": "any"},
        {"rule_id": 1, "rule_set": "a", "bucket_label": "late", "inning_min": 2},
        {"rule_id": 3, "rule_set": "b", "bucket_label": "second", "slot_wanted": 1},
    ],
}

# For large results, compare only the rows that match these filters.
RESULT_FILTERS = {
    "missing_bucket_reasons": "pitcher = 1",
    "opening_mix_splits": "pitcher = 1 AND season = 2026 AND split IN ('stand', 'month')",
    "opening_pitches": "game_pk = 11 OR pitcher > 1",
    "plate_appearance_sequences": "game_pk = 10",
    "suggest_pitch_codes": "pitch_type IN ('SI', 'FC', 'SL', 'XX')",
}

EXPECTED_ROWS = {
    "batter_first_pitch_profile": [
        (50, "R", 2, 1, C, 0.5, 0.0, 0.0),
        (51, "R", 2, 2, C, 1.0, 1.0, 1.0),
    ],
    "bucket_dependence_test": [(1, 4, 3, 2, 2, 4.0), (2, 1, 1, 1, 0, None)],
    "career_opening_mix": [
        (1, B1, C, 1, 1, 1, ARCHIVED, ARCHIVED, 25.0),
        (1, B1, S, 3, 0, 2, LAST_YEAR, MAY, 75.0),
        (1, B2, C, 1, 0, 1, APRIL, APRIL, 100.0),
        (1, I2, C, 1, 0, 1, APRIL, APRIL, 100.0),
        (2, B1, C, 1, 0, 1, APRIL, APRIL, 100.0),
    ],
    "catcher_influence": [
        (7, C, 2, 0.0, None),
        (7, S, 1, 3.0, 1 / 3),
        (8, C, 0, 2 / 3, 0.0),
        (8, S, 1, 1 / 3, 3.0),
    ],
    "favourite_pitch_backtest": [
        (B1, APRIL, 2, 0, 0, 0, 0),
        (B1, MAY, 1, 1, 1, 0, 0),
        (B2, APRIL, 1, 0, 0, 0, 0),
        (I2, APRIL, 1, 0, 0, 0, 0),
    ],
    "frequent_pitch_sequences": [(2026, "SI>?", 1, 1)],
    "game_opener_streaks": [
        (1, 1, S, 2, APRIL, MAY, True),
        (2, 1, C, 1, APRIL, APRIL, True),
    ],
    "leadoff_batter_second_pa": [(1, 10, 50, 1, 3, S, C, False)],
    "league_bucket_mix": [
        ("ALL", C, 3, 2, 0.6, 0.75),
        ("ALL", S, 2, 1, 0.4, 0.25),
        (B1, C, 1, 1, 1 / 3, 0.5),
        (B1, S, 2, 1, 2 / 3, 0.5),
        (B2, C, 1, 1, 1.0, 1.0),
        (I2, C, 1, 1, 1.0, 1.0),
    ],
    "matchup_history": [
        (1, 50, 2, 1, APRIL, C, 1, "Cutter|Sinker"),
        (1, 51, 1, 1, APRIL, C, 1, C),
        (2, 51, 1, 1, APRIL, C, 1, C),
    ],
    "mix_by_count": [
        (1, 2025, 0, 0, S, 1, 1.0, 1.0),
        (1, 2026, 0, 0, C, 2, 0.4, 0.4),
        (1, 2026, 0, 0, S, 2, 0.4, 0.4),
        (1, 2026, 0, 0, "XX", 1, 0.2, 0.2),
        (1, 2026, 0, 1, C, 1, 1.0, 0.4),
        (1, 2026, 1, 0, S, 1, 1.0, 0.4),
        (2, 2026, 0, 0, C, 1, 1.0, 1.0),
    ],
    "opener_transitions": [(1, C, False, C, 1, 1.0), (1, S, True, C, 1, 1.0)],
    "opening_mix_splits": [
        (1, 2026, "month", "2026-04", C, 2, 2 / 3),
        (1, 2026, "month", "2026-04", S, 1, 1 / 3),
        (1, 2026, "month", "2026-05", S, 1, 1.0),
        (1, 2026, "stand", "unknown", C, 2, 0.5),
        (1, 2026, "stand", "unknown", S, 2, 0.5),
    ],
    "opening_pitch_outcomes": [
        (1, 2025, S, 1, 0, None, None, 0, None),
        (1, 2026, C, 2, 2, 0.5, 1.0, 1, 0.0),
        (1, 2026, S, 2, 1, 1.0, None, 1, 1.0),
        (2, 2026, C, 1, 0, None, None, 0, None),
    ],
    "opening_pitch_predictability": [
        (1, ONE, B1, 2, 1, S, None, 1.0, 0.0),
        (1, ONE, B2, 1, 1, C, None, 1.0, 0.0),
        (1, ONE, I2, 1, 1, C, None, 1.0, 0.0),
        (2, TWO, B1, 1, 1, C, None, 1.0, 0.0),
    ],
    "opening_speed_trend": [
        (1, S, APRIL, 1, 90.0, 0, None, None),
        (1, S, MAY, 1, 99.0, 1, 90.0, 1.1),
    ],
    "pitcher_vs_league": [
        (1, B1, S, 2, 1.0, 0.0, None, 1),
        (1, B2, C, 1, 1.0, None, None, 1),
        (1, I2, C, 1, 1.0, None, None, 1),
        (2, B1, C, 1, 1.0, 0.0, None, 1),
    ],
    "pregame_mix": [
        (1, MAY, B1, S, 1, 1.0, APRIL),
        (1, MAY, B2, C, 1, 1.0, APRIL),
        (1, MAY, I2, C, 1, 1.0, APRIL),
    ],
    "recent_starts_mix": [
        (1, B1, S, 2, 1.0, 2, 1.0),
        (1, B2, C, 1, 1.0, 1, 1.0),
        (1, I2, C, 1, 1.0, 1, 1.0),
        (2, B1, C, 1, 1.0, 1, 1.0),
    ],
    "season_mix_shift": [(1, 2026, 4, 1, 0.5, C, 1, 0)],
    "start_cards": [
        (1, ONE, 10, APRIL, 1, None, S, C, None, C, None, None),
        (1, ONE, 11, MAY, 2, 30, S, None, None, None, None, None),
        (2, TWO, 10, APRIL, 1, None, C, None, None, None, None, None),
    ],
    "times_through_order_mix": [
        (1, 2026, 1, C, 1, 0.5),
        (1, 2026, 1, S, 1, 0.5),
        (1, 2026, 2, C, 1, 1.0),
        (2, 2026, 1, C, 1, 1.0),
    ],
    "count_sequence_errors": [
        (6, 6, 2, 1, 0, 0, "number_gap"),
        (10, 5, 3, 3, 4, 0, "illegal_count"),
        (11, 2, 1, 1, 1, 0, "wrong_count"),
    ],
    "filter_funnel": [
        (1, "input", 22, 0),
        (2, "complete", 22, 0),
        (3, "in_range", 21, 1),
        (4, "on_roster", 20, 1),
        (5, "regular_season", 10, 10),
        (6, "in_start", 10, 0),
        (7, "opener", 6, 4),
        (8, "fresh", 5, 1),
        (9, "bucketed", 5, 0),
        (10, "named", 5, 0),
    ],
    "first_inning_relievers": [(10, "Bot", 3, 2, 5, 3, 1, True, False)],
    "missing_bucket_reasons": [
        (1, 10, APRIL, B3, "not_faced"),
        (1, 10, APRIL, I3, "not_faced"),
        (1, 11, MAY, B2, "count_not_fresh"),
        (1, 11, MAY, B3, "unnamed"),
        (1, 11, MAY, I2, "not_faced"),
        (1, 11, MAY, I3, "not_faced"),
    ],
    "output_freshness": [
        (1, ONE, SECOND_RUN, MAY, 0, "current"),
        (2, TWO, FIRST_RUN, APRIL, 1, "stale"),
        (4, NAMESAKE, None, None, None, "never_published"),
    ],
    "pitch_key_conflicts": [
        (10, 3, 1, 2, 1, "", FETCHED, FETCHED),
        (10, 5, 1, 2, 2, "pitch_type,pitch_name", EARLY, FETCHED),
    ],
    "refetch_changes": [
        (1, SECOND_RUN, FIRST_RUN, 10, 1, 1, "changed", "SI", "FC"),
        (1, SECOND_RUN, FIRST_RUN, 10, 2, 1, "withdrawn", "SI", None),
        (1, SECOND_RUN, FIRST_RUN, 10, 3, 1, "late", None, "SI"),
    ],
    "resolve_pitch_name": [
        ("FC", C, C, "name", True, False, 4),
        ("SI", " ", S, "lookup", True, False, 2),
        ("SI", S, S, "name", True, False, 5),
        ("XX", None, "XX", "code", False, False, 1),
        (None, C, C, "name", False, False, 1),
        (None, None, None, "none", False, False, 9),
    ],
    "roster_coverage": [
        (1, ONE, 2, 2, MAY, "listed_starter"),
        (2, TWO, 1, 1, APRIL, "listed_starter"),
        (3, None, 1, 1, APRIL, "unlisted_starter"),
        (4, NAMESAKE, 0, 0, None, "listed_idle"),
    ],
    "roster_name_collisions": [("pitcher2", 2, TWO, 2), ("pitcher2", 4, NAMESAKE, 2)],
    "suggest_pitch_codes": [
        ("FC", C, C, 4, 1.0, "keep"),
        ("SI", S, S, 5, 1.0, "keep"),
        ("SL", "Slider", None, 0, None, "no_evidence"),
    ],
    "tracking_outages": [(6, 1, 1, 1, 5, 1, 1, 5, 1)],
    "custom_bucket_summary": [
        ("a", 1, "any", C, 1, 33.3),
        ("a", 1, "any", S, 2, 66.7),
        ("a", 1, "late", C, 1, 100.0),
        ("a", 2, "any", C, 1, 100.0),
        ("b", 1, "second", C, 1, 100.0),
    ],
    "distinct_starts": [
        (1, 10, APRIL, 2, 3, 4),
        (1, 11, MAY, 1, 3, 3),
        (2, 10, APRIL, 1, 1, 1),
        (3, 10, APRIL, 1, 1, 1),
    ],
    "opening_pitches": [
        (
            1,
            11,
            1,
            MAY,
            2026,
            1,
            "Top",
            S,
            None,
            8,
            None,
            "R",
            None,
            None,
            99.0,
            None,
            None,
        ),
        (
            2,
            10,
            5,
            APRIL,
            2026,
            1,
            "Bot",
            C,
            51,
            None,
            None,
            "R",
            None,
            None,
            None,
            None,
            None,
        ),
    ],
    "plate_appearance_sequences": [
        (1, 10, 1, APRIL, 1, 50, 2, "SI>?", "single"),
        (1, 10, 2, APRIL, 1, 51, 1, "FC", "strikeout"),
        (1, 10, 3, APRIL, 2, 50, 1, "FC", None),
        (2, 10, 5, APRIL, 1, 51, 1, "FC", None),
        (3, 10, 5, APRIL, 1, None, 1, "SI", None),
    ],
    "summary_from_detail_files": [(f"{ONE}_first_pitch.csv", B1, C, 2, 100.0)],
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    data_dir = write_tables(tmp_path_factory.mktemp("tiny"), **INPUT_TABLES)

    def run_job(name: str) -> list[tuple]:
        return collect_sorted_rows(
            JOBS[name](spark, data_dir).filter(RESULT_FILTERS.get(name, "true"))
        )

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_job, name) for name in EXPECTED_ROWS}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_report_matches_expected_rows(outcomes, name):
    assert_same_rows(outcomes[name].result(), EXPECTED_ROWS[name])


def test_change_point_requires_twenty_opening_pitches_on_each_side(spark, tmp_path):
    before = [
        make_pitch(pitcher=pitcher, at_bat_number=n)
        for pitcher in (1, 2)
        for n in range(pitcher, 21)
    ]
    after = [
        make_pitch(pitcher=pitcher, at_bat_number=n)
        for pitcher in (1, 2)
        for n in range(1, 21)
    ]
    data_dir = write_tables(
        tmp_path, pitches=before + [row | MAY_GAME | CUTTER for row in after]
    )
    actual = collect_sorted_rows(JOBS["opening_mix_change_points"](spark, data_dir))
    assert_same_rows(actual, [(1, 2026, MAY, 80 * math.log(2), 20, 20)])


def test_late_arriving_pitches_revise_and_withdraw_detail_versions(spark, tmp_path):
    first_fetch, refetch, second_fetch, third_fetch = (
        datetime(2026, 4, day) for day in (2, 3, 4, 5)
    )
    pitches = [
        make_pitch(at_bat_number=2, pitch_number=2, fetched_at=first_fetch),
        make_pitch(at_bat_number=2, pitch_number=2, fetched_at=refetch),
        make_pitch(fetched_at=second_fetch, **CUTTER),
        make_pitch(at_bat_number=2, balls=1, fetched_at=third_fetch),
    ]
    data_dir = write_tables(tmp_path / "in", pitches=pitches, roster=make_roster(1))
    for _ in range(2):
        assert collect_sorted_rows(
            JOBS["detail_version_history"](spark, data_dir, str(tmp_path))
        ) == [
            (1, 10, 1, APRIL, B1, C, second_fetch, None, None),
            (1, 10, 2, APRIL, B1, S, first_fetch, second_fetch, "revised"),
            (1, 10, 2, APRIL, B2, S, second_fetch, third_fetch, "withdrawn"),
        ]


def test_roster_edits_update_stored_summary_after_interrupted_run(
    spark, tmp_path, stop_at
):
    def run_job() -> list[tuple]:
        snapshots_df = JOBS["follow_roster_changes"](spark, data_dir, f"{tmp_path}/out")
        return collect_sorted_rows(
            snapshots_df, "run_number", "pitcher", "pitcher_name", "count"
        )

    pitches = [make_pitch(pitcher=pitcher) for pitcher in (1, 2, 3)]
    data_dir = write_tables(tmp_path / "in", pitches=pitches, roster=make_roster(1, 2))
    columns = ("edit_id", "pitcher", "edit_kind", "pitcher_name", "edited_at")
    edits = [
        (1, 1, "rename", "Renamed", datetime(2026, 4, 1)),
        (2, 2, "drop", None, datetime(2026, 6, 1)),
        (3, 3, "add", "Added", datetime(2026, 9, 1)),
    ]
    append_table_file(
        data_dir,
        "roster_edits",
        [dict(zip(columns, edit, strict=True)) for edit in edits],
    )
    with stop_at("summary/versions/2.json"):
        run_job()

    expected = [
        (1, 1, ONE),
        (1, 2, TWO),
        (2, 1, "Renamed"),
        (3, 1, "Renamed"),
        (3, 3, "Added"),
    ]
    assert run_job() == run_job() == [(*row, 1) for row in expected]
