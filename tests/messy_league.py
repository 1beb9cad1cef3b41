"""Generate a small league dataset with frequent data quality issues of every kind.

All players, responses and files are synthetic and deliberately corrupted for testing.
"""

import csv
import io
import random
import unicodedata
from datetime import date, datetime, time, timedelta

from moundwork.schema import PITCH_KEY, DECLARED_SCHEMA, PITCHES_SCHEMA

BIG_ID = 2**62
ROSTER = {
    1: "Ana_Núñez",
    2: "J.T._Oak",
    3: "JT_Oak",
    4: "Bo_Reed-Lee",
    BIG_ID: "Cy_Ash_Jr",
    77: "Never_Pitches",
    78: "投手",
}
PITCHERS = [1, 1, 1, 2, 3, 4, BIG_ID, -5, 6]
RUN_DATES = [date(2026, 4, 13), date(2026, 6, 15), date(2026, 9, 20)]

ARSENAL = [
    ("FF", "4-Seam Fastball"),
    ("SI", "Sinker"),
    ("FS", "Split-Finger"),
    ("ST", "Sweeper"),
]
BUCKETS = [
    "Batter_1",
    "Batter_2",
    "Inning_2_leadoff",
    "Inning_3_leadoff",
    "Leadoff_2nd_PA",
]
MALFORMED_VALUES = ["1.5", "9" * 20, "2026-4-1"]
MALFORMED_LINES = [
    "1,2023-02-30,Batter_1,A",
    "1,2023-05-01,,A",
    "1,2023-05",
    "-1,2023-05-01,B,A",
]
ARCHIVED_NAMES = ["Sinker", "Sinker", " Sinker", "Slider", ""]
EDGE_CASE_VALUES = {
    "pitcher": PITCHERS,
    "game_date": [
        date(2026, 2, 28),
        date(2026, 3, 1),
        date(2026, 12, 31),
        date(2027, 1, 1),
    ],
    "game_type": ["r", "R ", "", "S"],
    "inning": [0, 1, 2, 4, -1],
    "inning_topbot": ["top", "Bot", "Top", ""],
    "at_bat_number": [0, 1, 2**31 - 1],
    "pitch_number": [0, 1, -3, 64, 65, 2**31 - 1],
    "balls": [-1, 0, 4],
    "strikes": [0, 3, 2**31 - 1],
    "pitch_type": ["ff", " SL", "", "UN", "a,b", "?"],
    "pitch_name": [
        *["", " ", "\t", "\u00a0", "\u3000Sinker\u2003", "sinker", "Cambio rápido"] * 2,
        *[
            'Slider, "gyro"',
            '"',
            "two\nlines",
            "two\r\nlines",
            "back\\slash",
            "#1",
            "\U0001f525",
        ],
    ],
    "batter": [1, 100],
    "catcher": [900, 903],
    "stand": ["unknown", "l"],
    "p_throws": ["r"],
    "pitch_result": ["no_pitch", "automatic_ball", "automatic_strike", "Foul"],
    "pa_result": ["field_error", "Single", "walk"],
    "release_speed": [0.0, float("nan"), float("inf"), -1.0],
    "pfx_x": [float("-inf")],
    "plate_x": [float("nan"), 0.83, -0.83],
}


def generate_messy_tables(seed: int, num_games: int = 45) -> dict[str, list[dict]]:
    """Generate all input tables except the pitch code lookup."""
    rng = random.Random(seed)
    clean_rows = [
        row
        for game in range(num_games)
        for row in _generate_game(rng, 7_000_000_000 + game * 37 % 101)
    ]
    pitches = _corrupt_rows(rng, clean_rows)
    return {
        "pitches": pitches,
        "roster": [
            {"pitcher": pitcher, "pitcher_name": name}
            for pitcher, name in ROSTER.items()
        ],
        "feed_responses": _generate_responses(rng, clean_rows),
        "pitch_corrections": _generate_corrections(rng, clean_rows),
        "roster_edits": _generate_roster_edits(rng),
        "archived_files": _generate_archive_files(rng, clean_rows),
        "bucket_rules": _generate_bucket_rules(rng),
    }


def _generate_game(rng: random.Random, game_pk: int) -> list[dict]:
    year = rng.choice([2025, 2026, 2026, 2026])
    game_date = date(year, 3, 20) + timedelta(days=rng.randrange(12) * 15)
    rows, at_bat = [], 0
    pitcher_by_half = dict(zip(["Top", "Bot"], rng.sample(PITCHERS, 2), strict=True))
    for inning in range(1, 6):
        for half in pitcher_by_half:
            for outs in range(rng.randint(1, 4)):
                at_bat += 1
                if rng.random() < 0.06:
                    pitcher_by_half[half] = rng.choice(PITCHERS)
                base_row = {
                    "pitcher": pitcher_by_half[half],
                    "game_pk": game_pk,
                    "game_date": game_date,
                    "game_type": "R" if game_pk % 9 else "S",
                    "inning": inning,
                    "inning_topbot": half,
                    "at_bat_number": at_bat,
                    "batter": 100 + at_bat % 5,
                    "catcher": 900 + game_pk % 3 if pitcher_by_half[half] != 6 else 900,
                    "stand": rng.choice("LR"),
                    "p_throws": "LR"[pitcher_by_half[half] % 2],
                    "home_team": "AAA",
                    "away_team": "BBB",
                    "outs_when_up": outs,
                    "fetched_at": datetime.combine(
                        game_date + timedelta(days=1), time(6)
                    ),
                }
                rows += _generate_appearance(rng, base_row)
    return rows


def _generate_appearance(rng: random.Random, base_row: dict) -> list[dict]:
    rows, balls, strikes = [], 0, 0
    is_untracked = (base_row["game_pk"] + base_row["inning"] // 2) % 7 == 0
    for pitch_number in range(1, rng.randint(2, 5)):
        type_index = rng.choice([0, 0, 1, 2, 3])
        result = rng.choice(["ball", "called_strike", "swinging_strike", "foul"])
        rows.append(
            base_row
            | {
                "pitch_number": pitch_number,
                "balls": balls,
                "strikes": strikes,
                "pitch_type": ARSENAL[type_index][0],
                "pitch_name": None if is_untracked else ARSENAL[type_index][1],
                "pitch_result": result,
                "release_speed": round(rng.gauss(95 - 4 * type_index, 1), 1),
                "release_spin_rate": round(rng.gauss(2200 + 150 * type_index, 60))
                * 1.0,
                "pfx_x": round(rng.gauss(type_index / 2 - 1, 0.1), 2),
                "pfx_z": round(rng.gauss(1 - type_index / 2, 0.1), 2),
                "plate_x": round(rng.gauss(0, 0.8), 2),
                "plate_z": round(rng.gauss(2.5, 0.9), 2),
            }
        )
        balls = balls + (result == "ball")
        strikes = min(strikes + (result != "ball"), 2)
    rows[-1]["pa_result"] = rng.choice(
        ["single", "home_run", "walk", "field_out", "strikeout"]
    )
    return rows


def _mutate_row(rng: random.Random, row: dict) -> dict:
    row = dict(row)
    for _ in range(rng.randint(1, 3)):
        column = rng.choice([*PITCHES_SCHEMA, *["pitch_name"] * 8, *["pitch_type"] * 4])
        if column != "fetched_at":
            row[column] = rng.choice([None, *EDGE_CASE_VALUES.get(column, [])])
    return row


def _corrupt_rows(rng: random.Random, clean_rows: list[dict]) -> list[dict]:
    """Simulate missing, corrupted, duplicate and late-arriving rows."""
    rows = []
    for row in clean_rows:
        if rng.random() > 0.04:
            rows.append(_mutate_row(rng, row) if rng.random() < 0.2 else row)
        while rng.random() < 0.25:
            duplicate = _mutate_row(rng, row) if rng.random() < 0.8 else row
            delay = timedelta(days=rng.choice([0, 0, 3, 50, 120]))
            rows.append(duplicate | {"fetched_at": row["fetched_at"] + delay})
    rng.shuffle(rows)
    return rows


def _generate_responses(rng: random.Random, clean_rows: list[dict]) -> list[dict]:
    responses = []
    for run_date in RUN_DATES:
        for pitcher in sorted(set(PITCHERS)):
            pitcher_rows = [
                r
                for r in clean_rows
                if r["pitcher"] == pitcher and r["game_date"] <= run_date
            ]
            for attempt in rng.choice([[], [1], [1], [1, 2], [2, 1], [1, 1, 2]]):
                text = _generate_response_text(rng, _corrupt_rows(rng, pitcher_rows))
                responses.append(
                    {
                        "pitcher": pitcher,
                        "run_date": run_date,
                        "attempt": attempt,
                        "csv_text": text,
                    }
                )
    rng.shuffle(responses)
    return [
        response | {"response_id": response_id}
        for response_id, response in enumerate(responses)
    ]


def _generate_response_text(rng: random.Random, rows: list[dict]) -> str | None:
    header = [*list(DECLARED_SCHEMA)[1:], "player_name"]
    if rng.random() < 0.2:
        header.remove("pitch_name")
    rng.shuffle(header)
    if rng.random() < 0.2:
        header.append("inning")

    def format_field(row: dict, column: str) -> object:
        value = row.get(column, "Oak, J.T.")
        if isinstance(value, str):
            return value.replace("\n", "").replace("\r", "")
        if rng.random() < 0.02:
            return rng.choice(
                [f"{value}.00", f" {value}", f"+{value}", *MALFORMED_VALUES]
            )
        return value

    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n", "\n\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerows(
        [header, *([format_field(row, column) for column in header] for row in rows)]
    )
    text = rng.choice(["", "\ufeff"]) + buffer.getvalue()
    failure_payloads = [
        None,
        "\ufeff\r\n",
        ",".join(header),
        text + "one,field,short",
        text + '"' + "," * (len(header) - 1),
        text.replace("balls", "Balls"),
        "<html>Timed out, try again</html>",
    ]
    return rng.choice(failure_payloads) if rng.random() < 0.35 else text


def _generate_corrections(rng: random.Random, clean_rows: list[dict]) -> list[dict]:
    early_pitches = [
        row for row in clean_rows if row["inning"] <= 2 and row["pitch_number"] <= 2
    ]
    target_rows = rng.sample([row for row in early_pitches if row["game_pk"] % 3], 60)
    corrections = []
    for correction_id in range(150):
        row = _mutate_row(rng, rng.choice(target_rows))
        change_kind = rng.choice(
            ["upsert", "upsert", "upsert", "delete", "delete", "Delete", None]
        )
        if change_kind == "delete":
            row = {column: row[column] for column in PITCH_KEY}
        corrected_at = datetime(2026, rng.choice([4, 5, 9]), 1)
        metadata = {
            "correction_id": correction_id,
            "change_kind": change_kind,
            "corrected_at": corrected_at,
        }
        corrections.append(row | metadata)
    return rng.sample(corrections + corrections[:20], 170)


def _generate_roster_edits(rng: random.Random) -> list[dict]:
    edits = [
        {
            "edit_id": edit_id,
            "pitcher": rng.choice([*ROSTER, 6, 8, 9, None]),
            "edit_kind": rng.choice(["add", "rename", "drop", "Drop", None]),
            "pitcher_name": rng.choice(
                [" New_Name", "JT_Oak", "Ana_Nunez", "\u3000", "", None]
            ),
            "edited_at": datetime(2026, 5, rng.randint(1, 3)),
        }
        for edit_id in range(30)
    ]
    return edits + edits[:5]


def _generate_archive_files(rng: random.Random, clean_rows: list[dict]) -> list[dict]:
    stems = [
        *ROSTER.values(),
        "ana nunez",
        unicodedata.normalize("NFD", ROSTER[1]),
        "jt oak",
    ]
    stems += [
        "Bo Reed Lee",
        "BO.REED.LEE",
        "Cy Ash, Jr.",
        "Nobody_Known",
        "",
        "...",
        "打者",
    ]
    file_names = [f"{stem}_first_pitch.csv" for stem in stems]
    file_names += ["JT_Oak_first_pitch.csv.bak", "JT_Oak_FIRST_PITCH.CSV"]
    game_pks = [1, 2, "003", 3, *(row["game_pk"] for row in rng.sample(clean_rows, 4))]
    files = []
    for file_name in file_names:
        lines = ["game_pk,game_date,bucket,pitch_name"] + [
            f"{rng.choice(game_pks)},{rng.choice([2023, 2024])}-05-0{rng.randint(1, 2)},"
            f"{rng.choice(BUCKETS)},{rng.choice(ARCHIVED_NAMES)}"
            for _ in range(rng.choice([0, 5, 40, 40]))
        ]
        if rng.random() < 0.25:
            insert_index = rng.choice([0, len(lines), len(lines)])
            lines.insert(insert_index, rng.choice(MALFORMED_LINES))
        text = (
            rng.choice(["\n", "\r\n", "\n\n"]).join(lines) if rng.random() < 0.9 else ""
        )
        modified_at = datetime(2024, 10, rng.randint(1, 2))
        files.append(
            {"file_name": file_name, "modified_at": modified_at, "csv_text": text}
        )
    return files


def _generate_bucket_rules(rng: random.Random) -> list[dict]:
    return [
        {
            "rule_id": rule_id,
            "rule_set": rng.choice(["one", "One", "other"]),
            "bucket_label": rng.choice("ABCD"),
            "inning_min": rng.choice([None, 1, 3]),
            "inning_max": rng.choice([None, 2, 4]),
            "pa_order_min": rng.choice([None, 1, 2]),
            "pa_order_max": rng.choice([None, 1, 3]),
            "slot_wanted": rng.choice([None, None, None, -1, 0, 2]),
        }
        for rule_id in rng.sample(range(100), 14)
    ]
