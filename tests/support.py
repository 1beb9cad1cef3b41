"""Helpers for writing small input tables and comparing results with SQL."""

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from moundwork import schema
from moundwork.functions.names import PITCH_NAMES

TABLE_SCHEMAS = {
    "pitches": schema.PITCHES_SCHEMA,
    "feed_responses": schema.FEED_RESPONSES_SCHEMA,
    "pitch_corrections": schema.PITCH_CORRECTIONS_SCHEMA,
    "roster": schema.ROSTER_SCHEMA,
    "roster_edits": schema.ROSTER_EDITS_SCHEMA,
    "archived_files": schema.ARCHIVED_FILES_SCHEMA,
    "pitch_codes": schema.PITCH_CODES_SCHEMA,
    "bucket_rules": schema.BUCKET_RULES_SCHEMA,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

PITCH_CODE_ROWS = [
    {"pitch_type": code, "full_name": name} for code, name in PITCH_NAMES.items()
]


def make_pitch(**overrides: object) -> dict:
    """Build a pitch row, defaulting to a named 0-0 pitch that opens a regular-season game."""
    return {
        "pitcher": 1,
        "game_pk": 10,
        "game_date": date(2026, 4, 1),
        "game_type": "R",
        "inning": 1,
        "inning_topbot": "Top",
        "at_bat_number": 1,
        "pitch_number": 1,
        "balls": 0,
        "strikes": 0,
        "pitch_type": "SI",
        "pitch_name": "Sinker",
        "fetched_at": datetime(2026, 4, 2, 6),
    } | overrides


def make_feed_response(
    response_id: int, pitches: Iterable[Mapping], **overrides: object
) -> dict:
    """Build a valid feed response from pitches, defaulting to pitcher 1's first attempt."""
    header = list(schema.DECLARED_SCHEMA)[1:]
    lines = [header, *([str(row[column]) for column in header] for row in pitches)]
    return {
        "response_id": response_id,
        "pitcher": 1,
        "run_date": date(2026, 5, 11),
        "attempt": 1,
        "csv_text": "".join(",".join(line) + "\n" for line in lines),
    } | overrides


def make_roster(*pitchers: int) -> list[dict]:
    return [
        {"pitcher": pitcher, "pitcher_name": f"Pitcher_{pitcher}"}
        for pitcher in pitchers
    ]


def make_arrow_table(
    rows: Iterable[Mapping], schema_spec: schema.SchemaSpec
) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing fields with null."""
    fields = [(name, _ARROW_TYPES[sql_type]) for name, sql_type in schema_spec.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema_spec: schema.SchemaSpec
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema_spec))


def append_table_file(
    folder: Path | str, table_name: str, rows: Iterable[Mapping]
) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_path = Path(folder) / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_path.iterdir())):03}.parquet"
    pq.write_table(
        make_arrow_table(rows, TABLE_SCHEMAS[table_name]), table_path / file_name
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables. Omitted tables are empty, except for the pitch code lookup."""
    for table_name in TABLE_SCHEMAS:
        append_table_file(
            folder,
            table_name,
            ({"pitch_codes": PITCH_CODE_ROWS} | tables).get(table_name, []),
        )
    return str(folder)


def drop_pitch_name_column(data_dir: str) -> str:
    """Rewrite the pitches table in place to simulate a feed without a pitch_name column."""
    for path in Path(data_dir).glob("pitches.parquet/*"):
        pq.write_table(pq.read_table(path).drop_columns("pitch_name"), path)
    return data_dir


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in the input directory."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            table_name = table_path.stem
            pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{pattern}')"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    assert_same_table(df.toArrow(), run_sql(query, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert expected.num_rows > 0, "these tables give the job nothing to do"
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_sorted_rows(actual), _sorted_rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for found, wanted in zip(actual, expected, strict=False):
        assert all(map(_values_match, found, wanted)), f"got {found}, expected {wanted}"
    assert len(actual) == len(expected)


def read_published_files(root: Path | str, output_kind: str) -> dict[int, str]:
    """Read each pitcher's CSV of the given kind without Spark. Requires one file per pitcher."""
    return {
        pitcher: path.read_bytes().decode()
        for pitcher, path in get_published_paths(root, output_kind).items()
    }


def get_published_paths(root: Path | str, output_kind: str) -> dict[int, Path]:
    """Return each pitcher's CSV path for the given kind. Rewriting a file changes its name."""
    paths = {}
    for folder in (Path(root) / output_kind).glob("pitcher=*"):
        (paths[int(folder.name.removeprefix("pitcher="))],) = folder.glob("part-*.csv")
    return paths


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        floats_last = sorted(
            zip(float_mask, row, strict=True), key=lambda cell: cell[0]
        )
        return [(value is None, value) for _, value in floats_last]

    float_mask = [pa.types.is_floating(column.type) for column in table.columns]
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
