"""Test column expressions against their specified behavior."""

import re
import sys
import unicodedata
from collections.abc import Callable
from datetime import date

import numpy as np
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, explode, lit, sequence, transform

from moundwork.functions import csv_text
from moundwork.functions.names import folded, stripped
from moundwork.functions.shares import exact_product, rounded_pct
from tests.support import make_dataframe


@pytest.fixture
def evaluate(spark) -> Callable[[Callable[[Column], Column], list], list]:
    def apply(column_fn: Callable[[Column], Column], texts: list) -> list:
        df = make_dataframe(
            spark, ({"text": text} for text in texts), {"text": "string"}
        )
        return df.select(column_fn(col("text"))).toArrow()[0].to_pylist()

    return apply


def test_rounded_pct_rounds_half_to_even(spark):
    cases = {(1, 16): 6.2, (3, 16): 18.8, (5, 16): 31.2, (11, 16): 68.8, (13, 16): 81.2}
    cases |= {(23, 80): 28.7, (17, 2000): 0.8}
    actual_df = spark.range(1).select(
        *(rounded_pct(lit(count) / total) for count, total in cases)
    )
    assert list(actual_df.first()) == list(cases.values())


def test_rounded_pct_matches_numpy_for_small_denominators(spark):
    totals_df = spark.range(1, 601)
    fractions_df = totals_df.select(
        explode(sequence(lit(1), "id")).alias("count"), "id"
    )
    actual = fractions_df.withColumn(
        "pct", rounded_pct(col("count") / col("id"))
    ).toArrow()
    count, total, pct = (column.to_numpy() for column in actual.columns)
    assert np.array_equal(pct, np.round(count / total * 100, 1))


def test_exact_product_preserves_precision_for_large_counts(spark):
    count = 2**62 + 1
    assert (
        spark.range(1).select(exact_product(lit(count), lit(count))).first()[0]
        == count * count
    )


def test_strips_only_leading_and_trailing_whitespace(evaluate):
    names = [
        "\u3000Sinker \t",
        "Knuckle  Curve\n",
        "\u00a0\u0085",
        "",
        None,
        "\u200bCutter",
    ]
    expected = ["Sinker", "Knuckle  Curve", None, None, None, "\u200bCutter"]
    assert evaluate(stripped, names) == expected


def test_name_normalization_matches_unicodedata_for_all_characters(evaluate):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    texts = [
        "".join(characters[start : start + 512])
        for start in range(0, len(characters), 512)
    ]
    expected = [
        re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", t).lower()) for t in texts
    ]
    assert evaluate(folded, texts) == expected


def test_splits_csv_fields_on_unquoted_commas(evaluate):
    long_field = 'say "no", ' * 20_000
    lines = [
        'a,"b,c",,""," d ","e ""f"""',
        "",
        '"' + long_field.replace('"', '""') + '",x',
    ]
    fields = evaluate(
        lambda line: transform(csv_text.raw_fields(line), csv_text.unquoted), lines
    )
    assert fields == [
        ["a", "b,c", None, None, " d ", 'e "f"'],
        [None],
        [long_field, "x"],
    ]


def test_parses_integers_strictly(evaluate):
    valid_cases = {"7": 7, "-3": -3, "1.0": 1, "02.000": 2, "2147483647": 2**31 - 1}
    invalid_inputs = [
        "1.",
        "1.5",
        "+1",
        " 1",
        "1\n",
        "1e3",
        "٣",
        "2147483648",
        "",
        None,
    ]
    actual = evaluate(
        lambda text: csv_text.parse_strict(text, "int"), [*valid_cases, *invalid_inputs]
    )
    assert actual == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_parses_dates_strictly(evaluate):
    invalid_inputs = [
        "2026-02-29",
        "2026-4-1",
        "2026",
        "2026-04-01T00",
        " 2026-04-01",
        "0000-01-01",
    ]
    actual = evaluate(
        lambda text: csv_text.parse_strict(text, "date"),
        ["2024-02-29", *invalid_inputs],
    )
    assert actual == [date(2024, 2, 29), *[None] * len(invalid_inputs)]
