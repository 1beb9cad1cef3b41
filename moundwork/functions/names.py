"""Clean and normalize pitch and player names for matching."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_replace, translate

# Full names of the common pitch codes, used when no lookup table is supplied.
PITCH_NAMES = {
    "FF": "4-Seam Fastball",
    "FT": "2-Seam Fastball",
    "SI": "Sinker",
    "FC": "Cutter",
    "FS": "Splitter",
    "SL": "Slider",
    "SW": "Sweeper",
    "KC": "Knuckle Curve",
    "CU": "Curveball",
    "CH": "Changeup",
    "EP": "Eephus",
    "KN": "Knuckleball",
    "SC": "Screwball",
}

_OUTER_WHITESPACE = r"(?U)\A\s+|(?<!\s)\s++\z"

# No code point at or above this limit decomposes to an ASCII letter or digit.
_FOLDING_LIMIT = 0x2200


def stripped(name: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, returning null if the result is empty."""
    return nullif(regexp_replace(name, _OUTER_WHITESPACE, ""), lit(""))


def folded(name: Column | str) -> Column:
    """Normalize a player name to a-z and 0-9, folding case and accents and dropping punctuation."""
    source_chars, ascii_chars = _folding_table()
    return regexp_replace(translate(name, source_chars, ascii_chars), "[^a-z0-9]", "")


@cache
def _folding_table() -> tuple[str, str]:
    """Build the ``translate`` strings mapping uppercase and accented letters to lowercase ASCII."""
    table = {}
    for character in map(chr, range(_FOLDING_LIMIT)):
        base = re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", character).lower())
        if base and base != character:
            table[character] = base
    return "".join(table), "".join(table.values())
