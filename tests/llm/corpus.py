"""Small synthetic corpora for the tests."""

from collections import Counter
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ñe ör".split()
_SHORT_WORDS = "the of and a to in is it".split()

# Names that the operators use for their internal temporary columns.
CONFLICTING_COLUMNS = (
    "id document row group hash line lines position words seed item bucket keeper uses label "
    "statistics counts part ids start offset _work0 _WORK1 _salt _hot a.b"
).split()


def generate_text(num_words: int, seed: object) -> str:
    """Generate synthetic sentences, a few per line. Different seeds share no long passage."""
    rng = Random(str(seed))
    parts, is_sentence_start = [], True
    for _ in range(num_words):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_SHORT_WORDS) if rng.random() < 0.3 else synthetic_word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 7, 3])[0]
        parts += [word.capitalize() if is_sentence_start else word, separator]
        is_sentence_start = "." in separator
    return "".join(parts[:-1])


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (904, "x"),
    (905, "x" * 30_000),
    (906, generate_text(40_000, "long")),
    (907, "İstanbul ΣΟΦΟΣ e\u0301 \u00a0 漢字かな 😀 \x00 <|endoftext|> </s> ▁ it's"),
    (908, generate_text(40, "twice")),
    (908, generate_text(40, "twice")),
    (909, generate_text(40, "one text")),
    (909, generate_text(40, "another text")),
    (None, generate_text(40, "no id")),
    (None, None),
    (-(2**63), generate_text(40, "lowest id")),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of ID, text, and optional language and source."""
    columns = ["doc_id", "text", "lang", "source"]
    schema = pa.schema(
        [(name, pa.int64() if name == "doc_id" else pa.string()) for name in columns]
    )
    row_dicts = [dict(zip(columns, row, strict=False)) for row in rows]
    docs_df = spark.createDataFrame(pa.Table.from_pylist(row_dicts, schema)).coalesce(3)
    return docs_df.withColumn("n_chars", length("text").cast("long"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def keeps_clashes(row: dict) -> bool:
    return all(row[name] == "mine" for name in CONFLICTING_COLUMNS)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
