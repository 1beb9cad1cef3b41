"""Remove boilerplate by deduplicating long lines that many documents share."""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
)

from moundwork.llm.support.frames import (
    document_key,
    let,
    skewed_lookup_join,
    split_candidate_rows,
    join_findings,
)
from moundwork.storage.workspace import materialize, release


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_chars: int = 40,
    min_documents: int = 5,
    with_counts: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents with boilerplate lines removed.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and
    lowercasing A-Z. A normalized line with at least ``min_chars`` code points that occurs under at
    least ``min_documents`` ids is kept only under the largest of those ids. All other lines are
    preserved in order. ``with_counts`` adds ``n_lines`` (the original count) and ``n_dropped``.

    A null or empty text counts as one empty line and is unchanged; a text that loses every line
    becomes empty. Rows that share an id count as one document and are all returned. A row with a
    null id is not counted and never keeps a boilerplate line. Empty input gives an empty result.

    Only 128-bit hashes and positions are shuffled to find the lines. Texts that lose lines are
    shuffled once; the rest usually avoid a shuffle.
    """
    key = document_key(id_col, text_col)
    text = col(text_col)
    lines = split(coalesce(text, lit("")), "\n")
    occurrences = materialize(
        docs.select(key.alias("document"), lines.alias("lines"))
        .select("document", posexplode("lines").alias("position", "line"))
        .filter(octet_length("line") >= min_chars)
        .withColumn("line", btrim("line", lit(whitespace)))
        .filter(length("line") >= min_chars)
        .select(
            "document", "position", unhex(md5(_ascii_lower(col("line")))).alias("hash")
        )
    )
    boilerplate = materialize(
        occurrences.groupBy("hash")
        .agg(
            count_distinct("document.id").alias("documents"),
            F.max("document.id").alias("keeper"),
            count("*").alias("uses"),
        )
        .filter(col("documents") >= min_documents)
        .drop("documents")
    )
    lines_to_drop = materialize(
        skewed_lookup_join(occurrences, boilerplate, "hash")
        .filter(
            col("keeper").isNotNull() & ~col("keeper").eqNullSafe(col("document.id"))
        )
        .groupBy("document")
        .agg(collect_set("position").alias("positions"))
    )
    release(occurrences, boilerplate)

    def build_output_columns(finding: Column) -> dict[str, Column]:
        positions = finding["positions"]
        counts = {
            "n_lines": size(lines).cast("long"),
            "n_dropped": coalesce(array_size(positions), lit(0)).cast("long"),
        }
        cleaned_text = when(finding.isNull(), text).otherwise(
            _remove_lines_at(lines, positions)
        )
        return {text_col: cleaned_text, **(counts if with_counts else {})}

    candidates, unaffected = split_candidate_rows(docs, key, lines_to_drop)
    # Position arrays compress too well for their on-disk size to show that a broadcast is safe.
    cleaned = join_findings(
        candidates, key, lines_to_drop.hint("merge"), build_output_columns
    )
    return cleaned.union(
        unaffected.withColumns(
            build_output_columns(lit(None).cast(lines_to_drop.schema))
        )
    )


def _ascii_lower(line: Column) -> Column:
    # On ASCII text, lower is equivalent to translate and many times faster.
    is_ascii = octet_length(line) == length(line)
    translated = translate(line, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(line)).otherwise(translated)


def _remove_lines_at(lines: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(transform(remaining, lambda position: lines[position]), "\n")

    return let(lines, join_remaining_lines)
