"""Parse CSV text stored in a column, where each row may have its own header."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    array_size,
    concat,
    format_string,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    rlike,
    split,
    substring,
    substring_index,
    transform,
    when,
)

_FIELD = r'[^,"\n]*+(?:"[^"\n]*+"[^,"\n]*+)*+'
_INTEGER = r"\A-?[0-9]+(?:\.0+)?\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def nonempty_lines(text: Column | str) -> Column:
    """Split text on LF or CRLF and drop empty lines."""
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def drop_header(lines: Column) -> Column:
    """Return the lines after the header."""
    return F.slice(lines, 2, array_size(lines))


def all_have_field_count(lines: Column, num_fields: Column) -> Column:
    """Return whether every line has ``num_fields`` fields and balanced double quotes."""
    pattern = format_string(
        rf"\A(?:(?:{_FIELD},){{%d}}+{_FIELD}(?:\n|\z))*+\z", num_fields - 1
    )
    return rlike(array_join(lines, "\n"), pattern)


def raw_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes, preserving the quotes."""
    return regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Empty fields become null."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"') & field.endswith('"'), unescaped)
        .otherwise(field)
    )


def field_values(line: Column) -> Column:
    """Split a line into unquoted field values."""
    return transform(raw_fields(line), unquoted)


def header_indices(names: Collection[str], header: Column | str) -> Column:
    """Return the zero-based index of each name's first occurrence in the header; -1 if absent."""
    return array(*(array_position(header, name).cast("int") - 1 for name in names))


def values_at(fields: Column, indices: Column | str) -> Column:
    """Return the unquoted ``raw_fields`` at the given indices, with null for missing fields."""
    return transform(indices, lambda index: unquoted(get(fields, index)))


def parse_columns(values: Column, schema: Mapping[str, str]) -> list[Column]:
    """Parse a string array into the named, typed columns defined by ``schema``."""
    return [
        parse_strict(values[index], sql_type).alias(name)
        for index, (name, sql_type) in enumerate(schema.items())
    ]


def parse_strict(text: Column, sql_type: str) -> Column:
    """Strictly parse text as a string, yyyy-MM-dd date or integer. Malformed values become null.

    Integers formatted like '1.0' are accepted, since integer columns with missing values can be
    written that way.
    """
    if sql_type == "string":
        return text
    if sql_type == "date":
        return when(text.rlike(_DATE), text.try_cast("date"))
    return when(text.rlike(_INTEGER), substring_index(text, ".", 1).try_cast(sql_type))
