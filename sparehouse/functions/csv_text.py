"""Parse CSV text stored in a column, for files with differing headers.

Spark's CSV reader requires a single schema for all input files; these expressions require no schema.
The patterns use possessive quantifiers, so they run in linear time and constant stack space on input of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    btrim,
    concat,
    contains,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from sparehouse.functions.text import matches, evaluate_once

_INSIDE_QUOTES = '(?:[^"]++|"")*+'
_QUOTED = f'(?:"{_INSIDE_QUOTES}"?+)?+'
_FIELD = f"{_QUOTED}[^,]*+"
_RECORD = rf"(?=[^\r\n]){_QUOTED}[^,\r\n]*+(?:,{_QUOTED}[^,\r\n]*+)*+"


def csv_records(content: Column | str) -> Column:
    """Split CSV text into records, header first, preserving quoted line breaks and skipping empty lines."""
    return regexp_extract_all(content, lit(_RECORD), 0)


def drop_header(records: Column) -> Column:
    """Return all records except the first."""
    return F.slice(records, 2, array_size(records))


def csv_fields(record: Column | str) -> Column:
    """Split a record into fields and unquote them."""
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(contains(record, lit('"')), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, f'^"({_INSIDE_QUOTES})"?', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def ends_inside_quotes(record: Column) -> Column:
    """Check whether the record's last field has an unterminated quote, as in a truncated file."""
    return matches(record, f'(?:{_FIELD},)*+"{_INSIDE_QUOTES}')


def column_names(header: Column) -> Column:
    """Convert header cells to lowercase identifiers: 'Part #' -> part, '2nd' -> c_2nd, a second 'Date' -> date_2."""
    return evaluate_once(transform(header, _to_identifier), _deduplicate_names)


def _to_identifier(cell: Column) -> Column:
    name = btrim(regexp_replace(cell, "[^A-Za-z0-9]+", "_"), lit("_"))
    return regexp_replace(lower(name), "^(?![a-z])", "c_")


def _deduplicate_names(names: Column) -> Column:
    def add_suffix_if_duplicate(name: Column, index: Column) -> Column:
        occurrence = (
            index + 1 - array_size(array_remove(F.slice(names, 1, index), name))
        )
        return when(occurrence > 1, concat(name, lit("_"), occurrence)).otherwise(name)

    return transform(names, add_suffix_if_duplicate)
