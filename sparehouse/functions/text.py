"""Column functions for parsing and normalizing IDs, codes and names from raw text."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    length,
    lit,
    lower,
    nullif,
    overlay,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    substring,
    transform,
    trim,
    try_element_at,
    upper,
    when,
)

from sparehouse.vocabulary import MISSING_LABEL, REGIONS, STATES, CodeList


def present(text: Column | str) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return nullif(text, lit(""))


def trimmed(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return present(trim(text))


def folded(text: Column | str) -> Column:
    """Trim and uppercase a string for comparisons that ignore padding and case."""
    return upper(trimmed(text))


def read_id(text: Column | str) -> Column:
    """Normalize an ID to match source system comparisons, which ignore case and trailing spaces."""
    return upper(present(rtrim(text)))


def is_padded(text: Column) -> Column:
    """Check whether a string has leading or trailing spaces."""
    return text != trim(text)


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regex. Unlike `$`, this does not allow a trailing newline."""
    return text.rlike(rf"^(?:{pattern})\z")


def map_value(key: Column | str, mapping: Mapping) -> Column:
    """Look up a key in a static mapping, returning null if it is not found."""
    return try_element_at(
        _literal_map(*[item for entry in mapping.items() for item in entry]), key
    )


@lru_cache(typed=True)
def _literal_map(*keys_and_values: object) -> Column:
    return create_map(*map(lit, keys_and_values))


def _build_spelling_lookup(codes: CodeList) -> dict[str, str]:
    return {
        spelling.upper(): value
        for value, spellings in codes.items()
        for spelling in spellings
    }


def read_code(text: Column | str, codes: CodeList) -> Column:
    """Map a code or known variant to its standard value, ignoring case. Unrecognized values become null."""
    return map_value(
        upper(trim(text)),
        {value.upper(): value for value in codes} | _build_spelling_lookup(codes),
    )


def is_standard(text: Column | str, codes: CodeList) -> Column:
    """Check whether a string exactly matches a standard value, ignoring trailing spaces."""
    return rtrim(text).isin(*codes)


def read_name(text: Column | str, spellings: CodeList) -> Column:
    """Trim a free-text name and correct known misspellings."""
    return coalesce(
        map_value(upper(trim(text)), _build_spelling_lookup(spellings)), trimmed(text)
    )


def read_state(text: Column) -> Column:
    """Normalize a state name or code to its code. Any two-character value is accepted as a code."""
    state = trim(text)
    return when(length(state) == 2, upper(state)).otherwise(
        map_value(upper(state), _build_spelling_lookup(STATES))
    )


def read_region(text: Column) -> Column:
    """Standardize a sales region. Values starting with 'East', such as 'Eastern' or 'East Coast', map to 'East'."""
    return when(folded(text).startswith("EAST"), "East").otherwise(
        read_code(text, REGIONS)
    )


def is_yes(flag_col: str) -> Column:
    """Return true where a Y/N column equals 'Y', and false otherwise, including for null."""
    return col(flag_col).eqNullSafe("Y")


def or_else(value: Column | str, default: object) -> Column:
    """Replace null with a literal default."""
    return coalesce(value, lit(default))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it for each array element."""
    return transform(array(value), func)[0]


def composite_key(*columns: Column | str) -> Column:
    """Concatenate columns into a hyphen-separated key such as 'SO17-2'. The key is null if any part is null."""
    parts = [part for column in columns for part in (lit("-"), column)]
    return concat(*parts[1:])


def record_key(*columns: str) -> Column:
    """Build the record identifier for issue and quarantine rows, using `MISSING_LABEL` if any part is null."""
    return or_else(composite_key(*columns), MISSING_LABEL)


def capitalize_words(text: Column, separators: str = r"\P{L}") -> Column:
    """Convert a string to title case, with words delimited by `separators` (a regex character class)."""
    tokens = regexp_extract_all(
        lower(text), lit(f"[^{separators}]+|[{separators}]+"), 0
    )
    return array_join(transform(tokens, _capitalize_first), "")


def _capitalize_first(word: Column) -> Column:
    return overlay(word, upper(substring(word, 1, 1)), 1, 1)


def without_formula(text: Column) -> Column:
    """Prefix formula-like untrusted text with an apostrophe to prevent spreadsheet formula injection in exports."""
    return regexp_replace(text, "^(?=[=+@-])", "'")
