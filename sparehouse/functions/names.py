"""Column functions for standardizing company names, model names and part numbers, and building their match keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    trim,
    upper,
)

from sparehouse.functions.text import capitalize_words, present, trimmed
from sparehouse.vocabulary import (
    BRANCH_WORDS,
    BRAND,
    LEGAL_FORMS,
    MODEL_PREFIX,
    NAME_ABBREVIATIONS,
    PART_ABBREVIATIONS,
)

PUNCTUATION = ".,;:'\"()-/"

# A part number is a series like '412' or '4K', a hyphen and four digits.
PART_SERIES = "[1-9](?:[0-9]{2}|[A-Z])"
PART_NUMBER = PART_SERIES + "-[0-9]{4}"


def _whole_word_pattern(words: Sequence[str]) -> str:
    return f"(?<![^ ])(?:{'|'.join(words)})(?![^ ])"


def name_key(name: Column | str, ignoring: Sequence[str] = ()) -> Column:
    """Build a match key: uppercase, expand abbreviations, and strip punctuation, legal forms and ignored words."""
    normalized = regexp_replace(
        translate(upper(name), PUNCTUATION, " " * len(PUNCTUATION)), "&", " AND "
    )
    for abbreviation, expansion in NAME_ABBREVIATIONS.items():
        normalized = regexp_replace(
            normalized, _whole_word_pattern([abbreviation]), expansion
        )
    normalized = regexp_replace(
        normalized, _whole_word_pattern([*LEGAL_FORMS, *ignoring]), ""
    )
    return trimmed(regexp_replace(normalized, " +", " "))


def compact_name_key(name: Column | str) -> Column:
    """Build a name match key with all spaces removed."""
    return translate(name_key(name), " ", "")


def branch_name_key(name: Column | str) -> Column:
    """Build a branch match key, so that 'Keliv', 'KELIV' and 'Keliv Branch' compare equal."""
    return name_key(name, ignoring=BRANCH_WORDS)


def model_name_key(name: Column | str) -> Column:
    """Build a model match key, so that 'TOR K8160', 'Torvanic K8160' and 'K8160' compare equal."""
    return name_key(name, ignoring=[BRAND])


def standard_branch_name(name: Column | str) -> Column:
    """Standardize a branch name, e.g. ' PORT QUENHAL branch' -> 'Port Quenhal'."""
    location = regexp_replace(name, rf"(?iU)\b(?:{'|'.join(BRANCH_WORDS)})\b", "")
    return capitalize_words(trimmed(location), separators=" .-")


def standard_model_name(name: Column | str) -> Column:
    """Standardize a model name, e.g. 'Torvanic K8160', 'TorK8160' or 'K8160' -> 'TOR K8160'."""
    model = regexp_replace(trim(name), f"(?i)^(?:{BRAND} |{MODEL_PREFIX})", "")
    return concat(lit(f"{MODEL_PREFIX} "), trimmed(model))


def part_number_key(number: Column | str) -> Column:
    """Build a part number match key: uppercase, and strip spaces, hyphens and leading zeros."""
    return present(regexp_replace(upper(number), "^[0 -]+|[ -]", ""))


def canonical_part_number(number: Column | str) -> Column:
    """Convert a manually entered part number to canonical form, e.g. ' 04k 7305' -> '4K-7305'."""
    key = regexp_extract(part_number_key(number), rf"^{PART_SERIES}[0-9]{{4}}\z", 0)
    return present(regexp_replace(key, r"(?=.{4}\z)", "-"))


def standard_part_description(description: Column | str) -> Column:
    """Uppercase a part description, collapse spaces, expand abbreviations and remove the '(SUPERSEDED)' marker."""
    text = regexp_replace(upper(description), " +", " ")
    for abbreviation, expansion in PART_ABBREVIATIONS.items():
        text = replace(text, lit(abbreviation), lit(expansion))
    return trimmed(replace(text, lit(" (SUPERSEDED)")))


def login_from_name(name: Column | str) -> Column:
    """Derive a login from a person's name, e.g. 'H. Tov-Cordal' -> 'htovcordal'."""
    return present(regexp_replace(lower(name), r"\. |[- ]", ""))


def login_from_claim(claim: Column | str) -> Column:
    """Extract the login between 'membership|' and '@' from a list export's identity claim."""
    return present(regexp_extract(lower(claim), r"membership\|([^@]*)@", 1))
