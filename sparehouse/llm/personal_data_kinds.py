"""Detectors for each kind of personal data: candidate patterns, validators, gazetteers and stop lists.

Patterns are Java regular expressions. They use possessive quantifiers and match only from the start of a run of their
characters, so matching takes linear time and constant stack space regardless of the run's length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from sparehouse.functions.text import evaluate_once
from sparehouse.llm.documents import total

# Gazetteers, each written as a regex alternation.
MAIL_PROVIDERS = "aol|gmail|gmx|hotmail|icloud|orange|outlook|proton|protonmail|yahoo"
ROLE_ACCOUNTS = "admin|contact|info|no-?reply|postmaster|sales|support|webmaster"
CARD_PREFIXES = "3[47]|4|5[1-5]|6011|65"
CALLING_CODES = "1|33|34|39|44|49|52|55|61|81|86|91"
TOLL_FREE_CODES = "800|833|844|855|866|877|888"
PRIVATE_NETWORKS = r"0|10|127|169\.254|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168|255"
IBAN_COUNTRIES = "AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE"
KEY_PREFIXES = "AIza|AKIA|gh[opsu]_|glpat-|sk[-_]|xox[abp]-"
GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Andreas|Anna|Antonio|Barbara|Camille|Carlos|Carmen|Charles|Daniel|David|Elizabeth|Emily|Emma|"
    "Fatima|François|Hans|Isabel|James|Jane|Javier|Jean|Jennifer|John|José|Joseph|Juan|Julia|Jürgen|Klaus|Laura|"
    "Linda|Lucía|Luis|Maria|María|Marie|Mary|Michael|Michel|Mohammed|Monika|Nathalie|Olivia|Patricia|Paul|Peter|"
    "Pierre|Priya|Richard|Robert|Sabine|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|Wei|William|Wolfgang"
)
INSTITUTION_WORDS = "Airport|Avenue|Bank|College|Company|Foundation|Hospital|Inc|Licen[cs]e|Road|Street|University"
STREET_TYPES = "Avenue|Boulevard|Drive|Lane|Road|Street"
SHORT_STREET_TYPES = "Ave|Blvd|Court|Place|Rd|St|Way"

# Preceding keywords that suggest a candidate is a non-personal identifier.
COUNTER_CUES = "build|checksum|commit|digest|hash|invoice|isbn|md5|order|release|serial|sha1|sha256|sku|version"

NEVER_MATCH = "(?!)"
LOCAL_PART = "[A-Za-z0-9._%+-]"
OBFUSCATED_AT = r"(?: ?[\[(] ?(?i:at) ?[\])] ?| AT )"
OBFUSCATED_DOT = r"(?: ?[\[(] ?(?i:dot) ?[\])] ?| (?i:dot) )"
MAIL_CUES = "contact|correo|courriel|e-?mail|mailto|write"
PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|telephone|téléphone"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    def is_valid(digits: Column) -> Column:
        checksum = total(transform(split(reverse(digits), ""), weight_digit))
        return when(length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)

    return evaluate_once(_extract_digits(value), is_valid)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = conv(char, 36, 10).cast("int")
        return (remainder * when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _true_or_null_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: when(value.rlike(pattern), True)


@dataclass(frozen=True)
class Detector:
    """Defines candidates of one kind as the leftmost, non-overlapping matches of `pattern`.

    `is_well_formed` returns true, false, or null if the format is inconclusive. For a *base* detector, well-formed
    matches count as personal data regardless of the votes, and all other matches are dropped.
    """

    kind: str
    pattern: str
    # A cheap prefilter regex that matches every text `pattern` can match.
    hint: str
    is_well_formed: Callable[[Column], Column] = _true_or_null_validator(NEVER_MATCH)
    listed: str = NEVER_MATCH
    excluded: str = NEVER_MATCH
    cues: str = NEVER_MATCH
    is_base: bool = False


DIGIT = "[0-9]"

DETECTORS = (
    Detector(
        "email",
        rf"(?:\G|(?<!{LOCAL_PART})){LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        is_well_formed=lambda value: lit(True),
        listed=rf"(?i)@(?:{MAIL_PROVIDERS})\.",
        excluded=f"(?i)^(?:{ROLE_ACCOUNTS})@",
        cues=MAIL_CUES,
        is_base=True,
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        hint=DIGIT,
        is_well_formed=_has_valid_octets,
        excluded=rf"^(?:{PRIVATE_NETWORKS})\.",
        cues="address|client|host|ip|login",
        is_base=True,
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        hint=DIGIT,
        is_well_formed=_passes_luhn,
        listed=f"^(?:{CARD_PREFIXES})",
        cues="amex|card|carte|karte|kreditkarte|mastercard|tarjeta|visa",
        is_base=True,
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint=DIGIT,
        is_well_formed=lambda value: length(_extract_digits(value)).between(10, 15),
        listed=rf"^\+(?:{CALLING_CODES})",
        cues=PHONE_CUES,
        is_base=True,
    ),
    Detector(
        "email",
        rf"(?<!{LOCAL_PART}){LOCAL_PART}++(?:{OBFUSCATED_AT}| at (?=[A-Za-z0-9-]++{OBFUSCATED_DOT}))"
        rf"[A-Za-z0-9-]++(?:(?:\.|{OBFUSCATED_DOT})[A-Za-z0-9-]++)++",
        hint=r"[\[(]| (?:AT|dot|DOT) ",
        is_well_formed=_regex_validator(
            r"[\[(]|(?i)\b(?:com|de|edu|es|fr|gov|net|org|uk)$"
        ),
        listed=rf"(?i)\b(?:{MAIL_PROVIDERS})\b",
        excluded=rf"(?i)^(?:{ROLE_ACCOUNTS})\b",
        cues=MAIL_CUES,
    ),
    Detector(
        "phone",
        r"(?<![0-9-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!-?[0-9])",
        hint=DIGIT,
        is_well_formed=_true_or_null_validator(r"^\(?[2-9][0-9]{2}\D+[2-9]"),
        excluded=rf"^\(?(?:{TOLL_FREE_CODES})",
        cues=PHONE_CUES,
    ),
    Detector(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        hint=DIGIT,
        is_well_formed=_regex_validator(
            "^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)"
        ),
        cues="social security|ssn|taxpayer",
    ),
    Detector(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        hint=DIGIT,
        is_well_formed=_passes_mod_97,
        excluded=f"^(?!{IBAN_COUNTRIES})",
        cues="account|compte|cuenta|iban|konto",
    ),
    Detector(
        "secret",
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
        hint=DIGIT,
        is_well_formed=_true_or_null_validator("^(?=.*[a-z])(?=.*[A-Z]).{32}"),
        listed=f"^(?:{KEY_PREFIXES})",
        cues="apikey|bearer|contraseña|key|password|passwort|secret|token",
    ),
    Detector(
        "birth_date",
        r"(?<![0-9./-])(?:[0-9]{1,2}[./][0-9]{1,2}[./][12][0-9]{3}|[12][0-9]{3}-[01][0-9]-[0-3][0-9])(?![0-9])",
        hint=DIGIT,
        cues="birth|birthday|born|dob|geboren|nacimiento|naissance",
    ),
    Detector(
        "address",
        rf"(?<![0-9])[0-9]{{1,5}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} (?:{STREET_TYPES}|{SHORT_STREET_TYPES})\b",
        hint=DIGIT,
        listed=f"(?:{STREET_TYPES})$",
        cues="address|deliver|lives|resides|ship",
    ),
    Detector(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}",
        hint=r"\p{Lu}\p{Ll}++ \p{Lu}\p{Ll}",
        listed=rf"(?:^| )(?:{GIVEN_NAMES}) ",
        excluded=rf"\b(?:{INSTITUTION_WORDS})\b",
        cues="dr|frau|herr|madame|monsieur|mr|mrs|ms|name|patient|señor|señora|signed",
    ),
)

KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))
BASE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.is_base)
