"""Line-level quality filtering: remove non-prose lines, then flag documents that lost too much text.

All rules are row-level expressions, so cleaning needs no shuffle and no Python on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sparehouse.functions.text import evaluate_once
from sparehouse.llm.documents import WORD_PATTERN, total, with_struct_fields, words
from sparehouse.operators.frames import alias_columns

SYMBOL_PATTERN = "[#*$%&|<>]"
SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？।؟]"""
# A symbol, or a run of exclamation and question marks.
NOISE_PATTERN = "[#*$%&|<>!?](?:(?<![!?])|[!?]++)"
MENU_SEPARATOR_PATTERN = r"\s[|»›•·>]\s"

# Website navigation labels, matched against the whole line.
MENU_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases found in legal notices, licences and other page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
)

RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class LineRules:
    """Line filter settings, and the maximum fraction of a document that may be removed."""

    max_lost_share: float = 0.4
    max_separators_per_word: float = 0.15
    max_marks_per_word: float = 0.5
    # Longer lines that contain a boilerplate phrase are treated as prose about that topic.
    max_boilerplate_chars: int = 200
    menu_labels: tuple[str, ...] = MENU_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    def failed_rule(self, line: Column) -> Column:
        """Return the first of `RULES` that a line fails, or null if the line is blank or passes them all."""
        is_menu = line.rlike(
            rf"^\W*+(?iu){_alternation_pattern(self.menu_labels)}\W*+$"
        )
        has_phrase = concat(lit(" "), line).rlike(
            rf"\W(?iu){_alternation_pattern(self.boilerplate_phrases)}"
        )
        is_noisy = _exceeds_density(line, NOISE_PATTERN, self.max_marks_per_word)
        return (
            when(~line.rlike(WORD_PATTERN), lit(None).cast("string"))
            .when(
                is_menu
                | _exceeds_density(
                    line, MENU_SEPARATOR_PATTERN, self.max_separators_per_word
                ),
                "navigation",
            )
            .when(
                (length(line) <= self.max_boilerplate_chars) & has_phrase, "boilerplate"
            )
            .when(~line.rlike(SENTENCE_END_PATTERN) | is_noisy, "punctuation")
        )


def clean_lines(docs: DataFrame, rules: LineRules | None = None) -> DataFrame:
    """Remove lines from `text` that are navigation, boilerplate, symbol-heavy or lack sentence-ending punctuation.

    Adds `n_<rule>_lines` for each of `RULES`, `lost_share` (the fraction of characters removed, excluding line
    breaks) and `kept`, which is false if that fraction is too high or no words remain. Null text stays null, with
    a `lost_share` of zero and `kept` set to false.
    """
    rules = rules or LineRules()

    def classify_line(line: Column) -> Column:
        return struct(line.alias("line"), rules.failed_rule(line).alias("failed"))

    def count_chars(lines: Column) -> Column:
        return total(transform(lines["line"], lambda line: length(line)))

    def count_failures(lines: Column, rule: str) -> Column:
        return size(
            F.filter(lines["failed"], lambda failed_rule: failed_rule == rule)
        ).cast("long")

    def build_result(lines: Column) -> Column:
        text = array_join(
            F.filter(lines, lambda line: line["failed"].isNull())["line"], "\n"
        )
        removed_chars = count_chars(
            F.filter(lines, lambda line: line["failed"].isNotNull())
        )
        return struct(
            when(col("text").isNotNull(), text).alias("text"),
            *[count_failures(lines, rule).alias(f"n_{rule}_lines") for rule in RULES],
            (removed_chars / greatest(count_chars(lines), lit(1))).alias("lost_share"),
        )

    cleaned_df = with_struct_fields(
        docs, evaluate_once(transform(_lines(col("text")), classify_line), build_result)
    )
    has_words = coalesce(col("text").rlike(WORD_PATTERN), lit(False))
    return cleaned_df.withColumn(
        "kept", has_words & (col("lost_share") <= rules.max_lost_share)
    )


def with_text_statistics(
    docs: DataFrame, min_words: int = 50, max_repeated_percent: int = 50
) -> DataFrame:
    """Add document-level counts (all zero for null text) and a `base_failed` flag for short or repetitive text.

    The counts are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines that contain a word and duplicate an
    earlier line) and `n_repeat_words` (words covered by any occurrence of a repeated trigram).
    """
    text = coalesce("text", lit(""))
    nonblank_lines = F.filter(_lines(text), lambda line: line.rlike(WORD_PATTERN))

    def compute_statistics(text_words: Column) -> Column:
        counts = {
            "n_words": size(text_words),
            "word_chars": length(concat_ws("", text_words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": evaluate_once(
                nonblank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _count_repeated_ngram_words(text_words, 3),
        }
        return struct(
            *alias_columns(
                **{name: count.cast("long") for name, count in counts.items()}
            )
        )

    is_repetitive = 100 * col("n_repeat_words") > max_repeated_percent * col("n_words")
    stats_df = with_struct_fields(docs, evaluate_once(words(text), compute_statistics))
    return stats_df.withColumn(
        "base_failed", (col("n_words") < min_words) | is_repetitive
    )


def _count_repeated_ngram_words(text_words: Column, n: int) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes duplicate n-grams adjacent. The first pass sorts longs that pack a hash with the start index in the
    low 32 bits, so only the few n-grams with matching hashes need to be sorted by their text.
    """
    start_mask = 2**32 - 1

    def pack_ngram(start: Column) -> Column:
        return (
            shiftleft(
                xxhash64(*[text_words[start + offset] for offset in range(n)]), 32
            )
            + start
        )

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(start_mask).cast("int")
        return struct(
            concat_ws(" ", F.slice(text_words, start + 1, n)).alias("phrase"),
            start.alias("start"),
        )

    packed_ngrams = transform(sequence(lit(0), size(text_words) - n), pack_ngram)
    candidates = _filter_duplicates_by_key(
        packed_ngrams, lambda packed: shiftright(packed, 32)
    )
    duplicates = _filter_duplicates_by_key(
        transform(candidates, unpack_ngram), lambda ngram: ngram["phrase"]
    )
    word_indices = flatten(
        transform(duplicates["start"], lambda start: sequence(start, start + n - 1))
    )
    return when(size(text_words) > n, size(array_distinct(word_indices))).otherwise(0)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. `key` must be the items' leading sort key."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda x, i: key(x).isin(
                *[key(get(sorted_items, i + step)) for step in (-1, 1)]
            ),
        )

    return evaluate_once(sort_array(items), find_adjacent_duplicates)


def _lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _exceeds_density(line: Column, pattern: str, max_per_word: float) -> Column:
    """Check whether a pattern matches a line more than once and more than `max_per_word` times per word."""
    max_matches = max_per_word * regexp_count(line, lit(WORD_PATTERN))
    return evaluate_once(
        regexp_count(line, lit(pattern)),
        lambda count: (count > 1) & (count > max_matches),
    )


def _alternation_pattern(phrases: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"
