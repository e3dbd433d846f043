"""Reusable checks for building data quality rules.

Each column is available both parsed and as `raw_<column>`, which holds the original text. A check that
evaluates to null passes, so missing values are reported only by rules that explicitly test for them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, upper

from sparehouse.functions.dates import leading_iso_date
from sparehouse.functions.names import PART_NUMBER
from sparehouse.functions.text import is_padded, is_standard, matches, or_else
from sparehouse.operators.duplicates import (
    most_frequent,
    drop_null_keys,
    with_group_min,
)
from sparehouse.operators.frames import alias_columns
from sparehouse.operators.joins import found_in, matched, not_found_in
from sparehouse.plans.tables import Table
from sparehouse.vocabulary import CodeList


@dataclass(frozen=True)
class RowCheck:
    """A row-level check. The `fails` predicate receives the raw text of the rule's column."""

    fails: Callable[[Column], Column]

    def __or__(self, other: RowCheck) -> RowCheck:
        return RowCheck(lambda raw: self.fails(raw) | other.fails(raw))

    def __and__(self, other: RowCheck) -> RowCheck:
        return RowCheck(lambda raw: self.fails(raw) & other.fails(raw))


@dataclass(frozen=True)
class SetCheck:
    """A check that compares rows with each other or with other tables.

    `find` receives the source rows, including `record_key`, followed by the `inputs`. It returns the
    failing rows, optionally with a `related_key` identifying the conflicting record.
    """

    find: Callable[..., DataFrame]
    inputs: tuple[Table, ...] = ()


def set_check(*inputs: Table) -> Callable[[Callable[..., DataFrame]], SetCheck]:
    """Wrap the decorated function in a `SetCheck` that receives `inputs` as additional arguments."""
    return lambda func: SetCheck(func, inputs)


def where(condition: str) -> RowCheck:
    """Flag rows that match a SQL condition, such as a range, boolean or cross-field check."""
    return RowCheck(lambda _: expr(condition))


def contains(pattern: str) -> RowCheck:
    """Flag values that contain a match for a regular expression."""
    return RowCheck(lambda raw: raw.rlike(pattern))


def pattern_mismatch(pattern: str) -> RowCheck:
    """Flag values that do not fully match a regular expression."""
    return RowCheck(lambda raw: ~matches(raw, pattern))


def non_standard_code(codes: CodeList) -> RowCheck:
    """Flag values that are not standard codes in a code list, even if they can be mapped to one."""
    return RowCheck(lambda raw: ~is_standard(raw, codes))


def unparseable(parser: Callable[[Column], Column]) -> RowCheck:
    """Flag non-null values for which `parser` returns null."""
    return RowCheck(lambda raw: raw.isNotNull() & parser(raw).isNull())


MISSING = RowCheck(lambda raw: raw.isNull())
PRESENT = RowCheck(lambda raw: raw.isNotNull())
PADDED = RowCheck(is_padded)
HAS_LOWER_CASE = RowCheck(lambda raw: raw != upper(raw))
ALL_UPPER_CASE = RowCheck(lambda raw: raw == upper(raw))
NOT_ISO_DATE = unparseable(leading_iso_date)
INVALID_STATE_CODE = pattern_mismatch("[A-Z]{2}")
INVALID_PART_NUMBER = pattern_mismatch(PART_NUMBER)


def unknown(foreign_key: str, parent: Table, parent_key: str | None = None) -> SetCheck:
    """Flag rows whose foreign key is null or missing from the parent table. Both keys are SQL expressions."""

    def find_orphans(df: DataFrame, parent_df: DataFrame) -> DataFrame:
        return not_found_in(
            df,
            parent_df.selectExpr(f"{parent_key or foreign_key} AS known"),
            {"known": expr(foreign_key)},
        )

    return SetCheck(find_orphans, (parent,))


def unknown_case_sensitive(
    foreign_key: str, parent: Table, parent_key: str
) -> SetCheck:
    """Like `unknown`, but take two column names and compare their raw values case-sensitively."""
    return unknown(
        f"rtrim(raw_{foreign_key})", parent, f"nullif(rtrim(raw_{parent_key}), '')"
    )


def references_flagged_record(column: str, flagged_table: Table) -> SetCheck:
    """Flag rows that reference a record in `flagged_table`, such as a known duplicate."""
    return SetCheck(
        lambda df, flagged_df: found_in(df, flagged_df, column), (flagged_table,)
    )


def duplicate_key(key: Sequence[str]) -> SetCheck:
    """Flag the first occurrence of each duplicated business key. The rule's column must be the first key column."""

    def find_duplicates(df: DataFrame) -> DataFrame:
        aggs = alias_columns(row_no=F.min("row_no"), copies=count("*"))
        duplicates = (
            drop_null_keys(df, key)
            .groupBy(*key, "record_key")
            .agg(*aggs)
            .where("copies > 1")
        )
        return duplicates.selectExpr(
            "*", f"{key[0]} AS raw_{key[0]}", "record_key AS related_key"
        )

    return SetCheck(find_duplicates)


def duplicate_entity(id_column: str, match_key: Callable[[], Column]) -> SetCheck:
    """Flag rows that share a `match_key` with a row that has a lower id."""

    def find_duplicates(df: DataFrame) -> DataFrame:
        return with_group_min(df, match_key(), id_column, "related_key").where(
            f"related_key < {id_column}"
        )

    return SetCheck(find_duplicates)


def duplicate_sheet_entry(match_key: Callable[[], Column]) -> SetCheck:
    """Flag spreadsheet entries that share a `match_key` with an earlier entry."""

    def find_duplicates(df: DataFrame) -> DataFrame:
        with_first = with_group_min(
            df,
            match_key(),
            struct("excel_row", "sheet_name", "row_no", "source_cell"),
            "first",
        )
        return with_first.where("first.row_no != row_no").withColumn(
            "related_key", col("first.source_cell")
        )

    return SetCheck(find_duplicates)


def minority_spelling(id_column: str, column: str) -> SetCheck:
    """Flag rows whose value differs from the most frequent spelling for the same id."""

    def find_spelling_variants(df: DataFrame) -> DataFrame:
        with_spelling = df.withColumn("spelling", or_else(f"raw_{column}", ""))
        most_common = most_frequent(
            with_spelling, [id_column], "spelling", "usual_spelling"
        )
        return matched(with_spelling, most_common, id_column).where(
            "spelling != usual_spelling"
        )

    return SetCheck(find_spelling_variants)
