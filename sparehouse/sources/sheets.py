"""Extract data rows from the planners' manually maintained workbooks, handling titles, subtotals and merged cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, struct, upper, when

from sparehouse.functions.names import part_number_key
from sparehouse.functions.numbers import read_int, read_percentage
from sparehouse.functions.text import or_else, present
from sparehouse.operators.duplicates import with_group_min
from sparehouse.operators.frames import alias_columns
from sparehouse.operators.joins import lookup
from sparehouse.operators.ordered import carry_down
from sparehouse.plans.tables import Table, table
from sparehouse.sources import raw
from sparehouse.sources.layouts import CELL_COLUMNS

# The policy crosstab has one row per part category and, per criticality, a block of four cells:
# service level, review days, minimum and maximum days of supply.
POLICY_ROWS = (6, 17)
POLICY_BLOCKS = {
    "High": CELL_COLUMNS[1:5],
    "Medium": CELL_COLUMNS[5:9],
    "Low": CELL_COLUMNS[9:13],
}

MAX_ADJUSTMENT_PCT = 100


def _define_workbook_table(name: str, **cells: str) -> Table:
    """Define a table of all workbook rows, with aliased cell columns and a `source_cell` such as 'East!12'."""

    def select_cells(grid_df: DataFrame) -> DataFrame:
        source_cell = concat_ws("!", "sheet_name", "excel_row").alias("source_cell")
        aliased_columns = [present(cell).alias(alias) for alias, cell in cells.items()]
        return grid_df.select(
            "row_no",
            "sheet_name",
            "excel_row",
            "row_fill_color",
            source_cell,
            *aliased_columns,
        )

    return Table(select_cells, (raw.define_grid_table(name),))


# Only the final version of the safety stock workbook is used; earlier drafts are never read.
safety_stock_rows = _define_workbook_table(
    "safety_stock_final",
    branch="c01",
    raw_part_number="c02",
    raw_safety_stock="c03",
    raw_reorder_point="c04",
    raw_maximum="c05",
    approver="c07",
    raw_remarks="c08",
)
policy_rows = _define_workbook_table(
    "inventory_policy", **{cell: cell for cell in CELL_COLUMNS}
)
exception_rows = _define_workbook_table(
    "supplier_exceptions",
    raw_supplier="c02",
    issue="c03",
    category="c04",
    raw_start="c05",
    raw_expected_end="c06",
    impact="c07",
    owner="c08",
    raw_status="c09",
)
critical_part_rows = _define_workbook_table(
    "critical_parts",
    raw_part_numbers="c01",
    raw_description="c02",
    raw_machines="c03",
    raw_scope="c04",
    reason="c05",
    added_by="c06",
    raw_added_on="c07",
)
_override_rows = _define_workbook_table(
    "forecast_overrides",
    raw_id="c01",
    raw_title="c02",
    raw_branch="c03",
    scope_level="c04",
    scope_value="c05",
    raw_month="c06",
    raw_adjustment="c07",
    reason="c08",
    raw_approval="c09",
    approved_by="c10",
    raw_created="c11",
    raw_login="c12",
)


@table(safety_stock_rows, keep=True)
def safety_stock_entries(rows: DataFrame) -> DataFrame:
    """Return the safety stock targets, forward-filling the branch from the merged cell at the top of each block."""
    is_subtotal = or_else(upper("branch").startswith("TOTAL "), False)
    filled_df = carry_down(rows, ["sheet_name"], "excel_row", "branch", "block_branch")
    entries_df = filled_df.where(
        (col("excel_row") > 4) & isnotnull("raw_part_number") & ~is_subtotal
    )
    quantity_columns = {
        name: read_int(f"raw_{name}")
        for name in ("safety_stock", "reorder_point", "maximum")
    }
    return entries_df.withColumns(
        {**quantity_columns, "number_key": part_number_key("raw_part_number")}
    )


@table(policy_rows)
def policy_entries(rows: DataFrame) -> DataFrame:
    """Return the category rows of the policy crosstab."""
    return rows.where(col("excel_row").between(*POLICY_ROWS))


@table(exception_rows)
def exception_entries(rows: DataFrame) -> DataFrame:
    """Return the supplier exceptions, with `names_several` flagging rows that list multiple suppliers."""
    return rows.where("excel_row >= 4").withColumn(
        "names_several", upper("raw_supplier").rlike("/| AND ")
    )


@table(critical_part_rows)
def critical_part_entries(rows: DataFrame) -> DataFrame:
    """Return the active critical parts. Planners move retired parts below a separator row of dashes."""
    separators_df = rows.where(col("raw_part_numbers").startswith("---"))
    cutoffs_df = separators_df.groupBy("sheet_name").agg(
        F.min("excel_row").alias("retired_from")
    )
    entries_df = lookup(rows.where("excel_row >= 4"), cutoffs_df, "sheet_name")
    active_df = entries_df.where("retired_from IS NULL OR excel_row < retired_from")
    return active_df.withColumn("number_key", part_number_key("raw_part_numbers"))


@table(_override_rows)
def override_entries(rows: DataFrame) -> DataFrame:
    """Return the forecast overrides, with adjustments parsed as percentage points."""
    percentage = read_percentage(col("raw_adjustment"))
    entries_df = rows.where("excel_row >= 2").select(
        "*", *alias_columns(override_id=read_int("raw_id"), percentage=percentage)
    )
    return entries_df.withColumn(
        "is_plausible", or_else(F.abs("percentage") <= MAX_ADJUSTMENT_PCT, False)
    )


def with_first_submission(overrides_df: DataFrame) -> DataFrame:
    """Add `first_submission`: the source cell of the earliest matching override for duplicates, otherwise null."""
    dedup_key = ("raw_title", "raw_branch", "scope_level", "scope_value", "raw_month")
    sort_key = struct(isnull("override_id"), "override_id", "row_no", "source_cell")
    with_first_df = with_group_min(
        overrides_df, struct(*map(upper, dedup_key)), sort_key, "first_submission"
    )
    first = col("first_submission")
    return with_first_df.withColumn(
        "first_submission", when(first["row_no"] != col("row_no"), first["source_cell"])
    )
