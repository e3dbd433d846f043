"""Build the stock ledger: deduplicate postings, resolve branches and parts, and recompute running balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, col, collect_list, expr, lit

from sparehouse.clean.branches import branch_survivors
from sparehouse.clean.parts import (
    part_survivors,
    resolve_part_or_number,
    resolve_parts_in_place,
)
from sparehouse.clean.quarantine import define_quarantine_table
from sparehouse.clean.receipts import receipt_lines
from sparehouse.clean.sales import ORDER_LINE_KEY, sales_lines
from sparehouse.functions.text import composite_key
from sparehouse.operators.duplicates import (
    DuplicateSplit,
    deduplicate_large_table,
    drop_null_keys,
)
from sparehouse.operators.frames import alias_columns
from sparehouse.operators.joins import semi_join_small_table, lookup, resolve
from sparehouse.operators.ordered import running_total, slices_by_rank
from sparehouse.operators.repairs import (
    get_accepted_rows,
    any_null,
    repair_where,
    flag_rejected_rows,
)
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.tables import table
from sparehouse.sources import layouts, staging

STOCK_ITEM_KEY = ["branch_id", "part_id"]
LEDGER_COLUMNS = [name for name in layouts.POSTINGS.readers if name != "part_number"]


def resolve_stock_item(
    rows: DataFrame, branch_ids: DataFrame, part_ids: DataFrame
) -> DataFrame:
    """Resolve each posting's branch and part to their surviving ids."""
    return resolve_part_or_number(resolve(rows, "branch_id", branch_ids), part_ids)


@table(
    staging.postings,
    branch_survivors,
    part_survivors,
    staging.define_duplicate_split(layouts.POSTINGS, ["txn_id"]),
    keep=True,
)
def posting_records(
    rows: DataFrame, branch_ids: DataFrame, part_ids: DataFrame, split: DuplicateSplit
) -> DataFrame:
    """Keep the first row per `txn_id` and resolve its branch and part. The unreliable source balance is dropped."""
    projected = rows.select("row_no", *layouts.POSTINGS.readers).drop("balance_after")
    with_branch = resolve(
        deduplicate_large_table(projected, ["txn_id"], split).drop("row_no"),
        "branch_id",
        branch_ids,
    )
    return resolve_parts_in_place(with_branch, rows, part_ids)


@table(posting_records, staging.postings, branch_survivors, part_survivors, keep=True)
def sibling_branches(
    records: DataFrame, all_rows: DataFrame, branch_ids: DataFrame, part_ids: DataFrame
) -> DataFrame:
    """Collect candidate branches per part and source document, for documents that have a posting with no branch.

    There is one entry per branch. A posting must not inherit a branch from its own later duplicate, so
    `only_txn_id` is set when an entry comes from a single transaction.
    """
    sibling_key = ["part_id", "reference_id"]
    projected = all_rows.select("txn_id", "branch_id", "part_number", *sibling_key)
    related = semi_join_small_table(
        projected, records.where(any_null("branch_id")), "reference_id"
    )
    by_branch = resolve_stock_item(related, branch_ids, part_ids).groupBy(
        *sibling_key, "branch_id"
    )
    id_ranges = drop_null_keys(
        by_branch.agg(
            *alias_columns(first_id=F.min("txn_id"), last_id=F.max("txn_id"))
        ),
        ["branch_id", "first_id"],
    )
    entry = expr(
        "struct(branch_id, if(first_id = last_id, first_id, NULL) AS only_txn_id)"
    )
    return id_ranges.groupBy(*sibling_key).agg(collect_list(entry).alias("siblings"))


def validate_postings(rows: DataFrame) -> DataFrame:
    """Flag postings with a null branch, part or quantity as rejected."""
    return flag_rejected_rows(
        rows, col("txn_id"), {"CLEAN-05": any_null(*STOCK_ITEM_KEY, "qty")}
    )


@table(posting_records, sales_lines, receipt_lines, sibling_branches)
def screened_postings(
    records: DataFrame, sales: DataFrame, receipts: DataFrame, siblings: DataFrame
) -> DataFrame:
    """Fill missing branches from the source document, falling back to a sibling posting, then validate."""

    def fill_missing_branch(unresolved: DataFrame) -> DataFrame:
        joined = lookup(
            unresolved,
            _get_source_document_branches(unresolved, sales, receipts),
            ["reference_type", "reference_id"],
        )
        joined = lookup(joined, siblings, ["part_id", "reference_id"])
        candidates = F.filter(
            "siblings",
            lambda sibling: ~sibling["only_txn_id"].eqNullSafe(col("txn_id")),
        )
        return joined.withColumn(
            "branch_id", coalesce("document_branch", array_min(candidates)["branch_id"])
        )

    return validate_postings(
        repair_where(records, any_null("branch_id"), fill_missing_branch)
    )


def _get_source_document_branches(
    unresolved: DataFrame, sales: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return the branch of each sales line and goods receipt referenced by the unresolved postings."""
    document_key = ["reference_type", "reference_id"]
    sales_documents = sales.select(
        *alias_columns(
            reference_type=lit("SO"), reference_id=composite_key(*ORDER_LINE_KEY)
        ),
        "branch_id",
    )
    documents = sales_documents.union(
        receipts.selectExpr("'GR'", "gr_number", "branch_id")
    )
    referenced = semi_join_small_table(documents, unresolved, document_key)
    return referenced.groupBy(*document_key).agg(
        F.min("branch_id").alias("document_branch")
    )


@table(screened_postings, stored_as="clean/clean_inventory_transactions")
def postings(screened: DataFrame) -> DataFrame:
    """Return accepted postings, for steps that do not need the running balance."""
    return get_accepted_rows(screened)


@table(
    screened_postings, stored_as="clean/clean_inventory_transactions", key=["txn_id"]
)
def ledger(screened: DataFrame) -> DataFrame:
    """Return accepted postings with the running stock balance per branch and part, computed in `txn_id` order."""
    accepted = get_accepted_rows(screened)
    order_col = col("txn_id")
    with_balance = running_total(
        accepted,
        STOCK_ITEM_KEY,
        order_col,
        "qty",
        "balance_after",
        slices_by_rank(accepted, order_col),
    )
    return with_balance.select(LEDGER_COLUMNS)


ledger_quarantine = define_quarantine_table(ledger, screened_postings)


def clean_inventory_transactions(
    spark: SparkSession, project: Project | str
) -> DataFrame:
    """Deduplicate stock postings, resolve their branches and parts, and recompute all balances."""
    return Run(spark, project).publish(ledger, ledger_quarantine)[0]
