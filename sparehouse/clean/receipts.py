"""Clean goods receipts: remove duplicate postings and recover missing order references and dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from sparehouse.clean.branches import branch_survivors
from sparehouse.clean.parts import part_survivors
from sparehouse.clean.quarantine import define_quarantine_table
from sparehouse.clean.suppliers import supplier_survivors
from sparehouse.functions.dates import read_timestamp
from sparehouse.functions.text import or_else, record_key
from sparehouse.operators.duplicates import (
    DuplicateSplit,
    deduplicate_by_key,
    deduplicate_known_unique,
    drop_null_keys,
    with_group_min,
)
from sparehouse.operators.frames import alias_columns
from sparehouse.operators.joins import found_in, semi_join_small_table, lookup, resolve
from sparehouse.operators.ordered import running_total, slices_by_rank
from sparehouse.operators.repairs import (
    get_accepted_rows,
    any_null,
    repair_where,
    resolve_column,
    flag_rejected_rows,
)
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.scratch import materialize
from sparehouse.plans.tables import table
from sparehouse.sources import layouts, staging

RECEIPT_LINE_KEY = list(layouts.RECEIPTS.key)
PURCHASE_LINE_KEY = list(layouts.PURCHASES.key)

# Receipts that match on all of these columns are duplicate postings of the same delivery.
DELIVERY_COLUMNS = (
    *PURCHASE_LINE_KEY,
    "part_id",
    "qty_received",
    "qty_accepted",
    "unit_cost_usd",
    "receipt_date",
)
# A subset that is selective enough to distinguish nearly all deliveries.
DELIVERY_SUMMARY_COLUMNS = (*PURCHASE_LINE_KEY, "qty_received", "receipt_date")


def with_first_posting(receipts: DataFrame) -> DataFrame:
    """Add `first_gr_number`, the delivery's lowest receipt number, and the duplicate flag `is_posted_again`."""
    with_first_number = with_group_min(
        receipts, struct(*DELIVERY_COLUMNS), "gr_number", "first_gr_number"
    )
    return with_first_number.withColumn(
        "is_posted_again", expr("coalesce(first_gr_number < gr_number, false)")
    )


@table(staging.purchases, keep=True)
def purchase_rows(rows: DataFrame) -> DataFrame:
    """Return purchase order rows with a non-null line key, parsed once for reuse by downstream steps."""
    return (
        drop_null_keys(rows, PURCHASE_LINE_KEY)
        .select("row_no", *layouts.PURCHASES.readers)
        .drop("part_number")
    )


def _get_order_dates(orders: DataFrame) -> DataFrame:
    return orders.groupBy(*PURCHASE_LINE_KEY).agg(
        F.min("po_date").alias("po_date"), lit(True).alias("has_order")
    )


@table(
    staging.define_duplicate_split(
        layouts.RECEIPTS, RECEIPT_LINE_KEY, DELIVERY_SUMMARY_COLUMNS
    ),
    purchase_rows,
    keep=True,
)
def receipt_records(split: DuplicateSplit, orders: DataFrame) -> DataFrame:
    """Keep the first row per receipt line and add the order date where a matching order exists."""
    unique_rows, possible_duplicates = (
        df.select("row_no", *layouts.RECEIPTS.readers) for df in split
    )
    unique_receipts = deduplicate_known_unique(
        unique_rows, RECEIPT_LINE_KEY
    ).selectExpr("*", "gr_number AS first_gr_number", "false AS is_posted_again")
    receipts = unique_receipts.unionByName(
        deduplicate_by_key(with_first_posting(possible_duplicates), RECEIPT_LINE_KEY)
    )
    with_order_date = lookup(
        receipts.drop("row_no", "part_number"),
        _get_order_dates(orders),
        PURCHASE_LINE_KEY,
    )
    return with_order_date.withColumn(
        "qty_received", expr("qty_accepted + qty_rejected")
    )


@table(receipt_records, staging.postings)
def placed_receipts(records: DataFrame, postings: DataFrame) -> DataFrame:
    """Add the stock posting date to receipt lines whose own date cannot be validated against an order date."""

    def add_posting_date(unverified: DataFrame) -> DataFrame:
        receipt_postings = semi_join_small_table(
            postings, unverified, {"gr_number": "reference_id"}
        ).where("reference_type = 'GR'")
        # Use the raw column: the typed one would be parsed for every posting before the join.
        posting_date = to_date(read_timestamp("raw_txn_timestamp"))
        posting_dates = receipt_postings.groupBy("reference_id").agg(
            F.min(posting_date).alias("posting_date")
        )
        return lookup(
            unverified.drop("posting_date"),
            posting_dates,
            {"reference_id": "gr_number"},
        )

    with_null_posting_date = records.withColumn("posting_date", lit(None).cast("date"))
    return repair_where(
        with_null_posting_date,
        expr("(receipt_date >= po_date) IS NOT TRUE"),
        add_posting_date,
    )


@table(placed_receipts, purchase_rows)
def orphan_matches(receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the candidate order lines for each orphan receipt and return the match if it is unique.

    A candidate has the same branch and part, was last received on the same day, and received at least
    the receipt's quantity. To avoid a pairwise join, receipts and lines are grouped by quantity. A running
    total of lines in descending quantity order then gives the candidate count at each quantity.
    """
    match_key = ["branch_id", "part_id", "match_date"]
    orphans = receipts.where(any_null("has_order")).withColumn(
        "match_date", coalesce("receipt_date", "posting_date")
    )
    received_lines = drop_null_keys(
        orders.withColumnRenamed("last_receipt_date", "match_date"), ["qty_received"]
    )
    by_line = found_in(received_lines, orphans, match_key).groupBy(
        *match_key, struct(*PURCHASE_LINE_KEY).alias("line")
    )
    line_quantities = by_line.agg(F.max("qty_received").alias("qty_received"))
    orphan_quantities = drop_null_keys(orphans, [*match_key, "qty_received"]).select(
        *match_key, "qty_received"
    )
    by_quantity = line_quantities.unionByName(
        orphan_quantities, allowMissingColumns=True
    ).groupBy(*match_key, "qty_received")
    line_counts = materialize(
        by_quantity.agg(*alias_columns(lines=count("line"), line=F.max("line"))),
        "order-quantities",
    )

    quantity_desc = -col("qty_received")
    slices = slices_by_rank(line_counts, quantity_desc)
    candidate_counts = running_total(
        line_counts.drop("line"),
        match_key,
        quantity_desc,
        "lines",
        "candidates",
        slices,
    )
    largest_lines = (
        line_counts.where("lines > 0")
        .groupBy(*match_key)
        .agg(max_by("line", "qty_received").alias("line"))
    )
    with_candidates = lookup(
        orphans,
        lookup(candidate_counts, largest_lines, match_key),
        [*match_key, "qty_received"],
    )
    unique_match = when(col("candidates") == 1, col("line"))
    match_columns = alias_columns(
        matched_po_number=unique_match["po_number"],
        matched_po_line=unique_match["po_line"],
    )
    return with_candidates.select(
        *RECEIPT_LINE_KEY,
        "match_date",
        or_else("candidates", 0).alias("candidates"),
        *match_columns,
    )


@table(
    placed_receipts,
    orphan_matches,
    purchase_rows,
    branch_survivors,
    supplier_survivors,
    part_survivors,
    keep=True,
)
def screened_receipts(
    receipts: DataFrame,
    matches: DataFrame,
    orders: DataFrame,
    branch_ids: DataFrame,
    supplier_ids: DataFrame,
    part_ids: DataFrame,
) -> DataFrame:
    """Return one row per receipt line, flagging duplicate postings and lines still missing an order or date."""

    def link_to_orders(orphans: DataFrame) -> DataFrame:
        matched_keys = matches.selectExpr(
            *RECEIPT_LINE_KEY,
            "matched_po_number AS po_number",
            "matched_po_line AS po_line",
        )
        linked = orphans.drop(*PURCHASE_LINE_KEY, "po_date", "has_order").join(
            matched_keys, RECEIPT_LINE_KEY, "left"
        )
        return lookup(linked, _get_order_dates(orders), PURCHASE_LINE_KEY)

    lines = repair_where(receipts, any_null("has_order"), link_to_orders)
    lines = lines.withColumn(
        "receipt_date", expr("if(receipt_date >= po_date, receipt_date, posting_date)")
    )
    lines = resolve(lines, "branch_id", branch_ids)
    for column, crosswalk in (("supplier_id", supplier_ids), ("part_id", part_ids)):
        lines = resolve_column(lines, receipts, column, crosswalk)
    rejection_rules = {
        "E-GR-01": col("is_posted_again"),
        "E-GR-04": any_null("has_order"),
        "CLEAN-04": any_null("receipt_date"),
    }
    return flag_rejected_rows(lines, record_key(*RECEIPT_LINE_KEY), rejection_rules)


@table(screened_receipts, stored_as="clean/clean_receipt_lines", key=RECEIPT_LINE_KEY)
def receipt_lines(screened: DataFrame) -> DataFrame:
    """Return the goods receipt lines that passed validation."""
    return get_accepted_rows(screened).select(
        [name for name in layouts.RECEIPTS.readers if name != "part_number"]
    )


receipt_quarantine = define_quarantine_table(receipt_lines, screened_receipts)


def match_orphan_receipts(spark: SparkSession, project: Project | str) -> DataFrame:
    """Find the matching purchase order line for each receipt that references an unknown one."""
    return Run(spark, project).get(orphan_matches)


def clean_receipt_lines(spark: SparkSession, project: Project | str) -> DataFrame:
    """Deduplicate receipt lines, repair their order references and dates, and quarantine rejected rows."""
    return Run(spark, project).publish(receipt_lines, receipt_quarantine)[0]
