"""Track the received quantity per purchase line from separate order and receipt streams.

A receipt may arrive before its order, and a later receipt may show an earlier one to be a duplicate posting.
Running totals cannot retract that, so every row is stored in a journal table, and each micro-batch
recomputes the lines it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, lit, min_by, when

from sparehouse.clean.purchases import delivery_status
from sparehouse.clean.receipts import (
    DELIVERY_COLUMNS,
    PURCHASE_LINE_KEY,
    RECEIPT_LINE_KEY,
    with_first_posting,
)
from sparehouse.functions.numbers import PRICE_TYPE
from sparehouse.functions.text import or_else
from sparehouse.operators.duplicates import drop_null_keys
from sparehouse.operators.frames import alias_columns, union_all
from sparehouse.plans.run import Run
from sparehouse.plans.scratch import working_tables
from sparehouse.sources import layouts
from sparehouse.streaming.batches import (
    Inbox,
    LiveTable,
    process_available_batches,
    with_first_seen_markers,
)

PROGRESS_TABLE = "live/order_progress"
JOURNAL_TABLE = "live/order_journal"
JOURNAL_KEY = ["is_order", "row_no"]
JOURNAL_SCHEMA = (
    "po_number string, po_line bigint, is_order boolean, row_no bigint, qty_ordered bigint, gr_number string, "
    "is_first_copy boolean, part_id string, qty_received bigint, qty_accepted bigint, qty_rejected bigint, "
    f"unit_cost_usd {PRICE_TYPE}, receipt_date date"
)
SCHEMA = (
    "po_number string, po_line bigint, qty_ordered bigint, receipts bigint, "
    "qty_received bigint, last_receipt_date date, line_status string"
)


def compute_line_progress(journal_entries: DataFrame) -> DataFrame:
    """Compute the progress of each line whose order has arrived, given all of its journal entries."""
    unique_receipts = with_first_posting(journal_entries.where("NOT is_order")).where(
        "is_first_copy AND NOT is_posted_again"
    )
    is_order = col("is_order")
    aggregations = alias_columns(
        is_ordered=bool_or(is_order),
        qty_ordered=min_by("qty_ordered", when(is_order, col("row_no"))),
        receipts=count_if(~is_order),
        qty_received=or_else(expr("sum(qty_accepted + qty_rejected)"), 0),
        last_receipt_date=F.max("receipt_date"),
    )
    lines = (
        union_all([journal_entries.where(is_order), unique_receipts])
        .groupBy(*PURCHASE_LINE_KEY)
        .agg(*aggregations)
        .where("is_ordered")
    )
    return lines.withColumn(
        "line_status",
        delivery_status(expr("qty_ordered > 0 AND qty_received >= qty_ordered")),
    )


def update_order_progress(run: Run, orders: Inbox, receipts: Inbox) -> DataFrame:
    """Ingest new orders and receipts, in any arrival order, and return the progress of all lines."""
    progress = LiveTable(run.warehouse, PROGRESS_TABLE, PURCHASE_LINE_KEY, SCHEMA)
    journal = LiveTable(
        run.warehouse, JOURNAL_TABLE, [*PURCHASE_LINE_KEY, *JOURNAL_KEY], JOURNAL_SCHEMA
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        first_occurrences = batch.where("first_row_no IS NOT NULL").selectExpr(
            "first_row_no AS row_no", "true AS is_first_copy"
        )
        entries = drop_null_keys(batch, PURCHASE_LINE_KEY)
        journal.upsert(
            entries.join(
                first_occurrences.withColumn("is_order", lit(False)),
                JOURNAL_KEY,
                "left",
            ),
            batch_id,
        )
        with working_tables(run.spark, "touched-lines") as materialize:
            progress.upsert(
                compute_line_progress(
                    materialize(journal.rows(touched_by=entries, on=PURCHASE_LINE_KEY))
                ),
                batch_id,
            )

    order_stream = orders.stream(run.spark, layouts.PURCHASES)
    receipt_stream = receipts.stream(run.spark, layouts.RECEIPTS)
    receipt_lines = receipt_stream.selectExpr(
        "false AS is_order",
        "row_no",
        *RECEIPT_LINE_KEY,
        *DELIVERY_COLUMNS,
        "qty_rejected",
    )
    order_lines = order_stream.selectExpr(
        "true AS is_order", "row_no", *PURCHASE_LINE_KEY, "qty_ordered"
    )
    process_available_batches(
        union_all(
            [order_lines, with_first_seen_markers(receipt_lines, RECEIPT_LINE_KEY)]
        ),
        run.warehouse,
        PROGRESS_TABLE,
        process_batch,
    )
    return progress.rows()
