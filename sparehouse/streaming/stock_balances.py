"""Stock on hand per branch and part, updated incrementally from the postings stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sparehouse.clean.branches import branch_survivors
from sparehouse.clean.ledger import (
    STOCK_ITEM_KEY,
    resolve_stock_item,
    validate_postings,
)
from sparehouse.clean.parts import part_survivors
from sparehouse.clean.quarantine import get_quarantined_rows
from sparehouse.operators.frames import alias_columns
from sparehouse.operators.repairs import get_accepted_rows
from sparehouse.plans.run import Run
from sparehouse.plans.threads import run_concurrently
from sparehouse.sources import layouts
from sparehouse.streaming.batches import (
    Inbox,
    LiveTable,
    process_available_batches,
    filter_first_occurrences,
    with_first_seen_markers,
)

BALANCES_TABLE = "live/stock_balances"
QUARANTINE_TABLE = "live/stock_balances_quarantine"
QUARANTINE_SCHEMA = (
    "clean_table string, record_key string, reason_rule_id string, reason string"
)
SCHEMA = (
    "branch_id string, part_id string, on_hand_qty bigint, postings bigint, "
    "last_txn_id string, last_posted_at timestamp_ntz"
)


def update_stock_balances(run: Run, postings: Inbox) -> DataFrame:
    """Apply each new posting to the stored balances exactly once and return the balances.

    Postings without a known branch, part or quantity are quarantined; the nightly build may repair them.
    """
    balances = LiveTable(run.warehouse, BALANCES_TABLE, STOCK_ITEM_KEY, SCHEMA)
    quarantine = LiveTable(
        run.warehouse, QUARANTINE_TABLE, ["record_key"], QUARANTINE_SCHEMA
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        branch_ids, part_ids = run.get_all(branch_survivors, part_survivors)
        validated = validate_postings(
            resolve_stock_item(filter_first_occurrences(batch), branch_ids, part_ids)
        )
        delta_columns = alias_columns(
            on_hand_qty="qty",
            postings=lit(1),
            last_txn_id="txn_id",
            last_posted_at="txn_timestamp",
        )
        deltas = get_accepted_rows(validated).select(*STOCK_ITEM_KEY, *delta_columns)
        aggregations = {
            "on_hand_qty": F.sum,
            "postings": F.sum,
            "last_txn_id": F.max,
            "last_posted_at": F.max,
        }
        run_concurrently(
            run.spark,
            lambda: quarantine.upsert(
                get_quarantined_rows(validated, "stock_balances"), batch_id
            ),
            lambda: balances.accumulate(deltas, batch_id, **aggregations),
        )

    posting_stream = postings.stream(run.spark, layouts.POSTINGS)
    projected = posting_stream.select(
        "row_no", "txn_id", "txn_timestamp", *STOCK_ITEM_KEY, "part_number", "qty"
    )
    process_available_batches(
        with_first_seen_markers(projected, ["txn_id"]),
        run.warehouse,
        BALANCES_TABLE,
        process_batch,
    )
    return balances.rows().withColumn("is_stockout", col("on_hand_qty") <= 0)
