"""Clean sales and demand. Both describe the same order lines, so each is used to fill the other's missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, to_date, when, year

from sparehouse.clean.branches import branch_survivors
from sparehouse.clean.parts import (
    part_survivors,
    resolve_part_or_number,
    resolve_parts_in_place,
)
from sparehouse.clean.quarantine import define_quarantine_table
from sparehouse.functions.numbers import line_amount
from sparehouse.functions.text import record_key
from sparehouse.operators.duplicates import (
    DuplicateSplit,
    deduplicate_by_key,
    deduplicate_large_table,
    first_per_group,
    most_frequent,
    deduplicate_known_unique,
)
from sparehouse.operators.joins import semi_join_small_table, lookup, resolve
from sparehouse.operators.repairs import (
    get_accepted_rows,
    correct_column,
    any_null,
    repair_where,
    resolve_column,
    flag_rejected_rows,
)
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.tables import table
from sparehouse.sources import layouts, staging

ORDER_LINE_KEY = list(layouts.SALES.key)
LINE_COLUMNS = [
    name
    for name in layouts.SALES.readers
    if name not in ("part_number", "part_description")
]


def get_canonical_customer_names(sales: DataFrame) -> DataFrame:
    """Return the most frequent spelling of each customer's name."""
    return most_frequent(sales, ["customer_id"], "customer_name", "customer_name")


@table(staging.sales, keep=True)
def usual_names(rows: DataFrame) -> DataFrame:
    """Return each customer's most frequent name across all sales rows."""
    return get_canonical_customer_names(rows)


def _with_canonical_name(rows: DataFrame, names: DataFrame) -> DataFrame:
    return lookup(rows.drop("customer_name"), names, "customer_id")


@table(
    staging.sales,
    branch_survivors,
    part_survivors,
    usual_names,
    staging.define_duplicate_split(layouts.SALES, ORDER_LINE_KEY),
    keep=True,
)
def sales_records(
    rows: DataFrame,
    branch_ids: DataFrame,
    part_ids: DataFrame,
    names: DataFrame,
    split: DuplicateSplit,
) -> DataFrame:
    """Keep the first row per order line, setting zero prices and timestamps after the load time to null."""
    selected = rows.select("row_no", "loaded_at", "part_number", *LINE_COLUMNS).drop(
        "extended_price_usd"
    )
    sanitized = deduplicate_large_table(selected, ORDER_LINE_KEY, split).withColumns(
        {
            "order_timestamp": expr(
                "if(order_timestamp <= loaded_at, order_timestamp, NULL)"
            ),
            "unit_price_usd": expr("if(unit_price_usd != 0, unit_price_usd, NULL)"),
        }
    )
    with_branch = resolve(
        sanitized.drop("row_no", "loaded_at"), "branch_id", branch_ids
    )
    records = resolve_parts_in_place(with_branch, rows, part_ids)
    return correct_column(
        records, rows, "customer_name", ["customer_id"], names, _with_canonical_name
    )


split_demand = staging.define_duplicate_split(
    layouts.DEMAND, ["demand_id"], ORDER_LINE_KEY
)


@table(staging.demand, branch_survivors, part_survivors, split_demand, keep=True)
def demand_records(
    rows: DataFrame, branch_ids: DataFrame, part_ids: DataFrame, split: DuplicateSplit
) -> DataFrame:
    """Keep the demand record with the lowest id per order line, plus all records with a null line key."""
    unique_rows, possible_duplicates = (
        df.select("row_no", *layouts.DEMAND.readers) for df in split
    )
    records = deduplicate_by_key(possible_duplicates, ["demand_id"])
    with_fallback_key = records.withColumn(
        "lineless_id", when(any_null(*ORDER_LINE_KEY), col("demand_id"))
    )
    first_per_line = first_per_group(
        with_fallback_key, [*ORDER_LINE_KEY, "lineless_id"], "demand_id"
    ).drop("lineless_id")
    deduplicated = (
        deduplicate_known_unique(unique_rows, ["demand_id"])
        .union(first_per_line)
        .drop("row_no")
    )
    return resolve_column(
        resolve(deduplicated, "branch_id", branch_ids), rows, "part_id", part_ids
    )


@table(staging.sales, part_survivors, keep=True)
def list_prices(rows: DataFrame, part_ids: DataFrame) -> DataFrame:
    """Return the highest unit price per part and year across all sales rows."""
    by_source_part_and_year = rows.groupBy(
        "part_id", "part_number", year("order_timestamp").alias("year")
    )
    prices = resolve_part_or_number(
        by_source_part_and_year.agg(F.max("unit_price_usd").alias("price")), part_ids
    )
    return (
        prices.where("price > 0")
        .groupBy("part_id", "year")
        .agg(F.max("price").alias("list_price"))
    )


@table(sales_records, staging.sales, branch_survivors, demand_records, list_prices)
def screened_sales(
    records: DataFrame,
    all_rows: DataFrame,
    branch_ids: DataFrame,
    demand: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Fill missing values in order lines from the rest of the order, the demand record and the list price.

    Lines still missing a timestamp, branch, part or quantity are flagged for quarantine.
    """

    def fill_missing_values(lines: DataFrame) -> DataFrame:
        same_order_rows = semi_join_small_table(
            all_rows, lines.where(any_null("branch_id")), "sales_order_id"
        )
        resolved_branches = resolve(
            same_order_rows.select("sales_order_id", "branch_id"),
            "branch_id",
            branch_ids,
        )
        order_branches = resolved_branches.groupBy("sales_order_id").agg(
            F.min("branch_id").alias("order_branch")
        )
        demand_struct = struct(
            "demand_date", "branch_id", "part_id", "qty_demanded"
        ).alias("demand")
        with_order_branch = lookup(lines, order_branches, "sales_order_id")
        matching_demand = semi_join_small_table(demand, lines, ORDER_LINE_KEY).select(
            *ORDER_LINE_KEY, demand_struct
        )
        filled = lookup(with_order_branch, matching_demand, ORDER_LINE_KEY).withColumns(
            {
                "order_timestamp": coalesce(
                    "order_timestamp", col("demand.demand_date").cast("timestamp_ntz")
                ),
                "branch_id": coalesce("branch_id", "order_branch", "demand.branch_id"),
                "part_id": coalesce("part_id", "demand.part_id"),
                "qty_ordered": expr(
                    "if(qty_ordered > 0, qty_ordered, coalesce(demand.qty_demanded, -nullif(qty_ordered, 0)))"
                ),
            }
        )
        with_list_price = lookup(
            filled, prices, {"part_id": "part_id", "year": year("order_timestamp")}
        )
        return with_list_price.withColumn(
            "unit_price_usd", coalesce("unit_price_usd", "list_price")
        )

    is_incomplete = any_null("order_timestamp", "branch_id", "part_id", "qty_ordered")
    repaired = repair_where(
        records,
        is_incomplete | expr("qty_ordered <= 0 OR unit_price_usd IS NULL"),
        fill_missing_values,
    )
    with_extended_price = repaired.withColumn(
        "extended_price_usd", line_amount("qty_ordered", "unit_price_usd")
    )
    return flag_rejected_rows(
        with_extended_price.select(LINE_COLUMNS),
        record_key(*ORDER_LINE_KEY),
        {"CLEAN-02": is_incomplete},
    )


@table(screened_sales, stored_as="clean/clean_sales_lines", key=ORDER_LINE_KEY)
def sales_lines(screened: DataFrame) -> DataFrame:
    """Return the sales order lines that passed validation."""
    return get_accepted_rows(screened)


@table(demand_records, sales_lines)
def screened_demand(records: DataFrame, sales: DataFrame) -> DataFrame:
    """Repair demand records using the matching sale and the identity demanded = filled + backordered + lost."""

    def fill_missing_values(incomplete_rows: DataFrame) -> DataFrame:
        sale_struct = struct(
            "order_timestamp", "branch_id", "part_id", "qty_ordered"
        ).alias("sale")
        implied_qty_demanded = expr(
            "qty_filled_from_stock + qty_backordered + qty_lost_sale"
        )
        matching_sales = semi_join_small_table(
            sales, incomplete_rows, ORDER_LINE_KEY
        ).select(*ORDER_LINE_KEY, sale_struct)
        return lookup(incomplete_rows, matching_sales, ORDER_LINE_KEY).withColumns(
            {
                "branch_id": coalesce("branch_id", "sale.branch_id"),
                "part_id": coalesce("part_id", "sale.part_id"),
                "demand_date": coalesce("demand_date", to_date("sale.order_timestamp")),
                "qty_demanded": coalesce(
                    "qty_demanded", "sale.qty_ordered", implied_qty_demanded
                ),
            }
        )

    is_incomplete = any_null("branch_id", "part_id", "demand_date", "qty_demanded")
    implied_qty_filled = expr("qty_demanded - qty_backordered - qty_lost_sale")
    qty_filled = when(
        expr("qty_filled_from_stock > qty_demanded"), implied_qty_filled
    ).otherwise(col("qty_filled_from_stock"))
    reconciled = repair_where(records, is_incomplete, fill_missing_values).withColumn(
        "qty_filled_from_stock", qty_filled
    )
    return flag_rejected_rows(
        reconciled.select(*layouts.DEMAND.readers),
        col("demand_id"),
        {"CLEAN-03": is_incomplete},
    )


@table(screened_demand, stored_as="clean/clean_demand_lines", key=["demand_id"])
def demand_lines(screened: DataFrame) -> DataFrame:
    """Return the demand records that passed validation."""
    return get_accepted_rows(screened)


sales_quarantine = define_quarantine_table(sales_lines, screened_sales)
demand_quarantine = define_quarantine_table(demand_lines, screened_demand)


def clean_sales_lines(spark: SparkSession, project: Project | str) -> DataFrame:
    """Deduplicate sales order lines, repair them from related records and quarantine unrecoverable rows."""
    return Run(spark, project).publish(sales_lines, sales_quarantine)[0]


def clean_demand_lines(spark: SparkSession, project: Project | str) -> DataFrame:
    """Deduplicate demand by order line, repair it from matching sales and quarantine unrecoverable rows."""
    return Run(spark, project).publish(demand_lines, demand_quarantine)[0]
