"""Load the full star schema and add surrogate keys to every fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, floor, when

from sparehouse.clean import external, parts, planner_files
from sparehouse.clean.receipts import PURCHASE_LINE_KEY, RECEIPT_LINE_KEY
from sparehouse.clean.sales import ORDER_LINE_KEY
from sparehouse.functions.dates import date_key
from sparehouse.mart import dimensions, facts, stock
from sparehouse.mart.calendar import CALENDAR_PERIOD, date_dimension
from sparehouse.mart.monitoring import load_monitoring_tables
from sparehouse.operators.constraints import assert_foreign_keys, assert_condition
from sparehouse.operators.frames import row_counts
from sparehouse.operators.joins import is_broadcastable, lookup
from sparehouse.plans.project import Project, month_column
from sparehouse.plans.run import Run
from sparehouse.plans.scratch import materialize
from sparehouse.plans.tables import Table, table
from sparehouse.plans.threads import run_concurrently
from sparehouse.vocabulary import UNKNOWN_KEY

SUPPLIER_VERSION_JOIN_KEYS = {
    "supplier_id": "supplier_id",
    "valid_from": "supplier_valid_from",
}

# Maps each surrogate key to its dimension and join keys (dimension column -> fact column).
DIMENSIONS_BY_SURROGATE_KEY = {
    "branch_key": (dimensions.branch_dimension, {"branch_id": "branch_id"}),
    "part_key": (dimensions.part_dimension, {"part_id": "part_id"}),
    "customer_key": (dimensions.customer_dimension, {"customer_id": "customer_id"}),
    "equipment_key": (dimensions.equipment_dimension, {"equipment_id": "equipment_id"}),
    "supplier_key": (dimensions.supplier_dimension, SUPPLIER_VERSION_JOIN_KEYS),
    "txn_type_key": (dimensions.posting_type_dimension, {"txn_type": "txn_type"}),
    "indicator_key": (dimensions.indicator_dimension, {"series_id": "series_id"}),
}

# Maps a surrogate key name to a lookup table of its dimension's join keys and surrogate key.
DimensionLookups = dict[str, DataFrame]

# Two fuel regions can share a series id, so observations are keyed by their source identifier (`reported_as`).
OBSERVATION_KEY = ["is_fuel", "reported_as", "observation_date"]


def _build_key_lookup(dimension_df: DataFrame, surrogate_key: str) -> DataFrame:
    _, join_keys = DIMENSIONS_BY_SURROGATE_KEY[surrogate_key]
    return dimension_df.where(f"{surrogate_key} != {UNKNOWN_KEY}").select(
        *join_keys, surrogate_key
    )


def _split_lookups_by_size(
    surrogate_keys: Sequence[str], dimension_dfs: Sequence[DataFrame]
) -> tuple[DimensionLookups, DimensionLookups]:
    """Build the dimension lookups and split them into broadcastable and non-broadcastable ones."""
    broadcast_lookups, shuffle_lookups = {}, {}
    for surrogate_key, dimension_df in zip(surrogate_keys, dimension_dfs, strict=True):
        lookup_df = _build_key_lookup(dimension_df, surrogate_key)
        if is_broadcastable(lookup_df):
            broadcast_lookups[surrogate_key] = broadcast(lookup_df)
        else:
            shuffle_lookups[surrogate_key] = lookup_df
    return broadcast_lookups, shuffle_lookups


def _add_surrogate_keys(rows: DataFrame, lookups: DimensionLookups) -> DataFrame:
    for surrogate_key, lookup_df in lookups.items():
        rows = lookup(
            rows, lookup_df, DIMENSIONS_BY_SURROGATE_KEY[surrogate_key][1]
        ).fillna({surrogate_key: UNKNOWN_KEY})
    return rows


def _calendar_key_or_unknown(column: str) -> Column:
    return when(CALENDAR_PERIOD.holds_key(column), col(column)).otherwise(UNKNOWN_KEY)


def _define_fact_table(
    name: str,
    source: Table,
    key: Sequence[str],
    surrogate_keys: Sequence[str] = (),
    by_month_of: str | None = None,
    holds: str | None = None,
) -> Table:
    """Define a stored fact table with the source columns, surrogate keys and one calendar key per date key.

    A date key outside the calendar keeps its value, but its calendar key references the Unknown member.
    `by_month_of` is the date key used for monthly partitioning, and `holds` is a SQL check constraint.
    """

    def load(
        rows: DataFrame, _date_df: DataFrame, *dimension_dfs: DataFrame
    ) -> DataFrame:
        broadcast_lookups, shuffle_lookups = _split_lookups_by_size(
            surrogate_keys, dimension_dfs
        )
        date_keys = [column for column in rows.columns if column.endswith("date_key")]
        calendar_keys = [
            _calendar_key_or_unknown(column).alias(
                column.replace("date_key", "calendar_key")
            )
            for column in date_keys
        ]
        output_cols = [*rows.columns, *surrogate_keys, *calendar_keys]
        if not by_month_of:
            return (
                _add_surrogate_keys(rows, shuffle_lookups | broadcast_lookups)
                .select(output_cols)
                .sortWithinPartitions(date_keys[0])
            )
        with_month_df = _add_surrogate_keys(rows, shuffle_lookups).withColumn(
            partition_col,
            floor(_calendar_key_or_unknown(by_month_of) / 100).cast("int"),
        )
        # Run the broadcast joins after the rebalance to keep their key columns out of the shuffle.
        keyed_df = _add_surrogate_keys(
            with_month_df.hint("rebalance", partition_col), broadcast_lookups
        )
        return keyed_df.select(*output_cols, partition_col).sortWithinPartitions(
            partition_col, by_month_of
        )

    def validate(
        fact_df: DataFrame,
        _source_df: DataFrame,
        date_df: DataFrame,
        *dimension_dfs: DataFrame,
    ) -> None:
        parent_keys = {
            surrogate_key: df.select(surrogate_key)
            for surrogate_key, df in zip(surrogate_keys, dimension_dfs, strict=True)
        }
        parent_keys |= {
            column: date_df.select("date_key")
            for column in fact_df.columns
            if column.endswith("calendar_key")
        }
        assert_foreign_keys(fact_df, parent_keys, name)
        if holds:
            assert_condition(fact_df, expr(holds), name)

    partition_col = by_month_of and month_column(by_month_of)
    inputs = (
        source,
        date_dimension,
        *(
            DIMENSIONS_BY_SURROGATE_KEY[surrogate_key][0]
            for surrogate_key in surrogate_keys
        ),
    )
    return Table(
        load,
        inputs,
        stored_as=f"mart/{name}",
        key=key,
        check=validate,
        partition_by=partition_col,
    )


def _with_date_keys(rows: DataFrame, **date_cols: str) -> DataFrame:
    return rows.withColumns(
        {key_col: date_key(date_col) for key_col, date_col in date_cols.items()}
    )


@table(external.economic_indicators, external.fuel_prices)
def indicator_values(indicators: DataFrame, fuel: DataFrame) -> DataFrame:
    """Union economic observations and diesel prices in long format, filtered to the calendar period."""
    observations_df = indicators.selectExpr(
        "false", "series_id", "observation_date", "series_id", "value"
    )
    fuel_prices_df = fuel.selectExpr(
        "true", "region", "week_of", "series_id", "price_usd_per_gal"
    )
    combined_df = observations_df.toDF(*OBSERVATION_KEY, "series_id", "value").union(
        fuel_prices_df
    )
    return _with_date_keys(combined_df, date_key="observation_date").where(
        CALENDAR_PERIOD.holds_key("date_key")
    )


@table(external.storm_events)
def weather_events(storms: DataFrame) -> DataFrame:
    """Return the storm events that began within the calendar period, with date keys added."""
    dated_df = _with_date_keys(
        storms, begin_date_key="begin_datetime", end_date_key="end_datetime"
    )
    return dated_df.where(CALENDAR_PERIOD.holds_key("begin_date_key"))


@table(planner_files.supplier_exceptions, dimensions.supplier_versions)
def watched_suppliers(exceptions: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each supplier exception to the current supplier version and add date keys."""
    current_versions_df = versions.where("is_current").selectExpr(
        "supplier_id", "valid_from AS supplier_valid_from"
    )
    joined_df = lookup(exceptions, current_versions_df, "supplier_id")
    return _with_date_keys(
        joined_df,
        start_date_key="start_date",
        resolution_date_key="expected_resolution",
    )


@table(planner_files.forecast_overrides)
def dated_overrides(overrides: DataFrame) -> DataFrame:
    """Add date keys to the forecast overrides."""
    return _with_date_keys(
        overrides,
        forecast_date_key="forecast_month",
        submitted_date_key="submitted_date",
    )


@table(
    stock.stock_spans,
    dimensions.branch_dimension,
    dimensions.part_dimension,
    stored_as="mart/inventory_snapshot_daily",
    partition_by=stock.SNAPSHOT_MONTH_COLUMN,
)
def keyed_snapshot(
    spans: DataFrame, branches: DataFrame, parts: DataFrame
) -> DataFrame:
    """Build the daily snapshot, adding surrogate keys before exploding the spans so far fewer rows are joined.

    No separate validation is needed: the spans are unique and within the calendar period, and the branches
    and parts come from the postings.
    """
    broadcast_lookups, shuffle_lookups = _split_lookups_by_size(
        STOCK_KEYS, (branches, parts)
    )
    # The spans are scanned several times, so materialize any shuffle joins to avoid recomputing them.
    keyed_df = _add_surrogate_keys(
        (
            materialize(_add_surrogate_keys(spans, shuffle_lookups), "keyed-spans")
            if shuffle_lookups
            else spans
        ),
        broadcast_lookups,
    )
    daily_df = stock.explode_spans_to_days(
        keyed_df, "branch_key", "part_key"
    ).withColumn("is_excess", col("excess_qty") > 0)
    return daily_df.withColumns(
        dict.fromkeys(
            ("snapshot_date_key", "snapshot_calendar_key"), date_key("snapshot_date")
        )
    )


DIMENSIONS = (
    date_dimension,
    dimensions.product_dimension,
    dimensions.policy_dimension,
    *(dimension for dimension, _ in DIMENSIONS_BY_SURROGATE_KEY.values()),
)

STOCK_KEYS = ("branch_key", "part_key")

SALES_FACT = _define_fact_table(
    "fact_sales_lines",
    facts.sales_fact,
    ORDER_LINE_KEY,
    [*STOCK_KEYS, "customer_key", "equipment_key"],
    by_month_of="order_date_key",
    holds="demand_id IS NOT NULL OR NOT is_filled_from_stock",
)

FACTS = (
    SALES_FACT,
    _define_fact_table(
        "fact_purchase_lines",
        facts.purchase_fact,
        PURCHASE_LINE_KEY,
        [*STOCK_KEYS, "supplier_key"],
        by_month_of="po_date_key",
        holds="qty_open >= 0 AND line_status IN ('Open', 'Partially Received', 'Closed')",
    ),
    _define_fact_table(
        "fact_receipt_lines",
        facts.receipt_fact,
        RECEIPT_LINE_KEY,
        [*STOCK_KEYS, "supplier_key"],
        by_month_of="receipt_date_key",
    ),
    _define_fact_table(
        "fact_inventory_transactions",
        facts.detailed_posting_fact,
        ["txn_id"],
        [*STOCK_KEYS, "txn_type_key"],
        by_month_of="txn_date_key",
    ),
    _define_fact_table(
        "fact_economic_indicators", indicator_values, OBSERVATION_KEY, ["indicator_key"]
    ),
    _define_fact_table("fact_weather_events", weather_events, ["event_id"]),
    _define_fact_table(
        "fact_supplier_exceptions", watched_suppliers, ["source_cell"], ["supplier_key"]
    ),
    _define_fact_table(
        "fact_forecast_overrides", dated_overrides, ["source_cell"], ["branch_key"]
    ),
)


def build_star_schema(spark: SparkSession, project: Project | str) -> DataFrame:
    """Upsert the dimensions, overwrite the facts and the daily snapshot, and return each table's row count.

    A table with duplicate keys, or with orphaned surrogate or calendar keys, is not published and fails
    the job. The snapshot is built only after all facts are published, so such a failure leaves it
    unchanged. Reloading the same input preserves all row counts and surrogate keys.
    """
    run = Run(spark, project)
    stock_inputs = (parts.parts, planner_files.stock_targets)
    published_dfs, _ = run_concurrently(
        spark,
        lambda: run.publish(*DIMENSIONS, *FACTS),
        lambda: run.get_all(*stock_inputs),
    )
    (snapshot_df, _), _ = run_concurrently(
        spark,
        lambda: run.reading("mart", *stock_inputs).publish(
            keyed_snapshot, stock.stock_spans
        ),
        lambda: load_monitoring_tables(run.warehouse),
    )
    table_names = [
        mart_table.name for mart_table in (*DIMENSIONS, *FACTS, keyed_snapshot)
    ]
    return row_counts(
        dict(zip(table_names, [*published_dfs, snapshot_df], strict=True)),
        "mart_table",
        "row_count",
    )


def read_stored_fact(run: Run, fact: Table) -> DataFrame:
    """Read a fact table from the mart, first publishing it and its dimensions unless the mart is a stored layer."""
    return (
        run.get(fact)
        if "mart" in run.project.stored_layers
        else run.publish(fact, *fact.inputs[1:])[0]
    )
