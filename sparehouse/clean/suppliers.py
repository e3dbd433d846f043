"""Clean suppliers: match ids that refer to the same firm and build its golden record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    lead,
    min_by,
    struct,
    to_date,
    when,
)

from sparehouse.functions.names import name_key
from sparehouse.functions.text import folded, is_standard, is_yes, or_else
from sparehouse.operators.duplicates import (
    first_non_null,
    concat_sorted_ids,
    last_per_group,
    most_frequent,
    group_key_with_distinct_nulls,
    drop_null_keys,
    with_group_min,
)
from sparehouse.operators.frames import alias_columns
from sparehouse.operators.joins import lookup, matched
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.tables import table
from sparehouse.sources import staging
from sparehouse.vocabulary import SUPPLIER_TIERS


def _get_latest_rows(rows: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the most recently loaded row per supplier id, breaking ties by lowest row number."""
    return last_per_group(
        drop_null_keys(rows, ["supplier_id"]),
        ["supplier_id", *per],
        "loaded_at",
        -col("row_no"),
    )


def _with_firm_key(rows: DataFrame) -> DataFrame:
    """Add `firm`, a match key of normalized name and city. Each id without a name gets a distinct key."""
    with_name_key = rows.withColumn("name_key", name_key("supplier_name"))
    return with_name_key.withColumn(
        "firm",
        struct(
            group_key_with_distinct_nulls(col("name_key"), "supplier_id"),
            folded("city"),
        ),
    )


def _with_survivor_id(rows: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Add `survivor_id`, the lowest supplier id of the same firm."""
    return with_group_min(
        rows, struct(*per, "firm"), "supplier_id", "survivor_id"
    ).drop("firm")


@table(staging.suppliers, keep=True)
def current_suppliers(rows: DataFrame) -> DataFrame:
    """Return the latest row for each supplier id, with its survivor id."""
    return _with_survivor_id(_with_firm_key(_get_latest_rows(rows)))


@table(staging.suppliers, keep=True)
def suppliers_over_time(rows: DataFrame) -> DataFrame:
    """Return versions of `current_suppliers`, valid from `load_day` to `next_load_day` (exclusive, null if current).

    All days are computed together rather than in a loop. A row is repeated only for days on which a
    load affected its firm, so frequent small loads do not duplicate the entire supplier master.
    """
    daily_rows = _with_firm_key(
        _get_latest_rows(
            rows.withColumn("arrived", to_date("loaded_at")), per=["arrived"]
        )
    )
    valid_to = lead("arrived").over(
        Window.partitionBy("supplier_id").orderBy("arrived")
    )
    versions = daily_rows.withColumn("replaced", valid_to)
    load_days = expr(
        "sort_array(array_union(collect_set(arrived), collect_set(replaced))) AS days"
    )
    periods_sql = """inline(filter(
        transform(days, (day, i) -> struct(day AS load_day, get(days, i + 1) AS next_load_day)),
        period -> period.load_day >= arrived AND (replaced IS NULL OR period.load_day < replaced)
    ))"""
    history = lookup(
        versions, versions.groupBy("firm").agg(load_days), "firm"
    ).selectExpr("*", periods_sql)
    return _with_survivor_id(
        history.drop("arrived", "replaced", "days"), per=["load_day"]
    )


@table(
    current_suppliers, stored_as="clean/supplier_crosswalk", key=["source_supplier_id"]
)
def supplier_survivors(current: DataFrame) -> DataFrame:
    """Map each source supplier id and name to its survivor id."""
    return current.selectExpr(
        "supplier_id AS source_supplier_id",
        "survivor_id AS supplier_id",
        "supplier_name AS source_supplier_name",
        "name_key",
    )


@table(staging.purchases, keep=True)
def promised_lead_times(orders: DataFrame) -> DataFrame:
    """Count stock orders by supplier id and promised lead time in days."""
    stock_orders = orders.where("order_type = 'Stock'")
    promised_days = datediff("promised_date", "po_date").alias("promised_days")
    order_counts = stock_orders.groupBy("supplier_id", promised_days).agg(
        count("*").alias("orders")
    )
    return order_counts.where("promised_days >= 0")


def _build_golden_records(
    records: DataFrame, promises: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return each survivor's record, filling missing values from the firm's other ids and promised lead times."""
    group_key = [*per, "survivor_id"]
    lead_time = col("lead_time_days")
    on_time_pct = col("on_time_delivery_pct")
    standard_tier = when(
        is_standard("raw_supplier_tier", SUPPLIER_TIERS), col("supplier_tier")
    )
    attributes = struct(
        "supplier_name",
        "supplier_tier",
        "supplier_type",
        "city",
        "payment_terms",
        "is_active",
    )
    firms = records.groupBy(*group_key).agg(
        *alias_columns(
            own=min_by(attributes, "supplier_id"),
            standard_tier=first_non_null(standard_tier, "supplier_id"),
            state_code=first_non_null("state", "supplier_id"),
            stated_days=first_non_null(when(lead_time > 0, lead_time), "supplier_id"),
            on_time=first_non_null(
                when(on_time_pct.between(0, 100), on_time_pct), "supplier_id"
            ),
            ids=concat_sorted_ids("supplier_id"),
        )
    )
    without_lead_time = records.where(or_else(lead_time <= 0, True)).select(
        *group_key, "supplier_id"
    )
    lead_time_counts = matched(without_lead_time, promises, "supplier_id")
    most_frequent_lead_time = most_frequent(
        lead_time_counts, group_key, "promised_days", "usual_days", weight="orders"
    )
    return firms.join(most_frequent_lead_time, group_key, "left").select(
        *per,
        *alias_columns(
            supplier_id="survivor_id",
            supplier_name="own.supplier_name",
            supplier_tier=coalesce("standard_tier", "own.supplier_tier"),
            supplier_type="own.supplier_type",
            city="own.city",
            state_code="state_code",
            lead_time_days=coalesce("stated_days", "usual_days"),
            on_time_delivery_pct=col("on_time").cast("decimal(5,1)"),
            payment_terms="own.payment_terms",
            is_active=is_yes("own.is_active"),
            source_supplier_ids="ids",
        ),
    )


@table(
    current_suppliers,
    promised_lead_times,
    keep=True,
    stored_as="clean/clean_suppliers",
    key=["supplier_id"],
)
def suppliers(current: DataFrame, promises: DataFrame) -> DataFrame:
    """Return one golden record per firm."""
    return _build_golden_records(current, promises)


@table(
    suppliers_over_time,
    promised_lead_times,
    stored_as="clean/supplier_loads",
    key=["load_day", "supplier_id"],
)
def supplier_loads(by_day: DataFrame, promises: DataFrame) -> DataFrame:
    """Return each firm's golden record after every load that affected it. The mart builds its history from these."""
    return _build_golden_records(by_day, promises, per=["load_day"]).drop(
        "source_supplier_ids"
    )


def supplier_crosswalk(spark: SparkSession, project: Project | str) -> DataFrame:
    """Map every supplier id to the survivor id used for reporting."""
    return Run(spark, project).publish(supplier_survivors)[0]


def clean_suppliers(spark: SparkSession, project: Project | str) -> DataFrame:
    """Build each supplier's golden record from its source records and purchase orders."""
    return Run(spark, project).publish(suppliers, supplier_survivors)[0]
