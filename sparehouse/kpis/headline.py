"""Headline KPI definitions and reports at company and branch level."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from sparehouse.clean.branches import branches
from sparehouse.functions.display import as_days, as_dollars, as_percent, as_turns
from sparehouse.functions.numbers import safe_divide
from sparehouse.functions.ratings import Limits, worst_status
from sparehouse.kpis import inventory, sales, supply
from sparehouse.mart import facts
from sparehouse.operators.frames import literal_frame, alias_columns, union_all
from sparehouse.plans.project import Period, Project
from sparehouse.plans.run import Run
from sparehouse.plans.threads import run_concurrently


@dataclass(frozen=True)
class Kpi:
    """A KPI definition: catalogue ID, measure column, display formatter and optional branch rating thresholds.

    rated_against: denominator measure used to normalize amounts for rating, since they scale with branch size.
    """

    id: str
    measure: str
    display: Callable[[Column], Column]
    limits: Limits | None = None
    rated_against: str | None = None


KPIS = (
    Kpi("SVC-01", "line_fill_rate", as_percent, Limits(0.92, 0.88)),
    Kpi("SVC-02", "order_fill_rate", as_percent, Limits(0.88, 0.82)),
    Kpi("SVC-03", "unit_fill_rate", as_percent, Limits(0.95, 0.92)),
    Kpi(
        "SVC-04",
        "lost_sales_usd",
        as_dollars,
        Limits(0.01, 0.02, must_beat_green=True),
        "ordered_usd",
    ),
    Kpi("SVC-05", "backorder_age_days", as_days, sales.BACKORDER_AGE_THRESHOLDS),
    Kpi("SVC-06", "stockout_rate", as_percent, Limits(0.01, 0.03)),
    Kpi("INV-01", "inventory_value_usd", as_dollars),
    Kpi("INV-02", "turns_ending", as_turns),
    Kpi("INV-02b", "turns_average", as_turns, Limits(3, 2)),
    Kpi(
        "INV-04",
        "excess_value_usd",
        as_dollars,
        Limits(0.05, 0.10, must_beat_green=True),
        "inventory_value_usd",
    ),
    Kpi(
        "INV-05",
        "non_moving_share",
        as_percent,
        Limits(0.10, 0.20, must_beat_green=True),
    ),
    Kpi("SUP-01", "on_time_rate", as_percent, supply.ON_TIME_THRESHOLDS),
    Kpi("SUP-02", "avg_lead_days", as_days),
    Kpi("SUP-03", "lead_stddev_days", as_days, Limits(3, 7)),
    Kpi(
        "SUP-04",
        "rejection_rate",
        partial(as_percent, decimals=2),
        supply.REJECTION_THRESHOLDS,
    ),
    Kpi("SUP-06", "emergency_rate", as_percent, Limits(0.03, 0.06)),
    Kpi("NET-01", "transfer_share", as_percent),
    Kpi("FIN-01", "revenue_usd", as_dollars),
    Kpi("FIN-02", "gross_margin", as_percent, Limits(0.30, 0.25)),
)


def _build_measure_tables(run: Run, period: Period, scope: Column) -> list[DataFrame]:
    """Build one DataFrame per measure group for the period, with one row per `scope` value that has data."""
    (lines, costed_lines, orders, receipts, postings), items = run_concurrently(
        run.spark,
        lambda: run.get_all(
            facts.fulfilment,
            sales.costed_sales,
            facts.purchase_fact,
            facts.deliveries,
            facts.posting_fact,
        ),
        lambda: inventory.stock_over_period(run, period),
    )

    def apply_scope(df: DataFrame, date_key_col: str | None = None) -> DataFrame:
        return (period.rows_of(df, date_key_col) if date_key_col else df).withColumn(
            "scope", scope
        )

    group_cols = ["scope"]
    return [
        sales.service_measures(apply_scope(lines, "order_date_key"), group_cols),
        sales.margin_measures(apply_scope(costed_lines, "order_date_key"), group_cols),
        inventory.inventory_measures(apply_scope(items), group_cols),
        supply.delivery_measures(apply_scope(orders, "po_date_key"), group_cols),
        # Use all receipts: rejections are too rare for a single year to give a meaningful rate.
        supply.rejection_measures(apply_scope(receipts), group_cols),
        supply.replenishment_measures(
            apply_scope(orders, "po_date_key"),
            apply_scope(postings, "txn_date_key"),
            group_cols,
        ),
    ]


def _values(
    tables: Sequence[DataFrame], kpis: Sequence[Kpi], get_value: Callable[[Kpi], Column]
) -> DataFrame:
    """Unpivot and union the measure tables into one row per scope and KPI."""

    def unpivot(df: DataFrame) -> DataFrame:
        table_kpis = [kpi for kpi in kpis if kpi.measure in df.columns]
        structs = [
            struct(
                *alias_columns(kpi_id=lit(kpi.id), value=get_value(kpi).cast("double"))
            )
            for kpi in table_kpis
        ]
        return df.select("scope", inline(array(*structs)))

    return union_all(map(unpivot, tables))


def _apply_per_kpi(
    kpis: Sequence[Kpi], get_func: Callable[[Kpi], Callable[[Column], Column]]
) -> Column:
    """Transform each row's `value` with the function that `get_func` returns for its KPI."""
    ids_by_func: dict[Callable[[Column], Column], list[str]] = {}
    for kpi in kpis:
        ids_by_func.setdefault(get_func(kpi), []).append(kpi.id)
    return coalesce(
        *[
            when(col("kpi_id").isin(ids), func(col("value")))
            for func, ids in ids_by_func.items()
        ]
    )


def compute_headline_kpis(run: Run, period: Period) -> DataFrame:
    """Compute the company-wide value and display string for every KPI."""
    kpi_values = _values(
        _build_measure_tables(run, period, lit("all")),
        KPIS,
        lambda kpi: col(kpi.measure),
    )
    all_kpis = literal_frame(run.spark, [(kpi.id,) for kpi in KPIS], "kpi_id string")
    display = coalesce(_apply_per_kpi(KPIS, lambda kpi: kpi.display), lit("-"))
    return all_kpis.join(kpi_values, "kpi_id", "left").select(
        "kpi_id", "value", display.alias("display")
    )


def kpi_report(
    spark: SparkSession, project: Project | str, period: Period | None = None
) -> DataFrame:
    """Report company-wide headline KPIs, by default for the 12 months ending on the report date."""
    run = Run(spark, project)
    return compute_headline_kpis(run, period or run.project.period)


def kpi_status_by_branch(
    spark: SparkSession, project: Project | str, period: Period | None = None
) -> DataFrame:
    """Rate every branch green, amber or red on each KPI that has thresholds."""
    run = Run(spark, project)
    rated_kpis = [kpi for kpi in KPIS if kpi.limits]

    def get_rated_value(kpi: Kpi) -> Column:
        return (
            safe_divide(kpi.measure, kpi.rated_against)
            if kpi.rated_against
            else col(kpi.measure)
        )

    tables = _build_measure_tables(run, period or run.project.period, col("branch_id"))
    kpi_values = _values(tables, rated_kpis, get_rated_value).withColumnRenamed(
        "scope", "branch_id"
    )
    branch_kpis = run.get(branches).select(
        "branch_id", explode(lit([kpi.id for kpi in rated_kpis])).alias("kpi_id")
    )
    status = worst_status(_apply_per_kpi(rated_kpis, lambda kpi: kpi.limits.level))
    return branch_kpis.join(kpi_values, ["branch_id", "kpi_id"], "left").withColumn(
        "status", status
    )
