"""Executive briefing of all open decisions, ranked by financial impact."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from sparehouse.clean.ledger import STOCK_ITEM_KEY
from sparehouse.functions.numbers import AMOUNT_TYPE, safe_divide
from sparehouse.kpis.headline import compute_headline_kpis
from sparehouse.kpis.supply import supplier_ratings
from sparehouse.mart.stock import current_positions
from sparehouse.operators.frames import alias_columns, union_all
from sparehouse.operators.joins import found_in, matched, not_found_in
from sparehouse.operators.ordered import running_total, slices_by_rank
from sparehouse.planning.replenishment import opportunities
from sparehouse.planning.risk import endangered_orders, endangered_revenue
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.scratch import materialize
from sparehouse.plans.tables import table
from sparehouse.plans.threads import run_concurrently
from sparehouse.quality.runs import get_latest_results
from sparehouse.quality.triage import CAN_WAIT, rank_failing_rules
from sparehouse.vocabulary import UNKNOWN_ID

DECISIONS_TABLE = "planning/decisions"
NUM_TOP_ACTIONS = 5

# Maps each decision type to its section heading and a description of its monetary value.
SECTIONS = {
    "expedite": ("Orders to expedite", "revenue at risk"),
    "reorder": ("Parts to reorder", "revenue at risk"),
    "transfer": ("Stock to move between branches", "stock that can be moved"),
    "reduce excess": ("Excess to reduce", "excess stock"),
    "review supplier": ("Suppliers to review", "spend in the last twelve months"),
    "fix data": ("Data to fix", "business touched by the bad records"),
}
HEADLINE_KPIS = {
    "SVC-04": "Lost sales",
    "FIN-02": "Gross margin",
    "INV-01": "Inventory value",
}


def _select_candidates(
    df: DataFrame, decision: str, subject: Column | str, value_col: str
) -> DataFrame:
    value_usd = col(value_col).try_cast("decimal(38,6)").try_cast(AMOUNT_TYPE)
    return df.select(
        *alias_columns(decision=lit(decision), subject=subject, value_usd=value_usd)
    ).where("value_usd > 0")


@table(
    endangered_revenue,
    endangered_orders,
    opportunities,
    current_positions,
    supplier_ratings,
)
def stock_and_supply_decisions(
    at_risk: DataFrame,
    late_orders: DataFrame,
    transfers: DataFrame,
    positions: DataFrame,
    suppliers: DataFrame,
) -> DataFrame:
    """Return candidate actions and their value. At-risk items are expedited if they have a late order, else reordered."""
    item_key = concat_ws("/", *STOCK_ITEM_KEY)
    failing_suppliers = suppliers.where(
        f"status = 'Red' AND supplier_id != '{UNKNOWN_ID}'"
    )
    return union_all(
        [
            _select_candidates(
                found_in(at_risk, late_orders, STOCK_ITEM_KEY),
                "expedite",
                item_key,
                "revenue_at_risk_usd",
            ),
            _select_candidates(
                not_found_in(at_risk, late_orders, STOCK_ITEM_KEY),
                "reorder",
                item_key,
                "revenue_at_risk_usd",
            ),
            _select_candidates(transfers, "transfer", "part_id", "opportunity_usd"),
            _select_candidates(
                positions, "reduce excess", item_key, "excess_value_usd"
            ),
            _select_candidates(
                failing_suppliers, "review supplier", "supplier_id", "spend_usd"
            ),
        ]
    )


def rank_decisions(candidates: DataFrame) -> DataFrame:
    """Add `priority` and `cumulative_share` per decision type, using slices because a group may not fit in one task."""
    group_cols = ["decision"]
    sort_key = struct((-col("value_usd")).alias("loss"), "subject")
    slice_id = slices_by_rank(candidates, sort_key)
    ranked = running_total(
        candidates, group_cols, sort_key, lit(1), "priority", slice_id
    )
    cumulative = running_total(
        ranked, group_cols, sort_key, "value_usd", "so_far", slice_id
    )
    totals = candidates.groupBy(group_cols).agg(F.sum("value_usd").alias("total"))
    share = safe_divide("so_far", "total").alias("cumulative_share")
    return matched(cumulative, totals, group_cols).select(
        "decision", "subject", "priority", "value_usd", share
    )


def render_markdown(
    project: Project, kpis: Mapping[str, str], summaries: Sequence[Row]
) -> str:
    """Render the briefing from formatted KPIs and each decision summary's `actions`, `total` and `leading` fields."""
    by_decision = {summary.decision: summary for summary in summaries}
    at_risk = sum(
        by_decision[decision].total
        for decision in ("expedite", "reorder")
        if decision in by_decision
    )
    lines = [
        f"# Executive briefing for {project.report_date}",
        "",
        f"- Revenue at risk: ${at_risk:,.0f}",
    ]
    lines += [f"- {name}: {kpis[kpi_id]}" for kpi_id, name in HEADLINE_KPIS.items()]
    for decision, (heading, value_label) in SECTIONS.items():
        lines += ["", f"## {heading}", ""]
        if summary := by_decision.get(decision):
            lines += [
                f"{summary.actions:,} open, with ${summary.total:,.0f} of {value_label}.",
                "",
            ]
            lines += [
                f"{action.priority}. {action.subject}: ${action.value_usd:,.0f}"
                for action in summary.leading
            ]
        else:
            lines.append("Nothing is open.")
    return "\n".join(lines) + "\n"


def executive_briefing(spark: SparkSession, project: Project | str) -> DataFrame:
    """Rank all open reorder, expedite, transfer, excess, supplier and data quality decisions by financial impact.

    Values are not comparable across decision types, so each type is ranked separately. Publishes the ranking
    and writes a Markdown briefing to the warehouse's `reports` folder.
    """
    run = Run(spark, project)
    operational_decisions, failing_rules, kpis = run_concurrently(
        spark,
        lambda: materialize(run.get(stock_and_supply_decisions), "decisions"),
        lambda: materialize(rank_failing_rules(run, get_latest_results(run)), "rules"),
        lambda: dict(
            compute_headline_kpis(run, run.project.period)
            .select("kpi_id", "display")
            .collect()
        ),
    )
    data_fixes = _select_candidates(
        failing_rules.where(col("urgency") != CAN_WAIT),
        "fix data",
        "rule_id",
        "impact_usd",
    )
    ranking = run.warehouse.replace(
        DECISIONS_TABLE, rank_decisions(operational_decisions.union(data_fixes))
    )
    top_action = when(
        col("priority") <= NUM_TOP_ACTIONS, struct("priority", "subject", "value_usd")
    )
    agg_exprs = alias_columns(
        actions=count("*"),
        total=F.sum("value_usd"),
        leading=sort_array(collect_list(top_action)),
    )
    markdown = render_markdown(
        run.project, kpis, ranking.groupBy("decision").agg(*agg_exprs).collect()
    )
    run.warehouse.write_report("executive-briefing", markdown)
    return ranking
