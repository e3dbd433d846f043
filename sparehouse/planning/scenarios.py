"""What-if analysis of how changes in demand, lead times or service targets affect stock, service and revenue."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from sparehouse.clean.ledger import STOCK_ITEM_KEY
from sparehouse.clean.planner_files import POLICY_KEY, inventory_policy
from sparehouse.functions.numbers import safe_divide
from sparehouse.functions.statistics import normal_cdf, normal_quantile
from sparehouse.functions.text import map_value, or_else
from sparehouse.mart.stock import current_positions
from sparehouse.operators.frames import alias_columns
from sparehouse.operators.joins import lookup
from sparehouse.planning.policy import (
    BASE_SERVICE_LEVELS,
    STANDARD_POLICY,
    demand_statistics,
)
from sparehouse.planning.risk import (
    lost_revenue,
    shortage_costs,
    supply_outlook,
    unmet_demand,
)
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.tables import table

# No finite stock meets a target of 100% or more, so such targets are counted as unreachable and capped at this value.
MAX_PROBABILITY = 1 - 1e-9


@dataclass(frozen=True)
class Scenario:
    """A what-if scenario. The factors multiply current values, and the shift is added to every service target."""

    scenario: str
    demand_factor: float = 1.0
    lead_time_factor: float = 1.0
    service_shift: float = 0.0

    def __post_init__(self) -> None:
        if self.demand_factor < 0 or self.lead_time_factor < 0:
            raise ValueError(
                f"the factors of scenario {self.scenario!r} must not be negative"
            )


BASELINE = Scenario("Baseline")
STANDARD_SCENARIOS = (
    Scenario("Demand up 20%", demand_factor=1.2),
    Scenario("Demand down 20%", demand_factor=0.8),
    Scenario("Lead times up 50%", lead_time_factor=1.5),
    Scenario("Lead times down 25%", lead_time_factor=0.75),
    Scenario("Service targets up 2 points", service_shift=0.02),
    Scenario("Service targets down 5 points", service_shift=-0.05),
    Scenario(
        "Storm: demand up 40%, lead times doubled",
        demand_factor=1.4,
        lead_time_factor=2.0,
    ),
)


@table(
    current_positions,
    supply_outlook,
    demand_statistics,
    inventory_policy,
    shortage_costs,
)
def planning_items(
    positions: DataFrame,
    outlook: DataFrame,
    demand: DataFrame,
    policy: DataFrame,
    costs: DataFrame,
) -> DataFrame:
    """Join each stocked item to its supply, demand, prices and policy, filling missing policy values with defaults."""
    supply_df = outlook.select(
        *STOCK_ITEM_KEY, "lead_time_days", "supply_qty", "lead_demand_qty"
    )
    stocked_df = positions.join(supply_df, STOCK_ITEM_KEY, "left").join(
        demand, STOCK_ITEM_KEY, "left"
    )
    items_df = lookup(stocked_df, costs.drop("criticality"), "part_id")
    default_service_level = map_value(
        or_else("criticality", "Low"), BASE_SERVICE_LEVELS
    )
    enriched_df = lookup(items_df, policy, POLICY_KEY).withColumn(
        "service_level_target",
        coalesce("service_level_target", default_service_level).cast("double"),
    )
    zero_defaults = dict.fromkeys(("mean_weekly", "sd_weekly", "unit_cost_usd"), 0)
    return enriched_df.fillna(
        {"review_cycle_days": STANDARD_POLICY.review_cycle_days, **zero_defaults}
    )


def _compute_scenario_outcomes(items_df: DataFrame) -> DataFrame:
    """Compute required stock, service level and risk for each item and scenario row.

    A new service target is a planning decision, so stock is assumed to adjust to it. Demand and lead time
    changes are external: safety stock shows what they would require, while service and risk assume
    no replanning. Open orders shift with the lead time, so the same orders arrive within it.
    """
    mean = col("mean_weekly")
    stddev = col("sd_weekly")
    demand_factor = col("demand_factor")
    lead_time_factor = col("lead_time_factor")
    lead_weeks = col("lead_time_days") / 7
    review_weeks = greatest("review_cycle_days", lit(1)) / 7
    baseline_stddev = stddev * sqrt(lead_weeks + review_weeks)
    # Higher demand means more orders of the same size, so the standard deviation scales with its square root.
    scenario_stddev = stddev * sqrt(
        demand_factor * (lead_weeks * lead_time_factor + review_weeks)
    )

    def compute_safety_factor(shift: Column | float) -> Column:
        """Return the z-score for the shifted service target. Targets of 50% or less need no safety stock."""
        target = col("service_level_target") + shift
        return when(target <= 0.5, 0.0).otherwise(
            normal_quantile(least(target, lit(MAX_PROBABILITY)))
        )

    safety_factor = col("factor")
    safety_margin = safety_factor * baseline_stddev - mean * lead_weeks * (
        demand_factor * lead_time_factor - 1
    )
    supply = col("supply_qty") + (safety_factor - col("factor_today")) * baseline_stddev
    lead_demand = col("lead_demand_qty") * demand_factor * lead_time_factor
    factor_cols = {
        "factor": compute_safety_factor(col("service_shift")),
        "factor_today": compute_safety_factor(0.0),
    }
    return items_df.withColumns(factor_cols).withColumns(
        {
            "safety_stock": safety_factor * scenario_stddev,
            "pipeline_stock": mean * demand_factor * lead_weeks * lead_time_factor,
            "service": or_else(
                normal_cdf(safe_divide(safety_margin, scenario_stddev)), 1.0
            ),
            "weight": when(isnotnull("lead_time_days"), F.abs(mean)),
            "is_at_risk": supply < lead_demand,
            "lost_revenue": lost_revenue(unmet_demand(lead_demand, supply)),
        }
    )


def scenario_planning(
    spark: SparkSession,
    project: Project | str,
    scenarios: Sequence[Scenario] = STANDARD_SCENARIOS,
) -> DataFrame:
    """Aggregate required stock, expected service level and revenue at risk by scenario and branch.

    The baseline is always included; its risk measures match the stock at risk and revenue at risk reports.
    `items` counts every stocked item. Items without a lead time cannot be planned and do not affect the measures.
    """
    if len({scenario.scenario for scenario in (BASELINE, *scenarios)}) <= len(
        scenarios
    ):
        raise ValueError(
            f"scenarios need names of their own, other than {BASELINE.scenario!r}"
        )
    scenario_structs = [
        struct(*[lit(v).alias(name) for name, v in asdict(scenario).items()])
        for scenario in (BASELINE, *scenarios)
    ]
    outcomes_df = _compute_scenario_outcomes(
        Run(spark, project)
        .get(planning_items)
        .select("*", inline(array(*scenario_structs)))
    )
    unit_cost = col("unit_cost_usd")
    measures = {
        "safety_stock_usd": F.round(F.sum(col("safety_stock") * unit_cost), 2),
        "required_stock_usd": F.round(
            F.sum((col("safety_stock") + col("pipeline_stock")) * unit_cost), 2
        ),
        "expected_service_level": safe_divide(
            F.sum(col("service") * col("weight")), F.sum("weight")
        ),
        "items_at_risk": count_if("is_at_risk"),
        "revenue_at_risk_usd": F.round(F.sum("lost_revenue"), 2),
    }
    scenario_cols = [field.name for field in fields(Scenario)]
    counts = {
        "items": count("*"),
        "items_without_lead_time": count_if(isnull("lead_time_days")),
        "items_with_unreachable_target": count_if(
            expr("service_level_target + service_shift") > MAX_PROBABILITY
        ),
    }
    totals_df = outcomes_df.groupBy(*scenario_cols, "branch_id").agg(
        *alias_columns(**counts, **measures)
    )

    def diff_from_baseline(measure: str) -> Column:
        baseline = F.max(when(col("scenario") == BASELINE.scenario, col(measure)))
        return F.round(col(measure) - baseline.over(Window.partitionBy("branch_id")), 6)

    return totals_df.withColumns(
        {f"{measure}_change": diff_from_baseline(measure) for measure in measures}
    )
