"""Data quality, cleansing, star schema and KPIs for a spare-parts dealer, on PySpark."""

from sparehouse.plans.project import Period, Project
from sparehouse.plans.run import Run

__all__ = ["Period", "Project", "Run"]
