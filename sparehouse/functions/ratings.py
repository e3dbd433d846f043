"""Red/amber/green (RAG) status ratings for measures."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, array_max, get, lit, when

COLOURS = ["Green", "Amber", "Red"]


@dataclass(frozen=True)
class Limits:
    """RAG thresholds for a measure. Higher is better if `green` > `amber`; otherwise lower is better.

    must_beat_green: make the green threshold exclusive, so a value equal to it is rated amber.
    """

    green: float
    amber: float
    must_beat_green: bool = False

    def level(self, value: Column) -> Column:
        """Return the severity level: 0 for green, 1 for amber, 2 for red, or null for a null value."""
        sign = 1 if self.green > self.amber else -1
        score = value * sign
        green = self.green * sign
        amber = self.amber * sign
        is_green = score > green if self.must_beat_green else score >= green
        return when(is_green, 0).when(score >= amber, 1).when(score < amber, 2)

    def status(self, value: Column) -> Column:
        """Return the RAG status label for a value."""
        return worst_status(self.level(value))


def worst_status(*levels: Column) -> Column:
    """Return the RAG status label of the most severe level, or null if all levels are null."""
    return get(lit(COLOURS), array_max(array(*levels)))
