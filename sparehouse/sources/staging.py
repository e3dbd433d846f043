"""The staging layer: raw extracts with typed columns, before any filtering, deduplication or cleaning.

These tables are projections, so column pruning avoids parsing columns that a step does not read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sparehouse.operators.duplicates import DuplicateSplit, split_duplicate_candidates
from sparehouse.plans.tables import Table
from sparehouse.sources import layouts, raw


def _define_typed_table(layout: layouts.RawTableLayout) -> Table:
    return Table(layout.typed, (raw.EXTRACTS[layout],))


def define_duplicate_split(
    layout: layouts.RawTableLayout, *keys: Sequence[str]
) -> Table:
    """Define a typed extract split by `split_duplicate_candidates`. Splitting first avoids parsing rows twice."""

    def split_and_parse(df: DataFrame) -> DuplicateSplit:
        unique_df, candidates_df = split_duplicate_candidates(
            df, *[[layout.readers[name](col(name)) for name in key] for key in keys]
        )
        return layout.typed(unique_df), layout.typed(candidates_df)

    return Table(split_and_parse, (raw.EXTRACTS[layout],))


def _define_hierarchy_table(record_type: str) -> Table:
    def parse_level(df: DataFrame) -> DataFrame:
        return layouts.HIERARCHY.typed(df.where(col("record_type") == record_type))

    return Table(parse_level, (raw.EXTRACTS[layouts.HIERARCHY],))


branches = _define_typed_table(layouts.BRANCHES)
families = _define_hierarchy_table("family")
categories = _define_hierarchy_table("category")
products = _define_hierarchy_table("product")
suppliers = _define_typed_table(layouts.SUPPLIERS)
parts = _define_typed_table(layouts.PARTS)
equipment = _define_typed_table(layouts.EQUIPMENT)
sales = _define_typed_table(layouts.SALES)
demand = _define_typed_table(layouts.DEMAND)
purchases = _define_typed_table(layouts.PURCHASES)
receipts = _define_typed_table(layouts.RECEIPTS)
postings = _define_typed_table(layouts.POSTINGS)
