"""Registry of the source datasets that the dealer expects to receive."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from sparehouse.sources import layouts


@dataclass(frozen=True)
class Delivery:
    """An expected dataset, its load group and a hint on what to do if it is missing."""

    group: str
    dataset: str
    hint: str


# Small files from branch systems, stored as rows of `landed_files` with their group in the `feed` column.
LANDED_DELIVERIES = (
    Delivery("extract", "cycle_counts", "ask the branches for their count sheets"),
    Delivery(
        "extract", "meter_readings", "ask the service desk for its hour meter export"
    ),
    Delivery("extract", "price_lists", "ask purchasing for the suppliers' price lists"),
)

# Large exports. Each is a folder of CSV files.
FOLDER_DELIVERIES = (
    *(
        Delivery("master", layout.name, "run the master data export")
        for layout in layouts.MASTERS
    ),
    *(
        Delivery("erp", layout.name, "run the nightly ERP export")
        for layout in layouts.DOCUMENTS
    ),
)


def filter_by_group(
    deliveries: Sequence[Delivery], group: str | None
) -> list[Delivery]:
    """Return the deliveries in `group`, or all deliveries if `group` is None."""
    matches = [delivery for delivery in deliveries if group in (None, delivery.group)]
    if not matches:
        raise ValueError(
            f"unknown source group {group!r}; there are {sorted({delivery.group for delivery in deliveries})}"
        )
    return matches
