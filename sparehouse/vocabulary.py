"""The dealer's reference data: code lists, known misspellings and approved product families.

A code list maps each canonical value to its aliases.
"""

from __future__ import annotations

from collections.abc import Mapping

CodeList = Mapping[str, tuple[str, ...]]

# Placeholders for an unknown id, label or surrogate key in fact and dimension tables.
UNKNOWN_ID = "UNKNOWN"
UNKNOWN_LABEL = "Unknown"
UNKNOWN_KEY = -1

# Placeholder for a missing record or value in issue and quarantine rows.
MISSING_LABEL = "(missing)"

# The equipment manufacturer's name and the prefix of its model names.
BRAND = "TORVANIC"
MODEL_PREFIX = "TOR"

YES_NO: CodeList = {"Y": ("Yes",), "N": ()}
CRITICALITIES: CodeList = {"High": ("Hi", "Critical"), "Medium": ("med",), "Low": ()}
REGIONS: CodeList = {"East": (), "North": (), "Central": (), "Southwest": ()}
SEGMENTS: CodeList = {"Building": (), "Resources": (), "Energy": ()}
SUPPLIER_TIERS: CodeList = {"Tier 1": ("T1", "1"), "Tier 2": (), "Tier 3": ("Tier-3",)}
STOCK_UNITS: CodeList = {"EA": (), "GAL": ()}
ORDER_TYPES: CodeList = {"Stock": (), "Emergency": ()}
PURCHASE_STATUSES: CodeList = {"Open": (), "Partially Received": (), "Closed": ()}
DOCUMENT_TYPES: CodeList = {
    "SO": (),
    "GR": (),
    "TRANSFER": (),
    "COUNT": (),
    "MIGRATION": (),
}
EXCEPTION_STATUSES: CodeList = {
    "Open": ("In progress", "Open?"),
    "Closed": ("Resolved", "Done"),
}
CRITICAL_SCOPES: CodeList = {"ALL": ("all branches",), "Southwest": ("SW only",)}
APPROVAL_STATUSES: CodeList = {
    "Approved": ("0",),
    "Rejected": ("1",),
    "Pending": ("2",),
}

POSTING_TYPES: CodeList = {
    "Opening Balance": (),
    "Goods Issue": ("ISS", "issue", "GI"),
    "Goods Issue - Backorder": (),
    "Goods Receipt": ("RCPT", "GR", "receipt"),
    "Transfer In": (),
    "Transfer Out": (),
    "Cycle Count Adjustment": (),
    "Customer Return": (),
}

# State codes and their full names. The dealer operates in the first four.
STATES: CodeList = {
    "AD": ("Aldmere",),
    "BK": ("Brenmark",),
    "CV": ("Corvath",),
    "DR": ("New Dalreth",),
    "EV": ("Elvask",),
    "GL": ("Gorlund",),
    "JS": ("Jorsel",),
    "QT": ("Quentham",),
}
TERRITORY = ("AD", "BK", "CV", "DR")

# Free-text names are left unchanged, except for these known variants.
UNIT_SPELLINGS: CodeList = {"EA": ("each", "Ea.", "PC", "ea")}
PART_CATEGORY_SPELLINGS: CodeList = {
    "Wear Steel": ("WS",),
    "Running Gear": ("Runing Gear",),
}
FAMILY_SPELLINGS: CodeList = {
    "Surfacing": ("Road Works",),
    "Standby Power": ("Standby Pow.",),
}
PRODUCT_CATEGORY_SPELLINGS: CodeList = {
    "Crawler Diggers": ("Tracked Diggers",),
    "Boom Platforms": ("BP",),
    "Diesel Gensets": ("Gensets (Diesel)",),
}

# Name matching expands these abbreviations and ignores legal forms.
NAME_ABBREVIATIONS = {
    MODEL_PREFIX: BRAND,
    "DIST": "DISTRIBUTION",
    "CTR": "CENTER",
    "SYS": "SYSTEMS",
}
LEGAL_FORMS = ("INC", "LLC", "CO", "COMPANY", "CORPORATION")
BRANCH_WORDS = ("BRANCH", "STORE")

# Abbreviations to expand in part descriptions.
PART_ABBREVIATIONS = {"FLTR": "FILTER", "ASSY": "ASSEMBLY"}

# Product families approved by the data steward: name, code and business segment.
APPROVED_FAMILIES = (
    ("Digging", "DIG", "Building"),
    ("Site Grading", "GRD", "Building"),
    ("Lifting", "LFT", "Building"),
    ("Surfacing", "SRF", "Building"),
    ("Tools & Couplers", "TLC", "Building"),
    ("Surface Mining", "SMN", "Resources"),
    ("Deep Mining", "DMN", "Resources"),
    ("Timber", "TMB", "Resources"),
    ("Standby Power", "SBP", "Energy"),
    ("Harbor & Rig", "HBR", "Energy"),
)
