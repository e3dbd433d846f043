"""Test the column parsers on literal values. All inputs are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col, lit

from sparehouse.functions import (
    csv_text,
    dates,
    display,
    names,
    numbers,
    statistics,
    text,
)
from sparehouse.functions.ratings import Limits
from sparehouse.operators.frames import literal_frame
from sparehouse.vocabulary import CRITICALITIES

DAY = date(2026, 3, 14)


def apply_column_function(spark, function, values, dtype="string"):
    df = literal_frame(spark, [(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def cases_expecting(expected, *values):
    return dict.fromkeys(values, expected)


CASES = {
    dates.read_date: {
        **cases_expecting(
            DAY,
            "2026-03-14",
            " 2026-03-14T09:00 ",
            "20260314",
            "46095",
            "3/14/2026",
            "03/14/26",
            "14-mar-26",
        ),
        **cases_expecting(
            date(2026, 3, 1),
            "2026-03",
            "Mar 2026",
            "MARCH 2026",
            "Mar-26",
            "1-Mar-2026",
        ),
        **cases_expecting(
            None,
            None,
            "",
            "2026-02-30",
            "0999-01-01",
            "13/1/26",
            "Sept 2026",
            "Q5 2026",
            "20260314\n",
            "TBD",
        ),
        "q4 2026": date(2026, 10, 1),
        "1-Sep-63": date(1963, 9, 1),
        "2/29/96": date(1996, 2, 29),
        "12/31/49": date(2049, 12, 31),
        "Mar-63": date(2063, 3, 1),
        "1582-10-10": date(1582, 10, 10),
    },
    dates.read_timestamp: {
        " 2026-03-14 09:30:00": datetime(2026, 3, 14, 9, 30),
        **cases_expecting(datetime(2026, 3, 14), "2026-03-14 25:00:00", "3/14/26"),
        "2026-02-30 09:30:00": None,
    },
    dates.read_iso_date: {
        "2026-03-14": DAY,
        **cases_expecting(None, " 2026-03-14", "2026-03-14\n", "2026-3-14"),
    },
    dates.read_storm_time: {
        "19-jan-75 10:55:00": datetime(2075, 1, 19, 10, 55),
        "31-FEB-25 10:55:00": None,
    },
    dates.read_utc_time: {
        **cases_expecting(
            datetime(2026, 3, 14, 14, 30),
            "2026-03-14T09:30:00-05:00",
            "2026-03-14T14:30:00Z",
        ),
        "2999-01-01T00:00:00Z": datetime(2999, 1, 1),
        "2026-03-14T09:30:00": None,
    },
    numbers.read_int: {
        " +007 ": 7,
        "-3": -3,
        **cases_expecting(None, "3.0", "1e3", "5\t", "1234567890123", "٣"),
    },
    numbers.read_money: {
        "$1,234.5": Decimal("1234.50"),
        "-1.005": Decimal("-1.01"),
        **cases_expecting(None, ".5", "5.", "$", "999999999999.999"),
    },
    numbers.read_days: {
        "18 days": 18,
        "1 day": 1,
        "3.9": 3,
        "-2": -2,
        **cases_expecting(None, "10000", "TBD"),
    },
    numbers.read_days_or_weeks: {
        " 3 WKS": 21,
        "2wk": 14,
        "7.9": 7,
        **cases_expecting(None, "wks", "7 days"),
    },
    numbers.read_percentage: {
        **cases_expecting(40, "+40%", "40", "0.4"),
        "0.5%": Decimal("0.5"),
        "1": 1,
        "double": None,
    },
    numbers.read_service_level: {
        **cases_expecting(Decimal("0.930"), "93%", "93", "0.93"),
        "1": 1,
        "0.4999": None,
    },
    numbers.read_damage: {
        "25.00K": 25_000,
        "1.5M": 1_500_000,
        "0.02B": 20_000_000,
        "7": 7,
        "K": None,
    },
    names.name_key: {
        **cases_expecting(
            "TORVANIC DISTRIBUTION CENTER",
            "Tor Dist. Ctr, Inc.",
            "torvanic co co distribution-center",
        ),
        "Seal&Hose LLC": "SEAL AND HOSE",
        "Électrique Torco": "ÉLECTRIQUE TORCO",
        "Inc.": None,
    },
    names.canonical_part_number: {
        **cases_expecting("4K-7305", "4k7305", " 04K 7305", "0-04K-7305"),
        "4127305": "412-7305",
        **cases_expecting(None, "41-7305", "412-7305\n", "000"),
    },
    names.standard_branch_name: {
        " PORT o'dor-EAST store": "Port O'dor-East",
        "st.quen": "St.Quen",
        "Branch": None,
    },
    names.standard_model_name: cases_expecting(
        "TOR K8160", "TorK8160", "K8160", "torvanic K8160", " TOR  K8160 "
    ),
    names.standard_part_description: {
        " oil   fltr assy (superseded)": "OIL FILTER ASSEMBLY",
        " ": None,
    },
    text.read_id: {"b001 ": "B001", " b001": " B001", "  ": None},
    text.read_state: {" aldmere": "AD", "zz": "ZZ", "Nowhere": None},
    text.read_region: {"eastern": "East", " north ": "North", "West": None},
    text.without_formula: {"=1+1": "'=1+1", "-5": "'-5", "a=b": "a=b"},
}


@pytest.mark.parametrize("reader", CASES, ids=lambda reader: reader.__name__)
def test_parser_returns_expected_values(spark, reader):
    assert (
        dict(zip(CASES[reader], apply_column_function(spark, reader, CASES[reader])))
        == CASES[reader]
    )


@pytest.mark.parametrize(
    "reader",
    [dates.read_date, dates.read_timestamp, dates.read_storm_time, dates.read_utc_time],
)
def test_datetime_parsing_is_independent_of_session_time_zone(spark, reader):
    pacific_session = spark.newSession()
    pacific_session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    assert apply_column_function(pacific_session, reader, CASES[reader]) == list(
        CASES[reader].values()
    )


def test_parseable_code_can_be_nonstandard(spark):
    values = ["High ", " High", "critical", "urgent"]
    assert apply_column_function(
        spark, lambda value: text.read_code(value, CRITICALITIES), values
    ) == ["High"] * 3 + [None]
    assert (
        apply_column_function(
            spark, lambda value: text.is_standard(value, CRITICALITIES), values
        )
        == [True] + [False] * 3
    )


def test_month_without_year_resolves_to_current_or_next_occurrence(spark):
    months = apply_column_function(
        spark,
        lambda name: dates.next_named_month(name, lit(DAY)),
        ["march", "FEB", "Marzipan"],
    )
    assert months == [date(2026, 3, 1), date(2027, 2, 1), None]


def test_display_rounds_half_away_from_zero(spark):
    assert apply_column_function(
        spark, display.as_percent, [0.8125, 0.0015, -0.00001], "double"
    ) == ["81.3%", "0.2%", "0.0%"]
    assert apply_column_function(spark, display.as_turns, [2.345], "double") == [
        "2.35x"
    ]
    amounts = [12_350_000.0, 999_500.0, -1_500.0]
    assert apply_column_function(spark, display.as_dollars, amounts, "double") == [
        "$12.4M",
        "$1000K",
        "$-2K",
    ]


def test_thresholds_support_lower_and_higher_is_better(spark):
    values = [0.1, 0.15, 0.2, 0.3, None]
    assert apply_column_function(spark, Limits(0.1, 0.2).status, values, "double") == [
        "Green",
        "Amber",
        "Amber",
        "Red",
        None,
    ]
    assert apply_column_function(
        spark, Limits(0.2, 0.15, True).status, values, "double"
    ) == ["Red", "Amber", "Amber", "Green", None]


def test_normal_approximations_are_within_documented_tolerance(spark):
    z_scores = [z / 4 for z in range(-16, 17)]
    probabilities = [0.0001, 0.3, 0.5, 0.85, 0.97, 0.995, 0.999, 0.9999]
    reference = NormalDist()
    assert apply_column_function(
        spark, statistics.normal_cdf, z_scores, "double"
    ) == pytest.approx([*map(reference.cdf, z_scores)], abs=1e-7)
    quantiles = apply_column_function(
        spark, statistics.normal_quantile, probabilities, "double"
    )
    assert quantiles == pytest.approx(
        [*map(reference.inv_cdf, probabilities)], abs=1e-4
    )


def test_csv_text_round_trip(spark):
    rng = random.Random(1)
    table = [
        ["".join(rng.choices('a ,"\n\rü\\$', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(200)
    ]
    table.append(['"' * 100_000, "x" * 100_000, *"y" * 5_000])
    content = io.StringIO()
    csv.writer(content).writerows(table)
    [records] = apply_column_function(spark, csv_text.csv_records, [content.getvalue()])
    assert apply_column_function(spark, csv_text.csv_fields, records) == table


def test_detects_record_truncated_inside_quoted_field(spark):
    records = {
        'a,"b': True,
        '"a""': True,
        'a,"': True,
        '"a"""': False,
        '5" hose,b': False,
        "a,": False,
    }
    assert apply_column_function(spark, csv_text.ends_inside_quotes, records) == list(
        records.values()
    )


def test_normalizes_headers_to_unique_column_names(spark):
    header = ["Part #", "2nd Count", "_Notes ", "", "Größe", "date", "Date", "DATE"]
    [actual] = apply_column_function(
        spark, csv_text.column_names, [header], "array<string>"
    )
    assert actual == [
        "part",
        "c_2nd_count",
        "notes",
        "c_",
        "gr_e",
        "date",
        "date_2",
        "date_3",
    ]
