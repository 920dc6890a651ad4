"""Filters and breakdowns of metric requests, against results computed by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from fieldrx.operators.metrics import volume_by_period

D = dt.date


@pytest.fixture(scope="module")
def facts(spark):
    return spark.createDataFrame(
        [
            (1, "A", "Basalin", D(2026, 1, 5), 10), (2, "A", "Basalin", D(2026, 2, 5), 20), (3, "B", "Oralyn", D(2026, 2, 6), 40),
            (4, "C", None, D(2026, 3, 1), 80), (5, "gone", "Oralyn", D(2026, 3, 1), 160),
        ],
        "id int, person string, product string, prescription_date date, quantity int",
    )


def test_monthly_volume_by_product_fills_gaps(facts):
    rows = volume_by_period(facts.selectExpr("*", "cast(1 as decimal(10,2)) copay_amount"), by=["product"]).collect()
    assert {(r["product"], r["period_start"].month): (r["units"], r["units_change"]) for r in rows} == {
        ("Basalin", 1): (10, None), ("Basalin", 2): (20, 10), ("Basalin", 3): (0, -20),
        ("Oralyn", 1): (0, None), ("Oralyn", 2): (40, 40), ("Oralyn", 3): (160, 120),
        (None, 1): (0, None), (None, 2): (0, 0), (None, 3): (80, 80),
    }
