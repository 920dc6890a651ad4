"""Whole jobs on a raw layer small enough to work out every answer by hand.

All names, emails, notes and grants are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fieldrx.operators import governance as redaction
from fieldrx.operators.metrics import engagement_vs_volume
from fieldrx.plans import curation, metrics, quality
from fieldrx.sources.layers import Layers
from fieldrx.sources.raw import SchemaMismatch, read_table
from fieldrx.sources.schemas import PRESCRIBERS, RAW_SCHEMAS
from fieldrx.streaming import jobs

D = dt.date
LOADED = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
QUARTER = D(2026, 4, 1)

ROWS = {
    "prescribers": [
        ("H1", "Dr. Ann Berg", "ann@clinic.example", "Cardiology", "denmark", "T1", "A", D(2020, 1, 1), LOADED),
        ("H2", "Dr. Bo Lind", None, "Nephrology", "FI", "T2", "1", D(2020, 1, 1), LOADED),
        ("H3", "Vik", "vik@clinic.example", None, "SE", "T1", "B", D(2020, 1, 1), LOADED),
    ],
    "territories": [
        ("T1", "Nordics ", 1000, Decimal("0.500"), 5, QUARTER),
        ("T2", "DACH", 3000, Decimal("0.100"), None, QUARTER),
    ],
    "targeting": [("H1", "HIGH", "Tier 1", 50, True, False), ("H3", "low", "Tier 2", None, None, True)],
    "prescriptions": [
        ("R1", "H1", "Glytrava", D(2026, 2, 1), 10, Decimal("20.00"), LOADED),
        ("R2", "H1", "glytrava", D(2026, 5, 1), 4, Decimal("30.00"), LOADED),
        ("R3", "H2", "Basalin", D(2026, 5, 2), 6, None, LOADED),
        ("R4", "H3", "Oralyn", D(2026, 5, 3), 5, Decimal("40.00"), LOADED),
        ("R5", "H9", "Oralyn", D(2026, 5, 3), 5, Decimal("40.00"), LOADED),
        ("R6", None, "Oralyn", D(2026, 5, 3), -1, Decimal("40.00"), LOADED),
    ],
    "field_notes": [
        ("N1", "Rep Call Note", "H1", "nordics", D(2026, 5, 10), "Dr. Ann Berg: Glytrava is on the formulary, Tirzolo is not.", LOADED),
        ("N2", "Rep Call Note", "H2", "DACH", D(2026, 5, 11), "Patients had nausea on Glytrava.", LOADED),
        ("N3", "Rep Call Note", "H9", "DACH", D(2026, 5, 12), "Glytrava and Vikander.", LOADED),
        ("N4", "Rep Call Note", None, "DACH", D(2026, 5, 13), "Glytrava.", LOADED),
        ("N5", "Rep Call Note", "H1", "DACH", D(2026, 6, 1), "  ", LOADED),
    ],
    "access_grants": [
        (1, "rep_a", "field_rep", "T1", None),
        (2, "rep_all", "medical_affairs", None, None),
        (3, "rep_gone", "field_rep", "T1", LOADED),
    ],
    "note_queries": [
        (1, " REP_A ", "glytrava", None, None, None, LOADED),
        (2, "rep_all", "glytrava", None, None, None, LOADED),
        (3, "rep_gone", "glytrava", None, None, None, LOADED),
    ],
    "quality_thresholds": [
        ("completeness", "prescriptions", "hcp_id", 0.1),
        ("completeness", "prescribers", "email", 0.5),
    ],
}


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("small-world"))
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def test_quality_reports(spark, world):
    breach = _rows(quality.quality_breaches(spark, world))
    assert breach == [("prescriptions", "completeness", "hcp_id", 1, 1 / 6, 0.1)]
    card = {tuple(r)[:3]: tuple(r)[3:] for r in quality.quality_scorecard(spark, world).collect()}
    assert card["prescriptions", "completeness", "hcp_id"] == (6, 1, 1 / 6, 4, 0, 0.0)


def test_trusted_layer_counts(spark, world):
    assert dict(_rows(curation.curate_trusted_layer(spark, world))) == {
        "golden_prescribers": 3, "clean_prescriptions": 4, "quarantined_prescriptions": 2, "curated_territories": 2,
        "curated_notes": 4, "redacted_notes": 4}


def test_breakdowns(spark, world):
    got = {tuple(r)[:3]: r["result"] for r in metrics.metric_breakdowns(spark, world).collect()}
    assert got["units", "total", None] == 25 and got["units", "obesity", None] == 11 and got["units", "month", "2026-05"] == 15
    assert got["copay_total", "product", "Basalin"] == 0 and got["engagement", "tier", "Tier 2"] is None
    assert got["active_reps", "territory", "T2"] is None
    assert got["penetration", "total", None] == pytest.approx((0.5 * 1000 + 0.1 * 3000) / 4000)
    assert ("penetration", "tier", "Tier 1") not in got and ("notes", "product", None) not in got


def test_engagement_outside_its_range_stays_visible(spark):
    golden = spark.createDataFrame([("H1", 120), ("H2", 100), ("H3", None)], "hcp_id string, digital_engagement_score int")
    trend = spark.createDataFrame([("H1", 4), ("H2", 6)], "hcp_id string, units_recent long")
    assert _rows(engagement_vs_volume(golden, trend)) == [("80-100", 1, 6, 6.0), ("out of range", 1, 4, 4.0), ("unknown", 1, 0, 0.0)]


def test_wrong_columns_are_refused(spark, world):
    with pytest.raises(SchemaMismatch):
        read_table(spark, f"{world}/territories.parquet", PRESCRIBERS)


def test_mask_counts_as_a_leak_outside_its_column(spark, world):
    people = spark.read.parquet(f"{world}/prescribers.parquet")
    masked = spark.createDataFrame([("***@clinic.example", "a"), ("b", "***@clinic.example"), ("ann@clinic.example", "c"), (None, "Vikander")],
                                   "email string, other string")
    assert redaction.pii_leaks({"m": masked}, people, {"m": "email"}).first()["leaks"] == 3
    assert redaction.pii_leaks({"m": masked}, people).first()["leaks"] == 4


def test_versions_never_collide_and_a_run_keeps_its_last_two(spark, tmp_path):
    one, other = (Layers(spark, str(tmp_path)) for _ in range(2))
    df = spark.range(1)
    one.publish(df, "l", "t", version=1)
    other.publish(df, "l", "t", version=1)
    assert one.versions("l", "t") == [1] and len(one.superseded("l", "t")) == 1
    for _ in range(3):
        one.publish(df, "l", "t")
    assert one.versions("l", "t") == [1, 3, 4]
    assert other.read("l", "t").count() == 1


def test_next_run_of_a_stream_takes_only_new_files(spark, tmp_path):
    folder = str(tmp_path)
    for name in ("prescribers", "prescriptions"):
        spark.createDataFrame(ROWS[name], RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    assert jobs.stream_curate_prescriptions(spark, folder).count() == 4
    new = [("R7", "H2", "Basalin", D(2026, 5, 4), 6, None, LOADED), ROWS["prescriptions"][0]]
    spark.createDataFrame(new, RAW_SCHEMAS["prescriptions"]).coalesce(1).write.mode("append").parquet(f"{folder}/prescriptions.parquet")
    got = jobs.stream_curate_prescriptions(spark, folder)
    assert _rows(got) == _rows(curation.curate_prescriptions(spark, folder))
    assert len(got.inputFiles()) >= 2
