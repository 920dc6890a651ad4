"""Column profiles, approximate aggregates and personal-data detectors against direct computations."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldrx.plans import curation, metrics, quality
from fieldrx.sources.schemas import RAW_LAYER

EMAIL = r"[^\s@]+@(?:[^\W_]|-)+(?:\.(?:[^\W_]|-)+)+"
TITLED = r"(?:[Dd][Rr]|[Pp][Rr][Oo][Ff])\.?\s+[^\W\d_][\w'’]*(?:[ -]+[^\W\d_][\w'’]*)+"
PHONE = r"\+[0-9]{1,3} ?[0-9]{6,}"


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, (dt.date, decimal.Decimal, int, str)):
        return str(v)
    return str(v)


@pytest.mark.parametrize("exact", [True, False])
def test_profile_matches_arrow(spark, sf001, exact):
    job = quality.profile_columns if exact else quality.profile_columns_approx
    got = {(r["table_name"], r["column_name"]): r for r in job(spark, sf001).collect()}
    for table in RAW_LAYER:
        data = pq.read_table(os.path.join(sf001, f"{table}.parquet")).to_pylist()
        for col in data[0]:
            values = [row[col] for row in data]
            present = [v for v in values if v is not None]
            r = got[(table, col)]
            assert r["n_rows"] == len(values)
            assert r["n_nulls"] == len(values) - len(present)
            distinct = len(set(present))
            if exact:
                assert r["n_distinct"] == distinct
            else:
                assert abs(r["approx_distinct"] - distinct) <= max(1, 0.15 * distinct)
            assert r["min_value"] == _text(min(present)) if present else r["min_value"] is None
            assert r["max_value"] == _text(max(present)) if present else r["max_value"] is None


def test_approx_prescribers_within_bounds(spark, sf001):
    clean = curation.curate_prescriptions(spark, sf001)
    truth = {r["m"]: r["n"] for r in clean.groupBy(F.trunc("prescription_date", "month").alias("m")).agg(
        F.count_distinct("hcp_id").alias("n")).collect()}
    got = {r["month_start"]: r["approx_prescribers"] for r in metrics.approx_prescribers_by_month(spark, sf001).collect()}
    assert set(got) == set(truth)
    errors = [abs(got[m] - truth[m]) / truth[m] for m in truth]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_copay_quantiles_are_actual_values_near_rank(spark, sf001):
    clean = curation.curate_prescriptions(spark, sf001).where("product IS NOT NULL AND copay_amount IS NOT NULL").collect()
    by_product = {}
    for r in clean:
        by_product.setdefault(r["product"], []).append(float(r["copay_amount"]))
    for r in metrics.copay_quantiles_by_product(spark, sf001).collect():
        values = sorted(by_product[r["product"]])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= max(1, math.ceil(0.01 * n))
