"""Incremental jobs equal their batch counterparts, however rows are batched and across a restart.

Each test lands a raw table as several Parquet files in loaded_at order, runs
the incremental job on the first files, stops, lands the rest and runs again
on the same folder, then compares with the batch job on the whole table.
"""

from __future__ import annotations

import datetime
import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldrx.plans import curation, quality
from fieldrx.sources.layers import Layers
from fieldrx.sources.raw import RawTables
from fieldrx.sources.schemas import RAW_SCHEMAS
from fieldrx.streaming import jobs, master
from fieldrx.streaming.master import MASTER_COLUMNS, MasterRefresh
from tests.compare import spark_rows

PARTS = 4


def _land(src: str, table: str, dest: str, parts: range) -> None:
    """Write the table's rows, sorted by loaded_at, as PARTS files; land only ``parts``."""
    tbl = pq.read_table(os.path.join(src, f"{table}.parquet"))
    tbl = tbl.take(pc.sort_indices(tbl, sort_keys=[("loaded_at", "ascending")]))
    folder = os.path.join(dest, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-tbl.num_rows // PARTS)
    for i in parts:
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(tbl.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


@pytest.fixture()
def landing(sf001):
    dest = tempfile.mkdtemp(prefix="fieldrx-landing-")
    for static in ("targeting", "territories"):
        shutil.copy(os.path.join(sf001, f"{static}.parquet"), os.path.join(dest, f"{static}.parquet"))
    return dest


def _two_runs(run, src, table, landing, folder, static_tables=()):
    for t in static_tables:
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(landing, f"{t}.parquet"))
    _land(src, table, landing, range(0, 2))
    run(landing, folder)
    _land(src, table, landing, range(2, PARTS))
    return run(landing, folder)


def test_refresh_master_equals_golden(spark, sf001, landing):
    folder = tempfile.mkdtemp(prefix="fieldrx-run-")
    job = _two_runs(lambda d, f: jobs.refresh_master_run(spark, d, f, max_files=1), sf001, "prescribers", landing, folder)
    assert len(job.lake.batches(*job.GOLDEN)) == PARTS
    batch = curation.golden_prescribers(spark, sf001).select(*MASTER_COLUMNS)
    assert spark_rows(job.result(), MASTER_COLUMNS) == spark_rows(batch, MASTER_COLUMNS)


def test_stream_curation_equals_batch(spark, sf001, landing):
    folder = tempfile.mkdtemp(prefix="fieldrx-run-")
    job = _two_runs(lambda d, f: jobs.curate_prescriptions_run(spark, d, f, daily_volume=True, max_files=1),
                    sf001, "prescriptions", landing, folder, static_tables=("prescribers",))
    clean = curation.curate_prescriptions(spark, sf001)
    cols = clean.columns
    assert spark_rows(job.clean(), cols) == spark_rows(clean, cols)
    quar = curation.prescription_quarantine(spark, sf001)
    assert spark_rows(job.quarantine(), quar.columns) == spark_rows(quar, quar.columns)
    daily = {r["prescription_date"]: r for r in job.daily().collect()}
    by_day = {}
    for r in clean.collect():
        by_day[r["prescription_date"]] = by_day.get(r["prescription_date"], 0) + r["quantity"]
    assert set(daily) == set(by_day)
    assert all(daily[d]["on_time_units"] + daily[d]["late_units"] == u for d, u in by_day.items())


def test_quality_monitor_equals_batch_counts(spark, sf001, landing):
    folder = tempfile.mkdtemp(prefix="fieldrx-run-")
    job = _two_runs(lambda d, f: jobs.monitor_quality_run(spark, d, f, max_files=1), sf001, "prescriptions", landing, folder,
                    static_tables=("prescribers",))
    got = {r["rule"]: (r["checked"], r["failed"]) for r in job.result().collect()}
    comp = {r["column_name"]: r for r in quality.check_completeness(spark, sf001).collect() if r["table_name"] == "prescriptions"}
    refs = {r["column_name"]: r for r in quality.check_references(spark, sf001).collect() if r["table_name"] == "prescriptions"}
    total = comp["hcp_id"]["checked"]
    assert got["null_hcp"] == (total, comp["hcp_id"]["failed"])
    assert got["orphan_hcp"][0] == total
    assert got["orphan_hcp"][1] <= refs["hcp_id"]["failed"]
    assert got["bad_quantity"][0] == total


def _add_file(spark, folder: str, table: str, rows: list) -> None:
    spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def test_a_repeated_id_is_dropped_after_a_restart_whatever_its_date(spark):
    # Made-up rows: the second run brings known ids with another date, and new ones.
    folder, run = tempfile.mkdtemp(prefix="fieldrx-landing-"), tempfile.mkdtemp(prefix="fieldrx-run-")
    day, loaded = datetime.date(2026, 5, 4), datetime.datetime(2026, 5, 5)
    other_day = datetime.date(2025, 1, 1)
    _add_file(spark, folder, "prescribers", [("H1", "Ann Holm", None, "Cardiology", "DK", "T1", "A", day, loaded)])

    def rx(name: str, date: datetime.date) -> tuple:
        return (name, "H1", "Basalin", date, 5, None, loaded)

    def note(name: str, date: datetime.date, text: str) -> tuple:
        return (name, "Rep Call Note", "H1", "Nordics", date, text, loaded)

    _add_file(spark, folder, "prescriptions", [rx("R1", day), rx("R1", day), rx("R2", day)])
    _add_file(spark, folder, "field_notes", [note("N1", day, "pen"), note("N2", day, " ")])
    jobs.curate_prescriptions_run(spark, folder, f"{run}/rx", daily_volume=True)
    jobs.note_index_run(spark, folder, f"{run}/notes")
    _add_file(spark, folder, "prescriptions", [rx("R1", other_day), rx("R3", other_day)])
    _add_file(spark, folder, "field_notes", [note("N1", other_day, "device"), note("N2", other_day, "device")])
    job = jobs.curate_prescriptions_run(spark, folder, f"{run}/rx", daily_volume=True)
    assert sorted((r["prescription_id"], r["prescription_date"]) for r in job.clean().collect()) == [("R1", day), ("R2", day), ("R3", other_day)]
    assert {r["prescription_date"]: r["on_time_rx"] + r["late_rx"] for r in job.daily().collect()} == {day: 2, other_day: 1}
    index = jobs.note_index_run(spark, folder, f"{run}/notes")
    assert {(r["term"], r["note_id"], r["df"]) for r in index.postings().collect()} == {("pen", "N1", 1), ("device", "N2", 1)}
    state = [name for _, _, names in os.walk(f"{run}/rx/checkpoint/state") for name in names]
    assert any(name.endswith((".zip", ".changelog")) for name in state), "ids are kept in the on-disk state store"


def test_a_batch_rewrites_only_the_buckets_of_its_ids(spark, sf001, monkeypatch):
    monkeypatch.setattr(master, "REWRITE_EVERY", 3)
    raw = RawTables(spark, sf001)
    job = MasterRefresh(Layers(spark, tempfile.mkdtemp(prefix="fieldrx-run-")), raw.targeting, raw.territories)
    people = raw.prescribers
    ids = [r["hcp_id"] for r in people.select("hcp_id").distinct().orderBy("hcp_id").limit(3).collect()]
    job.handle(people.where(~F.col("hcp_id").isin(ids)), 0)
    for batch_id, hcp_id in enumerate(ids, 1):
        job.handle(people.where(F.col("hcp_id") == hcp_id), batch_id)
        job.handle(people.where(F.col("hcp_id") == hcp_id), batch_id)
        for table in (job.STATE, job.GOLDEN):
            written = job.lake.read_appended(*table, first=batch_id, last=batch_id).select("bucket").distinct().count()
            assert written == 1 if batch_id < 3 else written > 100
    batch = curation.golden_prescribers(spark, sf001).select(*MASTER_COLUMNS)
    assert spark_rows(job.result(), MASTER_COLUMNS) == spark_rows(batch, MASTER_COLUMNS)
    job.handle(people.where("hcp_id = 'nobody'"), 4)
    assert job.result().count() == batch.count()
