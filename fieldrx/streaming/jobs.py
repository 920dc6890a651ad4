"""The incremental jobs, each a function of ``(spark, data_dir)``.

Each run streams the raw table found in ``data_dir`` through its job with an
``availableNow`` trigger, so it processes everything that has arrived and
stops, then returns the maintained table. Offsets, state and written tables lie
in one folder per job and data folder, so the next run takes only files that
have arrived since. A file is known by its name: new rows come as new files.
A prescription or note whose id has come before is dropped, whatever its date,
by Spark's own deduplication with its state on disk. A missing id counts as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldrx.functions.text import has_text
from fieldrx.operators import governance
from fieldrx.plans.context import lake_root
from fieldrx.sources.layers import Layers
from fieldrx.sources.raw import RawTables, table_path
from fieldrx.sources.schemas import FIELD_NOTES, PRESCRIBERS, PRESCRIPTIONS
from fieldrx.streaming.master import MasterRefresh
from fieldrx.streaming.note_index import NoteIndexer
from fieldrx.streaming.prescriptions import PrescriptionCurator, QualityMonitor, quality_counts
from fieldrx.streaming.source import read_stream, run_batches


def job_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    """Where a job keeps what it knows about one data folder, from run to run."""
    return f"{lake_root(spark, data_dir)}/streams/{job}"


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def refresh_master_run(spark: SparkSession, data_dir: str, folder: str, max_files: int | None = None) -> MasterRefresh:
    raw = RawTables(spark, data_dir)
    job = MasterRefresh(Layers(spark, folder), raw.targeting, raw.territories)
    stream = read_stream(spark, table_path(data_dir, "prescribers"), PRESCRIBERS, max_files)
    _finish(run_batches(stream, job.handle, f"{folder}/checkpoint"))
    return job


def refresh_curated_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden master maintained by upserting arriving prescriber rows."""
    return refresh_master_run(spark, data_dir, job_folder(spark, data_dir, "refresh_curated_master")).result()


def curate_prescriptions_run(spark: SparkSession, data_dir: str, folder: str, daily_volume: bool = False,
                             max_files: int | None = None) -> PrescriptionCurator:
    raw = RawTables(spark, data_dir)
    job = PrescriptionCurator(Layers(spark, folder), raw.prescribers, daily_volume=daily_volume)
    stream = read_stream(spark, table_path(data_dir, "prescriptions"), PRESCRIPTIONS, max_files)
    _finish(run_batches(stream.dropDuplicates(["prescription_id"]), job.handle, f"{folder}/checkpoint"))
    return job


def stream_curate_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean prescriptions appended as they arrive; rejects go to quarantine."""
    return curate_prescriptions_run(spark, data_dir, job_folder(spark, data_dir, "stream_curate_prescriptions")).clean()


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily clean units by prescription date, late arrivals counted apart."""
    return curate_prescriptions_run(spark, data_dir, job_folder(spark, data_dir, "stream_daily_volume"), daily_volume=True).daily()


def monitor_quality_run(spark: SparkSession, data_dir: str, folder: str, max_files: int | None = None) -> QualityMonitor:
    raw = RawTables(spark, data_dir)
    job = QualityMonitor(Layers(spark, folder))
    counts = quality_counts(read_stream(spark, table_path(data_dir, "prescriptions"), PRESCRIPTIONS, max_files),
                            raw.prescribers)
    _finish(run_batches(counts, job.handle, f"{folder}/checkpoint", output_mode="complete"))
    return job


def monitor_quality_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running failure counts per prescription rule."""
    return monitor_quality_run(spark, data_dir, job_folder(spark, data_dir, "monitor_quality_stream")).result()


def note_index_run(spark: SparkSession, data_dir: str, folder: str, max_files: int | None = None) -> NoteIndexer:
    raw = RawTables(spark, data_dir)
    job = NoteIndexer(Layers(spark, folder), governance.name_lexicon(raw.prescribers))
    stream = read_stream(spark, table_path(data_dir, "field_notes"), FIELD_NOTES, max_files)
    once = stream.where(has_text("note_text")).dropDuplicates(["note_id"])
    _finish(run_batches(once, job.handle, f"{folder}/checkpoint"))
    return job


def incremental_note_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Note postings maintained batch by batch, equal to a full rebuild."""
    return note_index_run(spark, data_dir, job_folder(spark, data_dir, "incremental_note_index")).postings()
