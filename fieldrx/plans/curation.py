"""Jobs that standardise, reconcile and curate the raw layer.

Each job takes ``(spark, data_dir)``: the folder holding the raw tables as
``<name>.parquet``. Jobs whose purpose is to maintain a table write it to the
lake under the session's checkpoint folder and return a scan of what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.labels import canonical
from fieldrx.operators import curate, defects, governance, quality
from fieldrx.plans.context import Context
from fieldrx.sources.schemas import RAW_LAYER


def standardize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw label of the five labelled attributes with its canonical value."""
    raw = Context(spark, data_dir).raw
    return defects.label_map({
        "country": [(raw.prescribers, "country")],
        "tier": [(raw.prescribers, "hcp_tier"), (raw.targeting, "hcp_tier")],
        "priority": [(raw.targeting, "priority")],
        "product": [(raw.prescriptions, "product")],
        "region": [(raw.territories, "region"), (raw.field_notes, "region")],
    })


def dedupe_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw master row per prescriber id: earliest onboarding, then latest load."""
    return Context(spark, data_dir).master


def enrich_notes_with_prescriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each note row with the prescriber's display name and specialty, or defaults."""
    ctx = Context(spark, data_dir)
    return curate.enrich_with_defaults(ctx.raw.field_notes, ctx.master)


def tier_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master tier against targeting tier for every id in either source."""
    ctx = Context(spark, data_dir)
    master = ctx.master.select("hcp_id", canonical("hcp_tier", "tier").alias("tier"))
    target = ctx.raw.targeting.select("hcp_id", canonical("hcp_tier", "tier").alias("tier"))
    return defects.source_conflicts(master, target, "hcp_id", "tier", "master", "targeting").select(
        "in_master", "in_targeting", "master_tier", "targeting_tier", "n_prescribers", "agree")


def golden_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The golden master, written to the curated layer."""
    ctx = Context(spark, data_dir)
    return ctx.publish(ctx.golden, "curated", "golden_prescribers")


def trace_golden_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source of each value of the golden master, with the other values its sources gave."""
    raw = Context(spark, data_dir).raw
    return curate.trace_golden_values(raw.prescribers, raw.targeting)


def curate_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean prescriptions to the curated layer, rejects with reasons to quarantine."""
    ctx = Context(spark, data_dir).stage("tagged_rx")
    ctx.publish(ctx.quarantine, "quarantine", "prescriptions")
    return ctx.publish(ctx.clean_rx, "curated", "prescriptions")


def prescription_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected prescriptions, each once, with every reason."""
    return Context(spark, data_dir).quarantine


def curate_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territories with canonical region and impossible penetration nulled and flagged."""
    return Context(spark, data_dir).territories


def curate_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable notes with trusted tier and territory region, written to the curated layer."""
    ctx = Context(spark, data_dir)
    return ctx.publish(ctx.notes, "curated", "notes")


def curate_trusted_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write every trusted table; return the row count of each.

    Raw tables are read with their declared schemas (a mismatch fails the job).
    The golden master is written first and the later steps read it back, which
    cuts the lineage and keeps each table's plan short. Every table is replaced
    by a new committed version, so a rerun is idempotent.
    """
    ctx = Context(spark, data_dir)
    written = {}
    golden = ctx.publish(ctx.golden_full, "curated", "golden_prescribers_full")
    written["golden_prescribers"] = ctx.publish(golden.select(*curate.GOLDEN_COLUMNS), "curated", "golden_prescribers")
    tagged = ctx.publish(ctx.tagged_rx, "work", "tagged_prescriptions")
    written["clean_prescriptions"] = ctx.publish(curate.clean_prescriptions(tagged), "curated", "prescriptions")
    written["quarantined_prescriptions"] = ctx.publish(curate.quarantined_prescriptions(tagged), "quarantine", "prescriptions")
    written["curated_territories"] = ctx.publish(ctx.territories, "curated", "territories")
    notes = ctx.publish(curate.curate_notes(ctx.raw.field_notes, written["golden_prescribers"]), "curated", "notes")
    written["curated_notes"] = notes
    red = governance.redact_text(notes.select("note_id", "hcp_id", "note_date", "note_text"), ctx.lexicon)
    written["redacted_notes"] = ctx.publish(red.select("note_id", "hcp_id", "note_date", "redacted_text"), "curated",
                                            "redacted_notes")
    return quality.table_row_counts(written).select(F.col("tbl").alias("table_name"), "row_count")


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant reproducible defects in the targeting table."""
    rules = [
        defects.DefectRule("priority", "null", 5, None),
        defects.DefectRule("digital_engagement_score", "bad", 3, -1),
        defects.DefectRule("hcp_tier", "bad", 10, "tier1"),
    ]
    return defects.inject_defects(Context(spark, data_dir).raw.targeting, "hcp_id", rules, "targeting", seed=42)


def duplicate_first_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targeting plus an exact copy of each row among the smallest 1% of ids."""
    return defects.duplicate_first_keys(Context(spark, data_dir).raw.targeting, "hcp_id")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each raw table, largest first."""
    raw = Context(spark, data_dir).raw
    return quality.table_row_counts({name: raw.table(name) for name in RAW_LAYER})
