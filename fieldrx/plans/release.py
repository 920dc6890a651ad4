"""Rebuild everything the rep app reads, and release it as a whole or not at all.

A build goes to a folder of its own that no reader looks at. The app finds its
tables through the released manifest (layer ``app``, table ``release``), a small
table of names and locations. Publishing a new manifest is the one step that
makes a build visible; a build that leaks personal data never gets one, so the
former release stays in force.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.operators import answers, metrics, quality
from fieldrx.operators.curate import GOLDEN_COLUMNS
from fieldrx.plans import answers as answer_jobs
from fieldrx.plans import governance, quality as quality_jobs
from fieldrx.plans.context import Context, lake_root
from fieldrx.plans.metrics import breakdowns
from fieldrx.sources.layers import Layers

MANIFEST = ("app", "release")

# Tables with names, emails or unredacted notes. They are built and counted with
# the others but stay in the build's trusted layer, outside the manifest.
UNMASKED = ("golden_prescribers", "curate_notes")


def build_tables(ctx: Context) -> dict[str, DataFrame]:
    """Write every table of a release into the build's layers; returns scans of them by name."""
    ctx.stage("golden_full", "tagged_rx", "redacted", "flagship")
    top = metrics.top_product(ctx.clean_rx, *answers.brief_product_window(ctx.as_of))
    scorecard = metrics.territory_scorecard(ctx.clean_rx, ctx.golden, ctx.territories, ctx.windows)
    tables = {
        "golden_prescribers": ctx.golden_full.select(*GOLDEN_COLUMNS),
        "mask_columns": governance.masked_golden(ctx, "field_rep"),
        "curate_prescriptions": ctx.clean_rx,
        "prescription_quarantine": ctx.quarantine,
        "curate_territories": ctx.territories,
        "curate_notes": ctx.notes,
        "redact_note_text": ctx.redacted,
        "build_note_index": ctx.index,
        "data_quality_report": quality_jobs.raw_report(ctx),
        "metric_breakdowns": breakdowns(ctx),
        "prescriber_trend": ctx.trend,
        "territory_scorecard": scorecard,
        "declining_nordic_prescribers_with_notes": ctx.flagship,
        "answer_evidence": answer_jobs.evidence(ctx, ctx.flagship),
        "pre_call_brief": answers.pre_call_brief(ctx.golden_full, ctx.trend, top, scorecard, ctx.latest),
    }
    return {name: ctx.publish(df, "trusted" if name in UNMASKED else "app", name) for name, df in tables.items()}


def release(ctx: Context, lake: Layers) -> DataFrame:
    """Build into ``ctx.lake``, audit, and publish the manifest to ``lake`` if nothing leaks."""
    built = build_tables(ctx)
    leaks = governance.audit(
        ctx, built["mask_columns"], built["declining_nordic_prescribers_with_notes"], built["answer_evidence"])
    clean = leaks.where("leaks > 0").isEmpty()
    if clean:
        rows = [(name, ctx.lake.version_dir("app", name)) for name in built if name not in UNMASKED]
        lake.publish(ctx.spark.createDataFrame(rows, "table_name string, location string").coalesce(1), *MANIFEST)
    return quality.table_row_counts(built).select(
        F.col("tbl").alias("table_name"), "row_count", F.lit(clean).alias("released"))


def released_tables(lake: Layers) -> dict[str, str]:
    """Location of each table of the release in force."""
    return {row["table_name"]: row["location"] for row in lake.read(*MANIFEST).collect()}


def release_rep_app_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every table of the rep app and release them together, unless personal data leaks."""
    root = lake_root(spark, data_dir)
    build = Layers(spark, f"{root}/builds/{uuid.uuid4().hex}")
    return release(Context(spark, data_dir, lake=build), Layers(spark, root))
