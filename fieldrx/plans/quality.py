"""Data-quality jobs: the single checks, the full report, the scorecard and alerts.

The rule set below names every check the field team relies on. The same rule
set runs on the raw layer and on its curated counterpart, so the scorecard
shows, rule by rule, what curation fixed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.dates import AS_OF
from fieldrx.operators import metrics, quality
from fieldrx.operators.quality import Bounds, Events, Reference
from fieldrx.plans.context import Context
from fieldrx.sources.schemas import RAW_LAYER

COMPLETENESS = {
    "prescribers": ["hcp_full_name", "email"],
    "prescriptions": ["hcp_id"],
    "field_notes": ["hcp_id", "note_text"],
    "targeting": ["digital_engagement_score"],
}
UNIQUE_KEYS = {
    "prescribers": "hcp_id",
    "prescriptions": "prescription_id",
    "field_notes": "note_id",
    "targeting": "hcp_id",
    "territories": "territory_id",
}
REFERENCES = [
    Reference("prescriptions", "hcp_id", "prescribers", "hcp_id"),
    Reference("field_notes", "hcp_id", "prescribers", "hcp_id"),
    Reference("targeting", "hcp_id", "prescribers", "hcp_id"),
    Reference("prescribers", "territory_id", "territories", "territory_id"),
]


EVENTS = [
    Events("prescriptions", "prescription_id", "prescription_date"),
    Events("field_notes", "note_id", "note_date", "region"),
]


def range_bounds(as_of: dt.date = AS_OF) -> list[Bounds]:
    return [
        Bounds("prescriptions", "quantity", 1, 60),
        Bounds("prescriptions", "prescription_date", None, as_of),
        Bounds("territories", "market_penetration", 0, 1),
        Bounds("territories", "active_reps", 1, None),
        Bounds("targeting", "digital_engagement_score", 0, 100),
    ]


DOMAINS = [
    ("prescribers", "country", "country"),
    ("prescribers", "hcp_tier", "tier"),
    ("targeting", "hcp_tier", "tier"),
    ("targeting", "priority", "priority"),
    ("prescriptions", "product", "product"),
    ("territories", "region", "region"),
    ("field_notes", "region", "region"),
]


def _raw_tables(ctx: Context) -> dict[str, DataFrame]:
    return {name: ctx.raw.table(name) for name in RAW_LAYER}


def full_report(tables: dict[str, DataFrame], golden: DataFrame, as_of: dt.date = AS_OF,
                parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every rule of the rule set over one set of tables. Fact tables are read once."""
    facts = {e.table for e in EVENTS}
    bounds = range_bounds(as_of)
    people = (parents or tables)["prescribers"]
    parts = [
        quality.single_table_checks(
            tables, {t: cols for t, cols in COMPLETENESS.items() if t not in facts},
            [b for b in bounds if b.table not in facts], [d for d in DOMAINS if d[0] not in facts]),
        quality.check_uniqueness(tables, {t: key for t, key in UNIQUE_KEYS.items() if t not in facts}),
        quality.check_references(tables, [r for r in REFERENCES if r.table not in facts], parents),
        *[
            quality.check_events(
                tables[e.table], e, people, golden, COMPLETENESS.get(e.table, []), [b for b in bounds if b.table == e.table],
                [(c, vocabulary) for t, c, vocabulary in DOMAINS if t == e.table])
            for e in EVENTS
        ],
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in the columns the field team relies on."""
    return quality.check_completeness(_raw_tables(Context(spark, data_dir)), COMPLETENESS)


def check_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus rows per intended key."""
    return quality.check_uniqueness(_raw_tables(Context(spark, data_dir)), UNIQUE_KEYS)


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign keys that point at nothing."""
    return quality.check_references(_raw_tables(Context(spark, data_dir)), REFERENCES)


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside their inclusive bounds."""
    ctx = Context(spark, data_dir)
    return quality.check_ranges(_raw_tables(ctx), range_bounds(ctx.as_of))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown labels and known labels in non-canonical spelling."""
    return quality.check_domains(_raw_tables(Context(spark, data_dir)), DOMAINS)


def check_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events before onboarding and note regions that disagree with the territory."""
    ctx = Context(spark, data_dir)
    return quality.check_consistency(ctx.raw.prescriptions, ctx.raw.field_notes, ctx.golden)


def raw_report(ctx: Context) -> DataFrame:
    return full_report(_raw_tables(ctx), ctx.golden, ctx.as_of)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole rule set on the raw layer, written as this run's results and appended to the history."""
    ctx = Context(spark, data_dir)
    report = ctx.publish(raw_report(ctx), "quality", "results")
    run_id = uuid.uuid4().hex
    history = report.select(F.lit(run_id).alias("run_id"), F.current_timestamp().alias("run_at"), *report.columns)
    history.write.mode("append").parquet(f"{ctx.lake.table_dir('quality', 'history')}")
    return report


def curated_tables(ctx: Context) -> dict[str, DataFrame]:
    """The curated counterpart of each raw table, with raw column names."""
    return {
        "prescribers": ctx.golden.withColumn("hcp_tier", F.col("tier")),
        "prescriptions": ctx.clean_rx,
        "territories": ctx.territories,
        "field_notes": ctx.notes,
        "targeting": ctx.raw.targeting,
    }


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule before and after curation, side by side."""
    ctx = Context(spark, data_dir).stage("golden", "clean_rx", "notes")
    raw = raw_report(ctx)
    cur_tables = curated_tables(ctx)
    cur = full_report(cur_tables, ctx.golden, ctx.as_of, parents=cur_tables)
    keys = ["table_name", "rule", "column_name"]
    r = raw.select(*keys, *[F.col(c).alias(f"raw_{c}") for c in ("checked", "failed", "fail_rate")])
    c = cur.select(*keys, *[F.col(c).alias(f"curated_{c}") for c in ("checked", "failed", "fail_rate")])
    return r.join(c, keys, "left")


def quality_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks whose failure rate exceeds the allowed threshold."""
    ctx = Context(spark, data_dir)
    return quality.quality_breaches(raw_report(ctx), ctx.raw.quality_thresholds)


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a prescriptions-to-master join would add or drop."""
    ctx = Context(spark, data_dir)
    return quality.join_fanout(ctx.raw.prescriptions, ctx.raw.prescribers, "hcp_id", "quantity")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact per-column profile of each raw table."""
    return quality.profile_columns(_raw_tables(Context(spark, data_dir)), exact=True)


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-pass per-column profile with approximate distinct counts."""
    return quality.profile_columns(_raw_tables(Context(spark, data_dir)), exact=False)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late prescription and note rows load, by lag bucket."""
    ctx = Context(spark, data_dir)
    return metrics.late_arrival(ctx.raw.prescriptions, "prescriptions", "prescription_date").unionByName(
        metrics.late_arrival(ctx.raw.field_notes, "field_notes", "note_date"))


def orphan_prescriber_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescriber ids used by prescriptions but missing from the master."""
    return metrics.orphan_prescriber_ids(Context(spark, data_dir).tagged_rx)


def quarantine_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected prescriptions per reason and month."""
    return metrics.quarantine_reason_summary(Context(spark, data_dir).quarantine)
