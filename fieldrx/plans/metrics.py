"""Metric jobs over clean prescriptions and the golden master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.operators import metrics
from fieldrx.operators.semantic import Dimension, Join, Measure, SemanticModel, Table
from fieldrx.plans.context import Context


def field_model(ctx: Context) -> SemanticModel:
    """The declared model: facts and notes roll up to prescribers, prescribers to territories.

    Region and territory are the prescriber's for facts, notes and prescribers,
    and the territory's own for territory measures.
    """
    flags = ctx.raw.targeting.select("hcp_id", "high_priority_obesity", "high_priority_diabetes")
    patients = ctx.territories.select("territory_id", F.col("addressable_patients").alias("territory_patients"))
    people = ctx.golden.join(flags, "hcp_id", "left").join(patients, "territory_id", "left")
    return SemanticModel(
        tables=[
            Table("prescribers", people, "hcp_id"),
            Table("prescriptions", ctx.clean_rx, "prescription_id"),
            Table("notes", ctx.notes, "note_id"),
            Table("territories", ctx.territories, "territory_id"),
        ],
        joins=[
            Join("prescriptions", "hcp_id", "prescribers"),
            Join("notes", "hcp_id", "prescribers"),
        ],
        dimensions=[
            Dimension("region", {"prescribers": "region", "territories": "region"}),
            Dimension("territory", {"prescribers": "territory_id", "territories": "territory_id"}),
            *[Dimension(name, {"prescribers": name}) for name in ("country", "tier", "specialty", "priority")],
            Dimension("obesity", {"prescribers": "high_priority_obesity"}),
            Dimension("diabetes", {"prescribers": "high_priority_diabetes"}),
            Dimension("month", {
                "prescriptions": "date_format(prescription_date, 'yyyy-MM')", "notes": "date_format(note_date, 'yyyy-MM')"}),
            Dimension("product", {"prescriptions": "product"}),
        ],
        measures=[
            Measure("rx_count", "prescriptions", default_zero=True),
            Measure("units", "prescriptions", "quantity", default_zero=True),
            Measure("copay_total", "prescriptions", "copay_amount", cast="decimal(20,2)", default_zero=True),
            Measure("prescribers", "prescribers", default_zero=True),
            Measure("engagement", "prescribers", "digital_engagement_score",
                    weight="int(digital_engagement_score is not null)", cast="double"),
            Measure("patients", "prescribers", "territory_patients", once_per="territory_id", default_zero=True),
            Measure("notes", "notes", default_zero=True),
            Measure("addressable_patients", "territories", "addressable_patients"),
            Measure("active_reps", "territories", "active_reps"),
            Measure("penetration", "territories", "market_penetration * addressable_patients",
                    weight="if(market_penetration is null, 0, addressable_patients)", cast="double"),
        ],
    )


def semantic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All measures by golden region and tier, each at its own grain."""
    model = field_model(Context(spark, data_dir).stage("golden"))
    model.validate_keys()
    return model.query(["prescribers", "rx_count", "units", "copay_total", "notes", "patients"], ["region", "tier"])


def breakdowns(ctx: Context) -> DataFrame:
    model = field_model(ctx)
    model.validate_keys()
    return model.breakdowns([m.name for m in model.measures if not m.once_per])


def metric_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measure by every dimension it reaches: volumes, tiers, therapy priorities, territory standing."""
    return breakdowns(Context(spark, data_dir).stage("golden"))


def volume_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume with change from the previous month."""
    return metrics.volume_by_period(Context(spark, data_dir).clean_rx)


def tier_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and prescribers by country and tier with subtotals."""
    ctx = Context(spark, data_dir)
    return metrics.tier_rollup(ctx.clean_rx, ctx.golden)


def territory_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent-window standing of each territory within its region."""
    ctx = Context(spark, data_dir)
    return metrics.territory_scorecard(ctx.clean_rx, ctx.golden, ctx.territories, ctx.windows)


def prescriber_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each golden prescriber's recent against prior units."""
    return Context(spark, data_dir).trend


def call_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five prescribers to call per territory."""
    ctx = Context(spark, data_dir)
    return metrics.call_priority(ctx.golden, ctx.trend, k=5)


def product_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return metrics.product_mix_by_region(ctx.clean_rx, ctx.golden)


def top_prescribers_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_prescribers_by_units(Context(spark, data_dir).clean_rx, 20)


def prescriber_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.prescriber_concentration(Context(spark, data_dir).clean_rx)


def approx_prescribers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_prescribers_by_month(Context(spark, data_dir).clean_rx)


def copay_quantiles_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.copay_quantiles_by_product(Context(spark, data_dir).clean_rx)


def engagement_vs_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return metrics.engagement_vs_volume(ctx.golden, ctx.trend)


def prescriber_product_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return metrics.prescriber_product_trend(ctx.clean_rx, ctx.windows)


def volume_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each territory's monthly volume as it was known at the end of every month in which prescriptions were loaded."""
    ctx = Context(spark, data_dir)
    return metrics.volume_restatements(ctx.loaded_rx, ctx.golden)


def visit_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in units around rep visits against all prescribers of the same tier."""
    ctx = Context(spark, data_dir)
    return metrics.visit_effect(ctx.notes, ctx.golden, ctx.clean_rx, ctx.windows)
