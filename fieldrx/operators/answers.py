"""Numbers and notes together: the flagship answer, its evidence, the pre-call brief."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrx.functions.dates import AS_OF, TrendWindows
from fieldrx.functions.text import is_blank

FLAGSHIP_COLUMNS = ["hcp_id", "territory_id", "units_recent", "units_prior", "pct_change", "note_rank", "note_id",
                    "note_date"]


def declining_with_notes(golden: DataFrame, trend: DataFrame, latest: DataFrame, tier: str = "Tier 1",
                         region: str = "Nordics", text_col: str = "redacted_text") -> DataFrame:
    """Prescribers of a tier in a territory region whose units trend down, with their latest notes.

    The region is the territory's region. Prescribers without notes keep one
    row with empty note columns. No name or email column is returned.
    """
    sel = golden.where((F.col("tier") == tier) & (F.col("region") == region)).select("hcp_id", "territory_id")
    down = sel.join(trend.where(F.col("trend") == "down").select("hcp_id", "units_recent", "units_prior", "pct_change"),
                    "hcp_id")
    return down.join(latest, "hcp_id", "left").select(*FLAGSHIP_COLUMNS, text_col)


def answer_evidence(flagship: DataFrame, windows: TrendWindows = TrendWindows(), tier: str = "Tier 1",
                    region: str = "Nordics", k: int = 3) -> DataFrame:
    """One row per figure and quote behind the flagship answer, with its source."""
    metric_request = (
        f"prescriber_trend(tier='{tier}', region='{region}', as_of={windows.as_of}, "
        f"recent={windows.recent_start}..{windows.as_of}, prior={windows.prior_start}..{windows.prior_end}, trend='down')"
    )
    per_hcp = flagship.select("hcp_id", "units_recent", "units_prior").distinct()
    metrics = per_hcp.select(
        "hcp_id", F.lit("metrics").alias("tool"), F.lit("prescriptions").alias("source_table"),
        F.col("hcp_id").alias("source_id"),
        F.explode(F.array(
            F.struct(F.lit("units_recent").alias("measure"), F.col("units_recent").cast("bigint").alias("figure")),
            F.struct(F.lit("units_prior").alias("measure"), F.col("units_prior").cast("bigint").alias("figure")),
        )).alias("_m"),
    ).select("hcp_id", "tool", "source_table", "source_id", "_m.measure", "_m.figure",
             F.lit(None).cast("string").alias("quote"), F.lit(metric_request).alias("request"))
    notes = flagship.where(F.col("note_id").isNotNull()).select(
        "hcp_id", F.lit("search").alias("tool"), F.lit("field_notes").alias("source_table"),
        F.col("note_id").alias("source_id"), F.lit(None).cast("string").alias("measure"),
        F.lit(None).cast("bigint").alias("figure"), F.col("redacted_text").alias("quote"),
        F.concat(F.lit(f"latest_notes(k={k}, as_of={windows.as_of}, hcp_id='"), F.col("hcp_id"), F.lit("')")).alias("request"),
    )
    return metrics.unionByName(notes)


def pre_call_brief(golden_full: DataFrame, trend: DataFrame, top_product: DataFrame, scorecard: DataFrame,
                   latest: DataFrame, display_name_cleared: bool = False) -> DataFrame:
    """One row per golden prescriber for the rep app, names masked unless cleared."""
    g = golden_full
    name = F.col("hcp_full_name")
    display = name if display_name_cleared else F.when(name.isNotNull(), F.lit("REDACTED"))
    rank = scorecard.select(F.col("territory_id").alias("_st"), F.col("rank_in_region").alias("territory_rank"))
    first = latest.where(F.col("note_rank") == 1).select(
        F.col("hcp_id").alias("_lh"), F.col("note_id").alias("latest_note_id"), F.col("redacted_text").alias("latest_note_text"))
    j = (g.join(trend.select("hcp_id", "units_recent", "trend"), "hcp_id", "left")
         .join(top_product, "hcp_id", "left")
         .join(F.broadcast(rank), F.col("territory_id") == F.col("_st"), "left")
         .join(first, F.col("hcp_id") == F.col("_lh"), "left"))
    flags = F.array_compact(F.array(
        F.when(F.col("tier_conflict"), F.lit("tier_conflict")),
        F.when(~F.col("in_targeting"), F.lit("no_targeting")),
        F.when(F.col("territory_id").isNull() | ~F.col("territory_known"), F.lit("unknown_territory")),
        F.when(is_blank("hcp_full_name"), F.lit("missing_name")),
        F.when(F.col("country").isNull(), F.lit("unknown_country")),
    ))
    return j.select(
        "hcp_id", display.alias("display_name"), "tier", "region",
        F.coalesce(F.col("units_recent"), F.lit(0).cast("bigint")).alias("units_recent"),
        F.coalesce(F.col("trend"), F.lit("flat")).alias("trend"),
        "top_product", F.col("territory_rank").cast("int"), "latest_note_id", "latest_note_text",
        flags.alias("quality_flags"),
    )


def brief_product_window(as_of: dt.date = AS_OF) -> tuple[dt.date, dt.date]:
    """The twelve months ending at ``as_of`` used for a prescriber's top product."""
    leap_day = (as_of.month, as_of.day) == (2, 29)
    start = dt.date(as_of.year - 1, as_of.month, 28 if leap_day else as_of.day) + dt.timedelta(days=1)
    return start, as_of
