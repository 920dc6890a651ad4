"""Standardising, reconciling and curating the raw tables.

The trusted layer has one golden row per prescriber, clean and quarantined
prescriptions, curated territories and usable notes. All steps are joins,
aggregates and projections; keys are deduplicated with sort-free hash
aggregates (``min`` over a struct) so hot keys are combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldrx.functions.labels import canonical
from fieldrx.functions.text import collapse_ws, has_text, is_blank, strip_ws
from fieldrx.operators.layout import spread_null_key, target_partitions

MIN_QUANTITY, MAX_QUANTITY = 1, 60

GOLDEN_COLUMNS = [
    "hcp_id", "hcp_full_name", "email", "specialty", "country", "country_raw", "territory_id", "region",
    "tier", "tier_source", "tier_conflict", "priority", "digital_engagement_score", "onboarded_date",
]
CLEAN_RX_COLUMNS = ["prescription_id", "hcp_id", "product", "prescription_date", "quantity", "copay_amount"]
REJECT_REASONS = ["null_hcp", "orphan_hcp", "bad_quantity"]


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (ascending).

    Ties on ``order`` are broken on the remaining columns, so the winner does
    not depend on partitioning. Implemented as ``min`` over a struct, which is a
    hash aggregate with map-side combining: no sort, and a hot key is reduced
    on each executor before the shuffle.
    """
    cols = df.columns
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*cols).alias("row"))
    return df.groupBy(*keys).agg(F.min(ordered).alias("_w")).select("_w.row.*")


def dedupe_prescribers(prescribers: DataFrame) -> DataFrame:
    """One raw master row per ``hcp_id``: earliest onboarding date, then latest load."""
    order = [
        F.col("onboarded_date").isNull(), F.col("onboarded_date"),
        F.col("loaded_at").isNull(), -F.unix_micros(F.col("loaded_at")),
    ]
    return keep_first(prescribers, ["hcp_id"], order)


def standardize_master(master: DataFrame) -> DataFrame:
    """Clean the columns of deduplicated master rows (no joins)."""
    country = canonical("country", "country")
    return master.select(
        "hcp_id",
        collapse_ws("hcp_full_name").alias("hcp_full_name"),
        F.lower(strip_ws("email")).alias("email"),
        "specialty",
        country.alias("country"),
        F.when(country.isNull(), F.col("country")).alias("country_raw"),
        F.upper(strip_ws("territory_id")).alias("territory_id"),
        canonical("hcp_tier", "tier").alias("master_tier"),
        "onboarded_date",
    )


def golden_prescribers_full(prescribers: DataFrame, targeting: DataFrame, territories: DataFrame) -> DataFrame:
    """Golden prescriber rows plus helper flags used by downstream reports.

    Tier precedence is targeting, then master. ``in_targeting`` and
    ``territory_known`` record whether the lookups found a row.
    """
    master = standardize_master(dedupe_prescribers(prescribers))
    target = targeting.select(
        F.col("hcp_id").alias("_t_id"),
        canonical("priority", "priority").alias("priority"),
        canonical("hcp_tier", "tier").alias("target_tier"),
        "digital_engagement_score",
    )
    # The territory snapshot is a fixed-size control table (one row per sales
    # territory), so it is broadcast rather than shuffled.
    terr = F.broadcast(
        territories.select(F.col("territory_id").alias("_r_id"), canonical("region", "region").alias("region"))
    )
    joined = (
        master.join(target, master.hcp_id == target._t_id, "left")
        .join(terr, F.col("territory_id") == F.col("_r_id"), "left")
    )
    tier = F.coalesce(F.col("target_tier"), F.col("master_tier"))
    return joined.select(
        "hcp_id", "hcp_full_name", "email", "specialty", "country", "country_raw", "territory_id", "region",
        tier.alias("tier"),
        F.when(F.col("target_tier").isNotNull(), F.lit("targeting"))
        .when(F.col("master_tier").isNotNull(), F.lit("master")).alias("tier_source"),
        F.coalesce(F.col("target_tier") != F.col("master_tier"), F.lit(False)).alias("tier_conflict"),
        "priority", "digital_engagement_score", "onboarded_date",
        F.col("_t_id").isNotNull().alias("in_targeting"),
        F.col("_r_id").isNotNull().alias("territory_known"),
        F.col("master_tier"), F.col("target_tier"),
    )


def golden_prescribers(prescribers: DataFrame, targeting: DataFrame, territories: DataFrame) -> DataFrame:
    """One trusted, standardised row per master prescriber id."""
    return golden_prescribers_full(prescribers, targeting, territories).select(*GOLDEN_COLUMNS)


def trace_golden_values(prescribers: DataFrame, targeting: DataFrame) -> DataFrame:
    """Where each golden attribute came from, and what else the sources said about it.

    One row per master id and attribute. ``raw_value`` is the value as stored in
    the winning row; ``other_values`` are the different standardised values of
    all rows of the id, of which there are at most as many as distinct labels.
    """
    standard = {
        "specialty": ("specialty", F.col("specialty")),
        "country": ("country", canonical("country", "country")),
        "territory_id": ("territory_id", F.upper(strip_ws("territory_id"))),
        "tier": ("hcp_tier", canonical("hcp_tier", "tier")),
    }
    given = prescribers.groupBy(F.col("hcp_id").alias("_g_id")).agg(
        *[F.collect_set(value).alias(f"_all_{name}") for name, (_, value) in standard.items()])
    target = targeting.select(
        F.col("hcp_id").alias("_t_id"),
        F.col("hcp_tier").alias("_raw_tier"), canonical("hcp_tier", "tier").alias("_tier"),
        F.col("priority").alias("_raw_priority"), canonical("priority", "priority").alias("_priority"),
    )
    master = dedupe_prescribers(prescribers)
    rows = master.join(given, master.hcp_id.eqNullSafe(F.col("_g_id"))).join(target, master.hcp_id == F.col("_t_id"), "left")

    def traced(name: str, value: Column, source: Column, raw: Column, given: Column) -> Column:
        others = F.sort_array(F.filter(F.array_distinct(given), lambda v: v.isNotNull() & ~v.eqNullSafe(value)))
        known = value.isNotNull()
        return F.struct(
            F.lit(name).alias("attribute"), value.alias("value"), F.when(known, source).alias("source_table"),
            F.when(known, raw).alias("raw_value"), others.alias("other_values"))

    traces = [
        traced(name, standard[name][1], F.lit("prescribers"), F.col(standard[name][0]), F.col(f"_all_{name}"))
        for name in ("specialty", "country", "territory_id")
    ]
    targeted = F.col("_tier").isNotNull()
    traces.append(traced(
        "tier", F.coalesce("_tier", standard["tier"][1]), F.when(targeted, "targeting").otherwise("master"),
        F.when(targeted, F.col("_raw_tier")).otherwise(F.col("hcp_tier")), F.array_append("_all_tier", F.col("_tier"))))
    traces.append(traced("priority", F.col("_priority"), F.lit("targeting"), F.col("_raw_priority"), F.array("_priority")))
    return rows.select("hcp_id", F.inline(F.array(*traces)))


def master_ids(prescribers: DataFrame) -> DataFrame:
    """Distinct non-NULL master ids, for existence checks."""
    return prescribers.select(F.col("hcp_id").alias("_m_id")).where(F.col("_m_id").isNotNull()).distinct()


def tag_prescriptions(prescriptions: DataFrame, prescribers: DataFrame) -> DataFrame:
    """Distinct prescriptions with their list of reject reasons.

    Rows equal in ``prescription_id`` are copies, so ``distinct`` over the whole
    row keeps one of each; grouping on every column also lets date filters of
    downstream reports reach the Parquet scan. The existence check is a left
    join to the distinct master ids (many-to-one, never fans out); adaptive
    execution broadcasts the id list when it is small and splits the hub
    prescriber's partition when it is not.
    """
    rx = prescriptions.distinct()
    null_hcp = is_blank("hcp_id")
    key = spread_null_key(F.when(~null_hcp, strip_ws("hcp_id")), F.col("prescription_id"))
    ids = master_ids(prescribers)
    joined = rx.join(ids, key == ids._m_id, "left")
    orphan = ~null_hcp & F.col("_m_id").isNull()
    quantity = F.col("quantity")
    bad_quantity = quantity.isNull() | ~quantity.between(MIN_QUANTITY, MAX_QUANTITY)
    reasons = F.array_compact(F.array(
        F.when(null_hcp, F.lit("null_hcp")),
        F.when(orphan, F.lit("orphan_hcp")),
        F.when(bad_quantity, F.lit("bad_quantity")),
    ))
    return joined.select(*prescriptions.columns, reasons.alias("reject_reasons"))


def clean_prescriptions(tagged: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Prescriptions with no reject reason, product mapped to its canonical name."""
    extra = keep or []
    return tagged.where(F.size("reject_reasons") == 0).select(
        "prescription_id", "hcp_id", canonical("product", "product").alias("product"),
        "prescription_date", "quantity", "copay_amount", *extra,
    )


def quarantined_prescriptions(tagged: DataFrame) -> DataFrame:
    """Rejected prescriptions, raw columns unchanged, with every reason."""
    return tagged.where(F.size("reject_reasons") > 0).select(
        "prescription_id", "hcp_id", "product", "prescription_date", "quantity", "copay_amount", "reject_reasons",
    )


def curate_territories(territories: DataFrame) -> DataFrame:
    """Canonical region; impossible penetration nulled and flagged; every row kept."""
    pen = F.col("market_penetration")
    valid = pen.between(F.lit(0).cast("decimal(6,3)"), F.lit(1).cast("decimal(6,3)"))
    return territories.select(
        "territory_id",
        canonical("region", "region").alias("region"),
        "addressable_patients",
        F.when(valid, pen).alias("market_penetration"),
        pen.alias("penetration_raw"),
        (pen.isNotNull() & ~valid).alias("penetration_flag"),
        "active_reps",
        "report_quarter",
    )


def usable_notes(notes: DataFrame) -> DataFrame:
    """Notes with real text, one row per note id (repeated rows are copies).

    Rows are hash-partitioned on ``note_id`` at the session's parallelism:
    the deduplication then needs no further shuffle, and the text work that
    follows (redaction, tokenising) is spread over all cores rather than the
    few partitions a small table would otherwise be coalesced into.
    """
    usable = notes.where(has_text("note_text")).drop("loaded_at")
    return usable.repartition(target_partitions(usable), "note_id").dropDuplicates(["note_id"])


def curate_notes(notes: DataFrame, golden: DataFrame) -> DataFrame:
    """Usable notes with canonical region and the prescriber's trusted tier and region."""
    g = golden.select(F.col("hcp_id").alias("_g_id"), F.col("tier"), F.col("region").alias("territory_region"))
    n = usable_notes(notes)
    joined = n.join(g, spread_null_key(n.hcp_id, n.note_id) == g._g_id, "left")
    return joined.select(
        "note_id", "doc_type", "hcp_id",
        canonical("region", "region").alias("region"),
        "note_date", "note_text",
        F.col("_g_id").isNull().alias("orphan_or_missing"),
        "tier", "territory_region",
    )


def enrich_with_defaults(notes: DataFrame, master: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every note row with the prescriber's display name and specialty, or defaults; ``keep`` names further columns to return.

    ``master`` must hold one row per ``hcp_id`` (see ``dedupe_prescribers``), so
    the left join keeps the input's row count.
    """
    m = master.select(F.col("hcp_id").alias("_m_id"), F.col("hcp_full_name").alias("_name"), F.col("specialty").alias("_spec"))
    joined = notes.join(m, spread_null_key(notes.hcp_id, notes.note_id) == m._m_id, "left")
    named = has_text("_name")
    return joined.select(
        "note_id", "hcp_id",
        F.when(named, strip_ws("_name")).otherwise(F.lit("the HCP")).alias("display_name"),
        F.when(named, F.lower("_spec")).otherwise(F.lit("general practice")).alias("specialty"),
        *keep,
    )
