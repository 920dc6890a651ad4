"""Sales metrics over clean prescriptions and the golden master.

Facts are always aggregated to the prescriber (or prescriber and period)
before they meet a dimension, so joins see one row per key and a hub
prescriber with a tenth of all rows is reduced map-side. Windows only run
over such aggregated, bounded results (territories, months, products).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldrx.functions.dates import AS_OF, TrendWindows, month_start, utc_date
from fieldrx.functions.labels import PRIORITY_ORDER, TIER_ORDER, rank_of
from fieldrx.functions.text import strip_ws

def _z(col: Column | str) -> Column:
    """The value as bigint, 0 when NULL."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(col.cast("bigint"), F.lit(0).cast("bigint"))


def trend_label(recent: Column, prior: Column) -> Column:
    return F.when(recent < prior, F.lit("down")).when(recent > prior, F.lit("up")).otherwise(F.lit("flat"))


def pct_change(recent: Column, prior: Column) -> Column:
    return F.when(prior != 0, F.lit(100.0) * (recent - prior).cast("double") / prior.cast("double"))


def window_sums(clean: DataFrame, keys: list[str], windows: TrendWindows) -> DataFrame:
    """Units and prescription counts per key in the recent and prior windows."""
    d = F.col("prescription_date")
    q = F.col("quantity")
    return clean.where(windows.in_either(d)).groupBy(*keys).agg(
        F.sum(F.when(windows.in_recent(d), q)).alias("units_recent"),
        F.sum(F.when(windows.in_prior(d), q)).alias("units_prior"),
        F.count_if(windows.in_recent(d)).alias("rx_recent"),
        F.count_if(windows.in_prior(d)).alias("rx_prior"),
    )


def prescriber_trend(clean: DataFrame, golden: DataFrame, windows: TrendWindows = TrendWindows()) -> DataFrame:
    """Recent against prior units for every golden prescriber (zeros included)."""
    sums = window_sums(clean, ["hcp_id"], windows)
    j = golden.select("hcp_id").join(sums, "hcp_id", "left")
    r, p = _z("units_recent"), _z("units_prior")
    return j.select(
        "hcp_id", r.alias("units_recent"), p.alias("units_prior"),
        _z("rx_recent").alias("rx_recent"), _z("rx_prior").alias("rx_prior"),
        pct_change(r, p).alias("pct_change"), trend_label(r, p).alias("trend"),
    )


def prescriber_product_trend(clean: DataFrame, windows: TrendWindows = TrendWindows()) -> DataFrame:
    """Recent against prior units per prescriber and canonical product."""
    sums = window_sums(clean.where(F.col("product").isNotNull()), ["hcp_id", "product"], windows)
    r, p = _z("units_recent"), _z("units_prior")
    return sums.select("hcp_id", "product", r.alias("units_recent"), p.alias("units_prior"), trend_label(r, p).alias("trend"))


PERIOD_MONTHS = {"month": 1, "quarter": 3}


def volume_by_period(clean: DataFrame, grain: str = "month", by: Sequence[str] = ()) -> DataFrame:
    """Prescriptions, units and copay per month or quarter; empty periods appear with zeros.

    With ``by``, columns of ``clean`` such as the product, each combination that
    occurs has a row per period. NULL is a member of its own. The calendar is generated from the first to the last period with data, and
    the previous period is found with an equi-join on the period (no global window).
    """
    step = PERIOD_MONTHS[grain]
    # One text per member, so that members with NULLs meet in equi-joins too.
    member = F.to_json(F.struct(*by)) if by else F.lit("")
    per = clean.groupBy(F.trunc(F.col("prescription_date"), grain).alias("period_start"), *by).agg(
        F.count(F.lit(1)).alias("rx_count"), F.sum("quantity").alias("units"), F.sum("copay_amount").alias("copay_total"),
    ).withColumn("_member", member)
    first, last = (per.agg(end("period_start")).scalar() for end in (F.min, F.max))
    calendar = per.select(*by, "_member").distinct().select("*", F.explode(F.sequence(first, last, F.expr(f"INTERVAL {step} MONTH"))).alias("period_start"))
    full = calendar.join(per.drop(*by), ["period_start", "_member"], "left").select(
        *by, "_member", "period_start", _z("rx_count").alias("rx_count"), _z("units").alias("units"),
        F.coalesce(F.col("copay_total"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("copay_total"))
    prev = full.select(F.add_months("period_start", step).alias("period_start"), "_member", F.col("units").alias("_prev"))
    j = full.join(prev, ["period_start", "_member"], "left")
    change = F.col("units") - F.col("_prev")
    return j.select(
        *by, "period_start", "rx_count", "units", "copay_total", change.alias("units_change"),
        F.when(F.col("_prev") != 0, F.lit(100.0) * change / F.col("_prev")).alias("units_pct_change"),
    )


def per_prescriber(clean: DataFrame) -> DataFrame:
    return clean.groupBy("hcp_id").agg(F.count(F.lit(1)).alias("rx_count"), F.sum("quantity").alias("units"))


def tier_rollup(clean: DataFrame, golden: DataFrame) -> DataFrame:
    """Volume and prescribers by country and tier with subtotals.

    Each prescriber has one country and tier, so prescribers are counted once
    on the per-prescriber aggregate and subtotals are plain sums: no distinct
    count is needed at any level.
    """
    per = per_prescriber(clean).join(golden.select("hcp_id", "country", "tier"), "hcp_id")
    g = per.rollup("country", "tier").agg(
        F.sum("rx_count").alias("rx_count"), F.sum("units").alias("units"), F.count(F.lit(1)).alias("prescribers"),
        F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return g.select(level.cast("int").alias("level"), "country", "tier", _z("rx_count").alias("rx_count"),
                    _z("units").alias("units"), _z("prescribers").alias("prescribers"))


def territory_scorecard(clean: DataFrame, golden: DataFrame, territories: DataFrame,
                        windows: TrendWindows = TrendWindows()) -> DataFrame:
    """Recent-window standing of every curated territory row."""
    d = F.col("prescription_date")
    per_hcp = clean.where(windows.in_recent(d)).groupBy("hcp_id").agg(F.sum("quantity").alias("_u"))
    per_terr = per_hcp.join(golden.select("hcp_id", "territory_id"), "hcp_id").groupBy("territory_id").agg(
        F.sum("_u").alias("_units"))
    t = territories.join(per_terr, "territory_id", "left")
    units = _z("_units")
    reps = F.col("active_reps")
    upr = F.when(reps.isNotNull() & (reps != 0), units.cast("double") / reps)
    base = t.select("territory_id", "region", "addressable_patients", "market_penetration",
                    units.alias("units"), upr.alias("units_per_rep"),
                    F.try_divide(F.lit(1000.0) * units, F.col("addressable_patients")).alias("units_per_1000_patients"))
    # The scorecard has one row per territory: a fixed-size table, so the
    # per-region windows below stay small.
    rank_w = Window.partitionBy("region", F.col("units_per_rep").isNull()).orderBy(F.desc("units_per_rep"))
    reg_w = Window.partitionBy("region")
    pen = F.col("market_penetration")
    weighted = F.sum(F.when(pen.isNotNull(), pen * F.col("addressable_patients"))).over(reg_w)
    patients = F.sum(F.when(pen.isNotNull(), F.col("addressable_patients"))).over(reg_w)
    return base.select(
        "territory_id", "region", "units", "units_per_rep", "units_per_1000_patients",
        F.when(F.col("units_per_rep").isNotNull(), F.rank().over(rank_w)).cast("int").alias("rank_in_region"),
        F.try_divide(weighted.cast("double"), patients.cast("double")).alias("region_penetration"),
    )


def call_priority(golden: DataFrame, trend: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` prescribers to call per territory, in a total order."""
    c = golden.where(F.col("territory_id").isNotNull()).select(
        "hcp_id", "territory_id", "priority", "tier", "digital_engagement_score").join(
        trend.select("hcp_id", (F.col("units_prior") - F.col("units_recent")).alias("decline")), "hcp_id", "left")
    order = [
        F.coalesce(rank_of("priority", PRIORITY_ORDER), F.lit(len(PRIORITY_ORDER) + 1)),
        F.coalesce(rank_of("tier", TIER_ORDER), F.lit(len(TIER_ORDER) + 1)),
        F.col("decline").desc_nulls_last(),
        F.col("digital_engagement_score").desc_nulls_last(),
        F.col("hcp_id").asc(),
    ]
    w = Window.partitionBy("territory_id").orderBy(*order)
    return c.withColumn("call_rank", F.row_number().over(w)).where(F.col("call_rank") <= k).select(
        "territory_id", F.col("call_rank").cast("int"), "hcp_id", "priority", "tier", F.col("decline").cast("bigint"))


def product_mix_by_region(clean: DataFrame, golden: DataFrame) -> DataFrame:
    """Units per (golden region, product) and the product's share of its region."""
    per = clean.groupBy("hcp_id", "product").agg(F.sum("quantity").alias("_u"), F.count(F.lit(1)).alias("_n"))
    g = per.join(golden.select("hcp_id", "region"), "hcp_id").groupBy("region", "product").agg(
        F.sum("_u").alias("units"), F.sum("_n").alias("rx_count"))
    total = F.sum("units").over(Window.partitionBy("region"))
    return g.select("region", "product", _z("units").alias("units"), _z("rx_count").alias("rx_count"),
                    F.when(total != 0, F.col("units").cast("double") / total).alias("share"))


def top_prescribers_by_units(clean: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` prescribers with most clean units (distributed top-k)."""
    top = per_prescriber(clean).orderBy(F.desc("units"), F.asc("hcp_id")).limit(n)
    w = Window.orderBy(F.desc("units"), F.asc("hcp_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "hcp_id", _z("units").alias("units"),
                      _z("rx_count").alias("rx_count"))


def _log_bucket(v: Column, per_doubling: int = 16) -> Column:
    """Coarse bucket of an integer value, non-decreasing in the value.

    Buckets are log-spaced on each side of zero, so any 64-bit value falls in
    one of at most ``2 * 64 * per_doubling + 1`` buckets, whatever the data size.
    """
    mag = F.floor(F.log2(F.abs(v.cast("double")) + F.lit(1.0)) * F.lit(per_doubling))
    return (F.signum(v) * mag).cast("int")


def _running_counts(hist: DataFrame) -> DataFrame:
    """Add ``below`` and ``above``: how many items sit at values under and over ``x``.

    A two-level prefix sum, so no step orders the whole histogram in one task:
    running counts over the bounded bucket table, then running counts inside
    each bucket, partitioned by bucket.
    """
    hb = hist.withColumn("_b", _log_bucket(F.col("x")))
    per_bucket = hb.groupBy("_b").agg(F.sum("c").alias("_cb"))
    b_asc = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    b_desc = Window.orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_b",
        F.coalesce(F.sum("_cb").over(b_asc), F.lit(0)).alias("_below_b"),
        F.coalesce(F.sum("_cb").over(b_desc), F.lit(0)).alias("_above_b"),
    )
    asc = Window.partitionBy("_b").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    desc = Window.partitionBy("_b").orderBy(F.desc("x")).rowsBetween(Window.unboundedPreceding, -1)
    inner = hb.select(
        "_b", "x", "c",
        F.coalesce(F.sum("c").over(asc), F.lit(0)).alias("_below_in"),
        F.coalesce(F.sum("c").over(desc), F.lit(0)).alias("_above_in"),
    )
    # The bucket table is bounded by construction, so broadcasting it is safe.
    j = inner.join(F.broadcast(offsets), "_b")
    return j.select("x", "c", (F.col("_below_b") + F.col("_below_in")).alias("below"),
                    (F.col("_above_b") + F.col("_above_in")).alias("above"))


def prescriber_concentration(clean: DataFrame) -> DataFrame:
    """Top shares and Gini coefficient of units across prescribers.

    Ranks are not materialised per prescriber. Prescribers are grouped by their
    unit total; with ``c`` prescribers at value ``v`` and ``L`` below it, their
    ranks are ``L+1 .. L+c``, so the Gini sum and the top-m sums follow from
    running counts over the distinct totals, computed as a distributed
    two-level prefix sum.
    """
    x = per_prescriber(clean).select(_z("units").alias("x"))
    hist = x.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    h = _running_counts(hist)
    c, below, above, v = F.col("c"), F.col("below"), F.col("above"), F.col("x")
    # Every row knows the prescriber count, so no scalar subquery re-reads the data.
    n = below + c + above
    rank_sum = c * below + c * (c + 1) / 2
    gini_part = v * (2 * rank_sum - c * (n + 1))

    def top_m(share: float) -> Column:
        m = F.ceil(n * F.lit(share))
        return F.sum(v * F.greatest(F.lit(0), F.least(c, m - above)))

    agg = h.agg(F.coalesce(F.sum(c), F.lit(0)).alias("_n"), F.sum(v * c).alias("_total"), F.max(v).alias("_top"),
                F.sum(gini_part).alias("_g"), top_m(0.01).alias("_t1"), top_m(0.10).alias("_t10"))
    n, total = F.col("_n"), F.col("_total")
    ok = total != 0
    return agg.select(
        n.cast("bigint").alias("n_prescribers"), F.coalesce(total, F.lit(0)).cast("bigint").alias("total_units"),
        F.when(ok, F.col("_top") / total.cast("double")).alias("top1_share"),
        F.when(ok, F.col("_t1") / total.cast("double")).alias("top_1pct_share"),
        F.when(ok, F.col("_t10") / total.cast("double")).alias("top_10pct_share"),
        F.when(ok, F.col("_g") / (n * total.cast("double"))).alias("gini"),
    )


def approx_prescribers_by_month(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct prescribers per month (one pass, no shuffle of ids)."""
    return clean.groupBy(month_start(F.col("prescription_date")).alias("month_start")).agg(
        F.approx_count_distinct("hcp_id", rsd).cast("bigint").alias("approx_prescribers"))


def copay_quantiles_by_product(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate copay percentiles per product (values are actual copays)."""
    rows = clean.where(F.col("product").isNotNull() & F.col("copay_amount").isNotNull())
    q = F.percentile_approx("copay_amount", [0.5, 0.9, 0.99], accuracy)
    g = rows.groupBy("product").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("product", F.col("n").cast("bigint"), *[F.col("_q")[i].cast("double").alias(a)
                                                          for i, a in enumerate(["p50", "p90", "p99"])])


ENGAGEMENT_BANDS = [(0, 19, "0-19"), (20, 39, "20-39"), (40, 59, "40-59"), (60, 79, "60-79"), (80, 100, "80-100")]


def engagement_band(score: Column) -> Column:
    expr = F.when(score.isNull(), F.lit("unknown"))
    for lo, hi, label in ENGAGEMENT_BANDS:
        expr = expr.when(score.between(lo, hi), F.lit(label))
    return expr.otherwise(F.lit("out of range"))


def engagement_vs_volume(golden: DataFrame, trend: DataFrame) -> DataFrame:
    j = golden.select("hcp_id", "digital_engagement_score").join(trend.select("hcp_id", "units_recent"), "hcp_id", "left")
    g = j.groupBy(engagement_band(F.col("digital_engagement_score")).alias("band")).agg(
        F.count(F.lit(1)).alias("prescribers"), F.sum(_z("units_recent")).alias("units_recent"))
    return g.select(
        "band", "prescribers", _z("units_recent").alias("units_recent"),
        (F.col("units_recent") / F.col("prescribers")).alias("avg_units"))


def quarantine_reason_summary(quarantine: DataFrame) -> DataFrame:
    e = quarantine.select(F.explode("reject_reasons").alias("reason"), "prescription_date", "quantity")
    return e.groupBy("reason", month_start(F.col("prescription_date")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("rejected"), _z(F.sum("quantity")).alias("units"))


def orphan_prescriber_ids(tagged: DataFrame) -> DataFrame:
    """Ids referenced by (distinct) prescriptions with no master row."""
    o = tagged.where(F.array_contains("reject_reasons", "orphan_hcp"))
    return o.groupBy(strip_ws("hcp_id").alias("hcp_id")).agg(
        F.count_distinct("prescription_id").alias("rx_count"), _z(F.sum("quantity")).alias("units"),
        F.min("prescription_date").alias("first_date"), F.max("prescription_date").alias("last_date"))


LAG_BUCKETS = [(None, -1, "negative"), (0, 1, "0-1"), (2, 7, "2-7"), (8, 30, "8-30"), (31, 90, "31-90"), (91, None, "over_90")]


def lag_bucket(lag: Column) -> Column:
    expr = None
    for lo, hi, label in LAG_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lag >= lo)
        if hi is not None:
            cond = cond & (lag <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def late_arrival(df: DataFrame, table: str, event_col: str) -> DataFrame:
    lag = F.datediff(utc_date(F.col("loaded_at")), F.col(event_col))
    return df.select(lag.alias("_lag")).where(F.col("_lag").isNotNull()).groupBy(lag_bucket(F.col("_lag")).alias("lag_bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("_lag").cast("int").alias("max_lag_days")).select(
        F.lit(table).alias("table_name"), "lag_bucket", "rows", "max_lag_days")


def note_activity_by_territory(notes: DataFrame, golden: DataFrame, territories: DataFrame) -> DataFrame:
    """Usable notes per territory and month, and notes per active rep."""
    n = notes.select("note_id", "hcp_id", "note_date").join(golden.select("hcp_id", "territory_id"), "hcp_id")
    terr = F.broadcast(territories.select("territory_id", "active_reps"))
    g = n.join(terr, "territory_id").groupBy("territory_id", month_start(F.col("note_date")).alias("month_start")).agg(
        F.count_distinct("note_id").alias("notes"), F.count_distinct("hcp_id").alias("prescribers"),
        F.first("active_reps").alias("_reps"))
    reps = F.col("_reps")
    return g.select("territory_id", "month_start", "notes", "prescribers",
                    F.when(reps.isNotNull() & (reps != 0), F.col("notes") / reps).alias("notes_per_rep"))


def priority_note_coverage(golden: DataFrame, notes: DataFrame, windows: TrendWindows = TrendWindows()) -> DataFrame:
    hp = golden.where((F.col("priority") == "High") & F.col("territory_id").isNotNull()).select("hcp_id", "territory_id")
    recent = notes.where(windows.in_recent(F.col("note_date")) & F.col("hcp_id").isNotNull()).select(
        F.col("hcp_id").alias("_c")).distinct()
    j = hp.join(recent, hp.hcp_id == recent._c, "left")
    g = j.groupBy("territory_id").agg(F.count(F.lit(1)).alias("high_priority"), F.count("_c").alias("covered"))
    return g.select("territory_id", "high_priority", "covered", (F.col("covered") / F.col("high_priority")).alias("coverage"))


def competitor_mentions_by_region(facts: DataFrame, notes: DataFrame) -> DataFrame:
    j = facts.select("note_id", F.explode("competitors").alias("competitor")).join(
        notes.select("note_id", "region", "doc_type", "hcp_id"), "note_id")
    return j.groupBy("region", "doc_type", "competitor").agg(
        F.count_distinct("note_id").alias("notes"), F.count_distinct("hcp_id").alias("prescribers"))


def product_mentions_vs_units(facts: DataFrame, notes: DataFrame, clean: DataFrame) -> DataFrame:
    m = facts.select("note_id", F.explode("products").alias("product")).join(notes.select("note_id", "note_date"), "note_id").groupBy(
        "product", month_start(F.col("note_date")).alias("month_start")).agg(F.count_distinct("note_id").alias("mentions"))
    u = clean.where(F.col("product").isNotNull()).groupBy(
        "product", month_start(F.col("prescription_date")).alias("month_start")).agg(
        F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("rx_count"))
    j = m.join(u, ["product", "month_start"], "full")
    return j.select("product", "month_start", _z("mentions").alias("mentions"), _z("units").alias("units"),
                    _z("rx_count").alias("rx_count"))


def top_product(clean: DataFrame, start: dt.date, end: dt.date = AS_OF) -> DataFrame:
    """Each prescriber's canonical product with most units in [start, end]; ties alphabetical."""
    per = clean.where(F.col("product").isNotNull() & F.col("prescription_date").between(F.lit(start), F.lit(end))).groupBy(
        "hcp_id", "product").agg(F.sum("quantity").alias("_u"))
    best = per.groupBy("hcp_id").agg(F.min(F.struct((-F.col("_u")).alias("k"), F.col("product").alias("p"))).alias("_b"))
    return best.select("hcp_id", F.col("_b.p").alias("top_product"))


def volume_restatements(loaded: DataFrame, golden: DataFrame) -> DataFrame:
    """How each territory's monthly units grew as prescriptions were loaded.

    ``loaded`` holds clean prescriptions with their ``loaded_at``. One row per
    territory, month of prescription and UTC month of loading; ``units_known``
    is the figure as it stood at the end of that month.
    """
    facts = loaded.groupBy("hcp_id", month_start("prescription_date").alias("period_start"),
                           month_start(utc_date(F.col("loaded_at"))).alias("known_month")).agg(
        F.count(F.lit(1)).alias("rx_added"), F.sum("quantity").alias("units_added"))
    added = facts.join(golden.select("hcp_id", "territory_id"), "hcp_id").groupBy(
        "territory_id", "period_start", "known_month").agg(F.sum("rx_added").alias("rx_added"), F.sum("units_added").alias("units_added"))
    period = Window.partitionBy("territory_id", "period_start")
    so_far = period.orderBy("known_month").rowsBetween(Window.unboundedPreceding, 0)
    return added.withColumn("units_known", F.sum("units_added").over(so_far)).withColumn(
        "pct_of_final", F.lit(100.0) * F.col("units_known") / F.sum("units_added").over(period))


def visit_effect(notes: DataFrame, golden: DataFrame, clean: DataFrame, windows: TrendWindows = TrendWindows()) -> DataFrame:
    """Units before and after rep visits against the change among all prescribers of the tier on the same days.

    A visit is a prescriber and a day with a rep's call note, early enough for
    the days after it to be complete. Units are summed by day first, so even
    the busiest prescriber brings one row per day to the join. Peers are
    compared by the tier's total per day, never prescriber by prescriber.
    """
    tier = F.coalesce("tier", F.lit("")).alias("tier")
    visits = notes.where(
        (F.lower(strip_ws("doc_type")) == "rep call note") & ~F.col("orphan_or_missing") & (F.col("note_date") <= F.lit(windows.recent_start))
    ).select("hcp_id", tier, "note_date").distinct()
    daily = clean.groupBy("hcp_id", "prescription_date").agg(F.sum("quantity").alias("units"))
    day, visit = F.col("prescription_date"), F.col("note_date")
    near = day.between(F.date_sub(visit, windows.days), F.date_add(visit, windows.days - 1))
    per_visit = visits.join(daily.withColumnRenamed("hcp_id", "_id"), (F.col("hcp_id") == F.col("_id")) & near, "left").groupBy(
        "hcp_id", "tier", "note_date").agg(
        F.sum(F.when(day < visit, F.col("units"))).alias("before"), F.sum(F.when(day >= visit, F.col("units"))).alias("after"))
    own = per_visit.groupBy("tier").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("hcp_id").alias("prescribers"),
        _z(F.sum("before")).alias("units_before"), _z(F.sum("after")).alias("units_after"))
    members = golden.select("hcp_id", tier)
    tier_days = daily.join(members, "hcp_id").groupBy(F.col("tier").alias("_tier"), "prescription_date").agg(F.sum("units").alias("units"))
    signed = F.col("n_visits") * F.when(day < visit, -F.col("units")).otherwise(F.col("units"))
    peers = visits.groupBy("tier", "note_date").agg(F.count(F.lit(1)).alias("n_visits")).join(
        tier_days, (F.col("tier") == F.col("_tier")) & near).groupBy("tier").agg(F.sum(signed).alias("peer_units"))
    sizes = members.groupBy("tier").agg(F.count(F.lit(1)).alias("n_members"))
    avg_change = (F.col("units_after") - F.col("units_before")) / F.col("visits")
    peer_change = _z("peer_units") / (F.col("n_members") * F.col("visits"))
    return own.join(sizes, "tier").join(peers, "tier", "left").select(
        F.nullif("tier", F.lit("")).alias("tier"), "visits", "prescribers", "units_before", "units_after",
        avg_change.alias("avg_change"), peer_change.alias("peer_change"), (avg_change - peer_change).alias("lift"))
