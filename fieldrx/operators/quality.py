"""Data-quality checks with one shared result shape.

Every check returns ``(table_name, rule, column_name, checked, failed,
fail_rate)`` so results union into one report. Checks that compare tables
aggregate the large side by key *before* joining (map-side combining), so a
hot key such as a hospital hub prescriber becomes one row per partition rather
than a skewed join partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldrx.functions.dates import utc_text
from fieldrx.functions.labels import canonical
from fieldrx.functions.text import is_blank, strip_ws

RESULT_COLUMNS = ["table_name", "rule", "column_name", "checked", "failed", "fail_rate"]
TASK_ENTRIES = 500_000


def fail_rate(checked: Column, failed: Column) -> Column:
    return F.when(checked > 0, failed.cast("double") / checked.cast("double"))


def _result(table: str, rule: str, column: str, checked: Column, failed: Column) -> Column:
    checked = F.coalesce(checked.cast("bigint"), F.lit(0).cast("bigint"))
    failed = F.coalesce(failed.cast("bigint"), F.lit(0).cast("bigint"))
    return F.struct(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
        checked.alias("checked"), failed.alias("failed"), fail_rate(checked, failed).alias("fail_rate"),
    )


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _agg_rows(df: DataFrame, aggs: list[Column], rows: list[Column]) -> DataFrame:
    """Run ``aggs`` in one pass over ``df`` and unpivot ``rows`` built on them."""
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


# --------------------------------------------------------------------------
# Single-table checks
# --------------------------------------------------------------------------
def _completeness_parts(df: DataFrame, table: str, cols: Sequence[str], tag: str) -> tuple[list, list]:
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    aggs, rows = [F.count(F.lit(1)).alias(f"{tag}_n")], []
    for i, c in enumerate(cols):
        missing = is_blank(c) if isinstance(types[c], T.StringType) else F.col(c).isNull()
        aggs.append(F.count_if(missing).alias(f"{tag}_f{i}"))
        rows.append(_result(table, "completeness", c, F.col(f"{tag}_n"), F.col(f"{tag}_f{i}")))
    return aggs, rows


def check_completeness(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """NULL values, and for strings empty or white-space-only values."""
    return _union([_agg_rows(tables[t], *_completeness_parts(tables[t], t, cols, "_m")) for t, cols in columns.items()])


def check_uniqueness(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """Surplus rows per key: non-NULL rows minus distinct non-NULL keys."""
    parts = []
    for table, key in keys.items():
        per_key = tables[table].where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        checked = F.sum("_n")
        parts.append(_agg_rows(per_key, [checked.alias("_c"), F.count(F.lit(1)).alias("_d")],
                               [_result(table, "uniqueness", key, F.col("_c"), F.col("_c") - F.col("_d"))]))
    return _union(parts)


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``table.column`` must match ``parent_table.parent_column``."""

    table: str
    column: str
    parent_table: str
    parent_column: str


def check_references(tables: Mapping[str, DataFrame], refs: Sequence[Reference],
                     parents: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Non-NULL keys that match no parent row (exact comparison).

    The child is counted per key value first, then joined to the distinct
    parent keys, so the join sees one row per key, not one per fact.
    """
    parents = parents or tables
    parts = []
    for r in refs:
        child = tables[r.table].where(F.col(r.column).isNotNull()).groupBy(F.col(r.column).alias("_k")).agg(
            F.count(F.lit(1)).alias("_n"))
        parent = parents[r.parent_table].select(F.col(r.parent_column).alias("_p")).where(F.col("_p").isNotNull()).distinct()
        joined = child.join(parent, child._k == parent._p, "left")
        parts.append(_agg_rows(joined, [F.sum("_n").alias("_c"), F.sum(F.when(F.col("_p").isNull(), F.col("_n"))).alias("_f")],
                               [_result(r.table, "references", r.column, F.col("_c"), F.col("_f"))]))
    return _union(parts)


@dataclass(frozen=True)
class Bounds:
    """Inclusive bounds for a column; either end may be open (None)."""

    table: str
    column: str
    lo: object = None
    hi: object = None


def _range_parts(table: str, bs: Sequence[Bounds], tag: str) -> tuple[list, list]:
    aggs, rows = [], []
    for i, b in enumerate(bs):
        c = F.col(b.column)
        outside = F.lit(False)
        if b.lo is not None:
            outside = outside | (c < F.lit(b.lo))
        if b.hi is not None:
            outside = outside | (c > F.lit(b.hi))
        aggs += [F.count(c).alias(f"{tag}_c{i}"), F.count_if(c.isNotNull() & outside).alias(f"{tag}_f{i}")]
        rows.append(_result(table, "ranges", b.column, F.col(f"{tag}_c{i}"), F.col(f"{tag}_f{i}")))
    return aggs, rows


def _domain_parts(table: str, cols: Sequence[tuple[str, str]], tag: str) -> tuple[list, list]:
    aggs, rows = [], []
    for i, (c, vocab) in enumerate(cols):
        value, canon = F.col(c), canonical(c, vocab)
        aggs += [
            F.count(value).alias(f"{tag}_c{i}"),
            F.count_if(value.isNotNull() & canon.isNull()).alias(f"{tag}_u{i}"),
            F.count_if(canon.isNotNull() & (canon != value)).alias(f"{tag}_v{i}"),
        ]
        rows.append(_result(table, "domains", c, F.col(f"{tag}_c{i}"), F.col(f"{tag}_u{i}")))
        rows.append(_result(table, "variants", c, F.col(f"{tag}_c{i}"), F.col(f"{tag}_v{i}")))
    return aggs, rows


def _by_table(items, key):
    grouped: dict = {}
    for item in items:
        grouped.setdefault(key(item), []).append(item)
    return grouped


def check_ranges(tables: Mapping[str, DataFrame], bounds: Sequence[Bounds]) -> DataFrame:
    """Non-NULL values outside inclusive bounds; NULLs are neither checked nor failed."""
    return _union([_agg_rows(tables[t], *_range_parts(t, bs, "_r"))
                   for t, bs in _by_table(bounds, lambda b: b.table).items()])


def check_domains(tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Per labelled column: unknown labels (rule ``domains``) and known labels
    not in canonical spelling (rule ``variants``). ``columns`` holds
    ``(table, column, vocabulary)``."""
    return _union([_agg_rows(tables[t], *_domain_parts(t, [(c, v) for _, c, v in cols], "_d"))
                   for t, cols in _by_table(columns, lambda x: x[0]).items()])


def single_table_checks(tables: Mapping[str, DataFrame], completeness: Mapping[str, Sequence[str]],
                        bounds: Sequence[Bounds], domains: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Completeness, range and domain rules of every table, in one scan and one aggregate per table.

    The rows equal those of ``check_completeness``, ``check_ranges`` and
    ``check_domains``; fusing them means each table is read once however many
    single-table rules it has.
    """
    range_by = _by_table(bounds, lambda b: b.table)
    domain_by = _by_table(domains, lambda x: x[0])
    parts = []
    for t in sorted(set(completeness) | set(range_by) | set(domain_by)):
        aggs, rows = [], []
        for got in (
            _completeness_parts(tables[t], t, completeness[t], "_m") if t in completeness else ([], []),
            _range_parts(t, range_by.get(t, []), "_r"),
            _domain_parts(t, [(c, v) for _, c, v in domain_by.get(t, [])], "_d"),
        ):
            aggs += got[0]
            rows += got[1]
        parts.append(_agg_rows(tables[t], aggs, rows))
    return _union(parts)


def check_consistency(prescriptions: DataFrame, notes: DataFrame, golden: DataFrame) -> DataFrame:
    """Cross-table contradictions against the golden master.

    Events dated before the prescriber's onboarding, and note regions that
    differ from the prescriber's territory region. Rows whose prescriber has no
    golden row are not checked. Facts are counted per (prescriber, value) first.
    """
    g = golden.select(F.col("hcp_id").alias("_g"), "onboarded_date", F.col("region").alias("_g_region"))

    def before_onboarding(df: DataFrame, table: str, date_col: str) -> DataFrame:
        counted = df.where(F.col("hcp_id").isNotNull()).groupBy("hcp_id", date_col).agg(F.count(F.lit(1)).alias("_n"))
        joined = counted.join(g, counted.hcp_id == g._g, "inner")
        failed = F.sum(F.when(F.col(date_col) < F.col("onboarded_date"), F.col("_n")))
        return _agg_rows(joined, [F.sum("_n").alias("_c"), failed.alias("_f")],
                         [_result(table, "consistency", date_col, F.col("_c"), F.col("_f"))])

    region = canonical("region", "region")
    counted = notes.where(F.col("hcp_id").isNotNull() & region.isNotNull()).groupBy(
        "hcp_id", region.alias("_n_region")).agg(F.count(F.lit(1)).alias("_n"))
    joined = counted.join(g.where(F.col("_g_region").isNotNull()), counted.hcp_id == g._g, "inner")
    region_rows = _agg_rows(
        joined,
        [F.sum("_n").alias("_c"), F.sum(F.when(F.col("_n_region") != F.col("_g_region"), F.col("_n"))).alias("_f")],
        [_result("field_notes", "consistency", "region", F.col("_c"), F.col("_f"))],
    )
    return _union([
        before_onboarding(prescriptions, "prescriptions", "prescription_date"),
        before_onboarding(notes, "field_notes", "note_date"),
        region_rows,
    ])


@dataclass(frozen=True)
class Events:
    """A fact table: rows with a unique ``key``, a prescriber, a date and perhaps the region they name."""

    table: str
    key: str
    date_col: str
    region_col: str | None = None
    person_col: str = "hcp_id"


def _broken_rules(df: DataFrame, completeness: Sequence[str], bounds: Sequence[Bounds],
                  domains: Sequence[tuple[str, str]]) -> dict[str, Column]:
    """What can be wrong with a single row, by name."""
    types = {f.name: f.dataType for f in df.schema.fields}
    found = {f"missing {c}": is_blank(c) if isinstance(types[c], T.StringType) else F.col(c).isNull() for c in completeness}
    for b in bounds:
        low, high = (F.col(b.column) < F.lit(b.lo), F.col(b.column) > F.lit(b.hi))
        found[f"null {b.column}"] = F.col(b.column).isNull()
        found[f"outside {b.column}"] = F.coalesce(low, F.lit(False)) | F.coalesce(high, F.lit(False))
    for c, vocabulary in domains:
        canon = canonical(c, vocabulary)
        found[f"null {c}"] = F.col(c).isNull()
        found[f"unknown {c}"] = F.col(c).isNotNull() & canon.isNull()
        found[f"variant {c}"] = canon != F.col(c)
    return found


def check_events(df: DataFrame, events: Events, parents: DataFrame, golden: DataFrame, completeness: Sequence[str] = (),
                 bounds: Sequence[Bounds] = (), domains: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Every rule of a fact table from one scan; the rows equal those of the single checks.

    Each fact becomes two short entries: its id, and its prescriber with date,
    region and one bit per rule that the fact breaks. Few entries are equal, so
    they are shuffled first and then counted; a task that counted a whole part
    of a file would hold nearly all its entries at once. The rows are counted
    beforehand, so that a task gets about ``TASK_ENTRIES`` entries however large
    the table is. The counts alone tell all results once the prescribers' master
    data is joined to them; the hint keeps Spark from sorting them for that.
    ``parents`` holds the known prescriber ids and ``golden`` their trusted rows.
    """
    region = canonical(events.region_col, "region") if events.region_col else F.lit(None).cast("string")
    broken = _broken_rules(df, completeness, bounds, domains)
    bits = reduce(add, [F.when(wrong, F.lit(1 << i)).otherwise(F.lit(0)) for i, wrong in enumerate(broken.values())], F.lit(0))
    keyed = df.select(F.col(events.key).alias("_key"), F.col(events.person_col).alias("_person"), F.col(events.date_col).alias("_day"),
                      region.alias("_label"), bits.alias("_broken"))
    names = ["is_row", "key", "day", "label", "broken"]
    entries = keyed.select(F.expr("stack(2, true, _key, null, null, 0, false, _person, _day, _label, _broken)").alias(*names))
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-2 * df.count() // TASK_ENTRIES))
    summary = entries.repartition(tasks, *names).groupBy(*names).agg(F.count(F.lit(1)).alias("n"))
    ids = parents.select(F.col("hcp_id").alias("_id")).where("_id is not null").distinct().withColumn("_parent", F.lit(True))
    trusted = golden.select(F.col("hcp_id").alias("_id"), "onboarded_date", F.col("region").alias("_region"), F.lit(True).alias("_golden"))
    people = ids.join(trusted, "_id", "full")
    joined = summary.join(people.hint("shuffle_hash"), ~F.col("is_row") & (F.col("key") == F.col("_id")), "left")

    known = F.col("key").isNotNull()
    row, person, in_golden = F.col("is_row"), ~F.col("is_row") & known, F.col("_golden")
    both_regions = in_golden & F.col("label").isNotNull() & F.col("_region").isNotNull()
    counts = {
        "rows": row, "ids": row & known, "persons": person, "orphans": person & F.col("_parent").isNull(), "trusted": person & in_golden,
        "early": person & in_golden & (F.col("day") < F.col("onboarded_date")), "regions": person & both_regions,
        "strays": person & both_regions & (F.col("label") != F.col("_region")),
        **{name: F.col("broken").bitwiseAND(1 << i) != 0 for i, name in enumerate(broken)},
    }
    sums = [F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0)).alias(name) for name, when in counts.items()]
    sums.append(F.count_if(row & known).alias("distinct ids"))

    def result(rule: str, column: str, checked: Column, failed: Column) -> Column:
        return _result(events.table, rule, column, checked, failed)

    def filled(column: str) -> Column:
        return F.col("rows") - F.col(f"null {column}")

    results = [result("completeness", c, F.col("rows"), F.col(f"missing {c}")) for c in completeness]
    results += [result("ranges", b.column, filled(b.column), F.col(f"outside {b.column}")) for b in bounds]
    for c, _ in domains:
        results += [result("domains", c, filled(c), F.col(f"unknown {c}")), result("variants", c, filled(c), F.col(f"variant {c}"))]
    results += [
        result("uniqueness", events.key, F.col("ids"), F.col("ids") - F.col("distinct ids")),
        result("references", events.person_col, F.col("persons"), F.col("orphans")),
        result("consistency", events.date_col, F.col("trusted"), F.col("early")),
    ]
    if events.region_col:
        results.append(result("consistency", events.region_col, F.col("regions"), F.col("strays")))
    return _agg_rows(joined, sums, results)


# --------------------------------------------------------------------------
# Profiles and counts
# --------------------------------------------------------------------------
def _as_text(col: str, dtype: T.DataType) -> Column:
    c = F.col(col)
    if isinstance(dtype, T.TimestampType):
        return utc_text(c)
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def distinct_counts(df: DataFrame) -> DataFrame:
    """``(column_name, n_distinct)``: exact distinct non-NULL values of every column.

    Each row is unpivoted once into ``(column, value as text)`` pairs (the text
    form is one-to-one for these types); partial aggregation collapses repeats
    on each executor, so only distinct pairs cross the network.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"))
        for f in df.schema.fields
    ]))
    values = df.select(pairs.alias("_p")).select("_p.*").where(F.col("value").isNotNull())
    return values.distinct().groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_distinct"))


def _sketchable(c: Column, dtype: T.DataType) -> Column:
    """Sketches accept strings, integers and binary; other types are sketched by their text form."""
    if isinstance(dtype, (T.StringType, T.IntegerType, T.LongType, T.BinaryType)):
        return c
    return c.cast("string")


def profile_columns(tables: Mapping[str, DataFrame], exact: bool = True, lg_config_k: int = 12) -> DataFrame:
    """Rows, NULLs, distinct values, minimum and maximum of every column.

    Minimum and maximum are taken in the column's own order and then written
    as text, in one pass per table. ``exact`` distinct counts come from
    ``distinct_counts``; otherwise an HLL sketch with 2^lg_config_k buckets
    (about 1.6% relative error at the default) is built in the same single
    pass (``approx_distinct``). The sketch is one binary buffer per column, so
    many columns do not widen the aggregation buffer.
    """
    parts = []
    for table, df in tables.items():
        aggs, rows = [F.count(F.lit(1)).alias("_n")], []
        for i, f in enumerate(df.schema.fields):
            c = F.col(f.name)
            aggs += [F.count(c).alias(f"_c{i}"), F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
            if not exact:
                aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(c, f.dataType), lg_config_k)).alias(f"_d{i}"))
            fields = [
                F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"),
                F.col("_n").cast("bigint").alias("n_rows"), (F.col("_n") - F.col(f"_c{i}")).cast("bigint").alias("n_nulls"),
                _as_text(f"_lo{i}", f.dataType).alias("min_value"), _as_text(f"_hi{i}", f.dataType).alias("max_value"),
            ]
            if not exact:
                fields.append(F.coalesce(F.col(f"_d{i}").cast("bigint"), F.lit(0).cast("bigint")).alias("approx_distinct"))
            rows.append(F.struct(*fields))
        part = _agg_rows(df, aggs, rows)
        if exact:
            counts = distinct_counts(df)
            part = part.join(counts, "column_name", "left").withColumn(
                "n_distinct", F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint"))
        dname = "n_distinct" if exact else "approx_distinct"
        parts.append(part.select("table_name", "column_name", "n_rows", "n_nulls", dname, "min_value", "max_value"))
    return _union(parts)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(tbl, row_count)`` for every table, largest first."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("tbl"), "row_count")
             for name, df in tables.items()]
    return _union(parts).orderBy(F.desc("row_count"), "tbl")


def join_fanout(fact: DataFrame, dim: DataFrame, key: str, measure: str) -> DataFrame:
    """Rows and measure a fact-to-dimension inner join would add or drop.

    Both sides are aggregated by key first; the join then pairs one fact row
    per key with one dimension count per key, so nothing is multiplied out.
    """
    f = fact.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_rows"), F.sum(measure).alias("_units"))
    d = dim.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_d")).agg(F.count(F.lit(1)).alias("_m"))
    j = f.join(d, f._k == d._d, "left")
    matched = F.col("_d").isNotNull()
    units = F.coalesce(F.col("_units"), F.lit(0))
    z = F.lit(0).cast("bigint")
    out = j.agg(
        F.sum("_rows").alias("fact_rows"),
        F.sum(units).alias("fact_units"),
        F.sum(F.when(matched, F.col("_rows") * F.col("_m"))).alias("joined_rows"),
        F.sum(F.when(matched, units * F.col("_m"))).alias("joined_units"),
        F.sum(F.when(~matched, F.col("_rows"))).alias("dropped_rows"),
        F.sum(F.when(~matched, units)).alias("dropped_units"),
        F.sum(F.when(matched, F.col("_rows") * (F.col("_m") - 1))).alias("added_rows"),
        F.sum(F.when(matched, units * (F.col("_m") - 1))).alias("added_units"),
    )
    return out.select(*[F.coalesce(F.col(c).cast("bigint"), z).alias(c) for c in out.columns])


def quality_breaches(results: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Results whose failure rate is above the smallest matching threshold.

    Thresholds are a small control table (one row per monitored check), so the
    aggregated limits are broadcast to the results.
    """
    def norm(c: str) -> Column:
        return F.lower(strip_ws(c))

    limits = thresholds.where(F.col("max_fail_rate").isNotNull()).groupBy(
        norm("rule").alias("_r"), norm("table_name").alias("_t"), norm("column_name").alias("_c")
    ).agg(F.min("max_fail_rate").alias("max_fail_rate"))
    cond = (norm("rule") == F.col("_r")) & (norm("table_name") == F.col("_t")) & (norm("column_name") == F.col("_c"))
    return results.join(F.broadcast(limits), cond, "inner").where(
        F.col("fail_rate").isNotNull() & (F.col("fail_rate") > F.col("max_fail_rate"))
    ).select("table_name", "rule", "column_name", "failed", "fail_rate", "max_fail_rate")
