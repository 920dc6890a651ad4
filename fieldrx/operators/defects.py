"""Planting and describing defects: keyed corruption, duplicate keys, label maps, source conflicts."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrx.functions.hashing import draw
from fieldrx.functions.labels import canonical


@dataclass(frozen=True)
class DefectRule:
    """Set ``column`` to ``value`` for ``pct`` percent of keys; ``kind`` names the draw."""

    column: str
    kind: str
    pct: int
    value: object = None


def inject_defects(df: DataFrame, key: str, rules: Sequence[DefectRule], table: str, seed: int = 42) -> DataFrame:
    """Corrupt a reproducible share of values; the first firing rule per column wins.

    A rule fires when ``draw('<table>.<column>.<kind>', key)`` in 1..100 is at
    most ``pct``. Draws depend only on the key, so reruns and other partition
    counts corrupt the same rows.
    """
    updates = {}
    by_col: dict[str, list[DefectRule]] = {}
    for r in rules:
        by_col.setdefault(r.column, []).append(r)
    dtypes = dict((f.name, f.dataType) for f in df.schema.fields)
    for col, col_rules in by_col.items():
        expr = None
        for r in col_rules:
            fires = draw(seed, f"{table}.{r.column}.{r.kind}", F.col(key), 1, 100) <= F.lit(r.pct)
            bad = F.lit(r.value).cast(dtypes[col])
            expr = F.when(fires, bad) if expr is None else expr.when(fires, bad)
        updates[col] = expr.otherwise(F.col(col))
    return df.withColumns(updates).select(*df.columns)


def nth_smallest_key(keys: DataFrame, n: int) -> str | None:
    """The ``n``-th smallest distinct value of column ``k`` (1-based), by code point order.

    A radix selection: each round counts the keys under the current prefix by
    their next character (one small aggregate returning at most one row per
    character) and descends into the bucket holding the n-th key. Rounds are
    bounded by the key length and no round moves keys to the driver or to one task.
    """
    if n <= 0:
        return None
    keys = keys.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        prefix, remaining = "", n
        while True:
            under = keys.where(F.col("k").startswith(F.lit(prefix))) if prefix else keys
            buckets = under.groupBy(F.substring("k", len(prefix) + 1, 1).alias("c")).agg(
                F.count(F.lit(1)).alias("n")).collect()
            if not buckets:
                return None
            for row in sorted(buckets, key=lambda r: r["c"]):
                if row["n"] < remaining:
                    remaining -= row["n"]
                    continue
                if row["c"] == "":
                    return prefix
                prefix += row["c"]
                break
            else:
                return None
    finally:
        keys.unpersist()


def duplicate_first_keys(df: DataFrame, key: str, n: int | None = None) -> DataFrame:
    """Append a copy of every row whose key is among the ``n`` smallest distinct keys.

    ``n`` defaults to ceil(rows / 100). The chosen keys are those at or below
    the n-th smallest key, so the copies are selected by a filter, not a join.
    """
    if n is None:
        n = math.ceil(df.count() / 100)
    keys = df.select(F.col(key).alias("k")).where(F.col("k").isNotNull()).distinct()
    cutoff = nth_smallest_key(keys, n)
    if cutoff is None:
        return df
    return df.unionByName(df.where(F.col(key) <= F.lit(cutoff)))


def label_map(sources: Mapping[str, Sequence[tuple[DataFrame, str]]]) -> DataFrame:
    """Every distinct raw label per attribute with its canonical value and row count.

    ``sources`` maps an attribute (a vocabulary name) to the (table, column)
    pairs that carry it. NULL labels get a row of their own.
    """
    parts = []
    for attribute, cols in sources.items():
        for df, col in cols:
            parts.append(df.select(F.lit(attribute).alias("attribute"), F.col(col).alias("raw_value")))
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    counted = allv.groupBy("attribute", "raw_value").agg(F.count(F.lit(1)).alias("n_rows"))
    exprs = None
    for attribute in sources:
        c = canonical("raw_value", attribute)
        exprs = F.when(F.col("attribute") == attribute, c) if exprs is None else exprs.when(F.col("attribute") == attribute, c)
    return counted.select("attribute", "raw_value", exprs.alias("canonical"), exprs.isNotNull().alias("known"), "n_rows")


def source_conflicts(left: DataFrame, right: DataFrame, key: str, attr: str, left_name: str, right_name: str) -> DataFrame:
    """Agreement matrix of one attribute across two sources keyed by ``key``.

    Each side must already hold one row per key with a standardised ``attr``.
    Keys present on one side only are kept (full outer match).
    """
    lft = left.select(F.col(key).alias("_lk"), F.col(attr).alias(f"{left_name}_{attr}"))
    rgt = right.select(F.col(key).alias("_rk"), F.col(attr).alias(f"{right_name}_{attr}"))
    j = lft.join(rgt, lft._lk == rgt._rk, "full")
    lv, rv = F.col(f"{left_name}_{attr}"), F.col(f"{right_name}_{attr}")
    g = j.groupBy(
        F.col("_lk").isNotNull().alias(f"in_{left_name}"), F.col("_rk").isNotNull().alias(f"in_{right_name}"), lv, rv,
    ).agg(F.count(F.lit(1)).alias("n_prescribers"))
    return g.withColumn("agree", F.coalesce(lv == rv, F.lit(False)))
