"""Plain-English questions about figures, turned into requests to the semantic model.

A question is understood when all of it fits the grammar: an opening, a
measure, and in any order a dimension ("by tier", "per month") and filters ("in
Nordics", "for tier 2", "for Oralyn and Semavex"). Anything else is refused
with a reason, never answered in part. All questions are answered together:
the model gives every measure by every dimension within each combination of
filters in one pass per table, and requests are joined to these results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldrx.functions.labels import PRODUCTS, canonical
from fieldrx.functions.text import collapse_ws, strip_ws
from fieldrx.operators.semantic import EVERY, SemanticModel

# What reps call the measures and dimensions of the model. NULL: no table holds it.
MEASURES = {
    "units": "units", "volume": "units", "prescriptions": "rx_count", "scripts": "rx_count", "copay": "copay_total",
    "prescribers": "prescribers", "doctors": "prescribers", "engagement": "engagement", "active reps": "active_reps",
    "addressable patients": "addressable_patients", "market penetration": "penetration", "notes": "notes", "turnover": None,
}
DIMENSIONS = {
    **{d: d for d in ("region", "tier", "specialty", "product", "month", "territory", "priority", "country")}, "city": None,
}
FILTERS = ("region", "tier", "product")
OPENING = r"(?:show|total|what is our|what are our|can i get|give me)"


def _one_of(names) -> str:
    return "|".join(sorted(names, key=len, reverse=True))


def _lookup(names: dict, word: Column) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for k, v in names.items() if v is not None for x in (k, v)]), word)


def metric_requests(questions: DataFrame, model: SemanticModel) -> DataFrame:
    """One row per question: ``measure, dimension, region, tier, products`` and the ``refusal``, NULL if there is an answer.

    Without "by" the dimension is ``total``; a filter that isn't asked for is
    ``EVERY``. Case and white space don't matter. A repeated question is kept.
    """
    products = _one_of(p.lower() for p in PRODUCTS)
    part = rf"(?: (?:by|per) [a-z]+| in [a-z&]+(?: [&a-z]+)*?| for tier [0-9]+| for (?:{products})(?: and (?:{products}))*)"
    form = rf"^{OPENING} ({_one_of(MEASURES)})({part}*)(?:,? please)?[?.!]*$"
    text = F.lower(strip_ws(collapse_ws(F.col("question_text"))))
    phrase, rest = F.regexp_extract(text, form, 1), F.regexp_extract(text, form, 2)

    def asked(pattern: str) -> Column:
        return F.nullif(F.regexp_extract(rest, pattern, 1), F.lit(""))

    found = questions.select(
        "question_id", text.alias("_text"), F.nullif(phrase, F.lit("")).alias("_phrase"),
        asked(r" (?:by|per) ([a-z]+)").alias("_by"),
        asked(r" in ([a-z&]+(?: [&a-z]+)*?)(?= by | per | for | in |$)").alias("_region"),
        asked(r" for tier ([0-9]+)").alias("_tier"),
        asked(rf" for ((?:{products})(?: and (?:{products}))*)").alias("_products"),
        F.size(F.regexp_extract_all(rest, F.lit(r"( by | per )"), 1)).alias("_n_by"),
        F.greatest(*[F.size(F.regexp_extract_all(rest, F.lit(p), 1)) for p in ("( in )", "( for tier )", rf"( for (?:{products}))")]).alias("_n_same"),
    )
    known = found.select(
        "question_id", "_text", "_phrase", "_by", "_n_by", "_n_same", "_region", "_tier", "_products",
        _lookup(MEASURES, F.col("_phrase")).alias("measure"),
        F.when(F.col("_by").isNull(), F.lit("total")).otherwise(_lookup(DIMENSIONS, F.col("_by"))).alias("dimension"),
        F.when(F.col("_region").isNull(), F.lit(EVERY)).otherwise(canonical("_region", "region")).alias("region"),
        F.when(F.col("_tier").isNull(), F.lit(EVERY)).otherwise(canonical(F.concat(F.lit("Tier "), "_tier"), "tier")).alias("tier"),
        F.when(F.col("_products").isNull(), F.array(F.lit(EVERY))).otherwise(
            F.array_distinct(F.transform(F.split("_products", " and "), F.initcap))).alias("products"),
    )
    reach = F.create_map(*[x for m in model.measures for x in (F.lit(m.name), F.array(F.lit("total"), *map(F.lit, model.reachable(m.table))))])
    reached = F.try_element_at(reach, F.col("measure"))
    wanted = F.array_compact(F.array(
        "dimension", *[F.when(F.col(f"_{c}").isNotNull(), F.lit(c)) for c in ("region", "tier")],
        F.when(F.col("_products").isNotNull(), F.lit("product"))))
    beyond = F.array_except(wanted, reached)
    refusal = (
        F.when(F.coalesce(F.col("_text"), F.lit("")) == "", "no question")
        .when(F.col("_phrase").isNull() | (F.col("_n_by") > 1) | (F.col("_n_same") > 1), "not a question about one figure")
        .when(F.col("measure").isNull(), F.concat(F.lit("no table holds "), "_phrase"))
        .when(F.col("dimension").isNull(), F.concat(F.lit("no table holds figures by "), "_by"))
        .when(F.col("region").isNull(), F.concat(F.lit("unknown region "), "_region"))
        .when(F.col("tier").isNull(), F.concat(F.lit("unknown tier "), "_tier"))
        .when(F.size(beyond) > 0, F.concat("_phrase", F.lit(" can't be told apart by "), F.array_join(beyond, " or ")))
    )
    return known.withColumn("refusal", refusal).select("question_id", "measure", "dimension", "region", "tier", "products", "refusal")


def answer_requests(requests: DataFrame, model: SemanticModel) -> DataFrame:
    """``question_id, measure, dimension, region, tier, products, member, value, refusal``: a row per member with a figure.

    A question that is refused has one row without a value, and so has one to
    which no row of the tables belongs. Figures for several products are added up.
    """
    sought = [m.name for m in model.measures if m.name in set(MEASURES.values())]
    figures = model.breakdowns(sought, within=FILTERS)
    same = ["measure", "dimension", "region", "tier", "product"]
    # A request is looked up once, however often it was asked.
    distinct = requests.where("refusal is null").select("measure", "dimension", "region", "tier", "products").distinct()
    found = distinct.withColumn("product", F.explode("products")).join(figures, same).groupBy(
        "measure", "dimension", "region", "tier", "products", "member").agg(F.sum("result").alias("value"))
    return requests.join(found, ["measure", "dimension", "region", "tier", "products"], "left").select(
        "question_id", "measure", "dimension", "region", "tier", "products", "member", "value", "refusal")
