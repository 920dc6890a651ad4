"""Answers to reps' questions that name the source of every statement.

Each question is routed by its wording to figures, to notes or to both. What
the figures show decides which notes are looked up: the notes on the
prescribers who declined, or on the product where it fell behind. Questions
that ask for the same thing share one look-up, and notes are found through
keys ("oralyn", "oralyn in Nordics", a prescriber), so all questions are
answered by a few joins, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldrx.functions.labels import CITY_NAMES, COMPETITOR_NAMES, PRODUCTS, REGIONS, canonical
from fieldrx.functions.text import collapse_ws, strip_ws

FINDINGS = 3
NOTES = 2
WEB = "public (?:news|web)|congress"
NOTE_WORDS = "comment|complaint|colleague|visit|noted|say about|heard|wrote"


def _mention(text: Column, names: list[str], last: bool = False) -> Column:
    """The first or last of the names that the text mentions, in lower case."""
    words = "|".join(sorted((name.lower() for name in names), key=len, reverse=True))
    return F.nullif(F.regexp_extract(text, rf"{'.*' if last else ''}(?<!\p{{L}})({words})(?!\p{{L}})", 1), F.lit(""))


def route_questions(questions: DataFrame) -> DataFrame:
    """``question_id, figures, notes, refusal``: the keys under which figures and notes for each question are found.

    ``figures`` is NULL if none are asked for. ``notes`` is NULL if none are, or
    if they depend on the figures. A question with neither has a refusal, which
    is NULL where it may still be a plain question about one figure.
    """
    text = F.lower(strip_ws(collapse_ws(F.col("question_text"))))
    found = questions.select(
        "question_id", text.alias("text"), _mention(text, PRODUCTS).alias("product"),
        _mention(text, [*PRODUCTS, *COMPETITOR_NAMES], last=True).alias("name"), _mention(text, CITY_NAMES).alias("city"),
        canonical(_mention(text, REGIONS), "region").alias("region"),
        canonical(F.regexp_extract(text, "(tier [0-9]+)", 1), "tier").alias("tier"),
    )
    asks = F.col("text").rlike
    figures = (
        F.when(asks("trending down"), F.concat_ws("|", F.lit("down"), F.concat("tier", F.lit("|"), "region")))
        .when(asks("falling behind"), F.concat(F.lit("behind|"), "product"))
        .when(asks("volume by region and"), F.concat(F.lit("volume|"), "product"))
    )
    figures = F.when(figures != "down", figures)
    notes = F.when(asks(NOTE_WORDS) & ~asks("trending down|falling behind"), F.nullif(F.concat_ws("|", "name", "city"), F.lit("")))
    routed = found.select("question_id", "text", figures.alias("figures"), notes.alias("notes"))
    refusal = F.when(F.col("text").rlike(WEB), "only the public web can tell").when(
        F.col("text").rlike(NOTE_WORDS) & F.col("figures").isNull() & F.col("notes").isNull(), "names nothing that notes can be searched for")
    web = F.coalesce(F.col("text").rlike(WEB), F.lit(False))
    return routed.select("question_id", F.when(~web, F.col("figures")).alias("figures"), F.when(~web, F.col("notes")).alias("notes"),
                         refusal.alias("refusal"))


def find_figures(golden: DataFrame, trend: DataFrame, product_trend: DataFrame) -> DataFrame:
    """``figures, place, statement, source_table, source_id, notes``: what each key of figures shows.

    The prescribers of a tier and region who lost most units, the regions where
    a product fell, and its units in every region, over the last 90 days
    against the 90 before. ``notes`` is the key of the notes that may explain it.
    """
    change = F.concat(F.col("units_recent"), F.lit(" units after "), F.col("units_prior"))
    lost = F.col("units_recent") - F.col("units_prior")
    steepest = Window.partitionBy("figures").orderBy(lost, "source_id")
    down = trend.where("trend = 'down'").join(golden.select("hcp_id", "tier", "region"), "hcp_id").where("tier is not null and region is not null")
    people = down.select(
        F.concat_ws("|", F.lit("down"), "tier", "region").alias("figures"), F.col("hcp_id").alias("source_id"), F.col("hcp_id").alias("notes"),
        F.concat("hcp_id", F.lit(": "), change).alias("statement"), "units_recent", "units_prior")
    regions = product_trend.join(golden.select("hcp_id", "region"), "hcp_id").where("product is not null and region is not null").groupBy(
        "product", "region").agg(F.sum("units_recent").alias("units_recent"), F.sum("units_prior").alias("units_prior"))
    product = F.lower("product")
    places = regions.select(
        product.alias("product"), F.concat_ws("/", "product", "region").alias("source_id"), F.concat_ws("|", product, "region").alias("region_notes"),
        F.concat("product", F.lit(" in "), "region", F.lit(": "), change).alias("statement"), "units_recent", "units_prior")
    common = ["source_id", "statement", "units_recent", "units_prior"]
    behind = places.where(lost < 0).select(F.concat(F.lit("behind|"), "product").alias("figures"), F.col("region_notes").alias("notes"), *common)
    volume = places.select(F.concat(F.lit("volume|"), "product").alias("figures"), F.lit(None).cast("string").alias("notes"), *common)
    found = people.unionByName(behind).withColumn("place", F.row_number().over(steepest)).where(F.col("place") <= FINDINGS)
    listed = volume.withColumn("place", F.row_number().over(Window.partitionBy("figures").orderBy("source_id")))
    return found.unionByName(listed).select("figures", "place", "statement", F.lit("prescriptions").alias("source_table"), "source_id", "notes")


def find_notes(wanted: DataFrame, notes: DataFrame) -> DataFrame:
    """``notes, place, statement, source_table, source_id``: the latest notes under each wanted key.

    ``notes`` has ``note_id, hcp_id, region, note_date, redacted_text`` and the
    names found in the text: ``products, competitors, city``. Keys combine the
    known names with cities or regions, or are among the few prescribers named
    by ``find_figures``, so there are hundreds at most, and they are broadcast.
    """
    names = F.transform(F.concat("products", "competitors"), F.lower)
    city = F.lower("city")
    keys = F.array_compact(F.flatten(F.array(
        names, F.array(city), F.array("hcp_id"),
        F.transform(names, lambda name: F.concat(name, F.lit("|"), city)),
        F.transform(names, lambda name: F.concat(name, F.lit("|"), F.col("region"))),
    )))
    latest = Window.partitionBy("notes").orderBy(F.desc("note_date"), F.desc("note_id"))
    return (
        notes.select("note_id", "note_date", "redacted_text", F.explode(F.array_distinct(keys)).alias("notes"))
        .join(F.broadcast(wanted.select("notes").distinct()), "notes")
        .withColumn("place", F.row_number().over(latest)).where(F.col("place") <= NOTES)
        .select("notes", "place", F.concat(F.lit("“"), strip_ws("redacted_text"), F.lit("”")).alias("statement"),
                F.lit("field_notes").alias("source_table"), F.col("note_id").alias("source_id"))
    )


def state_figures(answers: DataFrame, tables: dict[str, str]) -> DataFrame:
    """Statements from answers to plain questions; ``tables`` names the table behind each measure."""
    table = F.create_map(*[F.lit(x) for pair in tables.items() for x in pair])
    named = F.concat(F.lit(" for "), F.coalesce("member", F.concat(F.lit("unknown "), "dimension")))
    member = F.when(F.col("dimension") == "total", "").otherwise(named)
    value = F.regexp_replace(F.format_number("value", 2), r"\.00$", "")
    request = F.concat(F.col("measure"), F.lit(" by "), F.col("dimension"), member)
    return answers.select(
        "question_id", F.lit(0).alias("place"), F.concat("measure", member, F.lit(": "), value).alias("statement"),
        F.try_element_at(table, F.col("measure")).alias("source_table"), request.alias("source_id"), "refusal")


def compose_answers(routed: DataFrame, figures: DataFrame, notes: DataFrame, plain: DataFrame) -> DataFrame:
    """``question_id, tools, answer, sources, refusal``, one row per question.

    Every statement of ``answer`` ends with its number in ``sources``. ``plain``
    has the statements (``question_id, place, statement, source_table,
    source_id``) and ``refusal`` of plain questions about one figure; they serve
    questions that were routed nowhere. ``figures`` and ``notes`` hold a few
    rows for each of at most some hundred keys, so they are broadcast.
    """
    columns = ["question_id", "tool", "part", "place", "statement", "source_table", "source_id"]
    shown = routed.select("question_id", "figures").join(F.broadcast(figures), "figures")
    numbers = shown.withColumns({"tool": F.lit("metrics"), "part": F.lit(0)})
    explained = shown.where("notes is not null").select("question_id", F.col("place").alias("part"), "notes")
    asked = routed.where("notes is not null").select("question_id", F.lit(1).alias("part"), "notes")
    quotes = explained.unionByName(asked).join(F.broadcast(notes), "notes").withColumn("tool", F.lit("search"))
    elsewhere = routed.where("figures is null and notes is null and refusal is null").select("question_id")
    single = plain.join(elsewhere, "question_id", "left_semi").where("statement is not null").withColumns({"tool": F.lit("metrics"), "part": F.lit(0)})
    statements = numbers.select(*columns).unionByName(quotes.select(*columns)).unionByName(single.select(*columns))
    ordered = F.array_sort(F.collect_set(F.struct("part", "place", "source_table", "source_id", "statement", "tool"))).alias("s")
    answers = statements.groupBy("question_id").agg(ordered)
    cited = F.transform("s", lambda x, i: F.concat(x["statement"], F.lit(" ["), i + 1, F.lit("]")))
    sources = F.transform("s", lambda x: F.concat_ws(" ", x["source_table"], x["source_id"]))
    reasons = plain.where("refusal is not null").groupBy("question_id").agg(F.min("refusal").alias("plain_refusal"))
    routable = F.col("figures").isNotNull() | F.col("notes").isNotNull()
    why = F.coalesce("refusal", F.when(~routable, F.col("plain_refusal")), F.lit("nothing found"))
    return routed.join(answers, "question_id", "left").join(reasons, "question_id", "left").select(
        "question_id", F.array_sort(F.array_distinct(F.transform("s", lambda x: x["tool"]))).alias("tools"),
        F.array_join(cited, "\n").alias("answer"), sources.alias("sources"), F.when(F.col("s").isNull(), why).alias("refusal"))
