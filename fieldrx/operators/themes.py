"""Label visit notes with their main theme from keyword cues.

Each theme has a few cue phrases, matched case-insensitively on word
boundaries. A note's score for a theme is the number of its distinct cues
present; the main theme is the highest-scoring one, ties going to the theme
listed first, and ``other`` when no cue matches. All matching is built-in
regular expressions, evaluated row by row in the JVM with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Visit themes and their cue phrases, in tie-break order.
THEME_CUES: dict[str, list[str]] = {
    "initiation": ["discussed starting", "initiat", "not reaching targets", "lifestyle changes"],
    "device usability": ["injection pen", "dexterity", "device"],
    "head-to-head data": ["comparative", "head-to-head", "persistence data"],
    "competition": ["gaining ground", "taking most new starts", "competitor"],
    "titration": ["dose-switch", "switch schedule", "moving patients from", "titrat"],
    "side effects": ["nausea", "side effect", "stepping up", "tolerab"],
    "formulary": ["formulary"],
    "prior authorisation": ["paperwork", "approvals", "prior auth"],
    "stockout": ["ran out", "stockout", "out of stock", "supply"],
    "cardiovascular outcomes": ["heart outcome", "cardiovascular", "high-risk"],
    "paediatric safety": ["children", "growth disorder", "paediatric", "pediatric"],
    "adherence": ["missed doses", "adherence", "poor injection technique"],
    "real-world evidence": ["real-world", "practice-level"],
    "reimbursement": ["reimbursement", "main barrier"],
}


def _cue(phrase: str) -> str:
    body = "".join(f"\\{c}" if not (c.isalnum() or c == " ") else c for c in phrase).replace(" ", "\\s+")
    return f"(?iu)(?<![\\p{{L}}\\p{{N}}]){body}"


def theme_scores(text: Column) -> Column:
    """Array of ``(neg_score, position, theme, score)`` structs in theme order.

    The negated score and the position come first so that the array's minimum
    is the best theme with the tie-break already applied.
    """
    items = []
    for i, (theme, cues) in enumerate(THEME_CUES.items()):
        score = sum((F.when(text.rlike(_cue(c)), 1).otherwise(0) for c in cues), F.lit(0))
        items.append(F.struct((-score).alias("k"), F.lit(i).alias("i"), F.lit(theme).alias("theme"), score.alias("score")))
    return F.array(*items)


def classify_themes(notes: DataFrame, id_col: str = "note_id", text_col: str = "note_text") -> DataFrame:
    """``main_theme``, every matched theme in order, and the winning score per note."""
    scored = notes.select(id_col, theme_scores(F.col(text_col)).alias("_s"))
    best = F.array_min("_s")
    matched = F.transform(F.filter("_s", lambda s: s["score"] > 0), lambda s: s["theme"])
    return scored.select(
        id_col,
        F.when(best["score"] > 0, best["theme"]).otherwise(F.lit("other")).alias("main_theme"),
        matched.alias("themes"),
        best["score"].cast("int").alias("cue_hits"),
    )


def themes_by_trend(notes: DataFrame, trend: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """What reps noted about prescribers whose volume falls, holds or grows.

    ``notes`` are curated notes and ``trend`` has one row per known prescriber.
    Notes are first counted per prescriber and theme, so a prescriber with very
    many notes is a few rows in the join. ``share`` is the part of a trend's
    noted prescribers that a theme was noted for.
    """
    dated = notes.where(F.col("note_date").between(F.lit(start), F.lit(end)) & F.col("hcp_id").isNotNull())
    best = F.array_min(theme_scores(F.col("note_text")))
    theme = F.when(best["score"] > 0, best["theme"]).otherwise(F.lit("other"))
    latest = F.struct("note_date", "note_id")
    per_prescriber = (
        dated.select("hcp_id", "note_id", "note_date", theme.alias("theme"))
        .groupBy("hcp_id", "theme").agg(F.count("*").alias("notes"), F.max(latest).alias("latest"))
        .groupBy("hcp_id").agg(F.collect_list(F.struct("theme", "notes", "latest")).alias("themes"))
        .join(trend.select("hcp_id", "trend"), "hcp_id")
    )
    # The row with theme NULL counts the prescribers of a trend.
    noted = F.concat(F.array(F.struct(
        F.lit(None).cast("string").alias("theme"), F.lit(0).cast("bigint").alias("notes"),
        F.element_at("themes", 1)["latest"].alias("latest"))), F.col("themes"))
    counts = per_prescriber.select("trend", F.inline(noted)).groupBy("trend", "theme").agg(
        F.count("*").alias("prescribers"), F.sum("notes").alias("notes"), F.max("latest").alias("latest"))
    of_trend = F.max(F.when(F.col("theme").isNull(), F.col("prescribers"))).over(Window.partitionBy("trend"))
    return counts.withColumn("share", F.col("prescribers") / of_trend).where("theme is not null").select(
        "trend", "theme", "prescribers", "notes", "share", F.col("latest.note_id").alias("latest_note_id"))
