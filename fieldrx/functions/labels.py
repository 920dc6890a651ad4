"""Label vocabularies and the expressions that map raw labels to canonical ones.

Raw labels are trimmed of white space and lower-cased, then looked up in a map
literal, so the lookup stays a JVM expression inside whole-stage codegen. A
label that is not in the vocabulary (empty included) maps to NULL and the raw
value stays available to the caller.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldrx.functions.text import strip_ws

# Country spellings seen in the prescriber master, by ISO code.
COUNTRY = {
    "denmark": "DK", "dk": "DK", "danmark": "DK",
    "sweden": "SE", "se": "SE", "sverige": "SE",
    "norway": "NO", "no": "NO", "norge": "NO",
    "finland": "FI", "fi": "FI", "suomi": "FI",
}

# Tier spellings: letter grades, "tier N" with and without a space, bare digits.
TIER = {
    "a": "Tier 1", "tier 1": "Tier 1", "tier1": "Tier 1", "1": "Tier 1",
    "b": "Tier 2", "tier 2": "Tier 2", "tier2": "Tier 2", "2": "Tier 2",
    "c": "Tier 3", "tier 3": "Tier 3", "tier3": "Tier 3", "3": "Tier 3",
}

# Call priority, including the abbreviation "med".
PRIORITY = {"high": "High", "medium": "Medium", "med": "Medium", "low": "Low"}

# Products of the portfolio; Somavita is only ever discussed in notes.
PRODUCTS = ["Glytrava", "Semavex", "Oralyn", "Lirafit", "Basalin", "Rapidose", "Degluron", "Somavita"]
PRODUCT = {name.lower(): name for name in PRODUCTS}

# Competitor products named in visit notes, with the generic mention last.
COMPETITOR_NAMES = ["Tirzolo", "Zephrane", "Dulacet", "a biosimilar"]

# Cities that visit notes mention.
CITY_NAMES = ["Nordby", "Vesterhavn", "Kalmstad", "Fjellvik", "Sundholm", "Ravnsborg", "Ekeby", "Storåsen",
              "Lahtinen", "Havsö"]

# Sales regions of the territory snapshot and of the notes.
REGIONS = ["Nordics", "DACH", "Benelux", "Iberia", "UK & Ireland"]
REGION = {name.lower(): name for name in REGIONS}

VOCABULARIES: dict[str, dict[str, str]] = {
    "country": COUNTRY,
    "tier": TIER,
    "priority": PRIORITY,
    "product": PRODUCT,
    "region": REGION,
}

# Canonical sort order of tiers and priorities (best first), for rankings.
TIER_ORDER = ["Tier 1", "Tier 2", "Tier 3"]
PRIORITY_ORDER = ["High", "Medium", "Low"]


def normalize_label(col: Column | str) -> Column:
    """Trim white space and lower-case a raw label."""
    return F.lower(strip_ws(col))


def canonical(col: Column | str, vocabulary: dict[str, str] | str) -> Column:
    """Canonical value of a raw label, NULL when unknown or NULL."""
    vocab = VOCABULARIES[vocabulary] if isinstance(vocabulary, str) else vocabulary
    lookup = F.create_map(*[F.lit(x) for pair in sorted(vocab.items()) for x in pair])
    return F.try_element_at(lookup, normalize_label(col))


def rank_of(col: Column | str, order: list[str]) -> Column:
    """Position of a canonical value in ``order`` (1-based), NULL when absent."""
    col = F.col(col) if isinstance(col, str) else col
    expr = F.lit(None).cast("int")
    for position, value in reversed(list(enumerate(order, start=1))):
        expr = F.when(col == F.lit(value), F.lit(position)).otherwise(expr)
    return expr
