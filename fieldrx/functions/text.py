"""Text expressions: white space, tokens, personal-data detectors, sentences.

Everything here is a built-in Spark expression (regular expressions run in the
JVM), so note processing stays inside whole-stage codegen with no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space: the ASCII ones plus the Unicode separators
# (non-breaking space included) and the information separators.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regular-expression class body: Java's whitespace property
# plus the four no-break and next-line characters it leaves out. A property
# test is several times faster than a long list of single characters.
WS_CLASS = "\\p{javaWhitespace}\\x{85}\\x{a0}\\x{2007}\\x{202f}"
WS = f"[{WS_CLASS}]"
NOT_WS = f"[^{WS_CLASS}]"

# Tokens: maximal runs of Unicode letters or digits (lower-cased by the caller).
TOKEN = r"[\p{L}\p{N}]+"

# Personal-data detectors.
# email: characters other than white space and @, an @, then dot-joined labels
# of letters, digits or hyphens with at least one dot.
EMAIL = f"[^{WS_CLASS}@]+@[\\p{{L}}\\p{{N}}-]+(?:\\.[\\p{{L}}\\p{{N}}-]+)+"
# phone: a plus, 1 to 3 digits, an optional space, then at least 6 digits.
PHONE = r"\+[0-9]{1,3} ?[0-9]{6,}"
# titled name: dr / prof (any case, optional period), white space, then two or
# more capitalised words separated by spaces or hyphens.
TITLED_NAME = f"(?i:dr|prof)\\.?{WS}+\\p{{Lu}}[\\p{{L}}\\p{{M}}'’]*(?:[ -]+\\p{{Lu}}[\\p{{L}}\\p{{M}}'’]*)+"

DETECTORS: dict[str, str] = {"email": EMAIL, "titled_name": TITLED_NAME, "phone": PHONE}

# A sentence ends at . ! or ? followed by white space; a period right after the
# title words dr or prof does not end one. The split consumes the white space.
SENTENCE_BREAK = f"(?<=[.!?])(?<!(?<![\\p{{L}}\\p{{N}}])(?i:dr|prof)\\.){WS}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (non-breaking space included)."""
    return F.btrim(_col(col), F.lit(WS_CHARS))


def collapse_ws(col: Column | str) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    return F.regexp_replace(strip_ws(col), f"{WS}+", " ")


def has_text(col: Column | str) -> Column:
    """True when the value is non-NULL and holds a character other than white space."""
    col = _col(col)
    return col.isNotNull() & col.rlike(NOT_WS)


def is_blank(col: Column | str) -> Column:
    """True when the value is NULL, empty or only white space."""
    return ~F.coalesce(has_text(col), F.lit(False))


def tokens(col: Column | str) -> Column:
    """Array of lower-cased letter/digit tokens in text order (NULL in, NULL out)."""
    return F.regexp_extract_all(F.lower(_col(col)), F.lit(TOKEN), 0)


def sentences(col: Column | str) -> Column:
    """Array of the sentences of a text, in order, without the white space between them."""
    parts = F.split(_col(col), SENTENCE_BREAK)
    return F.filter(parts, lambda s: s.rlike(NOT_WS))


def full_match(col: Column | str, pattern: str) -> Column:
    """True when the whole trimmed value is one match of ``pattern``."""
    return strip_ws(col).rlike(f"^(?:{pattern})\\z")


def contains_match(col: Column | str, pattern: str) -> Column:
    """True when the value contains a match of ``pattern`` anywhere."""
    return _col(col).rlike(pattern)
