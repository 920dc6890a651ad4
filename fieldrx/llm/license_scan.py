"""Find license statements with ordered signature rules.

Only texts with a license keyword are looked at, and only the passages around
the keywords. Line breaks, indents and comment signs count as one space, so a
name may be wrapped. Each signature with a keyword in the passage is matched. When
detections overlap, one that lies inside another of higher priority is dropped:
"GNU Lesser General Public License" isn't also a GPL notice.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.llm.tables import read

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
IN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# Phrases that always count, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# License families: label, keywords of which one must occur, name as a pattern, versions in use.
FAMILIES = [
    ("agpl", "affero|agpl", r"(?:gnu )?affero general public licen[cs]e|agpl", "1 2 3"),
    ("apache", "apache", r"apache(?: software)?(?: licen[cs]e)?", "1.0 1.1 2.0"),
    ("artistic", "artistic", r"artistic licen[cs]e", "1.0 2.0"),
    ("boost", "boost|bsl", r"boost software licen[cs]e|bsl", "1.0"),
    ("bsd", "bsd", r"(?:new |modified |simplified )?bsd(?: licen[cs]e)?", "0 1 2 3 4"),
    ("cc-by", "cc|creative", r"(?:cc|creative commons)[ -](?:by|attribution)", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc", "nc", r"cc[ -]by[ -]nc(?![ -](?:nd|sa))", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-nd", "nd", r"cc[ -]by[ -]nc[ -]nd", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-sa", "sa", r"cc[ -]by[ -]nc[ -]sa", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nd", "nd", r"cc[ -]by[ -]nd", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-sa", "sa", r"cc[ -]by[ -]sa", "1.0 2.0 2.5 3.0 4.0"),
    ("cc0", "cc0|zero", r"cc0|creative commons zero", "1.0"),
    ("cddl", "cddl|development", r"cddl|common development and distribution licen[cs]e", "1.0 1.1"),
    ("epl", "eclipse|epl", r"eclipse public licen[cs]e|epl", "1.0 2.0"),
    ("eupl", "european|eupl", r"european union public licen[cs]e|eupl", "1.0 1.1 1.2"),
    ("gfdl", "documentation|gfdl", r"(?:gnu )?free documentation licen[cs]e|gfdl", "1.1 1.2 1.3"),
    ("gpl", "gpl", r"(?:gnu )?gpl", "1 2 3"),
    ("gpl", "general public", r"(?:gnu )?(?<!lesser |library |affero )general public licen[cs]e", "1 2 3"),
    ("isc", "isc", r"isc licen[cs]e", ""),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", "2 2.1 3"),
    ("lgpl", "lesser", r"(?:gnu )?(?:lesser|library) general public licen[cs]e", "2 2.1 3"),
    ("mit", "mit|expat", r"mit licen[cs]e|expat licen[cs]e", ""),
    ("mpl", "mozilla|mpl", r"mozilla public licen[cs]e|mpl", "1.0 1.1 2.0"),
    ("ms-pl", "microsoft|ms-pl", r"microsoft public licen[cs]e|ms-pl", ""),
    ("odbl", "database|odbl", r"open (?:data commons open )?database licen[cs]e|odbl", "1.0"),
    ("ofl", "font", r"(?:sil )?open font licen[cs]e", "1.0 1.1"),
    ("psf", "python|psf", r"python software foundation licen[cs]e|psf licen[cs]e", "2"),
    ("public-domain", "public domain", r"public domain", ""),
    ("reserved", "rights reserved", r"(?:all|some) rights reserved", ""),
    ("unlicense", "unlicense", r"(?:the )?unlicense", ""),
    ("wtfpl", "wtfpl", r"wtfpl", "1 2"),
    ("zlib", "zlib", r"zlib(?:/libpng)? licen[cs]e", ""),
]

# Start of each family's SPDX identifiers, where it isn't the label itself.
SPDX_IDS = {
    "boost": "bsl", "bsd": "0?bsd", "cc-by": "cc-by(?!-n|-sa)", "cc-by-nc": "cc-by-nc(?!-nd|-sa)", "psf": "psf|python",
    "public-domain": None, "reserved": None,
}
# An identifier in a tag, after any others of the same expression. Java looks behind only over groups written one by one.
OTHERS = r"(?:[a-z0-9.+:()-]{1,60} (?:or|and|with) )?" * 9
TAG = rf"(?={{id}})(?<=spdx-license-identifier: ?{OTHERS}\({{0,3}})(?:{{id}})"

# Statement forms, surest first: name, pattern around the license name, confidence.
FORMS = [
    ("tag", TAG, 1.0),
    ("grant", r"(?:licen[cs]ed|released|distributed|available|published|covered) (?:under|by)(?: the)?(?: terms of the)? (?:{name})(?:[,;]? ?(?:version |v\.? ?|-)?{version})?", 0.95),
    ("versioned", r"(?:{name})[,;]? ?(?:version |v\.? ?|-)?{version}", 0.9),
    ("name", r"(?:{name})", 0.7),
]

# MPL and EPL have other meanings too, so alone they need a version or "under" to count.
KEYWORDS = [
    "licen[cs]", "rights reserved", "public domain", "spdx", "creative commons",
    "(?<![a-z0-9])(?:cc[ -]by|cc0|[al]?gpl|cddl|eupl|gfdl|ms-pl|odbl|wtfpl)",
    r"(?<![a-z0-9])[em]pl[,-]? ?(?:version |v\.? ?)?[0-9]", "under (?:the )?(?:terms of the )?[em]pl(?![a-z0-9])",
]
PLAIN_KEYWORDS = [
    "licens", "licenc", "reserved", "domain", "spdx", "cc", "gpl", "creative", "cddl", "epl", "eupl", "gfdl", "mpl", "ms-pl", "odbl", "wtfpl",
]

# White space with the comment signs that end one line and begin the next.
SIGNS = r"""/*#;%!|<>"'.\\-"""
NEXT_LINE = rf"\v[\h\v{SIGNS}]*+(?:(?:dnl|rem)\h++)?"
SPACE = rf"[\h*#]++(?:[{SIGNS}]*+\h*+{NEXT_LINE})?|{NEXT_LINE}"
# Pieces of a text that end with a word, but not where the rest of a name would change its label.
BLOCK = r"(?s).{1,120}(?![a-z0-9]| general public|[ -](?:nc|nd|sa)(?![a-z0-9]))|[a-z0-9]++|."


class Signature(NamedTuple):
    label: str
    keywords: list[str]
    pattern: str
    priority: int
    confidence: float


def signatures() -> list[Signature]:
    """One rule per family, version and statement form, in order of priority."""
    rules = []
    for form, (kind, around, confidence) in enumerate(FORMS):
        for label, keyword, name, versions in FAMILIES:
            keywords = keyword.split("|")
            if kind == "tag":
                if (spdx := SPDX_IDS.get(label, label)) is not None:
                    rules.append(Signature(label, ["spdx"], f"{around.replace('{id}', spdx)}(?![a-z0-9])", form, confidence))
                continue
            for version in versions.split() if kind != "name" else [""]:
                number = version.replace(".", r"\.") + r"(?![0-9])"
                pattern = around.replace("{name}", name).replace("{version}", number)
                rules.append(Signature(label, keywords, f"(?<![a-z0-9]){pattern}(?![a-z0-9])", form, confidence))
            if kind == "grant" and not versions:
                pattern = around.replace("{name}", name).partition("(?:[")[0]
                rules.append(Signature(label, keywords, f"(?<![a-z0-9]){pattern}(?![a-z0-9])", form, confidence))
    return rules


def phrase_pattern(phrases: list[str]) -> str:
    """The words of any phrase in a row, with whatever is no word between them."""
    choices = "|".join(GAP.join(phrase.split()) for phrase in phrases)
    return f"(?i)(?<!{IN_WORD})(?:{choices})(?!{IN_WORD})"


def _passages(blocks: Column) -> Column:
    """Each block between its neighbours, if they hold a keyword, so that a statement across two blocks is seen whole."""
    def around(block: Column, i: Column) -> Column:
        before, after = F.coalesce(F.get(blocks, i - 1), F.lit("")), F.coalesce(F.get(blocks, i + 1), F.lit(""))
        return F.concat(before, block, after)

    return F.filter(F.transform(blocks, around), lambda passage: F.rlike(passage, F.lit("|".join(KEYWORDS))))


def _detections(passage: Column, rules: Column) -> Column:
    """First place of each signature in a passage, without those inside a surer or longer one."""
    def place(rule: Column) -> Column:
        has_keyword = F.exists(rule["keywords"], lambda keyword: F.contains(passage, keyword))
        begin = F.when(has_keyword, F.regexp_instr(passage, rule["pattern"])).otherwise(0)
        return F.struct(
            begin.alias("begin"), rule["pattern"].alias("pattern"), rule["label"].alias("label"),
            rule["priority"].alias("priority"), rule["confidence"].alias("confidence"),
        )

    def measured(hit: Column) -> Column:
        end = hit["begin"] + F.char_length(F.regexp_substr(passage, hit["pattern"]))
        return F.struct(hit["begin"].alias("begin"), end.alias("end"), hit["label"].alias("label"),
                        hit["priority"].alias("priority"), hit["confidence"].alias("confidence"))

    def covers(other: Column, hit: Column) -> Column:
        around = (other["begin"] <= hit["begin"]) & (other["end"] >= hit["end"]) & (other["label"] != hit["label"])
        longer = (other["end"] - other["begin"]) > (hit["end"] - hit["begin"])
        return around & (longer | (other["priority"] < hit["priority"]))

    found = F.transform(F.filter(F.transform(rules, place), lambda hit: hit["begin"] > 0), measured)
    alone = F.transform(F.array(found), lambda hits: F.filter(hits, lambda hit: ~F.exists(hits, lambda other: covers(other, hit))))
    return F.flatten(alone)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License statements of every document, one row each, without a shuffle.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels``
    for the fixed phrases (places counted in words from 0, null without one);
    ``detections``: label, priority and confidence of each signature found;
    ``labels``: all distinct labels, sorted; ``score``: the surest detection, 0
    without any. A null text counts as empty.
    """
    rules = F.array(*[
        F.struct(*[F.lit(value).alias(name) for name, value in zip(Signature._fields, rule, strict=True)]) for rule in signatures()
    ])
    any_phrase = phrase_pattern(list(PHRASES))
    text = F.col("text")
    has_phrase = F.lit(False)
    for phrase in PHRASES:
        has_phrase = has_phrase | F.contains("lowered", F.lit(phrase.split()[-1])) & F.contains("lowered", F.lit(phrase.split()[0]))
    has_keyword = F.lit(False)
    for keyword in PLAIN_KEYWORDS:
        has_keyword = has_keyword | F.contains("lowered", F.lit(keyword))
    spaced = F.regexp_replace("lowered", F.lit(SPACE), F.lit(" "))
    before_last = F.regexp_extract("text", rf"(?s)^(.*)(?:{any_phrase})", 1)
    words = lambda column: F.regexp_count(column, F.lit(WORD)).cast("long")
    gated = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("lowered", F.lower("text"))
    counted = gated.select(
        "doc_id",
        words(text).alias("n_words"),
        *[F.when(has_phrase, F.regexp_count(text, F.lit(phrase_pattern([p])))).otherwise(0).cast("long").alias(f"n_{i}") for i, p in enumerate(PHRASES)],
        F.when(has_phrase, words(F.substr(text, F.lit(1), F.regexp_instr(text, F.lit(any_phrase)) - 1))).alias("first_word"),
        F.when(has_phrase, words(before_last)).alias("last_word"),
        F.when(has_keyword, F.regexp_extract_all(spaced, F.lit(BLOCK), F.lit(0))).alias("blocks"),
    )
    n_base = sum((F.col(f"n_{i}") for i in range(len(PHRASES))), F.lit(0))
    base = F.array_compact(F.array(*[F.when(F.col(f"n_{i}") > 0, label) for i, label in enumerate(PHRASES.values())]))
    passages = _passages(F.coalesce("blocks", F.array().cast("array<string>")))
    hits = F.flatten(F.transform(passages, lambda passage: _detections(passage, rules)))
    detections = F.array_distinct(F.transform(hits, lambda hit: F.struct(hit["label"], hit["priority"], hit["confidence"])))
    return counted.select(
        "doc_id", "n_words", n_base.cast("long").alias("n_base"),
        F.when(n_base > 0, F.col("first_word")).alias("first_word"),
        F.when(n_base > 0, F.col("last_word")).alias("last_word"),
        F.array_sort(F.array_distinct(base)).alias("base_labels"),
        detections.alias("detections"),
    ).select(
        "*",
        F.array_sort(F.array_union("base_labels", F.transform("detections", lambda hit: hit["label"]))).alias("labels"),
        F.greatest(
            F.when(F.col("n_base") > 0, 0.7).otherwise(0.0),
            F.coalesce(F.array_max(F.transform("detections", lambda hit: hit["confidence"])), F.lit(0.0)),
        ).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document."""
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )
