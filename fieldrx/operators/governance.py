"""Governance: personal-data detection, masking, redaction and entitlements.

Redaction has to find every master name inside free text. The name list grows
with the master, so it is never broadcast as one big pattern. Instead each
name is keyed on a word it must contain as a whole token (its first inner word,
bounded by white space inside the name) plus the first characters of the word
after it. Note tokens produce the same keys, an equi-join pairs each note with
the few names that can occur in it, and only those are verified and replaced.
A name of a single word can lie inside a longer word; the distinct words of all
notes are searched for such names once, and the words that hold one become keys
as well, so every name takes the same join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldrx.functions.dates import AS_OF, end_of_day_utc
from fieldrx.functions.text import DETECTORS, EMAIL, PHONE, WS, WS_CLASS, contains_match, full_match, has_text, strip_ws

NAME_TOKEN, EMAIL_TOKEN, PHONE_TOKEN = "[NAME]", "[EMAIL]", "[PHONE]"
CLEARED_ROLES = ("medical_affairs", "data_steward")
KEY_SEP = "\u0001"
KEY_END = "\u0002"
WORD_KEY = 3


# --------------------------------------------------------------------------
# Detection
# --------------------------------------------------------------------------
def classify_pii(tables: Mapping[str, DataFrame], detectors: Mapping[str, str] = DETECTORS) -> DataFrame:
    """Share of each string column that is, or contains, personal data.

    One aggregation pass per table computes every (column, detector) count; the
    wide result is unpivoted with ``inline``.
    """
    parts = []
    for table_name, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not cols:
            continue
        aggs, rows = [], []
        for c in cols:
            nv = f"{c}__values"
            aggs.append(F.count(c).alias(nv))
            for det, pattern in detectors.items():
                whole = full_match(c, pattern)
                aggs.append(F.count_if(whole).alias(f"{c}__{det}__whole"))
                aggs.append(F.count_if(~whole & contains_match(c, pattern)).alias(f"{c}__{det}__emb"))
                rows.append(F.struct(
                    F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(det).alias("detector"),
                    F.col(nv).alias("n_values"), F.col(f"{c}__{det}__whole").alias("n_whole"),
                    F.col(f"{c}__{det}__emb").alias("n_embedded"),
                ))
        parts.append(df.select(*cols).agg(*aggs).select(F.inline(F.array(*rows))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------
# Masking
# --------------------------------------------------------------------------
def role_is_cleared(role: str | None) -> bool:
    """Whether a role may see names and emails in clear."""
    return role is not None and role.strip().lower() in CLEARED_ROLES


def mask_name(col: Column) -> Column:
    return F.when(col.isNotNull(), F.lit("REDACTED"))


def mask_email(col: Column) -> Column:
    """``***@domain`` (domain after the last @, lower-cased), ``***`` without an @."""
    return F.when(col.isNull(), F.lit(None).cast("string")).when(
        F.instr(col, "@") > 0, F.concat(F.lit("***@"), F.lower(F.substring_index(col, "@", -1)))
    ).otherwise(F.lit("***"))


def mask_columns(df: DataFrame, cleared: bool | Column, name_col: str = "hcp_full_name", email_col: str = "email") -> DataFrame:
    """Mask name and email unless ``cleared``; NULL stays NULL; other columns pass."""
    cleared_col = F.lit(bool(cleared)) if isinstance(cleared, bool) else cleared
    return df.withColumns({
        name_col: F.when(cleared_col, F.col(name_col)).otherwise(mask_name(F.col(name_col))),
        email_col: F.when(cleared_col, F.col(email_col)).otherwise(mask_email(F.col(email_col))),
    })


# --------------------------------------------------------------------------
# Redaction
# --------------------------------------------------------------------------
def name_lexicon(prescribers: DataFrame, name_col: str = "hcp_full_name") -> DataFrame:
    """Distinct trimmed, non-blank master names with their lookup keys.

    ``anchor_key`` is NULL for a name of one word, which has no neighbouring words.
    """
    names = prescribers.select(strip_ws(name_col).alias("name")).where(has_text("name")).distinct()
    lc = F.lower("name")
    words = F.split(lc, f"{WS}+")
    first, last = words.getItem(0), F.try_element_at(words, F.lit(2))
    shared = F.when(F.length(last) >= 4, 4).when(F.length(last) >= 2, 2).otherwise(1)
    anchor_key = F.when(
        F.size(words) == 2, F.concat(F.right(first, F.lit(1)), F.lit(f"{KEY_SEP}="), F.left(last, shared))
    ).when(F.size(words) > 2, F.concat(words.getItem(1), F.lit(KEY_SEP), F.substring(F.try_element_at(words, F.lit(3)), 1, 2)))
    return names.select(lc.alias("name_lc"), anchor_key.alias("anchor_key"))


def _anchor_keys(text_lc: Column) -> Column:
    """Keys of every pair of neighbouring tokens.

    A name of three or more words is found by its second word, which is a whole
    token, and the start of its third. A name of two words is found by the last
    character of the first and up to four characters of the second: its title
    alone, which many texts share, is never a key. One regular-expression pass
    rewrites each token that has a successor into its keys (the successor is
    read by look-ahead, not consumed), then the result is split into an array. This keeps the work in a JVM string
    expression instead of per-token lambdas.
    """
    token = f"[^{WS_CLASS}]"
    pattern = f"({token}*({token}))(?={WS}+({token})({token})?({token})?({token})?)"
    keys = ["$1{s}$3$4", "$1{s}$3", "$2{s}=$3$4$5$6", "$2{s}=$3$4", "$2{s}=$3"]
    keyed = F.regexp_replace(text_lc, pattern, "".join(key.replace("{s}", KEY_SEP) + KEY_END for key in keys))
    parts = F.split(keyed, f"[{WS_CLASS}{KEY_END}]+")
    return F.array_distinct(F.filter(parts, lambda k: F.instr(k, KEY_SEP) > 0))


def _pieces(token: Column) -> Column:
    """Every distinct substring of a token with up to ``WORD_KEY`` characters."""
    at = F.sequence(F.lit(1), F.greatest(F.length(token), F.lit(1)))
    return F.array_distinct(F.flatten(F.transform(at, lambda i: F.transform(
        F.sequence(F.lit(1), F.lit(WORD_KEY)), lambda n: F.substring(token, i, n)))))


def _words_with_names(words: DataFrame, names: DataFrame) -> DataFrame:
    """``anchor_key, name_lc``: the distinct words of the texts that contain a one-word name.

    A name without white space lies inside a single word, so it is looked for
    in the vocabulary, which grows far more slowly than the texts.
    """
    keyed = names.withColumn("_start", F.substring("name_lc", 1, WORD_KEY))
    return (
        words.select("anchor_key", F.explode(_pieces(F.col("anchor_key"))).alias("_start"))
        .join(keyed.hint("shuffle_hash"), "_start")
        .where(F.contains("anchor_key", "name_lc"))
        .select("anchor_key", "name_lc")
    )


def _quote_literal(name: Column) -> Column:
    return F.concat(F.lit("(?iu)\\Q"), F.replace(name, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))


def candidate_names(texts: DataFrame, lexicon: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id_col, _cands)``: lexicon entries that may occur in each text.

    Candidates share a key with the text; callers verify them with ``instr``.
    A text has hundreds of keys, which Spark can't tell from the size of its
    file. The hint keeps it from broadcasting them: both sides are shuffled.
    """
    lc = F.lower(F.col(text_col))
    words = F.array_distinct(F.filter(F.split(lc, f"{WS}+"), lambda w: w != ""))
    vocabulary = texts.select(F.explode(words).alias("anchor_key")).distinct()
    one_word = lexicon.where(F.col("anchor_key").isNull()).select("name_lc")
    names = lexicon.where(F.col("anchor_key").isNotNull()).select("anchor_key", "name_lc").unionByName(
        _words_with_names(vocabulary, one_word))
    keys = texts.select(id_col, F.explode(F.concat(_anchor_keys(lc), words)).alias("anchor_key"))
    return keys.join(names.hint("shuffle_hash"), "anchor_key").groupBy(id_col).agg(F.collect_set("name_lc").alias("_cands"))


def found_names(text: Column, cands: Column) -> Column:
    """The candidates that occur in ``text`` (case-insensitive substring)."""
    lc_text = F.lower(text)
    return F.filter(F.coalesce(cands, F.array().cast("array<string>")), lambda n: F.instr(lc_text, n) > 0)


def redact_text(notes: DataFrame, lexicon: DataFrame, id_col: str = "note_id", text_col: str = "note_text",
                out_col: str = "redacted_text") -> DataFrame:
    """Replace master names, then emails, then phone numbers in a text column.

    Names match case-insensitively as substrings, longer names first. ``notes``
    must have one row per ``id_col``.
    """
    per_note = candidate_names(notes, lexicon, id_col, text_col)
    joined = notes.join(per_note, id_col, "left")
    found = found_names(F.col(text_col), F.col("_cands"))
    longest_first = F.transform(
        F.sort_array(F.transform(found, lambda n: F.struct((-F.length(n)).alias("k"), n.alias("n")))),
        lambda s: s["n"],
    )
    named = F.aggregate(
        longest_first, F.col(text_col),
        lambda acc, n: F.regexp_replace(acc, _quote_literal(n), F.lit(NAME_TOKEN)),
    )
    return joined.withColumn(out_col, redact_patterns(named)).drop("_cands")


def pii_leaks(outputs: Mapping[str, DataFrame], prescribers: DataFrame, masked_emails: Mapping[str, str] | None = None) -> DataFrame:
    """Rows of each output whose text holds a master name or email, or any email or phone.

    Each row is read as the text of its string columns. Equal texts are counted
    once with their multiplicity, and the master names and emails are found
    with the same keyed join as redaction, so the audit scales with the data.
    ``masked_emails`` names an output's column where ``***@`` and a domain is
    the mask itself; anywhere else such a text counts as an email.
    """
    emails = prescribers.select(F.lower(strip_ws("email")).alias("name_lc")).where(
        has_text("name_lc") & ~F.col("name_lc").rlike(EMAIL)).distinct()
    lexicon = name_lexicon(prescribers).unionByName(name_lexicon(emails, "name_lc"))
    parts = []
    for output_name, df in outputs.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        masked = (masked_emails or {}).get(output_name)
        mask = F.when(~F.col(masked).rlike(f"^\\*{{3}}@[^{WS_CLASS}@*]+$"), F.col(masked)) if masked else None
        text = F.concat_ws("\n", *cols)
        detectable = F.concat_ws("\n", *[mask if c == masked else F.col(c) for c in cols])
        matched = detectable.rlike(EMAIL) | detectable.rlike(PHONE)
        texts = df.select(text.alias("_text"), matched.alias("_matched")).groupBy("_text", "_matched").agg(
            F.count("*").alias("_n")).withColumn("_id", F.sha2("_text", 256))
        found = texts.join(candidate_names(texts, lexicon, "_id", "_text"), "_id", "left")
        leak = F.col("_matched") | (F.size(found_names(F.col("_text"), F.col("_cands"))) > 0)
        parts.append(found.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_scanned"),
            F.coalesce(F.sum(F.when(leak, F.col("_n"))), F.lit(0)).cast("bigint").alias("leaks"),
        ).select(F.lit(output_name).alias("output_name"), "rows_scanned", "leaks"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def redact_patterns(col: Column) -> Column:
    """Replace emails and phone numbers only (no name list needed)."""
    return F.regexp_replace(F.regexp_replace(col, EMAIL, EMAIL_TOKEN), PHONE, PHONE_TOKEN)


# --------------------------------------------------------------------------
# Entitlements
# --------------------------------------------------------------------------
def active_grants(grants: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Grants in force at the end of ``as_of`` (UTC), with normalised fields."""
    cutoff = F.lit(end_of_day_utc(as_of))
    return grants.where(F.col("revoked_at").isNull() | (F.col("revoked_at") >= cutoff)).select(
        "grant_id",
        F.lower(strip_ws("principal")).alias("principal"),
        F.lower(strip_ws("role")).alias("role"),
        F.upper(strip_ws("territory_id")).alias("territory_id"),
    )


def resolve_entitlements(grants: DataFrame, territories: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Distinct (principal, territory) pairs of active grants.

    A grant without a territory covers every territory of the snapshot. The
    snapshot is a fixed-size control table, so its id list is attached as one
    array through a scalar subquery and exploded, rather than cross-joined.
    """
    all_ids = territories.select(F.sort_array(F.collect_set("territory_id"))).scalar()
    known = F.broadcast(territories.select(F.col("territory_id").alias("_k")).distinct())
    act = active_grants(grants, as_of)
    expanded = act.select(
        "principal", "role",
        F.explode(F.when(F.col("territory_id").isNull(), all_ids).otherwise(F.array("territory_id"))).alias("territory_id"),
    )
    pairs = expanded.groupBy("principal", "territory_id").agg(
        F.min("role").alias("role"), F.count(F.lit(1)).alias("n_grants")
    )
    return pairs.join(known, pairs.territory_id == known._k, "left").select(
        "principal", "territory_id", "role", "n_grants", F.col("_k").isNotNull().alias("known_territory"),
    )


def entitled_territories(grants: DataFrame, principal: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Active grants of one principal: their territory ids (NULL means all)."""
    who = principal.strip().lower()
    return active_grants(grants, as_of).where(F.col("principal") == F.lit(who))


def filter_entitled_rows(df: DataFrame, grants: DataFrame, principal: str, as_of: dt.date = AS_OF,
                         territory_col: str = "territory_id") -> DataFrame:
    """Rows whose territory is covered by an active grant of ``principal``.

    A grant with a NULL territory covers every row, including rows without a
    territory. The principal's grants are few (bounded by the number of
    territories), so they are broadcast; the all-territories flag is a scalar
    subquery, which keeps the join an equi-join.
    """
    mine = entitled_territories(grants, principal, as_of)
    covered = F.broadcast(mine.where(F.col("territory_id").isNotNull()).select(F.col("territory_id").alias("_cov")).distinct())
    covers_all = mine.select(F.coalesce(F.max(F.col("territory_id").isNull()), F.lit(False))).scalar()
    tid = F.upper(strip_ws(territory_col))
    joined = df.join(covered, tid == covered._cov, "left")
    return joined.where(F.col("_cov").isNotNull() | covers_all).drop("_cov")


def principal_is_cleared(grants: DataFrame, principal: str, as_of: dt.date = AS_OF) -> Column:
    """Scalar column: true when any active grant of the principal has a cleared role."""
    mine = entitled_territories(grants, principal, as_of)
    return mine.select(F.coalesce(F.max(F.col("role").isin(*CLEARED_ROLES)), F.lit(False))).scalar()
