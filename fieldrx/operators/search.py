"""Keyword search over redacted notes: postings, BM25 ranking, quotes, facts.

The index is a postings table ``(term, note_id, tf, doc_len, df)`` stored as
Parquet. Ranking follows BM25 (Robertson and Zaragoza, 2009) with
``k1 = 1.2`` and ``b = 0.75``:

    idf(t)   = ln(1 + (N - df + 0.5) / (df + 0.5))
    score    = sum over distinct query terms t in the note of
               idf(t) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * doc_len / avgdl))

Notes are dealt into blocks that agree in doc type, region and territory. A
small table holds the best weight of each term in each block, so a query first
learns which blocks can hold one of its ten best notes; only their postings are
read and scored. The per-query top-k is a ``row_number`` filter, which Spark
plans as a partial group limit before the shuffle, so a query matching most
notes never sends all of them to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldrx.functions.dates import AS_OF
from fieldrx.functions.labels import canonical, COMPETITOR_NAMES, CITY_NAMES, PRODUCTS
from fieldrx.functions.text import WS, sentences, strip_ws, tokens

K1, B = 1.2, 0.75
BLOCK_NOTES = 256
# Scores are ranked by 6 decimals, so a block may fall short of the floor by that much and still matter.
ROUNDING = 2e-6


def build_note_index(corpus: DataFrame, id_col: str = "note_id", text_col: str = "redacted_text") -> DataFrame:
    """Postings of every term in every note with at least one token.

    The notes' file says little about the number of postings, so the hint keeps
    Spark from broadcasting them to join the terms' frequencies.
    """
    toks = corpus.select(id_col, tokens(text_col).alias("_t")).where(F.size("_t") > 0)
    occ = toks.select(id_col, F.size("_t").alias("doc_len"), F.explode("_t").alias("term"))
    tf = occ.groupBy("term", id_col, "doc_len").agg(F.count(F.lit(1)).cast("int").alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return tf.join(df.hint("shuffle_hash"), "term").select("term", id_col, "tf", F.col("doc_len").cast("int"), F.col("df").cast("bigint"))


def corpus_stats(corpus: DataFrame, text_col: str = "redacted_text") -> DataFrame:
    """One row: the number of corpus notes ``n_docs`` and their mean token count ``avgdl``."""
    return corpus.select(F.size(tokens(text_col)).alias("_l")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_docs"), F.avg("_l").alias("avgdl"))


def query_terms(queries: DataFrame) -> DataFrame:
    """Distinct tokens of each query's text."""
    return queries.select("query_id", F.explode(F.array_distinct(tokens("query_text"))).alias("term"))


def _idf(n_docs: Column) -> Column:
    df = F.col("df").cast("double")
    return F.log(F.lit(1.0) + (n_docs - df + 0.5) / (df + 0.5))


def block_postings(index: DataFrame, stats: DataFrame, notes: DataFrame, block_notes: int = BLOCK_NOTES) -> DataFrame:
    """Postings with their note's attributes, its ``block`` and ``weight``, the BM25 part that no query changes.

    ``notes`` has ``note_id, doc_type, region, hcp_id`` and may have
    ``note_date``, ``note_territory`` and ``in_master``. Notes of a block agree
    in all attributes but prescriber and date, so most filters take or leave a
    whole block. Blocks hold about ``block_notes`` notes, fewer where few agree.
    The hint has Spark shuffle the index, which it would broadcast if it took it for small.
    """
    optional = {"note_date": "date", "note_territory": "string", "in_master": "boolean"}
    notes = notes.withColumns({c: F.lit(None).cast(t) for c, t in optional.items() if c not in notes.columns})
    notes = notes.select("note_id", "hcp_id", "note_date", F.lower(strip_ws("doc_type")).alias("doc_type"), "region",
                         "note_territory", "in_master")
    shared = F.struct("doc_type", "region", "note_territory", "in_master")
    per_group = notes.agg(F.count(F.lit(1)) / F.greatest(F.count_distinct(shared), F.lit(1)))
    slices = F.greatest(F.ceil(per_group.scalar() / block_notes), F.lit(1)).cast("bigint")
    blocks = notes.withColumn("block", F.to_json(F.struct("doc_type", "region", "note_territory", "in_master",
                                                          F.pmod(F.xxhash64("note_id"), slices).alias("slice"))))
    tf, dl = F.col("tf").cast("double"), F.col("doc_len").cast("double")
    weight = tf * (K1 + 1) / (tf + K1 * (1 - B + B * dl / stats.select("avgdl").scalar()))
    return index.join(blocks.hint("shuffle_hash"), "note_id").select("term", "block", "df", weight.alias("weight"), *notes.columns)


def block_limits(postings: DataFrame) -> DataFrame:
    """The highest weight of each term in each block, with the block's attributes and the dates it spans."""
    return postings.groupBy("term", "df", "block", "doc_type", "region", "note_territory", "in_master").agg(
        F.max("weight").alias("best"), F.min("note_date").alias("first_date"), F.max("note_date").alias("last_date"))


def _filters(queries: DataFrame) -> DataFrame:
    """Each query's filters; NULL means no filter. ``noted_from`` and ``noted_to`` (inclusive) are optional columns."""
    dates = [F.col(c) if c in queries.columns else F.lit(None).cast("date").alias(c) for c in ("noted_from", "noted_to")]
    return queries.select(
        "query_id", F.lower(strip_ws("doc_type")).alias("_doc_type"), F.col("region").isNotNull().alias("_by_region"),
        canonical("region", "region").alias("_region"), F.col("hcp_id").alias("_hcp"), *dates)


def promising_blocks(limits: DataFrame, stats: DataFrame, terms: DataFrame, queries: DataFrame, k: int,
                     covered: DataFrame | None = None) -> DataFrame:
    """``query_id, block`` of every block that can hold one of the query's ``k`` best notes.

    The best posting of a term belongs to a note that scores at least as much.
    Where a block's notes all pass the filters, that note counts, and ``k``
    such blocks set a floor. A block whose terms add up to less is left out.
    ``covered`` limits a query to territories: ``query_id, territory``, where a
    NULL territory stands for every prescriber of the trusted master. The
    written limits are a small file but many rows, so they are not broadcast.
    """
    found = terms.join(limits.hint("merge"), "term").join(_filters(queries), "query_id").where(
        (F.col("_doc_type").isNull() | (F.col("_doc_type") == F.col("doc_type")))
        & (~F.col("_by_region") | (F.col("_region") == F.col("region")))
        & (F.col("noted_from").isNull() | (F.col("last_date") >= F.col("noted_from")))
        & (F.col("noted_to").isNull() | (F.col("first_date") <= F.col("noted_to"))))
    if covered is not None:
        some = covered.where("territory is not null").select("query_id", F.col("territory").alias("note_territory")).distinct()
        every = covered.where("territory is null").select("query_id").distinct()
        found = found.where("in_master").join(some.withColumn("_some", F.lit(True)), ["query_id", "note_territory"], "left").join(
            every.withColumn("_every", F.lit(True)), "query_id", "left").where("_some or _every")
    all_pass = F.col("_hcp").isNull() & (F.col("noted_from").isNull() | (F.col("first_date") >= F.col("noted_from"))) & (
        F.col("noted_to").isNull() | (F.col("last_date") <= F.col("noted_to")))
    part = _idf(stats.select("n_docs").scalar()) * F.col("best")
    blocks = found.groupBy("query_id", "block").agg(
        F.sum(part).alias("most"), F.max(F.when(all_pass, part)).alias("sure"))
    w = Window.partitionBy("query_id").orderBy(F.desc("sure"))
    floor = blocks.where("sure is not null").withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k).groupBy(
        "query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("sure")).alias("floor"))
    return blocks.join(floor, "query_id", "left").where(
        F.col("floor").isNull() | (F.col("most") >= F.col("floor") - ROUNDING)).select("query_id", "block")


def score_blocks(postings: DataFrame, stats: DataFrame, terms: DataFrame, queries: DataFrame, blocks: DataFrame) -> DataFrame:
    """BM25 score of every note of the given blocks that has a query term and passes the query's filters.

    Written postings are small files but many rows; the hint keeps Spark from broadcasting them.
    """
    idf = _idf(stats.select("n_docs").scalar())
    hits = terms.join(blocks, "query_id").join(postings.hint("merge"), ["term", "block"]).join(
        _filters(queries).select("query_id", "_hcp", "noted_from", "noted_to"), "query_id").where(
        (F.col("_hcp").isNull() | (F.col("_hcp") == F.col("hcp_id")))
        & (F.col("noted_from").isNull() | (F.col("note_date") >= F.col("noted_from")))
        & (F.col("noted_to").isNull() | (F.col("note_date") <= F.col("noted_to"))))
    return hits.groupBy("query_id", "note_id").agg(F.sum(idf * F.col("weight")).alias("score"))


def top_k(scored: DataFrame, k: int = 10) -> DataFrame:
    """Best ``k`` notes per query by score (6 decimals) then note id; score > 0 only."""
    w = Window.partitionBy("query_id").orderBy(F.round("score", 6).desc(), F.col("note_id").asc())
    return scored.where(F.col("score") > 0).withColumn("hit_rank", F.row_number().over(w)).where(
        F.col("hit_rank") <= k).select("query_id", F.col("hit_rank").cast("int"), "note_id", "score")


def search_blocks(postings: DataFrame, limits: DataFrame, stats: DataFrame, queries: DataFrame, k: int = 10,
                  covered: DataFrame | None = None) -> DataFrame:
    """Top ``k`` notes for every query row from blocked postings; see ``promising_blocks`` for ``covered``."""
    terms = query_terms(queries)
    blocks = promising_blocks(limits, stats, terms, queries, k, covered)
    return top_k(score_blocks(postings, stats, terms, queries, blocks), k)


def search_notes(index: DataFrame, stats: DataFrame, notes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` notes for every query row. ``notes`` carries doc_type, canonical region and hcp_id."""
    postings = block_postings(index, stats, notes)
    return search_blocks(postings, block_limits(postings), stats, queries, k)


def quote_passages(hits: DataFrame, corpus: DataFrame, queries: DataFrame) -> DataFrame:
    """For each hit, the sentence with most distinct query terms (ties: earliest)."""
    q = queries.select("query_id", F.array_distinct(tokens("query_text")).alias("_qt"))
    j = hits.join(corpus.select("note_id", "redacted_text"), "note_id").join(q, "query_id")
    s = j.select("query_id", "hit_rank", "note_id", "_qt", F.posexplode(sentences("redacted_text")).alias("_pos", "_s"))
    s = s.select("query_id", "hit_rank", "note_id", (F.col("_pos") + 1).alias("sentence_pos"),
                 F.size(F.array_intersect("_qt", tokens("_s"))).alias("matched_terms"), "_s")
    best = s.groupBy("query_id", "hit_rank", "note_id").agg(
        F.min(F.struct((-F.col("matched_terms")).alias("k"), "sentence_pos", "matched_terms", "_s")).alias("_b"))
    return best.select("query_id", "hit_rank", "note_id", F.col("_b.sentence_pos").cast("int").alias("sentence_pos"),
                       F.col("_b.matched_terms").cast("int").alias("matched_terms"), strip_ws("_b._s").alias("quote"))


def _word(term: str) -> str:
    """Case-insensitive whole-word pattern; inner spaces match any white space."""
    body = f"{WS}+".join(_escape(w) for w in term.split(" "))
    return f"(?iu)(?<!\\p{{L}})(?:{body})(?!\\p{{L}})"


def _escape(text: str) -> str:
    return "".join(f"\\{c}" if not c.isalnum() else c for c in text)


def extract_note_facts(corpus: DataFrame, id_col: str = "note_id", text_col: str = "redacted_text") -> DataFrame:
    """Products, competitors, city, quarter and numbers mentioned in each note."""
    text = F.col(text_col)

    def mentions(names: list[str]) -> Column:
        return F.array_compact(F.array(*[F.when(text.rlike(_word(n)), F.lit(n)) for n in names]))

    city_alt = "|".join(f"{WS}+".join(_escape(w) for w in c.split(" ")) for c in CITY_NAMES)
    city_raw = F.regexp_extract(text, f"(?iu)(?<!\\p{{L}})({city_alt})(?!\\p{{L}})", 1)
    city_map = F.create_map(*[F.lit(x) for c in CITY_NAMES for x in (c.lower(), c)])
    quarter = F.regexp_extract(text, r"(?i)(?<!\p{L})(q[1-4])(?!\p{L})", 1)
    nums = F.regexp_extract_all(text, F.lit(r"(?<![\p{L}0-9])([0-9]{1,9})(?![\p{L}0-9])"), 1)
    return corpus.select(
        id_col,
        mentions(PRODUCTS).alias("products"),
        mentions(COMPETITOR_NAMES).alias("competitors"),
        F.try_element_at(city_map, F.lower(city_raw)).alias("city"),
        F.when(quarter != "", F.upper(quarter)).alias("quarter"),
        F.transform(nums, lambda x: x.cast("int")).alias("numbers"),
    )


def latest_notes(corpus: DataFrame, as_of: dt.date = AS_OF, k: int = 3, text_col: str = "redacted_text") -> DataFrame:
    """Each prescriber's ``k`` most recent notes up to ``as_of``."""
    w = Window.partitionBy("hcp_id").orderBy(F.desc("note_date"), F.desc("note_id"))
    c = corpus.where(F.col("hcp_id").isNotNull() & (F.col("note_date") <= F.lit(as_of)))
    return c.withColumn("note_rank", F.row_number().over(w)).where(F.col("note_rank") <= k).select(
        "hcp_id", F.col("note_rank").cast("int"), "note_id", "note_date", text_col)
