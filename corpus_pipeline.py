"""Turn a raw corpus into packed training sequences.

Toxic documents go, then exact copies, then near copies; the rest is mixed to
the sources' target weights and packed. Every stage is written as Parquet and
read again, so a lost executor never costs more than its own stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.llm import exact_dedup, mixing, ngram_jaccard, packing, toxicity
from fieldrx.llm.tables import located, numbered, read, staged


def _keep(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents of the numbered ``rows`` whose number is in ``kept``."""
    return rows.hint("merge").join(kept.select("row"), "row", "left_semi").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; empty ones stay."""
    labels = read(spark, sf_dir, "labels").where(toxicity.learnable())
    scored = toxicity.ToxicityModel(docs, labels).score(docs)
    return scored.where(F.col("score") < toxicity.CUTOFF).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, the one with the largest id; different texts stay, whatever their ids."""
    rows = located(docs)
    keyed = rows.select(F.struct("doc.doc_id", "row").alias("key"), "doc.text")
    marked = exact_dedup.mark_copies(keyed, exact_dedup.new_index(spark, keyed, "key"), "key")
    return _keep(rows, marked.where("kept").select("doc_id.row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id; one without an id only if all lack it."""
    rows = numbered(docs)
    classes = ngram_jaccard.join_similar(rows.select("row", "doc.text"), id_col="row").select(F.col("doc_id").alias("row"), "class_id")
    by_id = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = classes.join(rows.select("row", "doc.doc_id"), "row").groupBy("class_id").agg(F.min(by_id).alias("first"))
    return _keep(rows, first.select("first.row"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, in the order of the mix.

    The last part of a source's share can end inside a document, which then
    counts as taken if at least half of it is. Documents without words add
    nothing to a mix and are left out.
    """
    rows = located(docs)
    times = F.round(F.try_divide("taken", "size")).cast("int")
    taken = mixing.mix_sources(rows.select("row", "doc.text", "doc.source"), id_col="row")
    places = taken.select(F.col("doc_id").alias("row"), F.explode(F.slice("positions", F.lit(1), times)).alias("position"))
    return rows.hint("merge").join(places, "row").orderBy("position", "row").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document's tokens in the training sequences; neighbours in the mix are packed together."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), in_order=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
