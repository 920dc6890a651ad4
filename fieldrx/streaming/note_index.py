"""Keep the note search index current as notes arrive, without rebuilding it.

Each micro-batch brings notes with text that have not come before. It redacts
and tokenises only these and appends their
postings ``(term, note_id, tf, doc_len)``. Document frequencies and corpus
statistics are small running tables: the batch's per-term note counts are
added to the previous version and written as a new version. Reading the index
joins the appended postings with the current frequencies, which equals a full
rebuild over every note seen, however the notes were batched.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrx.functions.text import tokens
from fieldrx.operators import governance
from fieldrx.sources.layers import Layers


class NoteIndexer:
    POSTINGS = ("search", "postings_parts")
    DF = ("search", "term_df")
    STATS = ("search", "corpus_stats")

    def __init__(self, lake: Layers, lexicon: DataFrame):
        self.lake = lake
        self.lexicon = lexicon

    def _previous(self, table: tuple[str, str], batch_id: int) -> DataFrame | None:
        earlier = [v for v in self.lake.versions(*table) if v < batch_id]
        return self.lake.spark.read.parquet(self.lake.version_dir(*table, earlier[-1])) if earlier else None

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        red = governance.redact_text(batch.select("note_id", "note_text"), self.lexicon)
        toks = red.select("note_id", tokens("redacted_text").alias("_t")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            occ = toks.where(F.size("_t") > 0).select("note_id", F.size("_t").alias("doc_len"), F.explode("_t").alias("term"))
            postings = occ.groupBy("term", "note_id", "doc_len").agg(F.count(F.lit(1)).cast("int").alias("tf"))
            self.lake.append(postings, *self.POSTINGS, batch_id)
            new_df = self.lake.read_appended(*self.POSTINGS).where(F.col("batch_id") == batch_id).groupBy("term").agg(
                F.count(F.lit(1)).alias("df"))
            prev_df = self._previous(self.DF, batch_id)
            df = new_df if prev_df is None else prev_df.unionByName(new_df).groupBy("term").agg(F.sum("df").alias("df"))
            self.lake.publish(df, *self.DF, version=batch_id)
            new_stats = toks.agg(F.count(F.lit(1)).alias("n_docs"), F.coalesce(F.sum(F.size("_t")), F.lit(0)).alias("total_len"))
            prev_stats = self._previous(self.STATS, batch_id)
            stats = new_stats if prev_stats is None else prev_stats.unionByName(new_stats).agg(
                F.sum("n_docs").alias("n_docs"), F.sum("total_len").alias("total_len"))
            self.lake.publish(stats.select(F.col("n_docs").cast("bigint"), F.col("total_len").cast("bigint")),
                              *self.STATS, version=batch_id)
        finally:
            toks.unpersist()

    def postings(self) -> DataFrame:
        parts = self.lake.read_appended(*self.POSTINGS).drop("batch_id")
        df = self.lake.read(*self.DF)
        return parts.join(df, "term").select("term", "note_id", F.col("tf").cast("int"), F.col("doc_len").cast("int"),
                                             F.col("df").cast("bigint"))

    def stats(self) -> DataFrame:
        s = self.lake.read(*self.STATS)
        return s.select("n_docs", (F.col("total_len") / F.col("n_docs")).alias("avgdl"))
