"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by SHA-256 digest. Each new
batch is reduced to one row per digest, anti-joined with the index by
sort-merge on the common bucketing, and what is new is appended.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.llm.tables import join_groups, read, staged
from fieldrx.session import run_folder


class DigestIndex:
    """A table of every digest seen so far with the id of the document that stays.

    Opening the same ``path`` again continues the same index, also from another
    session. The number of buckets is stored beside it when it is made, by
    default the session's shuffle partitions, and holds from then on.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int | None = None):
        self.spark = spark
        self.name = f"digest_index_{uuid.uuid4().hex}"
        self.buckets = self._stored_buckets(path, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
        spark.sql(
            f"CREATE TABLE {self.name} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )

    def _stored_buckets(self, path: str, wanted: int) -> int:
        settings = f"{path.rstrip('/')}-settings"
        try:
            return self.spark.read.parquet(settings).first()["buckets"]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        self.spark.range(1).select(F.lit(wanted).alias("buckets")).write.parquet(settings)
        return wanted

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, groups: DataFrame) -> None:
        (
            groups.select("digest", "keep_id")
            .repartition(self.buckets, "digest")
            .write.mode("append")
            .format("parquet")
            .bucketBy(self.buckets, "digest")
            .sortBy("digest")
            .saveAsTable(self.name)
        )


def mark_copies(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tell for every document whether it stays, and add new texts to the index.

    Texts are equal when their UTF-8 bytes are; a null text counts as empty.
    Of equal texts in the batch the largest id stays, unless an earlier batch
    already holds the text: then none does and ``keep_id`` names the earlier
    document. Null ids rank lowest; rows that repeat an id are one document and
    stay or go together. Returns ``doc_id, keep_id, group_size, kept, digest``
    with ``group_size`` counted within the batch. An empty batch gives no rows.
    """
    digests = staged(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)).alias("digest"),
        ),
        "digests",
    )
    groups = staged(
        digests.groupBy("digest").agg(F.max("doc_id").alias("batch_id"), F.count("*").alias("group_size")),
        "digest-groups",
    )
    fresh = groups.hint("merge").join(index.read(), "digest", "left_anti")
    index.append(fresh.withColumnRenamed("batch_id", "keep_id"))
    decided = staged(groups.hint("merge").join(index.read(), "digest"), "digest-decisions")
    return join_groups(digests, decided, "digest", "group_size", F.xxhash64("doc_id")).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & F.col("batch_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "digest",
    )


def new_index(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id") -> DigestIndex:
    """An empty index in a new folder of the session's shared storage."""
    return DigestIndex(spark, run_folder(spark, "digest-index"), docs.schema[id_col].dataType.simpleString())


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents by identical text and keep the one with the largest id."""
    docs = read(spark, data_dir, "documents")
    return mark_copies(docs, new_index(spark, docs)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
