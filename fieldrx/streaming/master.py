"""Keep the golden prescriber master current as raw prescriber rows arrive.

State is the winning raw row per prescriber id (earliest onboarding date,
then latest load, then the remaining columns). That rule is a total order, so
folding batches into the state in any split gives the same winners as
deduplicating all rows at once. State and golden master are dealt into buckets
by id. A micro-batch reads and rewrites only the buckets of its own ids; the
newest copy of each bucket is in force.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldrx.operators import curate
from fieldrx.sources.layers import Layers
from fieldrx.sources.schemas import PRESCRIBERS

MASTER_COLUMNS = ["hcp_id", "hcp_full_name", "email", "country", "territory_id", "region", "tier", "tier_source",
                  "tier_conflict", "onboarded_date"]
BUCKETS = 256
# Every so many batches all buckets are rewritten, so that readers need no older batch.
REWRITE_EVERY = 50


def _bucketed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64("hcp_id"), F.lit(BUCKETS)).cast("int"))


class MasterRefresh:
    """``foreachBatch`` handler that upserts arriving prescriber rows into the golden master."""

    STATE = ("state", "master_rows")
    GOLDEN = ("curated", "golden_master")

    def __init__(self, lake: Layers, targeting: DataFrame, territories: DataFrame):
        self.lake = lake
        self.targeting = targeting
        self.territories = territories
        none = targeting.sparkSession.createDataFrame([], PRESCRIBERS)
        self.schemas = {self.STATE: none.schema, self.GOLDEN: curate.golden_prescribers(none, targeting, territories).schema}

    def in_force(self, table: tuple[str, str], last: int | None = None) -> DataFrame | None:
        """The newest copy of each bucket up to batch ``last``, or None before the first batch."""
        numbers = [int(path.split("batch_id=")[1].split("/")[0]) for path in self.lake.batches(*table, last=last)]
        if not numbers:
            return None
        first = max(n for n in numbers if n % REWRITE_EVERY == 0)
        rows = self._read(table, first, last)
        newest = rows.groupBy("bucket").agg(F.max("batch_id").alias("batch_id"))
        return rows.join(F.broadcast(newest), ["bucket", "batch_id"], "left_semi").drop("batch_id")

    def _read(self, table: tuple[str, str], first: int, last: int | None) -> DataFrame:
        partitions = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("batch_id", T.IntegerType())])
        return self.lake.read_appended(*table, schema=T.StructType([*self.schemas[table], *partitions]), first=first, last=last)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        batch = _bucketed(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = self.in_force(self.STATE, batch_id - 1)
            candidates = batch
            if rows is not None:
                if batch_id % REWRITE_EVERY:
                    touched = [r["bucket"] for r in batch.select("bucket").distinct().collect()]
                    rows = rows.where(F.col("bucket").isin(touched))
                candidates = batch.unionByName(rows)
            winners = _bucketed(curate.dedupe_prescribers(candidates.drop("bucket")))
            self.lake.append(winners.repartition("bucket"), *self.STATE, batch_id, partition_by=["bucket"])
            written = self._read(self.STATE, batch_id, batch_id).drop("batch_id", "bucket")
            golden = _bucketed(curate.golden_prescribers(written, self.targeting, self.territories))
            self.lake.append(golden.repartition("bucket"), *self.GOLDEN, batch_id, partition_by=["bucket"])
        finally:
            batch.unpersist()

    def result(self) -> DataFrame:
        return self.in_force(self.GOLDEN).select(*MASTER_COLUMNS)
