"""Incremental prescription jobs: curation, daily volume and a running quality monitor.

The stream that reaches the handler brings each prescription id once (see
``fieldrx.streaming.jobs``). Clean rows and rejects are appended per micro-batch (replay-safe); the daily volume keeps no
per-day state at all: each batch appends its partial sums per day and the
result sums them, so late rows are simply counted, never dropped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrx.functions.labels import canonical
from fieldrx.functions.text import is_blank, strip_ws
from fieldrx.operators import curate
from fieldrx.operators.layout import spread_null_key
from fieldrx.sources.layers import Layers

LATE_AFTER_DAYS = 7


class PrescriptionCurator:
    """Appends clean rows and rejects of each micro-batch; optionally daily partial volumes."""

    def __init__(self, lake: Layers, prescribers: DataFrame, daily_volume: bool = False):
        self.lake = lake
        self.prescribers = prescribers
        self.daily_volume = daily_volume

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        tagged = curate.tag_prescriptions(batch, self.prescribers).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.lake.append(curate.clean_prescriptions(tagged), "stream", "clean_prescriptions", batch_id)
            self.lake.append(curate.quarantined_prescriptions(tagged), "stream", "quarantined_prescriptions", batch_id)
            if self.daily_volume:
                clean = curate.clean_prescriptions(tagged, keep=["loaded_at"])
                # Late: loaded after the end of the prescription day (UTC) plus the allowed days.
                deadline = F.timestamp_seconds(F.unix_date(F.date_add("prescription_date", LATE_AFTER_DAYS + 1)) * 86400)
                late = F.col("loaded_at") > deadline
                part = clean.groupBy("prescription_date").agg(
                    F.count_if(~late).alias("on_time_rx"), F.sum(F.when(~late, F.col("quantity"))).alias("on_time_units"),
                    F.count_if(late).alias("late_rx"), F.sum(F.when(late, F.col("quantity"))).alias("late_units"))
                self.lake.append(part, "stream", "daily_volume_parts", batch_id)
        finally:
            tagged.unpersist()

    def clean(self) -> DataFrame:
        return self.lake.read_appended("stream", "clean_prescriptions").drop("batch_id")

    def quarantine(self) -> DataFrame:
        return self.lake.read_appended("stream", "quarantined_prescriptions").drop("batch_id")

    def daily(self) -> DataFrame:
        parts = self.lake.read_appended("stream", "daily_volume_parts")
        z = F.lit(0).cast("bigint")
        return parts.groupBy("prescription_date").agg(
            *[F.coalesce(F.sum(c), z).cast("bigint").alias(c) for c in ("on_time_rx", "on_time_units", "late_rx", "late_units")])


RULES = ["null_hcp", "orphan_hcp", "bad_quantity", "unknown_product"]


def quality_counts(stream: DataFrame, prescribers: DataFrame) -> DataFrame:
    """Running checked and failed counts per prescription rule (a streaming aggregate).

    The master ids are a static lookup (stream-static left join). Every arrived
    row is checked, repeats included.
    """
    ids = curate.master_ids(prescribers)
    null_hcp = is_blank("hcp_id")
    key = spread_null_key(F.when(~null_hcp, strip_ws("hcp_id")), F.col("prescription_id"))
    j = stream.join(ids, key == ids._m_id, "left")
    q = F.col("quantity")
    flags = {
        "null_hcp": null_hcp,
        "orphan_hcp": ~null_hcp & F.col("_m_id").isNull(),
        "bad_quantity": q.isNull() | ~q.between(curate.MIN_QUANTITY, curate.MAX_QUANTITY),
        "unknown_product": F.col("product").isNotNull() & canonical("product", "product").isNull(),
    }
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), flags[r].alias("failed")) for r in RULES])
    e = j.select(F.explode(rows).alias("_r")).select("_r.rule", "_r.failed")
    return e.groupBy("rule").agg(F.count(F.lit(1)).alias("checked"), F.count_if("failed").alias("failed"))


class QualityMonitor:
    """Writes the complete running counts as one table version per micro-batch."""

    TABLE = ("monitor", "prescription_rules")

    def __init__(self, lake: Layers):
        self.lake = lake

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.lake.publish(batch, *self.TABLE, version=batch_id)

    def result(self) -> DataFrame:
        r = self.lake.read(*self.TABLE)
        return r.select("rule", F.col("checked").cast("bigint"), F.col("failed").cast("bigint"),
                        F.when(F.col("checked") > 0, F.col("failed") / F.col("checked")).alias("fail_rate"))
