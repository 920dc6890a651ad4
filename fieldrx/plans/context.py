"""One job's view of the data: raw tables, the trusted layer built from them, and a lake to write to.

``Context`` builds each derived DataFrame at most once per job, so a job that
needs the golden master in three places plans it once and Spark can reuse the
exchange. Nothing is computed until an action runs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.dates import AS_OF, TrendWindows
from fieldrx.operators import answers, curate, governance, metrics, search
from fieldrx.operators.layout import shuffled_by, spread_null_key
from fieldrx.session import checkpoint_dir
from fieldrx.sources.layers import Layers
from fieldrx.sources.raw import RawTables


def lake_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the written layers for one raw data folder, under the shared checkpoint folder."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/fieldrx-lake/{digest}"


class Context:
    def __init__(self, spark: SparkSession, data_dir: str | None = None, as_of: dt.date = AS_OF,
                 raw: RawTables | None = None, lake: Layers | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.windows = TrendWindows(as_of=as_of)
        self.raw = raw or RawTables(spark, data_dir)
        self._lake = lake
        self._staged: set[str] = set()

    @property
    def lake(self) -> Layers:
        if self._lake is None:
            self._lake = Layers(self.spark, lake_root(self.spark, self.data_dir or "memory"))
        return self._lake

    # -- trusted layer ---------------------------------------------------------
    @cached_property
    def master(self) -> DataFrame:
        return curate.dedupe_prescribers(self.raw.prescribers)

    @cached_property
    def golden_full(self) -> DataFrame:
        return curate.golden_prescribers_full(self.raw.prescribers, self.raw.targeting, self.raw.territories)

    @cached_property
    def golden(self) -> DataFrame:
        return self.golden_full.select(*curate.GOLDEN_COLUMNS)

    @cached_property
    def tagged_rx(self) -> DataFrame:
        # The load time is not part of a curated prescription; leaving it out
        # keeps it out of the scan and out of the deduplication's hash key.
        rx = self.raw.prescriptions.drop("loaded_at")
        return curate.tag_prescriptions(shuffled_by(rx, rx.columns), self.raw.prescribers)

    @cached_property
    def clean_rx(self) -> DataFrame:
        return curate.clean_prescriptions(self.tagged_rx)

    @cached_property
    def loaded_rx(self) -> DataFrame:
        """Clean prescriptions with the time each was first loaded."""
        rx = self.raw.prescriptions
        keys = [c for c in rx.columns if c != "loaded_at"]
        first = shuffled_by(rx, keys).groupBy(*keys).agg(F.min("loaded_at").alias("loaded_at"))
        return curate.clean_prescriptions(curate.tag_prescriptions(first, self.raw.prescribers), keep=["loaded_at"])

    @cached_property
    def quarantine(self) -> DataFrame:
        return curate.quarantined_prescriptions(self.tagged_rx)

    @cached_property
    def territories(self) -> DataFrame:
        return curate.curate_territories(self.raw.territories)

    @cached_property
    def notes(self) -> DataFrame:
        return curate.curate_notes(self.raw.field_notes, self.golden)

    @cached_property
    def lexicon(self) -> DataFrame:
        return governance.name_lexicon(self.raw.prescribers)

    @cached_property
    def redacted(self) -> DataFrame:
        usable = curate.usable_notes(self.raw.field_notes)
        red = governance.redact_text(usable.select("note_id", "hcp_id", "note_date", "note_text"), self.lexicon)
        return red.select("note_id", "hcp_id", "note_date", "redacted_text")

    @property
    def prescriber_ids(self) -> DataFrame:
        """The golden master's keys: a scan of the staged master, else the distinct raw ids
        (one aggregate, without the lookups the full golden row needs)."""
        if "golden" in self._staged or "golden_full" in self._staged:
            return self.golden.select("hcp_id")
        return self.raw.prescribers.select("hcp_id").where(F.col("hcp_id").isNotNull()).distinct()

    # -- shared derived results -------------------------------------------------
    @cached_property
    def trend(self) -> DataFrame:
        return metrics.prescriber_trend(self.clean_rx, self.prescriber_ids, self.windows)

    @cached_property
    def latest(self) -> DataFrame:
        return search.latest_notes(self.redacted, self.as_of, k=3)

    @cached_property
    def flagship(self) -> DataFrame:
        """The answer's notes are selected first, and only they are redacted, unless all notes already are."""
        if "redacted" in self._staged:
            return answers.declining_with_notes(self.golden, self.trend, self.latest)
        recent = search.latest_notes(curate.usable_notes(self.raw.field_notes), self.as_of, k=3, text_col="note_text")
        chosen = answers.declining_with_notes(self.golden, self.trend, recent, text_col="note_text")
        chosen = self.publish(chosen, "work", "chosen_notes")
        return governance.redact_text(chosen, self.lexicon).select(*answers.FLAGSHIP_COLUMNS, "redacted_text")

    @cached_property
    def facts(self) -> DataFrame:
        return search.extract_note_facts(self.redacted)

    @cached_property
    def index(self) -> DataFrame:
        return search.build_note_index(self.redacted)

    @cached_property
    def stats(self) -> DataFrame:
        return search.corpus_stats(self.redacted)

    @cached_property
    def blocked_postings(self) -> DataFrame:
        return search.block_postings(self.index, self.stats, self.note_attributes())

    @cached_property
    def block_limits(self) -> DataFrame:
        return search.block_limits(self.blocked_postings)

    def note_attributes(self) -> DataFrame:
        """Per curated note: doc type, canonical region, date, prescriber, the prescriber's territory and whether
        the trusted master has the prescriber."""
        g = self.golden.select(F.col("hcp_id").alias("_g"), F.col("territory_id").alias("note_territory"))
        n = self.notes.select("note_id", "doc_type", "region", "hcp_id", "note_date")
        j = n.join(g, spread_null_key(n.hcp_id, n.note_id) == g._g, "left")
        return j.withColumn("in_master", F.col("_g").isNotNull()).drop("_g")

    # -- publishing --------------------------------------------------------------
    def publish(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        return self.lake.publish(df, layer, name)

    def stage(self, *names: str, layer: str = "work") -> "Context":
        """Write the named intermediate tables once and use the written copies from now on.

        For jobs that run several actions over the same intermediate result
        (the redacted corpus, the golden master): each is computed once, and
        the written table cuts the lineage of everything built on it.
        """
        for name in names:
            if name in self._staged:
                continue
            self.__dict__[name] = self.lake.publish(getattr(self, name), layer, name)
            self._staged.add(name)
        return self
