"""Generate a raw layer with planted defects, sized like a given one.

The generated tables have the shapes of the raw tables, so every job in the
package can run on them; because each defect is planted at a known rate by a
keyed draw, the quality report on generated data can be checked against those
rates exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.operators import curate, defects, generate, quality
from fieldrx.plans.context import Context
from fieldrx.session import run_folder

ROWS_PER_PARTITION = 1_000_000


def _ids(spark: SparkSession, n: int) -> DataFrame:
    parts = max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_PARTITION))
    return spark.range(0, n, numPartitions=parts)


def generate_tables(spark: SparkSession, sizes: dict[str, int], cfg: generate.GeneratorConfig) -> dict[str, DataFrame]:
    """The five raw tables at the given row counts (prescribers before their 1% copies)."""
    prescribers = defects.duplicate_first_keys(generate.gen_prescribers(_ids(spark, sizes["prescribers"]), cfg), "hcp_id")
    slots = generate.gen_note_slots(_ids(spark, sizes["field_notes"]), cfg)
    return {
        "prescribers": prescribers,
        "prescriptions": generate.gen_prescriptions(_ids(spark, sizes["prescriptions"]), cfg),
        "territories": generate.gen_territories(_ids(spark, sizes["territories"]), cfg),
        "targeting": generate.gen_targeting(_ids(spark, sizes["prescribers"]), cfg),
        "field_notes": generate.render_notes(slots, curate.dedupe_prescribers(prescribers)),
    }


def write_raw_layer(tables: dict[str, DataFrame], folder: str) -> None:
    """Write tables as ``<folder>/<name>.parquet``, the layout raw readers expect."""
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")


def generate_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and write a raw layer with as many ids as the given one; return its row counts."""
    raw = Context(spark, data_dir).raw
    counts = {name: raw.table(name).agg(F.count(F.lit(1)).alias("n")).first()["n"]
              for name in ("prescriptions", "territories", "field_notes")}
    counts["prescribers"] = raw.prescribers.select("hcp_id").distinct().count()
    cfg = generate.GeneratorConfig(n_prescribers=max(counts["prescribers"], 1), n_territories=counts["territories"])
    folder = run_folder(spark, "generated")
    write_raw_layer(generate_tables(spark, counts, cfg), folder)
    written = Context(spark, folder).raw
    return quality.table_row_counts({name: written.table(name) for name in
                                     ("prescribers", "prescriptions", "territories", "targeting", "field_notes")})
