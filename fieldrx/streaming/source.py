"""Streaming sources and the run loop shared by the incremental jobs.

Raw rows land as Parquet files; a job reads them as a file stream with the
declared schema, oldest files first. Every job writes through ``foreachBatch``
into versioned or per-batch tables (see ``fieldrx.sources.layers``), keyed by
the micro-batch id, so a batch replayed after a failure supersedes its own
output instead of adding to it. Offsets and operator state live in the
query's checkpoint folder, which is how a stopped job resumes. State, such as
the ids that have arrived, is kept on disk by Spark's RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob."""
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        head, name = path.rsplit("/", 1)
        return f"{head}/{name[:-1]}[{name[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files under ``path`` (oldest first) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB unless the session names another store.

    A query takes a copy of the session's settings when it starts, so the
    session itself is left as it was.
    """
    named = spark.conf.get(STATE_STORE, None)
    if named is None:
        spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if named is None:
            spark.conf.unset(STATE_STORE)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True, processing_time: str | None = None, output_mode: str = "append"):
    """Run ``handler`` on every micro-batch; returns the started query.

    With ``available_now`` the query processes what has arrived and stops,
    which suits scheduled runs; otherwise it triggers every ``processing_time``.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with state_on_disk(stream.sparkSession):
        return writer.start()
