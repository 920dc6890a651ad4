"""Partition layout helpers: parallelism of text work, rows per task and keys of outer joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASK_ROWS = 250_000


def target_partitions(df: DataFrame) -> int:
    """The configured shuffle parallelism of the session that owns ``df``."""
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), spark.sparkContext.defaultParallelism)


def shuffled_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``df``, with those equal in ``keys`` in one task and about ``TASK_ROWS`` rows in each.

    For grouping by ``keys`` that hardly ever repeat: counting them before the
    shuffle would hold nearly all rows of a part of a file in one task. The rows
    are counted first, which is cheap only for a table read from files.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // TASK_ROWS))
    return df.repartition(tasks, *keys)


def spread_null_key(key: Column, row_id: Column) -> Column:
    """A join key that spreads missing keys instead of piling them on one partition.

    Hash partitioning sends every NULL key of an outer join to the same task
    (2-3% of all facts here). A missing key is replaced by a value built from
    the row's own id behind a control character, which is unique, hashes
    evenly and can never equal a real key.
    """
    return F.coalesce(key, F.concat(F.lit("\u0000"), row_id.cast("string")))
