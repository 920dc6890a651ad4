"""Reading, staging and joining tables for the corpus operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.session import run_folder

HOT_SHARE = 1000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate once to the shared folder and scan it from there.

    This cuts the lineage, so a lost executor costs a re-read instead of a
    recomputation, and several consumers share one computation.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as ``row, doc``: a unique number and the row itself as a struct.

    Ids may be missing or repeated, so what is decided about single rows is
    joined back by this number. It is written down, so it holds when a task
    runs again.
    """
    row = F.monotonically_increasing_id().alias("row")
    return staged(docs.select(row, F.struct(*[docs[c] for c in docs.columns]).alias("doc")), "numbered-rows")


def located(docs: DataFrame) -> DataFrame:
    """Like ``numbered``, but rows read from files are known by file and place in it, so nothing is written.

    ``docs`` is a table as read, with or without filters. Rows that don't come
    from files are numbered. ``row`` is a struct or a number and fits any
    operator that only compares and hashes ids.
    """
    row = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    try:
        return docs.select(row.alias("row"), F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    except AnalysisException as error:
        if not error.getCondition().startswith("UNRESOLVED_COLUMN"):
            raise
    return numbered(docs)


def cells_for(n_rows: Column, per_cell: int) -> Column:
    """How many cells keep the expected number of rows per cell at ``per_cell``."""
    return F.greatest(F.ceil(n_rows / F.lit(per_cell)), F.lit(1)).cast("long")


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, spread: Column, total: int | None = None) -> DataFrame:
    """Left-join ``groups`` (one row per key, ``size`` = its rows in ``rows``) to ``rows``.

    A key may own a large share of all rows. Keys with more than a thousandth
    of the rows number fewer than a thousand, so those groups are broadcast and
    their rows are spread by ``spread`` (a hash of each row) instead of meeting
    in one task. All other keys meet in an ordinary shuffled join. ``total`` is
    the number of rows, if already known.
    """
    if total is None:
        total = groups.agg(F.sum(size)).first()[0] or 0
    values = [c for c in groups.columns if c != key]
    hot = groups.where(F.col(size) * HOT_SHARE > F.lit(total)).select(key, F.struct(*values).alias("_hot"))
    marked = rows.join(F.broadcast(hot), key, "left").withColumn(
        "_salt", F.when(F.col("_hot").isNull(), F.lit(0)).otherwise(1 + F.pmod(spread, F.lit(1 << 30))).cast("int")
    )
    cold = groups.where(F.col(size) * HOT_SHARE <= F.lit(total)).select(
        key, F.lit(0).alias("_salt"), F.struct(*values).alias("_cold")
    )
    found = F.coalesce("_hot", "_cold")
    return marked.join(cold, [key, "_salt"], "left").select(
        *rows.columns, *[found[c].alias(c) for c in values]
    )


def sample_by_hash(rows: DataFrame, group: str, per_group: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``per_group`` rows of each group: those whose ids have the smallest hashes.

    The hash alone first thins a group to about twice that number, so the task
    that ranks what is left has little to do however large the group is.
    """
    from pyspark.sql import Window

    hashed = F.xxhash64(id_col)
    sizes = staged(rows.groupBy(group).agg(F.count("*").alias("_group_size")), "sample-groups")
    share = hashed / F.lit(float(1 << 64)) + 0.5
    thinned = join_groups(rows, sizes, group, "_group_size", hashed).where(
        share * F.col("_group_size") <= 2 * per_group + 100
    )
    order = Window.partitionBy(group).orderBy(hashed, id_col)
    return thinned.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_group).select(*rows.columns)


def running_total(rows: DataFrame, group: str, position: str, cells: str, value: str, tie: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the group that come earlier.

    Rows are ordered by ``position`` (a double in [0, 1)) and then ``tie``.
    A group of any size is cut into ``cells`` equal stretches of positions:
    totals run over the stretches first and then inside each one, so no task
    sorts a whole group.
    """
    from pyspark.sql import Window

    rows = rows.withColumn("_cell", F.floor(F.col(position) * F.col(cells)))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(group, "_cell")
        .agg(F.sum(value).alias("_sum"))
        .select(group, "_cell", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(group, "_cell").orderBy(position, tie).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(starts, [group, "_cell"])
        .withColumn(out, F.col("_start") + F.col("_inside"))
        .drop("_cell", "_start", "_inside")
    )
