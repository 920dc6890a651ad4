"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of equal token counts. Van der Corput points,
mapped through the cumulative slot quotas, say which source fills each slot, so
every stretch of the schedule holds the sources in their target proportions.
The r-th slot of a source takes the r-th block of its documents in shuffled
order, starting over when the source is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldrx.llm.tables import cells_for, join_groups, read, running_total, staged

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 4096
PER_CELL = 10_000
POINT_BITS = 40


def targets(sources: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Target words per source: the total shared by weight, capped at ``max_repeats`` times its size.

    Sharing the excess again until no source is above its cap ends at
    ``min(cap, level * weight)`` for one common level. It is found by ordering
    the sources by the level at which they reach their cap. ``sources`` has one
    row per source, so these windows sort source names, never documents.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    by_cap = Window.orderBy("full_at", "source_no")
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("source_no"), F.lit(len(weights))) + 1).cast("int"))
    capped = F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1))
    weight_left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(capped, F.lit(0.0))) / weight_left)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))))
        .drop("cap", "full_at", "level", "weight")
    )


def _quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Per source: words to take, blocks, slots, and where its slots start on the unit interval."""
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    size = F.greatest(F.col("source_size"), F.lit(1))
    return (
        sources.withColumn("take", F.round("target").cast("long"))
        .withColumn("n_blocks", F.ceil(size / block_words))
        .withColumn("rest", F.pmod(F.col("take"), size))
        .withColumn("n_slots", F.floor(F.col("take") / size) * F.col("n_blocks") + F.ceil(F.col("rest") / block_words))
        .withColumn("first_point", F.coalesce(F.sum("n_slots").over(before), F.lit(0)))
    )


def _van_der_corput(point: Column) -> Column:
    """Schedule position in [0, 1) of a grid point: its binary digits mirrored at the point."""
    mirrored = F.conv(F.reverse(F.lpad(F.bin(point), POINT_BITS, "0")), 2, 10).cast("double")
    return mirrored / F.lit(float(1 << POINT_BITS))


def schedule(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix in order: ``position, source_no, repeat, block, take_words``, one row per slot.

    ``sources`` is the result of ``targets``.
    """
    quotas = _quotas(sources, block_words)
    last = F.least(F.col("chunk") + PER_CELL, F.col("n_slots")) - 1
    slots = (
        quotas.where("n_slots > 0")
        .withColumn("cells", cells_for(F.col("n_slots"), PER_CELL))
        .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_slots") - 1, F.lit(PER_CELL).cast("long"))))
        .withColumn("slot", F.explode(F.sequence(F.col("chunk"), last)))
        .withColumn("point", F.col("first_point") + F.col("slot"))
        .withColumn("position", _van_der_corput(F.col("point")))
        .withColumn("one", F.lit(1))
    )
    ranked = running_total(slots, "source_no", "position", "cells", "one", "point", "rank")
    block = F.pmod(F.col("rank"), F.col("n_blocks"))
    full = F.least(F.lit(block_words), F.col("source_size") - F.col("block") * block_words)
    is_last = (F.col("rank") == F.col("n_slots") - 1) & (F.col("rest") > 0)
    return ranked.withColumn("block", block).select(
        "position",
        "source_no",
        F.floor(F.col("rank") / F.col("n_blocks")).alias("repeat"),
        "block",
        F.when(is_last, F.least(full, F.col("rest") - F.col("block") * block_words)).otherwise(full).alias("take_words"),
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words of each document the mix takes.

    Sources in code-point order, null last, get ``weights`` in turn. A null
    text has no words; a document without words is never taken. Returns one row
    per input row: ``doc_id, size, source_size, target, taken, positions``.
    ``taken`` can be a part of the last document of a source's final block.
    ``positions`` are the places in the schedule, from 0 to 1, at which the mix
    comes to the document's first word: one for each time, in order, null if
    never. Rows count for themselves, also those without an id or with a
    repeated one. The shuffle is a keyed hash, so reruns agree.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))
    sized = staged(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            key.alias("source_key"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            (F.pmod(F.xxhash64(id_col, text_col, F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))).alias("place"),
        ),
        "document-sizes",
    )
    sources = sized.groupBy("source_key").agg(
        F.first("source").alias("source"), F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    sources = staged(targets(sources, weights, max_repeats), "source-targets")
    per_source = sources.select("source_key", "source_no", "source_size", "target", "n_docs")
    shuffled = join_groups(sized.drop("source"), per_source, "source_key", "n_docs", F.xxhash64("place"))
    shuffled = staged(
        running_total(
            shuffled.withColumn("cells", cells_for(F.col("n_docs"), PER_CELL)),
            "source_no", "place", "cells", "size", "doc_id", "start",
        ).select("doc_id", "source_no", "size", "source_size", "target", "start"),
        "shuffled-documents",
    )
    slots = (
        schedule(sources, block_words)
        .groupBy("source_no", "block")
        .agg(F.collect_list(F.struct("position", "take_words")).alias("slots"))
    )
    # No two documents with words start at the same word of a source.
    key = ["source_no", "start"]
    worded = shuffled.where("size > 0")
    end = F.col("start") + F.col("size")
    first_block = F.floor(F.col("start") / block_words)
    spans = worded.select(
        *key, end.alias("end"), F.explode(F.sequence(first_block, F.floor((end - 1) / block_words))).alias("block")
    )
    from_word = F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0))
    to_word = F.least(F.col("end") - F.col("block") * block_words, F.lit(block_words))
    part = F.greatest(F.least("to_word", "slot.take_words") - F.col("from_word"), F.lit(0))
    begins = (F.col("block") == first_block) & (part > 0)
    taken = (
        spans.join(slots, ["source_no", "block"])
        .select(*key, "block", F.explode("slots").alias("slot"), from_word.alias("from_word"), to_word.alias("to_word"))
        .groupBy(*key)
        .agg(F.sum(part).alias("taken"), F.sort_array(F.collect_list(F.when(begins, F.col("slot.position")))).alias("positions"))
    )
    found = worded.join(taken, key, "left").unionByName(shuffled.where("size = 0"), allowMissingColumns=True)
    return found.select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.when(F.size("positions") > 0, F.col("positions")).alias("positions"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes from each document, its source's target, and where it first comes in the mix."""
    return mix_sources(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", F.get("positions", F.lit(0)).alias("first_position")
    )
