"""Join texts whose word n-grams overlap, with Bayesian pruning of candidates.

Texts with the same set of n-grams form one class, and one member stands for
it. Representatives that share a band of MinHash values become candidates; the
candidates of a connected group meet in one task. There, pairs are compared a
few MinHash values at a time and dropped once the posterior probability of
reaching the threshold is below a tolerance. What remains is verified exactly
on the n-gram sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldrx.llm.tables import join_groups, read, staged

WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-7
BANDS = 32
BAND_ROWS = 6
STEP = 16
CHUNK_DOCS = 512

_rng = np.random.default_rng(5)
FACTORS = _rng.integers(1, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
SLOPES = _rng.integers(1, 1 << 31, BANDS * BAND_ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _rng.integers(0, 1 << 32, BANDS * BAND_ROWS, np.uint32)


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; a shorter text is one run.

    Words are separated by ASCII white space; A-Z count as lower case.
    """
    words = text.lower().split()
    codes = np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1)
    if len(codes) < WORDS:
        codes = np.concatenate([codes, np.zeros(WORDS - len(codes), np.uint64)]) if len(codes) else codes
    n = len(codes) - WORDS + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(WORDS):
        mixed += codes[i : i + n] * FACTORS[i]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minhash(hashes: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty set, computed in slices so that memory stays small."""
    low = (hashes >> np.uint64(16)).astype(np.uint32)[:, None]
    slices = [(low[i : i + 2048] * SLOPES + SHIFTS).min(0) for i in range(0, len(low), 2048)]
    return np.minimum.reduce(slices)


def matches_needed(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Fewest equal values among ``compared`` that keep a pair.

    With a uniform prior the similarity has a Beta posterior, whose upper tail
    equals a binomial sum: P(s >= t | m of n) = P(Bin(n + 1, t) <= m).
    """
    tail = 0.0
    for m in range(compared + 1):
        tail += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if tail >= tolerance:
            return m
    return compared


def similar_pairs(texts: list[bytes], part: np.ndarray, across: bool, threshold: float = THRESHOLD) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of texts with Jaccard similarity of at least ``threshold``.

    With ``across`` only pairs of different ``part`` are compared.
    """
    sets = [shingles(text) for text in texts]
    values = np.stack([minhash(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    known, codes = np.unique(np.concatenate(sets), return_inverse=True)
    seen = np.zeros(len(known), bool)
    needed = {end: matches_needed(end, threshold) for end in range(STEP, values.shape[1] + 1, STEP)}
    left, right = [], []
    for i in range(len(texts) - 1):
        others = np.arange(i + 1, len(texts))
        if across:
            others = others[part[others] != part[i]]
        equal = np.zeros(len(others), np.int64)
        for end, need in needed.items():
            equal = equal + (values[others, end - STEP : end] == values[i, end - STEP : end]).sum(1)
            others, equal = others[equal >= need], equal[equal >= need]
            if not len(others):
                break
        if not len(others):
            continue
        own = codes[starts[i] : starts[i + 1]]
        seen[own] = True
        common = np.array([np.count_nonzero(seen[codes[starts[j] : starts[j + 1]]]) for j in others])
        seen[own] = False
        found = others[common >= threshold * (sizes[i] + sizes[others] - common) - 1e-9]
        left.append(np.full(len(found), i))
        right.append(found)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, set_id, bands``: identity of the n-gram set and one key per MinHash band."""

    @F.pandas_udf("set_id binary, bands array<long>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            ids, keys = [], []
            for text in texts:
                hashes = shingles(text or b"")
                ids.append(hashlib.md5(hashes.tobytes()).digest())
                if len(hashes):
                    rows = minhash(hashes).reshape(BANDS, BAND_ROWS).astype(np.uint64)
                    mixed = (rows * np.arange(3, 3 + 2 * BAND_ROWS, 2, np.uint64) * FACTORS[0]).sum(1, dtype=np.uint64)
                    mixed = (mixed ^ (mixed >> np.uint64(31))) * FACTORS[1] + np.arange(BANDS, dtype=np.uint64)
                    keys.append(mixed.view(np.int64))
                else:
                    keys.append(np.zeros(0, np.int64))
            yield pd.DataFrame({"set_id": ids, "bands": keys})

    return docs.select(F.col(id_col).alias("doc_id"), sketch(F.col(text_col).cast("binary")).alias("s")).select("doc_id", "s.*")


def connected(members: DataFrame) -> DataFrame:
    """``item, label`` for rows of ``item, bucket``: items that share buckets, directly or in a chain, share a label.

    The label is the smallest item. Each round passes the smallest label of a
    bucket to its members; rounds are as many as the longest chain is long.
    """
    state = members.withColumn("label", F.col("item"))
    own = Window.partitionBy("item")
    total = members.count()
    while True:
        buckets = state.groupBy("bucket").agg(F.min("label").alias("low"), F.count("*").alias("n_members"))
        state = staged(
            join_groups(state, buckets, "bucket", "n_members", F.xxhash64("item"), total).select(
                "item", "bucket", F.min("low").over(own).alias("label"), (F.min("low").over(own) < F.col("label")).alias("moved")
            ),
            "connected-round",
        )
        if not state.agg(F.max("moved")).first()[0]:
            return state.groupBy("item").agg(F.min("label").alias("label"))
        state = state.drop("moved")


def _verified(groups: DataFrame, threshold: float, id_type: str) -> DataFrame:
    """Links and local labels of the representatives that meet in each block."""

    def verify(block: pd.DataFrame) -> pd.DataFrame:
        ids, weights = block["doc_id"].to_numpy(), block["class_size"].to_numpy()
        links = np.zeros(len(ids), np.int64)
        rank = np.argsort(np.argsort(ids, kind="stable"), kind="stable")
        labels = rank.copy()
        for _, rows in block.groupby("family").indices.items():
            if len(rows) < 2:
                continue
            across = bool(block["across"].iloc[rows[0]])
            a, b = similar_pairs(block["text"].iloc[rows].tolist(), block["chunk"].to_numpy()[rows], across, threshold)
            a, b = rows[a], rows[b]
            np.add.at(links, a, weights[b])
            np.add.at(links, b, weights[a])
            while len(a):
                low = np.minimum(labels[a], labels[b])
                if (labels[a] == low).all() and (labels[b] == low).all():
                    break
                np.minimum.at(labels, a, low)
                np.minimum.at(labels, b, low)
        by_rank = np.empty(len(ids), ids.dtype)
        by_rank[rank] = ids
        return pd.DataFrame({"item": ids, "links": links, "bucket": by_rank[labels]})

    return groups.groupBy("block").applyInPandas(verify, f"item {id_type}, links long, bucket {id_type}")


def join_similar(docs: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Class and number of links of every document: ``doc_id, class_id, n_links, copy_of``.

    Two documents are linked if the Jaccard similarity of their five-word runs
    is at least ``threshold``. ``n_links`` counts a document's links, copies
    included; ``class_id`` is the smallest id reachable over links; ``copy_of``
    is the smallest id with the same runs. Texts without a word (null, empty,
    blank) are copies of each other and linked to nothing else. A row without
    an id is counted as a copy but never represents a class.

    Banding misses a pair just at 0.8 once in 16,000 times, a closer one more
    rarely. A group of more than ``CHUNK_DOCS`` different texts is cut into
    chunks that are compared two at a time in separate tasks.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    sketched = staged(sketches(docs, id_col, text_col), "ngram-sketches")
    classes = staged(
        sketched.groupBy("set_id").agg(
            F.min("doc_id").alias("copy_of"), F.count("*").alias("class_size"), F.min_by("bands", "doc_id").alias("bands")
        ),
        "ngram-classes",
    )
    bands = classes.where("copy_of is not null").select(F.col("copy_of").alias("item"), F.explode("bands").alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.count("*").alias("n_members")).where("n_members > 1")
    members = join_groups(bands, shared, "bucket", "n_members", F.xxhash64("item")).where("n_members > 1")
    families = connected(staged(members.select("item", "bucket"), "ngram-candidates"))
    sizes = families.groupBy("label").agg(F.count("*").alias("family_size"))
    families = staged(join_groups(families, sizes, "label", "family_size", F.xxhash64("item")), "ngram-families")
    n_blocks = max(1, families.count() // (CHUNK_DOCS // 2))
    n_chunks = F.ceil(F.col("family_size") / CHUNK_DOCS).cast("long")
    texts = (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
        .join(families.withColumnRenamed("item", "doc_id").hint("merge"), "doc_id")
        .join(classes.select(F.col("copy_of").alias("doc_id"), "class_size"), "doc_id")
        .dropDuplicates(["doc_id"])
        .withColumn("chunk", F.pmod(F.xxhash64("doc_id"), n_chunks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)))
    )
    pair = F.struct(F.least("chunk", "other").alias("a"), F.greatest("chunk", "other").alias("b"))
    whole_families = F.pmod(F.xxhash64("label"), F.lit(n_blocks))
    block = F.struct(F.when(n_chunks == 1, whole_families).otherwise(F.xxhash64("label")), n_chunks, pair)
    verified = staged(
        _verified(
            texts.select(
                "doc_id", "text", "class_size", "chunk", F.col("label").alias("family"), block.alias("block"),
                (pair["a"] != pair["b"]).alias("across"),
            ),
            threshold,
            id_type,
        ),
        "ngram-links",
    )
    labels = connected(staged(verified.select("item", "bucket").distinct(), "ngram-groups"))
    linked = verified.groupBy("item").agg(F.sum("links").alias("links")).join(labels, "item")
    decided = classes.select("set_id", "copy_of", "class_size").join(linked.withColumnRenamed("item", "copy_of"), "copy_of", "left")
    return join_groups(sketched.select("doc_id", "set_id"), staged(decided, "ngram-decisions"), "set_id", "class_size", F.xxhash64("doc_id")).select(
        "doc_id",
        F.coalesce("label", "copy_of").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("class_size") - 1).alias("n_links"),
        "copy_of",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of near duplicates of every document."""
    return join_similar(read(spark, data_dir, "documents"))
