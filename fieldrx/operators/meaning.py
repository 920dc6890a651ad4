"""Search by meaning: notes whose embedding points the same way as the request's.

Note vectors are dealt into clusters around centres found by k-means. A request
is compared with the centres first and then only with the notes of its nearest
clusters. Requests about one prescriber look through all clusters, as few notes
pass their filter. Similarity is the cosine.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldrx.functions.labels import canonical
from fieldrx.functions.text import strip_ws

CENTRE_SAMPLE = 100_000
NOTES_PER_CLUSTER = 200
MAX_CLUSTERS = 1024
PROBED_SHARE = 0.25
RANK_OFFSET = 60


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def unit_vectors(embeddings: DataFrame, id_col: str) -> DataFrame:
    """``id_col, vector`` of unit length, one per id. Missing and all-zero embeddings have no direction and are left out."""
    one = embeddings.where(F.col(id_col).isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x))).groupBy(
        id_col).agg(F.min("embedding").cast("array<double>").alias("_e"))
    length = F.sqrt(dot(F.col("_e"), F.col("_e")))
    return one.withColumn("_l", length).where(F.col("_l") > 0).select(id_col, F.transform("_e", lambda x: x / F.col("_l")).alias("vector"))


def find_centres(vectors: DataFrame, seed: int = 7) -> list[list[float]]:
    """Centres of the vectors, by spherical k-means on at most about ``CENTRE_SAMPLE`` of them.

    There is a centre per ``NOTES_PER_CLUSTER`` vectors, ``MAX_CLUSTERS`` at most.
    """
    n = vectors.count()
    if n == 0:
        return []
    rows = vectors.select(array_to_vector("vector").alias("features"))
    if n > CENTRE_SAMPLE:
        rows = rows.sample(CENTRE_SAMPLE / n, seed)
    k = min(max(n // NOTES_PER_CLUSTER, 2), MAX_CLUSTERS)
    model = KMeans(k=k, seed=seed, distanceMeasure="cosine", maxIter=10).fit(rows)
    return [[float(x) for x in centre] for centre in model.clusterCenters()]


def _nearest(vector: Column, centres: list[list[float]], n: int) -> Column:
    """Numbers of the ``n`` centres most similar to the vector."""
    known = F.array(*[F.struct(F.lit(i).alias("cluster"), F.lit(centre).alias("centre")) for i, centre in enumerate(centres)])
    ranked = F.array_sort(F.transform(known, lambda c: F.struct((-dot(vector, c["centre"])).alias("d"), c["cluster"].alias("cluster"))))
    return F.slice(ranked, 1, n)["cluster"]


def assign_clusters(vectors: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Add the ``cluster`` of each vector."""
    if not centres:
        return vectors.withColumn("cluster", F.lit(0))
    return vectors.withColumn("cluster", _nearest(F.col("vector"), centres, 1)[0])


def nearest_notes(notes: DataFrame, centres: list[list[float]], asked: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, meaning_rank, note_id, similarity``: the ``k`` most similar notes that pass each request's filters.

    ``notes`` has ``note_id, vector, cluster, doc_type, region, hcp_id``.
    """
    filters = queries.select(
        "query_id", F.lower(strip_ws("doc_type")).alias("_doc_type"), F.col("region").isNotNull().alias("_by_region"),
        canonical("region", "region").alias("_region"), F.col("hcp_id").alias("_hcp"))
    probes = max(1, round(len(centres) * PROBED_SHARE)) if len(centres) > 8 else len(centres)
    every = F.array(*[F.lit(i) for i in range(max(len(centres), 1))])
    near = _nearest(F.col("_q"), centres, probes) if centres else every
    wanted = asked.select("query_id", F.col("vector").alias("_q")).join(filters, "query_id").withColumn(
        "cluster", F.explode(F.when(F.col("_hcp").isNull(), near).otherwise(every)))
    pairs = wanted.join(notes, "cluster").where(
        (F.col("_doc_type").isNull() | (F.col("_doc_type") == F.lower(strip_ws("doc_type"))))
        & (~F.col("_by_region") | (F.col("_region") == F.col("region")))
        & (F.col("_hcp").isNull() | (F.col("_hcp") == F.col("hcp_id"))))
    scored = pairs.select("query_id", "note_id", dot(F.col("_q"), F.col("vector")).alias("similarity"))
    w = Window.partitionBy("query_id").orderBy(F.round("similarity", 6).desc(), "note_id")
    return scored.withColumn("meaning_rank", F.row_number().over(w)).where(F.col("meaning_rank") <= k).select(
        "query_id", "meaning_rank", "note_id", "similarity")


def fuse_ranks(words: DataFrame, near: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best notes by reciprocal ranks: a note earns ``1 / (60 + rank)`` from each search that found it."""
    found = words.select("query_id", "note_id", F.col("hit_rank").alias("keyword_rank")).join(
        near.select("query_id", "note_id", "meaning_rank"), ["query_id", "note_id"], "full")
    part = [F.coalesce(F.lit(1.0) / (F.col(c) + RANK_OFFSET), F.lit(0.0)) for c in ("keyword_rank", "meaning_rank")]
    w = Window.partitionBy("query_id").orderBy(F.desc("score"), "note_id")
    return found.withColumn("score", part[0] + part[1]).withColumn("hit_rank", F.row_number().over(w)).where(
        F.col("hit_rank") <= k).select("query_id", "hit_rank", "note_id", "score", "keyword_rank", "meaning_rank")
