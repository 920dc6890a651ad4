"""Ranked lexical search by exact inner products over ball trees.

A document is a sparse vector with one whole number per term, which grows with
the term's count and shrinks with the document's length. A query weighs its
terms by rarity, and the score is the inner product. Documents are kept in
trees of nested balls. For any document d in a ball with centroid c and radius
r, ``<q, d> <= <q, c> + |q| r``, so subtrees whose bound is below the worst hit
so far are skipped; the most promising ball is opened first, and the documents
of its leaves are scored in whole numbers. Bounds are rounded up by more than
their possible error, so pruning never changes a result.

Each task grows its own trees and hands on only its best hits per query.
Queries come in blocks of bounded size, and a document's vector only holds
terms of the block.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldrx.llm.tables import read, staged

TOP_K = 20
LEAF_DOCS = 48
BLOCK_CHARS = 4_000_000

# Digits, letters and all bytes of non-ASCII characters belong to terms; A-Z are lower-cased and the rest separates.
TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text in order, with repeats."""
    return text.translate(TERM_BYTES).split() if text else []


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms, terms, counts`` of each document with a term; the arrays hold terms of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, ends, found, counts = [], [0], [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                held = Counter(map(known.get, words))
                held.pop(None, None)
                sizes.append(len(words))
                found.extend(held.keys())
                counts.extend(held.values())
                ends.append(len(found))
            offsets = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(found, pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32())),
                ],
                ["doc_id", "n_terms", "terms", "counts"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .mapInArrow(count, f"doc_id {id_type}, n_terms long, terms array<int>, counts array<int>")
        .where("n_terms > 0")
    )


@dataclass
class Vectors:
    """Sparse rows one after the other: row ``i`` is ``terms[starts[i]:starts[i + 1]]`` with its values."""

    rows: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def dot(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * dense[self.terms], self.starts[:-1])

    def dense(self, i: int, width: int) -> np.ndarray:
        row = np.zeros(width, self.values.dtype)
        inside = slice(self.starts[i], self.starts[i + 1])
        row[self.terms[inside]] = self.values[inside]
        return row

    def take(self, chosen: np.ndarray) -> Vectors:
        lengths = np.diff(self.starts)
        inside = np.repeat(chosen, lengths)
        starts = np.concatenate([[0], np.cumsum(lengths[chosen])])
        return Vectors(self.rows[chosen], starts, self.terms[inside], self.values[inside])


class Queries:
    """The queries of a block, and the best hits found for each so far."""

    def __init__(self, vectors: list[dict[int, int]], width: int, k: int):
        self.weights = [(np.array(list(v), np.int64), np.array(list(v.values()), np.int64)) for v in vectors]
        sizes = [len(v) for v in vectors]
        self.starts = np.cumsum([0, *sizes])[:-1]
        self.terms = np.concatenate([t for t, _ in self.weights])
        self.values = np.concatenate([w for _, w in self.weights]).astype(float)
        self.width, self.k = width, k
        self.slack = 8 * np.finfo(float).eps * (width + 8)
        self.hits: list[list[tuple]] = [[] for _ in vectors]

    def bounds(self, centroid: np.ndarray, radius: float) -> np.ndarray:
        """No document of the ball scores higher. Terms that the ball lacks add nothing to the query's length."""
        at = centroid[self.terms]
        products = np.add.reduceat(self.values * at, self.starts)
        lengths = np.sqrt(np.add.reduceat(np.where(at > 0, self.values, 0) ** 2, self.starts))
        return (products + lengths * radius) * (1 + self.slack) + 1

    def least(self, query: int) -> int:
        """The score that a further hit must reach."""
        hits = self.hits[query]
        return hits[-1][0] if len(hits) == self.k else 1

    def add(self, query: int, scores: np.ndarray, ids: list) -> None:
        """Keep the ``k`` highest scores; equal ones by ascending id, null last."""
        hits = self.hits[query] + list(zip(scores.tolist(), ids, strict=True))
        hits.sort(key=lambda hit: (-hit[0], hit[1] is None, hit[1] if hit[1] is not None else 0))
        self.hits[query] = hits[: self.k]


class BallTree:
    """Nested balls over the vectors of some documents, with the bound of every query for each ball."""

    def __init__(self, vectors: Vectors, queries: Queries):
        self.queries = queries
        self.bounds: list[np.ndarray] = []
        self.children: list[tuple[int, int] | None] = []
        self.leaves: dict[int, Vectors] = {}
        waiting = [(vectors, None, 0)]
        while waiting:
            inside, parent, side = waiting.pop()
            node = len(self.bounds)
            if parent is not None:
                self.children[parent][side] = node
            halves = self._measure(inside)
            self.children.append([0, 0] if halves else None)
            if halves:
                waiting += [(half, node, side) for side, half in enumerate(halves)]
            else:
                self.leaves[node] = Vectors(inside.rows, inside.starts, inside.terms, inside.values.astype(np.int64))
        self.bounds = np.array(self.bounds)

    def _measure(self, inside: Vectors) -> list[Vectors] | None:
        """Store the ball's bounds; split it between two far-apart documents unless it is small."""
        width, n = self.queries.width, len(inside.rows)
        squares = np.add.reduceat(inside.values**2, inside.starts[:-1])
        centroid = np.bincount(inside.terms, inside.values, width) / n
        from_centre = squares - 2 * inside.dot(centroid) + centroid @ centroid
        radius = math.sqrt(max(from_centre.max(), 0) + 4 * self.queries.slack * squares.max())
        self.bounds.append(self.queries.bounds(centroid, radius))
        if n <= LEAF_DOCS:
            return None
        one = int(from_centre.argmax())
        to_one = squares + squares[one] - 2 * inside.dot(inside.dense(one, width))
        other = int(to_one.argmax())
        to_other = squares + squares[other] - 2 * inside.dot(inside.dense(other, width))
        nearer = to_one < to_other
        if nearer.all() or not nearer.any():
            nearer = np.arange(n) < n // 2
        return [inside.take(nearer), inside.take(~nearer)]

    def search(self, query: int, ids: list) -> None:
        """Open balls from the highest bound down until none can hold a further hit."""
        terms, weights = self.queries.weights[query]
        dense = np.zeros(self.queries.width, np.int64)
        dense[terms] = weights
        bounds = self.bounds[:, query]
        waiting = [(-bounds[0], 0)]
        while waiting and -waiting[0][0] >= self.queries.least(query):
            node = heapq.heappop(waiting)[1]
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(waiting, (-bounds[child], child))
                continue
            leaf = self.leaves[node]
            scores = leaf.dot(dense)
            good = np.flatnonzero(scores >= self.queries.least(query))
            if len(good):
                self.queries.add(query, scores[good], [ids[row] for row in leaf.rows[good]])


def impacts(counts: np.ndarray, lengths: np.ndarray, n_docs: int, total_terms: int) -> np.ndarray:
    """Value of a term that occurs ``counts`` times in a document of ``lengths`` terms."""
    norm = 75 + (25 * lengths * n_docs) // total_terms
    return (1_000_000_000 * counts) // (1000 * counts + 12 * norm)


def search(docs: DataFrame, items: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best documents of each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``. Only
    scores above 0 count, and equal scores rank by ascending ``doc_id``. Null
    and empty texts have no terms and are never found. Repeated documents are
    hits of their own; an item repeated as a whole is searched once, and items
    that share an id but not a text are ranked separately.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").where("text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = chars // BLOCK_CHARS + 1
    found = None
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        hits = staged(search_block(docs, [(row["item_id"], row["text"]) for row in rows], items.schema["item_id"].dataType.simpleString(), k), "hits")
        found = hits if found is None else found.unionByName(hits)
    return found


def search_block(docs: DataFrame, items: list[tuple], id_type: str, k: int) -> DataFrame:
    """Search for items that fit into memory together."""
    spark = docs.sparkSession
    items = [(item_id, counts) for item_id, text in items if (counts := Counter(terms(text.encode())))]
    vocabulary = {term: i for i, term in enumerate(sorted({term for _, counts in items for term in counts}))}
    vectors = staged(term_vectors(docs, vocabulary), "term-vectors")
    n_docs, total_terms = vectors.agg(F.count("*"), F.sum("n_terms")).first()
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in vocabulary.values()}
    weighted = [{vocabulary[term]: n * weight[vocabulary[term]] for term, n in counts.items()} for _, counts in items]
    shared = spark.sparkContext.broadcast(weighted)
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Queries(shared.value, len(vocabulary), k) if shared.value else None
        for batch in batches:
            if not batch.num_rows:
                continue
            held, id_array = batch.column("terms"), batch.column("doc_id")
            starts = held.offsets.to_numpy().astype(np.int64) - held.offsets[0].as_py()
            counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
            lengths = np.repeat(batch.column("n_terms").to_numpy(), np.diff(starts))
            values = impacts(counts, lengths, n_docs, total_terms).astype(float)
            tree = BallTree(Vectors(np.arange(batch.num_rows), starts, held.flatten().to_numpy(), values), queries)
            ids = id_array.to_pylist()
            for query in range(len(queries.hits)):
                tree.search(query, ids)
        hits = [(q, doc_id, score) for q, found in enumerate(queries.hits if queries else []) for score, doc_id in found]
        if hits:
            query, doc_ids, scores = zip(*hits, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query, pa.int32()), pa.array(doc_ids, id_array.type), pa.array(scores, pa.int64())],
                ["query", "doc_id", "score"],
            )

    hits = vectors.where(F.size("terms") > 0).mapInArrow(best, f"query int, doc_id {doc_type}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], f"query int, item_id {id_type}")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item."""
    return search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
