"""Pack tokenized documents into training sequences of a fixed length.

Documents become token pieces; only those longer than a sequence are cut. Full
pieces are sequences already. The others are dealt into cells of a few thousand
pieces, and a grouping genetic algorithm packs each cell: a child inherits
whole well-filled sequences from one parent and loses the sequences of the
other parent that share pieces with them. What that displaced is swapped for
shorter pieces where it fills a sequence better, and the rest is best-fitted.
Several islands per cell evolve apart until they find nothing better, pass
their elite to a neighbour, and go on.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldrx.llm.tables import read, staged
from fieldrx.llm.word_cache import WordCache

CAPACITY = 2048
END_ID = 0
CELL_PIECES = 4096
ISLANDS = 2
EPOCHS = 2
PATIENCE = 12
PASSED_ON = 20  # one bin in so many
PAIRED = 8  # bins with more pieces swap single ones only

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+"
SPLIT_ASCII = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ \t-\ra-z0-9]+")


class WordEncoder:
    """Token ids of each space-separated word, as little-endian 32-bit integers.

    The tokenizer drops white space and never joins words, so a text's ids are
    its words' ids in a row. Words are encoded once and looked up afterwards.
    Keys are UTF-8 with A-Z in lower case, which the tokenizer does too.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.specials = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.split = regex.compile(SPLIT)
        self.words = WordCache(self._word)
        self.runs = WordCache(self._run)
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        self.letters = {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if text.isascii():
            parts = SPLIT_ASCII.findall(text)
        else:
            parts = self.split.findall(self.tokenizer.normalizer.normalize_str(text))
        return b"".join([self.runs[part] for part in parts])

    def _run(self, part: str) -> bytes:
        shown = "".join([self.letters[b] for b in part.encode()])
        return np.array([token.id for token in self.tokenizer.model.tokenize(shown)], "<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        if any(special in text for special in self.specials):
            return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.words.__getitem__, text.lower().split()))


_encoders: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process, so that later tasks find the words of earlier ones."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token pieces of each document: ``row, doc_id, piece, start, length, ids_crc32`` and optionally ``ids``.

    A document is its token ids followed by ``end_id``; a null text counts as
    empty and is one piece of length 1. ``ids`` are little-endian 32-bit
    integers, and ``ids_crc32`` is their checksum. ``row`` numbers the rows of
    ``docs`` and tells apart those that share an id or have none.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    last = np.array([end_id], "<u4").tobytes()
    ids_type = ", ids: binary" if with_ids else ""

    @F.pandas_udf(f"array<struct<start: bigint, length: bigint, ids_crc32: bigint{ids_type}>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(vocabulary.value)
        for texts in batches:
            rows = []
            for text in texts:
                ids = encoder.encode(text or b"") + last
                parts = [(i, ids[i : i + 4 * capacity]) for i in range(0, len(ids), 4 * capacity)]
                rows.append([
                    {"start": i // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                    | ({"ids": part} if with_ids else {})
                    for i, part in parts
                ])
            yield pd.Series(rows)

    cut_up = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), cut(F.col(text_col).cast("binary")).alias("pieces")
    )
    return cut_up.select("row", "doc_id", F.posexplode("pieces").alias("piece", "p")).select("row", "doc_id", "piece", "p.*")


def best_fit(lengths: list[int], waiting: list[int], bins: list[list[int]], capacity: int) -> None:
    """Put each waiting piece, longest first, into the fullest bin that still has room for it."""
    rooms = sorted((capacity - sum(lengths[i] for i in members), b) for b, members in enumerate(bins))
    for item in sorted(waiting, key=lambda i: -lengths[i]):
        at = bisect_left(rooms, (lengths[item], -1))
        if at == len(rooms):
            bins.append([item])
            room, b = capacity, len(bins) - 1
        else:
            room, b = rooms.pop(at)
            bins[b].append(item)
        if room > lengths[item]:
            insort(rooms, (room - lengths[item], b))


def fitness(lengths: list[int], bins: list[list[int]]) -> tuple[int, int]:
    """Fewer bins first; among those, fuller ones, which leave the room in one place."""
    return len(bins), -sum(sum(lengths[i] for i in members) ** 2 for members in bins)


def exchange(lengths: list[int], waiting: list[int], bins: list[list[int]], capacity: int) -> list[int]:
    """Swap waiting pieces for one or two shorter ones of a bin, where that fills it better; returns those that wait then."""
    rest = sorted((lengths[i], i) for i in waiting)
    for members in bins:
        room = capacity - sum(lengths[i] for i in members)
        if not room or not rest:
            continue
        gain, leaving, at = 0, (), 0
        pairs = combinations(members, 2) if len(members) <= PAIRED else ()
        for out in chain(((i,) for i in members), pairs):
            size = sum(lengths[i] for i in out)
            longest = bisect_left(rest, (size + room + 1, -1)) - 1
            if longest >= 0 and rest[longest][0] - size > gain:
                gain, leaving, at = rest[longest][0] - size, out, longest
        if gain:
            members.append(rest.pop(at)[1])
            for i in leaving:
                members.remove(i)
                insort(rest, (lengths[i], i))
    return [i for _, i in rest]


def crossover(lengths: list[int], giver: list[list[int]], taker: list[list[int]], capacity: int, rng: random.Random) -> list[list[int]]:
    """A child with some of the giver's fullest bins and most of the taker's.

    The taker's emptiest bins and those that share pieces with the giver's are
    taken apart. Few bins are passed on at a time: many would take apart nearly
    all others, and the child would be a plain best fit again.
    """
    ranked = sorted(giver, key=lambda members: -sum(lengths[i] for i in members))
    injected = rng.sample(ranked[: len(ranked) // 2 + 1], -(-len(ranked) // PASSED_ON))
    present = {i for members in injected for i in members}
    kept, displaced = [], []
    for members in sorted(taker, key=lambda members: sum(lengths[i] for i in members)):
        if present.isdisjoint(members):
            kept.append(list(members))
        else:
            displaced += [i for i in members if i not in present]
    emptiest = -(-len(kept) // PASSED_ON)
    displaced += [i for members in kept[:emptiest] for i in members]
    child = [list(members) for members in injected] + kept[emptiest:]
    for _ in range(2):
        displaced = exchange(lengths, displaced, child, capacity)
    best_fit(lengths, displaced, child, capacity)
    return child


def evolve(lengths: list[int], elites: list[list[int]], capacity: int, seed: int) -> list[int]:
    """One epoch of an island: the best packing found, as the bin of each piece.

    It ends when no packing can have fewer bins, or when ``PATIENCE`` children
    in a row have brought no packing with fewer.
    """
    rng = random.Random(seed)
    least = -(-sum(lengths) // capacity)
    population = []
    for bin_of in elites:
        bins: list[list[int]] = [[] for _ in range(max(bin_of) + 1)]
        for item, b in enumerate(bin_of):
            bins[b].append(item)
        population.append(bins)
    while len(population) < 3 and least not in map(len, population):
        bins = []
        first = rng.sample(range(len(lengths)), len(lengths) // 8 * len(population))
        best_fit(lengths, first, bins, capacity)
        chosen = set(first)
        best_fit(lengths, [i for i in range(len(lengths)) if i not in chosen], bins, capacity)
        population.append(bins)
    population.sort(key=lambda bins: fitness(lengths, bins))
    waited = 0
    while len(population[0]) > least and waited < PATIENCE:
        giver, taker = rng.sample(population, 2)
        child = crossover(lengths, giver, taker, capacity, rng)
        waited = 0 if len(child) < len(population[0]) else waited + 1
        population = sorted([*population, child], key=lambda bins: fitness(lengths, bins))[:-1]
    bin_of = [0] * len(lengths)
    for b, members in enumerate(population[0]):
        for item in members:
            bin_of[item] = b
    return bin_of


def _epoch(cells: DataFrame, capacity: int, epoch: int) -> DataFrame:
    @F.pandas_udf("array<int>")
    def run(lengths: pd.Series, elites: pd.Series, seed: pd.Series) -> pd.Series:
        return pd.Series([
            evolve([int(n) for n in row], [[int(b) for b in elite] for elite in given], capacity, int(s))
            for row, given, s in zip(lengths, elites, seed, strict=True)
        ])

    seed = F.col("cell") * 1000 + F.col("island") * 10 + epoch
    return staged(cells.withColumn("packing", run("lengths", "elites", seed)).drop("elites"), "packing-epoch")


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, cell_pieces: int = CELL_PIECES, in_order: bool = False
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``row, piece, length``.

    Every piece gets a place, and the pieces of a sequence follow each other
    without a gap. Sequences of full pieces have ids from 0, mixed ones
    negative ids. ``pieces`` should be a written table: it is read twice.
    Pieces are packed with random others, or ``in_order`` with those of
    neighbouring rows, so that an ordered mix of sources stays mixed.
    """
    full = pieces.where(F.col("length") >= capacity).select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    loose = pieces.where(F.col("length") < capacity)
    if in_order:
        cell = F.floor(F.col("row") / cell_pieces)
    else:
        cell = F.pmod(F.xxhash64("row", "piece"), F.lit(max(1, -(-loose.count() // cell_pieces))))
    cells = staged(
        loose.groupBy(cell.alias("cell")).agg(
            F.sort_array(F.collect_list(F.struct("length", *[c for c in pieces.columns if c != "length"]))).alias("items")
        ),
        "packing-cells",
    )
    islands = cells.select(
        "cell",
        F.transform("items", lambda item: item["length"].cast("int")).alias("lengths"),
        F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.array().cast("array<array<int>>").alias("elites"),
    ).repartition("cell", "island")
    state = _epoch(islands, capacity, 0)
    for epoch in range(1, EPOCHS):
        migrants = state.select("cell", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("packing").alias("migrant"))
        met = state.join(migrants, ["cell", "island"])
        state = _epoch(met.select("cell", "lengths", "island", F.array("packing", "migrant").alias("elites")), capacity, epoch)
    best = state.groupBy("cell").agg(F.min(F.struct(F.array_max("packing").alias("last"), "island", "packing")).alias("best"))
    placed = (
        cells.join(best, "cell")
        .select("cell", F.explode(F.arrays_zip("items", F.col("best.packing").alias("bin"))).alias("z"))
        .select("z.items.*", (-(F.col("cell") * (1 << 20) + F.col("z.bin")) - 1).alias("sequence_id"))
    )
    earlier = Window.partitionBy("sequence_id").orderBy("row", "piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)).cast("long"))
    return full.unionByName(placed)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, in_order: bool = False) -> DataFrame:
    """Tokenize and pack: one row per piece with its place in a training sequence."""
    return pack_pieces(staged(token_pieces(docs, tokenizer_file, capacity), "token-pieces"), capacity, in_order=in_order).drop("row")


def training_sequences(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its token ``ids`` in order."""
    pieces = staged(token_pieces(docs, tokenizer_file, capacity, with_ids=True), "token-pieces")
    placed = pack_pieces(pieces.drop("ids"), capacity)
    return (
        placed.join(pieces.select("row", "piece", "ids"), ["row", "piece"])
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
        .select("sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))
    )


def document_packing(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Place of every document in sequences of 2048 tokens; the tokenizer defaults to one in ``TOKENIZER_DIR``."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read(spark, data_dir, "documents"), tokenizer_file).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
