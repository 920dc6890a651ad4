"""Byte-level BPE: texts to token ids and back.

Text is first cut into slices: contractions, runs of letters, of numbers and of
other signs, each with the space before it, and white space. No regular
expression is involved. Every character has a class, and a class is a function
from the state of a small automaton to its next state. Such functions compose
associatively, so the states of millions of characters come from a blocked scan
over arrays, and neighbouring states tell where slices begin. The bytes of each
distinct slice are then merged pair by pair, lowest rank first, and remembered.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.llm.tables import read
from fieldrx.llm.word_cache import WordCache

# Classes of characters. Those after LETTER are letters that can follow an apostrophe in 's 't 'm 'd 're 've 'll.
BREAK, SPACE, WHITE, NUMBER, OTHER, APOSTROPHE, LETTER, STMD, RV, L, E = range(11)
# States: what the last character was. QUOTE is an apostrophe that opens a slice; QUOTE_RV and QUOTE_L have one more letter.
IN_SPACE, IN_WHITE, IN_NUMBER, IN_OTHER, IN_LETTER, QUOTE, QUOTE_RV, QUOTE_L, CONTRACTED = range(9)
N_STATES = 9
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

BLOCK = 64
CHUNK_CHARS = 250_000
# Encoding and decoding run side by side, and every worker process comes to keep a table of slices.
SLICE_BYTES = 50_000_000
SHORT = 200
NO_RANK = 1 << 40


def character_classes() -> np.ndarray:
    """The class of every code point."""
    of_category = {"L": LETTER, "N": NUMBER}
    classes = np.array([of_category.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    classes[WHITE_SPACE] = WHITE
    for letters, of in ((" ", SPACE), ("'", APOSTROPHE), ("stmd", STMD), ("rv", RV), ("l", L), ("e", E)):
        classes[[ord(letter) for letter in letters]] = of
    return classes


def transitions() -> np.ndarray:
    """Next state by class and state."""
    table = np.full((11, N_STATES), IN_LETTER, np.uint8)
    for of, state in ((BREAK, IN_WHITE), (SPACE, IN_SPACE), (WHITE, IN_WHITE), (NUMBER, IN_NUMBER), (OTHER, IN_OTHER), (APOSTROPHE, QUOTE)):
        table[of] = state
    table[APOSTROPHE, [IN_SPACE, IN_OTHER, QUOTE]] = IN_OTHER
    table[STMD, QUOTE] = table[L, QUOTE_L] = table[E, QUOTE_RV] = CONTRACTED
    table[RV, QUOTE], table[L, QUOTE] = QUOTE_RV, QUOTE_L
    return table


TRANSITIONS = transitions()


def scan_states(classes: np.ndarray) -> np.ndarray:
    """The state after each character, starting as after white space.

    Each block of characters is composed to one function of its first state,
    the functions of all blocks are scanned by doubling, and every block is run
    once more from the state it really begins in.
    """
    n_blocks = -(-len(classes) // BLOCK)
    columns = np.zeros(n_blocks * BLOCK, np.uint8)
    columns[: len(classes)] = classes
    columns = np.ascontiguousarray(columns.reshape(n_blocks, BLOCK).T)
    composed = np.tile(np.arange(N_STATES, dtype=np.uint8), (n_blocks, 1))
    for column in columns:
        composed = TRANSITIONS[column[:, None], composed]
    step = 1
    while step < n_blocks:
        composed[step:] = np.take_along_axis(composed[step:], composed[:-step], axis=1)
        step *= 2
    state = np.empty(n_blocks, np.uint8)
    state[:1] = IN_WHITE
    state[1:] = composed[:-1, IN_WHITE]
    states = np.empty((BLOCK, n_blocks), np.uint8)
    for i, column in enumerate(columns):
        state = states[i] = TRANSITIONS[column, state]
    return states.T.reshape(-1)[: len(classes)]


def slice_starts(classes: np.ndarray) -> np.ndarray:
    """Positions at which a slice begins; ``BREAK`` separates texts and is a slice of its own.

    A solid character begins a slice after a contraction, after white space
    other than a single space, and where the kind of character changes. White
    space begins one where its run does, and at the last sign of a run that
    something follows.
    """
    states = scan_states(classes)
    kind = np.minimum(classes, LETTER)
    kind[kind == APOSTROPHE] = OTHER
    kind[kind == SPACE] = WHITE
    solid = kind > WHITE
    before = np.concatenate([np.array([IN_WHITE], np.uint8), states[:-1]])
    changed = np.concatenate([[True], kind[1:] != kind[:-1]])
    followed = np.concatenate([solid[1:], [False]])
    start = np.where(solid, (before != IN_SPACE) & (changed | (before == CONTRACTED)), changed | followed)
    start |= kind == BREAK
    ended = np.flatnonzero(states == CONTRACTED)
    start[ended - (classes[ended] != STMD)] = False
    return np.flatnonzero(start)


class ByteBpe:
    """Encoder and decoder of one vocabulary, given as lines of a base64 token and its rank."""

    def __init__(self, rank_lines: bytes):
        pairs = [line.split() for line in rank_lines.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(token) for token in tokens], np.int64)
        self.places = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.classes = character_classes()
        self.slices = WordCache(self.merge, SLICE_BYTES)

    def merge(self, piece: str) -> bytes:
        """Token ids of a slice as little-endian 32-bit integers."""
        letters = piece.encode("utf-8", "surrogatepass")
        if letters in self.ranks:
            return self.ranks[letters].to_bytes(4, "little")
        ids = self._merge_short(letters) if len(letters) <= SHORT else self._merge_long(letters)
        return np.array(ids, "<u4").tobytes()

    def _merge_short(self, letters: bytes) -> list[int]:
        """Look through all pairs for the lowest rank: quickest for words."""
        rank_of = self.ranks.get
        parts = [letters[i : i + 1] for i in range(len(letters))]
        pairs = [rank_of(letters[i : i + 2], NO_RANK) for i in range(len(letters) - 1)]
        while pairs and (lowest := min(pairs)) != NO_RANK:
            i = pairs.index(lowest)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank_of(parts[i] + parts[i + 1], NO_RANK)
            if i:
                pairs[i - 1] = rank_of(parts[i - 1] + parts[i], NO_RANK)
        return [self.ranks[part] for part in parts]

    def _merge_long(self, letters: bytes) -> list[int]:
        """Keep all pairs in a heap, so that a slice of any length takes n log n steps."""
        ranks, size = self.ranks, len(letters)
        after, before = array("q", range(1, size + 1)), array("q", range(-1, size - 1))
        waiting = [(rank << 40) + i for i in range(size - 1) if (rank := ranks.get(letters[i : i + 2])) is not None]
        heapify(waiting)
        while waiting:
            rank, i = divmod(heappop(waiting), 1 << 40)
            middle = after[i]
            if not 0 < middle < size or ranks.get(letters[i : after[middle]]) != rank:
                continue
            end = after[i] = after[middle]
            after[middle] = 0
            if end < size:
                before[end] = i
                if (rank := ranks.get(letters[i : after[end]])) is not None:
                    heappush(waiting, (rank << 40) + i)
            if i > 0 and (rank := ranks.get(letters[before[i] : end])) is not None:
                heappush(waiting, (rank << 40) + before[i])
        ids, i = [], 0
        while i < size:
            ids.append(ranks[letters[i : after[i]]])
            i = after[i]
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text. All texts are cut at once."""
        joined = "\n".join(["", *texts])
        classes = self.classes[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")]
        breaks = np.cumsum([0, *[len(text) + 1 for text in texts[:-1]]])
        classes[breaks] = BREAK
        starts = slice_starts(classes)
        firsts = np.searchsorted(starts, breaks)
        bounds = [*starts.tolist(), len(joined)]
        slices = [joined[a:b] for a, b in pairwise(bounds)]
        find = self.slices.__getitem__
        return [
            np.frombuffer(b"".join(map(find, slices[a + 1 : b])), "<u4")
            for a, b in zip(firsts.tolist(), [*firsts[1:].tolist(), len(slices)])
        ]

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """The byte of the text at which each token begins."""
        lengths = self.lengths[ids]
        return np.cumsum(lengths) - lengths

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of consecutive tokens, each copied to its offset."""
        if not len(ids):
            return b""
        lengths = self.lengths[ids]
        shift = np.repeat(self.places[ids] - (offsets - offsets[0]).astype(np.int64), lengths)
        return self.letters[shift + np.arange(len(shift))].tobytes()


_vocabularies: dict[int, ByteBpe] = {}


def _vocabulary(rank_lines: bytes) -> ByteBpe:
    """One vocabulary per worker process, so that later tasks find the slices of earlier ones."""
    key = zlib.crc32(rank_lines)
    if key not in _vocabularies:
        _vocabularies[key] = ByteBpe(rank_lines)
    return _vocabularies[key]


def _shared(spark: SparkSession, rank_file: str):
    with open(rank_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _pieces(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows that hold about ``CHUNK_CHARS`` together."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_CHARS)) + 1
    return pairwise([0, *cuts.tolist(), len(sizes)])


def encode(text: Column, rank_file: str, spark: SparkSession) -> Column:
    """Struct of ``ids`` and ``offsets``, the byte at which each token begins, both as little-endian 32-bit integers.

    A null or empty text has no tokens. Texts are taken whole; a task holds the
    tokens of ``CHUNK_CHARS`` characters or of the longest text.
    """
    shared = _shared(spark, rank_file)

    @F.arrow_udf("ids binary, offsets binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _vocabulary(shared.value)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch), 0).to_numpy(zero_copy_only=False)
            for first, last in _pieces(sizes):
                if first < last:
                    found = bpe.encode([text or "" for text in batch[first:last].to_pylist()])
                    ids = pa.array([i.tobytes() for i in found], pa.binary())
                    offsets = pa.array([bpe.offsets(i).astype("<u4").tobytes() for i in found], pa.binary())
                    yield pa.StructArray.from_arrays([ids, offsets], ["ids", "offsets"])

    return run(text)


def decode(ids: Column, offsets: Column, rank_file: str, spark: SparkSession) -> Column:
    """The bytes of encoded tokens, or of any run of consecutive ones with their offsets; null ids give null."""
    shared = _shared(spark, rank_file)

    @F.arrow_udf("binary")
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        bpe = _vocabulary(shared.value)
        for all_ids, all_offsets in batches:
            sizes = pc.fill_null(pc.binary_length(all_ids), 0).to_numpy(zero_copy_only=False)
            for first, last in _pieces(sizes):
                if first < last:
                    rows = zip(all_ids[first:last].to_pylist(), all_offsets[first:last].to_pylist(), strict=True)
                    yield pa.array(
                        [None if i is None else bpe.decode(np.frombuffer(i, "<u4"), np.frombuffer(o, "<u4")) for i, o in rows], pa.binary()
                    )

    return run(ids, offsets)


def document_tokens(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document with digests of its ids and of the text they decode to."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = read(spark, data_dir, "documents").select("doc_id", encode(F.col("text"), rank_file, spark).alias("t"))
    decoded = encoded.select("doc_id", "t.ids", decode(F.col("t.ids"), F.col("t.offsets"), rank_file, spark).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
