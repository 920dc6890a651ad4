"""Token counts under a unigram vocabulary, scored once per shared prefix.

The best segmentation of a pre-token is found by dynamic programming over its
prefixes, and the score of a prefix does not depend on what follows it. So
distinct pre-tokens go into a trie whose nodes keep the forward score and token
count of their prefix; a new pre-token only pays for the letters that no
earlier one shared. The count at its last node is stored for later lookups.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.llm.tables import read
from fieldrx.llm.word_cache import WordCache

SPACE = "▁"
MAX_NODES = 400_000
SHARED_LETTERS = 100
TOKEN_COST = 5.0
PRE_TOKEN = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


def load_pieces(model_file: str) -> dict[str, float]:
    """Log-probability of each piece of a SentencePiece vocabulary.

    A unigram model states them. A BPE model only ranks its pieces by
    frequency of their merge, so Zipf's law stands in: probability falls as
    one over the rank, and ``TOKEN_COST`` makes each further token dearer.
    Bytes, which spell out characters that are no piece, come last.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    normal = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = [model.get_score(i) for i in normal]
    if all(score == int(score) for score in scores):
        scores = [-math.log(2 - score) - TOKEN_COST for score in scores]
    return {model.id_to_piece(i): score for i, score in zip(normal, scores, strict=True)}


class PrefixTrie:
    """Token counts of pre-tokens, found through a trie of scored prefixes.

    Counts are remembered within a given size. At ``max_nodes`` only the trie
    starts afresh, and it holds the first ``SHARED_LETTERS`` letters of a
    pre-token; later ones are scored from the last few prefixes, so a text
    without any space takes no more memory than the longest piece needs.
    """

    def __init__(self, pieces: dict[str, float], max_nodes: int = MAX_NODES):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.byte_score = min(pieces.values(), default=0.0) - 1.0
        self.max_nodes = max_nodes
        self.counts = WordCache(self.score, 120_000_000)
        self.counts[""] = 0
        self._start_afresh()

    def _start_afresh(self) -> None:
        self.root: tuple[dict, float, int] = ({}, 0.0, 0)
        self.n_nodes = 0

    def score(self, pre_token: str) -> int:
        if self.n_nodes >= self.max_nodes:
            self._start_afresh()
        path = [self.root]
        for end, letter in enumerate(pre_token[:SHARED_LETTERS], 1):
            children = path[-1][0]
            node = children.get(letter)
            if node is None:
                node = children[letter] = ({}, *self._forward(pre_token, end, path))
                self.n_nodes += 1
            path.append(node)
        for end in range(SHARED_LETTERS + 1, len(pre_token) + 1):
            path.append((None, *self._forward(pre_token, end, path)))
            if len(path) > 100 * self.longest:
                del path[: -self.longest]
        return path[-1][2]

    def _forward(self, text: str, end: int, path: list) -> tuple[float, int]:
        """Best score of ``text[:end]`` and its tokens; equal scores prefer fewer tokens. ``path`` ends with ``text[:end - 1]``."""
        best, tokens = -math.inf, 0
        for start in range(max(0, end - self.longest), end):
            piece = self.pieces.get(text[start:end])
            if piece is not None:
                before = path[start - end]
                score, count = before[1] + piece, before[2] + 1
                if score > best or (score == best and count < tokens):
                    best, tokens = score, count
        if tokens == 0:
            n_bytes = len(text[end - 1].encode("utf-8", "surrogatepass"))
            return path[-1][1] + n_bytes * self.byte_score, path[-1][2] + n_bytes
        return best, tokens


_tries: dict[int, PrefixTrie] = {}


def _trie(pieces: dict[str, float], key: int) -> PrefixTrie:
    """One trie per worker process and vocabulary, so that later tasks find the words of earlier ones."""
    if key not in _tries:
        _tries[key] = PrefixTrie(pieces)
    return _tries[key]


def pre_tokens(text: str) -> list[str]:
    """Split where no piece can reach across: before a run of spaces and around line feeds."""
    marked = SPACE + text.replace(" ", SPACE)
    if SPACE * 2 in marked or "\x00" in marked or f"{SPACE}\n" in marked:
        return PRE_TOKEN.findall(marked)
    return marked.replace(SPACE, "\x00" + SPACE).replace("\n", "\x00\n\x00").split("\x00")


def count_tokens(text, pieces: dict[str, float], spark: SparkSession):
    """Column expression: struct of ``n_tokens`` and ``n_pre_tokens`` for a text column.

    A null or empty text has no tokens.
    """
    shared = spark.sparkContext.broadcast(pieces)
    key = zlib.crc32(repr(sorted(pieces.items())).encode())

    @F.pandas_udf("n_tokens long, n_pre_tokens long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        find = _trie(shared.value, key).counts.__getitem__
        for texts in batches:
            rows = []
            for text in texts:
                found = pre_tokens(text) if text else []
                rows.append((sum(map(find, found)), len(found) - found.count("")))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_pre_tokens"])

    return count(text)


def document_token_counts(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens in each document; the vocabulary defaults to the one in ``TOKENIZER_DIR``."""
    pieces = load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read(spark, data_dir, "documents")
    return docs.select("doc_id", count_tokens(F.col("text"), pieces, spark).alias("c")).select("doc_id", "c.*")
