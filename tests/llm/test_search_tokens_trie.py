"""Ball-tree search, byte-level BPE and the conversation trie against brute force on small made-up tables."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter
from sys import getsizeof

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldrx.llm import ball_tree_search, byte_bpe
from fieldrx.llm.conversation_trie import BLOCK, conversation_trie, subtree_totals
from fieldrx.llm.word_cache import WordCache

RNG = random.Random(11)
WORDS = ["".join(RNG.choices("abdeiklmnorstu", k=RNG.randint(2, 7))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(RNG.choices(WORDS, weights=range(1, 301), k=n))


def test_word_cache_keeps_frequent_words_within_its_size():
    computed = Counter()

    def double(word):
        computed[word] += 1
        return word * 2

    cache = WordCache(double, max_bytes=20_000)
    for i in range(2_000):
        assert cache["often"] == "oftenoften"
        assert cache[f"once{i}"] == f"once{i}" * 2
        assert cache.used <= 20_300
    assert computed["often"] == 1
    assert len(cache) + len(cache.older) < 300
    assert cache["x" * 5_000] == "x" * 10_000
    assert "x" * 5_000 not in cache


# Search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def brute_force_hits(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    counts = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs]
    counts = [(i, c, c.total()) for i, c in counts if c]
    n_docs, total = len(counts), sum(n for *_, n in counts)
    holding = Counter(term for _, c, _ in counts for term in c)
    hits = set()
    for item_id, text in items:
        query = Counter(TERM.findall((text or "").translate(LOWER)))
        found = []
        for i, c, n in counts:
            norm = 75 + 25 * n * n_docs // total
            score = sum(
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * norm))
                for t, times in query.items()
            )
            if score > 0:
                found.append((-score, i is None, i or 0))
        hits |= {(item_id, rank, None if null else i, -score) for rank, (score, null, i) in enumerate(sorted(found)[:k], 1)}
    return hits


@pytest.fixture(scope="module")
def searched():
    copy = prose(40)
    docs = [(i, prose(RNG.randint(1, 80))) for i in range(700)]
    docs += [(900 - i, copy) for i in range(60)] + [(None, copy)]
    docs += [(1000, None), (1001, ""), (1002, "-- !!"), (1003, "ÉCLAIR éclair É9 Z"), (1004, prose(20_000)), (5, docs[5][1])]
    items = [(1, copy), (2, docs[3][1]), (3, docs[7][1] + " " + docs[7][1]), (4, "éclair É9 unseen"), (5, None), (6, ""), (7, WORDS[0]), (8, prose(300))]
    return docs, items


@pytest.mark.parametrize("block_chars", [4_000_000, 1_000])
def test_search_equals_brute_force(spark, searched, monkeypatch, block_chars):
    monkeypatch.setattr(ball_tree_search, "BLOCK_CHARS", block_chars)
    docs, items = searched
    rows = spark.createDataFrame([(i, text, 0, "x") for i, text in docs], "doc_id long, text string, score int, terms string")
    asked = spark.createDataFrame(items + items[:1], "item_id long, text string")
    got = [tuple(row) for row in ball_tree_search.search(rows.repartition(3), asked, 10).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force_hits(docs, items, 10)


def test_search_of_nothing_finds_nothing(spark, searched):
    docs = spark.createDataFrame(searched[0], "doc_id long, text string")
    items = spark.createDataFrame(searched[1], "item_id long, text string")
    assert ball_tree_search.search(docs.limit(0), items).count() == 0
    assert ball_tree_search.search(docs, items.limit(0)).count() == 0
    assert ball_tree_search.search(docs, items.where("item_id = 6")).count() == 0


def test_balls_far_from_the_query_stay_closed(monkeypatch):
    """Two groups of documents without common terms: a query for one leaves most balls closed."""
    rows = [{RNG.randrange(20) + 50 * (i % 2): 1.0 + RNG.randrange(9) for _ in range(8)} for i in range(2_000)]
    starts = np.cumsum([0, *map(len, rows)])
    vectors = ball_tree_search.Vectors(
        np.arange(len(rows)), starts, np.array([t for row in rows for t in row]), np.array([v for row in rows for v in row.values()])
    )
    queries = ball_tree_search.Queries([{1: 3, 5: 2}], 100, 5)
    tree = ball_tree_search.BallTree(vectors, queries)
    opened = []
    dot = ball_tree_search.Vectors.dot
    monkeypatch.setattr(ball_tree_search.Vectors, "dot", lambda self, dense: opened.append(self.rows) or dot(self, dense))
    tree.search(0, list(range(len(rows))))
    scores = sorted((-3 * row.get(1, 0) - 2 * row.get(5, 0), i) for i, row in enumerate(rows))[:5]
    assert queries.hits[0] == [(-score, i) for score, i in scores]
    assert 0 < len(opened) < len(tree.leaves) / 2


# Byte-level BPE

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def tiktoken_encoding(rank_file):
    import tiktoken

    with open(rank_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, rank_file, tiktoken_encoding):
    # Made-up strings of signs that meet at the borders of slices.
    signs = ["'", "'", "s", "t", "r", "e", "v", "l", "m", "d", "a", "B", " ", " ", "\n", "\t", "1", "²", "!", "é", "日", " ", "　", "😀", "́"]
    texts = ["".join(RNG.choices(signs, k=RNG.randint(1, 14))) for _ in range(3_000)]
    texts += [None, "", "'ll", "'rx", "''re", "a  b", "end  ", "x" * 30_000, "the" * 3_000, " " * 999 + "z", prose(9_000), "\x00", "<|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = docs.select("doc_id", byte_bpe.encode(F.col("text"), rank_file, spark).alias("t")).select("doc_id", "t.*")
    rows = encoded.select("*", byte_bpe.decode(F.col("ids"), F.col("offsets"), rank_file, spark).alias("decoded")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids == tiktoken_encoding.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    assert docs.limit(0).select(byte_bpe.encode(F.col("text"), rank_file, spark)).count() == 0


def test_a_run_of_tokens_decodes_to_its_part_of_the_text(rank_file):
    with open(rank_file, "rb") as file:
        bpe = byte_bpe.ByteBpe(file.read())
    text = prose(50) + " 日本 😀"
    (ids,) = bpe.encode([text])
    offsets = bpe.offsets(ids)
    for first, last in [(0, len(ids)), (3, 9), (len(ids) - 4, len(ids)), (5, 5)]:
        end = offsets[last] if last < len(ids) else len(text.encode())
        begin = offsets[first] if first < len(ids) else end
        assert bpe.decode(ids[first:last], offsets[first:last]) == text.encode()[begin:end]


def test_remembered_slices_stay_small(rank_file):
    """Several workers of an executor keep such a table at once."""
    with open(rank_file, "rb") as file:
        bpe = byte_bpe.ByteBpe(file.read())
    # Made-up numbers: 750,000 different slices.
    bpe.encode([" ".join(map(str, range(start, start + 50_000))) for start in range(1_000_000, 1_750_000, 50_000)])
    tables = [bpe.slices, bpe.slices.older]
    held = sum(getsizeof(table) + sum(getsizeof(key) + getsizeof(value) for key, value in table.items()) for table in tables)
    assert held < 75_000_000


def test_blocks_join_to_the_states_of_one_long_run():
    classes = np.array(RNG.choices(range(11), k=10 * byte_bpe.BLOCK + 7), np.uint8)
    state, expected = byte_bpe.IN_WHITE, []
    for of in classes:
        state = byte_bpe.TRANSITIONS[of, state]
        expected.append(state)
    assert byte_bpe.scan_states(classes).tolist() == expected


# Conversation trie


def brute_force_trie(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children: dict[tuple, list[tuple]] = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    totals: dict[tuple, tuple[int, int]] = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below = [totals[child] for child in children.get(node, [])]
        totals[node] = (sum(n for n, _ in below) or 1, own + sum(saved for _, saved in below))
    return {
        (
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children.get(node, [])), *totals[node],
            hashlib.sha256(",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node)).encode()).hexdigest(),
        )
        for node, ids in members.items()
    }


def test_trie_equals_brute_force(spark):
    # Made-up turns: shared beginnings, whole copies, nulls, and conversations longer than two blocks.
    script = [("user" if i % 2 == 0 else "assistant", f"é {i % 7} " * (i % 3)) for i in range(3 * BLOCK)]
    conversations = {i: [(role, text) for role, text in script[: RNG.choice([1, 2, 5, BLOCK - 1, BLOCK, BLOCK + 1])]] for i in range(40)}
    conversations |= {40: script, 41: script[:-1] + [("user", "other")], 42: script, 43: [("", "a")], 44: [("a", "")], 45: [("", "")]}
    conversations |= {i: script[:3] + [("user", str(i % 4))] + script[4:12] for i in range(46, 60)}
    rows = [(c, None if t == 0 else t, role or None, text or None, 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id long, turn int, role string, text string, depth int")
    named = spark.createDataFrame([(1,), (77,), (78,), (78,), (None,)], "conv_id long")
    expected = brute_force_trie(conversations | {77: [], 78: []})
    assert {tuple(row) for row in conversation_trie(turns.repartition(5), named).collect()} == expected


def test_trie_of_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie(none).count() == 0
    assert [tuple(r)[:7] for r in conversation_trie(none, spark.range(3).toDF("conv_id")).collect()] == [(0, 0, None, 3, 0, 1, 0)]


def test_contraction_of_a_long_chain_takes_few_rounds(spark, monkeypatch):
    from fieldrx.llm import conversation_trie as module

    written = []
    stage = module.staged
    monkeypatch.setattr(module, "staged", lambda df, label: written.append(label) or stage(df, label))
    n = 300
    tree = spark.createDataFrame([(i, i - 1 if i else None, i) for i in range(n)], "node long, parent long, size long")
    totals = {row["node"]: row["size"] for row in subtree_totals(tree, ["size"]).collect()}
    assert totals == {i: sum(range(i, n)) for i in range(n)}
    assert written.count("contracted") < 45
