"""Rows without an id, with a repeated id and repeated rows through mixing, packing and the pipeline's stages."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fieldrx.llm import mixing, packing

# Made-up texts for the tests.
RNG = random.Random(11)
WORDS = ["".join(RNG.choices("abdeiklmnorstu", k=6)) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(RNG.choices(WORDS, k=n))


PAGE = prose(200)
A, B, C, D = (prose(40) for _ in range(4))
ROWS = [
    (None, A, "x"), (None, B, "x"), (5, C, "x"), (5, D, "y"), (7, PAGE, "y"), (7, PAGE, "y"), (9, PAGE, "y"),
    (3, PAGE + " end", None), (None, PAGE + " fin", None), (11, None, "x"), (None, None, None),
]
SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module", params=["in memory", "from files"])
def docs(spark, request, tmp_path_factory):
    made = spark.createDataFrame(ROWS, SCHEMA)
    if request.param == "in memory":
        return made
    path = str(tmp_path_factory.mktemp("documents") / "documents.parquet")
    made.repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def kept(df) -> list[tuple]:
    return sorted(map(tuple, df.select("doc_id", "text", "source").collect()), key=repr)


def test_exact_copies_go_and_other_texts_stay_whatever_their_ids(spark, docs):
    want = [(None, A, "x"), (None, B, "x"), (5, C, "x"), (5, D, "y"), (9, PAGE, "y"), (3, PAGE + " end", None),
            (None, PAGE + " fin", None), (11, None, "x")]
    assert kept(corpus_pipeline.drop_exact_copies(spark, docs, "")) == sorted(want, key=repr)


def test_one_near_copy_stays_and_other_texts_too(spark, docs):
    want = [(None, A, "x"), (None, B, "x"), (5, C, "x"), (5, D, "y"), (3, PAGE + " end", None), (11, None, "x")]
    assert kept(corpus_pipeline.drop_near_copies(spark, docs, "")) == sorted(want, key=repr)


def test_the_mix_counts_every_row_for_itself(docs):
    rows = mixing.mix_sources(docs, block_words=16).collect()
    assert len(rows) == len(ROWS)
    assert Counter(r["doc_id"] for r in rows) == Counter(row[0] for row in ROWS)
    for r in rows:
        assert r["taken"] <= 3 * r["size"]
        assert len(r["positions"] or []) == -(-r["taken"] // r["size"]) if r["size"] else r["positions"] is None
    for size in {r["source_size"] for r in rows}:
        source = [r for r in rows if r["source_size"] == size]
        assert sum(r["taken"] for r in source) == round(source[0]["target"])


def test_every_stretch_of_the_mix_holds_the_sources_in_proportion(spark):
    # Random points in place of the schedule's would leave stretches several documents off.
    rows = [(i, prose(16), "abc"[i % 3]) for i in range(1536)]
    docs = spark.createDataFrame(rows, SCHEMA)
    taken = mixing.mix_sources(docs, block_words=16).collect()
    source = {row[0]: row[2] for row in rows}
    order = [source[i] for _, i in sorted((place, r["doc_id"]) for r in taken for place in r["positions"] or [])]
    share = {name: n / len(order) for name, n in Counter(order).items()}
    seen = Counter()
    for n, name in enumerate(order, 1):
        seen[name] += 1
        assert all(abs(seen[name] - n * share[name]) < 6 for name in share)
    mixed = [r["source"] for r in corpus_pipeline.mix(spark, docs, "").collect()]
    assert Counter(mixed).keys() == share.keys()


def test_the_mixed_documents_are_the_ones_taken(spark, docs):
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    got = Counter(map(tuple, mixed.collect()))
    assert set(got) <= {row for row in ROWS if row[1]}
    assert max(got[row] / ROWS.count(row) for row in got) <= 3


def test_training_sequences_hold_repeated_rows_once_each(spark, docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, file, capacity=64)
    n_tokens = pieces.agg(F.sum("length")).first()[0]
    sequences = packing.training_sequences(docs, file, capacity=64).collect()
    assert sum(len(r["ids"]) for r in sequences) == 4 * n_tokens
    ends = sum(int((np.frombuffer(r["ids"], "<u4") == 0).sum()) for r in sequences)
    assert ends == len(ROWS)


def test_packing_in_order_places_every_piece_without_gaps(spark, docs):
    placed = corpus_pipeline.pack(spark, docs, "").collect()
    assert len(placed) == len(ROWS)
    ends = Counter()
    for r in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= packing.CAPACITY
