"""Search by meaning against exact search, and the tool-choice evaluation against hand counts."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fieldrx.operators import meaning, tool_choice


@pytest.fixture(scope="module")
def embedded(spark):
    """Made-up notes around 30 topics, and requests near some of them, each with its own filters."""
    rng = np.random.default_rng(5)
    topics = rng.normal(size=(30, 12))
    vectors = topics[rng.integers(0, 30, 6000)] + 0.5 * rng.normal(size=(6000, 12))
    vectors *= rng.uniform(0.1, 9, (6000, 1))
    asked = topics[:12] + 0.5 * rng.normal(size=(12, 12))
    attributes = [(["Rep Call Note", "Medical Inquiry"][i % 2], ["Nordics", "DACH"][i // 2 % 2], f"H{i % 50}") for i in range(6000)]
    filters = [(None, None, None)] * 8 + [(" rep call note", None, None), (None, "nordics", None), (None, None, "H7"), ("Medical Inquiry", "DACH", "H7")]
    return vectors, asked, attributes, filters


def exact(embedded, k: int) -> dict[int, set[str]]:
    vectors, asked, attributes, filters = embedded
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = {}
    for q, (doc_type, region, hcp_id) in enumerate(filters):
        passes = np.array([
            (doc_type is None or doc_type.strip().lower() == t.lower()) and (region is None or region.lower() == r.lower()) and hcp_id in (None, h)
            for t, r, h in attributes
        ])
        similarity = np.where(passes, unit @ asked[q], -np.inf)
        found[q] = {f"N{i}" for i in np.argsort(-similarity)[:k] if similarity[i] > -np.inf}
    return found


def test_nearest_notes_find_nine_of_ten(spark, embedded):
    vectors, asked, attributes, filters = embedded
    notes = spark.createDataFrame(
        [(f"N{i}", [float(x) for x in v], *a) for i, (v, a) in enumerate(zip(vectors, attributes))],
        "note_id string, embedding array<float>, doc_type string, region string, hcp_id string")
    given = notes.select("note_id", "embedding").unionByName(notes.select("note_id", "embedding").limit(50)).unionByName(
        spark.createDataFrame([("zero", [0.0] * 12), ("none", None), ("part", [1.0, None])], "note_id string, embedding array<float>"))
    units = meaning.unit_vectors(given, "note_id")
    assert units.count() == 6000
    rows = units.join(notes.drop("embedding"), "note_id").cache()
    centres = meaning.find_centres(rows)
    assert len(centres) == 30
    queries = spark.createDataFrame([(i, *f) for i, f in enumerate(filters)], "query_id long, doc_type string, region string, hcp_id string")
    requests = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(asked)] + [(99, [0.0] * 12)], "query_id long, embedding array<float>")
    hits = meaning.nearest_notes(meaning.assign_clusters(rows, centres), centres, meaning.unit_vectors(requests, "query_id"), queries, 10).collect()
    expected = exact(embedded, 10)
    got: dict[int, set[str]] = {}
    for row in hits:
        got.setdefault(row["query_id"], set()).add(row["note_id"])
    recall = {q: len(got[q] & expected[q]) / len(expected[q]) for q in expected}
    assert np.mean(list(recall.values())) >= 0.9
    assert recall[10] == recall[11] == 1
    assert 99 not in got


def test_no_vectors_give_no_hits(spark):
    none = spark.createDataFrame([], "note_id string, vector array<double>, doc_type string, region string, hcp_id string")
    assert meaning.find_centres(none) == []
    asked = spark.createDataFrame([(1, [1.0, 0.0])], "query_id long, vector array<double>")
    queries = spark.createDataFrame([(1, None, None, None)], "query_id long, doc_type string, region string, hcp_id string")
    assert meaning.nearest_notes(meaning.assign_clusters(none, []), [], asked, queries, 5).count() == 0


def test_a_note_found_by_both_searches_rises(spark):
    words = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "query_id long, hit_rank int, note_id string")
    near = spark.createDataFrame([(1, 1, "d"), (1, 2, "b")], "query_id long, meaning_rank int, note_id string")
    hits = [tuple(r)[:3] for r in meaning.fuse_ranks(words, near, 2).orderBy("query_id", "hit_rank").collect()]
    assert hits == [(1, 1, "b"), (1, 2, "a"), (2, 1, "c")]


def test_tool_choices_by_hand(spark):
    # Made-up questions: 1 needs two tools, 2 needs none, 3 wasn't reviewed, 4 needs a search.
    questions = spark.createDataFrame(
        [(1, ["metrics", "search"]), (1, ["metrics", "search"]), (2, []), (3, None), (4, ["search"]), (5, ["web"])],
        "question_id long, expected_tools array<string>")
    calls = spark.createDataFrame(
        [
            (1, "v1", "metrics"), (1, "v1", " METRICS "), (2, "v1", "web"), (3, "v1", "web"), (4, "v1", None), (9, "v1", "web"),
            (1, "v2", "search"), (1, "v2", "metrics"), (2, "v2", None), (4, "v2", "Search"), (4, "v2", "web"),
        ],
        "question_id long, agent_version string, tool_name string")
    got = {(r["agent_version"], r["tool"]): tuple(r)[2:] for r in tool_choice.evaluate_versions(tool_choice.tool_choices(questions, calls)).collect()}
    assert got["v1", None] == (3, 0, 3, 2, 1, 1 / 2, 1 / 3, None, None, None)
    assert got["v2", None] == (3, 2, 3, 4, 3, 3 / 4, 1.0, 2, 0, 0.5)
    assert got["v1", "metrics"][2:7] == (1, 1, 1, 1.0, 1.0)
    assert got["v1", "search"][2:7] == (2, 0, 0, None, 0.0)
    assert got["v2", "web"][2:7] == (0, 1, 0, 0.0, None)


def test_sign_test_equals_the_binomial_sum(spark):
    pairs = [(0, 0), (1, 0), (3, 9), (9, 3), (5, 5), (40, 70), (2000, 2100)]
    rows = spark.createDataFrame(pairs, "better long, worse long")
    from pyspark.sql import functions as F

    got = {(r["better"], r["worse"]): r["p"] for r in rows.select("*", tool_choice.sign_test(F.col("better"), F.col("worse")).alias("p")).collect()}
    for b, w in pairs:
        tail = sum(math.comb(b + w, i) for i in range(min(b, w) + 1))
        assert got[b, w] == pytest.approx(min(1.0, 2 * tail / 2 ** (b + w)), rel=1e-6)
