"""Search over blocked postings: the same hits as scoring every note, filters included, with most blocks unread."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest

from fieldrx.operators import search

RNG = random.Random(8)
TERMS = [f"w{i}" for i in range(120)]
REGIONS, TYPES = ["Nordics", "DACH"], ["Rep Call Note", "Medical Inquiry"]
FIRST_DAY = dt.date(2026, 1, 1)


@pytest.fixture(scope="module")
def notes() -> list[dict]:
    """Made-up notes: common words everywhere, rare ones in a few notes."""
    rows = []
    for i in range(1500):
        words = RNG.choices(TERMS, weights=[1 / (n + 1) for n in range(len(TERMS))], k=RNG.randint(3, 30))
        rows.append({
            "note_id": f"N{i:04d}", "redacted_text": " ".join(words), "doc_type": RNG.choice(TYPES), "region": RNG.choice(REGIONS),
            "hcp_id": f"H{i % 40}", "note_date": FIRST_DAY + dt.timedelta(days=i % 90), "note_territory": f"T{i % 4}",
            "in_master": i % 4 != 3,
        })
    return rows


QUERIES = [
    # query_id, text, doc_type, region, hcp_id, noted_from, noted_to
    (1, "w90 w3", None, None, None, None, None),
    (2, "W0 w1 w1", " rep call note", "nordics", None, None, None),
    (3, "w70 w0", None, None, "H7", None, None),
    (4, "w60 w2", None, "DACH", None, FIRST_DAY + dt.timedelta(days=10), FIRST_DAY + dt.timedelta(days=20)),
    (5, "w5", None, None, None, None, FIRST_DAY),
    (6, None, None, None, None, None, None),
    (7, "unseen", None, None, None, None, None),
]


def scored_one_by_one(notes: list[dict], territories: dict[int, set] | None = None) -> dict:
    counts = {n["note_id"]: Counter(n["redacted_text"].split()) for n in notes}
    mean = sum(c.total() for c in counts.values()) / len(notes)
    df = Counter(t for c in counts.values() for t in c)
    hits = {}
    for query_id, text, doc_type, region, hcp_id, start, end in QUERIES:
        found = []
        for n in notes:
            if doc_type and doc_type.strip().lower() != n["doc_type"].lower() or region and region.lower() != n["region"].lower():
                continue
            if hcp_id and hcp_id != n["hcp_id"] or start and n["note_date"] < start or end and n["note_date"] > end:
                continue
            if territories is not None and not (n["in_master"] and {n["note_territory"], None} & territories.get(query_id, set())):
                continue
            c = counts[n["note_id"]]
            score = sum(
                math.log(1 + (len(notes) - df[t] + 0.5) / (df[t] + 0.5)) * c[t] * 2.2 / (c[t] + 1.2 * (0.25 + 0.75 * c.total() / mean))
                for t in set((text or "").lower().split()) if c[t]
            )
            if score > 0:
                found.append((-round(score, 6), n["note_id"]))
        hits |= {(query_id, rank): note_id for rank, (_, note_id) in enumerate(sorted(found)[:10], 1)}
    return hits


@pytest.fixture(scope="module")
def tables(spark, notes):
    rows = spark.createDataFrame(
        [tuple(n.values()) for n in notes],
        "note_id string, redacted_text string, doc_type string, region string, hcp_id string, note_date date, note_territory string, in_master boolean")
    queries = spark.createDataFrame(
        QUERIES, "query_id long, query_text string, doc_type string, region string, hcp_id string, noted_from date, noted_to date")
    stats = search.corpus_stats(rows)
    postings = search.block_postings(search.build_note_index(rows), stats, rows.drop("redacted_text"), block_notes=4).cache()
    return postings, search.block_limits(postings).cache(), stats, queries


def found(hits) -> dict:
    return {(r["query_id"], r["hit_rank"]): r["note_id"] for r in hits.collect()}


def test_hits_equal_scoring_every_note(tables, notes):
    assert found(search.search_blocks(*tables)) == scored_one_by_one(notes)


def test_covered_territories_limit_the_hits(spark, tables, notes):
    # Territory T3 belongs to prescribers outside the trusted master.
    covered = {1: {"T1", "T3"}, 2: {None}, 3: {"T2", None}, 5: set()}
    rows = spark.createDataFrame([(q, t) for q, ts in covered.items() for t in ts] * 2, "query_id long, territory string")
    assert found(search.search_blocks(*tables, covered=rows)) == scored_one_by_one(notes, covered)


def test_weak_blocks_are_left_out(tables):
    postings, limits, stats, queries = tables
    terms = search.query_terms(queries)
    kept = {r["query_id"]: r["count"] for r in
            search.promising_blocks(limits, stats, terms, queries, 10).groupBy("query_id").count().collect()}
    matching = {r["query_id"]: r["count"] for r in
                terms.join(limits, "term").select("query_id", "block").distinct().groupBy("query_id").count().collect()}
    assert kept[1] < matching[1] / 2
    assert kept[2] < matching[2] / 2
