"""Tables that grow with the data, such as keys, postings and ids, are shuffled: neither broadcast nor gathered in one task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldrx.operators import governance, layout, quality, search
from fieldrx.plans.context import Context
from fieldrx.sources.raw import RawTables

# Notes and names are made up for these tests.
NOTES = [("n1", "Met Dr. Ada Holm today."), ("n2", "ada holm and Plato were away."), ("n3", "Nobody was there.")]


def _broadcast_joins(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("BroadcastHashJoin ")[1] for line in plan.splitlines() if "BroadcastHashJoin " in line]


@pytest.fixture
def stored(spark, tmp_path):
    """Write rows and read them again: Spark knows the size of files, but not of rows from Python."""
    def store(rows, schema):
        path = str(tmp_path / schema.split()[0])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    return store


@pytest.fixture
def notes(stored):
    return stored(NOTES, "note_id string, note_text string")


def test_keys_of_texts_are_not_broadcast(stored, notes):
    names = stored([("Dr. Ada Holm",), ("Ada Holm",), ("Plato",)], "hcp_full_name string")
    redacted = governance.redact_text(notes, governance.name_lexicon(names))
    assert not [join for join in _broadcast_joins(redacted) if join.startswith(("[anchor_key", "[_start"))]
    assert {r.note_id: r.redacted_text for r in redacted.collect()} == {
        "n1": "Met [NAME] today.", "n2": "[NAME] and [NAME] were away.", "n3": "Nobody was there."}


def test_postings_are_not_broadcast(stored, notes):
    index = search.build_note_index(notes, text_col="note_text")
    assert not [join for join in _broadcast_joins(index) if join.startswith("[term")]
    assert {(r.term, r.note_id, r.df) for r in index.where("term = 'holm'").collect()} == {("holm", "n1", 2), ("holm", "n2", 2)}


def test_written_postings_are_not_broadcast(stored, notes):
    postings = stored([("holm", "b1", 2, 1.5, "n1", "h1", None), ("away", "b1", 1, 1.0, "n2", "h1", None)],
                      "term string, block string, df bigint, weight double, note_id string, hcp_id string, note_date date")
    queries = stored([("q1", "holm today", None, None, None)],
                     "query_id string, query_text string, doc_type string, region string, hcp_id string")
    blocks = queries.select("query_id", F.lit("b1").alias("block"))
    scored = search.score_blocks(postings, search.corpus_stats(notes, "note_text"), search.query_terms(queries), queries, blocks)
    assert not [join for join in _broadcast_joins(scored) if join.startswith("[term")]
    assert [r.note_id for r in scored.collect()] == ["n1"]


def test_ids_are_counted_after_the_shuffle(stored):
    """Hardly any ids repeat, so counting a file's rows before the shuffle would hold them all in one task."""
    facts = stored([("r1", "h1", "2025-01-01"), ("r1", "h1", "2025-01-01"), ("r2", "h9", "2025-01-02")], "rx_id string, hcp_id string, day string")
    people = stored([("h1", "2025-01-02", "Nordics")], "hcp_id string, onboarded_date string, region string")
    checks = quality.check_events(facts, quality.Events("facts", "rx_id", "day"), people, people)
    plan = checks._jdf.queryExecution().executedPlan().toString().splitlines()
    below = [plan[i + 1] for i, line in enumerate(plan) if "Exchange hashpartitioning(is_row" in line]
    assert below and not [line for line in below if "Aggregate" in line]
    assert {(r.rule, r.checked, r.failed) for r in checks.collect()} == {("uniqueness", 3, 1), ("references", 3, 1), ("consistency", 2, 2)}


def test_more_facts_are_counted_in_more_tasks(stored, monkeypatch):
    """Each task counts a bounded number of entries, of which every fact has two."""
    monkeypatch.setattr(quality, "TASK_ENTRIES", 10, raising=False)
    facts = stored([(f"r{i}", f"h{i}", "2025-01-01") for i in range(100)], "rx_id string, hcp_id string, day string")
    people = stored([("h1", "2025-01-02", "Nordics")], "hcp_id string, onboarded_date string, region string")
    checks = quality.check_events(facts, quality.Events("facts", "rx_id", "day"), people, people)
    plan = checks._jdf.queryExecution().executedPlan().toString().splitlines()
    assert [line for line in plan if "Exchange hashpartitioning(is_row" in line and ", 20), REPARTITION_BY_NUM" in line]
    assert {(r.rule, r.checked, r.failed) for r in checks.collect()} == {("uniqueness", 100, 0), ("references", 100, 99), ("consistency", 1, 1)}


@pytest.mark.parametrize("name", ["tagged_rx", "loaded_rx"])
def test_repeated_prescriptions_are_removed_after_the_shuffle(spark, stored, monkeypatch, name):
    """Prescriptions hardly ever repeat, so each task gets a bounded number of them before it looks for repeats."""
    monkeypatch.setattr(layout, "TASK_ROWS", 10, raising=False)
    rx = stored([(f"r{i % 100}", "h1", "Oralyn", 5, "2025-01-01", "2025-01-02", 1.5) for i in range(101)],
                "prescription_id string, hcp_id string, product string, quantity int, prescription_date string, loaded_at string, copay_amount double")
    people = stored([("h1",)], "hcp_id string")
    found = getattr(Context(spark, raw=RawTables(spark, prescriptions=rx, prescribers=people)), name)
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    below = [plan[i + 1] for i, line in enumerate(plan) if "Exchange hashpartitioning(prescription_id" in line and ", 11), REPARTITION_BY_NUM" in line]
    assert len(below) == 1 and "Aggregate" not in below[0]
    assert not [line for line in plan if "Exchange hashpartitioning(prescription_id" in line and "ENSURE_REQUIREMENTS" in line]
    assert found.count() == 100
