"""Questions routed to figures and notes, and answers whose statements name their sources."""

from __future__ import annotations

import datetime as dt

import pytest

from fieldrx.operators import cited_answers

# Made-up questions for the test: text, answer's sources or the reason why there is none.
QUESTIONS = [
    ("Which tier 1 prescribers in Nordics are trending down, and what have reps noted about them?",
     ["prescriptions A", "prescriptions B", "field_notes N3", "field_notes N1"]),
    ("WHERE IS ORALYN falling behind, and why?", ["prescriptions Oralyn/Nordics", "field_notes N3"]),
    ("Show Oralyn volume by region and what clinics say about Tirzolo",
     ["prescriptions Oralyn/DACH", "prescriptions Oralyn/Nordics", "field_notes N4", "field_notes N2"]),
    ("Any comments on Tirzolo from the last visits?", ["field_notes N4", "field_notes N2"]),
    ("What did colleagues write about Oralyn in Ekeby?", ["field_notes N4"]),
    ("Summarise the latest visits in Nordby", "nothing found"),
    ("Any public news on Tirzolo this week?", "only the public web can tell"),
    ("Any comments?", "names nothing that notes can be searched for"),
    ("Total units?", ["facts units"]),
    ("Can you make that shorter?", "no figure"),
    (None, "no figure"),
]


@pytest.fixture(scope="module")
def answers(spark):
    asked = spark.createDataFrame([(i, q[0]) for i, q in enumerate(QUESTIONS)], "question_id long, question_text string")
    golden = spark.createDataFrame(
        [("A", "Tier 1", "Nordics"), ("B", "Tier 1", "Nordics"), ("C", "Tier 1", "DACH"), ("D", None, None)], "hcp_id string, tier string, region string")
    trend = spark.createDataFrame(
        [("A", 10, 90, "down"), ("B", 5, 6, "down"), ("C", 9, 1, "up"), ("D", 0, 9, "down")],
        "hcp_id string, units_recent long, units_prior long, trend string")
    by_product = spark.createDataFrame(
        [("A", "Oralyn", 10, 90), ("C", "Oralyn", 9, 1), ("D", None, 0, 9)], "hcp_id string, product string, units_recent long, units_prior long")
    day = dt.date(2026, 1, 1)
    notes = spark.createDataFrame(
        [("N1", "B", "DACH", day, "Fine.", [], [], None), ("N2", None, "DACH", day, "Tirzolo.", [], ["Tirzolo"], None),
         ("N3", "A", "Nordics", day, "Oralyn.", ["Oralyn"], [], None), ("N4", "C", None, dt.date(2026, 2, 1), "Both.", ["Oralyn"], ["Tirzolo"], "Ekeby"),
         ("N0", "C", "DACH", day, "Older.", [], ["Tirzolo"], None)],
        "note_id string, hcp_id string, region string, note_date date, redacted_text string, products array<string>, competitors array<string>, city string")
    plain = spark.createDataFrame(
        [(8, 0, "units: 26", "facts", "units", None), *[(i, 0, None, None, None, "no figure") for i in range(len(QUESTIONS)) if i != 8]],
        "question_id long, place int, statement string, source_table string, source_id string, refusal string")
    routed = cited_answers.route_questions(asked)
    figures = cited_answers.find_figures(golden, trend, by_product)
    wanted = figures.select("notes").unionByName(routed.select("notes")).where("notes is not null")
    found = cited_answers.compose_answers(routed, figures, cited_answers.find_notes(wanted, notes), plain)
    return {r["question_id"]: r for r in found.collect()}


@pytest.mark.parametrize("number", range(len(QUESTIONS)))
def test_sources_or_reason(answers, number):
    expected, row = QUESTIONS[number][1], answers[number]
    if isinstance(expected, str):
        assert (row["refusal"], row["answer"], row["sources"]) == (expected, None, None)
    else:
        assert (row["refusal"], row["sources"]) == (None, expected)
        assert [line.rsplit(" ", 1)[1] for line in row["answer"].split("\n")] == [f"[{i}]" for i in range(1, len(expected) + 1)]


def test_figures_and_tools(answers):
    assert answers[0]["answer"].split("\n")[0] == "A: 10 units after 90 [1]"
    assert answers[0]["tools"] == ["metrics", "search"]
    assert answers[3]["tools"] == ["search"]
    assert answers[8]["tools"] == ["metrics"]


def test_statements_of_plain_figures(spark):
    rows = [(1, "units", "tier", "Tier 1", 1200.0, None), (1, "units", "tier", None, 3.0, None), (2, "copay", "total", None, 2.5, None),
            (3, None, None, None, None, "no question")]
    figures = spark.createDataFrame(rows, "question_id long, measure string, dimension string, member string, value double, refusal string")
    found = cited_answers.state_figures(figures, {"units": "prescriptions", "copay": "prescriptions"}).collect()
    assert [r["statement"] for r in found] == ["units for Tier 1: 1,200", "units for unknown tier: 3", "copay: 2.50", None]
