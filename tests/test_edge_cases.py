"""Hand-built rows for cases the given tables may not contain.

All names, emails, ids and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from fieldrx.functions.dates import TrendWindows
from fieldrx.operators import curate, governance, metrics, quality, search
from fieldrx.plans import quality as plans_quality
from fieldrx.plans.context import Context
from fieldrx.sources import schemas

D = dt.date
TS = dt.datetime


def _ts(day: int) -> dt.datetime:
    return TS(2026, 1, day, 12, 0, tzinfo=dt.timezone.utc)


@pytest.fixture()
def master(spark):
    rows = [
        ("HCP_1", "Dr. Ann Berg", "Ann.Berg1@clinic.example ", "Cardiology", " denmark ", "terr_001 ", "A", D(2024, 1, 1), _ts(1)),
        ("HCP_1", "Dr. Ann Berg", "ann.berg1@clinic.example", "Cardiology", "DK", "TERR_002", "B", D(2023, 1, 1), _ts(2)),
        ("HCP_2", "Dr.  Bo   Lind", None, "Nephrology", "Atlantis", "TERR_009", "C", D(2022, 5, 5), _ts(1)),
        ("HCP_2", "Dr.  Bo   Lind", None, "Nephrology", "Atlantis", "TERR_003", "C", D(2022, 5, 5), _ts(3)),
        ("HCP_3", "Dr. Ann Berg", "x@clinic.example", "Diabetology", "SE", None, "tier2", D(2021, 1, 1), _ts(1)),
        ("HCP_4", "Eva Ek", "eva@clinic.example", "Diabetology", "FI", "TERR_001", None, D(2021, 1, 1), _ts(1)),
    ]
    return spark.createDataFrame(rows, schemas.PRESCRIBERS)


@pytest.fixture()
def targeting(spark):
    rows = [("HCP_1", "HIGH", "Tier 3", 50, True, False), ("HCP_9", "low", "Tier 1", 10, False, False)]
    return spark.createDataFrame(rows, schemas.TARGETING)


@pytest.fixture()
def territories(spark):
    rows = [
        ("TERR_001", "Nordics ", 1000, dt.date(2026, 4, 1), 1.000, 5),
        ("TERR_002", "dach", 2000, dt.date(2026, 4, 1), 1.001, 0),
        ("TERR_003", "Atlantis", 3000, dt.date(2026, 4, 1), 0.5, None),
    ]
    rows = [(t, r, p, decimal.Decimal(str(pen)), reps, q) for t, r, p, q, pen, reps in rows]
    return spark.createDataFrame(rows, schemas.TERRITORIES)


def test_dedupe_earliest_onboarding_then_latest_load(master):
    got = {r["hcp_id"]: r for r in curate.dedupe_prescribers(master).collect()}
    assert got["HCP_1"]["onboarded_date"] == D(2023, 1, 1)
    assert got["HCP_2"]["territory_id"] == "TERR_003"
    assert len(got) == 4


def test_dedupe_does_not_depend_on_partitioning(master):
    a = sorted(map(tuple, curate.dedupe_prescribers(master.repartition(1)).collect()))
    b = sorted(map(tuple, curate.dedupe_prescribers(master.repartition(5, "country")).collect()))
    assert a == b


def test_golden_precedence_and_standardising(master, targeting, territories):
    g = {r["hcp_id"]: r for r in curate.golden_prescribers(master, targeting, territories).collect()}
    assert (g["HCP_1"]["tier"], g["HCP_1"]["tier_source"], g["HCP_1"]["tier_conflict"]) == ("Tier 3", "targeting", True)
    assert g["HCP_1"]["priority"] == "High" and g["HCP_1"]["country"] == "DK" and g["HCP_1"]["country_raw"] is None
    assert (g["HCP_2"]["tier"], g["HCP_2"]["tier_source"], g["HCP_2"]["tier_conflict"]) == ("Tier 3", "master", False)
    assert g["HCP_2"]["country"] is None and g["HCP_2"]["country_raw"] == "Atlantis"
    assert g["HCP_2"]["hcp_full_name"] == "Dr. Bo Lind"
    assert g["HCP_2"]["region"] is None
    assert g["HCP_4"]["tier"] is None and g["HCP_4"]["tier_source"] is None
    assert g["HCP_3"]["hcp_full_name"] == g["HCP_1"]["hcp_full_name"]
    assert "HCP_9" not in g


def test_reject_reasons_combine(spark, master):
    rx = spark.createDataFrame([
        ("RX_1", "HCP_404", "glytrava", D(2026, 6, 1), -3, None, _ts(1)),
        ("RX_2", "  ", "Glytrava", D(2026, 6, 1), 5, None, _ts(1)),
        ("RX_3", " HCP_1 ", "Placebex", D(2026, 6, 1), 60, None, _ts(1)),
        ("RX_3", " HCP_1 ", "Placebex", D(2026, 6, 1), 60, None, _ts(1)),
    ], schemas.PRESCRIPTIONS)
    tagged = {r["prescription_id"]: r["reject_reasons"] for r in curate.tag_prescriptions(rx, master).collect()}
    assert tagged == {"RX_1": ["orphan_hcp", "bad_quantity"], "RX_2": ["null_hcp"], "RX_3": []}
    clean = curate.clean_prescriptions(curate.tag_prescriptions(rx, master)).collect()
    assert [(r["prescription_id"], r["product"]) for r in clean] == [("RX_3", None)]


def test_penetration_bounds(territories):
    got = {r["territory_id"]: r for r in curate.curate_territories(territories).collect()}
    assert got["TERR_001"]["market_penetration"] is not None and not got["TERR_001"]["penetration_flag"]
    assert got["TERR_002"]["market_penetration"] is None and got["TERR_002"]["penetration_flag"]
    assert got["TERR_001"]["region"] == "Nordics" and got["TERR_003"]["region"] is None


def test_trend_window_edges(spark):
    as_of = D(2026, 6, 30)
    ages = {"A": [89], "B": [90], "C": [179], "D": [180], "E": [100, 0]}
    rows = [(f"RX_{h}{a}", h, "Glytrava", as_of - dt.timedelta(days=a), 10, None)
            for h, days in ages.items() for a in days]
    clean = spark.createDataFrame(rows, "prescription_id string, hcp_id string, product string, "
                                        "prescription_date date, quantity int, copay_amount decimal(10,2)")
    golden = spark.createDataFrame([(h,) for h in "ABCDEF"], "hcp_id string")
    got = {r["hcp_id"]: r for r in metrics.prescriber_trend(clean, golden, TrendWindows(as_of)).collect()}
    assert (got["A"]["units_recent"], got["A"]["units_prior"], got["A"]["trend"]) == (10, 0, "up")
    assert got["A"]["pct_change"] is None
    assert (got["B"]["units_prior"], got["B"]["trend"], got["B"]["pct_change"]) == (10, "down", -100.0)
    assert got["C"]["units_prior"] == 10
    assert (got["D"]["units_recent"], got["D"]["units_prior"], got["D"]["trend"]) == (0, 0, "flat")
    assert (got["E"]["units_recent"], got["E"]["units_prior"]) == (10, 10)
    assert got["F"]["rx_recent"] == 0


def test_masking_roles(master, targeting, territories):
    g = curate.golden_prescribers(master, targeting, territories)
    masked = {r["hcp_id"]: r for r in governance.mask_columns(g, governance.role_is_cleared("Unknown_Role")).collect()}
    assert masked["HCP_1"]["hcp_full_name"] == "REDACTED"
    assert masked["HCP_1"]["email"] == "***@clinic.example"
    assert masked["HCP_2"]["email"] is None
    clear = {r["hcp_id"]: r for r in governance.mask_columns(g, governance.role_is_cleared(" Medical_Affairs ")).collect()}
    assert clear["HCP_1"]["hcp_full_name"] == "Dr. Ann Berg"
    assert not governance.role_is_cleared(None)


def test_entitlements(spark, master, targeting, territories):
    g = curate.golden_prescribers(master, targeting, territories)
    grants = spark.createDataFrame([
        (1, " REP_1 ", "field_rep", "terr_001 ", None),
        (2, "rep_1", "field_rep", "TERR_002", TS(2026, 6, 30, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)),
        (3, "rep_1", "field_rep", "TERR_003", TS(2026, 7, 1, tzinfo=dt.timezone.utc)),
        (4, "steward", "data_steward", None, None),
    ], schemas.ACCESS_GRANTS)
    rep = {r["hcp_id"] for r in governance.filter_entitled_rows(g, grants, "rep_1").collect()}
    assert rep == {"HCP_2", "HCP_4"}
    assert {r["hcp_id"] for r in governance.filter_entitled_rows(g, grants, "steward").collect()} == {
        "HCP_1", "HCP_2", "HCP_3", "HCP_4"}
    assert governance.filter_entitled_rows(g, grants, "nobody").count() == 0
    pairs = {(r["principal"], r["territory_id"]) for r in governance.resolve_entitlements(grants, territories).collect()}
    assert ("rep_1", "TERR_002") not in pairs and ("steward", "TERR_003") in pairs


def test_redaction_other_names_substrings_and_short_names(spark, master):
    extra = spark.createDataFrame([("HCP_5", "Lindqvist", None, None, "SE", None, None, D(2020, 1, 1), _ts(1))],
                                  schemas.PRESCRIBERS)
    lexicon = governance.name_lexicon(master.unionByName(extra))
    notes = spark.createDataFrame([
        ("N1", "Met DR. ANN BERG with colleague Eva Ek; mail ann.berg1@clinic.example or +45 12345678."),
        ("N2", "Dr.  Bo   Lind and Dr. Ann Bergström visited; Lindqvist too."),
        ("N3", "No personal data here."),
    ], "note_id string, note_text string")
    got = {r["note_id"]: r["redacted_text"] for r in governance.redact_text(notes, lexicon).collect()}
    assert got["N1"] == "Met [NAME] with colleague [NAME]; mail [EMAIL] or [PHONE]."
    assert got["N2"] == "[NAME] and [NAME]ström visited; [NAME] too."
    assert got["N3"] == "No personal data here."
    twice = governance.redact_text(notes.select("note_id", F.lit(got["N1"]).alias("note_text")), lexicon).first()
    assert twice["redacted_text"] == got["N1"]


def test_search_tie_break_on_note_id(spark):
    corpus = spark.createDataFrame([("N2", "pen device"), ("N1", "pen device"), ("N3", "other words")],
                                   "note_id string, redacted_text string")
    index = search.build_note_index(corpus)
    stats = search.corpus_stats(corpus)
    notes = spark.createDataFrame([("N1", "Rep Call Note", "Nordics", None), ("N2", "Rep Call Note", "Nordics", None),
                                   ("N3", "Rep Call Note", "Nordics", None)],
                                  "note_id string, doc_type string, region string, hcp_id string")
    queries = spark.createDataFrame([(1, "PEN", None, None, None, "rep"), (2, "", None, None, None, "rep"),
                                     (3, "pen", " rep call note ", "nordics", None, "rep")],
                                    "query_id bigint, query_text string, doc_type string, region string, hcp_id string, asked_by string")
    hits = [(r["query_id"], r["hit_rank"], r["note_id"]) for r in
            search.search_notes(index, stats, notes, queries).orderBy("query_id", "hit_rank").collect()]
    assert hits == [(1, 1, "N1"), (1, 2, "N2"), (3, 1, "N1"), (3, 2, "N2")]


def test_checks_on_empty_tables(spark):
    empty = {name: spark.createDataFrame([], schema) for name, schema in schemas.RAW_SCHEMAS.items()}
    golden = curate.golden_prescribers(empty["prescribers"], empty["targeting"], empty["territories"])
    rows = plans_quality.full_report(empty, golden).collect()
    assert rows and all(r["checked"] == 0 and r["failed"] == 0 and r["fail_rate"] is None for r in rows)
    counts = quality.table_row_counts({"prescribers": empty["prescribers"]}).collect()
    assert counts[0]["row_count"] == 0
    assert quality.join_fanout(empty["prescriptions"], empty["prescribers"], "hcp_id", "quantity").first()["fact_rows"] == 0


def test_volume_by_quarter_fills_gaps(spark):
    rows = [("RX_1", "H", "Glytrava", D(2025, 1, 15), 5, decimal.Decimal("10.00")),
            ("RX_2", "H", "Glytrava", D(2025, 8, 1), 7, None)]
    clean = spark.createDataFrame(rows, "prescription_id string, hcp_id string, product string, "
                                        "prescription_date date, quantity int, copay_amount decimal(10,2)")
    got = [(r["period_start"], r["units"], r["units_change"]) for r in
           metrics.volume_by_period(clean, "quarter").orderBy("period_start").collect()]
    assert got == [(D(2025, 1, 1), 5, None), (D(2025, 4, 1), 0, -5), (D(2025, 7, 1), 7, 7)]


def test_report_rows_equal_single_checks(spark, sf001):
    q = plans_quality
    report = {(r["table_name"], r["rule"], r["column_name"]): tuple(r) for r in q.data_quality_report(spark, sf001).collect()}
    singles = {}
    for job in (q.check_completeness, q.check_uniqueness, q.check_references, q.check_ranges, q.check_domains,
                q.check_consistency):
        singles.update({(r["table_name"], r["rule"], r["column_name"]): tuple(r) for r in job(spark, sf001).collect()})
    assert report == singles


def test_running_counts_match_brute_force(spark):
    # Values with ties, zero, negatives, a bucket boundary and near-64-bit totals.
    values = [0, 0, 1, 1, 1, 2, 3, 15, 16, 17, 1000, 1001, 1001, -1, -2, -2, -700,
              2 ** 62, 2 ** 62 - 1, -(2 ** 62)]
    hist = {}
    for v in values:
        hist[v] = hist.get(v, 0) + 1
    df = spark.createDataFrame(sorted(hist.items()), "x long, c long")
    got = {r["x"]: (r["c"], r["below"], r["above"]) for r in metrics._running_counts(df).collect()}
    want = {v: (c, sum(cc for vv, cc in hist.items() if vv < v), sum(cc for vv, cc in hist.items() if vv > v))
            for v, c in hist.items()}
    assert got == want


def test_log_bucket_is_monotone(spark):
    values = sorted({0, 1, 2, 3, 7, 8, 255, 256, 10 ** 9, 2 ** 63 - 1, -1, -2, -255, -(2 ** 63)})
    df = spark.createDataFrame([(v,) for v in values], "x long")
    buckets = [r["b"] for r in df.select("x", metrics._log_bucket(F.col("x")).alias("b")).orderBy("x").collect()]
    assert buckets == sorted(buckets)
    assert all(b is not None for b in buckets)


def test_two_word_names_are_redacted_without_pairing_every_text(spark):
    """A title shared by all texts is no lookup key: names that occur nowhere give no candidates."""
    absent = [(f"Dr. {chr(97 + i % 26)}{chr(97 + i // 26 % 26)}xq{i}",) for i in range(1000)]
    lexicon = governance.name_lexicon(spark.createDataFrame([("Dr. Berg",), ("Dr. Li",), *absent], "hcp_full_name string"))
    notes = spark.createDataFrame(
        [(f"N{i}", text) for i, text in enumerate(["Saw Dr. Berg and dr. bergman.", "Dr. Li called.", "Dr. Moe wrote."])],
        "note_id string, note_text string",
    )
    pairs = governance.candidate_names(notes, lexicon, "note_id", "note_text").select(F.sum(F.size("_cands"))).first()[0]
    assert pairs == 2
    got = {r["note_id"]: r["redacted_text"] for r in governance.redact_text(notes, lexicon).collect()}
    assert "erg" not in got["N0"] and "Li" not in got["N1"] and got["N2"] == "Dr. Moe wrote."


def test_quarter_is_bounded_by_letters_only(spark):
    notes = spark.createDataFrame([("a", "Due 2026Q1."), ("b", "See FAQ2."), ("c", "In q3")], "note_id string, redacted_text string")
    from fieldrx.operators import search

    got = {r["note_id"]: r["quarter"] for r in search.extract_note_facts(notes).collect()}
    assert got == {"a": "Q1", "b": None, "c": "Q3"}


def test_brief_window_on_a_leap_day():
    import datetime as dt

    from fieldrx.operators.answers import brief_product_window

    assert brief_product_window(dt.date(2028, 2, 29)) == (dt.date(2027, 3, 1), dt.date(2028, 2, 29))


def test_report_reads_each_fact_table_once(spark, sf001):
    ctx = Context(spark, sf001)
    plan = plans_quality.raw_report(ctx)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [prescription_id") == 1
    assert plan.count("Relation [note_id") == 1
