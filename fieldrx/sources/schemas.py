"""Declared schemas of the raw tables.

Raw tables are read with these schemas rather than inferred ones, and a file
whose columns or types differ is rejected (see ``fieldrx.sources.raw``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS, I, L, B = T.StringType(), T.DateType(), T.TimestampType(), T.IntegerType(), T.LongType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRESCRIBERS = _schema(
    ("hcp_id", S), ("hcp_full_name", S), ("email", S), ("specialty", S), ("country", S),
    ("territory_id", S), ("hcp_tier", S), ("onboarded_date", D), ("loaded_at", TS),
)

PRESCRIPTIONS = _schema(
    ("prescription_id", S), ("hcp_id", S), ("product", S), ("prescription_date", D),
    ("quantity", I), ("copay_amount", T.DecimalType(10, 2)), ("loaded_at", TS),
)

TERRITORIES = _schema(
    ("territory_id", S), ("region", S), ("addressable_patients", I),
    ("market_penetration", T.DecimalType(6, 3)), ("active_reps", I), ("report_quarter", D),
)

TARGETING = _schema(
    ("hcp_id", S), ("priority", S), ("hcp_tier", S), ("digital_engagement_score", I),
    ("high_priority_obesity", B), ("high_priority_diabetes", B),
)

FIELD_NOTES = _schema(
    ("note_id", S), ("doc_type", S), ("hcp_id", S), ("region", S), ("note_date", D),
    ("note_text", S), ("loaded_at", TS),
)

ACCESS_GRANTS = _schema(
    ("grant_id", L), ("principal", S), ("role", S), ("territory_id", S), ("revoked_at", TS),
)

NOTE_QUERIES = _schema(
    ("query_id", L), ("asked_by", S), ("query_text", S), ("doc_type", S), ("region", S),
    ("hcp_id", S), ("asked_at", TS),
)

QUALITY_THRESHOLDS = _schema(
    ("rule", S), ("table_name", S), ("column_name", S), ("max_fail_rate", T.DoubleType()),
)

NOTE_EMBEDDINGS = _schema(("note_id", S), ("embedding", T.ArrayType(T.FloatType())))
QUERY_EMBEDDINGS = _schema(("query_id", L), ("embedding", T.ArrayType(T.FloatType())))

REP_QUESTIONS = _schema(
    ("question_id", L), ("asked_by", S), ("question_text", S), ("expected_tools", T.ArrayType(S)), ("asked_at", TS),
)

AGENT_TOOL_CALLS = _schema(
    ("call_id", L), ("question_id", L), ("agent_version", S), ("tool_name", S), ("called_at", TS),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "prescribers": PRESCRIBERS,
    "prescriptions": PRESCRIPTIONS,
    "territories": TERRITORIES,
    "targeting": TARGETING,
    "field_notes": FIELD_NOTES,
    "access_grants": ACCESS_GRANTS,
    "note_queries": NOTE_QUERIES,
    "quality_thresholds": QUALITY_THRESHOLDS,
    "note_embeddings": NOTE_EMBEDDINGS,
    "query_embeddings": QUERY_EMBEDDINGS,
    "rep_questions": REP_QUESTIONS,
    "agent_tool_calls": AGENT_TOOL_CALLS,
}

# The five tables of the raw layer, as opposed to the three control tables.
RAW_LAYER = ("prescribers", "prescriptions", "territories", "targeting", "field_notes")
