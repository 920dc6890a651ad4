"""Readers for the raw layer.

``RawTables`` opens each raw table once per job with its declared schema. The
file schema is compared with the declaration first, so a producer that renames
a column or changes a type fails the job instead of silently yielding NULLs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fieldrx.sources.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A raw table's files do not match its declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def table_path(base_dir: str, name: str) -> str:
    """Location of a raw table: ``<base_dir>/<name>.parquet`` (file or folder)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Read a Parquet table with a declared schema, failing on a mismatch."""
    if strict:
        found = spark.read.parquet(path).schema
        if _shape(found) != _shape(schema):
            raise SchemaMismatch(f"{path}: expected {_shape(schema)}, found {_shape(found)}")
    return spark.read.schema(schema).parquet(path)


class RawTables:
    """Lazily opened raw tables of one data folder.

    Each table is opened at most once per instance, so a job that uses a table
    in several places scans the same relation and Spark can reuse exchanges.
    Tables may also be supplied directly (``overrides``), which lets tests and
    streaming jobs run the same logic on DataFrames built elsewhere.
    """

    def __init__(self, spark: SparkSession, base_dir: str | None = None, strict: bool = True, **overrides: DataFrame):
        self.spark = spark
        self.base_dir = base_dir
        self.strict = strict
        self._cache: dict[str, DataFrame] = dict(overrides)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.base_dir is None:
                raise KeyError(f"table {name!r} was not supplied and no data folder is set")
            self._cache[name] = read_table(
                self.spark, table_path(self.base_dir, name), RAW_SCHEMAS[name], self.strict
            )
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "RawTables":
        """A copy of this set with one table replaced."""
        copy = RawTables(self.spark, self.base_dir, self.strict, **self._cache)
        copy._cache[name] = df
        return copy

    prescribers = property(lambda self: self.table("prescribers"))
    prescriptions = property(lambda self: self.table("prescriptions"))
    territories = property(lambda self: self.table("territories"))
    targeting = property(lambda self: self.table("targeting"))
    field_notes = property(lambda self: self.table("field_notes"))
    access_grants = property(lambda self: self.table("access_grants"))
    note_queries = property(lambda self: self.table("note_queries"))
    quality_thresholds = property(lambda self: self.table("quality_thresholds"))
    note_embeddings = property(lambda self: self.table("note_embeddings"))
    query_embeddings = property(lambda self: self.table("query_embeddings"))
    rep_questions = property(lambda self: self.table("rep_questions"))
    agent_tool_calls = property(lambda self: self.table("agent_tool_calls"))
