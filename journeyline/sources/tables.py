"""Scans of the stored input tables.

A table is addressed either by a catalog name (``db.table``, ``cat.db.table``)
or by a path. Declared tables are read with their explicit schema, after
checking that the stored schema carries every declared column with its type,
so a renamed or retyped column fails loudly instead of reading as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from journeyline import schemas
from journeyline.session import table_path


class SchemaMismatch(ValueError):
    """The stored table lacks a declared column or stores it with another type."""


def _looks_like_path(ref: str) -> bool:
    return "/" in ref or ref.endswith(".parquet")


def _check_schema(stored: T.StructType, declared: T.StructType, ref: str) -> None:
    have = {f.name.lower(): f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        got = have.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType:
            problems.append(f"column {field.name} is {got.simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{ref}: " + "; ".join(problems))


def read_declared(spark: SparkSession, ref: str, schema: T.StructType) -> DataFrame:
    """Read a table by name or path with ``schema``, failing on a mismatch.

    The schema check only reads file footers (or catalog metadata).
    """
    if _looks_like_path(ref):
        stored = spark.read.parquet(ref).schema
        _check_schema(stored, schema, ref)
        return spark.read.schema(schema).parquet(ref)
    df = spark.table(ref)
    _check_schema(df.schema, schema, ref)
    return df.select(*[df[f.name] for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir``, with its declared schema when it has one."""
    path = table_path(data_dir, name)
    schema = schemas.DECLARED.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return read_declared(spark, path, schema)


def scan_pixel(spark: SparkSession, ref: str) -> DataFrame:
    """Every pixel event row, unchanged, with the fourteen declared columns."""
    return read_declared(spark, ref, schemas.PIXEL_EVENTS)


def scan_tenants(spark: SparkSession, ref: str) -> DataFrame:
    """A whole table of any schema: all rows and columns, unchanged."""
    if _looks_like_path(ref):
        return spark.read.parquet(ref)
    return spark.table(ref)
