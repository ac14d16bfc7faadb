"""Readers for the raw source extracts.

A source folder holds one Parquet file (or folder of part files) per table,
named ``<table>.parquet``. Each table is read with its declared schema from
``schemas.SOURCE_SCHEMAS``; the file's own schema, taken from the Parquet
footers on the driver (no data is scanned), must carry every declared column
with the declared type, otherwise ``SchemaMismatchError`` is raised before
any job runs.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelhouse.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES


class SchemaMismatchError(ValueError):
    """A source file does not match the table's declared schema."""


def table_path(folder: str, table: str) -> str:
    return os.path.join(folder, f"{table}.parquet")


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(_strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType), True)
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dtype])
    return dtype


def check_schema(actual: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise unless every declared column is present with the declared type."""
    found = {f.name: _strip_nullability(f.dataType) for f in actual}
    problems = []
    for field in declared:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != _strip_nullability(field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"source table {table}: " + "; ".join(problems))


def read_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one source table with its declared schema, failing on a mismatch."""
    declared = SOURCE_SCHEMAS[table]
    path = table_path(folder, table)
    check_schema(spark.read.parquet(path).schema, declared, table)
    return spark.read.schema(declared).parquet(path)


def read_sources(
    spark: SparkSession, folder: str, tables: Iterable[str] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    """Read several source tables; returns a name -> DataFrame mapping."""
    return {name: read_source(spark, folder, name) for name in tables}


class SourceSet(Mapping):
    """Lazily read source tables of one folder, each read at most once."""

    def __init__(self, spark: SparkSession, folder: str, overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            if table not in SOURCE_SCHEMAS:
                raise KeyError(table)
            self._tables[table] = read_source(self.spark, self.folder, table)
        return self._tables[table]

    def __iter__(self):
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)

    def with_tables(self, **tables: DataFrame) -> "SourceSet":
        """A copy in which the given tables replace the files' contents."""
        merged = {**self._tables, **tables}
        return SourceSet(self.spark, self.folder, merged)
