"""Data-quality rules: split rows into those that pass on and logged issues.

A rule returns a ``RuleResult``: the rows that continue into the load
(possibly repaired, for example a bad value set to NULL) and issue rows in
one shared schema, ``(rule_id, table_name, record_id, action)``, which is
the warehouse's error table. Both sides come from one lazy plan over the
same input, so a rule costs no extra pass until one side is used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISSUE_COLUMNS = ("rule_id", "table_name", "record_id", "action")
ISSUE_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.StringType(), True),
        T.StructField("table_name", T.StringType(), True),
        T.StructField("record_id", T.LongType(), True),
        T.StructField("action", T.StringType(), True),
    ]
)


@dataclass(frozen=True)
class RuleResult:
    """Rows that pass on, and the issues the rule logged."""

    passed: DataFrame
    issues: DataFrame


def issues_of(failing: DataFrame, rule_id: str, table: str, id_column: str, action: str) -> DataFrame:
    """Issue rows for the distinct ids of ``failing`` (one per id)."""
    return (
        failing.select(F.col(id_column).cast(T.LongType()).alias("record_id"))
        .distinct()
        .select(
            F.lit(rule_id).alias("rule_id"),
            F.lit(table).alias("table_name"),
            "record_id",
            F.lit(action).alias("action"),
        )
    )


def reject_where(df: DataFrame, bad: Column, rule_id: str, table: str, id_column: str) -> RuleResult:
    """Rows where ``bad`` holds are rejected and logged; the rest pass unchanged."""
    flagged = F.coalesce(bad, F.lit(False))
    return RuleResult(df.where(~flagged), issues_of(df.where(flagged), rule_id, table, id_column, "rejected"))


def flag_where(df: DataFrame, bad: Column, rule_id: str, table: str, id_column: str, action: str = "flagged",
               flag_column: str | None = None) -> RuleResult:
    """All rows pass; rows where ``bad`` holds are logged (and marked if asked)."""
    flagged = F.coalesce(bad, F.lit(False))
    passed = df.withColumn(flag_column, flagged) if flag_column else df
    return RuleResult(passed, issues_of(df.where(flagged), rule_id, table, id_column, action))


def null_where(df: DataFrame, bad: Column, column: str, rule_id: str, table: str, id_column: str,
               action: str) -> RuleResult:
    """All rows pass with ``column`` set to NULL where ``bad`` holds; those are logged."""
    flagged = F.coalesce(bad, F.lit(False))
    passed = df.withColumn(column, F.when(~flagged, F.col(column)))
    return RuleResult(passed, issues_of(df.where(flagged), rule_id, table, id_column, action))


def union_issues(*issues: DataFrame) -> DataFrame:
    out = None
    for part in issues:
        part = part.select(*ISSUE_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out
