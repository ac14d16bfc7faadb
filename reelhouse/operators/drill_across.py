"""Drill-across: measures of several facts side by side on one dimension.

Joining two facts to a dimension before aggregating multiplies each fact's
rows by the other's. The drill-across pattern aggregates every fact on the
dimension key first, then left-joins the small per-key results to the
dimension, so each measure counts its own fact once and dimension members
without activity still appear with zeros. Each fact is reduced by a partial
(map-side) aggregation before any shuffle, which also tames hot keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drill_across(
    dimension: DataFrame,
    key: str,
    measures: Sequence[tuple[DataFrame, Mapping[str, Column], Mapping[str, Column]]],
) -> DataFrame:
    """Left-join per-key aggregates of several facts to ``dimension``.

    ``measures`` lists ``(fact, aggregates, defaults)``: ``fact`` has a
    column named ``key``; ``aggregates`` maps output names to aggregate
    expressions over the fact; ``defaults`` maps output names to the value
    shown for members without fact rows (for example ``lit(0)``).
    """
    result = dimension
    for fact, aggregates, defaults in measures:
        per_key = fact.groupBy(key).agg(*[expr.alias(name) for name, expr in aggregates.items()])
        result = result.join(per_key, key, "left")
        for name, default in defaults.items():
            result = result.withColumn(name, F.coalesce(F.col(name), default))
    return result
