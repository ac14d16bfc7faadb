"""Choosing one row per natural key among repeats and later states.

Source extracts carry several rows per id: exact repeats, re-sends and later
states of the same record. ``latest_rows`` and ``earliest_rows`` keep one row
per id by an ordering, as a grouped ``max``/``min`` over a struct whose first
fields are the ordering and whose remaining fields are the whole row. Ties on
the ordering are broken by the rest of the row, so the chosen row never
depends on partitioning or task order, and exact repeats collapse naturally.
An ordering column given by its name is not carried through the shuffle twice.
The aggregation is partial: each task reduces its own rows before the
shuffle, so an id repeated many times costs one row of shuffle per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, ids: Sequence[str], order: Sequence[Column | str], largest: bool) -> DataFrame:
    ids = list(ids)
    rest = [c for c in df.columns if c not in ids]
    order_fields = [F.col(o) if isinstance(o, str) else o.alias(f"_order_{i}") for i, o in enumerate(order)]
    named = {o for o in order if isinstance(o, str)}
    packed = F.struct(*order_fields, *[F.col(c) for c in rest if c not in named])
    agg = F.max(packed) if largest else F.min(packed)
    return df.groupBy(*ids).agg(agg.alias("_row")).select(*ids, *[F.col(f"_row.{c}").alias(c) for c in rest])


def latest_rows(df: DataFrame, ids: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``ids``: the one greatest by ``order``, ties by the whole row."""
    return _pick(df, ids, order, largest=True)


def earliest_rows(df: DataFrame, ids: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``ids``: the one least by ``order``, ties by the whole row."""
    return _pick(df, ids, order, largest=False)


def repeated_ids(df: DataFrame, ids: Sequence[str], exact: bool) -> DataFrame:
    """Ids occurring on more than one row (``exact``: on identical rows).

    With ``exact`` the rows are compared on every column, NULL equal to
    NULL, and rows that differ are not repeats of each other.
    """
    ids = list(ids)
    if exact:
        counted = df.groupBy(*df.columns).count()
    else:
        counted = df.groupBy(*ids).count()
    return counted.where(F.col("count") > 1).select(*ids).distinct()
