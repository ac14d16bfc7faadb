"""Surrogate keys, key lookups and key guards.

Dense surrogate keys
--------------------
A dimension numbers its rows 1, 2, 3, ... in the order of its natural key.
``row_number() OVER (ORDER BY id)`` would do that, but Spark runs an
unpartitioned window in one task. ``with_dense_key`` instead splits the id
range into fixed-width buckets, numbers rows within each bucket in parallel,
and adds the number of rows in all earlier buckets, taken from the small
table of per-bucket counts. The result equals the global row number, is
independent of how the input is partitioned, and no task holds more than one
bucket. Because natural keys are unique, a bucket never holds more rows than
its width, whatever the distribution of the ids.

Key guards
----------
``ensure_present`` turns a NULL in a required key column into a job failure
at the point the rows are produced, so a build that meets an unmapped key
fails without writing output and without a separate counting pass. It is a
filter that is true or raises, so column pruning in a later query (say, a
count) cannot drop it the way it drops an unused projected column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.columns import floor_div

DEFAULT_BUCKET_WIDTH = 1 << 20


class UnmappedKeyError(RuntimeError):
    """A required dimension key could not be found for a source row."""


def with_dense_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    start: int | Column = 1,
) -> DataFrame:
    """Add ``key``: dense numbers from ``start`` in ascending ``order_by`` order.

    ``order_by`` must identify rows uniquely and its first column must be an
    integer natural key (NULLs sort first). ``start`` is a literal, or a
    column that holds the same value on every row (for example a largest
    existing key attached by a one-row cross join), for numbering that
    continues an existing dimension.
    """
    first = F.col(order_by[0])
    bucket = F.when(first.isNotNull(), floor_div(first.cast(T.LongType()), bucket_width))
    bucketed = df.withColumn("_key_bucket", bucket)

    counts = bucketed.groupBy("_key_bucket").agg(F.count(F.lit(1)).alias("_key_rows"))
    # The table of bucket counts has one row per non-empty bucket: at most
    # (id range / bucket width) rows, so ordering it in one task is cheap.
    earlier = Window.orderBy(F.col("_key_bucket").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        "_key_bucket", F.coalesce(F.sum("_key_rows").over(earlier), F.lit(0)).alias("_key_offset")
    )

    within = Window.partitionBy("_key_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    numbered = bucketed.withColumn("_key_rank", F.row_number().over(within))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        numbered.join(offsets, numbered["_key_bucket"].eqNullSafe(offsets["_key_bucket"]), "inner")
        .withColumn(key, (F.col("_key_offset") + F.col("_key_rank") - 1 + start_col).cast(T.LongType()))
        .drop("_key_bucket", "_key_rank", "_key_offset")
    )


def with_lasting_keys(members: DataFrame, earlier: DataFrame, member_id: str, key: str) -> DataFrame:
    """``members`` with the keys that they have in ``earlier``.

    Members that are new there get the keys after its largest, dense and in
    order of their id. Columns keep their order; an existing key is replaced.
    """
    kept = earlier.select(F.col(member_id).alias("_kept_id"), F.col(key).alias("_kept_key"))
    largest = earlier.agg(F.max(key)).first()[0] or 0
    # only ids are numbered, so the members themselves are neither sorted nor split
    new = members.select(F.col(member_id).alias("_kept_id")).join(kept, "_kept_id", "left_anti")
    keys = kept.unionByName(with_dense_key(new, "_kept_key", ["_kept_id"], start=largest + 1))
    found = members.drop(key).join(keys, F.col(member_id) == F.col("_kept_id")).withColumnRenamed("_kept_key", key)
    return found.select(*members.columns)


def ensure_present(df: DataFrame, required: dict[str, str]) -> DataFrame:
    """``df`` unchanged, but the job fails if a required column is NULL.

    ``required`` maps column names to the error message to raise.
    """
    condition = None
    for column, message in required.items():
        check = F.when(F.col(column).isNull(), F.raise_error(F.lit(message))).otherwise(F.lit(True))
        condition = check if condition is None else condition & check
    return df if condition is None else df.where(condition)


def lookup(
    df: DataFrame,
    key_map: DataFrame,
    on: str,
    key: str,
    map_on: str | None = None,
    how: str = "left",
    alias: str | None = None,
) -> DataFrame:
    """Attach ``key`` from a (natural id, surrogate key) map by a left join.

    ``map_on`` names the id column of the map when it differs from ``on``;
    ``alias`` renames the attached key (for role-playing dimensions).
    """
    map_on = map_on or on
    out_name = alias or key
    m = key_map.select(F.col(map_on).alias("_lookup_id"), F.col(key).alias(out_name))
    return df.join(m, df[on] == m["_lookup_id"], how).drop("_lookup_id")


def hot_keys(
    probe: DataFrame,
    on: str,
    hot_share: float = 0.01,
    sample_fraction: float = 0.01,
    seed: int = 17,
    min_sampled_rows: int = 50,
) -> list:
    """Keys holding at least ``hot_share`` of a sample of ``probe``.

    A key must also have ``min_sampled_rows`` sampled rows, so small inputs
    (where no task is overloaded anyway) and sampling noise give no hot
    keys. At most ``1 / hot_share`` keys qualify, so the list is small and
    bounded.
    It is computed once and used as a literal, so every side of a join sees
    the same hot keys even if part of a plan is recomputed after a lost
    executor. The sample only chooses keys; it never removes rows.
    """
    sampled = probe.select(on).sample(fraction=sample_fraction, seed=seed)
    per_key = sampled.groupBy(on).agg(F.count(F.lit(1)).alias("_n"))
    # the sample's size: a one-row aggregate attached to every key row
    total = sampled.agg(F.count(F.lit(1)).alias("_total"))
    return [
        r[0]
        for r in per_key.crossJoin(F.broadcast(total))
        .where(
            (F.col("_n") >= F.col("_total") * F.lit(hot_share))
            & (F.col("_n") >= F.lit(min_sampled_rows))
            & F.col(on).isNotNull()
        )
        .select(on)
        .collect()
    ]


def salt_rows(df: DataFrame, on: str, hot: list, salts: int, salt: str = "_salt") -> DataFrame:
    """Add ``salt``: a hash of the row in [0, salts) for hot keys, 0 for the rest."""
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.withColumn(
        salt, F.when(F.col(on).isin(hot), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)).cast("int")
    )


def repeat_for_salts(df: DataFrame, on: str, hot: list, salts: int, salt: str = "_salt") -> DataFrame:
    """Repeat the rows of hot keys once per salt value; other rows get salt 0."""
    return df.withColumn(
        salt,
        F.explode(
            F.when(F.col(on).isin(hot), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
        ),
    )


def salted_lookup(
    df: DataFrame,
    key_map: DataFrame,
    on: str,
    key: str,
    map_on: str | None = None,
    salts: int = 32,
    hot_share: float = 0.01,
    sample_fraction: float = 0.01,
    seed: int = 17,
    probe: DataFrame | None = None,
) -> DataFrame:
    """``lookup`` that spreads hot keys over several tasks.

    When one natural key holds a large share of the rows (a house account,
    a default store), a shuffle join sends all of its rows to one task.
    Keys found hot by ``hot_keys`` (sampling ``probe``, by default ``df``)
    get a salt per row, the map rows of those keys are repeated once per
    salt, and the join on (key, salt) splits each hot key over ``salts``
    tasks. Every row is kept, and the plan is the same with and without hot
    keys.
    """
    map_on = map_on or on
    hot = hot_keys(probe if probe is not None else df, on, hot_share, sample_fraction, seed)
    salted = salt_rows(df, on, hot, salts)
    m = repeat_for_salts(key_map.select(F.col(map_on).alias("_lookup_id"), F.col(key)), "_lookup_id", hot, salts)
    joined = salted.join(m, (salted[on] == m["_lookup_id"]) & (salted["_salt"] == m["_salt"]), "left")
    return joined.drop("_lookup_id", "_salt")
