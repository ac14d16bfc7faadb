"""Audits of the warehouse and of the raw sources.

Parquet tables enforce no keys, so integrity is checked by queries:

* ``table_row_counts``   rows per warehouse table
* ``rental_fk_check`` / ``payment_fk_check``  fact keys without a dimension row
* ``constraint_check``   every declared primary key, foreign key, required
                         column and text length of the warehouse schema
* ``key_map``            natural key -> surrogate key of every dimension
* ``reconciliation``     source versus warehouse counts and payment total
* ``source_audit``       profile of each raw source on arrival
* ``source_row_ledger``  what became of every rental and payment row received

Foreign keys are checked on per-key counts: the referring table is first
reduced to (key, rows) in a partial aggregation, and only that small table
is joined to the target's keys, so a hot key or a large fact costs one
aggregation pass and no fan-out.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.plans.facts import kept_payments
from reelhouse.plans.warehouse import Warehouse
from reelhouse.sources.readers import read_source
from reelhouse.sources.schemas import SOURCE_TABLES, WAREHOUSE_CONSTRAINTS, WAREHOUSE_TABLES, TableConstraints

AUDIT_TOTAL = T.DecimalType(22, 2)


def _count_all() -> Column:
    return F.count(F.lit(1))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for the twelve warehouse tables, in load order."""
    parts = [tables[name].agg(_count_all().alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name in WAREHOUSE_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _fk_check(fact: DataFrame, checks: list[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """One row: per check, fact rows whose key has no target row (NULL counts).

    The fact is read once: its keys are exploded into (check, key) pairs and
    counted per key in a partial aggregation, then one join against all
    target keys finds the missing ones. Every count is NULL when the fact
    is empty.
    """
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("check"), F.col(column).cast("bigint").alias("key"))
                for name, column, _, _ in checks
            ]
        )
    )
    per_key = fact.select(pairs.alias("r")).select("r.*").groupBy("check", "key").agg(_count_all().alias("_rows"))
    targets = None
    for name, _, target, target_column in checks:
        keys = target.select(F.lit(name).alias("check"), F.col(target_column).cast("bigint").alias("key")).distinct()
        targets = keys if targets is None else targets.unionByName(keys)
    joined = per_key.join(targets.withColumn("_hit", F.lit(True)), ["check", "key"], "left")
    return joined.agg(
        *[
            F.sum(F.when((F.col("check") == name) & F.col("_hit").isNull(), F.col("_rows")).otherwise(F.lit(0)))
            .cast("bigint")
            .alias(name)
            for name, _, _, _ in checks
        ]
    )


def rental_fk_check(w: Warehouse) -> DataFrame:
    """One row: rental fact rows whose keys have no dimension row (NULL counts)."""
    return _fk_check(
        w.fact_rental,
        [
            ("missing_customers", "customer_key", w.dim_customer, "customer_key"),
            ("missing_films", "film_key", w.dim_film, "film_key"),
            ("missing_stores", "store_key", w.dim_store, "store_key"),
            ("missing_staff", "staff_key", w.dim_staff, "staff_key"),
            ("missing_rental_dates", "rental_date_key", w.dim_date, "date_key"),
        ],
    )


def payment_fk_check(w: Warehouse) -> DataFrame:
    """One row: payment fact rows whose keys have no dimension row (NULL counts)."""
    return _fk_check(
        w.fact_payment,
        [
            ("missing_customers", "customer_key", w.dim_customer, "customer_key"),
            ("missing_films", "film_key", w.dim_film, "film_key"),
            ("missing_stores", "store_key", w.dim_store, "store_key"),
            ("missing_staff", "staff_key", w.dim_staff, "staff_key"),
            ("missing_payment_dates", "payment_date_key", w.dim_date, "date_key"),
        ],
    )


CHECK_SCHEMA = "table_name string, kind string, column_name string, detail string, violations bigint"


def _check_row(table: str, kind: str, column: str, detail: str | None, violations: Column) -> list[Column]:
    return [
        F.lit(table).alias("table_name"),
        F.lit(kind).alias("kind"),
        F.lit(column).alias("column_name"),
        F.lit(detail).cast("string").alias("detail"),
        F.coalesce(violations.cast("bigint"), F.lit(0).cast("bigint")).alias("violations"),
    ]


def _allowed_null(rules: TableConstraints, column: str) -> Column:
    """1 if the row that may lack a required column does so."""
    if column not in rules.null_once:
        return F.lit(0)
    return F.coalesce(F.max((F.col(column).isNull() & F.expr(rules.null_once[column])).cast("int")), F.lit(0))


def constraint_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violations per declared constraint of the warehouse schema.

    primary_key: rows whose key value occurs more than once, plus rows with
    a NULL key part. foreign_key: rows whose non-NULL reference has no
    target row. not_null: rows with NULL. max_length: rows whose text is
    longer than the declared length in characters. Every constraint appears,
    with 0 when it holds.
    """
    parts: list[DataFrame] = []
    for table, rules in WAREHOUSE_CONSTRAINTS.items():
        df = tables[table]
        pk = list(rules.primary_key)
        any_null = F.lit(False)
        for c in pk:
            any_null = any_null | F.col(c).isNull()
        dup = (
            df.groupBy(*pk)
            .agg(_count_all().alias("_rows"))
            .agg(
                F.sum(F.when(any_null | (F.col("_rows") > 1), F.col("_rows")).otherwise(F.lit(0))).alias("v")
            )
        )
        parts.append(dup.select(*_check_row(table, "primary_key", ",".join(pk), None, F.col("v"))))

        # required columns and text lengths: one pass over the table
        aggs = [
            (F.count_if(F.col(c).isNull()) - _allowed_null(rules, c)).alias(f"nn_{i}") for i, c in enumerate(rules.not_null)
        ]
        aggs += [
            F.count_if(F.length(F.col(c)) > F.lit(n)).alias(f"ml_{i}") for i, (c, n) in enumerate(rules.max_length.items())
        ]
        one_pass = df.agg(*aggs)
        rows = [
            F.struct(*_check_row(table, "not_null", c, None, F.col(f"nn_{i}"))) for i, c in enumerate(rules.not_null)
        ] + [
            F.struct(*_check_row(table, "max_length", c, str(n), F.col(f"ml_{i}")))
            for i, (c, n) in enumerate(rules.max_length.items())
        ]
        parts.append(one_pass.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))

    parts.append(_foreign_key_checks(tables))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _foreign_key_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every declared foreign key's violations, one pass per referring table.

    Each table's references are exploded into (column, key) pairs and
    counted per key in a partial aggregation, so a table is read once
    whatever its number of foreign keys and only distinct keys are
    shuffled. One join against the union of the target tables' keys then
    finds the references without a target row; NULL references pass.
    """
    spark = next(iter(tables.values())).sparkSession
    refs = None
    for table, rules in WAREHOUSE_CONSTRAINTS.items():
        if not rules.foreign_keys:
            continue
        pairs = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(column).alias("column_name"),
                        F.lit(target).alias("target"),
                        F.col(column).cast("bigint").alias("key"),
                    )
                    for column, (target, _) in rules.foreign_keys.items()
                ]
            )
        )
        per_key = (
            tables[table].select(pairs.alias("r"))
            .select("r.*")
            .where(F.col("key").isNotNull())
            .groupBy("column_name", "target", "key")
            .agg(_count_all().alias("_rows"))
            .withColumn("table_name", F.lit(table))
        )
        refs = per_key if refs is None else refs.unionByName(per_key)
    target_keys = None
    for target, column in sorted({tc for r in WAREHOUSE_CONSTRAINTS.values() for tc in r.foreign_keys.values()}):
        keys = tables[target].select(F.lit(target).alias("target"), F.col(column).cast("bigint").alias("key"))
        target_keys = keys if target_keys is None else target_keys.unionByName(keys)
    missing = (
        refs.join(target_keys.distinct().withColumn("_hit", F.lit(True)), ["target", "key"], "left")
        .where(F.col("_hit").isNull())
        .groupBy("table_name", "column_name")
        .agg(F.sum("_rows").alias("v"))
    )
    declared = spark.createDataFrame(
        [(t, c, target) for t, r in WAREHOUSE_CONSTRAINTS.items() for c, (target, _) in r.foreign_keys.items()],
        "table_name string, column_name string, detail string",
    )
    return declared.join(missing, ["table_name", "column_name"], "left").select(
        "table_name",
        F.lit("foreign_key").alias("kind"),
        "column_name",
        "detail",
        F.coalesce(F.col("v").cast("bigint"), F.lit(0).cast("bigint")).alias("violations"),
    )


KEY_MAP_SOURCES = (
    ("dim_customer", "customer_id", "customer_key"),
    ("dim_language", "language_id", "language_key"),
    ("dim_category", "category_id", "category_key"),
    ("dim_actor", "actor_id", "actor_key"),
    ("dim_film", "film_id", "film_key"),
    ("dim_store", "store_id", "store_key"),
    ("dim_staff", "staff_id", "staff_key"),
)


def key_map(w: Warehouse) -> DataFrame:
    """(dimension, natural_key, surrogate_key) for every dimension.

    dim_location is keyed by every address_id it keeps (several ids may share
    a location); the Uncategorized category has no natural key and is absent.
    """
    out = w.location_map.select(
        F.lit("dim_location").alias("dimension"),
        F.col("address_id").alias("natural_key"),
        F.col("location_key").alias("surrogate_key"),
    )
    for table, natural, key in KEY_MAP_SOURCES:
        part = getattr(w, table).where(F.col(natural).isNotNull()).select(
            F.lit(table).alias("dimension"), F.col(natural).alias("natural_key"), F.col(key).alias("surrogate_key")
        )
        out = out.unionByName(part)
    return out


def reconciliation(w: Warehouse) -> DataFrame:
    """Source versus warehouse on rental count, payment count and payment total."""
    rental, payment = w.sources["rental"], w.sources["payment"]
    source = (
        rental.agg(F.count_distinct("rental_id").alias("rental_count"))
        .crossJoin(payment.agg(F.count_distinct("payment_id").alias("payment_count")))
        .crossJoin(
            kept_payments(payment).agg(
                F.coalesce(F.sum(F.coalesce("amount", F.lit(0))), F.lit(0)).alias("payment_total")
            )
        )
    )
    house = (
        w.fact_rental.agg(_count_all().alias("rental_count"))
        .crossJoin(w.fact_payment.agg(_count_all().alias("payment_count")))
        .crossJoin(w.fact_payment.agg(F.coalesce(F.sum("payment_amount"), F.lit(0)).alias("payment_total")))
    )
    both = source.select([F.col(c).alias(f"s_{c}") for c in source.columns]).crossJoin(
        house.select([F.col(c).alias(f"w_{c}") for c in house.columns])
    )
    rows = [
        F.struct(
            F.lit(m).alias("metric"),
            F.col(f"s_{m}").cast(AUDIT_TOTAL).alias("source_value"),
            F.col(f"w_{m}").cast(AUDIT_TOTAL).alias("warehouse_value"),
            (F.col(f"s_{m}").cast(AUDIT_TOTAL) - F.col(f"w_{m}").cast(AUDIT_TOTAL)).cast(AUDIT_TOTAL).alias("difference"),
        )
        for m in ("rental_count", "payment_count", "payment_total")
    ]
    return both.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct ids, NULL ids, exact repeat rows and last_update range per source.

    Each table is read with its declared schema; a file that does not match
    fails before any job runs.
    """
    parts = []
    for table in SOURCE_TABLES:
        df = read_source(spark, folder, table)
        first = df.columns[0]
        stats = df.agg(
            _count_all().alias("row_count"),
            F.count_distinct(first).alias("distinct_ids"),
            F.count_if(F.col(first).isNull()).alias("null_ids"),
            F.min("last_update").alias("last_update_min"),
            F.max("last_update").alias("last_update_max"),
        )
        distinct_rows = df.distinct().agg(_count_all().alias("distinct_rows"))
        parts.append(
            stats.crossJoin(distinct_rows).select(
                F.lit(table).alias("table_name"),
                "row_count",
                "distinct_ids",
                "null_ids",
                (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
                "last_update_min",
                "last_update_max",
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _ledger(name: str, received: DataFrame, chosen: DataFrame, passed_over: str, amount: Column) -> DataFrame:
    """Rows of a source table by month and outcome.

    ``chosen`` holds the one row that counts for each id, with its ``outcome``.
    Repeats are the rows received beyond the distinct ones, and rows passed
    over the distinct ones beyond the chosen, so only monthly totals are compared.
    """
    month = F.trunc(F.to_date("last_update"), "month").alias("month_start")

    def entries(rows: DataFrame, gained: Column, lost: Column | None = None) -> DataFrame:
        total = rows.groupBy(month, gained.alias("gained")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(amount).cast(AUDIT_TOTAL).alias("sum")
        )
        entry = lambda outcome, n, paid: F.struct(outcome.alias("outcome"), n.alias("row_count"), paid.alias("amount"))
        kept = [entry(F.col("gained"), F.col("n"), F.col("sum"))]
        if lost is not None:
            kept.append(entry(lost, -F.col("n"), -F.col("sum")))
        return total.select("month_start", F.inline(F.array(*kept)))

    repeated, replaced = F.lit("repeated"), F.lit(passed_over)
    return (
        entries(received, repeated)
        .union(entries(received.distinct(), replaced, repeated))
        .union(entries(chosen, F.col("outcome"), replaced))
        .groupBy(F.lit(name).alias("table_name"), "month_start", "outcome")
        .agg(F.sum("row_count").alias("row_count"), F.sum("amount").cast(AUDIT_TOTAL).alias("amount"))
        .where("row_count > 0")
    )


def source_row_ledger(w: Warehouse) -> DataFrame:
    """What became of every rental and payment row received, per month of last_update.

    Rentals are repeated, superseded by a later state, left out for want of a
    rental date, a known copy or a known film, or loaded. Payments are
    repeated, resent, unmapped or loaded.
    """
    copies = w.sources["inventory"].select("inventory_id", "film_id", F.lit(True).alias("copy_known"))
    films = w.dim_film.select("film_id", F.lit(True).alias("film_known"))
    rentals = w.final_rentals.join(copies, "inventory_id", "left").join(films, "film_id", "left").withColumn(
        "outcome",
        F.when(F.col("rental_date").isNull(), "no_rental_date")
        .when(F.col("copy_known").isNull(), "unknown_copy")
        .when(F.col("film_known").isNull(), "unknown_film")
        .otherwise("loaded"),
    )
    keys = ("customer_key", "staff_key", "film_key", "store_key")
    mapped = reduce(Column.__and__, [F.col(key).isNotNull() for key in keys])
    payments = w.payment_mapping.withColumn("outcome", F.when(mapped, "loaded").otherwise("unmapped"))
    no_amount = F.lit(None).cast("decimal(12,2)")
    return _ledger("rental", w.sources["rental"], rentals, "superseded", no_amount).union(
        _ledger("payment", w.sources["payment"], payments, "resent", F.coalesce("amount", F.lit(0).cast("decimal(12,2)")))
    )
