"""Builders of the rental and payment facts.

Both facts are built from the rows the extracts finally settle on: a rental
is its latest state (a returned row beats an open one at the same time), a
payment its first delivery (later re-sends are skipped). The facts keep the
source ids as their primary key, so they need no surrogate numbering and
build in one pass of joins.

Joins run fact-first. The fact side is the large one; the planner decides
per join whether the dimension side is small enough to broadcast. The house
account holds about a tenth of all rentals and payments, so the customer
lookup salts its hot keys (``operators.keys.salted_lookup``) and spreads
each over several tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.columns import calendar_days, date_key, elapsed_days, overdue_days
from reelhouse.operators.dedupe import earliest_rows, latest_rows
from reelhouse.operators.keys import ensure_present, lookup, salted_lookup

RENTAL_FACT_COLUMNS = (
    "rental_id", "rental_date_key", "return_date_key", "customer_key", "film_key", "store_key", "staff_key",
    "inventory_id", "rental_duration_days", "expected_duration_days", "is_late_return", "days_overdue",
    "rental_count", "rental_date_actual", "return_date_actual",
)

PAYMENT_FACT_COLUMNS = (
    "payment_id", "payment_date_key", "customer_key", "staff_key", "store_key", "rental_id", "film_key",
    "payment_amount", "payment_count", "payment_date_actual",
)


def final_rentals(rental: DataFrame) -> DataFrame:
    """Each rental's final row.

    The row with the greatest last_update; at equal times a row with a
    return beats one without, then the later return. Exact repeats count once.
    """
    return latest_rows(
        rental,
        ["rental_id"],
        ["last_update", F.col("return_date").isNotNull(), "return_date"],
    )


def kept_payments(payment: DataFrame) -> DataFrame:
    """Each payment's kept row: its earliest delivery by last_update."""
    return earliest_rows(payment, ["payment_id"], ["last_update"])


DAY_COUNTS = {"elapsed": elapsed_days, "calendar": calendar_days}


def rental_measures(rental_date: str, return_date: str, allowed: str, day_count: str = "elapsed") -> list:
    """Return key, duration, lateness and overdue days; NULL while open.

    ``day_count`` is 'elapsed' (whole 24-hour periods, the default) or
    'calendar' (difference of the two dates).
    """
    duration = DAY_COUNTS[day_count](rental_date, return_date)
    return [
        date_key(return_date).alias("return_date_key"),
        duration.alias("rental_duration_days"),
        F.col(allowed).cast(T.IntegerType()).alias("expected_duration_days"),
        F.when(duration.isNotNull(), duration > F.col(allowed)).alias("is_late_return"),
        overdue_days(duration, allowed).alias("days_overdue"),
    ]


def copy_keys(inventory: DataFrame, films: DataFrame, stores: DataFrame) -> DataFrame:
    """Each copy's film key, allowed days and store key; NULL where the film or store is unknown."""
    return (
        inventory.select("inventory_id", "film_id", "store_id")
        .join(films.select("film_id", "film_key", "rental_duration"), "film_id", "left")
        .join(stores.select("store_id", "store_key"), "store_id", "left")
        .select("inventory_id", "film_key", "rental_duration", "store_key")
    )


def rental_fact_from_final(
    final: DataFrame,
    inventory: DataFrame,
    films: DataFrame,
    customer_map: DataFrame,
    stores: DataFrame,
    staff: DataFrame,
    day_count: str = "elapsed",
    probe: DataFrame | None = None,
    copies: DataFrame | None = None,
) -> DataFrame:
    """The rental fact from final rental rows (see ``fact_rental``).

    ``probe`` is a frame with the rentals' customer_id distribution (the raw
    source) to find hot customers from; by default the final rows. ``copies``
    is the result of ``copy_keys``, if it is stored already.
    """
    copies = copies if copies is not None else copy_keys(inventory, films, stores)
    kept = final.where(F.col("rental_date").isNotNull())
    with_copy = kept.join(copies.where(F.col("film_key").isNotNull()), "inventory_id", "inner")
    keyed = salted_lookup(
        with_copy, customer_map, "customer_id", "customer_key", probe=probe if probe is not None else kept
    )
    keyed = lookup(keyed, staff, "staff_id", "staff_key")
    keyed = ensure_present(
        keyed,
        {
            "customer_key": "fact_rental: a rental's customer has no dim_customer row",
            "store_key": "fact_rental: a copy's store has no dim_store row",
            "staff_key": "fact_rental: a rental's staff member has no dim_staff row",
        },
    )
    return keyed.select(
        "rental_id",
        date_key("rental_date").alias("rental_date_key"),
        "customer_key",
        "film_key",
        "store_key",
        "staff_key",
        "inventory_id",
        *rental_measures("rental_date", "return_date", "rental_duration", day_count),
        F.lit(1).alias("rental_count"),
        F.col("rental_date").alias("rental_date_actual"),
        F.col("return_date").alias("return_date_actual"),
    ).select(*RENTAL_FACT_COLUMNS)


def fact_rental(
    rental: DataFrame,
    inventory: DataFrame,
    films: DataFrame,
    customer_map: DataFrame,
    stores: DataFrame,
    staff: DataFrame,
) -> DataFrame:
    """One row per rental with dimension keys, duration, lateness and overdue days.

    Rentals whose final row lacks a rental date, names an unknown copy, or
    whose copy's film is unknown are left out; an unmapped customer, store
    or staff key fails the job.
    """
    return rental_fact_from_final(final_rentals(rental), inventory, films, customer_map, stores, staff)


def payment_mapping(
    kept: DataFrame,
    final: DataFrame,
    inventory: DataFrame,
    films: DataFrame,
    customer_map: DataFrame,
    stores: DataFrame,
    staff: DataFrame,
    probe: DataFrame | None = None,
    copies: DataFrame | None = None,
) -> DataFrame:
    """Kept payment rows with all four keys looked up (any may be NULL).

    Film and store come through the payment's rental (its final row, open or
    not) to the copy; customer and staff from the payment itself. ``copies``
    is the result of ``copy_keys``, if it is stored already.
    """
    copies = copies if copies is not None else copy_keys(inventory, films, stores)
    rental_keys = (
        final.select("rental_id", "inventory_id").join(copies, "inventory_id", "left")
        .select("rental_id", "film_key", "store_key")
    )
    with_rental = kept.join(rental_keys, "rental_id", "left")
    keyed = salted_lookup(
        with_rental, customer_map, "customer_id", "customer_key", probe=probe if probe is not None else kept
    )
    return lookup(keyed, staff, "staff_id", "staff_key")


def payment_fact_from_mapping(mapped: DataFrame) -> DataFrame:
    complete = mapped.where(
        F.col("customer_key").isNotNull()
        & F.col("staff_key").isNotNull()
        & F.col("film_key").isNotNull()
        & F.col("store_key").isNotNull()
    )
    return complete.select(
        "payment_id",
        date_key("payment_date").alias("payment_date_key"),
        "customer_key",
        "staff_key",
        "store_key",
        "rental_id",
        "film_key",
        F.coalesce(F.col("amount"), F.lit(0).cast(T.DecimalType(12, 2))).cast(T.DecimalType(12, 2)).alias(
            "payment_amount"
        ),
        F.lit(1).alias("payment_count"),
        F.col("payment_date").alias("payment_date_actual"),
    )


def unmapped_from_mapping(mapped: DataFrame) -> DataFrame:
    """Payments lacking a key, with a flag per missing key.

    The customer and staff dimensions hold every customer and staff id of
    the sources, so a missing customer or staff key means the id is unknown.
    """
    lacking = mapped.where(
        F.col("customer_key").isNull()
        | F.col("staff_key").isNull()
        | F.col("film_key").isNull()
        | F.col("store_key").isNull()
    )
    return lacking.select(
        "payment_id",
        "customer_id",
        "staff_id",
        "rental_id",
        "amount",
        "payment_date",
        F.col("customer_key").isNull().alias("missing_customer"),
        F.col("staff_key").isNull().alias("missing_staff"),
        F.col("film_key").isNull().alias("missing_film"),
        F.col("store_key").isNull().alias("missing_store"),
    )
