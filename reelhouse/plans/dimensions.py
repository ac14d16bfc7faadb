"""Builders of the warehouse dimensions and bridges.

Each builder is a pure function from source DataFrames (and the key maps of
dimensions it depends on) to a DataFrame; nothing is written here. Surrogate
keys are dense from 1 in natural-key order (``operators.keys.with_dense_key``)
so two loads of the same sources give identical keys. Lookups of growing
dimensions (location, customer, film) are left to the planner, which
broadcasts a side only when its measured size is small and otherwise
shuffles both sides on the key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.columns import blank_to_null, date_key, flag_from_int, full_name, title_case
from reelhouse.operators.dedupe import latest_rows
from reelhouse.operators.keys import ensure_present, lookup, with_dense_key

LOCATION_COLUMNS = ("address", "address2", "district", "city", "country", "postal_code", "phone")

UNCATEGORIZED = "Uncategorized"


# ---------------------------------------------------------------- calendar


def calendar_bounds(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """One row (start, end): whole years covering every rental, return and payment date."""
    dates = (
        rental.select(F.explode(F.array(F.to_date("rental_date"), F.to_date("return_date"))).alias("d"))
        .unionByName(payment.select(F.to_date("payment_date").alias("d")))
    )
    return dates.agg(
        F.make_date(F.year(F.min("d")), F.lit(1), F.lit(1)).alias("start"),
        F.make_date(F.year(F.max("d")), F.lit(12), F.lit(31)).alias("end"),
    )


def dim_date(
    spark: SparkSession,
    rental: DataFrame | None = None,
    payment: DataFrame | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """The calendar: one row per day from start to end, both included.

    Without explicit bounds the calendar spans whole years over all rental,
    return and payment dates. Start after end gives no rows. The day list is
    generated from a one-row frame of bounds, so no bound is collected to
    the driver; a calendar of a century is under 40,000 rows.
    """
    if start is not None and end is not None:
        bounds = spark.range(1).select(F.lit(start).alias("start"), F.lit(end).alias("end"))
    else:
        if rental is None or payment is None:
            raise ValueError("dim_date needs rental and payment, or explicit start and end dates")
        bounds = calendar_bounds(rental, payment)
        if start is not None:
            bounds = bounds.withColumn("start", F.lit(start))
        if end is not None:
            bounds = bounds.withColumn("end", F.lit(end))
    days = bounds.select(
        F.explode(
            F.when(
                F.col("start") <= F.col("end"), F.sequence(F.col("start"), F.col("end"), F.expr("INTERVAL 1 DAY"))
            ).otherwise(F.array().cast(T.ArrayType(T.DateType())))
        ).alias("full_date")
    )
    d = F.col("full_date")
    dow = F.dayofweek(d)
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        dow.isin(1, 7).alias("is_weekend"),
        (~dow.isin(1, 7)).alias("is_weekday"),
        F.year(d).alias("fiscal_year"),
    )


# ---------------------------------------------------------------- location


def flat_addresses(address: DataFrame, city: DataFrame) -> DataFrame:
    """Addresses with city and country folded in and blanks turned into NULL.

    Addresses whose city is unknown are left out. Columns: address_id and
    the seven location attributes.
    """
    return address.join(city.select("city_id", "city", "country"), "city_id", "inner").select(
        "address_id",
        "address",
        blank_to_null("address2").alias("address2"),
        blank_to_null("district").alias("district"),
        "city",
        "country",
        blank_to_null("postal_code").alias("postal_code"),
        blank_to_null("phone").alias("phone"),
    )


def location_dimension(flat: DataFrame) -> DataFrame:
    """``dim_location`` from flat addresses.

    Addresses equal in all seven attributes, NULL equal to NULL, are one
    location, numbered by its lowest address_id.
    """
    places = flat.groupBy(*LOCATION_COLUMNS).agg(F.min("address_id").alias("first_address_id"))
    return with_dense_key(places, "location_key", ["first_address_id"]).select("location_key", *LOCATION_COLUMNS)


def location_map(flat: DataFrame, dim: DataFrame) -> DataFrame:
    """(address_id, location_key): every kept address_id to its one location.

    A null-safe equi-join on the seven attributes; each address meets
    exactly one location row.
    """
    return (
        flat.alias("a")
        .join(dim.alias("l"), [F.col(f"a.{c}").eqNullSafe(F.col(f"l.{c}")) for c in LOCATION_COLUMNS], "inner")
        .select(F.col("a.address_id").alias("address_id"), F.col("l.location_key").alias("location_key"))
    )


def locations(address: DataFrame, city: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``dim_location`` and its map ``(address_id, location_key)``."""
    flat = flat_addresses(address, city)
    dim = location_dimension(flat)
    return dim, location_map(flat, dim)


def standardize_locations(address: DataFrame, city: DataFrame) -> DataFrame:
    """Cleaned, merged addresses ready for loading.

    City and country are trimmed and title-cased, a NULL second line becomes
    '', and addresses equal in the seven values (NULL equal to NULL) merge
    into the row of their lowest address_id, with the number merged.
    """
    cleaned = address.join(
        city.select(
            "city_id",
            title_case(F.trim(F.col("city"))).alias("city"),
            title_case(F.trim(F.col("country"))).alias("country"),
        ),
        "city_id",
        "inner",
    ).select(
        "address_id",
        "address",
        F.coalesce(F.col("address2"), F.lit("")).alias("address2"),
        "district",
        "city",
        "country",
        "postal_code",
        "phone",
    )
    return cleaned.groupBy(*LOCATION_COLUMNS).agg(
        F.min("address_id").alias("address_id"), F.count(F.lit(1)).alias("address_count")
    ).select("address_id", *LOCATION_COLUMNS, "address_count")


# ---------------------------------------------------------------- small lookups


def dim_language(film_language: DataFrame) -> DataFrame:
    """Languages with names trimmed of leading and trailing spaces."""
    keyed = with_dense_key(film_language.select("language_id", "name"), "language_key", ["language_id"])
    return keyed.select("language_key", "language_id", F.trim(F.col("name")).alias("language_name"))


def dim_category(category: DataFrame) -> DataFrame:
    """Categories, names as stored, plus one Uncategorized row keyed after the last."""
    keyed = with_dense_key(category.select("category_id", "name"), "category_key", ["category_id"]).select(
        "category_key", "category_id", F.col("name").alias("category_name")
    )
    extra = category.agg((F.count(F.lit(1)) + 1).cast(T.LongType()).alias("category_key")).select(
        "category_key", F.lit(None).cast(T.LongType()).alias("category_id"), F.lit(UNCATEGORIZED).alias("category_name")
    )
    return keyed.unionByName(extra)


def dim_actor(actor: DataFrame) -> DataFrame:
    """Actors with a full name; namesakes stay separate rows."""
    keyed = with_dense_key(actor.select("actor_id", "first_name", "last_name"), "actor_key", ["actor_id"])
    return keyed.select(
        "actor_key", "actor_id", "first_name", "last_name", full_name("first_name", "last_name").alias("full_name")
    )


# ---------------------------------------------------------------- film


def film_category_pairs(film: DataFrame, category: DataFrame) -> DataFrame:
    """Distinct (film_id, category_id, category_name) for ids present in category."""
    ids = film.select("film_id", F.explode(F.array_distinct("category_ids")).alias("category_id"))
    return ids.join(category.select("category_id", F.col("name").alias("category_name")), "category_id", "inner")


def primary_category(film: DataFrame, category: DataFrame) -> DataFrame:
    """One category per film: the known category whose name sorts first.

    Names compare by code point as stored; equal names go to the lower id.
    Films whose list holds no known id give no row.
    """
    best = film_category_pairs(film, category).groupBy("film_id").agg(
        F.min(F.struct("category_name", "category_id")).alias("c")
    )
    return best.select("film_id", F.col("c.category_id").alias("category_id"), F.col("c.category_name").alias("category_name"))


def dim_film(film: DataFrame, category: DataFrame, languages: DataFrame, categories: DataFrame) -> DataFrame:
    """Films with both language roles and their primary category.

    ``languages`` and ``categories`` are dim_language and dim_category. An
    unknown spoken language fails the job; an unknown original language
    gives NULL; a film with no known category gets the Uncategorized row.
    """
    base = film.select(
        "film_id", "title", "description", "release_year", "language_id", "original_language_id",
        "rental_duration", "rental_rate", F.col("length").alias("length_minutes"), "replacement_cost",
        "rating", "special_features",
    )
    primary = primary_category(film, category).join(
        categories.select("category_id", "category_key"), "category_id", "inner"
    ).select("film_id", "category_key", "category_name")
    fallback = categories.where(F.col("category_id").isNull()).select(
        F.col("category_key").alias("_default_category_key"),
        F.col("category_name").alias("_default_category_name"),
    )
    with_langs = lookup(base, languages, "language_id", "language_key")
    with_langs = lookup(with_langs, languages, "original_language_id", "language_key", map_on="language_id",
                        alias="original_language_key")
    joined = (
        with_langs.join(primary, "film_id", "left")
        # one Uncategorized row: a broadcast one-row frame
        .crossJoin(F.broadcast(fallback))
    )
    checked = ensure_present(joined, {"language_key": "dim_film: a film's language_id has no dim_language row"})
    keyed = with_dense_key(checked, "film_key", ["film_id"])
    return keyed.select(
        "film_key",
        "film_id",
        "title",
        "description",
        "release_year",
        "language_key",
        "original_language_key",
        "rental_duration",
        "rental_rate",
        "length_minutes",
        "replacement_cost",
        "rating",
        "special_features",
        F.coalesce("category_key", "_default_category_key").alias("category_key"),
        F.coalesce("category_name", "_default_category_name").alias("category_name"),
    )


def uncategorized_films(film: DataFrame, category: DataFrame) -> DataFrame:
    """film_id of films with NULL, empty or only unknown category lists."""
    return film.select("film_id").join(primary_category(film, category).select("film_id"), "film_id", "left_anti")


def bridge_film_actor(film_actor: DataFrame, films: DataFrame, actors: DataFrame) -> DataFrame:
    """Distinct (film_key, actor_key) pairs; an unknown film or actor fails the job."""
    pairs = film_actor.select("film_id", "actor_id").distinct()
    mapped = lookup(lookup(pairs, films, "film_id", "film_key"), actors, "actor_id", "actor_key")
    checked = ensure_present(
        mapped,
        {
            "film_key": "bridge_film_actor: a film_id has no dim_film row",
            "actor_key": "bridge_film_actor: an actor_id has no dim_actor row",
        },
    )
    return checked.select("film_key", "actor_key")


def bridge_film_category(film: DataFrame, category: DataFrame, films: DataFrame, categories: DataFrame) -> DataFrame:
    """Every known (film, category) pair as surrogate keys; no Uncategorized rows."""
    pairs = film_category_pairs(film, category).select("film_id", "category_id")
    mapped = lookup(
        lookup(pairs, films, "film_id", "film_key"),
        categories.where(F.col("category_id").isNotNull()),
        "category_id",
        "category_key",
    )
    return mapped.select("film_key", "category_key")


# ---------------------------------------------------------------- store and staff


def dim_store(store: DataFrame, staff: DataFrame, location_map: DataFrame) -> DataFrame:
    """Stores with their location (required) and manager name (optional)."""
    managers = staff.select(
        F.col("staff_id").alias("manager_staff_id"), full_name("first_name", "last_name").alias("manager_name")
    )
    base = store.select("store_id", "address_id", "manager_staff_id")
    located = lookup(base, location_map, "address_id", "location_key")
    with_manager = located.join(managers, "manager_staff_id", "left")
    checked = ensure_present(with_manager, {"location_key": "dim_store: a store's address maps to no location"})
    keyed = with_dense_key(checked, "store_key", ["store_id"])
    return keyed.select("store_key", "store_id", "location_key", "manager_name")


def dim_staff(staff: DataFrame, stores: DataFrame) -> DataFrame:
    """Staff, inactive included, with full name and home store (required)."""
    base = staff.select("staff_id", "first_name", "last_name", "email", "store_id", "active")
    with_store = ensure_present(
        lookup(base, stores, "store_id", "store_key"),
        {"store_key": "dim_staff: a staff member's store has no dim_store row"},
    )
    keyed = with_dense_key(with_store, "staff_key", ["staff_id"])
    return keyed.select(
        "staff_key",
        "staff_id",
        "first_name",
        "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        "email",
        "store_key",
        flag_from_int("active").alias("active"),
    )


# ---------------------------------------------------------------- customer


def current_renters(renter: DataFrame) -> DataFrame:
    """Each customer's current state: its row with the greatest last_update."""
    return latest_rows(renter, ["customer_id"], ["last_update"])


def customer_attributes(rows: DataFrame, location_map: DataFrame) -> DataFrame:
    """Renter rows shaped as customer dimension attributes, location attached."""
    with_location = ensure_present(
        lookup(rows, location_map, "address_id", "location_key"),
        {"location_key": "dim_customer: a customer's address maps to no location"},
    )
    return with_location.select(
        "customer_id",
        "first_name",
        "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        "email",
        "location_key",
        flag_from_int("active").alias("active"),
        *[c for c in rows.columns if c in ("create_date", "last_update", "eff_start_date", "eff_end_date", "is_current")],
    )


CUSTOMER_COLUMNS = (
    "customer_key", "customer_id", "first_name", "last_name", "full_name", "email", "location_key",
    "active", "eff_start_date", "eff_end_date", "is_current",
)


def dim_customer(renter: DataFrame, location_map: DataFrame) -> DataFrame:
    """One open, current version per customer from its latest state."""
    current = customer_attributes(current_renters(renter), location_map)
    keyed = with_dense_key(current, "customer_key", ["customer_id"])
    return keyed.select(
        *CUSTOMER_COLUMNS[:8],
        F.to_date("create_date").alias("eff_start_date"),
        F.lit(None).cast(T.DateType()).alias("eff_end_date"),
        F.lit(True).alias("is_current"),
    )
