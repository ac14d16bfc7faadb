"""Declared schemas of the source extracts and of the warehouse tables.

Every source is read with the schema below, never inferred, so a file whose
columns or types drift fails the load instead of silently changing results.
Ids are ``bigint``, times are zone-free ``timestamp_ntz`` and money is
``decimal(12,2)``.

The warehouse constraints (primary keys, foreign keys, required columns and
text lengths) are declared here too; ``plans.audits.constraint_check`` audits
a built warehouse against them, since Parquet tables do not enforce them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

ID = T.LongType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)
STR = T.StringType()
INT = T.IntegerType()
BOOL = T.BooleanType()
DATE = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "film_language": _schema(("language_id", ID), ("name", STR), ("last_update", TS)),
    "category": _schema(("category_id", ID), ("name", STR), ("last_update", TS)),
    "city": _schema(
        ("city_id", ID), ("city", STR), ("country_id", ID), ("country", STR), ("last_update", TS)
    ),
    "store": _schema(
        ("store_id", ID), ("manager_staff_id", ID), ("address_id", ID), ("last_update", TS)
    ),
    "staff": _schema(
        ("staff_id", ID),
        ("first_name", STR),
        ("last_name", STR),
        ("address_id", ID),
        ("email", STR),
        ("store_id", ID),
        ("active", INT),
        ("username", STR),
        ("last_update", TS),
    ),
    "address": _schema(
        ("address_id", ID),
        ("address", STR),
        ("address2", STR),
        ("district", STR),
        ("city_id", ID),
        ("postal_code", STR),
        ("phone", STR),
        ("last_update", TS),
    ),
    "renter": _schema(
        ("customer_id", ID),
        ("store_id", ID),
        ("first_name", STR),
        ("last_name", STR),
        ("email", STR),
        ("address_id", ID),
        ("active", INT),
        ("create_date", TS),
        ("last_update", TS),
    ),
    "actor": _schema(("actor_id", ID), ("first_name", STR), ("last_name", STR), ("last_update", TS)),
    "film": _schema(
        ("film_id", ID),
        ("title", STR),
        ("description", STR),
        ("release_year", INT),
        ("language_id", ID),
        ("original_language_id", ID),
        ("rental_duration", INT),
        ("rental_rate", MONEY),
        ("length", INT),
        ("replacement_cost", MONEY),
        ("rating", STR),
        ("special_features", STR),
        ("category_ids", T.ArrayType(ID, True)),
        ("last_update", TS),
    ),
    "film_actor": _schema(("actor_id", ID), ("film_id", ID), ("last_update", TS)),
    "inventory": _schema(("inventory_id", ID), ("film_id", ID), ("store_id", ID), ("last_update", TS)),
    "rental": _schema(
        ("rental_id", ID),
        ("rental_date", TS),
        ("inventory_id", ID),
        ("customer_id", ID),
        ("return_date", TS),
        ("staff_id", ID),
        ("last_update", TS),
    ),
    "payment": _schema(
        ("payment_id", ID),
        ("customer_id", ID),
        ("staff_id", ID),
        ("rental_id", ID),
        ("amount", MONEY),
        ("payment_date", TS),
        ("last_update", TS),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)


WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": _schema(
        ("date_key", INT),
        ("full_date", DATE),
        ("day_of_week", INT),
        ("day_name", STR),
        ("day_of_month", INT),
        ("day_of_year", INT),
        ("week_of_year", INT),
        ("month_number", INT),
        ("month_name", STR),
        ("quarter", INT),
        ("year", INT),
        ("is_weekend", BOOL),
        ("is_weekday", BOOL),
        ("fiscal_year", INT),
    ),
    "dim_location": _schema(
        ("location_key", ID),
        ("address", STR),
        ("address2", STR),
        ("district", STR),
        ("city", STR),
        ("country", STR),
        ("postal_code", STR),
        ("phone", STR),
    ),
    "dim_customer": _schema(
        ("customer_key", ID),
        ("customer_id", ID),
        ("first_name", STR),
        ("last_name", STR),
        ("full_name", STR),
        ("email", STR),
        ("location_key", ID),
        ("active", BOOL),
        ("eff_start_date", DATE),
        ("eff_end_date", DATE),
        ("is_current", BOOL),
    ),
    "dim_language": _schema(("language_key", ID), ("language_id", ID), ("language_name", STR)),
    "dim_category": _schema(("category_key", ID), ("category_id", ID), ("category_name", STR)),
    "dim_actor": _schema(
        ("actor_key", ID), ("actor_id", ID), ("first_name", STR), ("last_name", STR), ("full_name", STR)
    ),
    "dim_film": _schema(
        ("film_key", ID),
        ("film_id", ID),
        ("title", STR),
        ("description", STR),
        ("release_year", INT),
        ("language_key", ID),
        ("original_language_key", ID),
        ("rental_duration", INT),
        ("rental_rate", MONEY),
        ("length_minutes", INT),
        ("replacement_cost", MONEY),
        ("rating", STR),
        ("special_features", STR),
        ("category_key", ID),
        ("category_name", STR),
    ),
    "bridge_film_actor": _schema(("film_key", ID), ("actor_key", ID)),
    "dim_store": _schema(("store_key", ID), ("store_id", ID), ("location_key", ID), ("manager_name", STR)),
    "dim_staff": _schema(
        ("staff_key", ID),
        ("staff_id", ID),
        ("first_name", STR),
        ("last_name", STR),
        ("full_name", STR),
        ("email", STR),
        ("store_key", ID),
        ("active", BOOL),
    ),
    "fact_rental": _schema(
        ("rental_id", ID),
        ("rental_date_key", INT),
        ("return_date_key", INT),
        ("customer_key", ID),
        ("film_key", ID),
        ("store_key", ID),
        ("staff_key", ID),
        ("inventory_id", ID),
        ("rental_duration_days", INT),
        ("expected_duration_days", INT),
        ("is_late_return", BOOL),
        ("days_overdue", INT),
        ("rental_count", INT),
        ("rental_date_actual", TS),
        ("return_date_actual", TS),
    ),
    "fact_payment": _schema(
        ("payment_id", ID),
        ("payment_date_key", INT),
        ("customer_key", ID),
        ("staff_key", ID),
        ("store_key", ID),
        ("rental_id", ID),
        ("film_key", ID),
        ("payment_amount", MONEY),
        ("payment_count", INT),
        ("payment_date_actual", TS),
    ),
}

# Load order of the warehouse: every table comes after the tables it refers to.
WAREHOUSE_TABLES: tuple[str, ...] = (
    "dim_date",
    "dim_location",
    "dim_customer",
    "dim_language",
    "dim_category",
    "dim_actor",
    "dim_film",
    "bridge_film_actor",
    "dim_store",
    "dim_staff",
    "fact_rental",
    "fact_payment",
)


@dataclass(frozen=True)
class TableConstraints:
    """Declared integrity rules of one warehouse table."""

    primary_key: tuple[str, ...]
    not_null: tuple[str, ...]
    max_length: dict[str, int]
    foreign_keys: dict[str, tuple[str, str]]  # column -> (target table, target column)
    null_once: dict[str, str] = field(default_factory=dict)  # required column -> the one row that may lack it


# Constraints of the warehouse schema: primary key, required columns, VARCHAR
# lengths and foreign keys of each table. Only the Uncategorized row has no
# category_id.
WAREHOUSE_CONSTRAINTS: dict[str, TableConstraints] = {
    "dim_date": TableConstraints(
        primary_key=("date_key",),
        not_null=(
            "date_key", "full_date", "day_of_week", "day_name", "day_of_month", "day_of_year",
            "week_of_year", "month_number", "month_name", "quarter", "year", "is_weekend",
            "is_weekday", "fiscal_year",
        ),
        max_length={"day_name": 10, "month_name": 10},
        foreign_keys={},
    ),
    "dim_location": TableConstraints(
        primary_key=("location_key",),
        not_null=("location_key", "address", "city", "country"),
        max_length={
            "address": 50, "address2": 50, "district": 20, "city": 50, "country": 50,
            "postal_code": 10, "phone": 20,
        },
        foreign_keys={},
    ),
    "dim_customer": TableConstraints(
        primary_key=("customer_key",),
        not_null=(
            "customer_key", "customer_id", "first_name", "last_name", "full_name", "location_key",
            "active", "eff_start_date", "is_current",
        ),
        max_length={"first_name": 45, "last_name": 45, "full_name": 91, "email": 50},
        foreign_keys={"location_key": ("dim_location", "location_key")},
    ),
    "dim_language": TableConstraints(
        primary_key=("language_key",),
        not_null=("language_key", "language_id", "language_name"),
        max_length={"language_name": 20},
        foreign_keys={},
    ),
    "dim_category": TableConstraints(
        primary_key=("category_key",),
        not_null=("category_key", "category_id", "category_name"),
        max_length={"category_name": 25},
        foreign_keys={},
        null_once={"category_id": "category_name = 'Uncategorized'"},
    ),
    "dim_actor": TableConstraints(
        primary_key=("actor_key",),
        not_null=("actor_key", "actor_id", "first_name", "last_name", "full_name"),
        max_length={"first_name": 45, "last_name": 45, "full_name": 91},
        foreign_keys={},
    ),
    "dim_film": TableConstraints(
        primary_key=("film_key",),
        not_null=(
            "film_key", "film_id", "title", "language_key", "rental_duration", "rental_rate",
            "replacement_cost", "category_key", "category_name",
        ),
        max_length={"title": 128, "rating": 10, "special_features": 255, "category_name": 25},
        foreign_keys={
            "language_key": ("dim_language", "language_key"),
            "category_key": ("dim_category", "category_key"),
        },
    ),
    "bridge_film_actor": TableConstraints(
        primary_key=("film_key", "actor_key"),
        not_null=("film_key", "actor_key"),
        max_length={},
        foreign_keys={
            "film_key": ("dim_film", "film_key"),
            "actor_key": ("dim_actor", "actor_key"),
        },
    ),
    "dim_store": TableConstraints(
        primary_key=("store_key",),
        not_null=("store_key", "store_id", "location_key"),
        max_length={"manager_name": 91},
        foreign_keys={"location_key": ("dim_location", "location_key")},
    ),
    "dim_staff": TableConstraints(
        primary_key=("staff_key",),
        not_null=("staff_key", "staff_id", "first_name", "last_name", "full_name", "store_key", "active"),
        max_length={"first_name": 45, "last_name": 45, "full_name": 91, "email": 50},
        foreign_keys={"store_key": ("dim_store", "store_key")},
    ),
    "fact_rental": TableConstraints(
        primary_key=("rental_id",),
        not_null=(
            "rental_id", "rental_date_key", "customer_key", "film_key", "store_key", "staff_key",
            "inventory_id", "expected_duration_days", "rental_count", "rental_date_actual",
        ),
        max_length={},
        foreign_keys={
            "rental_date_key": ("dim_date", "date_key"),
            "return_date_key": ("dim_date", "date_key"),
            "customer_key": ("dim_customer", "customer_key"),
            "film_key": ("dim_film", "film_key"),
            "store_key": ("dim_store", "store_key"),
            "staff_key": ("dim_staff", "staff_key"),
        },
    ),
    "fact_payment": TableConstraints(
        primary_key=("payment_id",),
        not_null=(
            "payment_id", "payment_date_key", "customer_key", "staff_key", "store_key", "film_key",
            "payment_amount", "payment_count", "payment_date_actual",
        ),
        max_length={},
        foreign_keys={
            "payment_date_key": ("dim_date", "date_key"),
            "customer_key": ("dim_customer", "customer_key"),
            "staff_key": ("dim_staff", "staff_key"),
            "store_key": ("dim_store", "store_key"),
            "film_key": ("dim_film", "film_key"),
        },
    ),
}
