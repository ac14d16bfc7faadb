"""Building small source tables by hand for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources.readers import SourceSet
from reelhouse.sources.schemas import SOURCE_SCHEMAS

T0 = dt.datetime(2021, 1, 1)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A source table from dicts; columns left out are NULL, last_update defaults to T0."""
    schema = SOURCE_SCHEMAS[name]
    data = []
    for row in rows:
        row = {"last_update": T0, **row}
        data.append(tuple(row.get(f.name) for f in schema.fields))
    return spark.createDataFrame(data, schema)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def base_tables(spark: SparkSession) -> dict[str, list[dict]]:
    """A tiny, clean chain: 2 languages, 2 categories, 2 cities, 3 addresses, 2 stores,
    2 staff, 2 customers, 2 actors, 2 films, 3 copies; no rentals or payments.

    All names, e-mail addresses, street addresses and phone numbers here are
    made up for the tests.
    """
    return {
        "film_language": [{"language_id": 1, "name": "English  "}, {"language_id": 2, "name": " French"}],
        "category": [{"category_id": 1, "name": "Drama"}, {"category_id": 2, "name": "Action "}],
        "city": [
            {"city_id": 1, "city": "Lyon", "country_id": 1, "country": "France"},
            {"city_id": 2, "city": "Oslo", "country_id": 2, "country": "Norway"},
        ],
        "address": [
            {"address_id": 10, "address": "1 Main St", "address2": None, "district": "A", "city_id": 1,
             "postal_code": "1000", "phone": "555"},
            {"address_id": 11, "address": "2 Main St", "address2": "", "district": "B", "city_id": 2,
             "postal_code": "", "phone": ""},
            {"address_id": 12, "address": "3 Main St", "address2": "Unit 1", "district": "C", "city_id": 1,
             "postal_code": "3000", "phone": "777"},
        ],
        "store": [
            {"store_id": 1, "manager_staff_id": 1, "address_id": 10},
            {"store_id": 2, "manager_staff_id": None, "address_id": 11},
        ],
        "staff": [
            {"staff_id": 1, "first_name": "Ann", "last_name": "Lee", "address_id": 10, "email": "ann@x.org",
             "store_id": 1, "active": 1, "username": "ann"},
            {"staff_id": 2, "first_name": "Bo", "last_name": "Kim", "address_id": 11, "email": None,
             "store_id": 2, "active": 0, "username": "bo"},
        ],
        "renter": [
            {"customer_id": 1, "store_id": 1, "first_name": "Cy", "last_name": "Ray", "email": "cy@x.org",
             "address_id": 12, "active": 1, "create_date": dt.datetime(2020, 5, 1)},
            {"customer_id": 2, "store_id": 2, "first_name": "Di", "last_name": "Fox", "email": "di@x.org",
             "address_id": 11, "active": 0, "create_date": dt.datetime(2020, 6, 1)},
        ],
        "actor": [
            {"actor_id": 1, "first_name": "EVE", "last_name": "STONE"},
            {"actor_id": 2, "first_name": "EVE", "last_name": "STONE"},
        ],
        "film": [
            {"film_id": 1, "title": "ALPHA", "language_id": 1, "original_language_id": None, "rental_duration": 3,
             "rental_rate": money(2.99), "replacement_cost": money(9.99), "category_ids": [1]},
            {"film_id": 2, "title": "BETA", "language_id": 2, "original_language_id": 1, "rental_duration": 5,
             "rental_rate": money(0.99), "replacement_cost": money(19.99), "category_ids": [2, 1]},
        ],
        "film_actor": [{"actor_id": 1, "film_id": 1}, {"actor_id": 2, "film_id": 1}, {"actor_id": 1, "film_id": 1}],
        "inventory": [
            {"inventory_id": 100, "film_id": 1, "store_id": 1},
            {"inventory_id": 101, "film_id": 2, "store_id": 1},
            {"inventory_id": 102, "film_id": 2, "store_id": 2},
        ],
        "rental": [],
        "payment": [],
    }


def sources(spark: SparkSession, **changes: list[dict]) -> SourceSet:
    """The base tables with some tables replaced; every table built in memory."""
    rows = {**base_tables(spark), **changes}
    return SourceSet(spark, "", {name: table(spark, name, r) for name, r in rows.items()})
