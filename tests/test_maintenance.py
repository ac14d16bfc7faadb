"""Maintenance jobs are re-runnable and keep history consistent."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from frames import money, sources
from reelhouse.plans.warehouse import Warehouse
from reelhouse.sources.readers import SourceSet
from reelhouse.sources.storage import month_folders

D = dt.datetime


def renter(cid, email, address, active, updated, created=D(2020, 1, 1)):
    """A renter row; the names and e-mail addresses are made up for the tests."""
    return {"customer_id": cid, "store_id": 1, "first_name": "A", "last_name": f"N{cid}", "email": email,
            "address_id": address, "active": active, "create_date": created, "last_update": updated}


def fact_files(store):
    """The files of the live fact with their modification times, by month."""
    (table,) = {"fact_rental", "fact_payment"} & set(store.fs.list_dirs(f"{store.root}/{store.live_version()}"))
    path = f"{store.root}/{store.live_version()}/{table}"
    folders = month_folders(store.spark, path, table)
    return {m: {f: os.path.getmtime(f) for f in glob.glob(f"{p.removeprefix('file:')}/*.parquet")} for m, p in folders.items()}


def test_a_load_stores_the_keys_of_copies_before_the_facts(spark):
    written = []
    w = Warehouse(spark, sources(spark), dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    w.write_all(lambda name, df: written.append(name) or df)
    assert written.index("copies") < min(written.index("fact_rental"), written.index("fact_payment"))


def test_only_the_uncategorized_row_may_lack_its_id(spark):
    from reelhouse.plans.audits import constraint_check
    from reelhouse.plans.reports import revenue_trend

    w = Warehouse(spark, sources(spark), dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    violations = lambda tables: constraint_check(tables).where(
        "table_name = 'dim_category' AND kind = 'not_null' AND column_name = 'category_id'"
    ).first().violations
    assert violations(w.tables()) == 0
    broken = w.dim_category.withColumn("category_id", F.when(F.col("category_name") != "Drama", F.col("category_id")))
    assert violations(w.tables() | {"dim_category": broken}) == 1
    # without any payment there is still a total
    assert list(map(tuple, revenue_trend(w).collect())) == [(None, None, None, 3, money(0), 0)]
