"""One live warehouse per source folder, whose members keep their keys over all loads."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans import load as L
from reelhouse.sources.schemas import SOURCE_TABLES


@pytest.fixture
def folder(spark, small_dir, tmp_path):
    """The small sources without two of the customers, who can sign up later."""
    for name in SOURCE_TABLES:
        if name not in ("renter", "rental", "payment"):
            shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    for name in ("renter", "rental", "payment"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        table.where("customer_id NOT IN (20, 21)").write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def sign_up(spark, small_dir, folder, customer):
    for name in ("renter", "rental", "payment"):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet").where(F.col("customer_id") == customer)
        rows.write.mode("append").parquet(f"{folder}/{name}.parquet")


def keys(w):
    return {r.customer_id: r.customer_key for r in w.dim_customer.collect()}


def revenue(df):
    return sum(r.total_revenue for r in df.collect())


def test_all_loads_keep_the_keys_that_reports_show(spark, small_dir, folder):
    jobs.monthly_revenue(spark, folder).collect()
    found = jobs.append_load(spark, folder)
    appended = L.live_store(spark, folder).live_version()
    shown = keys(L.live_warehouse(spark, folder))
    assert {r.customer_id: r.customer_key for r in found.where("fact = 'rental'").collect()}.items() <= shown.items()
    assert L.live_store(spark, folder).live_version() == appended
    before = revenue(jobs.monthly_revenue(spark, folder))

    # a report loads the customer with an id between the others, then full and appending loads follow
    sign_up(spark, small_dir, folder, 20)
    assert revenue(jobs.monthly_revenue(spark, folder)) > before
    later = keys(L.live_warehouse(spark, folder))
    assert later == shown | {20: max(shown.values()) + 1}
    sign_up(spark, small_dir, folder, 21)
    jobs.full_refresh(spark, folder).collect()
    last = keys(L.live_warehouse(spark, folder))
    assert last == later | {21: max(later.values()) + 1}
    version = L.live_store(spark, folder).live_version()
    jobs.append_load(spark, folder).collect()
    assert L.live_store(spark, folder).live_version() == version

    # tables built from scratch are still numbered in order of the ids
    fresh = keys(L.fresh_warehouse(spark, folder))
    assert [fresh[c] for c in sorted(fresh)] == list(range(1, len(fresh) + 1))


def test_a_member_that_leaves_and_returns_has_its_old_key(spark, small_dir, folder):
    first = keys(L.live_warehouse(spark, folder))
    renters = spark.read.parquet(f"{small_dir}/renter.parquet").where("customer_id NOT IN (20, 21)")
    gone = max(first)
    for name in ("renter", "rental", "payment"):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet").where(f"customer_id NOT IN (20, 21, {gone})")
        rows.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    assert gone not in keys(L.live_warehouse(spark, folder))
    renters.write.mode("overwrite").parquet(f"{folder}/renter.parquet")
    sign_up(spark, small_dir, folder, 20)
    assert keys(L.live_warehouse(spark, folder)) == first | {20: max(first.values()) + 1}
