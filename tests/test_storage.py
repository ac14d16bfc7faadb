"""Stored versions, staged publishing and declared-schema reads."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import load as L
from reelhouse.session import scratch_folder
from reelhouse.sources.readers import SchemaMismatchError, read_source
from reelhouse.sources.storage import WarehouseStore


def test_full_refresh_publishes_a_complete_version(spark, small_dir):
    store = WarehouseStore(spark, scratch_folder(spark, "test-store"))
    counts = dict(map(tuple, L.full_refresh(spark, small_dir, store).collect()))
    assert len(counts) == 12 and counts["fact_rental"] > 0
    first = store.live_version()
    L.full_refresh(spark, small_dir, store)
    assert store.live_version() != first
    again = store.read_live()
    assert sorted(map(tuple, again["dim_film"].collect())) == sorted(
        map(tuple, store.read_version(first)["dim_film"].collect()))


def test_staged_load_with_violations_leaves_live_untouched(spark, small_dir):
    store = WarehouseStore(spark, scratch_folder(spark, "test-staged"))
    L.full_refresh(spark, small_dir, store)
    live = store.live_version()
    audit = L.staged_load(spark, small_dir, store)
    flags = {r.published for r in audit.collect()}
    total = sum(r.violations for r in audit.collect())
    assert flags == {total == 0}
    if total:
        assert store.live_version() == live


def test_rejected_snapshot_never_goes_live(spark, small_dir, monkeypatch, tmp_path):
    folder, data = str(tmp_path), L.SourceSet(spark, small_dir)
    monkeypatch.setattr(L, "SourceSet", lambda *_: data)
    bad = spark.createDataFrame([("t", "k", "c", "d", 3)], "table_name string, kind string, column_name string, detail string, violations bigint")
    monkeypatch.setattr(L, "constraint_check", lambda _: bad)
    store = L.live_store(spark, folder)
    assert not L.staged_load(spark, folder).first().published
    assert L.live_warehouse(spark, folder).fact_rental.count() and store.live_version() is None
    # an earlier load of the same folder stays what reports read
    monkeypatch.setattr(L, "snapshot_name", lambda *_: "earlier")
    L.full_refresh(spark, folder)
    earlier = store.live_version()
    monkeypatch.setattr(L, "snapshot_name", lambda *_: "later")
    assert not L.staged_load(spark, folder).first().published
    assert earlier in L.live_warehouse(spark, folder).fact_rental.inputFiles()[0]
    monkeypatch.setattr(L, "constraint_check", lambda _: bad.withColumn("violations", F.lit(0).cast("bigint")))
    assert L.staged_load(spark, folder).first().published and store.live_version() != earlier


def test_staged_load_raises_errors_that_are_no_bad_data(spark, small_dir, monkeypatch):
    store = WarehouseStore(spark, scratch_folder(spark, "test-error"))
    monkeypatch.setattr(L, "load_into", lambda *_: spark.sql("select * from a_table_that_is_not_there"))
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        L.staged_load(spark, small_dir, store)


def test_one_day_is_written_by_several_tasks(spark, tmp_path):
    from reelhouse.sources.storage import write_table

    rows = spark.range(20_000, numPartitions=4).selectExpr("id AS rental_id", "20240105 AS rental_date_key")
    # rows this few would be put together again
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_table(rows, str(tmp_path / "fact"), "fact_rental")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "fact" / "rental_month=202401").glob("*.parquet"))) > 1


def test_schema_mismatch_fails_before_reading(spark, small_dir, tmp_path):
    # a copy of the language table with its id stored as text, made up for the test
    spark.read.parquet(os.path.join(small_dir, "film_language.parquet")).selectExpr(
        "CAST(language_id AS string) AS language_id", "name", "last_update"
    ).write.parquet(str(tmp_path / "film_language.parquet"))
    with pytest.raises(SchemaMismatchError):
        read_source(spark, str(tmp_path), "film_language")
    shutil.rmtree(tmp_path / "film_language.parquet")
