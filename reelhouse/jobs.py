"""Runnable jobs: each takes a SparkSession and a folder of source tables.

These are the entry points a scheduler or a notebook calls. Each returns a
lazy DataFrame; jobs that maintain stored state (loads, marks, streams)
write it under the session's shared checkpoint folder and return their
report as a DataFrame. ``python -m reelhouse <job> <source folder>`` runs one
from the command line.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans import audits as A
from reelhouse.plans import analysis as N
from reelhouse.plans import data_quality as Q
from reelhouse.plans import dimensions as D
from reelhouse.plans import maintenance as M
from reelhouse.plans import load as L
from reelhouse.plans import nightly
from reelhouse.plans import reports as R
from reelhouse.plans.warehouse import Warehouse
from reelhouse.sources.readers import SourceSet
from reelhouse.sources.storage import WarehouseStore

log = logging.getLogger(__name__)


def _build(spark: SparkSession, source_dir: str) -> Warehouse:
    """A warehouse built lazily from the sources (for the table builders)."""
    return Warehouse.from_folder(spark, source_dir)


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    """The live warehouse of this source folder (for reports and audits)."""
    return L.live_warehouse(spark, source_dir)


def _written(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    """``df`` stored as the table ``name`` of a source folder, and read back."""
    store = WarehouseStore(spark, f"{L.folder_state(spark, source_dir)}/tables/{name}")
    version = store.new_version()
    stored = store.write_table(version, name, df)
    store.publish(version)
    return stored


def _fact_store(spark: SparkSession, source_dir: str, name: str) -> WarehouseStore:
    """Where a maintenance job keeps its fact of the present source snapshot."""
    return WarehouseStore(spark, f"{L.folder_state(spark, source_dir)}/facts/{name}-{L.snapshot_name(spark, source_dir)}")


def _with_dims(spark: SparkSession, source_dir: str) -> Warehouse:
    """Sources plus dimensions numbered in order of their ids (for fact builds and maintenance)."""
    loaded = L.fresh_warehouse(spark, source_dir)
    return _build(spark, source_dir).with_stored_dimensions(loaded.tables())


# ---------------------------------------------------------------- warehouse tables


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).dim_date


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).dim_location


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).dim_customer


def dim_language(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).dim_language


def dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).dim_category


def dim_actor(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).dim_actor


def dim_film(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).dim_film


def bridge_film_actor(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).bridge_film_actor


def bridge_film_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, source_dir, "bridge_film_category", _build(spark, source_dir).bridge_film_category)


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).dim_store


def dim_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).dim_staff


def fact_rental(spark: SparkSession, source_dir: str) -> DataFrame:
    return _with_dims(spark, source_dir).fact_rental


def fact_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _with_dims(spark, source_dir)
    store = L.live_store(spark, source_dir)
    if version := store.live_version():
        log.warning("fact_payment: %d payments dropped for a missing key", L.dropped_payment_count(store, version))
    return w.fact_payment


def unmapped_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _with_dims(spark, source_dir).unmapped_payments


# ---------------------------------------------------------------- reports


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.monthly_revenue(_wh(spark, source_dir))


def top_films_by_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_films_by_rentals(_wh(spark, source_dir))


def top_films_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_films_by_revenue(_wh(spark, source_dir))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.revenue_by_category(_wh(spark, source_dir))


def store_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.store_performance(_wh(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_customers(_wh(spark, source_dir))


def staff_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.staff_performance(_wh(spark, source_dir))


def late_returns_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.late_returns_by_category(_wh(spark, source_dir))


def kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.kpis(_wh(spark, source_dir))


def rental_duration_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.rental_duration_by_category(_wh(spark, source_dir))


def category_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.category_popularity(_wh(spark, source_dir))


def top_late_films(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_late_films(_wh(spark, source_dir))


def rental_duration_by_film(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.rental_duration_by_film(_wh(spark, source_dir))


def rentals_by_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.rentals_by_rating(_wh(spark, source_dir))


def top_customers_by_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_customers_by_rentals(_wh(spark, source_dir))


def customer_rental_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customer_rental_frequency(_wh(spark, source_dir))


def customer_activity_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customer_activity_by_location(_wh(spark, source_dir))


def approx_customer_activity_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.approx_customer_activity_by_location(_wh(spark, source_dir))


def top_late_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_late_customers(_wh(spark, source_dir))


def staff_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.staff_workload(_wh(spark, source_dir))


def store_performance_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.store_performance_by_location(_wh(spark, source_dir))


def rental_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.rental_trend(_wh(spark, source_dir))


def seasonal_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.seasonal_demand(_wh(spark, source_dir))


def revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.revenue_trend(_wh(spark, source_dir))


def category_revenue_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.category_revenue_over_time(_wh(spark, source_dir))


def actor_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.actor_popularity(_wh(spark, source_dir))


def film_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.film_cast(_wh(spark, source_dir))


def drill_across(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.drill_across_customers(_wh(spark, source_dir))


def rentals_by_language(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.rentals_by_language(_wh(spark, source_dir))


# ---------------------------------------------------------------- loads and audits


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.full_refresh(spark, source_dir)


def staged_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.staged_load(spark, source_dir)


def append_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.append_load(spark, source_dir)


def nightly_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the live warehouse up to date from the source rows changed since the last nightly load."""
    return nightly.nightly_load(spark, source_dir)


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.table_row_counts(_wh(spark, source_dir).tables())


def rental_fk_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.rental_fk_check(_wh(spark, source_dir))


def payment_fk_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.payment_fk_check(_wh(spark, source_dir))


def constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.constraint_check(_wh(spark, source_dir).tables())


def key_map(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, source_dir, "key_map", A.key_map(_with_dims(spark, source_dir)))


def reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.reconciliation(_wh(spark, source_dir))


def source_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.source_audit(spark, source_dir)


def source_row_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every rental and payment row received, by month."""
    return A.source_row_ledger(_with_dims(spark, source_dir))


# ---------------------------------------------------------------- data quality


def dq_rental_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.rule_issues(SourceSet(spark, source_dir), "dq_rental_date")


def dq_return_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.rule_issues(SourceSet(spark, source_dir), "dq_return_date")


def dq_payment_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.rule_issues(SourceSet(spark, source_dir), "dq_payment_amount")


def dq_customer_ref(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.rule_issues(SourceSet(spark, source_dir), "dq_customer_ref")


def dq_film_ref(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.rule_issues(SourceSet(spark, source_dir), "dq_film_ref")


def dq_rental_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.rule_issues(SourceSet(spark, source_dir), "dq_rental_rate")


def dq_duplicate_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.rule_issues(SourceSet(spark, source_dir), "dq_duplicate_payments")


def dq_duplicate_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.rule_issues(SourceSet(spark, source_dir), "dq_duplicate_rentals")


def dq_email(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.rule_issues(SourceSet(spark, source_dir), "dq_email")


def dq_film_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.rule_issues(SourceSet(spark, source_dir), "dq_film_category")


def dq_payment_rental_ref(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.rule_issues(SourceSet(spark, source_dir), "dq_payment_rental_ref")


def dq_error_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, source_dir, "dq_error_log", Q.error_log(SourceSet(spark, source_dir)))


# ---------------------------------------------------------------- maintenance


def incremental_extract(
    spark: SparkSession, source_dir: str, mark: dt.datetime | None = None, state_dir: str | None = None
) -> DataFrame:
    """Rental rows changed since ``mark``, else since the last extract from this folder.

    The rows are stored first; only then does the mark advance, so an extract
    that fails is taken again.
    """
    marks = M.HighWaterMarks(spark, f"{state_dir or L.folder_state(spark, source_dir)}/marks")
    mark = mark or marks.get("rental") or M.DEFAULT_EXTRACT_MARK
    changed, _ = M.incremental_extract(SourceSet(spark, source_dir)["rental"], None, "rental", mark)
    rows = _written(spark, source_dir, "rental_changes", changed)
    newest = rows.agg(F.max("last_update")).first()[0]
    if newest is not None:
        marks.put("rental", newest)
    return rows


def customer_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _with_dims(spark, source_dir)
    return _written(spark, source_dir, "customer_history", M.customer_scd2(w.sources["renter"], w.location_map))


def point_in_time_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _wh(spark, source_dir)
    return M.point_in_time_lookup(w.fact_rental, w.dim_customer, M.customer_scd2(w.sources["renter"], w.location_map))


def dimension_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _with_dims(spark, source_dir)
    return M.dimension_upsert(w.sources["renter"], w.location_map)


def fact_append_new(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.fact_append_new(_with_dims(spark, source_dir), _fact_store(spark, source_dir, "appended_payments"))


def late_return_update(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.late_return_update(_with_dims(spark, source_dir), _fact_store(spark, source_dir, "late_returns"))


def standardize_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SourceSet(spark, source_dir)
    return D.standardize_locations(s["address"], s["city"])


def primary_category(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SourceSet(spark, source_dir)
    return D.primary_category(s["film"], s["category"])


def drill_across_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals beside payments and revenue for every film."""
    return R.drill_across_by(_wh(spark, source_dir), "film")


def drill_across_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals beside payments and revenue for every store (the store owning the copy)."""
    return R.drill_across_by(_wh(spark, source_dir), "store")


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, rentals, activity span and tenure of every customer."""
    return R.customer_lifetime_value(_wh(spark, source_dir))


def overdue_exposure_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overdue rentals and their late fees for every store."""
    return R.overdue_exposure_by_store(_wh(spark, source_dir))


def payment_rental_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpaid rentals, and payments of rentals still out, per store and month."""
    return R.payment_rental_gaps(_wh(spark, source_dir))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """By month of first rental, the share of customers renting again in each later month."""
    return N.customer_retention(_wh(spark, source_dir))


def film_stockouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long every copy of a film was out at once, per store."""
    return N.film_stockouts(_wh(spark, source_dir))


def rental_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store's expected rentals for the next twelve months."""
    return N.rental_demand_forecast(_wh(spark, source_dir))


def film_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten films for each customer that they have not rented yet."""
    return N.film_recommendations(_wh(spark, source_dir))


def suspicious_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments a hundred times the usual price or more."""
    return N.suspicious_payments(_wh(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of each customer for how recently and often they rent and how much they pay."""
    return N.customer_segments(_wh(spark, source_dir))


def revenue_by_customer_home(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by where customers lived when they paid, beside where they live now."""
    w = _wh(spark, source_dir)
    return N.revenue_by_customer_home(w, M.customer_scd2(w.sources["renter"], w.location_map))


def lapse_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's chance to rent nothing in the next 90 days."""
    return N.lapse_risk(_wh(spark, source_dir))
