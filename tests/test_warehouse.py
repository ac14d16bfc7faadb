"""Edge cases of the dimension and fact builders on small hand-built sources."""

from __future__ import annotations

import datetime as dt

import pytest

from frames import money, sources
from reelhouse.plans import reports as R
from reelhouse.plans.warehouse import Warehouse


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_calendar_bounds_and_first_day(spark):
    w = Warehouse(spark, sources(spark), dt.date(2005, 1, 1), dt.date(2010, 12, 31))
    assert w.dim_date.count() == 2191
    first = w.dim_date.where("date_key = 20050101").first()
    assert (first.day_name, first.day_of_week, first.week_of_year, first.year, first.is_weekend) == (
        "Saturday", 7, 53, 2005, True)
    empty = Warehouse(spark, sources(spark), dt.date(2010, 1, 2), dt.date(2010, 1, 1))
    assert empty.dim_date.count() == 0


def test_identical_places_merge_and_blanks_become_null(spark):
    extra = {"address_id": 13, "address": "2 Main St", "address2": None, "district": "B", "city_id": 2,
             "postal_code": None, "phone": None}
    unknown_city = {"address_id": 14, "address": "9 Nowhere", "district": "Z", "city_id": 99, "phone": "1"}
    base = sources(spark)
    s = sources(spark, address=[r.asDict() for r in base["address"].collect()] + [extra, unknown_city])
    w = Warehouse(spark, s)
    assert w.dim_location.count() == 3
    mapping = dict(rows(w.location_map, "address_id", "location_key"))
    assert 14 not in mapping
    assert mapping[11] == mapping[13]
    assert rows(w.dim_location.where("location_key = 2"), "address2", "postal_code", "phone") == [(None, None, None)]


def test_store_manager_languages_and_categories(spark):
    w = Warehouse(spark, sources(spark))
    assert rows(w.dim_store, "store_id", "manager_name") == [(1, "Ann Lee"), (2, None)]
    assert rows(w.dim_language, "language_id", "language_name") == [(1, "English"), (2, "French")]
    # film 2 is in Drama and 'Action ': the name sorting first wins
    assert rows(w.dim_film, "film_id", "category_name", "original_language_key") == [
        (1, "Drama", None), (2, "Action ", 1)]
    assert rows(w.dim_category, "category_key", "category_id", "category_name")[-1] == (3, None, "Uncategorized")
    assert w.bridge_film_actor.count() == 2


def test_film_without_category_gets_uncategorized_and_unknown_language_fails(spark):
    base = [r.asDict() for r in sources(spark)["film"].collect()]
    base[0]["category_ids"] = [77]
    base[1]["category_ids"] = None
    w = Warehouse(spark, sources(spark, film=base))
    assert rows(w.dim_film, "film_id", "category_key", "category_name") == [
        (1, 3, "Uncategorized"), (2, 3, "Uncategorized")]
    base[0]["language_id"] = 42
    broken = Warehouse(spark, sources(spark, film=base))
    with pytest.raises(Exception, match="language"):
        broken.dim_film.collect()


def rental(rid, inv, cust, staff, rented, returned=None, updated=None):
    return {"rental_id": rid, "rental_date": rented, "inventory_id": inv, "customer_id": cust,
            "return_date": returned, "staff_id": staff, "last_update": updated or rented}


def payment(pid, cust, staff, rid, amount, paid, updated=None):
    return {"payment_id": pid, "customer_id": cust, "staff_id": staff, "rental_id": rid, "amount": amount,
            "payment_date": paid, "last_update": updated or paid}


D = dt.datetime


def test_rental_fact_final_rows_and_exclusions(spark):
    rentals = [
        rental(1, 100, 1, 1, D(2021, 3, 1, 23), None, D(2021, 3, 1, 23)),
        rental(1, 100, 1, 1, D(2021, 3, 1, 23), D(2021, 3, 5, 1), D(2021, 3, 6)),  # later: returned
        rental(2, 101, 2, 2, D(2021, 3, 2, 10), D(2021, 3, 2, 9)),  # returned before rented
        rental(2, 101, 2, 2, D(2021, 3, 2, 10), D(2021, 3, 2, 9)),  # exact repeat
        rental(3, 999, 1, 1, D(2021, 3, 3)),  # unknown copy: left out
        rental(4, 100, 1, 1, None),  # no rental date: left out
    ]
    w = Warehouse(spark, sources(spark, rental=rentals))
    got = rows(w.fact_rental, "rental_id", "return_date_key", "rental_duration_days", "is_late_return",
               "days_overdue", "store_key")
    assert got == [(1, 20210305, 3, False, 0, 1), (2, 20210302, -1, False, 0, 1)]


def test_unknown_customer_on_a_rental_fails(spark):
    w = Warehouse(spark, sources(spark, rental=[rental(1, 100, 55, 1, D(2021, 3, 1))]))
    with pytest.raises(Exception, match="customer"):
        w.fact_rental.collect()


def test_payment_fact_drops_and_lists_unmapped_rows(spark):
    rentals = [rental(1, 101, 1, 1, D(2021, 3, 1)), rental(2, 102, 2, 2, D(2021, 3, 2))]
    payments = [
        payment(10, 1, 2, 1, None, D(2021, 3, 1)),  # NULL amount -> 0.00; staff of another store
        payment(10, 1, 2, 1, money(9), D(2021, 3, 1), D(2021, 3, 1, 1)),  # re-send: skipped
        payment(11, 2, 1, None, money(3), D(2021, 3, 2)),  # no rental: dropped
        payment(12, 77, 1, 2, money(4), D(2021, 3, 2)),  # unknown customer: dropped
    ]
    w = Warehouse(spark, sources(spark, rental=rentals, payment=payments))
    assert rows(w.fact_payment, "payment_id", "payment_amount", "store_key", "staff_key") == [(10, money(0), 1, 2)]
    assert rows(w.unmapped_payments, "payment_id", "missing_customer", "missing_staff", "missing_film",
                "missing_store") == [(11, False, False, True, True), (12, True, False, False, False)]


def test_idle_store_and_staff_home_store(spark):
    rentals = [rental(1, 101, 1, 2, D(2021, 3, 1))]
    payments = [payment(10, 1, 2, 1, money(5), D(2021, 3, 1))]
    w = Warehouse(spark, sources(spark, rental=rentals, payment=payments))
    perf = rows(R.store_performance(w), "store_id", "total_rentals", "total_revenue", "total_payments")
    assert perf == [(1, 1, money(5), 1), (2, 0, money(0), 0)]
    # the staff member works at store 2 while the copy belongs to store 1
    assert rows(R.staff_performance(w), "staff_id", "store_id", "total_revenue") == [(2, 2, money(5))]
    kpis = R.kpis(w).first()
    assert (kpis.total_revenue, kpis.total_rentals, kpis.total_customers) == (money(5), 1, 2)


def test_empty_facts(spark):
    w = Warehouse(spark, sources(spark), dt.date(2021, 1, 1), dt.date(2021, 12, 31))
    assert R.kpis(w).first().total_revenue == money(0)
    from reelhouse.plans.audits import rental_fk_check

    assert tuple(rental_fk_check(w).first()) == (None, None, None, None, None)


def test_calendar_day_count_option(spark):
    rentals = [rental(1, 100, 1, 1, D(2021, 3, 1, 23), D(2021, 3, 4, 1))]
    elapsed = Warehouse(spark, sources(spark, rental=rentals))
    calendar = Warehouse(spark, sources(spark, rental=rentals), day_count="calendar")
    assert elapsed.fact_rental.first().rental_duration_days == 2
    assert calendar.fact_rental.first().rental_duration_days == 3


def test_load_from_rule_cleaned_sources(spark):
    from reelhouse.plans.data_quality import cleaned_sources

    rentals = [rental(1, 101, 1, 1, D(2021, 3, 1)), rental(2, 100, 2, 2, D(2021, 3, 2, 10), D(2021, 3, 2, 9))]
    payments = [payment(10, 1, 1, 1, money(0), D(2021, 3, 1)), payment(11, 2, 2, 2, money(3), D(2021, 3, 2))]
    raw = sources(spark, rental=rentals, payment=payments)
    clean = cleaned_sources(raw, ["dq_return_date", "dq_payment_amount"])
    w = Warehouse(spark, clean)
    assert rows(w.fact_payment, "payment_id") == [(11,)]
    assert rows(w.fact_rental, "rental_id", "return_date_key", "rental_duration_days") == [(1, None, None), (2, None, None)]
    assert rows(Warehouse(spark, raw).fact_payment, "payment_id") == [(10,), (11,)]
