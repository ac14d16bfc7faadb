"""Business reports over the rental warehouse.

Every report takes a ``Warehouse`` and returns a lazy DataFrame. Facts are
reduced on their dimension key *before* joining descriptive dimensions
(films, customers, stores), because Spark does not push aggregations below
joins on its own: the fact side shrinks to one row per key in a partial,
map-side aggregation, and only that small result meets the dimension. The
same step absorbs the house account, which holds a tenth of all rentals
and payments under one customer key.

Money is summed as exact decimals; means and percentages are rounded half
away from zero in integer arithmetic (``functions.columns.round_ratio``).
Top-k reports order by a total order so ties at the cut are settled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.columns import elapsed_days, micros_between, round_ratio
from reelhouse.operators.drill_across import drill_across
from reelhouse.plans.warehouse import Warehouse

MONEY_TOTAL = T.DecimalType(22, 2)


def zero_money() -> F.Column:
    return F.lit(0).cast(MONEY_TOTAL)


def _revenue(column: str = "payment_amount") -> F.Column:
    return F.sum(column).cast(MONEY_TOTAL)


def _month_parts(month_col: str = "month") -> list:
    """year, month_number from a yyyymm integer."""
    m = F.col(month_col)
    return [
        F.floor(m / 100).cast(T.IntegerType()).alias("year"),
        F.pmod(m, F.lit(100)).cast(T.IntegerType()).alias("month_number"),
    ]


def _month_of_key(date_key_col: str) -> F.Column:
    """yyyymm from a yyyymmdd date key."""
    return F.floor(F.col(date_key_col) / 100).cast(T.IntegerType())


def _month_name(year: str = "year", month: str = "month_number") -> F.Column:
    return F.date_format(F.make_date(F.col(year), F.col(month), F.lit(1)), "MMMM")


# ---------------------------------------------------------------- revenue


def monthly_revenue(w: Warehouse) -> DataFrame:
    """Revenue and payment count per calendar month of payment, in time order."""
    per_month = w.fact_payment.groupBy(_month_of_key("payment_date_key").alias("month")).agg(
        _revenue().alias("total_revenue"), F.count(F.lit(1)).alias("payment_count")
    )
    return (
        per_month.select(*_month_parts(), "total_revenue", "payment_count")
        .select(
            "year",
            "month_number",
            _month_name().alias("month_name"),
            F.concat(F.col("year").cast("string"), F.lit("-"), F.lpad(F.col("month_number").cast("string"), 2, "0")).alias(
                "month_label"
            ),
            "total_revenue",
            "payment_count",
        )
        .orderBy("year", "month_number")
    )


def _payments_by_film(w: Warehouse) -> DataFrame:
    return w.fact_payment.groupBy("film_key").agg(
        _revenue().alias("total_revenue"), F.count(F.lit(1)).alias("payment_count")
    )


def _rentals_by_film(w: Warehouse) -> DataFrame:
    return w.fact_rental.groupBy("film_key").agg(F.count(F.lit(1)).alias("total_rentals"))


def top_films_by_rentals(w: Warehouse, k: int = 10) -> DataFrame:
    """The k film titles, within category, with the most rentals."""
    grouped = (
        _rentals_by_film(w)
        .join(w.dim_film.select("film_key", "title", "category_name"), "film_key")
        .groupBy("title", "category_name")
        .agg(F.sum("total_rentals").alias("total_rentals"))
    )
    return grouped.orderBy(F.desc("total_rentals"), "title", "category_name").limit(k)


def top_films_by_revenue(w: Warehouse, k: int = 10) -> DataFrame:
    """The k film titles, within category, with the most payment revenue."""
    grouped = (
        _payments_by_film(w)
        .join(w.dim_film.select("film_key", "title", "category_name"), "film_key")
        .groupBy("title", "category_name")
        .agg(F.sum("total_revenue").cast(MONEY_TOTAL).alias("total_revenue"))
    )
    return grouped.orderBy(F.desc("total_revenue"), "title", "category_name").limit(k)


def revenue_by_category(w: Warehouse) -> DataFrame:
    """Revenue and payment count per film category."""
    return (
        _payments_by_film(w)
        .join(w.dim_film.select("film_key", "category_name"), "film_key")
        .groupBy("category_name")
        .agg(
            F.sum("total_revenue").cast(MONEY_TOTAL).alias("total_revenue"),
            F.sum("payment_count").alias("payment_count"),
        )
        .orderBy(F.desc("total_revenue"), "category_name")
    )


def store_performance(w: Warehouse) -> DataFrame:
    """Rentals, revenue and payments for every store, idle stores included."""
    stores = w.dim_store.join(w.dim_location.select("location_key", "city", "country"), "location_key", "left")
    joined = drill_across(
        stores.select("store_key", "store_id", "city", "country"),
        "store_key",
        [
            (w.fact_rental, {"total_rentals": F.count(F.lit(1))}, {"total_rentals": F.lit(0).cast("bigint")}),
            (
                w.fact_payment,
                {"total_revenue": _revenue(), "total_payments": F.count(F.lit(1))},
                {"total_revenue": zero_money(), "total_payments": F.lit(0).cast("bigint")},
            ),
        ],
    )
    return joined.select(
        "store_id",
        "city",
        "country",
        "total_rentals",
        "total_revenue",
        "total_payments",
        F.concat(F.lit("Store "), F.col("store_id").cast("string")).alias("store_label"),
    ).orderBy(F.desc("total_revenue"), "store_id")


def top_customers(w: Warehouse, k: int = 10) -> DataFrame:
    """The k customers who spent the most, with their city and country."""
    per_key = w.fact_payment.groupBy("customer_key").agg(
        _revenue().alias("total_spent"), F.count(F.lit(1)).alias("payment_count")
    )
    customers = w.dim_customer.select("customer_key", "customer_id", "full_name", "location_key").join(
        w.dim_location.select("location_key", "city", "country"), "location_key", "left"
    )
    grouped = (
        per_key.join(customers, "customer_key")
        .groupBy("customer_id", "full_name", "city", "country")
        .agg(
            F.sum("total_spent").cast(MONEY_TOTAL).alias("total_spent"),
            F.sum("payment_count").alias("payment_count"),
        )
    )
    return grouped.orderBy(
        F.desc("total_spent"), F.desc("payment_count"), "customer_id", "full_name", "city", "country"
    ).limit(k)


def staff_performance(w: Warehouse) -> DataFrame:
    """Revenue and payments per staff member, shown with the home store."""
    per_staff = w.fact_payment.groupBy("staff_key").agg(
        _revenue().alias("total_revenue"), F.count(F.lit(1)).alias("handled_payments")
    )
    staff = w.dim_staff.select("staff_key", "staff_id", "full_name", "store_key").join(
        w.dim_store.select("store_key", "store_id"), "store_key", "left"
    )
    return (
        per_staff.join(staff, "staff_key")
        .select("staff_id", "full_name", "store_id", "total_revenue", "handled_payments")
        .orderBy(F.desc("total_revenue"), "staff_id")
    )


def _returned_by_film(w: Warehouse) -> DataFrame:
    return (
        w.fact_rental.where(F.col("return_date_key").isNotNull())
        .groupBy("film_key")
        .agg(
            F.count(F.lit(1)).alias("returned"),
            F.count_if(F.col("is_late_return")).alias("late"),
            F.sum("rental_duration_days").alias("duration_sum"),
            F.sum("days_overdue").alias("overdue_sum"),
        )
    )


def late_returns_by_category(w: Warehouse) -> DataFrame:
    """Per category: returned rentals, late returns and the late share in percent."""
    grouped = (
        _returned_by_film(w)
        .join(w.dim_film.select("film_key", "category_name"), "film_key")
        .groupBy("category_name")
        .agg(F.sum("returned").alias("total_rentals"), F.sum("late").alias("late_returns"))
    )
    return grouped.select(
        "category_name",
        "total_rentals",
        "late_returns",
        round_ratio(F.col("late_returns") * 100, "total_rentals", 2, 10).alias("late_return_percentage"),
    ).orderBy(F.desc("late_return_percentage"), F.desc("late_returns"), "category_name")


def kpis(w: Warehouse) -> DataFrame:
    """One row of headline figures."""
    parts = [
        w.fact_payment.agg(F.coalesce(_revenue(), zero_money()).alias("total_revenue")),
        w.fact_rental.agg(F.count(F.lit(1)).alias("total_rentals")),
        w.dim_customer.agg(F.count_if(F.col("is_current")).alias("total_customers")),
        w.dim_film.agg(F.count(F.lit(1)).alias("total_films")),
        w.dim_store.agg(F.count(F.lit(1)).alias("total_stores")),
        w.dim_staff.agg(F.count(F.lit(1)).alias("total_staff")),
    ]
    row = parts[0]
    for part in parts[1:]:
        # one-row aggregates: the cross join stays one row
        row = row.crossJoin(part)
    return row


def rental_duration_by_category(w: Warehouse) -> DataFrame:
    """Per category: mean days kept and mean days overdue over returned rentals."""
    grouped = (
        _returned_by_film(w)
        .join(w.dim_film.select("film_key", "category_name"), "film_key")
        .groupBy("category_name")
        .agg(
            F.sum("duration_sum").alias("duration_sum"),
            F.sum("overdue_sum").alias("overdue_sum"),
            F.sum("returned").alias("total_rentals"),
        )
    )
    return grouped.select(
        "category_name",
        round_ratio("duration_sum", "total_rentals", 2, 20).alias("avg_rental_duration_days"),
        round_ratio("overdue_sum", "total_rentals", 2, 20).alias("avg_days_overdue"),
        "total_rentals",
    ).orderBy(F.desc("avg_rental_duration_days"), "category_name")


# ---------------------------------------------------------------- films, ratings, languages


def category_popularity(w: Warehouse) -> DataFrame:
    """Rentals per film category, open rentals included."""
    return (
        _rentals_by_film(w)
        .join(w.dim_film.select("film_key", "category_name"), "film_key")
        .groupBy("category_name")
        .agg(F.sum("total_rentals").alias("total_rentals"))
    )


def top_late_films(w: Warehouse, k: int = 10) -> DataFrame:
    """The k films with the most late returns."""
    late = (
        w.fact_rental.where(F.col("is_late_return"))
        .groupBy("film_key")
        .agg(F.count(F.lit(1)).alias("late_returns"))
    )
    return (
        late.join(w.dim_film.select("film_key", "film_id", "title"), "film_key")
        .select("film_id", "title", "late_returns")
        .orderBy(F.desc("late_returns"), "film_id")
        .limit(k)
    )


def rental_duration_by_film(w: Warehouse) -> DataFrame:
    """Mean days kept per film over returned rentals."""
    return (
        _returned_by_film(w)
        .join(w.dim_film.select("film_key", "film_id", "title"), "film_key")
        .select(
            "film_id",
            "title",
            round_ratio("duration_sum", "returned", 2, 20).alias("avg_rental_duration_days"),
            F.col("returned").alias("returned_rentals"),
        )
    )


def rentals_by_rating(w: Warehouse) -> DataFrame:
    """Rentals per film rating (NULL ratings form one row)."""
    return (
        _rentals_by_film(w)
        .join(w.dim_film.select("film_key", "rating"), "film_key")
        .groupBy("rating")
        .agg(F.sum("total_rentals").alias("total_rentals"))
    )


def rentals_by_language(w: Warehouse) -> DataFrame:
    """Rentals per spoken film language."""
    per_language = (
        _rentals_by_film(w)
        .join(w.dim_film.select("film_key", "language_key"), "film_key")
        .groupBy("language_key")
        .agg(F.sum("total_rentals").alias("total_rentals"))
    )
    return per_language.join(w.dim_language, "language_key").select("language_id", "language_name", "total_rentals")


def actor_popularity(w: Warehouse) -> DataFrame:
    """Per actor: distinct films in the bridge and rentals of those films.

    A rental counts once per actor of its film, so totals across actors
    exceed the number of rentals. Rentals are counted per film first; the
    bridge then fans out only those per-film counts.
    """
    per_actor = (
        w.bridge_film_actor.join(_rentals_by_film(w), "film_key", "left")
        .groupBy("actor_key")
        .agg(
            F.count_distinct("film_key").alias("film_count"),
            F.coalesce(F.sum("total_rentals"), F.lit(0)).cast("bigint").alias("total_rentals"),
        )
    )
    return (
        w.dim_actor.join(per_actor, "actor_key", "left")
        .select(
            "actor_id",
            "full_name",
            F.coalesce("film_count", F.lit(0)).cast("bigint").alias("film_count"),
            F.coalesce("total_rentals", F.lit(0)).cast("bigint").alias("total_rentals"),
        )
    )


def film_cast(w: Warehouse) -> DataFrame:
    """Every film-actor pair with the film's title and the actor's name."""
    return (
        w.bridge_film_actor.join(w.dim_film.select("film_key", "film_id", "title"), "film_key")
        .join(w.dim_actor.select("actor_key", "actor_id", F.col("full_name").alias("actor_name")), "actor_key")
        .select("film_id", "title", "actor_id", "actor_name")
    )


# ---------------------------------------------------------------- customers


def _customer_ids(w: Warehouse) -> DataFrame:
    return w.dim_customer.select("customer_key", "customer_id", "full_name", "location_key")


def top_customers_by_rentals(w: Warehouse, k: int = 10) -> DataFrame:
    """The k customers with the most rentals."""
    per_key = w.fact_rental.groupBy("customer_key").agg(F.count(F.lit(1)).alias("total_rentals"))
    grouped = (
        per_key.join(_customer_ids(w), "customer_key")
        .groupBy("customer_id")
        .agg(F.max_by("full_name", "customer_key").alias("full_name"), F.sum("total_rentals").alias("total_rentals"))
    )
    return grouped.select("customer_id", "full_name", "total_rentals").orderBy(
        F.desc("total_rentals"), "customer_id"
    ).limit(k)


def top_late_customers(w: Warehouse, k: int = 10) -> DataFrame:
    """The k customers with the most late returns."""
    per_key = (
        w.fact_rental.where(F.col("is_late_return"))
        .groupBy("customer_key")
        .agg(F.count(F.lit(1)).alias("late_returns"))
    )
    grouped = (
        per_key.join(_customer_ids(w), "customer_key")
        .groupBy("customer_id")
        .agg(F.max_by("full_name", "customer_key").alias("full_name"), F.sum("late_returns").alias("late_returns"))
    )
    return grouped.select("customer_id", "full_name", "late_returns").orderBy(
        F.desc("late_returns"), "customer_id"
    ).limit(k)


def customer_rental_frequency(w: Warehouse) -> DataFrame:
    """Per customer: rentals, first and last rental time, mean days between rentals."""
    per_key = w.fact_rental.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("rental_date_actual").alias("first_rental_date"),
        F.max("rental_date_actual").alias("last_rental_date"),
    )
    per_customer = (
        per_key.join(w.dim_customer.select("customer_key", "customer_id"), "customer_key")
        .groupBy("customer_id")
        .agg(
            F.sum("n").alias("total_rentals"),
            F.min("first_rental_date").alias("first_rental_date"),
            F.max("last_rental_date").alias("last_rental_date"),
        )
    )
    span_days = micros_between("first_rental_date", "last_rental_date").cast("double") / F.lit(86_400_000_000.0)
    return per_customer.select(
        "customer_id",
        "total_rentals",
        "first_rental_date",
        "last_rental_date",
        F.when(F.col("total_rentals") > 1, span_days / (F.col("total_rentals") - 1)).alias("avg_days_between_rentals"),
    )


def _level(gid: F.Column, levels: dict[int, int]) -> F.Column:
    expr = None
    for g, level in levels.items():
        expr = F.when(gid == g, F.lit(level)) if expr is None else expr.when(gid == g, F.lit(level))
    return expr.cast(T.IntegerType())


def _rentals_by_customer_place(w: Warehouse) -> DataFrame:
    """(country, city, customer_id, rentals): rentals reduced per customer first."""
    per_key = w.fact_rental.groupBy("customer_key").agg(F.count(F.lit(1)).alias("rentals"))
    placed = per_key.join(w.dim_customer.select("customer_key", "customer_id", "location_key"), "customer_key").join(
        w.dim_location.select("location_key", "country", "city"), "location_key"
    )
    return placed.groupBy("country", "city", "customer_id").agg(F.sum("rentals").alias("rentals"))


def customer_activity_by_location(w: Warehouse) -> DataFrame:
    """Rentals and distinct renting customers per country and city, with subtotals.

    grouping_level is 0 per (country, city), 1 per country, 2 for the total.
    """
    rolled = (
        _rentals_by_customer_place(w)
        .rollup("country", "city")
        .agg(
            F.grouping_id().alias("_gid"),
            F.sum("rentals").cast("bigint").alias("total_rentals"),
            F.count_distinct("customer_id").alias("distinct_customers"),
        )
    )
    return rolled.select(
        "country", "city", _level(F.col("_gid"), {0: 0, 1: 1, 3: 2}).alias("grouping_level"), "total_rentals",
        "distinct_customers",
    )


def approx_customer_activity_by_location(w: Warehouse, relative_error: float = 0.01) -> DataFrame:
    """As ``customer_activity_by_location`` with HyperLogLog customer estimates.

    The estimate keeps a fixed-size sketch per group instead of the set of
    customer ids, so it stays cheap when places hold millions of customers.
    """
    per_key = w.fact_rental.groupBy("customer_key").agg(F.count(F.lit(1)).alias("rentals"))
    placed = per_key.join(w.dim_customer.select("customer_key", "customer_id", "location_key"), "customer_key").join(
        w.dim_location.select("location_key", "country", "city"), "location_key"
    )
    rolled = placed.rollup("country", "city").agg(
        F.grouping_id().alias("_gid"),
        F.sum("rentals").cast("bigint").alias("total_rentals"),
        F.approx_count_distinct("customer_id", relative_error).cast("double").alias("estimated_customers"),
    )
    return rolled.select(
        "country", "city", _level(F.col("_gid"), {0: 0, 1: 1, 3: 2}).alias("grouping_level"), "total_rentals",
        "estimated_customers",
    )


def drill_across_customers(w: Warehouse) -> DataFrame:
    """Rentals beside payments and revenue for every customer."""
    return drill_across_by(w, "customer")


DRILL_DIMENSIONS = {
    "customer": ("dim_customer", "customer_key", "customer_id"),
    "film": ("dim_film", "film_key", "film_id"),
    "store": ("dim_store", "store_key", "store_id"),
}


def drill_across_by(w: Warehouse, dimension: str = "customer") -> DataFrame:
    """Rentals beside payments and revenue per member of a dimension.

    ``dimension`` is 'customer', 'film' or 'store'. Each fact is aggregated
    on its own before joining, so neither multiplies the other.
    """
    table, key, natural = DRILL_DIMENSIONS[dimension]
    joined = drill_across(
        getattr(w, table).select(key, natural),
        key,
        [
            (w.fact_rental, {"total_rentals": F.count(F.lit(1))}, {"total_rentals": F.lit(0).cast("bigint")}),
            (
                w.fact_payment,
                {"total_payments": F.count(F.lit(1)), "total_revenue": _revenue()},
                {"total_payments": F.lit(0).cast("bigint"), "total_revenue": zero_money()},
            ),
        ],
    )
    return joined.select(natural, "total_rentals", "total_payments", "total_revenue")


def customer_lifetime_value(w: Warehouse) -> DataFrame:
    """Revenue, rentals, first and last activity and tenure of every customer.

    Activity is a rental or a payment, not a return.
    """
    span = lambda column, name: {f"first_{name}": F.min(column), f"last_{name}": F.max(column)}
    joined = drill_across(
        w.dim_customer.select("customer_key", "customer_id"),
        "customer_key",
        [
            (
                w.fact_rental,
                {"total_rentals": F.count(F.lit(1)), **span("rental_date_actual", "rental")},
                {"total_rentals": F.lit(0).cast("bigint")},
            ),
            (
                w.fact_payment,
                {"total_revenue": _revenue(), **span("payment_date_actual", "payment")},
                {"total_revenue": zero_money()},
            ),
        ],
    )
    active = joined.withColumns(
        {
            "first_activity": F.least("first_rental", "first_payment"),
            "last_activity": F.greatest("last_rental", "last_payment"),
        }
    )
    return active.select(
        "customer_id", "total_revenue", "total_rentals", "first_activity", "last_activity",
        elapsed_days("first_activity", "last_activity").alias("tenure_days"),
    )


# ---------------------------------------------------------------- staff and stores


def overdue_exposure_by_store(w: Warehouse, as_of: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Per store, rentals past their allowed days at ``as_of`` and the late fees they have run up.

    Returns after ``as_of`` are not yet known, so the report of a past day can
    be repeated.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    out = w.fact_rental.where(
        (F.col("rental_date_actual") <= now)
        & (F.col("return_date_actual").isNull() | (F.col("return_date_actual") > now))
    ).withColumn("late", elapsed_days("rental_date_actual", now) - F.col("expected_duration_days"))
    # one row per store and film before the film's price is looked up
    per_film = (
        out.where("late > 0")
        .groupBy("store_key", "film_key")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("late").alias("days"))
        .join(w.dim_film.select("film_key", "rental_rate"), "film_key")
    )
    joined = drill_across(
        w.dim_store.select("store_key", "store_id"),
        "store_key",
        [
            (
                per_film,
                {
                    "overdue_rentals": F.sum("n"),
                    "days_overdue": F.sum("days"),
                    "fees_at_risk": F.sum(F.col("days").cast("decimal(12,0)") * F.col("rental_rate")).cast(MONEY_TOTAL),
                },
                {
                    "overdue_rentals": F.lit(0).cast("bigint"),
                    "days_overdue": F.lit(0).cast("bigint"),
                    "fees_at_risk": zero_money(),
                },
            )
        ],
    )
    return joined.select("store_id", "overdue_rentals", "days_overdue", "fees_at_risk")


def payment_rental_gaps(w: Warehouse) -> DataFrame:
    """Rentals without a payment, and payments of rentals still out, per store and month."""
    nothing, no_money = F.lit(0).cast("bigint"), zero_money()
    paid = w.fact_payment.where("rental_id is not null").select("rental_id").distinct()
    unpaid = (
        w.fact_rental.join(paid, "rental_id", "left_anti")
        .groupBy("store_key", _month_of_key("rental_date_key").alias("month"))
        .agg(F.count(F.lit(1)).alias("unpaid_rentals"))
        .select("store_key", "month", "unpaid_rentals", nothing.alias("open_rental_payments"), no_money.alias("open_rental_amount"))
    )
    still_out = w.fact_rental.where("return_date_actual is null").select("rental_id")
    early = (
        w.fact_payment.join(still_out, "rental_id", "left_semi")
        .groupBy("store_key", _month_of_key("payment_date_key").alias("month"))
        .agg(F.count(F.lit(1)).alias("open_rental_payments"), _revenue().alias("open_rental_amount"))
        .select("store_key", "month", nothing.alias("unpaid_rentals"), "open_rental_payments", "open_rental_amount")
    )
    return (
        unpaid.unionByName(early)
        .groupBy("store_key", "month")
        .agg(
            F.sum("unpaid_rentals").alias("unpaid_rentals"),
            F.sum("open_rental_payments").alias("open_rental_payments"),
            _revenue("open_rental_amount").alias("open_rental_amount"),
        )
        .join(w.dim_store.select("store_key", "store_id"), "store_key")
        .select("store_id", *_month_parts(), "unpaid_rentals", "open_rental_payments", "open_rental_amount")
    )


def staff_workload(w: Warehouse) -> DataFrame:
    """Rentals and payments handled per staff member, all staff included."""
    joined = drill_across(
        w.dim_staff.select("staff_key", "staff_id", "full_name"),
        "staff_key",
        [
            (w.fact_rental, {"rentals_handled": F.count(F.lit(1))}, {"rentals_handled": F.lit(0).cast("bigint")}),
            (
                w.fact_payment,
                {"payments_handled": F.count(F.lit(1)), "revenue_handled": _revenue()},
                {"payments_handled": F.lit(0).cast("bigint"), "revenue_handled": zero_money()},
            ),
        ],
    )
    return joined.select("staff_id", "full_name", "rentals_handled", "payments_handled", "revenue_handled")


def store_performance_by_location(w: Warehouse) -> DataFrame:
    """Store rentals and revenue per country and city, with subtotals."""
    stores = w.dim_store.select("store_key", "location_key").join(
        w.dim_location.select("location_key", "country", "city"), "location_key"
    )
    per_store = drill_across(
        stores,
        "store_key",
        [
            (w.fact_rental, {"rentals": F.count(F.lit(1))}, {"rentals": F.lit(0).cast("bigint")}),
            (w.fact_payment, {"revenue": _revenue()}, {"revenue": zero_money()}),
        ],
    )
    rolled = per_store.rollup("country", "city").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("store_count"),
        F.sum("rentals").cast("bigint").alias("total_rentals"),
        F.sum("revenue").cast(MONEY_TOTAL).alias("total_revenue"),
    )
    return rolled.select(
        "country", "city", _level(F.col("_gid"), {0: 0, 1: 1, 3: 2}).alias("grouping_level"), "store_count",
        "total_rentals", "total_revenue",
    )


# ---------------------------------------------------------------- time


def _rentals_per_day(w: Warehouse) -> DataFrame:
    return w.fact_rental.groupBy(F.to_date("rental_date_actual").alias("day")).agg(
        F.count(F.lit(1)).alias("rentals")
    )


def rental_trend(w: Warehouse) -> DataFrame:
    """Rentals per day, week (from Monday), month and year.

    Rentals are first counted per day; the coarser grains roll up that
    small daily table.
    """
    daily = _rentals_per_day(w)
    grains = {
        "day": F.col("day"),
        "week": F.date_trunc("week", F.col("day")).cast(T.DateType()),
        "month": F.trunc(F.col("day"), "month"),
        "year": F.trunc(F.col("day"), "year"),
    }
    out = None
    for grain, period in grains.items():
        part = daily.groupBy(period.alias("period_start")).agg(F.sum("rentals").cast("bigint").alias("total_rentals"))
        part = part.select(F.lit(grain).alias("grain"), "period_start", "total_rentals")
        out = part if out is None else out.unionByName(part)
    return out


def season_of_month(month: str) -> F.Column:
    """Meteorological season of a month number: Winter is December to February."""
    m = F.col(month)
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .otherwise("Autumn")
    )


def seasonal_demand(w: Warehouse) -> DataFrame:
    """Calendar months and seasons ranked by rentals across all years."""
    per_month = w.fact_rental.groupBy(F.month("rental_date_actual").alias("month")).agg(
        F.count(F.lit(1)).alias("total_rentals")
    )
    months = per_month.select(
        F.lit("month").alias("grain"),
        F.date_format(F.make_date(F.lit(2000), F.col("month"), F.lit(1)), "MMMM").alias("period"),
        "total_rentals",
    )
    seasons = (
        per_month.groupBy(season_of_month("month").alias("period"))
        .agg(F.sum("total_rentals").cast("bigint").alias("total_rentals"))
        .select(F.lit("season").alias("grain"), "period", "total_rentals")
    )
    # at most 16 rows: ranking them in one partition per grain is free
    ranking = Window.partitionBy("grain").orderBy(F.desc("total_rentals"))
    return months.unionByName(seasons).withColumn("demand_rank", F.rank().over(ranking).cast(T.IntegerType()))


def revenue_trend(w: Warehouse) -> DataFrame:
    """Revenue and payments per month, quarter and year, with subtotals.

    grouping_level: 0 month, 1 quarter, 2 year, 3 grand total.
    """
    per_month = w.fact_payment.groupBy(_month_of_key("payment_date_key").alias("month")).agg(
        _revenue().alias("revenue"), F.count(F.lit(1)).alias("payments")
    )
    periods = per_month.select(*_month_parts(), "revenue", "payments").withColumn(
        "quarter", ((F.col("month_number") - 1) / 3 + 1).cast(T.IntegerType())
    )
    sums = (
        F.coalesce(F.sum("revenue"), zero_money()).cast(MONEY_TOTAL).alias("total_revenue"),
        F.coalesce(F.sum("payments"), F.lit(0)).cast("bigint").alias("payment_count"),
    )
    rolled = periods.rollup("year", "quarter", "month_number").agg(F.grouping_id().alias("_gid"), *sums)
    # a rollup of no rows has no total, so the total is taken on its own
    none = F.lit(None).cast("int")
    total = periods.agg(*sums).select(
        none.alias("year"), none.alias("quarter"), none.alias("month_number"), F.lit(7).alias("_gid"), "total_revenue", "payment_count"
    )
    return rolled.where("_gid < 7").select(total.columns).union(total).select(
        "year",
        "quarter",
        "month_number",
        _level(F.col("_gid"), {0: 0, 1: 1, 3: 2, 7: 3}).alias("grouping_level"),
        "total_revenue",
        "payment_count",
    )


def category_revenue_over_time(w: Warehouse) -> DataFrame:
    """Revenue per film category and month of payment."""
    per_film_month = w.fact_payment.groupBy("film_key", _month_of_key("payment_date_key").alias("month")).agg(
        _revenue().alias("revenue"), F.count(F.lit(1)).alias("payments")
    )
    grouped = (
        per_film_month.join(w.dim_film.select("film_key", "category_name"), "film_key")
        .groupBy("category_name", "month")
        .agg(F.sum("revenue").cast(MONEY_TOTAL).alias("total_revenue"), F.sum("payments").alias("payment_count"))
    )
    return grouped.select("category_name", *_month_parts(), "total_revenue", "payment_count")
