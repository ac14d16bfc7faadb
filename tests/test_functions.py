"""Column expressions: durations, date keys, exact rounding, names, e-mail checks."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.functions.columns import (
    date_key,
    elapsed_days,
    full_name,
    overdue_days,
    round_ratio,
    title_case,
    valid_email,
)

RENTED = dt.datetime(2005, 5, 24, 23, 0, 0)


def test_duration_lateness_and_overdue(spark):
    # a film allowed for 3 days, rented at 23:00
    cases = [
        (dt.datetime(2005, 5, 28, 1, 0, 0), 20050528, 3, False, 0),
        (dt.datetime(2005, 5, 28, 22, 59, 59), 20050528, 3, False, 0),
        (dt.datetime(2005, 5, 28, 23, 0, 0), 20050528, 4, True, 1),
        (dt.datetime(2005, 5, 24, 22, 0, 0), 20050524, -1, False, 0),
        (None, None, None, None, None),
    ]
    df = spark.createDataFrame([(RENTED, c[0]) for c in cases], "rented timestamp_ntz, returned timestamp_ntz")
    d = elapsed_days("rented", "returned")
    rows = df.select(
        date_key("returned").alias("k"),
        d.alias("d"),
        F.when(d.isNotNull(), d > 3).alias("late"),
        overdue_days(d, F.lit(3)).alias("o"),
    ).collect()
    assert [tuple(r) for r in rows] == [c[1:] for c in cases]


def test_fraction_of_a_second_before_rental_is_minus_one_day(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 1, 1, 12, 0, 0, 500000), dt.datetime(2021, 1, 1, 12, 0, 0, 200000))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert df.select(elapsed_days("a", "b")).first()[0] == -1


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=300))
def test_round_ratio_matches_decimal_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d", 2, 20)).collect()]
    for (n, d), value in zip(pairs, got):
        exact = (Decimal(abs(n)) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert value == (exact if n >= 0 else -exact)


def test_round_ratio_edges(spark):
    rows = spark.createDataFrame([(201, 200), (1, 200), (-1, 200), (5, 0)], "n long, d long")
    got = [r[0] for r in rows.select(round_ratio("n", "d", 2, 10)).collect()]
    assert got == [Decimal("1.01"), Decimal("0.01"), Decimal("-0.01"), None]


def test_names_titles_and_emails(spark):
    # names, places and e-mail addresses made up for the test
    df = spark.createDataFrame(
        [("Ann", "Lee", " são  paulo ", "a@b.co"), ("Bo", None, "NEW YORK", " a@b.co"), (None, "X", "x", "a@@b.co")],
        "f string, l string, c string, e string",
    )
    rows = df.select(full_name("f", "l"), title_case(F.trim("c")), valid_email("e")).collect()
    assert [tuple(r) for r in rows] == [
        ("Ann Lee", "São  Paulo", True),
        (None, "New York", False),
        (None, "X", False),
    ]
