"""Dense surrogate keys equal a global row number, whatever the partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelhouse.operators.keys import ensure_present, with_dense_key


@settings(max_examples=6, deadline=None)
@given(st.sets(st.integers(-10**12, 10**12), min_size=0, max_size=60), st.integers(1, 7), st.integers(1, 50))
def test_dense_keys_equal_row_number(spark, ids, partitions, width):
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(partitions)
    keyed = with_dense_key(df, "k", ["id"], bucket_width=width)
    expected = df.select("id", F.row_number().over(Window.orderBy("id")).cast("long").alias("k"))
    assert sorted(map(tuple, keyed.collect())) == sorted(map(tuple, expected.collect()))


def test_keys_continue_from_a_start_column(spark):
    df = spark.createDataFrame([(5,), (3,), (9,)], "id long").withColumn("base", F.lit(10).cast("long"))
    keyed = with_dense_key(df, "k", ["id"], bucket_width=2, start=F.col("base") + 1)
    assert sorted((r.id, r.k) for r in keyed.collect()) == [(3, 11), (5, 12), (9, 13)]


def test_missing_required_key_fails_the_job(spark):
    df = spark.createDataFrame([(1, 10), (2, None)], "id long, key long")
    guarded = ensure_present(df, {"key": "row without a key"})
    try:
        guarded.count()
    except Exception as err:
        assert "row without a key" in str(err)
    else:
        raise AssertionError("expected the job to fail")


def test_salted_lookup_equals_plain_lookup_with_a_hot_key(spark):
    from reelhouse.operators.keys import lookup, salted_lookup

    # a third of the rows share customer 1
    rows = [(i, 1 if i % 3 == 0 else i % 50 + 2) for i in range(30000)] + [(30001, None), (30002, 999)]
    facts = spark.createDataFrame(rows, "rental_id long, customer_id long")
    dim = spark.createDataFrame([(c, c * 10) for c in range(1, 60)], "customer_id long, customer_key long")
    salted = salted_lookup(facts, dim, "customer_id", "customer_key", salts=8, sample_fraction=0.05)
    plain = lookup(facts, dim, "customer_id", "customer_key")
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    assert "_salt" in salted._jdf.queryExecution().analyzed().toString()
