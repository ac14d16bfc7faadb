"""Columns that the table queries derive from their operators."""

from __future__ import annotations

from reelhouse.llm import queries


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # addresses and numbers are made up for the test
    rows = [(1, "+1 202 555 0101 and +1 202 555 0102"), (2, "10.0.0.1, a@b.org, c@d.org"), (3, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.personal_data_spans(spark, str(tmp_path)).select("doc_id", "n_email", "n_ip", "n_card", "n_phone")
    assert sorted(map(tuple, found.collect())) == [(1, 0, 0, 0, 2), (2, 2, 1, 0, 0), (3, 0, 0, 0, 0)]
