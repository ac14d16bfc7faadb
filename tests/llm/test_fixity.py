from __future__ import annotations

from reelhouse.llm.fixity import damaged_records


def test_locates_changed_missing_and_added_records(spark):
    rows = [(k, f"f{k % 7}", 900 * (k // 7), f"record {k}") for k in range(600)]
    other = [(k, f, o, "damaged" if k in (5, 301) else r) for k, f, o, r in rows if k != 77] + [(900, "new", 0, None)]
    make = lambda x: spark.createDataFrame(x, "id int, file string, offset bigint, record string")
    found = damaged_records(make(rows), make(other), "id", span=2000, fanout=4).collect()
    assert {(r.id, r.damage) for r in found} == {(5, "changed"), (301, "changed"), (77, "missing"), (900, "added")}
    assert damaged_records(make(rows), make(rows[::-1]), "id").count() == 0
    assert damaged_records(make([]), make([]), "id").count() == 0
    assert damaged_records(make(rows), make([]), "id").count() == 600
