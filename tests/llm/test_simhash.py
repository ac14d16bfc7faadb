from __future__ import annotations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from rows import documents, frame

from reelhouse.llm import simhash
from reelhouse.llm.components import components


def brute_components(prints: dict[int, int], reach: int) -> dict[int, int]:
    found = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= reach and found[b] < found[a]:
                    found[a], changed = found[b], True
    return found


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in __import__("re").split(r"[ \t-\r]+", text or "") if w]
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents_match_comparing_all_pairs(spark):
    rows = documents(150)
    found = simhash.near_duplicates(frame(spark, rows)).collect()
    prints = {d: plain_fingerprint(t) for d, t in rows}
    assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == brute_components(prints, 2)


def test_fingerprint_hash_is_sparks_own(spark):
    assert spark.range(1).select(F.xxhash64(F.lit("a b c"))).first()[0] == np.uint64(
        xxhash.xxh64_intdigest(b"a b c", 42)
    ).astype(np.int64)


@pytest.mark.parametrize("shard_rows", [10, 100_000])
def test_tree_join_finds_every_link(spark, shard_rows):
    chance = np.random.default_rng(2)
    far = chance.integers(0, 1 << 63, 1500, dtype=np.uint64)
    # a chain of near values, and a dense ball that no vantage point splits
    near = far[:400] ^ (np.uint64(1) << chance.integers(0, 64, 400, dtype=np.uint64))
    ball = np.uint64(77) ^ (np.uint64(1) << chance.integers(0, 12, (900, 3), dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    values = np.unique(np.concatenate([far, near, ball]))
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint bigint")
    links = simhash.linked_fingerprints(table, 2, shard_rows=shard_rows)
    found = {r.node: r.root for r in components(links).collect()}
    group = {int(v): int(v) for v in values.view(np.int64)}
    i, j = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= 2)
    signed = values.view(np.int64)
    changed = True
    while changed:
        changed = False
        for a, b in zip(signed[i].tolist(), signed[j].tolist()):
            if group[b] < group[a]:
                group[a], changed = group[b], True
    assert {v: found.get(v, v) for v in group} == group


def test_components_of_chains_and_repeats(spark):
    links = [(k + 1, k) for k in range(1, 40)] + [(5, 5), (100, 101), (101, 100), (100, 101)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{k: 1 for k in range(2, 41)}, 101: 100}


def test_empty_table_and_missing_ids(spark):
    assert simhash.near_duplicates(frame(spark, [])).count() == 0
    found = simhash.near_duplicates(frame(spark, [(None, "a"), (4, "a"), (9, None), (8, "")])).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(None, None), (4, 4), (9, 8), (8, 8)}
