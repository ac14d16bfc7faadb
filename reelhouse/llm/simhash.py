"""SimHash near-duplicates, joined exactly through vantage-point trees.

A fingerprint bit is set if it is set in over half of the hashes of the
document's word shingles. Distinct fingerprints are linked if they differ in
at most ``reach`` bits, and documents with linked fingerprints form groups.

The join splits the fingerprints by their Hamming distance to a vantage
point: near ones go inside, far ones outside. By the triangle inequality a far
fingerprint can only have an inner partner if it lies within ``reach`` of the
border, so just those are copied inside. A tree fitted on a bounded sample
deals the fingerprints to shards this way; each shard then splits on until its
parts are small enough to compare. Every pair meets in some part.

Null and empty texts have no shingles and fingerprint 0, which links like any
other. Equal fingerprints are joined once, however many documents share them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.components import components
from reelhouse.llm.texts import add_columns, saved, strings

#: Parts up to this size are compared pair by pair.
SMALL_PART = 256
#: Documents of one fingerprint are dealt to this many tasks.
SALTS = 16


def simhash(text: str, width: int) -> int:
    """The signed 64-bit fingerprint of a text's ``width``-word shingles."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - width + 1)
    total = np.zeros(64, dtype=np.int64)
    for start in range(0, n, 1 << 16):
        part = words[start : min(start + (1 << 16), n) + width - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(width)))) if len(words) >= width else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > n, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", width: int = 3) -> DataFrame:
    """Add ``fingerprint`` (bigint) to each document."""

    def start():
        return lambda piece: [[simhash(t, width) for t in strings(piece, text)]]

    return add_columns(docs, text, "fingerprint bigint", start)


def grow(sample: np.ndarray, depth: int, seed: int = 7) -> tuple | int:
    """A tree of ``(vantage point, radius, inside, outside)`` whose leaves are numbered from 1."""
    chance = np.random.default_rng(seed)
    leaves = iter(range(1, (1 << depth) + 1))

    def split(part: np.ndarray, left: int) -> tuple | int:
        if left == 0 or len(part) < 2:
            return next(leaves)
        point = part[chance.integers(len(part))]
        away = np.bitwise_count(part ^ point)
        radius = int(np.median(away))
        if not (away > radius).any():
            radius = max(int(away.max()) - 1, 0)
        return point, radius, split(part[away <= radius], left - 1), split(part[away > radius], left - 1)

    return split(sample, depth)


def deal(tree: tuple | int, prints: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(leaf, fingerprints)``: all of the leaf, and those close enough to its border."""
    if isinstance(tree, int):
        yield tree, prints
    elif len(prints):
        point, radius, inside, outside = tree
        away = np.bitwise_count(prints ^ point)
        yield from deal(inside, prints[away <= radius + reach], reach)
        yield from deal(outside, prints[away > radius], reach)


def close_pairs(prints: np.ndarray, reach: int, seed: int = 11) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Arrays of fingerprints and partners that link all that differ in 1 to ``reach`` bits.

    A part that no vantage point splits well is a dense ball. There each
    fingerprint looks up the values it can turn into by flipping bits, which
    takes time in proportion to the part.
    """
    chance, waiting = np.random.default_rng(seed), [prints]
    while waiting:
        part = waiting.pop()
        if len(part) < 2:
            continue
        if len(part) <= SMALL_PART:
            i, j = np.nonzero(np.triu(np.bitwise_count(part[:, None] ^ part[None, :]) <= reach, 1))
            yield part[i], part[j]
            continue
        away = np.bitwise_count(part ^ part[chance.integers(len(part))])
        radius = int(np.median(away))
        inside, outside = part[away <= radius + reach], part[away > radius]
        if max(len(inside), len(outside)) <= 0.85 * len(part):
            waiting += [inside, outside]
            continue
        part = np.sort(part)
        for n in range(1, reach + 1):
            for bits in combinations(range(64), n):
                flipped = part ^ np.uint64(sum(1 << b for b in bits))
                at = np.minimum(np.searchsorted(part, flipped), len(part) - 1)
                hit = (part[at] == flipped) & (flipped > part)
                if hit.any():
                    yield part[hit], flipped[hit]


def stars(pairs: Iterator[tuple[np.ndarray, np.ndarray]], prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs' components as (fingerprint, smallest of its component), roots left out."""
    prints = np.unique(prints)
    root = np.arange(len(prints))
    for a, b in pairs:
        a, b = np.searchsorted(prints, a), np.searchsorted(prints, b)
        while len(a):
            a, b = root[a], root[b]
            a, b = np.maximum(a, b), np.minimum(a, b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(root, a, b)
            while (root[root] != root).any():
                root = root[root]
    linked = root != np.arange(len(prints))
    return prints[linked], prints[root[linked]]


def linked_fingerprints(
    prints: DataFrame, reach: int = 2, shard_rows: int = 20_000, max_depth: int = 16, sample_per_shard: int = 32
) -> DataFrame:
    """Links ``(a, b)`` that join all distinct ``fingerprint`` values within ``reach`` bits.

    Within a shard a group is linked as a star, not pair by pair. The tree
    that deals the shards is fitted on about ``sample_per_shard`` fingerprints
    for each of at most ``2 ** max_depth`` shards.
    """
    spark = prints.sparkSession
    n = prints.count()
    depth = min(max(0, math.ceil(math.log2(max(n, 1) / shard_rows))), max_depth)
    wanted = sample_per_shard << depth
    sample = prints.select("fingerprint").sample(min(1.0, wanted / max(n, 1)), seed=5) if depth else None
    values = sample.toPandas()["fingerprint"].to_numpy(np.int64) if depth else np.empty(0, np.int64)
    tree = spark.sparkContext.broadcast(grow(np.sort(values).view(np.uint64), depth))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for leaf, found in deal(tree.value, values, reach):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), leaf, np.int32)), pa.array(found.view(np.int64))],
                    names=["shard", "fingerprint"],
                )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [(b.column(0).to_numpy(), b.column(1).to_numpy().view(np.uint64)) for b in batches]
        if not table:
            return
        shard, values = (np.concatenate(x) for x in zip(*table))
        order = np.argsort(shard, kind="stable")
        shard, values = shard[order], values[order]
        for part in np.split(values, np.flatnonzero(np.diff(shard)) + 1):
            a, b = stars(close_pairs(part, reach), part)
            for i in range(0, len(a), 50_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[i : i + 50_000].view(np.int64)) for x in (a, b)], names=["a", "b"]
                )

    return (
        prints.select("fingerprint")
        .mapInArrow(shards, "shard int, fingerprint bigint")
        .repartition(max(1 << depth, 2), "shard")
        .mapInArrow(join, "a bigint, b bigint")
    )


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3, reach: int = 2
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each document.

    ``component_id`` is the smallest id that links lead to, the document's own
    included. Documents without an id get one row each and no component.
    """
    # one row a document; from here on texts are not read again
    marked = saved(
        with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", width).select(
            "doc_id", "fingerprint"
        )
    )
    prints = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")))
    roots = components(linked_fingerprints(prints, reach))
    placed = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", "n", F.coalesce("root", "fingerprint").alias("root"), "node"
    )
    heads = placed.groupBy("root").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("prints"))
    # fingerprints of one document without links need no look-up; the others'
    # rows repeat once a salt, so that a common one is shared by several tasks
    shared = (
        placed.join(heads, "root")
        .where("n > 1 or prints > 1")
        .select("fingerprint", "component_id", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    salted = marked.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    return salted.join(shared, ["fingerprint", "salt"], "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )
