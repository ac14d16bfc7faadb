"""Removal of lines that many documents repeat, as keep bitmaps.

Each line's hash travels with its document and position, never its text. The
hashes are range-partitioned and sorted by document (largest id first) and
position, so that one pass over each partition meets the documents holding a
line one after another: the first keeps it, the others lose it if enough
documents hold it. A line so common that it fills several partitions is
counted across their borders beforehand, from two small rows a partition.

A line's key is the line without ASCII white space at its ends, with A-Z in
lower case. Null and empty texts are one empty line. Documents without an id
take part in nothing: they neither count nor lose lines. Repeated rows of one
id are one document; where their texts differ, each loses its own lines. Very
long texts are read like others, one line at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.texts import add_columns, saved, slices

SPACE = b" \t\n\x0b\x0c\r"
PLACES = "h1 bigint, h2 bigint, doc_id bigint, digest bigint, line int, n_lines int"


def line_key(line: bytes) -> bytes:
    return line.strip(SPACE).lower()


def long_lines(text: str | None, min_chars: int) -> tuple[list[tuple[int, int]], int]:
    """``(position, 128-bit hash)`` of each line whose key is long enough, and the number of lines."""
    lines = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
    found = []
    for at, line in enumerate(lines):
        if len(line) >= min_chars:
            key = line_key(line)
            # continuation bytes are no characters of their own
            if len(key) >= min_chars and (
                key.isascii() or len(key.decode("utf-8", "surrogatepass")) >= min_chars
            ):
                found.append((at, xxhash.xxh3_128_intdigest(key)))
    return found, len(lines)


def bitmap(dropped: np.ndarray, n_lines: int) -> bytes:
    """A compressed bitmap with a 1 for each line to keep."""
    keep = np.ones(n_lines, dtype=np.uint8)
    keep[dropped] = 0
    return zlib.compress(np.packbits(keep).tobytes(), 1)


def bitmaps(dropped: pd.Series, n_lines: pd.Series) -> pd.Series:
    return pd.Series([bitmap(np.asarray(d), n) for d, n in zip(dropped, n_lines)], dtype=object)


def kept_lines(packed: bytes, n_lines: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8), count=n_lines).astype(bool)


def keep_bitmaps(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_chars: int = 40,
    min_docs: int = 5,
    partitions: int | None = None,
) -> DataFrame:
    """``(doc_id, digest, keep)`` for each document that loses lines; the digest is its text's."""
    spark = docs.sparkSession

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                h, ids, own, at, of = bytearray(), [], [], [], []
                for doc, digest, t in zip(*(piece.column(c).to_pylist() for c in ("doc_id", "digest", "text"))):
                    found, n = long_lines(t, min_chars)
                    for line, key in found:
                        h += key.to_bytes(16, "little")
                        at.append(line)
                    ids += [doc] * len(found)
                    own += [digest] * len(found)
                    of += [n] * len(found)
                keys = np.frombuffer(bytes(h), "<i8").reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.ascontiguousarray(keys[:, 0])),
                        pa.array(np.ascontiguousarray(keys[:, 1])),
                        pa.array(ids, pa.int64()),
                        pa.array(own, pa.int64()),
                        pa.array(at, pa.int32()),
                        pa.array(of, pa.int32()),
                    ],
                    names=["h1", "h2", "doc_id", "digest", "line", "n_lines"],
                )

    named = docs.select(
        F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("digest")
    ).where("doc_id is not null")
    order = ["h1", "h2", F.desc("doc_id")]
    found = named.mapInArrow(places, PLACES)
    dealt = found.repartitionByRange(partitions, *order) if partitions else found.repartitionByRange(*order)
    ordered = saved(dealt.sortWithinPartitions(*order, "line").withColumn("part", F.spark_partition_id()))

    # documents holding the first and the last line of each partition
    edge = (
        ordered.groupBy("part")
        .agg(F.min(F.struct("h1", "h2")).alias("low"), F.max(F.struct("h1", "h2")).alias("high"))
        .select("part", F.explode(F.array_distinct(F.array("low", "high"))).alias("key"))
    )
    counts = {
        (r["part"], r["h1"], r["h2"]): r["n"]
        for r in ordered.join(F.broadcast(edge.select("part", "key.*")), ["part", "h1", "h2"])
        .groupBy("part", "h1", "h2")
        .agg(F.count_distinct("doc_id").alias("n"))
        .collect()
    }
    by_line: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for (part, h1, h2), n in counts.items():
        by_line.setdefault((h1, h2), []).append((part, n))
    across = {line: sorted(parts) for line, parts in by_line.items() if len(parts) > 1}
    borders = spark.sparkContext.broadcast(across)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line, doc, holders, waiting = None, None, 0, []
        out: list[tuple[int, int, int, int]] = []
        for batch in batches:
            for h1, h2, d, own, at, n, part in zip(*(batch.column(c).to_pylist() for c in range(7))):
                if (h1, h2) != line:
                    line, doc, waiting = (h1, h2), None, []
                    parts = borders.value.get(line, ())
                    before = sum(k for p, k in parts if p < part)
                    # those after this partition are certain to come
                    holders, later = before, sum(k for p, k in parts if p > part)
                if d != doc:
                    doc, holders = d, holders + 1
                if holders > 1:
                    waiting.append((d, own, at, n))
                    if holders + later >= min_docs:
                        out += waiting
                        waiting = []
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                    names=["doc_id", "digest", "line", "n_lines"],
                )
                out = []

    packed = F.pandas_udf(bitmaps, "binary")
    # stored, so that no stage runs this code beside that of the next operator
    return saved(
        ordered.mapInArrow(stream, "doc_id bigint, digest bigint, line int, n_lines int")
        .groupBy("doc_id", "digest")
        .agg(F.collect_set("line").alias("lines"), F.max("n_lines").alias("n_lines"))
        .select("doc_id", "digest", packed("lines", "n_lines").alias("keep"))
    )


def with_kept_text(
    docs: DataFrame, keep: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``kept_text``, ``n_lines`` and ``n_dropped``, applying the bitmaps of ``keep_bitmaps``."""
    bits = keep.select(F.col("doc_id").alias("_kept_id"), F.col("digest").alias("_digest"), F.col("keep").alias("_keep"))
    same = (docs[doc_id] == bits["_kept_id"]) & (F.xxhash64(docs[text]) == bits["_digest"])
    joined = docs.join(bits, same, "left").drop("_kept_id", "_digest")

    def start():
        def compute(piece: pa.RecordBatch) -> list:
            texts, n_lines, n_dropped = [], [], []
            for t, packed in zip(piece.column(text).to_pylist(), piece.column("_keep").to_pylist()):
                n = (t or "").count("\n") + 1
                if packed is not None:
                    keeps = kept_lines(packed, n)
                    t = "\n".join([x for x, k in zip(t.split("\n"), keeps) if k])
                    n_dropped.append(n - int(keeps.sum()))
                else:
                    n_dropped.append(0)
                texts.append(t)
                n_lines.append(n)
            return [texts, n_lines, n_dropped]

        return compute

    results = "kept_text string, n_lines bigint, n_dropped bigint"
    return add_columns(joined, text, results, start).drop("_keep")
