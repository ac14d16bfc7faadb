"""Helpers shared by the text operators: Arrow batches in, new columns out."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SLICE_BYTES = 4 << 20
SLICE_ROWS = 512

#: The one object that this Python worker keeps, by its key.
_kept: dict[str, object] = {}


def once_per_worker(key: str, make: Callable[[], object]) -> object:
    """``make()``, kept by this Python worker until it works with another key.

    Workers outlive their stage, so the object of an earlier one is let go first.
    """
    if key not in _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()
        _kept[key] = make()
    return _kept[key]


class Recent:
    """Results by text, of which the older half goes when they take about ``size`` bytes.

    ``weight`` is what a result takes for each character of its text, in bytes.
    """

    def __init__(self, size: int, weight: int) -> None:
        self.half, self.weight, self.used = size // 2, weight, 0
        self.new: dict[str, object] = {}
        self.old: dict[str, object] = {}

    def get(self, key: str, make: Callable[[str], object]) -> object:
        found = self.new.get(key)
        if found is None:
            found = self.old.get(key)
            if found is None:
                found = make(key)
            self.used += 250 + self.weight * len(key)
            if self.used > self.half:
                self.new, self.old, self.used = {}, self.new, 0
            self.new[key] = found
        return found


def slices(batch: pa.RecordBatch, text: str | None, rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Runs of rows holding a few megabytes of text, or a single longer row."""
    if text is None:
        yield from (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))
        return
    size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(size), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = int(np.searchsorted(ends, before + SLICE_BYTES, side="right"))
        stop = min(max(stop, start + 1), start + rows, batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def add_columns(
    df: DataFrame,
    text: str,
    results: str,
    start: Callable[[], Callable[[pa.RecordBatch], list]],
) -> DataFrame:
    """Add columns that a Python function computes from each row's text.

    ``start`` runs once in each task and returns the function, which takes a
    slice of rows and returns one list (or array) for each column of
    ``results``, a DDL string. All other columns pass through untouched; an
    existing column named like a result (in any case) is replaced.
    """
    new = T.StructType.fromDDL(results)
    taken = {f.name.lower() for f in new}
    kept = df.select(*[df[c] for c in df.columns if c.lower() not in taken or c == text])
    names = [c for c in kept.columns if c.lower() not in taken]
    schema = T.StructType([kept.schema[c] for c in names] + list(new))
    types = [to_arrow_type(f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for piece in slices(batch, text):
                found = [
                    x if isinstance(x, (pa.Array, pa.ChunkedArray)) else pa.array(x, type=t)
                    for x, t in zip(compute(piece), types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [*(piece.column(c) for c in names), *found], names=[*names, *new.names]
                )

    return kept.mapInArrow(run, schema)


def strings(piece: pa.RecordBatch, column: str) -> list[str]:
    """The column's values, null as the empty text."""
    return [x or "" for x in piece.column(column).to_pylist()]


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which all executors share.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not re.match(r"local(\[|$)", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="reelhouse-llm-"))
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read from there, without its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
