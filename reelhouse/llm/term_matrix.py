"""Sparse document-term matrix of a corpus, in compressed rows.

The texts are cut into shards of some megabytes. A shard's rows are its
documents, its columns the words of the whole corpus, each of which has one
number in all shards. As a shard knows a word once however often it stands
there, numbering the words shuffles far less than the texts hold: each shard
first numbers its own words, then the distinct words of all shards get their
common numbers, and each shard replaces its own by them.

A word is a longest run of characters other than ASCII white space, and case
counts. Null and empty texts have empty rows. Repeated rows stay apart.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reelhouse.llm.texts import shared_folder, slices
from reelhouse.llm.words import letters, words

#: Words are dealt to this many buckets and numbered within each.
BUCKETS = 1 << 16
SPACES = b"\t\n\x0b\x0c\r "


def compressed_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.StringArray]:
    """``(ends, terms, counts, own words)``; row k holds ``terms[ends[k]:ends[k + 1]]``."""
    row, found = words(texts, letters(SPACES))
    coded = found.dictionary_encode()
    cells, counts = np.unique(row << 32 | coded.indices.to_numpy().astype(np.int64), return_counts=True)
    ends = np.searchsorted(cells >> 32, np.arange(len(texts) + 1))
    return ends, cells & 0xFFFFFFFF, counts, coded.dictionary


def _lists(values: np.ndarray | pa.Array, ends: list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def term_matrix(docs: DataFrame, text: str = "text") -> DataFrame:
    """The matrix, one shard in each row, stored in the shared folder.

    ``shard`` names it, ``docs`` lists its documents (all columns but the
    text), ``ends``, ``terms`` and ``counts`` are the compressed rows.
    """
    spark = docs.sparkSession
    others = docs.drop(text)
    document = others.schema if others.columns else T.StructType([T.StructField("none", T.BooleanType())])
    of_shard = T.StructType(
        [
            T.StructField("shard", T.LongType()),
            T.StructField("docs", T.ArrayType(document)),
            T.StructField("ends", T.ArrayType(T.IntegerType())),
            T.StructField("terms", T.ArrayType(T.IntegerType())),
            T.StructField("counts", T.ArrayType(T.IntegerType())),
            T.StructField("words", T.ArrayType(T.StringType())),
        ]
    )
    types = to_arrow_schema(of_shard)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in slices(batch, text, rows=1 << 14):
                ends, terms, counts, own = compressed_rows(piece.column(text))
                names = [n for n in piece.schema.names if n != text]
                kept = [piece.column(n) for n in names] or [pa.nulls(len(piece), pa.bool_())]
                columns = [
                    pa.array([shard]),
                    _lists(pa.StructArray.from_arrays(kept, fields=list(types.field("docs").type.value_type)), [0, len(piece)]),
                    _lists(ends.astype(np.int32), [0, len(ends)]),
                    _lists(terms.astype(np.int32), [0, len(terms)]),
                    _lists(counts.astype(np.int32), [0, len(counts)]),
                    _lists(own, [0, len(own)]),
                ]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, types)], schema=types)
                shard += 1

    folder = f"{shared_folder(spark)}/term-matrix-{uuid.uuid4().hex}"
    docs.select(text, *others.columns).mapInArrow(cut, of_shard).write.parquet(folder)
    shards = spark.read.schema(of_shard).parquet(folder)

    own = shards.select("shard", F.posexplode("words").alias("own", "word"))
    bucket = F.pmod(F.xxhash64("word"), F.lit(BUCKETS))
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("word")).cast("bigint")
    numbers = (
        own.withColumn("bucket", bucket)
        .select("shard", "own", ((rank - 1) * BUCKETS + F.col("bucket")).alias("number"))
        .groupBy("shard")
        .agg(F.array_sort(F.collect_list(F.struct("own", "number"))).alias("numbers"))
        .select("shard", F.col("numbers.number").alias("numbers"))
    )
    common = F.transform("terms", lambda own: F.get("numbers", own))
    return shards.drop("words").join(numbers, "shard", "left").withColumn("terms", common).drop("numbers")


def word_counts(matrix: DataFrame) -> DataFrame:
    """``(doc, n_words, n_distinct)`` of each document: its row's sum and number of entries."""

    def row(doc: Column, k: Column) -> Column:
        start, size = F.get("ends", k), F.get("ends", k + 1) - F.get("ends", k)
        total = F.aggregate(F.slice("counts", start + 1, size), F.lit(0).cast("bigint"), lambda n, x: n + x)
        return F.struct(doc.alias("doc"), total.alias("n_words"), size.cast("bigint").alias("n_distinct"))

    return matrix.select(F.inline(F.transform("docs", row)))
