"""How far the sources of a corpus differ in the words they use.

Within each language, words that enough documents hold are kept. A source's
share of a kept word is its smoothed part of all kept words of the source, in
parts per billion; two sources differ by the sum of the differences of their
shares. All arithmetic is exact, in whole numbers.

The counts form a sparse matrix of sources by words for each language. It is
cut into tiles of some words, and each tile is kept as a quadtree: a quarter
without counts is not divided further. All pairs of sources walk down a tile's
tree together. Where both lie in empty quarters, their shares are the same for
every word there, so these words need no visit: they are priced together at
the end, by their number.

Null texts, languages and sources count as empty; empty texts have no words.
Repeated rows count each time. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.texts import saved, slices
from reelhouse.llm.words import letters, words

#: ASCII characters other than letters.
OUTSIDE = bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
BILLION = 1_000_000_000
#: What each count is raised by before shares are taken.
SMOOTHING = 5
#: Cells of one tile if every source held every word of it.
TILE_CELLS = 1 << 17
#: Quarters of a tile's tree that are divided at a time.
FRONT = 1 << 15


def count_words(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences in each source, and documents holding the word.

    A row without a term counts the documents of its source.
    """
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = letters(OUTSIDE, lower=True)
        for batch in batches:
            for piece in slices(batch, "text", rows=1 << 14):
                names = pa.StructArray.from_arrays([piece.column("lang"), piece.column("source")], names=["lang", "source"])
                places: dict[tuple, int] = {}
                group = np.array([places.setdefault((x["lang"], x["source"]), len(places)) for x in names.to_pylist()])
                row, found = words(piece.column("text"), table)
                coded = found.dictionary_encode()
                cells, n = np.unique(row << 32 | coded.indices.to_numpy().astype(np.int64), return_counts=True)
                keys, back = np.unique(group[cells >> 32] << 32 | cells & 0xFFFFFFFF, return_inverse=True)
                total = np.zeros(len(keys), np.int64)
                np.add.at(total, back, n)
                holders = np.bincount(back, minlength=len(keys))
                lang, source = (pa.array([p[k] for p in places], pa.string()) for k in (0, 1))
                size = np.bincount(group, minlength=len(places))
                of = pa.array(np.concatenate([keys >> 32, np.arange(len(places))]))
                columns = [
                    lang.take(of),
                    source.take(of),
                    pa.concat_arrays([coded.dictionary.take(pa.array(keys & 0xFFFFFFFF)), pa.nulls(len(places), pa.string())]),
                    pa.array(np.concatenate([total, np.zeros(len(places), np.int64)])),
                    pa.array(np.concatenate([holders, size])),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    return (
        docs.select(*named)
        .mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    )


def share(count: Column, total: Column, size: Column) -> Column:
    """The smoothed share of a word in parts per billion, from 1 up; counts may exceed a billion."""
    above = (count.cast("decimal(20,0)") + SMOOTHING) * F.lit(BILLION).cast("decimal(10,0)")
    below = total.cast("decimal(20,0)") + SMOOTHING * size
    return 1 + F.call_function("div", above, below)


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The same in numpy, by long division in three steps so that 64 bits suffice."""
    rest, found = counts + SMOOTHING, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // total
        rest %= total
    return found + 1


class Quadtree:
    """Which quarters of a square matrix hold counts, level by level.

    ``children[l][node, 2 * down + right]`` is the quarter's place in the next
    level, or -1 for an empty one; on the last level it is the cell's place in
    the list of counts.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray) -> None:
        self.levels = max(1, int(max(rows.max(), columns.max())).bit_length())
        places = np.arange(len(rows))
        self.children: list[np.ndarray] = []
        for _ in range(self.levels):
            above, node = np.unique(rows >> 1 << 32 | columns >> 1, return_inverse=True)
            children = np.full((len(above), 4), -1)
            children[node, 2 * (rows & 1) + (columns & 1)] = places
            self.children.insert(0, children)
            rows, columns, places = above >> 32, above & 0xFFFFFFFF, np.arange(len(above))

    def pairs(self, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """``(row, other row, cell, other cell)`` wherever one of two rows holds a count; -1 is an empty cell."""
        waiting = [(0, *(np.zeros(1, np.int64) for _ in range(4)))]
        while waiting:
            level, one, two, node, other = waiting.pop()
            if level == self.levels:
                yield one, two, node, other
                continue
            if len(one) > FRONT:
                half = len(one) // 2
                waiting += [(level, *(x[part] for x in (one, two, node, other))) for part in (slice(half), slice(half, None))]
                continue
            below = self.children[level]
            down = lambda nodes, quarter: np.where(nodes < 0, -1, below[nodes, quarter])
            found = []
            for right in (0, 1):
                for up, low in ((0, 0), (0, 1), (1, 0), (1, 1)):
                    a, b = down(node, 2 * up + right), down(other, 2 * low + right)
                    rows, others = 2 * one + up, 2 * two + low
                    # each pair once, and not beyond the last row
                    reach = self.levels - level - 1
                    on = ((a >= 0) | (b >= 0)) & (rows <= others) & (others << reach < size)
                    if level == self.levels - 1:
                        on &= rows < others
                    found.append((rows[on], others[on], a[on], b[on]))
            waiting.append((level + 1, *(np.concatenate(x) for x in zip(*found))))


def tile_differences(tile: pa.Table) -> pa.Table:
    """Sums of differences, and the number of words, over the words that either of two sources holds.

    The rows without a term give each source's number in ``row`` and the whole of its shares in ``n``.
    """
    heads = tile.filter(pc.is_null(tile["term"])).sort_by("row")
    cells = tile.filter(pc.is_valid(tile["term"]))
    totals, size = heads["n"].to_numpy(), len(heads)
    schema = pa.schema([("lang", pa.string()), ("row", pa.int64()), ("other", pa.int64()), ("gap", pa.int64()), ("held", pa.int64())])
    if not len(cells):
        return schema.empty_table()
    row, n = cells["row"].to_numpy(), cells["n"].to_numpy()
    term = cells["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    # words of the same sources side by side leave larger quarters empty
    first = np.full(term.max() + 1, size)
    np.minimum.at(first, term, row)
    column = np.empty_like(first)
    column[np.lexsort((np.bincount(term), first))] = np.arange(len(first))

    cell, empty = shares(n, totals[row]), shares(np.zeros(size, np.int64), totals)
    parts = []
    for one, two, a, b in Quadtree(row, column[term]).pairs(size):
        gap = np.abs(np.where(a < 0, empty[one], cell[a]) - np.where(b < 0, empty[two], cell[b]))
        keys, back = np.unique(one * size + two, return_inverse=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, back, gap)
        parts.append((keys, total, np.bincount(back, minlength=len(keys))))
    keys, total, held = (np.concatenate(x) for x in zip(*parts))
    lang = pa.array([tile["lang"][0].as_py()] * len(keys), pa.string())
    return pa.table([lang, *map(pa.array, (keys // size, keys % size, total, held))], schema=schema)


def divergence(
    docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", min_docs: int = 30, top_words: int = 50
) -> DataFrame:
    """``(lang, source, part, item, value, rank)``, ranked by value within each source and part.

    Part ``pair`` has each other source of the language and how far it
    differs; part ``term`` the words that are more frequent in the source
    than in its language, with the difference of both shares.
    """
    same_word = Window.partitionBy("lang", "term")
    cells = saved(
        count_words(docs.select(F.col(lang).alias("lang"), F.col(source).alias("source"), F.col(text).alias("text")))
        .withColumns({"holders": F.sum("docs").over(same_word), "everywhere": F.sum("n").over(same_word)})
        .where(F.col("term").isNull() | (F.col("holders") >= min_docs))
        .select("lang", "source", "term", "n", "everywhere")
    )
    langs = cells.groupBy("lang").agg(
        F.count_distinct("term").alias("size"), F.sum("n").alias("lang_total"), F.count_distinct("source").alias("sources")
    )
    groups = (
        cells.groupBy("lang", "source")
        .agg(F.sum("n").alias("total"))
        .join(langs, "lang")
        .withColumn("row", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("bigint") - 1)
        .withColumn("tiles", F.ceil(F.col("size") * F.col("sources") / TILE_CELLS))
    )
    words_of = cells.where("term is not null").join(groups, ["lang", "source"])

    p, q = share(F.col("n"), F.col("total"), F.col("size")), share(F.col("everywhere"), F.col("lang_total"), F.col("size"))
    above = words_of.where("n > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (p - q).alias("value"))

    heads = groups.where("tiles > 0").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)).alias("tile"), "row",
        F.lit(None).cast("string").alias("term"), (F.col("total") + SMOOTHING * F.col("size")).alias("n"),
    )
    dealt = words_of.select("lang", F.pmod(F.xxhash64("term"), F.col("tiles")).alias("tile"), "row", "term", "n")
    sums = (
        heads.union(dealt)
        .groupBy("lang", "tile")
        .applyInArrow(tile_differences, "lang string, row bigint, other bigint, gap bigint, held bigint")
        .groupBy("lang", "row", "other")
        .agg(F.sum("gap").alias("gap"), F.sum("held").alias("held"))
    )
    none = lambda total: F.when(F.col("size") > 0, share(F.lit(0), F.col(total), F.col("size"))).otherwise(0)
    others = groups.select("lang", F.col("source").alias("other_source"), F.col("row").alias("other"), F.col("total").alias("other_total"))
    visited = lambda column: F.coalesce(column, F.lit(0))
    pairs = (
        groups.join(others, "lang")
        .where("row < other")
        .join(sums, ["lang", "row", "other"], "left")
        .withColumn("value", visited("gap") + (F.col("size") - visited("held")) * F.abs(none("total") - none("other_total")))
        .select("lang", "value", F.inline(F.array(
            F.struct(F.col("source"), F.col("other_source").alias("item")),
            F.struct(F.col("other_source").alias("source"), F.col("source").alias("item")),
        )))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(
        above.where("value > 0").withColumn("rank", rank).where(F.col("rank") <= top_words)
    )
