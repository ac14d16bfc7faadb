"""Near-duplicate passages across documents, by the phrases that they must share.

A passage is ``PASSAGE`` words or more, compared by its five-word shingles. Two
passages that are similar enough differ in so few shingles that some stretch
of words stands in both. Of each stretch of that length the phrase with the
smallest hash is a key, so the places of one key in different documents
are all candidates there are.

Places whose surroundings are equal are copies and link to the first of them.
The others of a key are compared until each is linked, directly or through
others, to every place that it resembles. Common passages so cost few links
among themselves, but documents with a similar passage always hang together.

Links on one diagonal span a stretch of text, whose shingles are then compared:
every passage in it that is similar enough counts. Null, empty and short texts
have no passages. Documents without an id are left out; repeated rows of one id
are one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.components import components
from reelhouse.llm.texts import add_columns, saved, slices, strings

SHINGLE = 5
PASSAGE = 50
#: Shingles of the shortest passage.
TOKENS = PASSAGE - SHINGLE + 1
#: Shingles of a very long text that are taken at a time.
STRETCH = 1 << 20
#: Bits of the bitmap of documents with candidates.
BITS = 1 << 23
#: Places of one key that are compared in one piece; more are dealt in blocks.
BLOCK = 1 << 15
#: Pairs of surroundings that are compared at a time.
PAIRS = 1 << 12

_MIX = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(2 * TOKENS, _MIX))
_PLACE = np.uint64((1 << 21) - 1)


class Match(NamedTuple):
    """What two passages of ``TOKENS`` shingles share if they are similar enough."""

    #: shingles in common
    enough: int
    #: shingles on end in common
    run: int
    #: shingles of the phrase that is a key
    phrase: int

    @property
    def slack(self) -> int:
        """Words by which shared shingles can stand shifted."""
        return TOKENS - self.enough

    @property
    def before(self) -> int:
        """Shingles before a phrase that a passage around it can hold."""
        return TOKENS - self.phrase

    @property
    def around(self) -> int:
        """Shingles that the passages around a phrase can hold, itself included."""
        return self.before + TOKENS


def match(similarity: float) -> Match:
    """What passages of that similarity (shared shingles out of all) have in common at least."""
    enough = max(1, int(np.ceil(similarity * 2 * TOKENS / (1 + similarity) - 1e-9)))
    # a change inside a passage takes SHINGLE - 1 shingles or more, and parts what is shared in two
    changes = (TOKENS - enough) // (SHINGLE - 1)
    run = -(-enough // (changes + 1))
    return Match(enough, run, max(1, run * 4 // 7))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def _on_end(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` values that follow each other."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    return _mixed(np.convolve(hashes, _POWERS[:size], "valid"))


def shingles(text: str) -> np.ndarray:
    """A hash of each five-word shingle, in text order."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    return _on_end(hashes, SHINGLE)


def places(tokens: np.ndarray, like: Match) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(key, place, around)`` of the phrases by which the passages of a text are found.

    ``place`` packs the phrase's position and how far before it the first and
    the last passage around it start; ``around`` is a hash of all these passages.
    """
    n = len(tokens)
    if n < TOKENS:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    keys = _on_end(tokens, like.phrase)
    low = keys & ~_PLACE | np.arange(len(keys), dtype=np.uint64)
    width, span = like.run - like.phrase + 1, 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        low = np.minimum(low[: span - width], low[width - span :])
    at = (low & _PLACE).astype(np.int64)
    at = at[np.concatenate([[True], at[1:] != at[:-1]])]
    # where a few words repeat on end, a phrase overlaps itself: its first and last place stand for all
    order = np.argsort(keys, kind="stable")
    fresh = np.concatenate([[True], (np.diff(keys[order]) != 0) | (np.diff(order) > like.phrase)])
    if not fresh.all():
        series = np.empty(len(keys), np.int64)
        series[order] = np.cumsum(fresh) - 1
        first = np.flatnonzero(fresh)
        last = np.append(first[1:], len(keys)) - 1
        at = np.unique(order[np.concatenate([first[series[at]], last[series[at]]])])
    far, near = np.minimum(at, like.before), np.maximum(at - (n - TOKENS), 0)
    padded = np.concatenate([np.zeros(like.before, np.uint64), tokens, np.zeros(TOKENS, np.uint64)])
    around = _mixed((padded[at[:, None] + np.arange(like.around)] * _POWERS[: like.around]).sum(axis=1))
    return keys[at].view(np.int64), at << 16 | far << 8 | near, around.view(np.int64)


def _place_rows(like: Match) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                found = []
                for doc, text in zip(piece.column("doc_id").to_pylist(), strings(piece, "text")):
                    tokens = shingles(text)
                    for start in range(0, max(1, len(tokens)), STRETCH):
                        key, place, around = places(tokens[start : start + STRETCH + TOKENS - 1], like)
                        found.append((key, around, np.full(len(key), doc, np.int64), place + (start << 16)))
                columns = [np.concatenate(x) for x in zip(*found)]
                if columns and len(columns[0]):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in columns], names=["key", "around", "doc_id", "place"]
                    )

    return rows


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies with the first place of equal surroundings, and those first places without another.

    The rows come sorted by key, surroundings and document; a group may span
    batches. First places that are alone with their key are left out.
    """
    head, shared = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [c.to_numpy() for c in batch.columns]
        if head is not None:
            rows = [np.concatenate([[a], x]) for a, x in zip(head, rows)]
        key, around, doc, place = rows
        first = np.concatenate([[True], (key[1:] != key[:-1]) | (around[1:] != around[:-1])])
        heads = np.flatnonzero(first)
        mine = heads[np.cumsum(first) - 1]
        copies = np.flatnonzero(doc != doc[mine])
        # the last first place waits for the next batch
        same = key[heads[1:]] == key[heads[:-1]]
        kept = heads[:-1][same | np.concatenate([[shared], same[:-1]])[: len(same)]]
        if len(same):
            shared = bool(same[-1])
        head = [x[heads[-1]] for x in rows]
        yield _folded_rows(key, doc, place, copies, mine[copies], kept)
    if head is not None and shared:
        key, _, doc, place = (np.array([x]) for x in head)
        none = np.empty(0, np.int64)
        yield _folded_rows(key, doc, place, none, none, np.zeros(1, np.int64))


def _folded_rows(key, doc, place, copies, others, kept) -> pa.RecordBatch:
    rows = np.concatenate([copies, kept])
    alone = np.arange(len(rows)) >= len(copies)
    others = np.concatenate([others, kept])
    return pa.RecordBatch.from_arrays(
        [pa.array(key[rows]), pa.array(doc[rows]), pa.array(place[rows]),
         pa.array(doc[others], mask=alone), pa.array(place[others], mask=alone)],
        names=["key", "doc_id", "place", "other", "other_place"],
    )


def _surroundings(like: Match) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each place of a text with the shingles around it, two bytes each and 0 beyond the text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = np.arange(like.around)
        for batch in batches:
            for piece in slices(batch, "text"):
                lists = piece.column("places")
                # one text at a time, its places in pieces
                for k, (doc, text) in enumerate(zip(piece.column("doc_id").to_pylist(), strings(piece, "text"))):
                    tokens = np.maximum(shingles(text) >> np.uint64(48), 1).astype(np.uint16)
                    tokens = np.concatenate([np.zeros(like.before, np.uint16), tokens, np.zeros(TOKENS, np.uint16)])
                    found = lists[k].values
                    key, place = found.field("key"), found.field("place")
                    for start in range(0, len(key), PAIRS):
                        some = place[start : start + PAIRS].to_numpy()
                        at = np.minimum((some >> 16)[:, None] + span, len(tokens) - 1)
                        data = pa.py_buffer(np.ascontiguousarray(tokens[at]))
                        ends = pa.py_buffer(np.arange(len(some) + 1, dtype=np.int32) * (2 * like.around))
                        yield pa.RecordBatch.from_arrays(
                            [key[start : start + PAIRS], pa.array(np.full(len(some), doc, np.int64)), pa.array(some),
                             pa.Array.from_buffers(pa.binary(), len(some), [None, ends, data])],
                            names=["key", "doc_id", "place", "tokens"],
                        )

    return rows


def _shared(a: np.ndarray, b: np.ndarray, like: Match) -> np.ndarray:
    """How many shingles of each passage of ``a`` stand about opposite in ``b``."""
    held = a == b
    for k in range(1, like.slack + 1):
        held[:, k:] |= a[:, k:] == b[:, :-k]
        held[:, :-k] |= a[:, :-k] == b[:, k:]
    held &= a != 0
    sums = np.zeros((len(a), like.around + 1), np.int16)
    np.cumsum(held, axis=1, out=sums[:, 1:])
    # a passage lies within its text
    inside = (a[:, : 1 - TOKENS] != 0) & (a[:, TOKENS - 1 :] != 0)
    return np.where(inside, sums[:, TOKENS:] - sums[:, :-TOKENS], 0)


def _resembling(a: np.ndarray, b: np.ndarray, like: Match) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, first, last)`` of surroundings with similar passages, and where these start in ``a``."""
    on = _shared(a, b, like) >= like.enough
    rows = np.flatnonzero(on.any(axis=1))
    rows = rows[(_shared(b[rows], a[rows], like) >= like.enough).any(axis=1)]
    on = on[rows]
    return rows, on.argmax(axis=1), on.shape[1] - 1 - on[:, ::-1].argmax(axis=1)


def _joining(key: np.ndarray, tokens: np.ndarray, like: Match) -> Iterator[tuple[np.ndarray, ...]]:
    """``(row, earlier row, first, last)`` of similar surroundings with equal keys.

    The rows of a key stand together. Each in turn is compared with all later
    ones that no chain of links joins to it yet, in all keys at once.
    """
    rows = np.arange(len(key))
    head = np.maximum.accumulate(np.where(np.concatenate([[True], key[1:] != key[:-1]]), rows, 0))
    # a shared run reaches this far beyond one end of the phrase at least
    reach = -(-(like.run - like.phrase) // 2)
    left = np.ascontiguousarray(tokens[:, like.before - reach])
    right = np.ascontiguousarray(tokens[:, like.before + like.phrase - 1 + reach])
    label, left_over, turn = rows.copy(), rows, 0
    while len(left_over):
        pivot = head[left_over] + turn
        on = (left_over > pivot) & (label[left_over] != label[pivot])
        later, pivot = left_over[on], pivot[on]
        on = (left[later] == left[pivot]) | (right[later] == right[pivot])
        later, pivot = later[on], pivot[on]
        joined = rows.copy() if len(later) else rows
        for start in range(0, len(later), PAIRS):
            x, y = later[start : start + PAIRS], pivot[start : start + PAIRS]
            found, first, last = _resembling(tokens[x], tokens[y], like)
            x, y = x[found], y[found]
            joined[label[x]] = label[y]
            yield x, y, first, last
        label[left_over] = joined[label[left_over]]
        turn += 1
        # a key is done when all its rows hang together or have had their turn
        starts = np.flatnonzero(np.diff(head[left_over], prepend=-1))
        sizes = np.diff(starts, append=len(left_over))
        labels = label[left_over]
        more = (np.minimum.reduceat(labels, starts) != np.maximum.reduceat(labels, starts)) & (sizes > turn + 1)
        left_over = left_over[np.repeat(more, sizes)]


def _linked(like: Match) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between the places of each key whose surroundings are similar.

    The rows come sorted by key and document; a group may span batches.
    """

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            key = batch.column("key").to_numpy()
            last = int(np.argmax(key == key[-1]))
            if last or (waiting and waiting[-1].column("key")[-1].as_py() != key[0]):
                yield from compared([*waiting, batch.slice(0, last)])
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield from compared(waiting)

    def compared(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        key, doc, place = (table.column(c).to_numpy() for c in ("key", "doc_id", "place"))
        tokens = np.frombuffer(b"".join(table.column("tokens").to_pylist()), np.uint16).reshape(-1, like.around)
        at = place >> 16
        for x, y, first, last in _joining(key, tokens, like):
            on = doc[x] != doc[y]
            x, y, first, last = x[on], y[on], first[on], last[on]
            if len(x):
                shift, start = at[x] - at[y], at[x] - like.before
                # what stands opposite can be shifted a little beyond the passage
                low = np.maximum(start + first - like.slack, np.maximum(shift, 0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (doc[x], doc[y], shift, low, start + last + like.slack - low)],
                    names=["doc_id", "other", "shift", "at", "more"],
                )

    return links


def _rows(lists: pa.Array) -> Iterator[np.ndarray]:
    """The lists of a column without nulls, as views of its values."""
    values, ends = lists.values.to_numpy(), lists.offsets.to_pylist()
    return (values[start:end] for start, end in zip(ends, ends[1:]))


def _alike(similarity: float):
    """A function that lists ``(first, end, similarity)`` of the passages of ``a`` that ``b`` holds."""
    # of two passages of TOKENS shingles, that share of their union
    enough = similarity * 2 * TOKENS / (1 + similarity)

    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(_rows(a), _rows(b)):
            # most shingles stand opposite each other; only the rest are looked for
            held = np.zeros(len(x), dtype=bool)
            size = min(len(x), len(y))
            np.equal(x[:size], y[:size], out=held[:size])
            rest = np.flatnonzero(~held)
            if len(rest):
                theirs = set(y.tolist())
                held[rest] = [token in theirs for token in x[rest].tolist()]
            shared = np.zeros(len(x) + 1, dtype=np.int64)
            np.cumsum(held, out=shared[1:])
            both = shared[TOKENS:] - shared[:-TOKENS]
            starts = np.flatnonzero(both >= enough - 1e-9)
            gaps = (np.flatnonzero(starts[1:] - starts[:-1] > TOKENS) + 1).tolist()
            found = []
            for low, high in zip([0, *gaps], [*gaps, len(starts)]) if len(starts) else ():
                run = starts[low:high]
                first, end = int(run[0]), int(run[-1]) + TOKENS
                # start and end with a shared shingle, as far as the passage stays long enough
                inside = np.flatnonzero(held[first:end])
                last = first + int(inside[-1]) + 1
                first = min(first + int(inside[0]), end - TOKENS)
                common = both[run]
                likeness = float((common / (2 * TOKENS - common)).sum() / len(run))
                found.append([first, max(last, first + TOKENS), likeness])
            out.append(found)
        return pa.array(out, pa.list_(pa.list_(pa.float64())))

    return alike


def _compared(piece: pa.RecordBatch) -> list:
    """For each text, the runs of shingles that its ranges cover, and these shingles on end.

    ``skipped`` counts the shingles before a run that no range covers.
    """
    runs, kept = [], []
    for text, ranges in zip(strings(piece, "text"), piece.column("ranges").to_pylist()):
        tokens = (shingles(text) >> np.uint64(32)).astype(np.uint32).view(np.int32)
        covered, found, end = [], [], 0
        skipped = 0
        for r in sorted(ranges, key=lambda r: r["first"]):
            if r["first"] > end or not found:
                skipped += r["first"] - end
                found.append({"first": r["first"], "skipped": skipped})
                end = r["first"]
            if r["end"] > end:
                covered.append(tokens[end : r["end"]])
                end = r["end"]
        runs.append(found)
        kept.append(np.concatenate(covered))
    return [runs, kept]


def _may_hold(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``ids``, and some others.

    A bitmap of hashed ids, one megabyte whatever their number, spares most
    other texts the shuffle of the join that follows.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(BITS)) + 1
    parts = (
        ids.groupBy(F.bitmap_bucket_number(place).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .collect()
    )
    bitmap = np.zeros((BITS >> 15, 1 << 12), dtype=np.uint8)
    for part, bits in parts:
        bitmap[part - 1] = np.frombuffer(bits, np.uint8)
    bitmap = bitmap.ravel()

    @F.pandas_udf("boolean")
    def may_hold(at: pd.Series) -> pd.Series:
        at = at.to_numpy() - 1
        return pd.Series((bitmap[at >> 3] >> (at & 7) & 1).astype(bool))

    return docs.where(may_hold(place))


def _similar(named: DataFrame, places: DataFrame, like: Match) -> DataFrame:
    """Links between places of one key whose surroundings differ, but hold similar passages."""
    per_doc = saved(places.groupBy("doc_id").agg(F.collect_list(F.struct("key", "place")).alias("places")))
    around = (
        _may_hold(named, per_doc).join(per_doc, "doc_id").dropDuplicates(["doc_id"])
        .mapInArrow(_surroundings(like), "key bigint, doc_id bigint, place bigint, tokens binary")
    )
    # the places of a very common phrase are dealt in blocks, and each two blocks meet in one group
    common = places.groupBy("key").count().where(F.col("count") > BLOCK)
    blocks = common.select("key", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    mine = F.pmod(F.xxhash64("doc_id", "place"), F.col("blocks"))
    meeting = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1),
        lambda other: F.xxhash64("key", F.least(mine, other), F.greatest(mine, other)),
    )
    return (
        around.join(F.broadcast(blocks), "key", "left")
        .withColumn("key", F.explode(F.when(F.col("blocks").isNull(), F.array("key")).otherwise(meeting)))
        .select("key", "doc_id", "place", "tokens")
        .repartition("key")
        .sortWithinPartitions("key", "doc_id", "place")
        .mapInArrow(_linked(like), "doc_id bigint, other bigint, shift bigint, at bigint, more bigint")
    )


def repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8
) -> DataFrame:
    """Passages that stand, alike or nearly so, in an earlier document.

    One row for each passage: ``doc_id``, ``first_word`` and ``last_word``
    (counted from 0), ``source_doc_id`` and ``source_first_word`` of the
    earlier passage, ``similarity``, the mean over all fifty-word passages within,
    and ``class_id``. A passage of many documents is not listed for each two of
    them; but any two with a similar passage are in one class, named by its
    smallest document id, which itself has no row.
    """
    named = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    like = match(similarity)
    found = saved(
        named.mapInArrow(_place_rows(like), "key bigint, around bigint, doc_id bigint, place bigint")
        .repartition("key")
        .sortWithinPartitions("key", "around", "doc_id", "place")
        .mapInArrow(_folded, "key bigint, doc_id bigint, place bigint, other bigint, other_place bigint")
    )
    at = F.shiftright("place", 16)
    far, near = F.shiftright("place", 8).bitwiseAND(255), F.col("place").bitwiseAND(255)
    copies = found.where("other is not null").select(
        "doc_id", "other", (at - F.shiftright("other_place", 16)).alias("shift"),
        (at - far).alias("at"), (far - near).alias("more"),
    )
    links = copies.union(_similar(named, found.where("other is null").select("key", "doc_id", "place"), like))
    pairs = saved(
        links.groupBy("doc_id", "other", "shift")
        .agg(F.min("at").alias("first"), (F.max(F.col("at") + F.col("more")) + TOKENS).alias("end"))
    )
    classes = components(pairs, "doc_id", "other").select(F.col("node").alias("doc_id"), F.col("root").alias("class_id"))
    ranges = saved(
        pairs.select("doc_id", "first", "end")
        .union(pairs.select("other", F.col("first") - F.col("shift"), F.col("end") - F.col("shift")))
        .distinct()
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct(F.greatest("first", F.lit(0)).alias("first"), "end")).alias("ranges"))
    )
    held = saved(
        add_columns(
            _may_hold(named, ranges).join(ranges, "doc_id").dropDuplicates(["doc_id"]),
            "text", "runs array<struct<first:bigint,skipped:bigint>>, tokens array<int>", lambda: _compared,
        ).select("doc_id", "runs", "tokens")
    )
    alike = F.arrow_udf(_alike(similarity), "array<array<double>>")
    place = lambda column: F.greatest(F.col(column), F.lit(0))

    def tokens(first: str, end: str) -> Column:
        """The shingles of a stretch, out of those that its document keeps."""
        skipped = F.array_max(F.transform("runs", lambda run: F.when(run["first"] <= place(first), run["skipped"])))
        start, size = place(first) - skipped + 1, F.col(end) - place(first)
        return F.slice("tokens", start.cast("int"), size.cast("int"))

    mine = (
        pairs.join(classes, "doc_id")
        .join(held, "doc_id")
        .withColumn("mine", tokens("first", "end"))
        .withColumns({"other_first": F.col("first") - F.col("shift"), "other_end": F.col("end") - F.col("shift")})
        .drop("runs", "tokens")
    )
    # both joins read the same shuffle of the stretches
    return (
        mine.alias("a")
        .join(held.alias("b"), F.col("other") == F.col("b.doc_id"))
        .withColumn("theirs", tokens("other_first", "other_end"))
        .withColumn("found", F.explode(alike("mine", "theirs")))
        .select(
            "a.doc_id",
            (place("first") + F.col("found")[0].cast("bigint")).alias("first_word"),
            (place("first") + F.col("found")[1].cast("bigint") + (SHINGLE - 2)).alias("last_word"),
            F.col("other").alias("source_doc_id"),
            (place("other_first") + F.col("found")[0].cast("bigint")).alias("source_first_word"),
            F.col("found")[2].alias("similarity"),
            "class_id",
        )
    )
