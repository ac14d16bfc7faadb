"""Benchmark decontamination with a generalised suffix automaton.

The words of all test items go into one suffix automaton. Each document's
words stream through it once; the automaton tells at every word how many of
the last words occur together in some item. Where that length reaches the
window, the words are test material: they are reported, or cut out.

Words are runs of ASCII letters (case folded), digits and non-ASCII
characters. A window is ``window`` consecutive words of an item; an item with
fewer words is one window, an item without words has none.

Null and empty texts have no words and no hits. Items without an id count by
their text alone: they mark words but are not listed. Repeated item rows
count once. Without items nothing is hit.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.texts import add_columns, once_per_worker, saved

#: Lower-cases A-Z and blanks everything that is no word character. All bytes
#: of non-ASCII characters are at least 0x80, so bytes serve as well as text.
FOLD = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


class ItemAutomaton:
    """Suffix automaton over the word sequences of ``(item id, text)`` pairs."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int) -> None:
        self.window = window
        self.moves: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        sequences = [(item, words) for item, text in items if (words := words_of(text))]
        for _, words in sequences:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.full: dict[int, set[str | None]] = {}
        self.short: dict[int, set[tuple[int, str | None]]] = {}
        for item, words in sequences:
            state = 0
            for n, word in enumerate(words, 1):
                state = self.moves[state][word]
                if n >= window:
                    self.full.setdefault(self.holder(state), set()).add(item)
            if len(words) < window:
                self.short.setdefault(state, set()).add((len(words), item))
        # the nearest state on the way to the root at which a short item ends
        self.ends = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.ends[state] = state if state in self.short else self.ends[self.link[state]]

    def _new(self, length: int, moves: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.moves.append(moves)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for the strings through ``state`` alone, cut off ``target``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, dict(self.moves[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if (known := self.moves[last].get(word)) is not None:
            return self._split(last, word, known)
        new = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.moves[last][word])
        return new

    def holder(self, state: int) -> int:
        """The suffix state of ``state`` that holds its last ``window`` words."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def hits(self, words: list[bytes]) -> tuple[list[list[int]], set[str | None]]:
        """Disjoint ascending (first, last) word ranges that items cover, and the items."""
        moves, link, length, ends, window = self.moves, self.link, self.length, self.ends, self.window
        spans: list[list[int]] = []
        items: set[str | None] = set()
        state = matched = 0
        for i, word in enumerate(words):
            to = moves[state].get(word)
            if to is None:
                while state and to is None:
                    state = link[state]
                    to = moves[state].get(word)
                if to is None:
                    matched = 0
                    continue
                matched = length[state]
            state = to
            matched += 1
            longest = 0
            if matched >= window:
                longest = matched
                items |= self.full[self.holder(state)]
            end = ends[state]
            while end:
                for n, item in self.short[end]:
                    if n <= matched:
                        longest = max(longest, n)
                        items.add(item)
                end = ends[link[end]]
            if longest:
                first = i - longest + 1
                while spans and spans[-1][1] >= first - 1:
                    first = min(first, spans.pop()[0])
                spans.append([first, i])
        return spans, items


def cut(text: str, spans: list[list[int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    data = text.encode("utf-8", "surrogatepass")
    folded = data.translate(FOLD)
    kept, done, at, word = [], 0, 0, 0
    found = folded.split()
    for first, last in spans:
        while word < first:
            at = folded.index(found[word], at) + len(found[word])
            word += 1
        begin = folded.index(found[word], at)
        while word <= last:
            at = folded.index(found[word], at) + len(found[word])
            word += 1
        kept.append(data[done:begin])
        done = at
    return b"".join([*kept, data[done:]]).decode("utf-8", "surrogatepass")


def blocks_of(items: DataFrame, item_id: str, text: str, block_chars: int) -> Iterator[list[tuple]]:
    """The items in blocks of bounded size, one block in the driver's memory at a time."""
    block, size = [], 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text)).distinct().toLocalIterator():
        if block and size + len(row[1] or "") > block_chars:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1] or "")
    yield block


def find_items(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Add ``n_words``, ``hits`` (word ranges) and ``items`` (ids) to each document.

    Every executor holds one automaton over at most ``block_chars`` characters
    of items (or one longer item). Larger item sets are taken block by block,
    each with its own pass over the documents.
    """
    results = "n_words bigint, hits array<array<int>>, items array<string>"
    for k, block in enumerate(blocks_of(items, item_id, item_text, block_chars)):
        shared, key = docs.sparkSession.sparkContext.broadcast(block), uuid.uuid4().hex

        def start(shared=shared, key=key, again=k > 0):
            automaton = once_per_worker(key, lambda: ItemAutomaton(shared.value, window))

            def compute(piece: pa.RecordBatch) -> list:
                n_words, hits, found = [], [], []
                for t in piece.column(text).to_pylist():
                    words = words_of(t)
                    spans, ids = automaton.hits(words)
                    n_words.append(len(words))
                    hits.append(spans)
                    found.append(sorted(x for x in ids if x is not None))
                if again:
                    hits = [merged(a + b) for a, b in zip(piece.column("_hits").to_pylist(), hits)]
                    found = [sorted({*a, *b}) for a, b in zip(piece.column("_items").to_pylist(), found)]
                return [n_words, hits, found]

            return compute

        if k:
            docs = saved(docs.withColumnsRenamed({"hits": "_hits", "items": "_items"}))
        docs = add_columns(docs, text, results, start)
        if k:
            docs = docs.drop("_hits", "_items")
    return docs


def merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    max_coverage: float = 0.5,
    **options,
) -> DataFrame:
    """The documents without test material.

    Hit words are cut out of the text. A document of which more than
    ``max_coverage`` of the words are hit goes as a whole. Documents without a
    hit stay as they are.
    """
    columns = docs.columns
    own = docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text"))
    found = find_items(own, items, "_text", **options)

    def start():
        def compute(piece: pa.RecordBatch) -> list:
            rows = zip(piece.column("_text").to_pylist(), piece.column("hits").to_pylist())
            return [[cut(t, spans) if spans else t for t, spans in rows]]

        return compute

    n_hit = F.aggregate("hits", F.lit(0), lambda n, x: n + x[1] - x[0] + 1)
    kept = add_columns(found.where(n_hit <= F.col("n_words") * F.lit(max_coverage)), "_text", "_cut string", start)
    return kept.select(*[F.col("_cut").alias(c) if c == text else F.col("_row")[c].alias(c) for c in columns])
