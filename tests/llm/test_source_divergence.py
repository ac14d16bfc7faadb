from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from rows import ODD
from pyspark.sql import functions as F

from reelhouse.llm import source_divergence
from reelhouse.llm.source_divergence import Quadtree, divergence, shares

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def expected(rows, min_docs, top):
    """Every pair of sources compared word by word."""
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = Counter(TERM.findall((text or "").translate(ASCII_LOWER)))
        counts[lang or "", source or ""] += found
        holders[lang or ""].update(found.keys())
    out = set()
    for lang in holders:
        kept = sorted((w for w, n in holders[lang].items() if n >= min_docs), key=str.encode)
        groups = {s: Counter({w: c[w] for w in kept}) for (l, s), c in counts.items() if l == lang}
        whole = sum(groups.values(), Counter())

        def p(of):
            total = sum(of.values()) + 5 * len(kept)
            return {w: 1 + 10**9 * (of[w] + 5) // total for w in kept}

        part = {s: p(c) for s, c in groups.items()}
        q = p(whole)
        for s in groups:
            pairs = [(-sum(abs(part[s][w] - part[o][w]) for w in kept), o) for o in groups if o != s]
            terms = [(q[w] - part[s][w], w) for w in kept if groups[s][w] and part[s][w] > q[w]]
            for name, found, last in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (x[0], x[1].encode()))[:last]
                out |= {(lang, s, name, item, -value, k) for k, (value, item) in enumerate(ranked, 1)}
    return out


def made_up(seed=2, n=400):
    chance = random.Random(seed)
    rows = []
    for k in range(n):
        lang, source = chance.choice(("en", "fr", "", None)), chance.choice(("a", "b", "c é", "C", None, "rare")[: 5 + (k % 50 == 0)])
        words = [f"{chance.choice(('Wé', 'x', source or 'n'))}{chr(97 + int(chance.paretovariate(0.5)) % 26)}" for _ in range(chance.randrange(40))]
        rows.append((lang, source, " ".join(words)))
    rows += [("odd", f"s{k % 3}", t) for k, t in enumerate(ODD)] + [("one", "only", "a b c")] * 3 + [("bare", "x", None), ("bare", "y", "")]
    return rows


def test_equals_comparing_every_word(spark, monkeypatch):
    rows = made_up()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int").repartition(4)
    for cells in (1 << 17, 40):
        monkeypatch.setattr(source_divergence, "TILE_CELLS", cells)
        found = [tuple(r) for r in divergence(docs, min_docs=3, top_words=5).collect()]
        assert len(found) == len(set(found))
        assert set(found) == expected(rows, 3, 5)
    assert divergence(docs.limit(0)).count() == 0


def test_tree_visits_each_cell_of_each_pair_once(monkeypatch):
    monkeypatch.setattr(source_divergence, "FRONT", 8)
    numbers = np.random.default_rng(1)
    for rows, columns in ((1, 9), (13, 5), (40, 70)):
        held = numbers.random((rows, columns)) < 0.2
        held[0, 0] = True
        row, column = np.nonzero(held)
        visited = Counter()
        for one, two, a, b in Quadtree(row, column).pairs(rows):
            for i, j, x, y in zip(one, two, a, b):
                assert (x < 0 or row[x] == i) and (y < 0 or row[y] == j)
                visited[int(i), int(j), int(column[max(x, y)] if min(x, y) < 0 else column[x])] += 1
        wanted = {(i, j, c) for i in range(rows) for j in range(i + 1, rows) for c in range(columns) if held[i, c] or held[j, c]}
        assert visited == Counter(wanted)


def test_shares_of_huge_counts_are_exact(spark):
    counts = [0, 7, 10**12, 10**14]
    total = sum(counts) + 5 * len(counts)
    whole = [1 + 10**9 * (c + 5) // total for c in counts]
    assert shares(np.array(counts), np.int64(total)).tolist() == whole
    found = spark.createDataFrame([(c,) for c in counts], "n bigint").select(
        source_divergence.share(F.col("n"), F.lit(sum(counts)), F.lit(len(counts)))
    )
    assert [r[0] for r in found.collect()] == whole
