from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from rows import ODD
from pyspark.sql import functions as F

from reelhouse.llm.filter_audit import document_failures, interactions
from reelhouse.llm.term_matrix import term_matrix, word_counts

SPACE = re.compile("[^\x20\x09-\x0d]+")


def made_up(seed=3):
    """``(doc_id, text, source)`` with copies, long, shouting and repetitive texts, and odd ones."""
    chance = random.Random(seed)
    texts = [*ODD, "\x1cone\x1c two\x85 three", "A" * 40]
    for _ in range(120):
        kind = chance.random()
        if kind < 0.35:
            texts.append(chance.choice(texts))
            continue
        words = [f"w{chance.randrange(10 ** chance.choice((1, 4)))}" for _ in range(chance.choice((20, 199, 200, 300)))]
        if chance.random() < 0.3:
            words = [w.upper() for w in words]
        if chance.random() < 0.3:
            words.append("#$")
        texts.append(chance.choice((" ", "\n", "\t ")).join(words))
    chance.shuffle(texts)
    return [(3 * k, t, chance.choice(("web", "book", "", None))) for k, t in enumerate(texts)]


def expected(rows, labels):
    """The audit by applying the filters to every document in every order."""
    lowest: dict = {}
    for i, t, _ in rows:
        lowest[t or ""] = min(i, lowest.get(t or "", i))
    fails = {}
    for i, t, _ in rows:
        t = t or ""
        words = SPACE.findall(t)
        fails[i] = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t), "D": bool(re.search("[#$%&*|]", t)), "E": lowest[t] < i,
        }
    out, in_all = {}, Counter()
    for part in {s or "" for *_, s in rows}:
        for order in map("".join, permutations("ABCDE")):
            left = [i for i, _, s in rows if (s or "") == part]
            gone = []
            for step, f in enumerate(order, 1):
                hit = [i for i in left if fails[i][f]]
                out[part, order, step] = [
                    len(left) - len(hit), len(hit), sum(fails[i][f] for i in gone),
                    sum(fails[i][f] and sum(fails[i].values()) == 1 for i in left + gone),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in hit), sum(labels.get(i, (0, 0))[1] == 1 for i in hit),
                ]
                in_all[part, f] += len(hit)
                gone += hit
                left = [i for i in left if i not in set(hit)]
    return {(p, o, s, *x, in_all[p, o[s - 1]]) for (p, o, s), x in out.items()}


def frames(spark, rows, labels):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(3)
    return docs, spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id bigint, quality int, toxic int")


def test_counts_equal_applying_the_filters_in_every_order(spark):
    rows = made_up()
    labels = {i: (i % 2, int(i % 5 == 0)) for i, *_ in rows if i % 4} | {10**6: (1, 1)}
    docs, marks = frames(spark, rows, labels)
    found = interactions(document_failures(docs.withColumn("n", F.lit("x")), marks)).collect()
    assert len(found) == 600 * 3
    assert {tuple(r) for r in found} == expected(rows, labels)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(1, "same", "a"), (1, "same", "a"), (2, "same", "b"), (None, "same", "a"), (None, None, None)]
    docs, marks = frames(spark, rows, {})
    found = document_failures(docs, marks).collect()
    # fewer than 200 words (1), and a copy of a document with a smaller id (16)
    assert {(r.part, r.failed, r.n) for r in found} == {("a", 1, 3), ("b", 17, 1), ("", 1, 1)}
    assert interactions(document_failures(*frames(spark, [], {}))).count() == 0


def test_matrix_numbers_each_word_once(spark):
    rows = made_up(8)
    docs, _ = frames(spark, rows, {})
    matrix = term_matrix(docs.drop("source").withColumn("terms", F.lit(1)).repartition(7)).cache()
    cells = {}
    for shard in matrix.collect():
        for k, doc in enumerate(shard.docs):
            a, b = shard.ends[k], shard.ends[k + 1]
            cells[doc.doc_id] = dict(zip(shard.terms[a:b], shard.counts[a:b]))
    number: dict[int, set] = {}
    for i, t, _ in rows:
        count = Counter(SPACE.findall(t or ""))
        assert sorted(count.values()) == sorted(cells[i].values())
        for term in cells[i]:
            number[term] = number.get(term, set(count)) & set(count)
    # words that always stand together cannot be told apart here, but no number may stand for none
    assert all(number.values())
    assert len(number) == len({w for _, t, _ in rows for w in SPACE.findall(t or "")})
    totals = {r.doc.doc_id: (r.n_words, r.n_distinct) for r in word_counts(matrix).collect()}
    assert totals == {i: (sum(c.values()), len(c)) for i, c in cells.items()}
