from __future__ import annotations

import random

from pyspark.sql import functions as F
from rows import ODD, frame

from reelhouse.llm import passages
from reelhouse.llm.passages import repeated_passages


def made_up(seed=1):
    """Texts of random words; some share a passage, changed a little in a few."""
    chance = random.Random(seed)
    words = lambda n: [f"w{chance.randrange(10**6)}" for _ in range(n)]
    shared, near = words(60), words(120)
    rows, holders, close = [], [], []
    for k in range(80):
        text = words(chance.randrange(20, 300))
        at = chance.randrange(len(text))
        if k % 4 == 0:
            text[at:at] = shared
            holders.append(k)
        elif k % 4 == 1:
            copy = list(near)
            for _ in range(k % 3):
                copy[chance.randrange(len(copy))] = "other"
            text[at:at] = copy
            close.append(k)
        elif k % 4 == 2:
            text[at:at] = shared[:30]
        rows.append((k, " ".join(text)))
    return rows, holders, close, shared


def test_finds_shared_passages_and_nothing_else(spark):
    rows, holders, close, shared = made_up()
    found = repeated_passages(frame(spark, rows + [(1000 + k, t) for k, t in enumerate(ODD)], 5)).collect()
    assert {r.doc_id for r in found} == {*holders[1:], *close[1:]}
    assert all(r.source_doc_id < r.doc_id and r.similarity >= 0.8 for r in found)
    texts = dict(rows)
    for r in found:
        if r.doc_id in holders:
            passage = texts[r.doc_id].split()[r.first_word : r.last_word + 1]
            # similar passages may reach a little beyond the shared words
            assert len(passage) >= 50 and len(set(passage) & set(shared)) >= 45


def test_copies_link_once_and_empty_table(spark):
    text = " ".join(f"w{k}" for k in range(5000))
    found = repeated_passages(frame(spark, [(k, text) for k in range(40)] + [(3, text), (None, text)])).collect()
    assert {r.doc_id for r in found} == set(range(1, 40))
    assert {(r.first_word, r.last_word, r.similarity) for r in found} == {(0, 4999, 1.0)}
    assert len(found) <= 2 * 39
    assert repeated_passages(frame(spark, [])).count() == 0
    assert repeated_passages(frame(spark, [(1, text)]).withColumn("key", F.lit("x"))).count() == 0


def alike_passages(a: list[str], b: list[str]) -> bool:
    """Whether any fifty words of ``a`` and of ``b`` share 80 % of their five-word shingles."""
    x, y = ([tuple(words[k : k + 5]) for k in range(len(words) - 4)] for words in (a, b))
    if len(set(x) & set(y)) < 41:  # fewer can't make up 80 % of two passages of 46
        return False
    passages = lambda s: [set(s[k : k + 46]) for k in range(len(s) - 45)]
    theirs = passages(y)
    return any(len(p & q) >= 0.8 * len(p | q) for p in passages(x) for q in theirs)


def test_recall_where_families_of_passages_share_a_phrase(spark):
    chance = random.Random(5)
    words = lambda n: [f"w{chance.randrange(10**6)}" for _ in range(n)]
    phrase, texts = words(25), []
    for _ in range(60):
        family = words(20) + phrase + words(25)
        for _ in range(4):
            copy = list(family)
            copy[chance.randrange(70)] = "other"
            texts.append(words(15) + copy + words(15))
    texts += [words(100) for _ in range(40)]
    expected = {k for k, text in enumerate(texts) if any(alike_passages(text, other) for other in texts[:k])}
    found = {r.doc_id for r in repeated_passages(frame(spark, [(k, " ".join(t)) for k, t in enumerate(texts)])).collect()}
    assert len(expected) > 150
    assert len(found & expected) >= 0.9 * len(expected)
    assert all(k % 4 for k in found)

def class_of(pairs):
    """The smallest number that chains of ``pairs`` join to each number."""
    up = {}

    def top(x):
        while up.setdefault(x, x) != x:
            x = up[x]
        return x

    for a, b in pairs:
        a, b = top(a), top(b)
        up[max(a, b)] = min(a, b)
    return top


def test_joins_all_similar_passages_around_a_common_phrase(spark):
    chance = random.Random(8)
    words = lambda n: [f"w{chance.randrange(10**6)}" for _ in range(n)]
    phrase, texts = words(32), []
    for k in range(90):
        before, after = words(12), words(12)
        for _ in range(3):
            copy = before + phrase + after
            at = chance.randrange(len(copy))
            # one word changed, added or left out
            copy[at : at + (k % 3 != 1)] = words(int(k % 3 != 2))
            texts.append(words(chance.randrange(9)) + copy + words(chance.randrange(9)))
    chance.shuffle(texts)
    similar = [(k, j) for k, text in enumerate(texts) for j in range(k) if alike_passages(text, texts[j])]
    found = repeated_passages(frame(spark, [(k, " ".join(t)) for k, t in enumerate(texts)])).collect()
    assert len(similar) > 100
    joined, expected = class_of((r.doc_id, r.source_doc_id) for r in found), class_of(similar)
    assert [pair for pair in similar if joined(pair[0]) != joined(pair[1])] == []
    assert {k for k, _ in similar} <= {r.doc_id for r in found}
    assert all(r.class_id == expected(r.doc_id) for r in found)


def test_phrases_of_many_documents_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK", 8)
    chance = random.Random(9)
    words = lambda n: [f"w{chance.randrange(10**6)}" for _ in range(n)]
    phrase, texts = words(30), []
    for _ in range(20):
        family = words(14) + phrase + words(14)
        texts += [words(5) + family + words(5) for _ in range(2)]
    found = repeated_passages(frame(spark, [(k, " ".join(t)) for k, t in enumerate(texts)])).collect()
    assert {(r.doc_id, r.class_id) for r in found} == {(k, k - 1) for k in range(1, 40, 2)}


def test_words_that_repeat_on_end_link_few_times(spark):
    chance = random.Random(10)
    words = lambda n: [f"w{chance.randrange(10**6)}" for _ in range(n)]
    texts = [words(30) + ["so", "on"] * 60 + words(30) for _ in range(20)]
    found = repeated_passages(frame(spark, [(k, " ".join(t)) for k, t in enumerate(texts)])).collect()
    assert {(r.doc_id, r.class_id) for r in found} == {(k, 0) for k in range(1, 20)}
    assert len(found) <= 4 * 19
