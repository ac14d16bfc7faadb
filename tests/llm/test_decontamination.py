from __future__ import annotations

import random
import re

import pytest

from reelhouse.llm.decontamination import cut, decontaminate, find_items, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items, window):
    """Every window of every item looked for at every word."""
    words, hit, ids = plain_words(text), set(), set()
    for item, t in items:
        own = plain_words(t)
        size = min(window, len(own))
        for k in range(len(own) - size + 1) if own else ():
            for i in range(len(words) - size + 1):
                if words[i : i + size] == own[k : k + size]:
                    hit |= set(range(i, i + size))
                    ids.add(item)
    return len(words), hit, sorted(x for x in ids if x is not None)


def made_up(seed, n=60):
    chance = random.Random(seed)
    text = lambda size: " ".join(chance.choice(["ab", "Ba", "c", "é", "7"]) for _ in range(size))
    items = [(str(k), text(chance.randrange(0, 14))) for k in range(25)] + [(None, "ab ab c é"), ("3", None), ("4", "?!")]
    docs = [(k, text(chance.randrange(0, 80)) + chance.choice(["", "!\n "]) + items[k % 25][1]) for k in range(n)]
    return [*docs, (900, None), (901, ""), (902, "...")], items


@pytest.mark.parametrize("block_chars", [2_000_000, 60])
def test_matches_looking_everywhere(spark, block_chars):
    docs, items = made_up(1)
    found = find_items(
        spark.createDataFrame(docs, "doc_id bigint, text string"),
        spark.createDataFrame([*items, items[0]], "item_id string, text string"),
        window=5,
        block_chars=block_chars,
    ).collect()
    assert len(found) == len(docs)
    texts = dict(docs)
    for r in found:
        hit = {i for a, b in r.hits for i in range(a, b + 1)}
        assert (r.n_words, hit, r["items"]) == expected(texts[r.doc_id], items, 5)


def test_cut_leaves_the_rest_of_the_text():
    text = "One, two; thrée four-five. Six\n"
    assert words_of(text) == [w.encode() for w in plain_words(text)]
    assert cut(text, [[1, 2], [5, 5]]) == "One,  four-five. \n"
    assert cut("ab abc ab c", [[2, 2]]) == "ab abc  c"


def test_decontaminate_cuts_passages_and_drops_mostly_copied_documents(spark):
    item = "the quick brown fox jumps over the lazy dog again and again"
    clean = "nothing of the kind stands in this one at all"
    docs = spark.createDataFrame(
        [(1, clean, 1), (2, f"{clean} {clean} {item.upper()}! {clean}", 2), (3, item, 3), (4, None, 4)],
        "doc_id bigint, text string, hits int",
    )
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    found = {r.doc_id: (r.text, r.hits) for r in decontaminate(docs, items).collect()}
    assert found == {1: (clean, 1), 2: (f"{clean} {clean} ! {clean}", 2), 4: (None, 4)}
    assert decontaminate(docs, items.where("false")).count() == 4
    assert decontaminate(docs.where("false"), items).count() == 0
