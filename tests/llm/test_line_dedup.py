from __future__ import annotations

from collections import defaultdict

import pytest
from rows import documents, frame

from reelhouse.llm.line_dedup import keep_bitmaps, with_kept_text

SPACE = " \t\n\x0b\x0c\r"


def expected(rows, min_chars=40, min_docs=5):
    """Every line compared with every document's lines."""
    fold = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[fold(line)].add(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        gone = [
            len(k := fold(x)) >= min_chars and len(holders[k]) >= min_docs and max(holders[k]) != doc for x in lines
        ]
        out[doc] = len(lines), sum(gone), "\n".join(x for x, g in zip(lines, gone) if not g)
    return out


@pytest.mark.parametrize("partitions", [None, 1, 23])
def test_matches_comparing_all_lines(spark, partitions):
    rows = documents(200)
    # one line in nearly every document fills several partitions
    rows = [(d, t if t is None or d % 5 == 0 else t + "\n  A line that is held by most of these documents ") for d, t in rows]
    docs = frame(spark, rows)
    found = with_kept_text(docs, keep_bitmaps(docs, partitions=partitions)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text or "") for r in found} == expected(rows)


def test_length_counts_characters_and_folds_ascii_only(spark):
    long, short, upper = "é" * 40, "é" * 39, "É" * 40
    rows = [(k, f"{t}\nown {k}") for k, t in enumerate([long] * 5 + [short] * 5 + [upper] * 4)]
    docs = frame(spark, rows)
    assert {r.doc_id for r in keep_bitmaps(docs).collect()} == {0, 1, 2, 3}


def test_empty_table_and_clashing_columns(spark):
    docs = frame(spark, [])
    assert with_kept_text(docs, keep_bitmaps(docs)).count() == 0
    line = "x" * 50
    docs = spark.createDataFrame(
        [(k, line, "a", k) for k in range(6)] + [(None, line, "b", 9)], "doc_id bigint, text string, keep string, line int"
    )
    found = with_kept_text(docs, keep_bitmaps(docs)).collect()
    assert sorted((r.doc_id is None, r.n_dropped, r.keep) for r in found) == [
        (False, 0, "a"), *[(False, 1, "a")] * 5, (True, 0, "b"),
    ]


def test_rows_of_one_document_lose_their_own_lines(spark):
    line, other = "x" * 50, "y" * 50
    rows = [(k, f"{line}\n{other}") for k in range(5, 10)] + [(1, f"first\n{line}"), (1, f"{other}\nlast\nend"), (1, f"first\n{line}")]
    docs = frame(spark, rows)
    found = with_kept_text(docs, keep_bitmaps(docs)).where("doc_id = 1").collect()
    assert sorted((r.kept_text, r.n_dropped) for r in found) == [("first", 1), ("first", 1), ("last\nend", 1)]
