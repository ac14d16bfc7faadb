"""Operators that add columns to each text: fingerprints, tokens, language, personal data, page text."""

from __future__ import annotations

import itertools
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import ODD, documents, frame
from tokenizers import Tokenizer

from reelhouse.llm import bpe, html_text, language, order_minhash, personal_data
from reelhouse.llm.chains import BLOCK, best_path, chain_probabilities


def test_tokens_match_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    chance = random.Random(1)
    letters = "aabbcdeét'sre  \n\x1c\x85 İΣσς漢字1２½²^#!éÅ ﷺ😀‍"
    odd = ["".join(chance.choice(letters) for _ in range(chance.randrange(60))) for _ in range(300)]
    odd += ["a<|endoftext|>b", "<|startoftext|><|endoftext|> x", "</w> a</w>", "a" * 5000, "'S 'LL it's"]
    rows = documents(60) + [(10_000 + k, t) for k, t in enumerate(odd)]
    texts = dict(rows)
    for r in bpe.with_tokens(frame(spark, rows).withColumn("ids", F.lit(1)), vocabulary=path).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, library.decode(ids, skip_special_tokens=False))
    assert bpe.with_tokens(frame(spark, [])).count() == 0


def test_forward_backward_and_best_path_match_all_paths():
    numbers = np.random.default_rng(0)
    moves, potentials = numbers.random((3, 3)), numbers.random((6, 3))
    total, best = np.zeros((6, 3)), (0.0, ())
    for path in itertools.product(range(3), repeat=6):
        inner = np.prod([potentials[i, k] for i, k in enumerate(path)]) * np.prod([moves[a, b] for a, b in zip(path, path[1:])])
        best = max(best, (inner, path))
        for i, k in enumerate(path):
            total[i, k] += inner * moves[:, path[0]].sum()
    shares = chain_probabilities(moves, potentials, np.array([6]))
    assert np.allclose(shares, total / total.sum(axis=1, keepdims=True))
    assert tuple(best_path(np.log(moves), np.log(potentials))) == best[1]
    long = numbers.random((5 * BLOCK, 3))
    parts = chain_probabilities(moves, long, np.array([3 * BLOCK + 7, 2 * BLOCK - 7]))
    assert np.allclose(parts[: 3 * BLOCK + 7], chain_probabilities(moves, long[: 3 * BLOCK + 7], np.array([3 * BLOCK + 7])))


def test_language_on_held_out_and_mixed_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~held))
    found = language.with_language(docs.where(held & F.col("lang").isNotNull()), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    by_language = {r.lang: r.text for r in docs.where(held & (F.length("text") > 400)).collect()}
    one, two = sorted(by_language)[:2]
    mixed = " ".join(by_language[one].split()[:30] + by_language[two].split()[:30])
    words = [lang for _, lang in language.word_languages(model, mixed)]
    assert words[:20].count(one) >= 17 and words[-20:].count(two) >= 17
    odd = language.with_language(frame(spark, [(k, t) for k, t in enumerate(ODD)]), model).collect()
    assert {r.lang_pred == "und" for r in odd if not any(map(str.isalpha, r.text or ""))} == {True}
    assert all(0 <= r.score <= 1 for r in odd)
    assert language.train(docs.where("false")) is None
    assert language.with_language(docs.where("false"), None).count() == 0


def test_order_minhash_follows_edits_and_order(spark):
    text = documents(50)[-1][1]
    half = len(text) // 2
    rows = [("same", text), ("edited", text[:900] + text[920:]), ("turned", text[half:] + text[:half]), ("other", text[::-1])]
    table = spark.createDataFrame([(n, text, t) for n, t in rows] + [("none", None, "")], "name string, a string, b string")
    marked = order_minhash.with_fingerprints(table, x="a", y="b")
    near = {r.name: r.n for r in marked.select("name", order_minhash.likeness("x", "y").alias("n")).collect()}
    assert near["same"] == near["none"] == 1.0
    assert near["edited"] > 0.8 > near["turned"] > near["other"] == 0.0


# made-up personal data
PERSONAL = "Mail a.b@ex-a.org, c@d@e.com or x@y; 10.2.3.255 1.2.3.256; 4111 1111 1111 1111 or 4111111111111112; +49 (30) 123-4567 8."


def test_patterns_of_personal_data():
    found = [(personal_data.KINDS[k], PERSONAL[a:b]) for k, a, b in personal_data.patterns(PERSONAL)]
    assert found == [
        ("email", "a.b@ex-a.org"), ("email", "d@e.com"), ("ip", "10.2.3.255"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 123-4567 8"),
    ]
    assert personal_data.patterns("a" * 200_000 + "1" * 200_000) == []


def test_cards_side_by_side():
    # made-up card numbers
    row = "pay 4111 1111 1111 1111 5500-0000-0000-0004 4111111111111111 now"
    base, spans = personal_data.spans_of(row, [])
    assert not base and [row[a:b] for _, a, b in spans] == ["4111 1111 1111 1111", "5500-0000-0000-0004", "4111111111111111"]
    assert personal_data.cards_in_rows("4111111111111112 4111111111111111") == [(2, 17, 33)]
    assert personal_data.cards_in_rows("4111 1111 1111 1111 5500 0000 0000 0005 " + "12 " * 5000) == []


def test_phone_before_an_address():
    # made-up phone number and address
    text = "call +1 (826) 555-0181 190.137.223.204 now"
    assert [text[a:b] for _, a, b in personal_data.spans_of(text, [])[1]] == ["190.137.223.204", "+1 (826) 555-0181"]


def test_network_parts_neighbours(monkeypatch):
    # phone begins, goes on, begins again and goes on
    path = np.eye(9)[[7, 8, 7, 8] + [0] * (personal_data.WINDOW - 4)]
    monkeypatch.setattr(personal_data, "scores", lambda network, rows: np.stack([path] * len(rows)))
    nothing = np.zeros((9, 9))
    network = personal_data.Network((nothing, nothing), (nothing, nothing), nothing, nothing)
    assert personal_data.read_texts(network, ["1234"]) == [[(3, 0, 2), (3, 2, 4)]]


def test_network_adds_other_spellings_and_keeps_the_patterns(spark):
    chance = random.Random(2)
    digits = lambda n: "".join(chance.choice("0123456789") for _ in range(n))
    # made-up contexts and numbers
    def example():
        data = f"+{chance.randrange(1, 99)} ({digits(3)}) {digits(3)}-{digits(4)}"
        text = f"some words here {data} and more of them"
        return text, personal_data.patterns(text)
    network = personal_data.fit([example() for _ in range(200)] + [("in the year 1984 there were 12 of them", [])] * 50, steps=60)
    rows = [(k, t) for k, t in enumerate([*ODD, PERSONAL, "some words here 0044 (123) 456-7890 and more of them"])]
    found = personal_data.with_personal_data(frame(spark, rows), network).orderBy("doc_id").collect()
    assert len(found[-1].spans) == 1 and not found[-1].base
    assert all(s in r.spans for r in found for s in r.base) and len(found[-2].base) == 5
    assert not any(r.spans for r in found[: len(ODD)])


PAGE = """<html><head><title>No</title><script>var a = "</p>";</script></head><body><nav><a href=x>Menu</a></nav>
<div class="box">Site &copy; note</div><div class="user-comments">no</div>{}<footer>no</footer>"""


@pytest.mark.parametrize("page, text", [
    (PAGE.format("<article><h1>One</h1><p>t<b>w</b>o  &amp;\n3<br>four<p>five<aside>no</aside></article>"), "One tw o & 3 four five".replace("tw o", "two")),
    ("<p>a<!-- b -->c<p>d", "ac d"), ("plain &lt;text", "plain <text"), ("<article>cut <b", "cut"), ("", ""),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("page, text", [
    ("<body class='single right-sidebar'><p>kept</p><div class=sidebar>no</div>", "kept"),
    ("<article class='post comments-open'>kept<div class=comments><article>no, however long</article></div></article>", "kept"),
    ("<p>x</p><div class=has-sidebar><article>kept text</article><div class=sidebar>no</div></div>", "kept text"),
    ("<main>x<div class=has-sidebar><article>kept text</article></div></main>", "kept text"),
    ("<main>Kept, most of the text<article>a card</article></main>", "Kept, most of the text a card"),
    ("<form id=page><h1>Kept</h1><p>text</p><nav>no</nav></form>", "Kept text"),
    ("<article>kept</article><div class=related-posts><article>no, however long</article></div>", "kept"),
    ("<div>kept, with no mark</div><ol class=comments><li class=comment><article>no</article></ol>", "kept, with no mark"),
])
def test_layout_names_never_cost_the_article(page, text):
    assert html_text.main_text(page) == text


def test_site_templates_go_only_where_a_host_repeats_them(spark):
    plain = "<body><div><p>Welcome to the site</p></div><p>Text {}</p><article-note>x</article-note></body>"
    rows = [(k, "http://a.org/x", plain.format(k)) for k in range(25)] + [(99, "http://b.org/", plain.format(99)), (100, None, None)]
    rows += [(200 + k, "http://c.org/", "<article><p>Quoted often</p></article>") for k in range(25)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in html_text.with_main_text(pages.withColumn("template", F.lit(1))).collect()}
    assert found[3] == "Text 3" and found[99] == "Welcome to the site Text 99 x" and found[100] == ""
    assert found[210] == "Quoted often" and len(found) == len(rows)
    assert html_text.with_main_text(pages.where("false")).count() == 0


def test_small_sites_have_templates_and_copies_of_a_page_keep_their_text(spark):
    page = "<body><div>Menu of the site</div><p>Text {}</p>"
    rows = [(k, "http://small.org/", page.format(k)) for k in range(4)]
    rows += [(10 + k, "http://copies.org/", page.format("again")) for k in range(4)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in html_text.with_main_text(pages).collect()}
    assert found == {**{k: f"Text {k}" for k in range(4)}, **{10 + k: "Menu of the site Text again" for k in range(4)}}


def test_boxes_that_a_site_repeats_within_its_articles_go(spark):
    page = "<main><div class=crumb>Home</div><article><p>Text {0} of a page</p><p>Quoted</p><div class=box>Join our list</div></article></main>"
    pages = spark.createDataFrame([(k, "http://a.org/", page.format(k)) for k in range(5)], "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in html_text.with_main_text(pages).collect()}
    assert found == {k: f"Text {k} of a page Quoted" for k in range(5)}


def test_versions_of_a_page_keep_their_text_and_lose_the_menu(spark):
    report = "".join(f"<p>Paragraph {k} of a long report that three versions of this page share word for word.</p>" for k in range(6))
    page = "<body><div class=top><a>Home</a><a>News</a></div><div>" + report + "<p>Version {}</p></div>"
    own = "<body><div class=top><a>Home</a><a>News</a></div><p>Something else entirely {}</p>"
    rows = [(k, "http://a.org/", page.format(k)) for k in range(3)] + [(k, "http://a.org/", own.format(k)) for k in range(3, 15)]
    rows += [(20 + k, "http://b.org/", page.format(k)) for k in range(3)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in html_text.with_main_text(pages).collect()}
    for k in (0, 1, 2, 20, 21, 22):
        assert found[k].startswith("Paragraph 0") and found[k].endswith(f"word. Version {k % 20}")
    assert found[5] == "Something else entirely 5"


def test_many_addresses_in_one_text_take_time_in_proportion():
    # made-up addresses
    text = " ".join(f"a{k}@mail.org" for k in range(100_000)) + " 0000000001.2.3.4"
    start = time.process_time()
    base, spans = personal_data.spans_of(text, [])
    assert len(base) == 100_001 and base == spans
    assert time.process_time() - start < 20
