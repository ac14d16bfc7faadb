"""Stages of the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from rows import frame
from tokenizers import Tokenizer

import corpus_pipeline


def test_documents_stay_where_no_language_is_known(spark):
    docs = frame(spark, [(1, "plain words"), (2, "漢字"), (3, "12 + 3"), (4, ""), (5, None)])
    docs = docs.withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("x"), "n_chars": F.length("text").cast("bigint")})
    found = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert {(r.doc_id, r.text, r.lang) for r in found} == {(1, "plain words", None), (2, "漢字", None)}


def test_encoded_documents_come_with_the_text_they_decode_to(spark):
    texts = {1: "Plain words, plain WORDS", 2: "漢字 and 12 + 3", 3: "", 4: None}
    docs = frame(spark, list(texts.items())).withColumns({"lang": F.lit("en"), "source": F.lit("x")})
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = {r.doc_id: r for r in corpus_pipeline.encode(spark, docs, "").collect()}
    assert set(found) == set(texts)
    for doc_id, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (found[doc_id].ids, found[doc_id].n_tokens) == (ids, len(ids))
        assert found[doc_id].decoded == library.decode(ids, skip_special_tokens=False)
