"""The text operators applied to the tables of a data folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import (
    bpe,
    decontamination,
    filter_audit,
    html_text,
    language,
    line_dedup,
    passages,
    personal_data,
    secret_scan,
    simhash,
    source_divergence,
)


def table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in ten-word windows of benchmark items."""
    found = decontamination.find_items(
        table(spark, folder, "documents", "doc_id", "text"), table(spark, folder, "benchmark", "item_id", "text")
    )
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, x: n + x[1] - x[0] + 1)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents", "doc_id", "text"), width=3, reach=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of each document, and digests of its ids and their decoded text."""
    coded = bpe.with_tokens(table(spark, folder, "documents", "doc_id", "text"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labels."""
    docs = table(spark, folder, "documents", "doc_id", "text", "lang")
    model = language.train(docs.where(~held_out()))
    found = language.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses to a later one, and a digest of the rest."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    kept = line_dedup.with_kept_text(docs, line_dedup.keep_bitmaps(docs))
    digest = F.sha2(F.coalesce("kept_text", F.lit("")), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page as plain text."""
    found = html_text.with_main_text(table(spark, folder, "pages", "page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and digest of the usual spellings, and all spans."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    found = personal_data.with_personal_data(docs, personal_data.train(docs))
    kinds = F.array(*[F.lit(k) for k in personal_data.KINDS])
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s[0]), s[1].cast("string"), s[2].cast("string"))), ","
    )
    # a lambda's second argument would be the position in the array, so the kind comes from outside
    of_kind = lambda k: F.size(F.filter("base", lambda s: s[0] == k)).cast("bigint")
    counts = [of_kind(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document holds as well."""
    return passages.repeated_passages(table(spark, folder, "documents", "doc_id", "text"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, step by step in each of their orders."""
    docs = table(spark, folder, "documents", "doc_id", "text", "source")
    labels = table(spark, folder, "labels", "doc_id", "quality", "toxic")
    return filter_audit.interactions(filter_audit.document_failures(docs, labels))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts and digest of the usual spellings, and all spans.

    Literals that are found by the name they are assigned to are listed as ``assign``.
    """
    found = secret_scan.with_secrets(table(spark, folder, "documents", "doc_id", "text"))
    kinds = F.array(*[F.lit(k) for k in secret_scan.KINDS])
    more = F.transform("assigned", lambda s: F.array(F.lit(0), s["start"], s["end"]))
    by_place = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(s[1].alias("a"), s[0].alias("kind"), s[2].alias("b"))))
    listed = lambda spans: F.array_join(
        F.transform(
            by_place(spans),
            lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["a"].cast("string"), s["b"].cast("string")),
        ),
        ",",
    )
    of_kind = lambda k: F.size(F.filter("base", lambda s: s[0] == k)).cast("bigint")
    counts = [of_kind(k).alias(f"n_{kind}") for k, kind in enumerate(secret_scan.KINDS)]
    spans = listed(F.concat("base", more)).alias("spans")
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), spans)


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ from each other, and the words that set each apart."""
    return source_divergence.divergence(table(spark, folder, "documents", "text", "lang", "source"))
