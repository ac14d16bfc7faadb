"""What each quality filter removes, in every order in which the filters can run.

Filters that overlap hide each other's work: the first one in line takes what
the next would have removed as well. For every order, step by step, the audit
counts what a filter removes, what it would have removed had it come earlier,
and what it alone objects to; its Shapley value sums what it removes over all
orders.

Documents that fail the same filters count alike, so they are first reduced
to counts per combination of failed filters, at most 2 to the number of
filters in each part. A filter's removals depend only on which filters came
before it, not on their order, so each such set is computed once.
"""

from __future__ import annotations

import math
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.term_matrix import term_matrix, word_counts

#: The filters of ``document_failures``, in the order of the bits of ``failed``.
FILTERS = "ABCDE"
SIGNS = r"[#$%&*|]"


def document_failures(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """``(part, failed, good, toxic, n)``: numbers of documents that fail the same filters.

    A document fails
    A with fewer than 200 words,
    B if fewer than half of its words are distinct,
    C if over 2 % of its characters are capital letters A-Z,
    D if it holds one of the signs ``#$%&*|``,
    E if a document with a smaller ``doc_id`` has the same text.

    Null texts count as empty and null parts as the empty text; a row without
    an id is never a copy. ``good`` and ``toxic`` tell whether a row of
    ``labels`` has ``quality`` or ``toxic`` 1 for the document.
    """
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("bigint")
    known = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        (100 * capitals > 2 * F.length(text)).alias("C"),
        text.rlike(SIGNS).alias("D"),
        "text",
    )
    counted = word_counts(term_matrix(known)).select("doc.*", "n_words", "n_distinct")
    fails = {"A": F.col("n_words") < 200, "B": 100 * F.col("n_distinct") < 50 * F.col("n_words"), "C": F.col("C"), "D": F.col("D")}
    marks = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    # equal texts fail A to D alike, so copies are told apart by counts per text, without going back to the rows
    alike = ["digest", "part", "failed", "good", "toxic"]
    per_text = (
        counted.withColumn("failed", _bits(fails))
        .join(marks, "doc_id", "left")
        .fillna(False, ["good", "toxic"])
        .groupBy("doc_id", *alike)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*alike)
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed"),
            F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"),
        )
    )
    lowest = per_text.groupBy("digest").agg(F.min("first.doc_id").alias("lowest"))
    own = F.when(F.col("first.doc_id") == F.col("lowest"), F.col("first.n")).otherwise(0)
    split = F.array(
        F.struct(F.col("failed"), (F.col("unnamed") + own).alias("n")),
        F.struct(
            F.col("failed").bitwiseOR(F.lit(1 << FILTERS.index("E"))).alias("failed"),
            (F.col("n") - F.col("unnamed") - own).alias("n"),
        ),
    )
    return (
        per_text.join(lowest, "digest")
        .select("part", "good", "toxic", F.inline(split))
        .where("n > 0")
        .groupBy("part", "failed", "good", "toxic")
        .agg(F.sum("n").alias("n"))
    )


def _bits(fails: dict[str, Column]) -> Column:
    return sum((F.when(fail, 1 << FILTERS.index(name)).otherwise(0) for name, fail in fails.items()), F.lit(0))


def interactions(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """The audit of ``(part, failed, good, toxic, n)`` rows, whose ``failed`` has a bit for each filter.

    One row for each part, order (``filter_order``) and ``step``: the numbers
    of documents ``kept`` after the step and ``removed`` in it, of documents
    ``redundant`` to it as an earlier filter removed them, of ``unique_fails``
    that fail this filter only, of good and toxic documents lost in the step,
    and ``shapley``, what its filter removes in all orders together.
    """
    size, every = len(filters), range(len(filters))
    cases = [
        (1 << f, sum(1 << g for g in before), math.factorial(k) * math.factorial(size - 1 - k))
        for f in every
        for k in every
        for before in combinations([g for g in every if g != f], k)
    ]
    listed = F.array(*[F.struct(*[F.lit(x).alias(n) for x, n in zip(c, ("filter", "before", "orders"))]) for c in cases])
    own = F.col("filter")
    hit = F.col("failed").bitwiseAND(own) != 0
    earlier = F.col("failed").bitwiseAND(F.col("before")) != 0
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    counted = (
        failures.select("*", F.inline(listed))
        .groupBy("part", "filter", "before", "orders")
        .agg(
            total(~hit & ~earlier).alias("kept"),
            total(hit & ~earlier).alias("removed"),
            total(hit & earlier).alias("redundant"),
            total(F.col("failed") == own).alias("unique_fails"),
            total(hit & ~earlier & F.col("good")).alias("good_lost"),
            total(hit & ~earlier & F.col("toxic")).alias("toxic_lost"),
        )
    )
    shapley = counted.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    steps = [
        ("".join(filters[f] for f in order), k + 1, 1 << order[k], sum(1 << f for f in order[:k]))
        for order in permutations(every)
        for k in every
    ]
    orders = failures.sparkSession.createDataFrame(steps, "filter_order string, step int, filter int, before int")
    return (
        counted.join(shapley, ["part", "filter"])
        .join(F.broadcast(orders), ["filter", "before"])
        .select(
            "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
        )
    )
