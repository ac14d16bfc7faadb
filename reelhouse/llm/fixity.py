"""Fixity audit of archive replicas with Merkle trees.

Every record of an archive file is hashed. Records of an offset range form a
node whose digest covers theirs in order; ranges join into wider ranges up to
the file, files into groups, and groups into the replica's root. Two replicas
with equal roots are equal. Otherwise only the children of differing nodes are
compared, level by level, until the damaged records remain.

A null record counts as empty. Records without a file or an offset belong to
no range and are not audited. Extra columns are ignored, but for the one named
in ``carry``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.texts import saved

FILE_GROUPS = 4096


def record_digests(records: DataFrame, carry: str, file: str, offset: str, content: str) -> DataFrame:
    """``(file, at, carried, digest)`` of each record, stored so that contents are read once."""
    digest = F.sha2(F.coalesce(F.col(content).cast("binary"), F.lit(b"")), 256)
    return saved(
        records.select(
            F.col(file).cast("string").alias("file"),
            F.col(offset).cast("bigint").alias("at"),
            F.col(carry).alias("carried"),
            digest.alias("digest"),
        ).where("file is not null and at is not null")
    )


def joined(nodes: DataFrame, file: Column, at: Column) -> DataFrame:
    """The parents of ``nodes``: each covers its children's places and digests in order."""
    children = F.array_sort(F.collect_list(F.struct("file", "at", "digest")))
    return (
        nodes.groupBy(file.alias("file"), at.alias("at"))
        .agg(children.alias("children"))
        .select("file", "at", F.sha2(F.to_json("children"), 256).alias("digest"))
    )


def parents(height: int, span: int, fanout: int) -> list[tuple[Column, Column]]:
    """For each level, bottom up, the place of a node's parent."""
    at, none = F.col("at"), F.lit(0).cast("bigint")
    ranges = [(F.col("file"), F.floor(at / F.lit(span)))] + [(F.col("file"), F.floor(at / F.lit(fanout)))] * height
    group = F.pmod(F.xxhash64("file"), F.lit(FILE_GROUPS)).cast("string")
    return [*ranges, (group, none), (F.lit(""), none)]


def damaged_records(
    replica: DataFrame,
    other: DataFrame,
    carry: str,
    file: str = "file",
    offset: str = "offset",
    content: str = "record",
    span: int = 1 << 20,
    fanout: int = 64,
) -> DataFrame:
    """``(carry, file, offset, damage)`` for each record in which the replicas differ.

    ``damage`` is ``changed``, ``missing`` (from ``other``) or ``added`` (to it).
    ``span`` bytes of a file make up the lowest ranges, ``fanout`` ranges the next.
    """
    leaves = [record_digests(x, carry, file, offset, content) for x in (replica, other)]
    end = max(x.agg(F.max("at")).first()[0] or 0 for x in leaves) // span
    height = 0
    while end:
        end, height = end // fanout, height + 1
    up = parents(height, span, fanout)
    trees = []
    for nodes in leaves:
        levels = [nodes]
        for place in up:
            nodes = joined(nodes, *place)
            nodes = saved(nodes) if len(levels) == 1 else nodes
            levels.append(nodes)
        trees.append(levels)

    suspects = None
    for level in range(len(up), -1, -1):
        sides = []
        for levels in trees:
            nodes = levels[level]
            if suspects is not None:
                of_file, of_at = up[level]
                nodes = nodes.withColumns({"_file": of_file, "_at": of_at}).join(
                    suspects.select(F.col("file").alias("_file"), F.col("at").alias("_at")), ["_file", "_at"], "left_semi"
                ).drop("_file", "_at")
            sides.append(nodes)
        a, b = (x.alias(n) for x, n in zip(sides, "ab"))
        differing = a.join(b, ["file", "at"], "full_outer").where("not (a.digest <=> b.digest)")
        if level:
            suspects = saved(differing.select("file", "at").distinct())
            if suspects.isEmpty():
                break
    damage = F.when(F.col("b.digest").isNull(), "missing").when(F.col("a.digest").isNull(), "added").otherwise("changed")
    return differing.select(
        F.coalesce("a.carried", "b.carried").alias(carry), "file", F.col("at").alias("offset"), damage.alias("damage")
    ) if not level else leaves[0].where("false").select(
        F.col("carried").alias(carry), "file", F.col("at").alias("offset"), F.lit("").alias("damage")
    )
