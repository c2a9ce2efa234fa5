"""A Merkle tree over the rows of a dataset: one digest that stands for all of them.

Every group of rows (a source, say) has a tree of its own, and the roots of all groups form
one more tree. Runs of ``FAN`` neighbours become their digest until one node remains; the
last run may be shorter. Whoever holds the root can check a single row against it with the
row's path: the siblings that its run has on every level.

Digests are lower-case hex text. A level of the tree is one string per aligned block of
``FAN ** HEIGHT`` nodes, so parents are digests of fixed-width substrings, and a row's
siblings are the substrings beside its own. The tops of the blocks are the nodes of the next
stage, which works alike. A block is all that a task ever holds, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import materialise, others, quoted
from panelkit.operators.ranking import exact_rank

FAN = 3
HEIGHT = 5
BLOCK = FAN**HEIGHT
# Characters of a digest.
WIDTH = 64


def row_digest(*values: Column) -> Column:
    """Digest of a row: every value as its length in bytes, a colon and its text; null is ``-``."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its path."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]).cast("binary"), 256))


def path_digest(path: Column) -> Column:
    """Digest of all siblings of a path, from the row up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "").cast("binary"), 256)


def _nodes(level: Column, first: Column | int, count: Column | int) -> Column:
    """``count`` nodes of a level, or as many as there are, from the ``first`` one (from 0)."""
    return level.substr(F.lit(first) * WIDTH + 1, F.lit(count) * WIDTH)


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (FAN * WIDTH)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(_nodes(level, i * FAN, FAN).cast("binary"), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """``group, block, whole, levels, items`` from ``group, place, digest, item``.

    ``levels`` are the strings of a block from its nodes up to its top. A block that is the
    ``whole`` of its group ends as soon as one node remains.
    """
    nodes = nodes.withColumn("block", F.floor(F.col("place") / BLOCK))
    size = nodes.groupBy("group").agg((F.max("block") == 0).alias("whole"))
    blocks = nodes.groupBy("group", "block").agg(F.array_sort(F.collect_list(F.struct("place", "digest", "item"))).alias("nodes"))
    base = F.array_join(F.col("nodes.digest"), "")

    def grow(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        done = F.col("whole") & (F.length(top) == WIDTH)
        return F.when(done, levels).otherwise(F.concat(levels, F.array(_parents(top))))

    levels = F.aggregate(F.sequence(F.lit(1), F.lit(HEIGHT)), F.array(base), grow)
    return blocks.join(size, "group").select("group", "block", "whole", levels.alias("levels"), F.col("nodes.item").alias("items"))


def _tree(nodes: DataFrame) -> DataFrame:
    """``group, place, item, root, path`` from ``group, place, digest, item``: a tree for each group."""
    stages = []
    while True:
        blocks = materialise(_blocks(nodes), "merkle")
        stages.append(blocks)
        parts = blocks.where(~F.col("whole"))
        if parts.isEmpty():
            break
        nodes = parts.select("group", F.col("block").alias("place"), F.element_at("levels", -1).alias("digest"), F.lit(None).cast("int").alias("item"))

    def siblings(level: Column, depth: Column) -> Column:
        at = F.floor(F.col("at") / F.pow(F.lit(FAN), depth)).cast("int")
        start = at - at % FAN
        return F.struct(_nodes(level, start, at - start).alias("left"), _nodes(level, at + 1, start + FAN - 1 - at).alias("right"))

    above = None
    for blocks in reversed(stages):
        top = blocks.withColumn("root", F.element_at("levels", -1))
        none = F.array().cast("array<struct<left:string,right:string>>")
        if above is None:
            top = top.withColumn("above", none)
        else:
            upper = above.select("group", F.col("place").alias("block"), F.col("root").alias("_root"), F.col("path").alias("_path"))
            top = top.join(upper, ["group", "block"], "left")
            top = top.withColumn("root", F.coalesce("_root", "root")).withColumn("above", F.coalesce("_path", none))
        rows = top.select("group", "block", "root", "above", "levels", F.posexplode("items").alias("at", "item"))
        inner = F.slice("levels", F.lit(1), F.size("levels") - 1)
        above = rows.select(
            "group", (F.col("block") * BLOCK + F.col("at")).alias("place"), "item", "root",
            F.concat(F.transform(inner, siblings), "above").alias("path"),
        )
    return above


def manifest(rows: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """All ``rows`` with ``subroot`` (of their group), ``root`` (of all) and ``path`` to it.

    ``leaf`` is a digest of every row, such as :func:`row_digest`; keep wide columns out, as the
    others travel with it. Within a group, rows stand in the order of ``order`` (null first), then
    of their digest, so repeated rows may swap places without any effect. Groups stand in
    the order of their names in UTF-8 bytes; rows without a group form the first one.
    Columns named like a result are replaced. No rows give no rows.
    """
    own = others(rows, ["subroot", "root", "path"])
    named = F.coalesce(F.concat(F.lit("="), quoted(group).cast("string")), F.lit(""))
    slim = materialise(rows.select(named.alias("group"), quoted(order).alias("order"), quoted(leaf).alias("digest"), F.struct(*own).alias("item")), "leaves")
    placed = exact_rank(slim, ["group"], ["order", "digest"]).withColumnRenamed("rank0", "place")
    trees = _tree(placed.select("group", "place", "digest", "item"))
    # The first row of every group holds the group's root.
    roots = materialise(trees.where("place = 0").select("group", F.col("root").alias("digest")), "subroots")
    tops = exact_rank(roots.withColumn("all", F.lit(0)), ["all"], ["group"])
    tops = _tree(tops.select(F.lit("").alias("group"), F.col("rank0").alias("place"), "digest", F.col("group").alias("item")))
    tops = tops.select(F.col("item").alias("group"), F.col("root").alias("top"), F.col("path").alias("last"))
    joined = trees.join(tops, "group")
    return joined.select("item.*", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("path", "last").alias("path"))
