"""Hard negatives for contrastive training: rows of another label that score just below a positive.

An anchor's positives are its best rows of the same label. Each positive opens a window of
scores, given as percentages of its own score, and asks for the best rows of other labels in
it. The windows overlap, so they are not searched one by one: the positives' upper limits cut
the scale into disjoint slots, every task keeps the best few rows of each slot, and one pass
over the slots from the lowest up merges them. What the merge holds at a slot are the best
rows at or below that upper limit, from which the positive only has to drop those below
its lower limit.

The table is never shuffled. Anchors go to all tasks in rounds of bounded size, and what comes
back are a few rows for each anchor and task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkit.llm.common import materialise, quoted
from panelkit.session import ship_package

# Bytes of anchors that go to every task at once, and how many of them are compared at a time.
ROUND_BYTES = 32 << 20
ANCHORS_AT_ONCE = 512
NONE = -np.inf


class Best:
    """The best ``k`` of the scores seen so far in every slot; of equal ones, the smaller id."""

    def __init__(self, slots: int, k: int):
        self.scores, self.ids = np.full((slots, k), NONE), np.full((slots, k), np.iinfo(np.int64).max)

    def add(self, at: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer ``scores``, one row for each slot of ``at``, of the rows ``ids``."""
        k = self.scores.shape[1]
        least = self.scores[at, -1]
        if scores.shape[1] > k:
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
        slot, column = np.nonzero((scores >= least[:, None]) & (scores > NONE))
        if not len(slot):
            return
        rows = np.unique(slot)
        slots = np.concatenate([np.repeat(rows, k), slot])
        values = np.concatenate([self.scores[at][rows].ravel(), scores[slot, column]])
        names = np.concatenate([self.ids[at][rows].ravel(), ids[column]])
        order = np.lexsort((names, -values, slots))
        slots, values, names = slots[order], values[order], names[order]
        place = np.arange(len(slots)) - np.searchsorted(slots, slots)
        top = place < k
        self.scores[at][slots[top], place[top]] = values[top]
        self.ids[at][slots[top], place[top]] = names[top]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slot, id and score of everything kept."""
        slot, place = np.nonzero(self.scores > NONE)
        return slot, self.ids[slot, place], self.scores[slot, place]


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    for row, v in zip(out, column):
        row[: len(v)] = v
    return out


def _scan(rows: DataFrame, anchors: pd.DataFrame, width: int, slots: int, k: int, choose: Callable) -> DataFrame:
    """``anchor, slot, vec_id, score``: the best ``k`` rows in every slot of every anchor, for each task.

    ``choose(part, scores, same)`` gives for each slot the scores that belong to it, where
    ``part`` is a slice of the anchors and ``same`` tells which rows have the anchor's label.
    """
    known = pd.Index(anchors["label"].unique())
    content = anchors["vec_id"].to_numpy(), known, known.get_indexer(anchors["label"]), _matrix(anchors["vector"], width)
    shared = rows.sparkSession.sparkContext.broadcast(content)

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, known, labels, vectors = shared.value
        best = [Best(len(names), k) for _ in range(slots)]
        for frame in frames:
            ids, label, rows = frame["vec_id"].to_numpy(), known.get_indexer(frame["label"]), _matrix(frame["vector"], width)
            for first in range(0, len(names), ANCHORS_AT_ONCE):
                part = slice(first, first + ANCHORS_AT_ONCE)
                scores = vectors[part] @ rows.T
                scores[names[part, None] == ids] = NONE
                for held, offered in zip(best, choose(part, scores, labels[part, None] == label)):
                    held.add(part, offered, ids)
        for slot, held in enumerate(best):
            anchor, found, score = held.rows()
            yield pd.DataFrame({"anchor_id": names[anchor], "slot": slot, "vec_id": found, "score": score})

    return rows.mapInPandas(scan, "anchor_id long, slot int, vec_id long, score double")


def _first(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of every anchor and slot over all tasks, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _merged(slots: Column, count: int, k: int) -> Column:
    """For every slot the best ``k`` rows (``worse, vec_id``) in it and all lower ones."""
    pairs = "array<struct<worse:double,vec_id:bigint>>"

    def step(below: Column, slot: Column) -> Column:
        own = F.transform(F.filter(slots, lambda r: r["slot"] == slot), lambda r: F.struct(r["worse"].alias("worse"), r["vec_id"].alias("vec_id")))
        known = F.coalesce(F.get(below, F.lit(0)), F.array().cast(pairs))
        return F.concat(F.array(F.slice(F.array_sort(F.concat(known, own)), 1, k)), below)

    return F.aggregate(F.sequence(F.lit(count - 1), F.lit(0)), F.array().cast(f"array<{pairs}>"), step)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables have ``vec_id``, ``label`` and ``vector``; scores are inner products, exact
    for whole numbers as long as they stay below 2^53. Higher scores come first, then smaller ids. A
    negative's score lies between ``low`` and ``high`` percent of the positive's, which no score
    does if the positive's is negative.

    Rows without id, label or vector, or with a null or non-finite component, take no part.
    Shorter vectors count as filled up with zeros. An anchor never meets its own id. Of anchors
    that share an id one is taken; rows of ``vectors`` that do so each count. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def usable(df: DataFrame) -> DataFrame:
        bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        named = df.select(
            quoted("vec_id").cast("long").alias("vec_id"), quoted("label").cast("string").alias("label"), quoted("vector").cast("array<double>").alias("vector")
        )
        return named.where("vec_id is not null and label is not null and size(vector) > 0").where(~bad)

    rows, asked = materialise(usable(vectors), "rows"), materialise(usable(anchors).dropDuplicates(["vec_id"]), "anchors")
    width = max(df.agg(F.max(F.size("vector"))).first()[0] or 1 for df in (rows, asked))
    rounds = math.ceil(asked.count() * width * 8 / ROUND_BYTES)
    round_of = F.pmod(F.xxhash64("vec_id"), F.lit(max(rounds, 1)))
    parts = []
    for number in range(rounds):
        some = asked.where(round_of == number).orderBy("vec_id").toPandas()
        if some.empty:
            continue
        same = _scan(rows, some, width, 1, positives, lambda part, scores, equal: [np.where(equal, scores, NONE)])
        best = materialise(_first(same, positives).select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

        # The upper limit of positive s of anchor i, a hundredfold; slots lie between neighbours.
        limits = np.full((len(some), positives + 1), NONE)
        known = best.toPandas()
        limits[np.searchsorted(some["vec_id"], known["anchor_id"]), known["slot"]] = high * known["positive_score"]
        lowest = low * known.groupby("anchor_id")["positive_score"].min().reindex(some["vec_id"]).fillna(np.inf).to_numpy()
        shared = spark.sparkContext.broadcast((limits, lowest))

        def slots(part: slice, scores: np.ndarray, equal: np.ndarray, shared=shared) -> list[np.ndarray]:
            limits, lowest = shared.value
            times = 100 * scores
            open_ = ~equal & (times >= lowest[part, None])
            return [np.where(open_ & (times <= limits[part, s, None]) & (times > limits[part, s + 1, None]), scores, NONE) for s in range(positives)]

        kept = _first(_scan(rows, some, width, positives, negatives, slots), negatives)
        kept = kept.groupBy("anchor_id").agg(F.collect_list(F.struct("slot", (-F.col("score")).alias("worse"), "vec_id")).alias("slots"))
        windows = kept.select("anchor_id", F.posexplode(_merged(F.col("slots"), positives, negatives)).alias("slot", "best"))
        found = best.join(windows, ["anchor_id", "slot"])
        inside = F.filter("best", lambda r: -r["worse"] * 100 >= F.col("positive_score") * low)
        found = found.select("anchor_id", "positive_id", "positive_score", F.posexplode(inside).alias("place", "row"))
        parts.append(materialise(found.select(
            "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("row.vec_id").alias("negative_id"), "positive_score", (-F.col("row.worse")).alias("negative_score")
        ), "negatives"))
    if not parts:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double")
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out
