"""Exact top-k search by inner product with a pivot table.

The distances of every vector to some pivots are computed once. By the triangle
inequality, the largest difference between a query's and a candidate's distance to the
same pivot is the least distance that the two can have, which bounds their inner product
from above. A query takes candidates in the order of that bound and stops when no later one
can reach its k-th best score, so the result is that of a full comparison.

Candidates and queries travel in blocks. Vectors that are null, empty or hold null or
non-finite components take no part, nor do rows without id. Shorter vectors count as filled
up with zeros. Of equal scores the smaller id ranks first. A query meets no row with its own id.
Of queries that share an id one is answered; candidates that do so each count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkit.llm.common import materialise, quoted
from panelkit.session import bounded, ship_package

PIVOTS = 16
PIVOT_SAMPLE = 1_000
QUERY_BLOCK = 256
STEP = 64
# Query blocks that may be broadcast: up to 64 x 256 queries.
BROADCAST_BLOCKS = 64

BLOCK = "ids binary, vectors binary, squares binary, distances binary"


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors of the sample that lie far apart. They decide only how fast the search is."""
    chosen = [0]
    gaps = ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(gaps.argmax()))
        gaps = np.minimum(gaps, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def search_block(best: np.ndarray, names: np.ndarray, queries: tuple, candidates: tuple) -> None:
    """Improve the best ``scores`` and ``ids`` of all queries by one block of candidates.

    ``best`` has a row of k scores for each query, ``names`` the ids; both are sorted.
    """
    q_ids, q, q_squares, q_distances = queries
    ids, vectors, squares, distances = candidates
    k = best.shape[1]
    for i in range(len(q_ids)):
        apart = np.abs(distances - q_distances[i]).max(axis=1)
        most = (squares + q_squares[i] - apart**2) / 2
        most += 1e-9 * (squares + q_squares[i])  # for rounding in the distances
        open_ = np.flatnonzero((most >= best[i, -1]) & (ids != q_ids[i]))
        open_ = open_[np.argsort(-most[open_], kind="stable")]
        for at in range(0, len(open_), STEP):
            if most[open_[at]] < best[i, -1]:
                break
            some = open_[at : at + STEP]
            scores = np.concatenate([best[i], vectors[some] @ q[i]])
            every = np.concatenate([names[i], ids[some]])
            order = np.lexsort((every, -scores))[:k]
            best[i], names[i] = scores[order], every[order]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best rows of ``vectors`` for each query.

    Both tables have ``vec_id`` (an integer) and ``vector`` (an array of doubles).
    Scores are exact as long as they are integers below 2^53.
    """
    ship_package(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        named = df.select(quoted("vec_id").cast("long").alias("vec_id"), quoted("vector").cast("array<double>").alias("vector"))
        return named.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~bad)

    vectors, queries = materialise(usable(vectors), "vectors"), usable(queries).dropDuplicates(["vec_id"])
    width = max(df.agg(F.max(F.size("vector"))).first()[0] or 0 for df in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).toPandas()["vector"]

    def matrix(column: pd.Series) -> np.ndarray:
        out = np.zeros((len(column), width))
        for row, v in zip(out, column):
            row[: len(v)] = v
        return out

    pivots = choose_pivots(matrix(sample)) if len(sample) else np.zeros((1, width))

    def block(frame: pd.DataFrame) -> tuple[bytes, ...]:
        v = matrix(frame["vector"])
        distances = np.sqrt(np.stack([((v - p) ** 2).sum(axis=1) for p in pivots], axis=1))
        return frame["vec_id"].to_numpy(np.int64).tobytes(), v.tobytes(), (v**2).sum(axis=1).tobytes(), distances.tobytes()

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [block(frame.iloc[at : at + 4096]) for at in range(0, len(frame), 4096)]
            yield pd.DataFrame(rows, columns=["ids", "vectors", "squares", "distances"])

    def numbered(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for number, part in frame.groupby("number"):
                yield pd.DataFrame([(number, *block(part))], columns=["number", "q_ids", "q_vectors", "q_squares", "q_distances"])

    def arrays(ids: bytes, v: bytes, squares: bytes, distances: bytes) -> tuple[np.ndarray, ...]:
        return np.frombuffer(ids, np.int64), np.frombuffer(v).reshape(-1, width), np.frombuffer(squares), np.frombuffer(distances).reshape(-1, len(pivots))

    def searched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The best scores so far carry over from block to block within a task.
        held: dict[int, tuple] = {}
        for frame in frames:
            for row in frame.itertuples(index=False):
                asked = arrays(row.q_ids, row.q_vectors, row.q_squares, row.q_distances)
                if row.number not in held:
                    shape = (len(asked[0]), k)
                    held[row.number] = asked[0], np.full(shape, -np.inf), np.full(shape, np.iinfo(np.int64).max)
                _, best, names = held[row.number]
                search_block(best, names, asked, arrays(row.ids, row.vectors, row.squares, row.distances))
        for ids, best, names in held.values():
            found = pd.DataFrame({"query_id": np.repeat(ids, k), "vec_id": names.ravel(), "score": best.ravel()})
            yield found[np.isfinite(found["score"])]

    count = -(-queries.count() // QUERY_BLOCK) or 1
    # A block holds about QUERY_BLOCK queries, dealt by their id.
    number = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    asked = queries.withColumn("number", number).repartition("number").mapInPandas(
        numbered, "number int, q_ids binary, q_vectors binary, q_squares binary, q_distances binary"
    )
    asked = materialise(asked, "queries")
    every = F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    pairs = vectors.mapInPandas(blocks, BLOCK).withColumn("number", every)
    pairs = pairs.join(F.broadcast(asked) if bounded(asked, BROADCAST_BLOCKS) else asked, "number")
    found = pairs.mapInPandas(searched, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
