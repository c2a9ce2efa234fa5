"""Segmenting vectors into k clusters that form a k-means fixed point.

MLlib's ``KMeans`` gives the starting centres. Each Lloyd pass is then one
Spark job in which every partition assigns its points to the nearest current
centre and emits only k partial sums and counts (plus a count of points that
are not yet at a nearest centre); the driver combines k x d numbers. The pass
also checks the previous assignment against the means it produced: when no
point sits farther (beyond 1e-6 relative) from its own centre than from
another, that assignment is a fixed point and one last pass writes it out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.vectors import as_doubles
from panelkit.session import cut_lineage, ship_package

TOLERANCE = 1e-6


def _sq_dist(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    out = np.empty((x.shape[0], c.shape[0]))
    for i in range(0, x.shape[0], 256):
        out[i:i + 256] = ((x[i:i + 256, None, :] - c[None, :, :]) ** 2).sum(-1)
    return out


def _stack(col: pd.Series) -> np.ndarray:
    return np.vstack([np.asarray(v, dtype=np.float64) for v in col])


def _pass(points: DataFrame, prev: np.ndarray, cur: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Means and counts of the assignment to ``cur``, and the number of points
    whose ``prev`` segment is not nearest under ``cur``."""
    ship_package(points.sparkSession)
    k, width = cur.shape
    bc = points.sparkSession.sparkContext.broadcast((prev, cur))

    def run(batches):
        p_c, c_c = bc.value
        sums = np.zeros((k, width))
        counts = np.zeros(k, dtype=np.int64)
        bad = 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = _stack(pdf["x"])
            d_cur = _sq_dist(x, c_c)
            before = _sq_dist(x, p_c).argmin(1)
            seg = d_cur.argmin(1)
            bad += int((d_cur[np.arange(len(x)), before] > d_cur.min(1) * (1 + TOLERANCE)).sum())
            np.add.at(sums, seg, x)
            counts += np.bincount(seg, minlength=k)
        yield pd.DataFrame({"segment": np.arange(k), "n": counts, "s": list(sums), "bad": [bad] + [0] * (k - 1)})

    # Coordinates are added up per segment on the executors; k rows come back.
    parts = points.mapInPandas(run, "segment long, n long, s array<double>, bad long").repartition("segment")

    def add(batches):
        found: dict[int, list] = {}
        for pdf in batches:
            for segment, n, s, bad in pdf.itertuples(index=False):
                total = found.setdefault(segment, [0, np.zeros(width), 0])
                found[segment] = [total[0] + n, total[1] + s, total[2] + bad]
        yield pd.DataFrame([(s, *t) for s, t in found.items()], columns=["segment", "n", "s", "bad"])

    sums = np.zeros((k, width))
    counts = np.zeros(k, dtype=np.int64)
    bad = 0
    for r in parts.mapInPandas(add, parts.schema).collect():
        sums[r["segment"]] = r["s"]
        counts[r["segment"]] = r["n"]
        bad += r["bad"]
    means = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], 0.0)
    return means, counts, bad


def _assign(points: DataFrame, centres: np.ndarray) -> DataFrame:
    bc = points.sparkSession.sparkContext.broadcast(centres)

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            seg = _sq_dist(_stack(pdf["x"]), bc.value).argmin(1)
            yield pd.DataFrame({"rid": pdf["rid"], "segment": seg.astype("int32")})

    return points.mapInPandas(run, "rid bigint, segment int")


def segment_vectors(vectors: DataFrame, k: int = 10, seed: int = 42) -> DataFrame:
    """``(rid, segment)`` for every vector, ``segment`` in 0..k-1, none empty.

    Passes go on until no vector has a nearer centre; each lowers the summed distance.
    """
    points = cut_lineage(vectors.select("rid", as_doubles("bottleneck").alias("x")))
    n = points.count()
    if n < k:
        raise ValueError(f"{n} vectors cannot form {k} non-empty segments")
    km = KMeans(k=k, seed=seed, maxIter=50, tol=0.0).fit(points.select(array_to_vector("x").alias("features")))
    prev = np.vstack([np.asarray(c) for c in km.clusterCenters()])
    if prev.shape[0] < k:
        extra = points.orderBy("rid").limit(k - prev.shape[0]).collect()
        prev = np.vstack([prev, np.asarray([r["x"] for r in extra])])
    cur, counts, _ = _pass(points, prev, prev)
    while True:
        complete = bool((counts > 0).all())
        if not complete:
            # Reseed empty segments with the points of the highest rids, then iterate on.
            spare = points.orderBy(F.desc("rid")).limit(int((counts == 0).sum())).collect()
            for j, r in zip(np.nonzero(counts == 0)[0], spare):
                cur[j] = np.asarray(r["x"])
        nxt, nxt_counts, bad = _pass(points, prev, cur)
        if bad == 0 and complete:
            return _assign(points, prev)
        prev, cur, counts = cur, nxt, nxt_counts
