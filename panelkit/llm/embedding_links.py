"""Near copies among embeddings: an exact cosine join, tile by tile, in principal order.

Vectors are turned so that their leading dimensions hold most of their length. A tile of
vectors meets another one dimension by dimension: what the remaining dimensions can still add
to an inner product is at most the product of the two suffix norms, so a pair is given up as
soon as it cannot reach the threshold. Turning keeps inner products; the few pairs whose
cosine lies within rounding of the threshold are decided by the vectors as given.

Only vectors with equal labels meet. Those of a label are laid out along their first principal
coordinate and cut into blocks of bounded size, and two blocks meet only if their ranges lie
close enough. A pair of blocks gives at most one row per vector (its number of links and the
smallest vector that it hangs together with), never the pairs themselves. Exact copies are
compared once.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from panelkit.llm.common import connected_components, materialise, quoted
from panelkit.session import ship_package

THRESHOLD = 0.93
# Vectors that decide the order of dimensions. They decide only how fast the join is.
SAMPLE = 5_000
# Bytes of vectors in a block, and vectors in a tile.
BLOCK_BYTES = 4 << 20
TILE = 1_024
# Dimensions by which a comparison advances, at first and whenever it goes on.
STEP = 8
# Below this share of open pairs they are followed one by one.
FEW = 1 / 32
# More than what rounding can change in a cosine.
SLACK = 1e-9


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1."""
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Orthonormal columns; the first ones carry most of the length of the sample's rows."""
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1]


def suffix_norms(turned: np.ndarray) -> np.ndarray:
    """Entry ``[i, k]``: the length of row i from dimension k on."""
    squares = np.cumsum(turned[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.hstack([squares, np.zeros((len(turned), 1))]))


def similar(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers ``i, j`` of all pairs whose cosine is at least ``threshold``.

    Each side holds unit vectors as given, the same vectors turned, and their suffix norms.
    """
    (given_a, turned_a, rest_a), (given_b, turned_b, rest_b) = a, b
    width, least = turned_a.shape[1], threshold - SLACK
    sums, done = np.zeros((len(turned_a), len(turned_b))), 0
    while True:
        step = slice(done, done + STEP)
        sums += turned_a[:, step] @ turned_b[:, step].T
        done = min(done + STEP, width)
        i, j = np.nonzero(sums + np.outer(rest_a[:, done], rest_b[:, done]) >= least)
        if done == width or len(i) <= FEW * sums.size:
            break
    sums = sums[i, j]
    while done < width and len(i):
        step = slice(done, done + STEP)
        sums = sums + np.einsum("ij,ij->i", turned_a[i, step], turned_b[j, step])
        done = min(done + STEP, width)
        open_ = sums + rest_a[i, done] * rest_b[j, done] >= least
        i, j, sums = i[open_], j[open_], sums[open_]
    close = np.flatnonzero(np.abs(sums - threshold) <= SLACK)
    sums[close] = np.einsum("ij,ij->i", given_a[i[close]], given_b[j[close]])
    return i[sums >= threshold], j[sums >= threshold]


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Tie the nodes ``a`` to ``b``; every entry of ``parent`` is the smallest node of its group."""
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != parent[parent]).any():
            parent[:] = parent[parent]


def link_blocks(ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, cut: int, axes: np.ndarray, threshold: float) -> pd.DataFrame:
    """``id, least, links`` of every vector that is linked across two blocks.

    The second block starts at row ``cut``; with ``cut`` 0 there is one block, compared with itself.
    """
    turned = vectors @ axes
    sides = vectors, turned, suffix_norms(turned)
    parent, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    for i in range(0, cut or len(ids), TILE):
        for j in range(cut or i, len(ids), TILE):
            end = min(i + TILE, cut or len(ids))
            a, b = similar(tuple(s[i:end] for s in sides), tuple(s[j : j + TILE] for s in sides), threshold)
            a, b = a + i, b + j
            if i == j:
                a, b = a[a < b], b[a < b]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            unite(parent, a, b)
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, parent, ids)
    found = links > 0
    return pd.DataFrame({"id": ids[found], "least": least[parent[found]], "links": links[found]})


def _usable(df: DataFrame, label: str, vector: str) -> tuple[DataFrame, type]:
    """``id, label, key, vector`` (bytes, with a digest of the vector as given), and the kind of number."""
    single = isinstance(df.schema[vector].dataType, ArrayType) and isinstance(df.schema[vector].dataType.elementType, FloatType)
    kind, element = (np.float32, "float") if single else (np.float64, "double")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    numbers = quoted(vector).cast(f"array<{element}>").alias("vector")
    named = df.select(quoted("vec_id").cast("long").alias("id"), quoted(label).cast("string").alias("label"), numbers)
    named = named.where("id is not null and label is not null and size(vector) > 0").where(~bad & F.exists("vector", lambda x: x != 0))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            # Adding 0 makes -0 equal to 0.
            given = [np.asarray(v, dtype=kind) + kind(0) for v in frame["vector"]]
            keys = [hashlib.sha256(v.tobytes()).digest() for v in given]
            # Scaling by a power of two is exact and keeps squares within range.
            scaled = [np.ldexp(v, -int(np.frexp(np.abs(v).max())[1])) for v in given]
            yield frame[["id", "label"]].assign(key=keys, vector=[v.astype(kind).tobytes() for v in scaled])

    return named.mapInPandas(pack, "id long, label string, key binary, vector binary"), kind


def link_near_copies(vectors: DataFrame, threshold: float = THRESHOLD, label: str = "label", vector: str = "embedding") -> DataFrame:
    """All rows of ``vectors``, without the vector itself, with ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their labels are equal and their cosine is at least ``threshold``
    (above 0). ``n_links`` counts the other vectors that a vector links with, ``component_id`` is the
    smallest ``vec_id`` that links lead to, and ``kept`` holds for one vector of each component.
    Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing, nor do rows without label or id. Shorter vectors count as filled up with zeros.
    Rows with equal ``vec_id`` count as copies if their vectors are equal, and otherwise as one
    node of the graph. Columns named like a result are replaced.
    """
    ship_package(vectors.sparkSession)
    packed, kind = _usable(vectors, label, vector)
    packed = materialise(packed, "vectors")
    size = np.dtype(kind).itemsize
    width = (packed.agg(F.max(F.octet_length("vector"))).first()[0] or size) // size

    def matrix(column: pd.Series) -> np.ndarray:
        out = np.zeros((len(column), width))
        for row, v in zip(out, column):
            row[: len(v) // size] = np.frombuffer(v, kind)
        return unit(out)

    unlike = packed.groupBy("label", "key").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
    unlike = materialise(unlike, "distinct")
    sample = unlike.orderBy("key", "label").limit(SAMPLE).select("vector").toPandas()["vector"]
    axes = principal_axes(matrix(sample)) if len(sample) else np.eye(width)
    block_rows = max(TILE, BLOCK_BYTES // (8 * width))

    def lead(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in columns:
            yield pd.Series(matrix(column) @ axes[:, 0])

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for frame in frames:
            held = pd.concat([held, frame], ignore_index=True)
            starts = np.flatnonzero(held["label"] != held["label"].shift())
            # The last run may go on in the next frame.
            for a, b in zip(starts, [*starts[1:], None]):
                run = held.iloc[a:b]
                full = len(run) if b is not None else len(run) // block_rows * block_rows
                yield from (cut(run.iloc[at : at + block_rows]) for at in range(0, full, block_rows))
            held = run.iloc[full:] if len(held) else held
        if len(held):
            yield cut(held)

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        ids, copies = (rows[c].to_numpy(np.int64).tobytes() for c in ("id", "copies"))
        one = (rows["label"].iloc[0], rows["lead"].min(), rows["lead"].max(), rows["key"].iloc[0], ids, copies, matrix(rows["vector"]).tobytes())
        return pd.DataFrame([one], columns=["label", "low", "high", "block", "ids", "copies", "vectors"])

    parts = math.ceil(unlike.count() / block_rows) or 1
    led = unlike.withColumn("lead", F.pandas_udf(lead, "double")("vector"))
    laid = led.repartitionByRange(parts, "label", "lead", "key").sortWithinPartitions("label", "lead", "key")
    laid = materialise(laid.mapInPandas(blocks, "label string, low double, high double, block binary, ids binary, copies binary, vectors binary"), "blocks")

    # Unit vectors of at least this cosine are no further apart than this in any direction.
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + SLACK
    a, b = (laid.select("label", *[F.col(c).alias(f"{c}_{side}") for c in ("block", "low", "high")]) for side in "ab")
    pairs = a.join(b, "label").where((F.col("block_a") <= F.col("block_b")) & (F.col("low_b") - F.col("high_a") <= reach) & (F.col("low_a") - F.col("high_b") <= reach))
    for side in "ab":
        content = laid.select(F.col("block").alias(f"block_{side}"), "label", *[F.col(c).alias(f"{c}_{side}") for c in ("ids", "copies", "vectors")])
        pairs = pairs.join(content, ["label", f"block_{side}"])

    def linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                sides = [(row.ids_a, row.ids_b), (row.copies_a, row.copies_b), (row.vectors_a, row.vectors_b)]
                one = row.block_a == row.block_b
                ids, copies = (np.frombuffer(x if one else x + y, np.int64) for x, y in sides[:2])
                both = np.frombuffer(row.vectors_a if one else row.vectors_a + row.vectors_b).reshape(-1, width)
                yield link_blocks(ids, copies, both, 0 if one else len(row.ids_a) // 8, axes, threshold)

    slim = pairs.select(*[f"{c}_{side}" for c in ("block", "ids", "copies", "vectors") for side in "ab"])
    links = materialise(slim.mapInPandas(linked, "id long, least long, links long"), "links")

    # Copies hang together even where no other vector is near.
    components = connected_components(links.where("id <> least").select(F.col("id").alias("a"), F.col("least").alias("b")))
    near = links.groupBy("id").agg(F.sum("links").alias("links"))
    classes = unlike.drop("vector").join(near, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
    classes = classes.select("label", "key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    members = packed.select("id", "label", "key").join(classes, ["label", "key"]).groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    own = [quoted(c) for c in vectors.columns if c.lower() not in ("n_links", "component_id", "kept", vector.lower())]
    rows = vectors.select(*own).withColumn("_id", quoted("vec_id").cast("long"))
    joined = rows.join(members.withColumnRenamed("id", "_id"), "_id", "left")
    component = F.coalesce("component_id", "_id")
    return joined.select(*own, F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("_id"), F.lit(True)).alias("kept"))
