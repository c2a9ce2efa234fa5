"""Helpers shared by the operators: column clashes, bound values, shared tables,
word hashing and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.session import scratch_path

# White space of all word and line rules: space and U+0009 to U+000D, which is
# also what bytes.split() and bytes.strip() use.
BLANKS = r"[\x20\x09-\x0D]+"


def quoted(name: str) -> Column:
    """The column of that exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def others(df: DataFrame, taken: Iterable[str]) -> list[Column]:
    """Columns of ``df`` whose names do not clash with ``taken``, in any case."""
    lowered = {t.lower() for t in taken}
    return [quoted(c) for c in df.columns if c.lower() not in lowered]


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage and survives lost executors; the file sizes also tell the
    optimizer how large the table is.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WordHashes(dict):
    """Word to 64-bit hash, the same in every process; forgets when it gets large."""

    LIMIT = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


class Remembered:
    """Bytes that stand for words, worked out once as long as a word keeps turning up.

    Holds at most two generations of ``limit`` words: rare words go, frequent ones stay.
    """

    def __init__(self, work_out: Callable[[list[str]], Iterable[bytes]], limit: int = 600_000):
        self.work_out, self.limit = work_out, limit
        self.now: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def join(self, texts: list[list[str]]) -> list[bytes]:
        """For each text, given as words, the bytes of all its words in a row."""
        if len(self.now) >= self.limit:
            self.before, self.now = self.now, {}
        new = set().union(*texts) - self.now.keys()
        known = new & self.before.keys()
        self.now.update((w, self.before[w]) for w in known)
        new = list(new - known)
        self.now.update(zip(new, self.work_out(new)))
        return [b"".join(map(self.now.__getitem__, words)) for words in texts]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the undirected edges ``a, b`` (no nulls, a <> b),
    where ``root`` is the smallest node that it can reach.

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are tied to the smallest neighbour. The number of edges
    never grows, and the number of rounds follows the logarithm of a path's length.
    """
    edges = materialise(edges.select("a", "b").distinct(), "edges")
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .where("a <> b")
            .distinct()
        )
        edges = materialise(small, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def runs(frames: Iterator[pd.DataFrame], key: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """``(key values, other columns)`` of consecutive rows with equal keys.

    For frames of one partition that is sorted by ``key``; only one run is held at a time.
    """
    last, held = None, []
    for frame in frames:
        if frame.empty:
            continue
        change = (frame[key] != frame[key].shift()).any(axis=1).to_numpy().copy()
        change[0] = True
        starts = [*np.flatnonzero(change), len(frame)]
        rest = frame.drop(columns=key)
        for a, b in zip(starts, starts[1:]):
            now = tuple(frame[key].iloc[a])
            if held and now != last:
                yield last, pd.concat(held, ignore_index=True)
                held = []
            last = now
            held.append(rest.iloc[a:b])
    if held:
        yield last, pd.concat(held, ignore_index=True)
