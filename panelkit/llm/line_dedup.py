"""Line deduplication: drop lines that many documents repeat, but keep one holder.

A line's key is the line without ``[\\x20\\x09-\\x0D]`` at both ends, with A-Z
lower-cased. A key of at least ``min_chars`` code points that at least
``min_docs`` documents hold loses all its lines, except in the largest ``doc_id``
that holds it. The other lines stay, joined by newlines.

Two Bloom filters, of keys seen once and seen twice, are built from every
document first. Only lines that the second filter suspects leave their machine:
their 128-bit digests are counted exactly. A false suspicion costs a few bytes of
shuffle and never changes the result, and neither does a full filter. Texts are not shuffled
while the repeated keys are few enough to go to every task.

Null and empty texts are one empty line; a null text stays null. Repeated rows are
documents of their own; if they share the largest ``doc_id``, all of them keep the
line. Rows without ``doc_id`` count, but keep a line only if no other row holds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import bind, materialise, others, quoted
from panelkit.session import bounded, ship_package

MIN_CHARS = 40
MIN_DOCS = 5
SEGMENTS = 16
PROBES = 3
# Up to so many repeated keys go to every task, and texts stay where they are.
SHARED_KEYS = 250_000


def line_keys(text: bytes | None, min_chars: int) -> dict[bytes, list[int]]:
    """The line numbers of every key that is long enough."""
    found: dict[bytes, list[int]] = {}
    for i, line in enumerate((text or b"").lower().split(b"\n")):
        key = line.strip()
        if len(key) >= min_chars and len(key.decode("utf-8", "replace")) >= min_chars:
            found.setdefault(key, []).append(i)
    return found


def _bits(hashes: np.ndarray, size: int) -> np.ndarray:
    """The ``PROBES`` bit places of every hash in a filter of ``size`` bits, a power of two."""
    step = (hashes >> np.uint64(33)) | np.uint64(1)
    return np.stack([(hashes + np.uint64(i) * step) & np.uint64(size - 1) for i in range(PROBES)])


def _suspected(docs: DataFrame, min_chars: int, size: int) -> bytes:
    """The filter of keys seen at least twice, as packed bits."""
    part = size // SEGMENTS

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            hashes = [xxhash.xxh3_64_intdigest(k) for text in frame["text"] for k in line_keys(text, min_chars)]
            distinct, seen = np.unique(np.array(hashes, dtype=np.uint64), return_counts=True)
            once, twice = (np.unique(_bits(h, size)) for h in (distinct, distinct[seen > 1]))
            rows = []
            for s in range(SEGMENTS):
                own = [b[np.searchsorted(b, s * part) : np.searchsorted(b, (s + 1) * part)] - np.uint64(s * part) for b in (once, twice)]
                if len(own[0]):
                    rows.append((s, *(x.astype(np.uint32).tobytes() for x in own)))
            yield pd.DataFrame(rows, columns=["segment", "once", "twice"])

    def merged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for frame in frames:
            for s, one, two in frame.itertuples(index=False):
                if s not in once:
                    once[s], twice[s] = np.zeros(part, bool), np.zeros(part, bool)
                one = np.frombuffer(one, np.uint32)
                twice[s][one[once[s][one]]] = True
                twice[s][np.frombuffer(two, np.uint32)] = True
                once[s][one] = True
        rows = [(s, np.packbits(b, bitorder="little").tobytes()) for s, b in twice.items()]
        yield pd.DataFrame(rows, columns=["segment", "bits"])

    texts = docs.select(quoted("text").cast("binary").alias("text"))
    partials = texts.mapInPandas(partial, "segment int, once binary, twice binary")
    filters = partials.repartition(SEGMENTS, "segment").mapInPandas(merged, "segment int, bits binary")
    packed = bytearray(size // 8)
    for row in filters.toLocalIterator():  # SEGMENTS rows, size / 8 bytes in all
        packed[row.segment * part // 8 : (row.segment + 1) * part // 8] = row.bits
    return bytes(packed)


def _repeats(docs: DataFrame, min_chars: int, size: int) -> DataFrame:
    """A row for each document and suspected key: ``id, row_hash, key, places``."""
    spark = docs.sparkSession
    bits = spark.sparkContext.broadcast(_suspected(docs, min_chars, size))

    def suspects(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        twice = np.frombuffer(bits.value, np.uint8)
        for frame in frames:
            rows = []
            for doc, row_hash, text in zip(frame["id"], frame["row_hash"], frame["text"]):
                keys = line_keys(text, min_chars)
                if keys:
                    at = _bits(np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64), size)
                    hit = ((twice[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)
                    rows += [(doc, row_hash, blake2b(k, digest_size=16).digest(), places) for (k, places), h in zip(keys.items(), hit) if h]
            yield pd.DataFrame(rows, columns=["id", "row_hash", "key", "places"]).astype({"id": object})

    named = docs.select(_id(docs).alias("id"), _row_hash().alias("row_hash"), quoted("text").cast("binary").alias("text"))
    return named.mapInPandas(suspects, "id string, row_hash long, key binary, places array<int>")


def _id(docs: DataFrame):
    return quoted("doc_id").cast("string")


def _row_hash():
    return F.xxhash64(quoted("doc_id"), quoted("text"))


def _places_here(docs: DataFrame, repeated: DataFrame, min_chars: int) -> DataFrame:
    """``docs`` with the numbers of the lines to drop as ``_places``, found where the texts are."""
    keepers = docs.sparkSession.sparkContext.broadcast({bytes(r["key"]): r["keeper"] for r in repeated.collect()})

    def places(frames: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known = keepers.value
        for ids, texts in frames:
            found = []
            for doc, text in zip(ids, texts):
                drop = []
                for key, numbers in line_keys(text, min_chars).items():
                    digest = blake2b(key, digest_size=16).digest()
                    if digest in known and known[digest] != doc:
                        drop += numbers
                found.append(drop or None)
            yield pd.Series(found, dtype=object)

    return docs.withColumn("_places", F.pandas_udf(places, "array<int>")(_id(docs), quoted("text").cast("binary")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, filter_bits: int = 1 << 26) -> DataFrame:
    """``docs`` with repeated lines dropped from ``text``, and the columns ``n_lines``
    (before) and ``n_dropped``.

    ``filter_bits``, a power of two, sets the size of each Bloom filter: 8 MB as it
    stands, which bounds what is broadcast. More lines need larger filters to keep
    the shuffle small.
    """
    ship_package(docs.sparkSession)
    found = materialise(_repeats(docs, min_chars, filter_bits), "repeated-lines")
    number = F.col("id").cast(docs.schema["doc_id"].dataType)
    counted = found.groupBy("key").agg(F.count("*").alias("docs"), F.max(number).cast("string").alias("keeper"))
    repeated = materialise(counted.where(F.col("docs") >= min_docs), "repeated-keys")
    if bounded(repeated, SHARED_KEYS):
        joined = _places_here(docs, repeated, min_chars)
    else:
        dropped = (
            found.join(repeated, "key")
            .where(~F.col("id").eqNullSafe(F.col("keeper")))
            .groupBy(F.col("id").alias("_id"), F.col("row_hash").alias("_row_hash"))
            .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("_places"))
        )
        dropped = materialise(dropped, "dropped-lines")
        joined = docs.join(dropped, _id(docs).eqNullSafe(F.col("_id")) & (_row_hash() == F.col("_row_hash")), "left")

    text = quoted("text")
    lines = F.split(F.coalesce(text, F.lit("")), "\n")

    def without(x):
        places = F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("_places"))
        return F.array_join(F.transform(places, lambda i: F.get(x, i)), "\n")

    kept = F.when(F.col("_places").isNull(), text).otherwise(bind(lines, without))
    columns = [kept.alias(c) if c == "text" else quoted(c) for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    return joined.select(
        *columns,
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("_places"), F.lit(0)).cast("long").alias("n_dropped"),
    )
