"""Packing of tokenised documents into training sequences of a fixed length.

A document is the token ids of its text and an end id. Only documents longer than a
sequence are cut, into whole sequences and a rest. Pieces go where the squared counts
of open sequences per residual gap become smallest: that keeps gaps of every size in
stock, so that few tokens stay unused. The longest pieces go first.

Pieces are packed in shards of bounded size, each in one task; a shard leaves a few
open sequences, which is little beside the thousands that it fills. Null texts are
empty: a single end id. Repeated rows are packed like any other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import Remembered, materialise, others, quoted, runs
from panelkit.session import broadcast_if_bounded, ship_package

CAPACITY = 4096
SHARD_PIECES = 100_000
END_ID = 1
PLACEMENT = ("sequence_id", "offset")


def place(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every length, each from 1 to ``capacity``."""
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by gap
    count = np.zeros(capacity + 1, np.int64)
    numbers, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # By how much the sum of squares grows if a sequence with gap size, size + 1, ...
        # takes the piece; one that gets full is no longer counted.
        after = count[: capacity + 1 - size] * 2 + 1
        after[0] = 0
        grows = np.where(count[size:] > 0, after - 2 * count[size:] + 1, np.iinfo(np.int64).max)
        grows[-1] = after[-1]  # a new sequence
        gap = size + int(np.argmin(grows))
        if gap == capacity:
            number, made = made, made + 1
        else:
            number = open_at[gap].pop()
            count[gap] -= 1
        numbers[i], offsets[i] = number, capacity - gap
        if gap > size:
            open_at[gap - size].append(number)
            count[gap - size] += 1
    return numbers, offsets


@lru_cache(maxsize=1)
def _known_words(model: str) -> Remembered:
    """The token ids of words, kept from task to task while a Python worker lives."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    return Remembered(lambda words: (np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)))


def _words(text: str | None, lower: bool) -> list[str]:
    """What stands between spaces. Lower-casing A-Z here leaves fewer distinct words to
    tokenise; special tokens, which begin with ``<``, are case-sensitive."""
    text = text or ""
    if lower and "<" not in text:
        text = text.encode().lower().decode()
    return text.replace("\n", " ").split(" ")


def tokenize(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of every piece; ``ids`` holds 32-bit
    little-endian integers.

    The tokenizer must drop white space, so that a text's ids are those of its words
    in a row; each distinct word is then tokenised once.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([END_ID], "<u4").tobytes()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, lower = _known_words(model.value), '"Lowercase"' in model.value
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                words = [_words(t, lower) for t in part.column("text").to_pylist()]
                for row, ids in enumerate(known.join(words)):
                    ids += end
                    rows += [(row, i // capacity // 4, i // 4, ids[i : i + 4 * capacity]) for i in range(0, len(ids), 4 * capacity)]
                row, piece, start, ids = zip(*rows)
                columns = [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids"])

    named = docs.select(quoted("doc_id").alias("doc_id"), quoted("text").alias("text"))
    return named.mapInArrow(pieces, f"doc_id {kind}, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES, row_key: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` up to ``capacity``.

    Every row moves once, so leave large columns out and join them later. ``row_key``, the
    last column if given, tells equal rows apart and has no say in where other rows go.
    """
    ship_package(pieces.sparkSession)
    pieces = materialise(pieces.select(*others(pieces, PLACEMENT)), "pieces")
    shards = -(-pieces.count() // shard_pieces) or 1
    places = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema] + ["sequence_id long", "offset long"]

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for (shard,), frame in runs(frames, ["_shard"]):
            numbers, offsets = place(frame["length"].to_numpy(np.int64), capacity)
            yield frame.assign(sequence_id=numbers + (int(shard) << 40), offset=offsets)

    # Rows are dealt by their content, so a task that runs again packs the same rows.
    deal = F.pmod(F.xxhash64(*[quoted(c) for c in pieces.columns if c != row_key]), F.lit(shards)).cast("int")
    dealt = pieces.withColumn("_shard", deal).repartition("_shard")
    return dealt.sortWithinPartitions("_shard", *[quoted(c) for c in pieces.columns]).mapInPandas(packed, ", ".join(places))


def pack_with_ids(pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """The rows of ``tokenize`` with ``sequence_id`` and ``offset``: a sequence is the ``ids``
    of its rows, by ``offset``.

    Texts are tokenised once and rows are packed without ids. The places then come to the ids, which
    stay where they are unless there are too many places to send to every task.
    """
    # The key is stored with the ids, as a second run of a task could number rows anew.
    pieces = materialise(pieces.withColumn("_row", F.monotonically_increasing_id()), "tokens")
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("_crc32"), "_row")
    placed = materialise(pack(slim, capacity, shard_pieces, row_key="_row").select("_row", *PLACEMENT), "places")
    return pieces.join(broadcast_if_bounded(placed), "_row").drop("_row")
