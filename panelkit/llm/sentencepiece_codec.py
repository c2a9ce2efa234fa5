"""SentencePiece models run by the ``tokenizers`` library.

The model file is a protocol buffer. Its pieces, scores and normaliser settings are read
and rebuilt: the normaliser's character map, the mark U+2581 for spaces, BPE merges or
unigram scores, and byte fallback. Unknown characters become bytes if the model has them.

Whole texts are encoded, a batch at a time on several threads. The original library can
check the ids of every text. Null texts are empty and have no ids.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelkit.llm.common import quoted
from panelkit.session import ship_package

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
# Threads that encode a batch, and characters of a batch; a longer text is a batch of its own.
THREADS = 2
BATCH_CHARACTERS = 1 << 20


@dataclass
class PieceModel:
    pieces: list[tuple[str, float, int]] = field(default_factory=list)  # text, score, type
    kind: int = UNIGRAM
    byte_fallback: bool = False
    character_map: bytes = b""
    dummy_prefix: bool = True
    merge_blanks: bool = True
    mark_spaces: bool = True


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of every field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        wire = tag & 7
        if wire == 0:
            yield tag >> 3, varint()
            continue
        size = varint() if wire == 2 else {1: 8, 5: 4}[wire]
        yield tag >> 3, data[at : at + size]
        at += size


def parse_model(data: bytes) -> PieceModel:
    """Read a ``.model`` file. Fields that are absent keep SentencePiece's defaults."""
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
            model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
        elif number == 3:
            rules = dict(_fields(value))
            model.character_map = rules.get(2, b"")
            model.dummy_prefix, model.merge_blanks, model.mark_spaces = (bool(rules.get(n, 1)) for n in (3, 4, 5))
    return model


class Codec:
    """Encodes and decodes texts with a SentencePiece model."""

    def __init__(self, data: bytes, threads: int = THREADS, original=None):
        """``original`` is a ``SentencePieceProcessor`` that every text is held against."""
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        from tokenizers import Regex, Tokenizer, models, normalizers

        self.model = model = parse_model(data)
        if model.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models can be rebuilt")
        vocabulary = {text: i for i, (text, _, _) in enumerate(model.pieces)}
        unknown = next((i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN), None)
        if model.kind == BPE:
            core = models.BPE(vocabulary, self._merges(vocabulary), unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback)
        else:
            core = models.Unigram([(text, score) for text, score, _ in model.pieces], unknown, model.byte_fallback)
        self.tokenizer = Tokenizer(core)
        steps = [normalizers.Precompiled(model.character_map)] if model.character_map else []
        if model.merge_blanks:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        self.normalizer = normalizers.Sequence(steps) if steps else None
        self.threads, self.original = threads, original
        self.bytes_of = [bytes([int(t[1:-1], 16)]) if k == BYTE else t.replace(SPACE, " ").encode() for t, _, k in model.pieces]

    def _merges(self, vocabulary: dict[str, int]) -> list[tuple[str, str]]:
        """Every way to make a piece of two others, the best piece first."""
        found = []
        for text, score, kind in self.model.pieces:
            if kind == NORMAL:
                halves = [(text[:i], text[i:]) for i in range(1, len(text)) if text[:i] in vocabulary and text[i:] in vocabulary]
                found += [(-score, vocabulary[a], vocabulary[b], a, b) for a, b in halves]
        return [(a, b) for *_, a, b in sorted(found)]

    def prepare(self, text: str) -> str:
        """The text as the model sees it."""
        text = self.normalizer.normalize_str(text) if self.normalizer else text
        if text and self.model.dummy_prefix:
            text = " " + text
        return text.replace(" ", SPACE) if self.model.mark_spaces else text

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bool]]:
        """The ids of every text, as 32-bit little-endian integers, and whether the original
        library gives the same; true without that library."""
        found = self.tokenizer.encode_batch_fast([self.prepare(t) for t in texts], add_special_tokens=False)
        encoded = [np.array(e.ids, "<u4").tobytes() for e in found]
        if not self.original:
            return encoded, [True] * len(texts)
        theirs = self.original.encode(texts, num_threads=self.threads)
        return encoded, [np.array(ids, "<u4").tobytes() == e for ids, e in zip(theirs, encoded)]

    def decode(self, ids: list[bytes]) -> list[str]:
        """The texts that ids stand for, without the blank that was put before them."""
        texts = [b"".join(map(self.bytes_of.__getitem__, np.frombuffer(x, "<u4").tolist())).decode("utf-8", "replace") for x in ids]
        return [t.removeprefix(" ") for t in texts] if self.model.dummy_prefix else texts


def _batches(texts: list[str]) -> Iterator[slice]:
    """Places of texts that are encoded together."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > BATCH_CHARACTERS:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if texts:
        yield slice(start, len(texts))


@lru_cache(maxsize=1)
def _codec(model: bytes, threads: int, verify: bool) -> Codec:
    """A codec that is kept from task to task while a Python worker lives."""
    if not verify:
        return Codec(model, threads)
    from sentencepiece import SentencePieceProcessor

    return Codec(model, threads, SentencePieceProcessor(model_proto=model))


def encode_documents(docs: DataFrame, model_file: str, threads: int = THREADS, verify: bool = False) -> DataFrame:
    """``doc_id, ids, decoded, parity`` of every row.

    ``ids`` holds 32-bit little-endian integers and ``decoded`` the text made from them.
    With ``verify``, ``parity`` tells whether the original library gives the same ids;
    otherwise it is null.
    """
    ship_package(docs.sparkSession)
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value, threads, verify)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for at in _batches(texts):
                part = batch.slice(at.start, at.stop - at.start)
                ids, same = codec.encode(texts[at])
                same = same if verify else [None] * len(same)
                columns = [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(codec.decode(ids), pa.string()), pa.array(same, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded", "parity"])

    named = docs.select(quoted("doc_id").alias("doc_id"), quoted("text").alias("text"))
    return named.mapInArrow(encoded, f"doc_id {kind}, ids binary, decoded string, parity boolean")
