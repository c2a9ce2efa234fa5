"""License scan: phrases that name a license, and notices found by their rarest words.

``TEMPLATES`` are license notices as words. A notice is found where most of its words
stand in their places and one of its key phrases is among them. An index holds, of every
notice, the words that the fewest documents of the corpus hold: so many that a text can't
lack them all and still match. Each place where one stands suggests where the notice would
begin, and every such start is checked, so the index saves work and misses nothing.

Words are runs of letters, digits and non-ASCII characters with A-Z lower-cased. Null
texts have no words. Each row is scanned for itself, so repeated rows get equal results.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import quoted
from panelkit.session import ship_package

# Phrases whose mere presence names a license.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Label, notice, and key phrases of which a match must hold one.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ("free of charge to any person",)),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", ("apache license",)),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", ("gnu general public license",)),
    ("lgpl", "redistribute it and or modify it under the terms of the gnu lesser general public license", ("lesser general public license",)),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ("source and binary forms",)),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ("with or without fee",)),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    ("cc-by", "licensed under cc by 4 0", ("cc by 4",)),
    ("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    ("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", ("commons attribution 4",)),
    ("unlicense", "this is free and unencumbered software released into the public domain", ("unencumbered software",)),
)
LEAST_SHARE = 0.7
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

Index = dict[bytes, list[tuple[int, int]]]
Notice = tuple[str, list[bytes], list[bytes]]


def words_of(text: bytes | None) -> list[bytes]:
    return WORD.findall((text or b"").lower())


def _phrase_places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Where ``phrase`` begins, found by its last word."""
    places, at, back = [], -1, len(phrase) - 1
    for _ in range(words.count(phrase[-1])):
        at = words.index(phrase[-1], at + 1)
        if at >= back and words[at - back : at + 1] == phrase:
            places.append(at - back)
    return places


def split_templates(templates=TEMPLATES) -> list[Notice]:
    """Label, words and key phrases of every notice."""
    return [(label, notice.encode().split(), [b" " + k.encode() + b" " for k in keys]) for label, notice, keys in templates]


def build_index(templates: list[Notice], rarity: dict[bytes, float]) -> Index:
    """Word to ``(notice, place)``, for the rarest words of every notice.

    A match may miss some places; one more than that are indexed, so it holds one of them.
    """
    index = defaultdict(list)
    for t, (_, notice, _) in enumerate(templates):
        least = next(n for n in range(len(notice) + 1) if n / len(notice) >= LEAST_SHARE)
        rarest = sorted(range(len(notice)), key=lambda place: (-rarity.get(notice[place], 0.0), notice[place], place))
        for place in rarest[: len(notice) - least + 1]:
            index[notice[place]].append((t, place))
    return dict(index)


def match_notices(words: list[bytes], index: Index, templates: list[Notice]) -> tuple[set[str], float]:
    """Labels of the notices in a text, and the best share of a notice that it holds."""
    starts = {(t, at - place) for at, word in enumerate(words) if word in index for t, place in index[word]}
    labels, best = set(), 0.0
    for t, start in starts:
        label, notice, keys = templates[t]
        there = words[max(start, 0) : max(start + len(notice), 0)]
        share = sum(a == b for a, b in zip(there, notice[max(-start, 0) :])) / len(notice)
        if share >= LEAST_SHARE and any(k in b" " + b" ".join(there) + b" " for k in keys):
            labels.add(label)
            best = max(best, share)
    return labels, best


def word_rarity(docs: DataFrame, templates: list[Notice]) -> dict[bytes, float]:
    """Inverse document frequency of every license word, over all of ``docs``."""
    vocabulary = {word for _, notice, _ in templates for word in notice}

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = Counter()
        for frame in frames:
            for text in frame["text"]:
                held.update(vocabulary.intersection(words_of(text)))
                held[b""] += 1
        yield pd.DataFrame(held.items(), columns=["word", "docs"])

    texts = docs.select(quoted("text").cast("binary").alias("text"))
    counts = texts.mapInPandas(count, "word binary, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    found = {bytes(r.word): r.docs for r in counts.collect()}  # a row for each word of the notices
    total = found.pop(b"", 0)
    return {w: math.log((1 + total) / (1 + found.get(w, 0))) for w in vocabulary}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` of every row.

    The base columns tell where phrases of ``PHRASES`` stand; ``labels`` adds the notices
    found, and ``score`` is the best share of a notice that the text holds, or 0.
    """
    ship_package(docs.sparkSession)
    templates = split_templates()
    index = build_index(templates, word_rarity(docs, templates))
    phrases = [(p.encode().split(), label) for p, label in PHRASES.items()]

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame.pop("text"):
                words = words_of(text)
                places = {label: _phrase_places(words, phrase) for phrase, label in phrases}
                every = [p for found in places.values() for p in found]
                base = {label for label, found in places.items() if found}
                more, score = match_notices(words, index, templates)
                first, last = (min(every), max(every)) if every else (None, None)
                rows.append((len(words), len(every), first, last, ",".join(sorted(base)), ",".join(sorted(base | more)), score))
            names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
            found = pd.DataFrame(rows, columns=names, index=frame.index).astype({"first_word": "Int64", "last_word": "Int64"})
            yield pd.concat([frame, found], axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    # Text form keeps null and large ids whole on their way through pandas.
    named = docs.select(quoted("doc_id").cast("string").alias("doc_id"), quoted("text").cast("binary").alias("text"))
    found = named.mapInPandas(
        scan,
        "doc_id string, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )
    return found.withColumn("doc_id", F.col("doc_id").cast(kind))
