"""Quality rules: a threshold table compiled into one projection.

Counts of a text (words, symbols, repeated lines and phrases, stop words) and the
verdict of every rule are native expressions over the row, so the operator needs
no shuffle and no Python. A rule fails when its ratio leaves its bounds; a text
is kept when no rule fails.

Words are runs without ``[\\x20\\x09-\\x0D]``. Null and empty texts have no words
and are rejected for their length. Repeated rows are judged one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import BLANKS, bind, others, quoted

WINDOW = 8

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as was on be at by are this from or a an "
    "le la les de des du et un une que qui en est pour dans sur pas au avec "
    "der die das und zu den von ist mit im ein eine auf nicht dem für sich "
    "el los las y un una es por con para del se no lo como"
).split()


@dataclass(frozen=True)
class Rule:
    """``numerator / denominator`` must lie within ``[least, most]``; texts with
    fewer than ``from_words`` words are exempt, as ratios of few words say little."""

    name: str
    numerator: str
    denominator: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


RULES = (
    Rule("length", "n_words", "one", least=20),
    Rule("repeated_phrases", "n_repeat_words", "n_words", most=0.3),
    Rule("word_length", "word_chars", "n_words", least=2, most=20),
    Rule("symbols", "n_symbols", "n_words", most=0.25),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    Rule("stop_words", "n_stop_words", "n_words", least=0.01, from_words=100),
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words")


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of eight that the text holds more than once.

    Windows are compared by 64-bit hashes. Most texts repeat none, which a count of
    distinct hashes shows; only the others sort theirs to find the repeated places.
    """

    def covered(windows: Column) -> Column:
        def among(ordered: Column) -> Column:
            twin = lambda e, i: F.coalesce(F.get(ordered, i - 1)["h"] == e["h"], F.lit(False)) | F.coalesce(F.get(ordered, i + 1)["h"] == e["h"], F.lit(False))
            starts = F.sort_array(F.transform(F.filter(ordered, twin), lambda e: e["i"]))
            first = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
            step = lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last"))
            return F.aggregate(starts, first, step, lambda acc: acc["n"])

        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(bind(ordered, among))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(hashes, i, F.lit(WINDOW))))

    found = bind(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: bind(windows(hashes), covered))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(found)


def _counts(text: Column) -> Column:
    """All counts of one text as a struct of longs."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    plain = F.translate(F.translate(text, "#*$%&|<>", ""), " \t\n\x0b\x0c\r", "")
    bare = F.translate(text, " \t\n\x0b\x0c\r", "")

    def body(x: Column) -> Column:
        stops = F.filter(x["words"], lambda w: F.rtrim(F.lower(w), F.lit(".,;:!?")).isin(*STOP_WORDS))
        values = {
            "n_words": F.size(x["words"]),
            "word_chars": x["chars"],
            "n_symbols": x["chars"] - x["plain"],
            "n_dup_lines": F.size(x["lines"]) - F.size(F.array_distinct(x["lines"])),
            "n_repeat_words": _repeated_words(x["words"]),
            "n_lines": F.size(x["lines"]),
            "n_stop_words": F.size(stops),
        }
        return F.struct(*[values[c].cast("long").alias(c) for c in COUNTS])

    parts = F.struct(
        words.alias("words"), lines.alias("lines"), F.char_length(bare).alias("chars"), F.char_length(plain).alias("plain")
    )
    return bind(parts, body)


def _fails(rule: Rule, counts: Column) -> Column:
    value = lambda name: F.lit(1.0) if name == "one" else counts[name].cast("double")
    top, bottom = value(rule.numerator), value(rule.denominator)
    bad = F.lit(False)
    if rule.least is not None:
        bad = bad | (top < bottom * rule.least)
    if rule.most is not None:
        bad = bad | (top > bottom * rule.most)
    return bad & (counts["n_words"] >= rule.from_words)


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add the counts, ``failed_rules`` (names, in table order) and ``kept``."""

    def row(counts: Column) -> Column:
        failed = F.filter(F.array(*[F.when(_fails(r, counts), F.lit(r.name)) for r in rules]), lambda name: name.isNotNull())
        return F.struct(*[counts[c].alias(c) for c in COUNTS], failed.alias("failed_rules"), (F.size(failed) == 0).alias("kept"))

    # inline() keeps later filters on the verdict from computing the counts again.
    judged = F.inline(F.array(bind(_counts(F.coalesce(quoted(text), F.lit(""))), row)))
    return docs.select(*others(docs, [*COUNTS, "failed_rules", "kept"]), judged)
