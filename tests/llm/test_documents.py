"""Document operators against brute-force versions, over small tables with odd rows."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelkit.llm import jaccard_join, jobs, licenses, line_dedup, packing, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0d]+")
LINE = "A line that is long enough to count as a passage, number"
PROSE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    None, "", "   \n\t ", "one", "one two", PROSE, PROSE.upper(), PROSE.replace("word30", "other"), PROSE + " end",
    *[f"{LINE} 1\nown {i}\n  {LINE.lower()} 1 " for i in range(6)],
    f"{LINE} 2\r\n{LINE} 2", "a b c d e f g h " * 9, "x" * 50_000, " ".join(map(str, range(20_000))),
    "Released under the MIT License. mit license", "Licensed under CC BY-NC 4.0.", "naïve café 日本語 | # $",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts; the extra columns have the names of results."""
    rows = [(i, t, "extra", True) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, N_Words string, kept boolean")


def lowered(text):
    return (text or "").encode().lower().decode()


def test_quality_counts(docs):
    for row in quality_rules.judge(docs).collect():
        text = row.text or ""
        words, places, covered = WORD.findall(text), defaultdict(list), set()
        for i in range(len(words) - 7):
            places[tuple(words[i : i + 8])].append(i)
        for starts in places.values():
            if len(starts) > 1:
                covered |= {s + k for s in starts for k in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert len(words) >= 20 or not row.kept


@pytest.mark.parametrize("shared_keys", [0, 100])
def test_repeated_lines(docs, monkeypatch, shared_keys):
    holders = defaultdict(set)
    key = lambda line: lowered(line).strip(" \t\n\x0b\x0c\r")
    for i, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    keeper = {k: max(v) for k, v in holders.items() if len(v) >= 5}
    assert keeper
    monkeypatch.setattr(line_dedup, "SHARED_KEYS", shared_keys)
    for row in line_dedup.drop_repeated_lines(docs, filter_bits=1 << 16).collect():
        lines = (TEXTS[row.doc_id] or "").split("\n")
        kept = [line for line in lines if keeper.get(key(line), row.doc_id) == row.doc_id]
        assert (row.text or "", row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def components(texts, words, percent):
    """Smallest linked id of every text, by comparing all pairs."""
    sets = []
    for text in texts:
        w = WORD.findall(lowered(text))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 100)])
def test_jaccard_components(docs, words, percent):
    found = jaccard_join.jaccard_components(docs, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(TEXTS, words, percent)


def test_large_groups_are_parted(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 300)
    words = PROSE.split()
    texts = [" ".join(words[: 40 + i % 20] + [f"tail{i}"] * (i % 3)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = jaccard_join.jaccard_components(docs, 3, 90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(texts, 3, 90)


def test_chance_groups_are_parted(spark, monkeypatch):
    """Made-up texts that share some of many phrases, and one pair of near copies."""
    rng = np.random.default_rng(1)
    phrases = [" ".join(f"p{i}w{j}" for j in range(8)) for i in range(30)]
    texts = [" ".join([*(f"d{i}w{j}" for j in range(60)), *(phrases[p] for p in rng.choice(30, 4, replace=False))]) for i in range(300)]
    texts.append(texts[7] + " end")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 300)
    verified, sizes = jaccard_join._verified, []
    monkeypatch.setattr(jaccard_join, "_verified", lambda d, c, *a: sizes.append(max(r["count"] for r in c.groupBy("root").count().collect())) or verified(d, c, *a))
    # Without knowing which shingles are common, only further orders part the groups; otherwise none arise.
    for common_in, orders in ((1_000, 0), (1_000, 6), (3, 0)):
        monkeypatch.setattr(jaccard_join, "COMMON_IN", common_in)
        monkeypatch.setattr(jaccard_join, "MORE_ORDERS", orders)
        found = jaccard_join.jaccard_components(docs, 5, 80).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(texts, 5, 80)
    assert sizes[0] > 100 > 10 > max(sizes[1:])


def test_linked_sets_share_a_digest_whatever_is_common():
    rng = np.random.default_rng(3)
    for size in rng.integers(5, 400, 300):
        shingles = np.unique(rng.integers(0, 2**64, size, np.uint64))
        changed = int(len(shingles) * 0.11)  # leaves a similarity just above 80 %
        other = np.unique(np.concatenate([shingles[changed:], rng.integers(0, 2**64, changed, np.uint64)]))
        common = np.sort(rng.choice(shingles, len(shingles) // 2, replace=False))
        for order in (0, 1):
            own, theirs = (jaccard_join.digests(s, 80, order, common) for s in (shingles, other))
            assert len(np.intersect1d(own, theirs)) or not changed


def test_near_copies_leave_one(docs):
    again = docs.union(docs.where("doc_id in (5, 8)"))
    kept = sorted(r.doc_id for r in jaccard_join.drop_near_copies(again).select("doc_id").collect())
    want = components(TEXTS, 5, 80)
    assert kept == [i for i in want if want[i][1] == i]


def test_packing(docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(jobs.word_tokenizer())
    rows = packing.pack(packing.tokenize(docs, jobs.word_tokenizer()), shard_pieces=10).collect()
    ids = defaultdict(dict)
    for r in rows:
        ids[r.doc_id][r.piece] = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(ids[r.doc_id][r.piece]) and r.start == 4096 * r.piece
    for i, text in enumerate(TEXTS):
        assert sum((ids[i][p] for p in sorted(ids[i])), []) == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096


def test_packing_wastes_little():
    lengths = np.random.default_rng(3).integers(1, 3000, 5000)
    numbers, _ = packing.place(lengths)
    assert numbers.max() + 1 <= 1.01 * lengths.sum() / 4096 + 1


def test_licenses(docs):
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    mit, cc = found[TEXTS.index("Released under the MIT License. mit license")], found[TEXTS.index("Licensed under CC BY-NC 4.0.")]
    assert (mit.n_words, mit.n_base, mit.first_word, mit.last_word, mit.base_labels) == (7, 2, 3, 5, "mit")
    assert (cc.n_base, cc.first_word, cc.base_labels, cc.labels, cc.score) == (0, None, "", "cc-by-nc", 1.0)
    assert found[0].n_words == 0 and found[5].labels == ""


def test_all_notices_of_a_text_are_found(spark):
    """Made-up files: common notices beside rarer ones, and beside prose with rarer license words."""
    notice = {label: words for label, words, _ in reversed(licenses.TEMPLATES)}
    prose = "binary code commons domain mozilla attribution international unencumbered lesser gnu"
    texts = [f"{notice['mit']}. {notice['bsd']}.", f"{prose} {notice['mit']} {prose}", " ".join(notice.values()), *[notice["mit"]] * 20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
    assert (found[0], found[1], found[2]) == ("bsd,mit", "mit", ",".join(sorted(notice)))


def test_notices_equal_a_search_at_every_start():
    """Made-up notices with some words replaced or cut off, and any words being the rare ones."""
    rng = np.random.default_rng(5)
    templates = licenses.split_templates()
    vocabulary = sorted({w for _, notice, _ in templates for w in notice})
    partly = 0
    for _ in range(300):
        words = []
        for t in rng.integers(0, len(templates), 3):
            changed = rng.random(len(templates[t][1])) < rng.choice([0, 0.15, 0.3])
            words += [vocabulary[rng.integers(len(vocabulary))] if c else w for w, c in zip(templates[t][1], changed)]
        words = words[rng.integers(0, 6) : len(words) - rng.integers(0, 6)]
        labels, best = set(), 0.0
        for label, notice, keys in templates:
            for start in range(-len(notice), len(words)):
                held = [words[start + i] if 0 <= start + i < len(words) else None for i in range(len(notice))]
                share = sum(a == b for a, b in zip(held, notice)) / len(notice)
                text = b" " + b" ".join(w for w in held if w is not None) + b" "
                if share >= licenses.LEAST_SHARE and any(k in text for k in keys):
                    labels.add(label)
                    best = max(best, share)
        partly += 0 < best < 1
        index = licenses.build_index(templates, dict(zip(vocabulary, rng.random(len(vocabulary)))))
        assert licenses.match_notices(words, index, templates) == (labels, best)
    assert partly


def test_empty_tables(docs):
    none = docs.limit(0)
    assert quality_rules.judge(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert jaccard_join.drop_near_copies(none).count() == 0
    assert packing.pack(packing.tokenize(none, jobs.word_tokenizer())).count() == 0
    assert licenses.scan_licenses(none).count() == 0


def test_kept_text_digest(spark, sf0001):
    rows = jobs.drop_repeated_lines(spark, sf0001).where("n_dropped = 0").limit(20).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").where(F.col("doc_id").isin([r.doc_id for r in rows])).collect()}
    assert rows and all(r.kept_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in rows)
