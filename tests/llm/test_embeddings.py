"""Near copies and hard negatives among embeddings against full comparisons."""

import numpy as np
import pytest

from panelkit.llm import embedding_links, hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, n_links string, Kept string"
NAN, INF = float("nan"), float("inf")


def rows_around_centres(count=400, width=20, seed=3):
    """Made-up vectors: tight groups of very different sizes, copies, and odd rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, width))
    rows = []
    for i in range(count):
        centre = 0 if i % 3 == 0 else int(rng.integers(12))
        spread = 0.3 if i % 2 else 0.05
        rows.append((i, int(i % 5 == 0), (centres[centre] + spread * rng.normal(size=width)).tolist()))
    rows += [(count + i, 0, rows[0][2]) for i in range(30)]
    odd = [None, [], [0.0] * width, [NAN] * width, [INF] + [1.0] * (width - 1), [None] + [1.0] * (width - 1), rows[1][2][:3], [1e30] * width, [2e-30] * width]
    rows += [(1000 + i, 1, v) for i, v in enumerate(odd)]
    rows += [(2000, None, rows[0][2]), (None, 0, rows[0][2])]
    return [(*r, "clash", "clash") for r in rows]


def usable(rows, width=20):
    for vec_id, label, vector, *_ in rows:
        if vec_id is None or label is None or not vector or any(x is None or not np.isfinite(x) for x in vector):
            continue
        yield vec_id, label, np.r_[np.float32(vector).astype(float), np.zeros(width - len(vector))]


@pytest.mark.parametrize("threshold", [0.93, 0.6])
def test_near_copies_equal_a_full_comparison(spark, threshold, monkeypatch):
    # Small blocks and tiles, so that the sample fills many of them.
    monkeypatch.setattr(embedding_links, "TILE", 32)
    monkeypatch.setattr(embedding_links, "BLOCK_BYTES", 1)
    rows = rows_around_centres()
    found = embedding_links.link_near_copies(spark.createDataFrame(rows, SCHEMA), threshold)
    assert found.columns == ["vec_id", "label", "n_links", "component_id", "kept"]
    kept = [r for r in usable(rows) if r[2].any()]
    x = np.array([v / np.abs(v).max() for _, _, v in kept])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = (x @ x.T >= threshold) & np.equal.outer([r[1] for r in kept], [r[1] for r in kept])
    np.fill_diagonal(linked, False)
    assert linked.sum() > 1000
    least = np.array([r[0] for r in kept])
    while (least != (new := np.minimum(least, np.where(linked, least, 10**9).min(axis=1)))).any():
        least = new
    want = {r[0]: (0, r[0], True) for r in rows} | {None: (0, None, True)}
    want |= {r[0]: (n, c, c == r[0]) for r, n, c in zip(kept, linked.sum(axis=1), least)}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()}
    assert len(got) == len(rows) and got == want


def test_no_vectors_no_links(spark):
    assert embedding_links.link_near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    nothing = spark.createDataFrame([(1, 1, None, "", ""), (1, 1, None, "", "")], SCHEMA)
    assert [tuple(r) for r in embedding_links.link_near_copies(nothing).collect()] == [(1, 1, 0, 1, True)] * 2


def test_copies_of_one_id_link_with_each_other(spark):
    twice = spark.createDataFrame([(5, 1, [1.0, 2.0], "", "")] * 2, SCHEMA)
    assert [(r.n_links, r.component_id) for r in embedding_links.link_near_copies(twice).collect()] == [(1, 5)] * 2


def brute_negatives(rows, anchors, positives, negatives, low, high):
    every = list(usable(rows))
    out = set()
    for a, label, v in usable(anchors):
        ranked = sorted((-int(x @ v), i, l) for i, l, x in every if i != a)
        for score, p, _ in [r for r in ranked if r[2] == label][:positives]:
            window = [(i, -s) for s, i, l in ranked if l != label and -score * low <= -s * 100 <= -score * high]
            out |= {(a, p, rank, i, -score, s) for rank, (i, s) in enumerate(window[:negatives], 1)}
    return out


@pytest.mark.parametrize("wanted", [(5, 3, 50, 95), (2, 4, 0, 100), (8, 1, 20, 60)])
def test_hard_negatives_equal_a_full_comparison(spark, wanted, monkeypatch):
    # Several rounds of anchors, compared a few at a time.
    monkeypatch.setattr(hard_negatives, "ROUND_BYTES", 20 * 8 * 40)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 7)
    rows = [(r[0], r[1], None if r[2] is None else [x if x is None or not np.isfinite(x) else float(np.rint(3 * x)) for x in r[2]]) for r in rows_around_centres() if r[0] not in (1007, 1008)]
    anchors = [r for r in rows if r[0] is None or r[0] % 4 == 0]
    schema = "vec_id long, label int, vector array<double>"
    frame = lambda r: spark.createDataFrame(r, schema)
    found = hard_negatives.mine(frame(rows), frame(anchors + anchors[:3]), *wanted)
    got = [tuple(r) for r in found.collect()]
    want = brute_negatives(rows, anchors, *wanted)
    assert len(want) > 100 and len(got) == len(want) and set(got) == want


def test_no_anchors_no_negatives(spark):
    rows = spark.createDataFrame([(1, 1, [1.0]), (2, 1, [1.0])], "vec_id long, label int, vector array<double>")
    assert hard_negatives.mine(rows, rows.where("false")).count() == 0
    assert hard_negatives.mine(rows.where("false"), rows).count() == 0
    assert hard_negatives.mine(rows, rows).count() == 0
