"""The Merkle manifest against a plain list version, over groups of very different sizes."""

import hashlib

import pytest
from pyspark.sql import functions as F

from panelkit.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root of a list of nodes, and each node's siblings from the bottom up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            start = a // 3 * 3
            paths[i].append(("".join(nodes[start:a]), "".join(nodes[a + 1 : start + 3])))
            at[i] = a // 3
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


# Blocks hold 243 nodes: sizes around one, and enough for a second stage.
SIZES = {None: 4, "": 1, "a": 2, "b": 3, "é": 10, "~": 243, "z": 244, "hot": 1500}


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: a null id, and a row that is there twice."""
    out = [(None if (s, i) == ("é", 0) else i * 7 % 5000, s, f"text {i}\n{s}", "clash") for s, n in SIZES.items() for i in range(n)]
    return out + [out[-1]]


def test_manifest_equals_a_plain_tree(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string, Root string").repartition(5)
    leaves = frame.select("*", merkle.row_digest(*map(F.col, ("doc_id", "source", "text"))).alias("leaf"))
    found = merkle.manifest(leaves).withColumn("folded", merkle.fold(F.col("leaf"), F.col("path"))).withColumn("proof", merkle.path_digest(F.col("path")))
    assert found.columns == ["doc_id", "source", "text", "leaf", "subroot", "root", "path", "folded", "proof"]

    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for doc_id, source, text, _ in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id, digest(*map(value, (doc_id, source, text)))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for *_, leaf in sorted(groups[s])]) for s in names}
    root, tops = tree([trees[s][0] for s in names])
    want = []
    for source, top in zip(names, tops):
        for (_, doc_id, leaf), path in zip(sorted(groups[source]), trees[source][1]):
            siblings = [a + b for a, b in path + top]
            want.append((str(doc_id), str(source), leaf, trees[source][0], root, root, digest(*siblings)))
    columns = ["leaf", "subroot", "root", "folded", "proof"]
    assert sorted((str(r.doc_id), str(r.source), *(r[c] for c in columns)) for r in found.collect()) == sorted(want)


def test_a_changed_row_leads_elsewhere(spark, rows):
    leaves = spark.createDataFrame(rows, "doc_id long, source string, text string, note string").select("doc_id", "source", F.sha2("text", 256).alias("leaf"))
    found = merkle.manifest(leaves)
    assert found.where(merkle.fold(F.sha2("leaf", 256), F.col("path")) == F.col("root")).isEmpty()


def test_small_datasets(spark):
    leaf = digest("row")
    one = spark.createDataFrame([(1, None, leaf)], "doc_id long, source string, leaf string")
    row = merkle.manifest(one).withColumn("proof", merkle.path_digest(F.col("path"))).first()
    assert (row.subroot, row.root, row.path, row.proof) == (leaf, leaf, [], digest())
    assert merkle.manifest(one.where("false")).count() == 0
