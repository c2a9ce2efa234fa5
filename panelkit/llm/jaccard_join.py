"""N-gram Jaccard join: exact links between documents whose word shingles overlap.

Two sets of sizes a and b with a Jaccard similarity of at least p percent differ in
at most H = (a + b) (100 - p) / (100 + p) shingles. The universe of shingle hashes is
cut into more than H ranges, so that linked sets agree in at least one range, or into
half as many, of which one then differs by at most one shingle. Sizes fall into bands,
and each band has its own cut. A document is indexed by the digests of its ranges, for
its own band and for the next larger one. Where ranges may differ by one shingle, it is
also indexed by every digest that is left when one shingle is deleted.

Documents that share a digest, directly or through others, are candidates. Among many
documents, short ranges of common shingles agree by chance and tie unrelated documents
together. So there are more ranges than needed, and a document skips those with the fewest
uncommon shingles. Groups that are still too large for one task are therefore indexed again under another order of
the universe: linked documents agree in some range of every order, others seldom do so twice.
The whole shingle sets of what is left are then compared exactly. Equal sets are one class, represented by its
smallest ``doc_id``; only classes are compared, and only until it is known what is
connected, so no task holds or emits all pairs of a large group.

Words are runs without ``[\\x20\\x09-\\x0D]``, with A-Z lower-cased. A text with fewer
words than a shingle is one shingle; a null text or one without words has no shingle and
links to nothing. Rows without ``doc_id`` get no component. Rows that repeat a ``doc_id``
are one document as far as links go.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkit.llm.common import WordHashes, connected_components, materialise, mix, quoted
from panelkit.session import broadcast_if_bounded, ship_package

# Shingles of candidate sets that one task compares at once.
BLOCK_SHINGLES = 1 << 21
# In the cost of a cut: how many sets of a band may agree by chance in a range without
# shingles, and how many digests a document may have at most for ranges that may differ.
BY_CHANCE = 10_000
MOST_DIGESTS = 64
# Shingles are common if this many of so many different sets hold them, whatever the number of documents.
COMMON_IN, COMMON_OF = 3, 10_000
# Further orders of the universe at most, as long as each takes away a tenth of what is in large groups.
MORE_ORDERS = 6


def shingle_set(text: bytes | None, words: int, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct 64-bit hashes of all shingles of the text."""
    h = hashes.of((text or b"").lower().split())
    if not len(h):
        return h
    n = min(words, len(h))
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    total = np.full(len(h) - n + 1, n, np.uint64)
    for i in range(n):
        total += h[i : len(h) - n + 1 + i] * factors[i]
    return np.unique(mix(total))


@lru_cache(maxsize=None)
def band_tops(percent: int) -> np.ndarray:
    """The largest size of every band; a set links only into its own and adjacent bands."""
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, tops[-1] * 100 // percent))
    return np.array(tops)


@lru_cache(maxsize=4096)
def cut(band: int, percent: int) -> tuple[np.ndarray, int, bool]:
    """How sets are cut to link with sets of ``band``: the starts of the ranges, how many
    ranges of the fewest uncommon shingles need no digest, and whether ranges may differ by one.

    More ranges than needed leave a document free to skip its emptiest ones, which
    agree by chance. Ranges that may differ by one are twice as long, so they say more,
    but take a digest for each shingle: only small sets can afford them.
    """
    top = int(band_tops(percent)[band])
    differ = 2 * top * (100 - percent) // (100 + percent)
    if not differ:
        return np.zeros(0, np.uint64), 0, False
    spare = (differ + 1) // 5
    exact, loose = differ + 1 + spare, (differ + 2) // 2
    chance = lambda ranges: 1 + BY_CHANCE * np.exp(-top / ranges)
    may_differ = top + loose <= MOST_DIGESTS and (top + loose) * chance(loose) < exact * chance(exact)
    n = loose if may_differ else exact
    starts = np.array([(i << 64) // n for i in range(n)], dtype=np.uint64)
    return starts, 0 if may_differ else spare, may_differ


def digests(shingles: np.ndarray, percent: int, order: int = 0, common: np.ndarray = np.zeros(0, np.uint64)) -> np.ndarray:
    """The digests under which a set is indexed; two linked, different sets share one in every ``order``.

    That holds for any sorted ``common`` shingles, as long as they are the same for all sets.
    """
    if percent >= 100:  # only equal sets link, and they are one class anyway
        return np.zeros(0, np.uint64)
    rare = np.ones(len(shingles), bool)
    if len(common):
        rare = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] != shingles
    if order:
        shingles = mix(shingles + np.uint64(order))
        moved = np.argsort(shingles)
        shingles, rare = shingles[moved], rare[moved]
    uncommon = np.concatenate([[0], np.cumsum(rare)])
    tops = band_tops(percent)
    own = int(np.searchsorted(tops, len(shingles)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0x9E3779B97F4A7C15)), dtype=np.uint64)])
    out = []
    for band in (own, own + 1):
        starts, spare, may_differ = cut(band, percent)
        if not len(starts):
            continue
        at = np.append(np.searchsorted(shingles, starts), len(shingles))
        whole, sizes = sums[at[1:]] - sums[at[:-1]], np.diff(at)
        salt = mix(np.arange(len(starts), dtype=np.uint64) + np.uint64(band << 32))
        if may_differ:
            of = np.repeat(np.arange(len(starts)), sizes)
            out.append(mix((whole[of] - np.diff(sums)) ^ salt[of]))
            out.append(mix(whole ^ salt))
        else:
            # Ranges that agree are worth the same to both sets. More than ``spare`` agree, so
            # both keep the one of them that is worth most.
            worth = np.diff(uncommon[at]) * (len(shingles) + 1) + sizes
            least = np.partition(worth, spare)[spare]
            out.append(mix(whole ^ salt)[worth >= least])
    return np.unique(np.concatenate(out)) if out else np.zeros(0, np.uint64)


def links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of linked sets that connect all that is connected among ``sets``.

    Walks from set to linked set; an inverted index of the shingles of sets not yet
    reached gives the sizes of all intersections at once.
    """
    found: list[tuple[int, int]] = []
    sizes = np.array([len(s) for s in sets])
    left = np.ones(len(sets), bool)
    terms, flat = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])

    def index() -> tuple[np.ndarray, np.ndarray]:
        owner = np.repeat(np.arange(len(sets)), sizes)
        held = left[owner]
        order = np.argsort(flat[held], kind="stable")
        return owner[held][order], np.concatenate([[0], np.cumsum(np.bincount(flat[held], minlength=len(terms)))])

    holders, ptr = index()
    indexed = len(sets)
    for start in range(len(sets)):
        if not left[start]:
            continue
        left[start] = False
        reached = [start]
        while reached:
            x = reached.pop()
            if left.sum() < indexed // 2:
                holders, ptr = index()
                indexed = int(left.sum())
            own = flat[bounds[x] : bounds[x + 1]]
            own = own[ptr[own + 1] > ptr[own]]
            if not len(own):
                continue
            shared = np.bincount(np.concatenate([holders[ptr[t] : ptr[t + 1]] for t in own]), minlength=len(sets))
            linked = np.flatnonzero(left & (100 * shared >= percent * (sizes + sizes[x] - shared)))
            left[linked] = False
            reached += linked.tolist()
            found += [(x, int(y)) for y in linked]
    return found


def _common_shingles(docs: DataFrame, classes: DataFrame, words: int) -> np.ndarray:
    """The sorted hashes of shingles that many different sets hold, judged by some of the ``classes``.

    They only decide which ranges are skipped, never what links.
    """
    parts = max(1, classes.count() // COMMON_OF)
    some = classes.where(F.pmod(F.xxhash64("set_digest"), F.lit(parts)) == 0).select("node")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for text in batch.column("text"):
                yield pa.RecordBatch.from_arrays([pa.array(shingle_set(text.as_py(), words, hashes).view(np.int64))], names=["shingle"])

    texts = docs.join(F.broadcast(some), quoted("doc_id") == F.col("node"), "left_semi").select(quoted("text").cast("binary").alias("text"))
    found = texts.mapInArrow(shingles, "shingle long").groupBy("shingle").count().where(F.col("count") >= COMMON_IN).select("shingle")
    return np.sort(found.toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def _profiles(docs: DataFrame, words: int, percent: int, common: Broadcast | None = None, order: int = 0) -> DataFrame:
    """``doc_id, n_shingles, set_digest, digests`` of every row; no digests unless ``common`` shingles are given.

    Digests take as much room as the texts, so they are worked out when needed, not stored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import blake2b

        hashes = WordHashes()
        for batch in batches:
            sizes, whole, found = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), words, hashes)
                sizes.append(len(shingles))
                whole.append(blake2b(shingles.tobytes(), digest_size=16).digest())
                found.append(digests(shingles, percent, order, common.value) if common and len(shingles) else shingles[:0])
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            flat = np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64)
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(whole, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_digest", "digests"])

    named = docs.select(quoted("doc_id").alias("doc_id"), quoted("text").cast("binary").alias("text"))
    return named.mapInArrow(profile, f"doc_id {kind}, n_shingles long, set_digest binary, digests array<long>")


def _candidates(classes: DataFrame) -> DataFrame:
    """``node, root`` of the classes of one ``group`` that share digests, directly or through others."""
    indexed = classes.select("node", "group", F.explode("digests").alias("digest"))
    least = F.min("node").over(Window.partitionBy("group", "digest"))
    edges = indexed.select(F.col("node").alias("b"), least.alias("a")).where("a <> b")
    return connected_components(edges)


def _thinned(docs: DataFrame, candidates: DataFrame, words: int, percent: int, common: Broadcast) -> DataFrame:
    """``candidates`` whose large groups are parted by further orders of the universe."""
    before = None
    for order in range(1, MORE_ORDERS + 1):
        totals = candidates.groupBy("root").agg(F.sum("n_shingles").alias("total")).where(F.col("total") > BLOCK_SHINGLES)
        now = totals.agg(F.sum("total")).first()[0]
        if not now or before and now > 0.9 * before:
            break
        before, crowds = now, broadcast_if_bounded(totals.select("root"))
        crowded = candidates.join(crowds, "root", "left_semi")
        inside = crowded.select("node", F.col("root").alias("group"))
        texts = docs.join(broadcast_if_bounded(inside), quoted("doc_id") == F.col("node"), "left_semi")
        indexed = _profiles(texts, words, percent, common, order).select(F.col("doc_id").alias("node"), "digests")
        parted = _candidates(indexed.join(broadcast_if_bounded(inside), "node")).join(crowded.select("node", "n_shingles"), "node")
        alone = candidates.join(crowds, "root", "left_anti")
        candidates = materialise(alone.unionByName(parted), "candidates")
    return candidates


def _verified(docs: DataFrame, candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """Exact links ``a, b`` that connect all linked candidates.

    A large group of candidates is parted by size, as only sets of like size link. The sets
    of a part are dealt into blocks of bounded size, and every two blocks are compared in a
    task of their own.
    """

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for nodes, texts in _groups(frames):
            pairs = links([shingle_set(t, words, hashes) for t in texts], percent)
            if pairs:
                yield pd.DataFrame([(nodes[x], nodes[y]) for x, y in pairs], columns=["a", "b"])

    # Linked sets lie in the same or adjacent bands of this logarithm of their size.
    band = F.floor(F.log("n_shingles") / float(np.log(100 / percent) * 1.0001 if percent < 100 else 1)).cast("int")
    total = candidates.groupBy("root").agg(F.sum("n_shingles").alias("total"))
    parts = F.when(F.col("total") <= BLOCK_SHINGLES, F.array(F.lit(0))).otherwise(F.array(band, band + 1))
    dealt = candidates.join(total, "root").select("node", "root", "n_shingles", F.explode(parts).alias("part"))
    load = dealt.groupBy("root", "part").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = dealt.join(load, ["root", "part"]).groupBy("node", "root").agg(F.collect_list(F.struct("part", "blocks")).alias("parts"))

    # Texts travel, as they take less room than the hashes of their shingles.
    texts = docs.select(quoted("doc_id").alias("node"), quoted("text").cast("binary").alias("text"))
    texts = texts.join(broadcast_if_bounded(members), "node").select("root", "node", "text", F.inline("parts"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = texts.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    key = ["root", "part", "one", "two"]
    pairs = pairs.select("root", "part", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "node", "text")
    ordered = pairs.repartition(*key).sortWithinPartitions(*key, "node")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return ordered.mapInPandas(compared, f"a {kind}, b {kind}").where("a <> b")


def _groups(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list[bytes]]]:
    """The nodes and texts of consecutive rows of one group and pair of blocks.

    Most groups hold two or three texts, so rows are gathered one by one.
    """
    last, nodes, texts = None, [], []
    for frame in frames:
        for *key, node, text in frame[["root", "part", "one", "two", "node", "text"]].itertuples(index=False):
            if key != last:
                if nodes:
                    yield nodes, texts
                last, nodes, texts = key, [], []
            nodes.append(node)
            texts.append(text)
    if nodes:
        yield nodes, texts


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Documents link when ``100 * |intersection| >= percent * |union|`` of their sets of
    ``words``-word shingles. ``component_id`` is the smallest ``doc_id`` that links reach.
    """
    ship_package(docs.sparkSession)
    profiles = materialise(_profiles(docs, words, percent).drop("digests"), "shingle-profiles")
    linkable = "doc_id is not null and n_shingles > 0"
    known = profiles.where(linkable)
    classes = materialise(
        known.groupBy("set_digest").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.count("*").alias("copies")), "shingle-classes"
    )
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, classes, words))
    # One row of each class brings its digests.
    firsts = _profiles(docs, words, percent, common).where(linkable).select("doc_id", "set_digest", "digests").join(
        broadcast_if_bounded(classes.where("copies > 1").select("set_digest", "node")), "set_digest", "left"
    ).where("node is null or node = doc_id").select(F.col("doc_id").alias("node"), "digests")
    candidates = _candidates(firsts.withColumn("group", F.lit(0))).join(classes.select("node", "n_shingles"), "node")
    candidates = _thinned(docs, materialise(candidates, "candidates"), words, percent, common)
    member = known.select("doc_id", "set_digest").join(
        broadcast_if_bounded(classes.where("copies > 1").select("set_digest", "node")), "set_digest"
    )
    same = member.where("node <> doc_id").select(F.col("node").alias("a"), F.col("doc_id").alias("b"))
    linked = connected_components(_verified(docs, candidates, words, percent).union(same))
    ties = linked.select(F.col("node").alias("doc_id"), F.col("root").alias("component_id"))
    return profiles.select("doc_id", "n_shingles").join(ties, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: of linked documents, the one with the
    smallest ``doc_id`` stays. Of rows that are equal in ``doc_id`` and ``text`` one stays.
    Rows without ``doc_id`` all stay, as nothing can be said of them.
    """
    found = materialise(jaccard_components(docs, words, percent), "components")
    copies = found.where("doc_id <> component_id").select(F.col("doc_id").alias("_copy")).distinct()
    rest = docs.join(broadcast_if_bounded(copies), quoted("doc_id") == F.col("_copy"), "left_anti")
    repeated = found.where("doc_id is not null").groupBy(F.col("doc_id").alias("_repeated")).count().where("count > 1").select("_repeated")
    if repeated.isEmpty():
        return rest
    repeated = broadcast_if_bounded(repeated)
    once = rest.join(repeated, quoted("doc_id") == F.col("_repeated"), "left_anti")
    return once.union(rest.join(repeated, quoted("doc_id") == F.col("_repeated"), "left_semi").dropDuplicates(["doc_id", "text"]))
