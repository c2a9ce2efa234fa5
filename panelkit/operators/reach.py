"""Audience reach: how many distinct respondents hold each answer.

Distinct counts are computed as ``groupBy(key, ID)`` then ``groupBy(key)``,
both with map-side partial aggregation, so a placeholder ID holding a large
share of all rows costs one row per key it holds. The taxonomy side is joined
by (size-checked) broadcast and only after the heavy aggregation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkit.functions.keys import non_empty_keys, split_keys, utc_month
from panelkit.operators.attributes import (
    LINE_KEY,
    MULTI_SELECT,
    attribute_column_name,
    collect_catalog,
    drop_header_rows,
    record_lines,
    single_select_lookup,
)
from panelkit.session import broadcast_if_bounded, cut_lineage, ship_package


def _held(records: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Distinct (ID, key) for non-null IDs and keys known to the taxonomy."""
    tax_keys = taxonomy.where(F.col("AttributeKey").isNotNull()).select("survey_value_key").distinct()
    pairs = drop_header_rows(records).where(F.col("ID").isNotNull()).select(
        "ID", F.explode(F.array_distinct(split_keys("ATTRIBUTES"))).alias("survey_value_key")
    )
    return pairs.join(broadcast_if_bounded(tax_keys), "survey_value_key", "left_semi").distinct()


def total_ids(records: DataFrame) -> int:
    """Distinct non-null IDs of the non-header rows (one scalar)."""
    return drop_header_rows(records).where(F.col("ID").isNotNull()).select("ID").distinct().count()


def _answers(taxonomy: DataFrame) -> DataFrame:
    return taxonomy.where(F.col("AttributeKey").isNotNull()).select("AttributeKey", "survey_value_key").distinct()


def value_reach(records: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per (AttributeKey, key): distinct IDs holding it (0 if none) and their share."""
    counts = _held(records, taxonomy).groupBy("survey_value_key").agg(F.count(F.lit(1)).alias("ids"))
    n = total_ids(records)
    return (
        _answers(taxonomy)
        .join(counts, "survey_value_key", "left")
        .select(
            "AttributeKey",
            "survey_value_key",
            F.coalesce("ids", F.lit(0)).cast("bigint").alias("ids"),
            (F.coalesce("ids", F.lit(0)) / F.lit(n) if n else F.lit(0.0)).cast("double").alias("share"),
        )
    )


def approx_value_reach(records: DataFrame, taxonomy: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Like :func:`value_reach` from HyperLogLog++ sketches merged map-side.

    No distinct (ID, key) set is ever materialised, so the shuffle carries one
    sketch per key and partition. ``rsd`` is the relative standard deviation.
    """
    tax_keys = taxonomy.where(F.col("AttributeKey").isNotNull()).select("survey_value_key").distinct()
    pairs = drop_header_rows(records).where(F.col("ID").isNotNull()).select(
        "ID", F.explode(split_keys("ATTRIBUTES")).alias("survey_value_key")
    )
    est = (
        pairs.join(broadcast_if_bounded(tax_keys), "survey_value_key", "left_semi")
        .groupBy("survey_value_key")
        .agg(F.approx_count_distinct("ID", rsd).alias("ids_estimate"))
    )
    return _answers(taxonomy).join(est, "survey_value_key", "left").select(
        "AttributeKey", "survey_value_key", F.coalesce("ids_estimate", F.lit(0)).cast("bigint").alias("ids_estimate")
    )


def top_values(reach: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` answers held by most IDs per attribute (ties by key, binary order)."""
    w = Window.partitionBy("AttributeKey").orderBy(F.desc("ids"), F.asc("survey_value_key"))
    return (
        reach.where(F.col("ids") > 0)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("AttributeKey", "rank", "survey_value_key", "ids")
    )


def value_reach_by_month(records: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Distinct IDs per (collection month, AttributeKey, key), non-zero only."""
    tax_keys = taxonomy.where(F.col("AttributeKey").isNotNull()).select("survey_value_key").distinct()
    pairs = (
        drop_header_rows(records)
        .where(F.col("ID").isNotNull() & F.col("answered_at").isNotNull())
        .select(
            "ID",
            utc_month("answered_at").alias("month"),
            F.explode(F.array_distinct(split_keys("ATTRIBUTES"))).alias("survey_value_key"),
        )
    )
    counts = (
        pairs.join(broadcast_if_bounded(tax_keys), "survey_value_key", "left_semi")
        .distinct()
        .groupBy("month", "survey_value_key")
        .agg(F.count(F.lit(1)).alias("ids"))
    )
    return counts.join(broadcast_if_bounded(_answers(taxonomy)), "survey_value_key").select(
        "month", "AttributeKey", "survey_value_key", "ids"
    )


def list_length_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of non-empty key counts per delivery.

    ``percentile_approx`` merges bounded quantile sketches map-side; its rank
    error is about ``1 / accuracy`` of the delivery's row count.
    """
    lengths = drop_header_rows(records).select(
        "delivery_id", F.size(non_empty_keys(split_keys("ATTRIBUTES"))).alias("n")
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return lengths.groupBy("delivery_id").agg(q.alias("q")).select(
        "delivery_id",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def single_select_value_counts(records: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per single-select attribute, rows per chosen value, null (no answer) included.

    Answers are found once per distinct line and weighted by the line's copies;
    the null count is the remainder of all rows.
    """
    attributes = collect_catalog(taxonomy, records).single_select
    lines = record_lines(records)
    total = drop_header_rows(records).count()
    picks = (
        lines.select(*LINE_KEY, "copies", F.posexplode(split_keys("ATTRIBUTES")).alias("pos", "survey_value_key"))
        .join(broadcast_if_bounded(single_select_lookup(taxonomy)), "survey_value_key")
        .groupBy(*LINE_KEY, "AttributeKey")
        .agg(F.min_by("survey_value_key", "pos").alias("value"), F.first("copies").alias("copies"))
    )
    answered = picks.groupBy("AttributeKey", "value").agg(F.sum("copies").cast("bigint").alias("rows"))
    spark = records.sparkSession
    attrs = spark.createDataFrame([(a,) for a in attributes], "AttributeKey string")
    per_attr = answered.groupBy("AttributeKey").agg(F.sum("rows").alias("answered"))
    unanswered = (
        attrs.join(per_attr, "AttributeKey", "left")
        .select(
            "AttributeKey",
            F.lit(None).cast("string").alias("value"),
            (F.lit(total) - F.coalesce("answered", F.lit(0))).cast("bigint").alias("rows"),
        )
        .where(F.col("rows") > 0)
    )
    out = answered.join(F.broadcast(attrs), "AttributeKey", "left_semi").unionByName(unanswered)
    return out.select("AttributeKey", "value", "rows", (F.col("rows") / F.lit(total) if total else F.lit(0.0)).cast("double").alias("share"))


def _gram_block(names: int):
    """Pandas function: co-occurrence counts of one block of IDs as a Gram matrix."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pd.DataFrame({"a": pd.Series([], dtype="int32"), "b": pd.Series([], dtype="int32"), "n": pd.Series([], dtype="int64")})
        ids, inv = np.unique(pdf["ID"].to_numpy(), return_inverse=True)
        idx = pdf["idx"].to_numpy().astype(np.int64)
        gram = np.zeros((names, names), dtype=np.float64)
        chunk = 4096
        order = np.argsort(inv, kind="stable")
        inv_sorted, idx_sorted = inv[order], idx[order]
        bounds = np.searchsorted(inv_sorted, np.arange(0, len(ids) + chunk, chunk))
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            if hi <= lo:
                continue
            rows = inv_sorted[lo:hi] - inv_sorted[lo]
            x = np.zeros((int(rows.max()) + 1, names), dtype=np.float32)
            x[rows, idx_sorted[lo:hi]] = 1.0
            gram += (x.T @ x).astype(np.float64)
        a, b = np.nonzero(np.triu(gram, 1))
        return pd.DataFrame({"a": a.astype("int32"), "b": b.astype("int32"), "n": gram[a, b].astype("int64")})

    return run


def multi_select_cooccurrence(records: DataFrame, taxonomy: DataFrame, ids_per_block: int = 20_000) -> DataFrame:
    """IDs holding both answers, for every pair of multi-select column names.

    Distinct (ID, name) pairs are hashed by ID into blocks sized from their
    count; each block adds its Gram matrix ``XᵀX`` (names × names, bounded by the
    taxonomy) and the partial matrices are summed. No pair of answers is ever
    emitted per ID, so long answer lists and hot IDs stay cheap.
    """
    ship_package(records.sparkSession)
    spark = records.sparkSession
    multi = (
        taxonomy.where((F.col("attribute_type") == F.lit(MULTI_SELECT)) & F.col("AttributeKey").isNotNull())
        .select("survey_value_key", attribute_column_name().alias("name"))
        .distinct()
    )
    names = sorted(r["name"] for r in multi.select("name").distinct().collect())
    schema = "name_a string, name_b string, ids bigint"
    if len(names) < 2:
        return spark.createDataFrame([], schema)
    index = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "name string, idx int")
    keyed = multi.join(F.broadcast(index), "name").select("survey_value_key", "idx")
    held = (
        _held(records, taxonomy)
        .join(broadcast_if_bounded(keyed), "survey_value_key")
        .select("ID", "idx")
        .distinct()
    )
    held = cut_lineage(held)
    n_ids = held.select("ID").distinct().count()
    blocks = max(1, -(-n_ids // ids_per_block))
    partial = (
        held.withColumn("block", F.pmod(F.xxhash64("ID"), F.lit(blocks)))
        .groupBy("block")
        .applyInPandas(_gram_block(len(names)), "a int, b int, n bigint")
    )
    summed = partial.groupBy("a", "b").agg(F.sum("n").alias("ids"))
    names_arr = F.array(*[F.lit(n) for n in names])
    return summed.select(
        F.element_at(names_arr, F.col("a") + 1).alias("name_a"),
        F.element_at(names_arr, F.col("b") + 1).alias("name_b"),
        F.col("ids").cast("bigint").alias("ids"),
    )
