"""The binary label matrix and its join to the embedding vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.vectors import VECTOR_WIDTH
from panelkit.operators.vectors import valid_vectors
from panelkit.sources import sinks


def usable_labels(labels: DataFrame, evkey: str | None = None) -> DataFrame:
    """Label rows with a rid and a label, optionally of one task."""
    out = labels.where(F.col("rid").isNotNull() & F.col("label").isNotNull())
    return out.where(F.col("evkey") == F.lit(evkey)) if evkey is not None else out


def join_vectors_labels(vectors: DataFrame, labels: DataFrame, evkey: str | None = None, width: int = VECTOR_WIDTH) -> DataFrame:
    """Model input rows: every usable label row paired with every valid vector of its rid.

    Null rids never match; repeated label rows and recomputed vectors multiply.
    Without ``evkey`` all tasks are joined and ``evkey`` is kept as a column.
    """
    lab = usable_labels(labels, evkey).select("rid", "evkey", "label")
    vec = valid_vectors(vectors, width).select("rid", "bottleneck", "computed_at")
    joined = lab.join(vec, "rid")
    if evkey is not None:
        return joined.select("rid", "label", "bottleneck", "computed_at")
    return joined.select("evkey", "rid", "label", "bottleneck", "computed_at")


def label_conflicts(labels: DataFrame) -> DataFrame:
    """(evkey, rid) pairs carrying both labels, with the count of each."""
    return (
        usable_labels(labels)
        .groupBy("evkey", "rid")
        .agg(F.count_if(F.col("label") == 0).alias("zeros"), F.count_if(F.col("label") == 1).alias("ones"))
        .where((F.col("zeros") > 0) & (F.col("ones") > 0))
    )


def task_label_summary(labels: DataFrame, vectors: DataFrame, width: int = VECTOR_WIDTH) -> DataFrame:
    """Per task: rows, nulls, distinct rids, positives, conflicts and vector coverage."""
    rows = labels.groupBy("evkey").agg(
        F.count(F.lit(1)).alias("label_rows"),
        F.count_if(F.col("rid").isNull()).alias("null_rids"),
        F.count_if(F.col("label").isNull()).alias("null_labels"),
    )
    per_rid = usable_labels(labels).groupBy("evkey", "rid").agg(
        F.max(F.col("label") == 1).alias("pos"), F.max(F.col("label") == 0).alias("neg")
    )
    with_vec = valid_vectors(vectors, width).select("rid").distinct().withColumn("has_vector", F.lit(True))
    rid_stats = (
        per_rid.join(with_vec, "rid", "left")
        .groupBy("evkey")
        .agg(
            F.count(F.lit(1)).alias("rids"),
            F.count_if("pos").alias("positive_rids"),
            F.count_if(F.col("pos") & F.col("neg")).alias("conflicting_rids"),
            F.count_if(F.coalesce("has_vector", F.lit(False))).alias("rids_with_vector"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return rows.join(rid_stats, "evkey", "left").select(
        "evkey", "label_rows", "null_rids", "null_labels",
        *[F.coalesce(c, zero).alias(c) for c in ("rids", "positive_rids", "conflicting_rids", "rids_with_vector")],
    )


def partition_label_matrix(labels: DataFrame, out_dir: str) -> DataFrame:
    """Write ``<out_dir>/evkey2=<evkey>/`` per task (replacing only those folders);
    return the rows written per task."""
    sinks.write_partitioned(labels.select("rid", "evkey", "label", F.col("evkey").alias("evkey2")), out_dir, "evkey2")
    return labels.groupBy("evkey").agg(F.count(F.lit(1)).alias("rows"))
