"""Embedding vectors: validation, current state, long form and feature statistics.

Per-feature statistics use MLlib's ``Summarizer`` (one pass, no explode);
quantiles use one ``percentile_approx`` sketch per feature, merged map-side.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.vectors import VECTOR_WIDTH, as_doubles, invalid_reason, is_valid_vector

VECTOR_KEY = ["rid", "computed_at"]
VECTOR_COLUMNS = ["rid", "bottleneck", "computed_at", "model_version"]


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """One row per (rid, computed_at); rows sharing both are copies."""
    return vectors.groupBy(*VECTOR_KEY).agg(
        F.first("bottleneck").alias("bottleneck"), F.first("model_version").alias("model_version")
    ).select(*VECTOR_COLUMNS)


def invalid_vectors(vectors: DataFrame, width: int = VECTOR_WIDTH) -> DataFrame:
    """Distinct vectors that cannot be model input, with the reason and length."""
    return (
        distinct_vectors(vectors)
        .select("rid", "computed_at", "bottleneck", invalid_reason("bottleneck", width).alias("reason"))
        .where(F.col("reason").isNotNull())
        .select("rid", "computed_at", "reason", F.size("bottleneck").cast("int").alias("length"))
        .withColumn("length", F.when(F.col("reason") == F.lit("null_vector"), F.lit(None).cast("int")).otherwise(F.col("length")))
    )


def validate_vectors(vectors: DataFrame, quarantine_path: str | None = None, width: int = VECTOR_WIDTH) -> DataFrame:
    """Invalid vectors; with a path, their full rows are written to a quarantine table."""
    bad = invalid_vectors(vectors, width)
    if quarantine_path:
        distinct_vectors(vectors).join(bad, VECTOR_KEY).write.mode("overwrite").parquet(quarantine_path)
    return bad


def valid_vectors(vectors: DataFrame, width: int = VECTOR_WIDTH) -> DataFrame:
    return vectors.where(is_valid_vector("bottleneck", width))


def latest_vectors(vectors: DataFrame, width: int = VECTOR_WIDTH) -> DataFrame:
    """The most recently computed valid vector of every rid.

    ``max_by`` aggregates map-side, so a rid recomputed many times costs one
    partial row per partition.
    """
    latest = F.max_by(F.struct("bottleneck", "computed_at", "model_version"), "computed_at").alias("v")
    return valid_vectors(vectors, width).groupBy("rid").agg(latest).select("rid", "v.bottleneck", "v.computed_at", "v.model_version")


def expand_features(vectors: DataFrame, width: int = VECTOR_WIDTH) -> DataFrame:
    """Long form: one row per (rid, computed_at, feature) of every distinct valid vector."""
    return (
        distinct_vectors(valid_vectors(vectors, width))
        .select("rid", "computed_at", F.posexplode(as_doubles("bottleneck")).alias("feature", "value"))
        .select("rid", "computed_at", F.col("feature").cast("int").alias("feature"), "value")
    )


def with_features(df: DataFrame, column: str = "bottleneck", out: str = "features") -> DataFrame:
    """Add an MLlib dense vector of the elements as doubles."""
    return df.withColumn(out, array_to_vector(as_doubles(column)))


def feature_stats(vectors: DataFrame) -> DataFrame:
    """Per feature: n, mean, population standard deviation, min and max."""
    feats = with_features(vectors)
    summary = feats.agg(
        Summarizer.metrics("count", "mean", "variance", "min", "max").summary(F.col("features")).alias("s")
    )
    n = F.col("s.count")
    pop_var = F.transform(
        vector_to_array(F.col("s.variance")), lambda v: F.when(n > 1, v * (n - 1) / n).otherwise(F.lit(0.0))
    )
    zipped = F.arrays_zip(
        vector_to_array(F.col("s.mean")).alias("mean"),
        pop_var.alias("var"),
        vector_to_array(F.col("s.min")).alias("min"),
        vector_to_array(F.col("s.max")).alias("max"),
    )
    return summary.select(n.alias("n"), F.posexplode(zipped).alias("feature", "z")).select(
        F.col("feature").cast("int").alias("feature"),
        F.col("n").cast("bigint").alias("n"),
        F.col("z.mean").alias("mean"),
        F.sqrt(F.greatest(F.col("z.var"), F.lit(0.0))).alias("stddev"),
        F.col("z.min").alias("min"),
        F.col("z.max").alias("max"),
    )


def feature_quantiles(vectors: DataFrame, probabilities: list[float] | None = None, width: int = VECTOR_WIDTH, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of every feature: one mergeable sketch per feature,
    built map-side over the (feature, value) stream and merged per feature."""
    probabilities = probabilities or [round(0.1 * i, 1) for i in range(1, 10)]
    long = vectors.select(F.posexplode(as_doubles("bottleneck")).alias("feature", "x"))
    sketches = long.groupBy("feature").agg(F.percentile_approx("x", probabilities, accuracy).alias("values"))
    probs = F.array(*[F.lit(p) for p in probabilities])
    return sketches.select(
        F.col("feature").cast("int").alias("feature"), F.posexplode("values").alias("k", "value")
    ).select("feature", F.element_at(probs, F.col("k") + 1).alias("quantile"), "value")
