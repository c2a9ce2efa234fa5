"""Exact ranks and running totals without a single-partition window.

A global ``row_number()`` or running sum over a whole table runs in one task.
Here rows are range-partitioned on ``(group, order)`` instead, the partition
assignment is frozen with a reliable checkpoint, per-partition totals (a table
of groups x partitions) give each partition its offset, and windows run only
within one (group, partition). Equal sort keys always land in one partition,
so ties are handled exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkit.session import cut_lineage

_PID = "_range_pid"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    return partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def running_totals(
    df: DataFrame,
    group: list[str],
    order: list[str | Column],
    sums: list[str],
    partitions: int | None = None,
    prefix: str = "before_",
) -> DataFrame:
    """Add ``before_<c>``: the sum of ``c`` over rows strictly earlier in ``order``
    within the same ``group`` (rows with equal order keys count by row order, so
    pre-aggregate to one row per key when ties must share a total)."""
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ranged = df.repartitionByRange(_partitions(df, partitions), *[F.col(g) for g in group], *order_cols)
    ranged = cut_lineage(ranged.withColumn(_PID, F.spark_partition_id()))
    totals = ranged.groupBy(*group, _PID).agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    w_parts = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group, _PID, *[F.coalesce(F.sum(f"_t_{c}").over(w_parts), F.lit(0)).alias(f"_o_{c}") for c in sums]
    )
    w_rows = Window.partitionBy(*group, _PID).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.select(
        "*", *[F.coalesce(F.sum(c).over(w_rows), F.lit(0)).alias(f"_w_{c}") for c in sums]
    )
    joined = within.join(F.broadcast(offsets), [*group, _PID])
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_o_{c}") + F.col(f"_w_{c}")).alias(f"{prefix}{c}") for c in sums],
    )


def exact_rank(df: DataFrame, group: list[str], order: list[str | Column], partitions: int | None = None) -> DataFrame:
    """Add ``rank0``: the 0-based position of each row in ``order`` within ``group``."""
    ones = df.withColumn("_one", F.lit(1).cast("bigint"))
    ranked = running_totals(ones, group, order, ["_one"], partitions, prefix="_rank")
    return ranked.withColumnRenamed("_rank_one", "rank0").drop("_one")
