"""Row numbering within groups that never gathers a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchmetrics.sources.storage import stage, target_partitions


def number_rows(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str = "_pos",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: each row's 0-based position within its ``group`` in ``order``
    (which must be total within a group), plus ``_group_rows``, the group's size.

    ``row_number`` over a window partitioned by the group would put a whole
    group in one task. Here rows are range-partitioned by (group, order), so a
    large group spans several tasks; a row's position is its position inside
    its task plus the group's row count in earlier tasks, which comes from a
    table of one row per task and group. The placement is checkpointed so that
    the counts and the rows agree even when tasks are retried.
    """
    group = list(group)
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    parts = partitions or target_partitions(df.sparkSession)
    placed = stage(df.repartitionByRange(parts, *[F.col(g) for g in group], *order)
                   .withColumn("_pid", F.spark_partition_id()))
    counts = placed.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(*group, "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"),
                          F.sum("_n").over(Window.partitionBy(*group)).alias("_group_rows"))
    local = Window.partitionBy(*group, "_pid").orderBy(*order)
    ranked = placed.withColumn("_local", F.row_number().over(local) - 1)
    b = bases.select(*[F.col(g).alias(f"_b_{g}") for g in group], F.col("_pid").alias("_b_pid"), "_base",
                     "_group_rows")
    out = ranked.join(b, [ranked[g].eqNullSafe(b[f"_b_{g}"]) for g in group] + [ranked["_pid"] == b["_b_pid"]])
    return out.withColumn(name, F.col("_base") + F.col("_local")) \
        .drop("_pid", "_local", "_base", "_b_pid", *[f"_b_{g}" for g in group])
