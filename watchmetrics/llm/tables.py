"""Reading tables and storing intermediate ones in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchmetrics.sources.storage import fresh_dir
from watchmetrics.sources.tables import table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Stored texts stay there while later steps run; zstd makes them a third smaller than Spark's default codec.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
