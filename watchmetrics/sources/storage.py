"""Partition-level replacement on plain Parquet tables, and the shared work folder.

Writes go through Spark's own writer: rows of a partition are replaced with
dynamic partition overwrite, which stages new files and swaps them in at job
commit. A partition whose new content is empty is replaced by overwriting that
partition folder with an empty file, because a dynamic overwrite leaves a
partition alone when no row names it. A dynamic overwrite may read the table that it
writes, since it replaces files only after its last task. Other inputs that are read
from the table being replaced are first checkpointed to the shared folder, so no job
overwrites files it is still reading.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged tables.

    It is ``spark.checkpoint.dir`` as set on the session. Only a local session
    without that setting gets a folder of its own; a cluster without it is an
    error, since a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured and not current:
        sc.setCheckpointDir(configured)
    if configured:
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    local = tempfile.mkdtemp(prefix="watchmetrics-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder, for one run's outputs."""
    return f"{shared_dir(spark)}/watchmetrics/{label}-{uuid.uuid4().hex}"


def target_partitions(spark: SparkSession) -> int:
    """The number of partitions to deal rows into: the session's shuffle partitions.

    Counting a DataFrame's own partitions would run its shuffles under adaptive execution.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used before replacing a table with a result computed from that same table,
    and before fanning one expensive result out to several writes.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _data_schema(schema: T.StructType, partition_col: str) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != partition_col])


def _partition_value(value) -> str:
    return "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)


def clear_partitions(spark: SparkSession, path: str, partition_col: str,
                     values: Iterable, schema: T.StructType) -> None:
    """Make each listed partition of the table at ``path`` hold no rows.

    Spark overwrites the partition folder with a single empty file that carries
    the data schema; readers of the table then see no rows for that value.
    """
    empty = spark.createDataFrame([], _data_schema(schema, partition_col)).coalesce(1)
    for value in sorted(set(values), key=str):
        target = f"{path.rstrip('/')}/{partition_col}={_partition_value(value)}"
        empty.write.mode("overwrite").parquet(target)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str,
                         replace: Iterable | None = None,
                         present: Iterable | None = None,
                         compression: str = "snappy") -> None:
    """Replace whole partitions of the Parquet table at ``path`` with ``df``'s rows.

    Every partition that ``df`` has rows for is replaced; other partitions stay.
    ``replace`` lists partition values that must be replaced even when ``df`` has
    no row for them (they end up empty); ``present`` may pass the values ``df``
    is known to hold, which saves a scan.
    """
    if replace is not None and present is None:
        present = {r[0] for r in df.select(partition_col).distinct().collect()}
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .option("compression", compression).partitionBy(partition_col).parquet(path)
    if replace is None:
        return
    empty = set(replace) - set(present)
    if empty:
        clear_partitions(df.sparkSession, path, partition_col, empty, df.schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
