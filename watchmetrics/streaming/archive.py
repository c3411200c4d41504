"""Archive raw topic records by day, as the message broker delivers them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from watchmetrics.functions.time import utc_date
from watchmetrics.operators.ingest import MESSAGE_KEY
from watchmetrics.schemas import EVENT_MESSAGES
from watchmetrics.sources.storage import path_exists
from watchmetrics.streaming.events import run_to_end


def messages_from_broker(records: DataFrame) -> DataFrame:
    """Messages from records with the broker's own columns: key, value, topic, partition, offset, timestamp.

    Keys and values are UTF-8 text; nothing is parsed. The result feeds the archive, the
    ingest stream and the publish counts.
    """
    return records.select(
        "topic", F.col("partition").cast("int").alias("kafka_partition"), F.col("offset").cast("long").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("payload"), F.col("timestamp").alias("broker_ts"))


def archive_records(records: DataFrame, archive: str, checkpoint: str, run: bool = True):
    """Append every record of a stream once to ``archive``, partitioned by ``archive_date``.

    Each batch only adds files. The checkpoint remembers what was read, and the folder's own
    log which files are complete, so a restart neither loses nor repeats records.
    """
    dated = messages_from_broker(records).withColumn("archive_date", utc_date(F.col("broker_ts")))
    writer = dated.writeStream.format("parquet").option("path", archive).option("checkpointLocation", checkpoint) \
        .partitionBy("archive_date").outputMode("append")
    if not run:
        return writer
    run_to_end(writer)
    return read_archive(records.sparkSession, archive)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived messages with ``archive_date``, each once even if the broker was read anew without the old checkpoint."""
    schema = T.StructType([*EVENT_MESSAGES.fields, T.StructField("archive_date", T.DateType())])
    if not path_exists(spark, archive):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(archive).dropDuplicates(list(MESSAGE_KEY))
