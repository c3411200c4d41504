"""Declared schemas and fixed vocabularies of the viewing-analytics data model.

Every table is read with its declared schema, so no job pays for schema
inference and a drifting file fails loudly instead of silently widening a type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six event types and four device types an event may carry.
EVENT_TYPES = ("VIEW_STARTED", "VIEW_FINISHED", "VIEW_PAUSED", "VIEW_RESUMED", "LIKED", "SEARCHED")
DEVICE_TYPES = ("MOBILE", "DESKTOP", "TV", "TABLET")
# Event types that carry a playback position.
VIEW_TYPES = ("VIEW_STARTED", "VIEW_FINISHED", "VIEW_PAUSED", "VIEW_RESUMED")

# The eight fields of an event as it travels on the topic, in wire order.
WIRE_FIELDS = (
    "event_id", "user_id", "movie_id", "event_type", "timestamp",
    "device_type", "session_id", "progress_seconds",
)

EVENT_KEY = ("event_date", "user_id", "event_id")

STORED_EVENT = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("progress_seconds", T.IntegerType()),
    T.StructField("inserted_at", T.TimestampType()),
])
STORED_EVENT_COLUMNS = tuple(f.name for f in STORED_EVENT.fields)

EVENT_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("broker_ts", T.TimestampType()),
])

WIRE_MESSAGES = T.StructType([
    T.StructField(f.name, T.BinaryType() if f.name == "payload" else f.dataType) for f in EVENT_MESSAGES.fields
])

WIRE_SCHEMAS = T.StructType([
    T.StructField("schema_id", T.LongType()),
    T.StructField("subject", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("schema", T.StringType()),
])

REQUEST_LOG = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("cluster", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("exception_type", T.StringType()),
    T.StructField("duration_s", T.DoubleType()),
])

JOB_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("cluster", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("trigger", T.StringType()),
    T.StructField("target_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("error", T.StringType()),
])

# Label columns of a scraped sample; a series is cluster, name and these.
SAMPLE_LABELS = (
    "job", "instance", "method", "endpoint", "status", "error_type", "le",
    "event_type", "consumergroup", "topic", "topic_partition",
)
SERIES_KEY = ("cluster", "name") + SAMPLE_LABELS

METRIC_SAMPLES = T.StructType(
    [T.StructField("ts", T.TimestampType()), T.StructField("cluster", T.StringType()),
     T.StructField("name", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in SAMPLE_LABELS]
    + [T.StructField("value", T.DoubleType())]
)

ALERT_LABELS = ("cluster", "alertname", "severity", "job", "instance", "consumergroup", "topic")

ALERT_EVALS = T.StructType(
    [T.StructField("eval_ts", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in ALERT_LABELS]
    + [T.StructField("value", T.DoubleType())]
)

METRIC_MART = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("metric_date", T.DateType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_value", T.StringType()),
    T.StructField("computed_at", T.TimestampType()),
])

USER_REGISTRY = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("first_date", T.DateType()),
    T.StructField("computed_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "movie_events": STORED_EVENT,
    "event_messages": EVENT_MESSAGES,
    "wire_messages": WIRE_MESSAGES,
    "wire_schemas": WIRE_SCHEMAS,
    "request_log": REQUEST_LOG,
    "job_runs": JOB_RUNS,
    "metric_samples": METRIC_SAMPLES,
    "alert_evals": ALERT_EVALS,
    "metric_mart": METRIC_MART,
    "user_registry": USER_REGISTRY,
}

# Names a day can hold in the key/value metric mart, in the order the daily job produces them.
MART_METRIC_NAMES = (
    "dau", "avg_watch_seconds", "total_finished_views", "top_movies", "conversion_rate",
    "started", "finished", "retention", "retention_d1", "retention_d7", "device_distribution",
)
