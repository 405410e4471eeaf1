"""Record schemas shared by the readers, decoders and writers."""

from pyspark.sql import types as T

# A decoded item view, as the bot scan reads it from the archive.
VIEW_FIELDS = ("device_id", "device_type", "item_id", "ts", "user_ip")

VIEW = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_ip", T.StringType()),
])

# The same event with the time the stream service received it.
VIEW_EVENT = T.StructType(VIEW.fields + [T.StructField("arrival_ts", T.TimestampType())])

# Text form of a view payload: every field as JSON text, parsed to types later
# so that one bad field nulls only itself.
VIEW_TEXT = T.StructType([T.StructField(n, T.StringType()) for n in VIEW_FIELDS])

# Text form of a view payload that also carries its arrival time.
VIEW_EVENT_TEXT = T.StructType(
    [T.StructField(n, T.StringType()) for n in VIEW_FIELDS + ("arrival_ts",)])

# A trailing-count result as delivered to the alert function.
ITEM_COUNT_TEXT = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("items_count", T.IntegerType()),
])

KINESIS_RECORD = T.StructType([
    T.StructField("kinesis", T.StructType([
        T.StructField("kinesisSchemaVersion", T.StringType()),
        T.StructField("partitionKey", T.StringType()),
        T.StructField("sequenceNumber", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("approximateArrivalTimestamp", T.DoubleType()),
    ])),
    T.StructField("eventSource", T.StringType()),
])

# One stream-service envelope, as the ingest filter receives it.
INGEST_BATCH = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("Records", T.ArrayType(KINESIS_RECORD)),
])

DELIVERY_RECORD = T.StructType([
    T.StructField("recordId", T.StringType()),
    T.StructField("lambdaDeliveryRecordMetadata", T.StructType([
        T.StructField("retryHint", T.IntegerType()),
    ])),
    T.StructField("data", T.StringType()),
])

# One delivery of trailing-count results, as the alert function receives it.
COUNT_ENVELOPE = T.StructType([
    T.StructField("invocationId", T.StringType()),
    T.StructField("applicationArn", T.StringType()),
    T.StructField("records", T.ArrayType(DELIVERY_RECORD)),
])

BLOCKLIST_PUT = T.StructType([
    T.StructField("suspicious_ip", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("put_ts", T.TimestampType()),
])

ITEM_CATALOG = T.StructType([
    T.StructField("item_id", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

ALERT = T.StructType([
    T.StructField("item_id", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("items_count", T.IntegerType()),
    T.StructField("subject", T.StringType()),
    T.StructField("message", T.StringType()),
])

# The run-log table's DDL column list; every column is NOT NULL.
RUN_LOG_DDL = "custom_id INT NOT NULL, timestamp TIMESTAMP_NTZ NOT NULL, user_id VARCHAR(50) NOT NULL"
RUN_LOG_USER_ID_MAX = 50
