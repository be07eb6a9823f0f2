"""Shared event schemas and table constraints."""

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The nine event fields, in CSV column order.
EVENT_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("event_type", StringType()),
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("product_category", StringType()),
        StructField("price", DecimalType(10, 2)),
        StructField("event_timestamp", TimestampType()),
        StructField("session_id", StringType()),
        StructField("device_type", StringType()),
    ]
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.names)
CSV_HEADER = ",".join(EVENT_FIELDS)

# Stored events also have an ID and an ingestion timestamp.
STORED_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        *EVENT_SCHEMA,
        StructField("inserted_at", TimestampType()),
    ]
)
STORED_FIELDS = tuple(STORED_SCHEMA.names)

# Optional event table columns: the producer-assigned key and the source landing file.
EVENT_KEY = StructField("event_key", StringType())
FILE_NAME = StructField("file_name", StringType())

# Maximum event key length in a database table (the length of a UUID string).
EVENT_KEY_LIMIT = 36

# A feed is a sequence of batches of parsed events. These columns identify and order its rows.
FEED_ROW = ("batch_id", "row_no")
FEED_ORDER = ("arrived_at", *FEED_ROW)

# Event table constraints: NOT NULL fields and maximum string lengths in characters.
REQUIRED_FIELDS = ("user_id", "event_type", "product_id", "event_timestamp")
TEXT_LIMITS = {
    "user_id": 50,
    "event_type": 20,
    "product_id": 50,
    "product_name": 200,
    "product_category": 100,
    "session_id": 100,
    "device_type": 50,
}

# Allowed values and the timestamp format for producers. Timestamps are always UTC.
EVENT_TYPES = ("view", "purchase")
DEVICE_TYPES = ("mobile", "desktop", "tablet")
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
