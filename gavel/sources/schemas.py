"""Declared schemas of the feeds and of the tables the exports write.

Nothing is inferred: landed and staged files are always read under one of
these, and open-ended objects (``properties``) are kept as JSON text.
"""

from __future__ import annotations

from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

# Landed analytics events, as the feed delivers them.
EVENT_SCHEMA = StructType(
    [
        StructField("insert_id", StringType()),
        StructField("event", StringType()),
        StructField("distinct_id", StringType()),
        StructField("time", LongType()),
        StructField("processing_time", LongType()),
        StructField("properties", StringType()),
    ]
)

# Landed user-profile records.
PEOPLE_SCHEMA = StructType(
    [
        StructField("distinct_id", StringType()),
        StructField("time", LongType()),
        StructField("last_seen", LongType()),
        StructField("properties", StringType()),
        StructField("labels", ArrayType(StringType())),
    ]
)

# Exported profile records: times become zone-labelled text.
EXPORTED_PEOPLE_SCHEMA = StructType(
    [
        StructField("distinct_id", StringType()),
        StructField("last_seen", StringType()),
        StructField("properties", StringType()),
        StructField("time", StringType()),
        StructField("labels", ArrayType(StringType())),
    ]
)

# Tables that hold a landed feed; a file of other types fails the read.
FEEDS = {"raw_events": EVENT_SCHEMA, "people": PEOPLE_SCHEMA}

INTERVAL_COLUMN = "interval_start"
