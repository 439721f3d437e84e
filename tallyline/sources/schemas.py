"""Schema definitions for usage events and the event feed."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

EVENT_SCHEMA = StructType(
    [
        StructField("company_id", IntegerType()),
        StructField("location_id", IntegerType()),
        StructField("user_id", IntegerType()),
        StructField("created_at", TimestampType()),
        StructField("product_area", StringType()),
        StructField("event_action", StringType()),
        StructField("device_os", StringType()),
    ]
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.fieldNames())
TEXT_COLUMNS = tuple(
    field.name for field in EVENT_SCHEMA if field.dataType == StringType()
)

FEED_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("delivery_id", LongType()),
        StructField("received_at", TimestampType()),
        *EVENT_SCHEMA.fields,
    ]
)
