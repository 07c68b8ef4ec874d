"""Record schemas.

Every field is nullable: the source delivers dirty data and operators decide
what a NULL means for them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

VOLUME = DecimalType(18, 6)
PAYMENT = DecimalType(28, 12)

# The typed traffic record, in column order.
TRAFFIC_FIELDS = [
    StructField("record_id", LongType()),
    StructField("date", TimestampType()),
    StructField("device_id", StringType()),
    StructField("longitude", DoubleType()),
    StructField("latitude", DoubleType()),
    StructField("time_spent", VOLUME),
    StructField("user_id", StringType()),
    StructField("traffic_in", VOLUME),
    StructField("traffic_out", VOLUME),
    StructField("payment", PAYMENT),
    StructField("price_in", VOLUME),
    StructField("price_out", VOLUME),
    StructField("received_at", TimestampType()),
]
TRAFFIC_SCHEMA = StructType(TRAFFIC_FIELDS)
TRAFFIC_COLUMNS = [f.name for f in TRAFFIC_FIELDS]

# The record as the billing source names it (landed CSV header), mapped to
# our column names, in the source's field order.
SOURCE_FIELD_NAMES = [
    ("date", "date"),
    ("device_id", "device_id"),
    ("longitude", "longitude"),
    ("lattitude", "latitude"),
    ("spended_time", "time_spent"),
    ("user_id", "user_id"),
    ("income_traf", "traffic_in"),
    ("outcome_traf", "traffic_out"),
    ("payment", "payment"),
    ("incomeUnitPrice", "price_in"),
    ("outcomeUnitPrice", "price_out"),
]

LANDING_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("line_no", LongType())]
    + [StructField(src, StringType()) for src, _ in SOURCE_FIELD_NAMES]
)

ACCESS_POINT_SCHEMA = StructType(
    [
        StructField("device_id", StringType()),
        StructField("device_kind", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("area_kind", StringType()),
        StructField("locality_m", DoubleType()),
        StructField("installed_at", TimestampType()),
        StructField("retired_at", TimestampType()),
    ]
)

USER_DIRECTORY_SCHEMA = StructType(
    [
        StructField("user_num_id", StringType()),
        StructField("user_name", StringType()),
        StructField("updated_at", TimestampType()),
        StructField("status", StringType()),
    ]
)

TARIFF_SCHEMA = StructType(
    [
        StructField("tariff_id", LongType()),
        StructField("device_kind", StringType()),
        StructField("valid_from", TimestampType()),
        StructField("valid_to", TimestampType()),
        StructField("price_in", VOLUME),
        StructField("price_out", VOLUME),
    ]
)

