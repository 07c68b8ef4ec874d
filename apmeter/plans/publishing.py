"""Publishing traffic records without saying who the users are."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apmeter.functions.tokens import number_token
from apmeter.operators.versions import latest_versions

PUBLISHED = ["record_id", "date", "device_id", "user_key", "time_spent", "traffic_in", "traffic_out"]
_BLOCK = 64  # bytes of an SHA-256 block


def keyed_hash(spark: SparkSession, value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text column in hex, computed by Spark's own functions; NULL for NULL.

    The key comes from a one-row table, so that plans, logs and event files name a
    subquery and never the secret or anything that could stand in for it.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    pads = spark.createDataFrame([tuple(bytes(b ^ pad for b in key) for pad in (0x36, 0x5C))], "inner binary, outer binary")
    inner = F.sha2(F.concat(pads.select("inner").scalar(), value.cast("binary")), 256)
    return F.sha2(F.concat(pads.select("outer").scalar(), F.unhex(inner)), 256)


def publish_pseudonymous(traffic: DataFrame, path: str, secret: str | None = None) -> DataFrame:
    """Write the latest version of each record with a ``user_key`` instead of the user, and return the table.

    Two records have one key exactly when their user numbers are the same text.  One
    secret gives the same keys in every run.  Without a secret a random one is drawn
    and forgotten, so that keys of different runs cannot be matched.  ``path`` must
    not exist yet.
    """
    spark = traffic.sparkSession
    columns = ["record_id", "received_at", "payment", "date", "device_id", "user_id", "time_spent", "traffic_in", "traffic_out"]
    latest = latest_versions(traffic.select(*columns), tie_break=tuple(columns[3:]))
    keyed = latest.withColumn("user_key", keyed_hash(spark, number_token("user_id"), secret or secrets.token_hex(32)))
    published = keyed.select(*PUBLISHED)
    published.write.parquet(path)
    return spark.read.schema(published.schema).parquet(path)
