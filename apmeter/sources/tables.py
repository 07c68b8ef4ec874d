"""Parquet readers that bind each table to its declared schema.

Reading with an explicit schema means no inference pass over the files and
guarantees the column types every operator relies on.  Column pruning and
filter pushdown still reach the scan because nothing here is evaluated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from apmeter.schema import (
    ACCESS_POINT_SCHEMA,
    LANDING_SCHEMA,
    TARIFF_SCHEMA,
    TRAFFIC_SCHEMA,
    USER_DIRECTORY_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_records", TRAFFIC_SCHEMA)


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_landing", LANDING_SCHEMA)


def read_access_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_points", ACCESS_POINT_SCHEMA)


def read_user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_directory", USER_DIRECTORY_SCHEMA)


def read_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tariffs", TARIFF_SCHEMA)
