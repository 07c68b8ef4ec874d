"""Record tables kept current across runs.

The record table holds the latest version of each record, partitioned by
the UTC billing day.  A correction arrives within days of its record, so a
batch touches only the day partitions of its own rows and of the versions
it replaces; everything else is left as written.  A day whose last row has
moved elsewhere keeps one marker row, which has nothing but the day, in place
of its old content; readers leave markers out.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType, TimestampType

from apmeter.functions.money import MONEY_TYPE
from apmeter.functions.timeparts import utc_day
from apmeter.operators.billing import daily_payment_check
from apmeter.operators.versions import dedup_records, latest_versions
from apmeter.plans.storage import checkpointed
from apmeter.plans.tables import by_partition, overwrite_partitions, read_or_empty, table_exists
from apmeter.schema import TRAFFIC_COLUMNS, TRAFFIC_SCHEMA

# Largest id set broadcast to look up earlier versions (about 100 MB of ids).
BROADCAST_IDS = 5_000_000
RECORD_TABLE_SCHEMA = StructType(TRAFFIC_SCHEMA.fields + [StructField("day", DateType())])
VERDICT_SCHEMA = StructType(
    [
        StructField("user_num_id", StringType()),
        StructField("expected", MONEY_TYPE),
        StructField("paid", MONEY_TYPE),
        StructField("payment_correct", BooleanType()),
        StructField("day", DateType()),
    ]
)
RUN_DAYS_SCHEMA = StructType([StructField("run", LongType()), StructField("day", DateType())])
PROGRESS_SCHEMA = StructType([StructField("run", LongType()), StructField("received_until", TimestampType())])


def write_deduplicated(traffic: DataFrame, path: str) -> DataFrame:
    """Write one copy of each exactly repeated row and return the written table."""
    dedup_records(traffic).write.mode("overwrite").parquet(path)
    return traffic.sparkSession.read.schema(TRAFFIC_SCHEMA).parquet(path)


def _in_days(df: DataFrame, days: DataFrame) -> DataFrame:
    # eqNullSafe keeps the NULL-day partition in play.
    return df.join(days, df["day"].eqNullSafe(days["day"]), "left_semi")


def publish_by_day(traffic: DataFrame, path: str) -> DataFrame:
    """Write merged records partitioned by UTC billing day; return ``day, n_records``.

    Rerunning replaces only the day partitions present in the input.  NULL
    dates go to one NULL partition.
    """
    merged = latest_versions(traffic).withColumn("day", utc_day("date"))
    overwrite_partitions(by_partition(merged, "day"), path, ["day"])
    written = traffic.sparkSession.read.schema(RECORD_TABLE_SCHEMA).parquet(path)
    touched = merged.select("day").distinct()
    return _in_days(written, touched).groupBy("day").agg(F.count(F.lit(1)).alias("n_records"))


def replace_days(rows: DataFrame, days: DataFrame, path: str) -> None:
    """Make ``rows`` the whole content of ``days``; a day without rows gets a marker."""
    filled = rows.select("day").distinct().withColumnRenamed("day", "_day")
    emptied = days.join(filled, days["day"].eqNullSafe(filled["_day"]), "left_anti")
    marked = rows.unionByName(emptied, allowMissingColumns=True)
    overwrite_partitions(by_partition(marked, "day"), path, ["day"])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The record table at ``path``, with its ``day``; empty if none exists yet."""
    return read_or_empty(spark, path, RECORD_TABLE_SCHEMA).where(F.col("record_id").isNotNull())


def _with_day(new_rows: DataFrame) -> DataFrame:
    return new_rows.select(*TRAFFIC_COLUMNS).withColumn("day", utc_day("date"))


def touched_days(spark: SparkSession, new_rows: DataFrame, path: str) -> DataFrame:
    """The distinct days of ``new_rows`` and of the versions they would replace in the record table."""
    batch = _with_day(new_rows)
    replaced = read_records(spark, path).select("record_id", "day").join(batch.select("record_id"), "record_id", "left_semi")
    return batch.select("day").union(replaced.select("day")).distinct()


def upsert_records(spark: SparkSession, new_rows: DataFrame, path: str, days: DataFrame | None = None) -> DataFrame:
    """Merge ``new_rows`` into the day-partitioned record table at ``path``.

    Per ``record_id`` the latest version wins (see ``latest_versions``).
    Returns the full content of the rewritten day partitions.  Rerunning
    with the same rows leaves the table unchanged.  ``days`` are the days to
    rewrite, by default ``touched_days``, which it has to include.
    """
    batch = _with_day(new_rows)
    if not table_exists(spark, path):
        # First load: nothing to look up or merge with, and nothing is read
        # from the path being written, so the rows go straight to the table.
        overwrite_partitions(by_partition(latest_versions(batch), "day"), path, ["day"])
        return read_records(spark, path)
    days = checkpointed(touched_days(spark, new_rows, path)) if days is None else days
    merged = checkpointed(latest_versions(_in_days(read_records(spark, path), days).unionByName(batch)))
    replace_days(merged, days, path)
    return merged


def latest_record_table(spark: SparkSession, traffic: DataFrame, path: str) -> DataFrame:
    """Upsert all of ``traffic`` into the record table and return the whole table."""
    upsert_records(spark, traffic, path)
    return read_records(spark, path).select(*TRAFFIC_COLUMNS)


class IncrementalPaymentCheck:
    """Payment verdicts per user and UTC day, kept current as records arrive.

    State lives under ``state_dir``: the record table (latest versions), the
    verdict table (both partitioned by day), the days each run touches and a
    progress log of committed runs.  A run takes the records received after
    the last committed run up to ``received_until``, notes the days it will
    touch, merges the records, recomputes those days' verdicts, and only then
    logs its progress.  A run that stops early is simply redone: merging the
    same rows again changes nothing, and the noted days include those that
    corrected records have already left.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.records_path = os.path.join(state_dir, "records")
        self.verdicts_path = os.path.join(state_dir, "verdicts")
        self.days_path = os.path.join(state_dir, "run-days")
        self.progress_path = os.path.join(state_dir, "progress")

    def committed(self) -> tuple[int, object]:
        """``(last run number, received_until)`` of the last committed run."""
        log = read_or_empty(self.spark, self.progress_path, PROGRESS_SCHEMA)
        last = log.orderBy(F.desc("run")).limit(1).collect()
        return (last[0]["run"], last[0]["received_until"]) if last else (0, None)

    def run(self, traffic: DataFrame, received_until) -> int:
        """Process records received after the last commit up to ``received_until``; return the run number."""
        run, since = self.committed()
        batch = traffic.where(F.col("received_at") <= F.lit(received_until))
        if since is not None:
            batch = batch.where(F.col("received_at") > F.lit(since))
        days = touched_days(self.spark, batch, self.records_path)
        days.select(F.lit(run + 1).cast("long").alias("run"), "day").write.mode("append").parquet(self.days_path)
        noted = self.spark.read.schema(RUN_DAYS_SCHEMA).parquet(self.days_path)
        days = noted.where(F.col("run") == run + 1).select("day").distinct()
        merged = upsert_records(self.spark, batch, self.records_path, days)
        # Both the list of filled days and the table are made from the verdicts.
        verdicts = checkpointed(daily_payment_check(merged).select(*VERDICT_SCHEMA.fieldNames()))
        replace_days(verdicts, days.where(F.col("day").isNotNull()), self.verdicts_path)
        self.spark.createDataFrame([(run + 1, received_until)], PROGRESS_SCHEMA).write.mode("append").parquet(
            self.progress_path
        )
        return run + 1

    def verdicts(self) -> DataFrame:
        table = read_or_empty(self.spark, self.verdicts_path, VERDICT_SCHEMA)
        return table.where(F.col("user_num_id").isNotNull()).select("user_num_id", "day", "payment_correct")


def arrival_cutoffs(traffic: DataFrame, n_runs: int) -> list:
    """``n_runs`` increasing ``received_at`` cut points splitting arrivals into runs.

    Only ``n_runs`` quantiles come back to the driver.
    """
    secs = F.unix_seconds("received_at")
    qs = traffic.agg(
        F.percentile_approx(secs, [i / n_runs for i in range(1, n_runs)], 1000).alias("q"),
        F.max("received_at").alias("hi"),
    ).first()
    cuts = sorted({dt.datetime.fromtimestamp(int(s), dt.timezone.utc) for s in (qs["q"] or [])})
    return cuts + [qs["hi"]]
