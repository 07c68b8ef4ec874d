"""The daily billing run: landed lines become records, and the payments they touch are checked again."""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from apmeter.functions.timeparts import utc_day
from apmeter.functions.tokens import number_token
from apmeter.operators.billing import CHARGE_SQL, UTC_DAY_SQL, daily_payment_check
from apmeter.operators.versions import LATEST_CTE
from apmeter.plans.ingest import LANDED_CTE, ingest_landing
from apmeter.plans.records import RECORD_TABLE_SCHEMA, VERDICT_SCHEMA, read_records, replace_days, upsert_records
from apmeter.plans.storage import written
from apmeter.plans.tables import table_exists
from apmeter.schema import SOURCE_FIELD_NAMES, TRAFFIC_COLUMNS, TRAFFIC_SCHEMA

#: The data values by which a landed line and a record are the same.
VALUES = [name for _, name in SOURCE_FIELD_NAMES]


def new_landed_records(accepted: DataFrame, traffic: DataFrame) -> DataFrame:
    """One typed record for each distinct content of ``accepted`` that no row of ``traffic`` has.

    All eleven data values count, NULL equals NULL, and a file name does not matter.
    Such records were never delivered under an id, so they get a negative one made
    from their values, the same in every run; ``received_at`` is the first day on which
    a file brought them, NULL if the file's path names none.
    """
    landed_at = F.try_to_timestamp(F.concat("landing_day", F.lit(" 00Z")), F.lit("yyyy-MM-dd HHX"))
    landed = accepted.groupBy(*VALUES).agg(F.min(landed_at).alias("received_at"))
    known = traffic.select(*(F.col(c).alias(f"known_{c}") for c in VALUES))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in VALUES))
    record_id = -F.xxhash64(*VALUES).bitwiseAND(F.lit((1 << 63) - 1)) - 1
    return landed.join(known, same, "left_anti").withColumn("record_id", record_id).select(*TRAFFIC_COLUMNS)


def bill_landed_files(landing: DataFrame, traffic: DataFrame, state_dir: str) -> DataFrame:
    """Take landed lines into the record table and check the payments of every user and day they touch.

    Returns ``user_num_id, day, n_new, expected, paid, payment_correct`` for each user
    and UTC day with a new record, over new and known records together.

    Under ``state_dir`` lie the accepted lines and the quarantine with its reasons
    (``landed``), the record table (``records``), which starts with the latest versions of
    ``traffic``, and the verdicts by day (``verdicts``).  What is new depends on the two
    inputs alone and replaces whole days, so a run that stopped anywhere can be
    repeated and adds nothing twice.
    """
    spark = landing.sparkSession
    landed_dir, records_dir, verdicts_dir = (os.path.join(state_dir, name) for name in ("landed", "records", "verdicts"))
    ingest_landing(landing, landed_dir)
    typed = StructType([f for f in TRAFFIC_SCHEMA.fields if f.name in VALUES] + [StructField("landing_day", StringType())])
    accepted = spark.read.schema(typed).parquet(os.path.join(landed_dir, "accepted"))
    new = written(new_landed_records(accepted, traffic).withColumn("day", utc_day("date")), "new-records")
    first = not table_exists(spark, records_dir)
    # A first load takes the new records along, so that their days are not written twice.
    upsert_records(spark, traffic.unionByName(new.drop("day")) if first else traffic, records_dir)

    days = written(new.select("day").distinct(), "touched-days")
    table = read_records(spark, records_dir)
    content = table.join(days, table["day"].eqNullSafe(days["day"]), "left_semi")
    if not first:
        kept = content.join(new.select("record_id"), "record_id", "left_anti")
        content = written(kept.unionByName(new).select(*RECORD_TABLE_SCHEMA.fieldNames()), "touched-records")
        replace_days(content, days, records_dir)
    verdicts = written(daily_payment_check(content).select(*VERDICT_SCHEMA.fieldNames()), "touched-verdicts")
    replace_days(verdicts, days.where("day is not null"), verdicts_dir)

    users = new.withColumn("user_num_id", number_token("user_id")).where("user_num_id is not null and day is not null")
    touched = users.groupBy("user_num_id", "day").agg(F.count(F.lit(1)).alias("n_new"))
    return touched.join(verdicts, ["user_num_id", "day"]).select("user_num_id", "day", "n_new", "expected", "paid", "payment_correct")


# DuckDB statement of the same result, over views named like the tables.
BILL_LANDED_FILES_SQL = f"""
WITH {LANDED_CTE},
n AS (SELECT DISTINCT * EXCLUDE (file_name, line_no) FROM landed EXCEPT SELECT {", ".join(VALUES)} FROM traffic_records),
{LATEST_CTE},
b AS (SELECT {", ".join(VALUES)}, 1 AS is_new FROM n UNION ALL SELECT {", ".join(VALUES)}, 0 FROM latest),
u AS (SELECT *, string_split(rtrim(user_id, '_'), '_')[3] AS user_num_id, {UTC_DAY_SQL} AS day FROM b),
d AS (SELECT user_num_id, day, sum(is_new) AS n_new, CAST(sum({CHARGE_SQL}) AS DECIMAL(38,12)) AS expected,
             CAST(sum(payment) AS DECIMAL(38,12)) AS paid
      FROM u WHERE user_num_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
SELECT user_num_id, day, CAST(n_new AS BIGINT) AS n_new, expected, paid, expected = paid AS payment_correct FROM d WHERE n_new > 0
"""
