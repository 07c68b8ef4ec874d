"""Which name held for each user from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apmeter.functions.timeparts import utc_day
from apmeter.operators.identity import resolved_users


def user_name_history(df: DataFrame) -> DataFrame:
    """``user_num_id, user_name, valid_from, valid_to``: each user's canonical name by arrival day.

    A name holds on a UTC day if it is the most frequent spelling among all records
    received up to the end of that day; ties go to the smallest by code point.
    Rows are the longest runs of days with one name, without gaps from the user's
    first arrival on; ``valid_to`` is NULL for the run that still holds.  A name that
    returns gets a new row.

    A spelling's count only grows, so the leader of a day is the best of all counts
    reached so far.  Records are counted per user, spelling and day first, and each
    day's best is kept before days are put in order: the last window sees one row for
    each day of a user, however many records or spellings there are.
    """
    arrivals = resolved_users(df.select("user_id", "received_at")).withColumn("day", utc_day("received_at"))
    daily = arrivals.groupBy("user_num_id", "user_name", "day").agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("user_num_id", "user_name").orderBy("day"))
    reached = daily.select("user_num_id", "day", F.struct((-so_far).alias("rank"), "user_name").alias("spelling"))
    days = reached.groupBy("user_num_id", "day").agg(F.min("spelling").alias("spelling"))
    by_day = Window.partitionBy("user_num_id").orderBy("day")
    led = days.select("user_num_id", "day", F.min("spelling").over(by_day)["user_name"].alias("user_name"))
    changes = led.withColumn("before", F.lag("user_name").over(by_day)).where("before is null or before != user_name")
    return changes.select(
        "user_num_id", "user_name", F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(by_day), 1).alias("valid_to")
    )


# DuckDB statement of the same history: every user's spellings are ranked anew on each day with arrivals.
USER_NAME_HISTORY_SQL = """
WITH tok AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, user_id, string_split(rtrim(user_id, '_'), '_') AS toks
             FROM traffic_records),
usr AS (SELECT toks[3] AS user_num_id, toks[2] AS user_name, day FROM tok WHERE user_id IS NOT NULL AND len(toks) >= 3),
d AS (SELECT DISTINCT user_num_id, day FROM usr),
c AS (SELECT user_num_id, user_name, day, count(*) AS n FROM usr GROUP BY ALL),
t AS (SELECT d.user_num_id, d.day, c.user_name, sum(c.n) AS n FROM d JOIN c ON c.user_num_id = d.user_num_id AND c.day <= d.day
      GROUP BY ALL),
r AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY user_num_id, day ORDER BY n DESC, user_name) = 1),
s AS (SELECT *, lag(user_name) OVER (PARTITION BY user_num_id ORDER BY day) AS before FROM r),
k AS (SELECT * FROM s WHERE before IS DISTINCT FROM user_name)
SELECT user_num_id, user_name, day AS valid_from,
       CAST(lead(day) OVER (PARTITION BY user_num_id ORDER BY day) - INTERVAL 1 DAY AS DATE) AS valid_to
FROM k
"""
