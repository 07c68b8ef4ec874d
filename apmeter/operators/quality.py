"""Data-quality checks over typed traffic records and landed text rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apmeter.functions.geo import valid_coordinates
from apmeter.functions.tokens import user_id_tokens
from apmeter.plans.sizing import broadcast_if_small
from apmeter.schema import PAYMENT, SOURCE_FIELD_NAMES, TRAFFIC_COLUMNS, VOLUME

# Largest set of swapped positions broadcast back to the records.
BROADCAST_SWAPPED = 1_000_000
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DECIMAL_FIELDS = {
    "spended_time": VOLUME,
    "income_traf": VOLUME,
    "outcome_traf": VOLUME,
    "payment": PAYMENT,
    "incomeUnitPrice": VOLUME,
    "outcomeUnitPrice": VOLUME,
}


def traffic_quality_summary(df: DataFrame) -> DataFrame:
    """Per column: NULL count and count of non-NULL values breaking its rule.

    All per-column counts come from one aggregate pass; only the repeated
    ``record_id`` rule needs a second aggregate keyed by ``record_id``.
    """
    invalid: dict[str, Column] = {
        "latitude": ~F.col("latitude").between(-90.0, 90.0),
        "longitude": ~F.col("longitude").between(-180.0, 180.0),
        "user_id": F.size(user_id_tokens("user_id")) < 3,
        "received_at": F.col("received_at") < F.col("date"),
    }
    for c in ("time_spent", "traffic_in", "traffic_out", "payment", "price_in", "price_out"):
        invalid[c] = F.col(c) < 0
    aggs = []
    for c in TRAFFIC_COLUMNS:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__null"))
        rule = invalid.get(c)
        aggs.append((F.count(F.when(F.col(c).isNotNull() & rule, 1)) if rule is not None else F.lit(0).cast("bigint")).alias(f"{c}__invalid"))
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column"), F.col(f"{c}__null").alias("n_null"), F.col(f"{c}__invalid").alias("n_invalid"))
                for c in TRAFFIC_COLUMNS
            ]
        )
    )
    long = wide.select(rows.alias("r")).select("r.*")
    repeated = (
        df.where(F.col("record_id").isNotNull())
        .groupBy("record_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("_rep"))
        .withColumn("column", F.lit("record_id"))
    )
    return long.join(F.broadcast(repeated), "column", "left").select(
        "column", "n_null", (F.col("n_invalid") + F.coalesce("_rep", F.lit(0))).cast("bigint").alias("n_invalid")
    )


def coordinate_violations(df: DataFrame) -> DataFrame:
    """Rows with impossible coordinates, or coordinates swapped against another row of the device."""
    rows = df.where(F.col("device_id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    # Swaps are found among distinct positions (few per device), then the
    # few swapped positions are matched back to the records.
    pos = rows.select("device_id", "latitude", "longitude").distinct()
    mirror = pos.select(
        F.col("device_id").alias("_dev"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")
    )
    mirrored = (
        (F.col("device_id") == F.col("_dev")) & (F.col("longitude") == F.col("_lat")) & (F.col("latitude") == F.col("_lon"))
    )
    swapped_pos = pos.join(mirror, mirrored, "left_semi").where(F.col("latitude") != F.col("longitude"))
    swapped = rows.join(broadcast_if_small(swapped_pos, BROADCAST_SWAPPED), ["device_id", "latitude", "longitude"], "left_semi")
    out_of_range = ~valid_coordinates("latitude", "longitude")
    return (
        rows.where(out_of_range)
        .select("record_id", "device_id", "latitude", "longitude", F.lit("out_of_range").alias("reason"))
        .unionByName(
            swapped.where(~out_of_range).select(
                "record_id", "device_id", "latitude", "longitude", F.lit("swapped").alias("reason")
            )
        )
    )


def _clean_text(c: str) -> Column:
    """Text trimmed of white space; empty or 'null' in any case becomes NULL."""
    t = F.regexp_replace(F.col(c), r"^\s+|\s+$", "")
    return F.when((t == "") | (F.lower(t) == "null"), F.lit(None)).otherwise(t)


def _utc_timestamp(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` read as UTC whatever the session time zone; NULL if invalid."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))


def _fits_decimal(text: Column, precision: int, scale: int) -> Column:
    """True when a well-formed number fits ``decimal(precision, scale)`` exactly.

    Trailing fractional zeros do not count against the scale.
    """
    body = F.regexp_replace(text, "^-", "")
    int_part = F.regexp_replace(F.regexp_extract(body, r"^([0-9]+)", 1), "^0+", "")
    frac = F.regexp_replace(F.regexp_extract(body, r"\.([0-9]+)$", 1), "0+$", "")
    return (F.length(int_part) <= precision - scale) & (F.length(frac) <= scale)


def _parsed_fields(landing: DataFrame) -> DataFrame:
    """Cleaned text of each source field plus a validity flag per field."""
    cols = {}
    for src, _ in SOURCE_FIELD_NAMES:
        cols[f"_t_{src}"] = _clean_text(src)
    staged = landing.withColumns(cols)
    ok: dict[str, Column] = {}

    def t(name: str) -> Column:
        return F.col(f"_t_{name}")

    ok["date"] = t("date").rlike(_TIMESTAMP) & _utc_timestamp(t("date")).isNotNull()
    ok["device_id"] = F.lit(True)
    for src, lo, hi in (("longitude", -180.0, 180.0), ("lattitude", -90.0, 90.0)):
        ok[src] = t(src).rlike(_NUMBER) & t(src).try_cast("double").between(lo, hi)
    ok["user_id"] = F.size(user_id_tokens(t("user_id"))) >= 3
    for src, dtype in _DECIMAL_FIELDS.items():
        ok[src] = t(src).rlike(_NUMBER) & _fits_decimal(t(src), dtype.precision, dtype.scale)
    flags = {f"_ok_{src}": (t(src).isNull() | ok[src]) for src, _ in SOURCE_FIELD_NAMES}
    return staged.withColumns(flags)


def _typed_value(src: str, dest: str) -> Column:
    """The field as its type; text fields stay as they are, also where an ingest would reject them."""
    t = F.col(f"_t_{src}")
    good = F.col(f"_ok_{src}")
    if dest == "date":
        value = _utc_timestamp(t)
    elif dest in ("latitude", "longitude"):
        value = t.try_cast("double")
    elif dest in ("device_id", "user_id"):
        return t.alias(dest)
    else:
        dtype = PAYMENT if src == "payment" else VOLUME
        value = t.try_cast(dtype)
    return F.when(good, value).alias(dest)


def conform_traffic(landing: DataFrame) -> DataFrame:
    """Bind landed text rows to the typed record schema; what does not parse is NULL.

    Every landed row is kept.  Source field names become ours, values are
    trimmed, ``''`` and ``null`` (any case) are NULL, dates parse only as
    ``YYYY-MM-DD HH:MM:SS`` in UTC, and numbers only as ``-?digits(.digits)?``
    that fit their type without rounding; coordinates out of range are NULL.
    """
    staged = _parsed_fields(landing)
    return staged.select("file_name", "line_no", *[_typed_value(src, dest) for src, dest in SOURCE_FIELD_NAMES])


def landing_verdicts(landing: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Typed rows plus ``status`` and the first failing source field as ``reason``.

    With ``keep_raw`` the raw source fields come along as ``raw_<name>``.
    """
    staged = _parsed_fields(landing)
    reason = F.lit(None).cast("string")
    for src, _ in reversed(SOURCE_FIELD_NAMES):
        reason = F.when(~F.col(f"_ok_{src}"), F.lit(src)).otherwise(reason)
    return staged.select(
        "file_name",
        "line_no",
        *[_typed_value(src, dest) for src, dest in SOURCE_FIELD_NAMES],
        F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
        reason.alias("reason"),
        *([F.col(src).alias(f"raw_{src}") for src, _ in SOURCE_FIELD_NAMES] if keep_raw else []),
    )




# DuckDB statements of the same results over views named like the tables.
_COLS = ["record_id", "date", "device_id", "longitude", "latitude", "time_spent", "user_id", "traffic_in",
         "traffic_out", "payment", "price_in", "price_out", "received_at"]
_RULES = {
    "latitude": "latitude NOT BETWEEN -90 AND 90",
    "longitude": "longitude NOT BETWEEN -180 AND 180",
    "time_spent": "time_spent < 0",
    "traffic_in": "traffic_in < 0",
    "traffic_out": "traffic_out < 0",
    "payment": "payment < 0",
    "price_in": "price_in < 0",
    "price_out": "price_out < 0",
    "user_id": "len(string_split(rtrim(user_id, '_'), '_')) < 3",
    "received_at": "received_at < date",
    "record_id": "record_id IN (SELECT record_id FROM traffic_records GROUP BY record_id HAVING count(*) > 1)",
}
TRAFFIC_QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_RULES.get(c, 'false')}) AS n_invalid FROM traffic_records"
    for c in _COLS
)

COORDINATE_VIOLATIONS_SQL = """
WITH r AS (SELECT * FROM traffic_records
           WHERE device_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT record_id, device_id, latitude, longitude,
       CASE WHEN latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180 THEN 'out_of_range'
            ELSE 'swapped' END AS reason
FROM r
WHERE latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
   OR (latitude <> longitude AND EXISTS (
        SELECT 1 FROM r o WHERE o.device_id = r.device_id AND o.latitude = r.longitude AND o.longitude = r.latitude))
"""
