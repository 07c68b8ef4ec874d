"""Runnable jobs: each reads the tables under a data folder and returns its result.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
project's parquet tables (``traffic_records.parquet`` and friends), and
returns a lazy DataFrame.  Jobs that write tables put them in a fresh folder
under the session's ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from apmeter.operators import (
    activity,
    billing,
    history,
    identity,
    models,
    outages,
    places,
    proximity,
    quality,
    registry,
    sketches,
    versions,
)
from apmeter.plans import closing, directory, ingest, landed_billing, publishing, records, report
from apmeter.plans.storage import scratch_path, written
from apmeter.sources import read_access_points, read_landing, read_tariffs, read_traffic, read_user_directory


def _traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_traffic(spark, data_dir)


def _merged(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The latest version of each record, with the given columns; ties go by these, so that no others are read."""
    traffic = read_traffic(spark, data_dir).select("record_id", "received_at", "payment", *columns)
    return versions.latest_versions(traffic, tie_break=columns)


_BILLED = ("date", "user_id", "traffic_in", "traffic_out", "price_in", "price_out")


# Identity


def extract_user_id_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix, name and number tokens of every record's user id."""
    return identity.user_id_token_columns(_traffic(spark, data_dir))


def enrich_user_num_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its user number appended (NULL when the id does not resolve)."""
    return identity.with_user_num_id(_traffic(spark, data_dir))


def user_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per user number and exact name spelling."""
    return identity.user_name_counts(_traffic(spark, data_dir))


def canonical_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most frequent spelling, ties to the smallest."""
    return identity.canonical_user_names(_traffic(spark, data_dir))


def user_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of each user with count, share and rank."""
    return identity.user_name_variants(_traffic(spark, data_dir))


def tied_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose top spelling count is shared, with the tied spellings."""
    return identity.tied_user_names(_traffic(spark, data_dir))


def canonical_user_names_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent spelling per user after Unicode, case and space folding."""
    return identity.canonical_user_names_normalized(_traffic(spark, data_dir))


def suspect_shared_user_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """User numbers used with clearly different frequent names."""
    return identity.suspect_shared_user_numbers(_traffic(spark, data_dir))


def malformed_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose user id does not resolve cleanly, with the reason."""
    return identity.malformed_user_ids(_traffic(spark, data_dir))


def access_point_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its <prefix>_<number> group key."""
    return identity.with_group_id(_traffic(spark, data_dir))


def user_group_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record, device and volume totals per group key (merged records)."""
    return identity.user_group_traffic(_merged(spark, data_dir, "user_id", "device_id", "traffic_in", "traffic_out"))


# Billing


def record_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact charge and payment gap of every record."""
    return billing.record_charges(_traffic(spark, data_dir))


def payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact owed and paid amounts per user and billing timestamp."""
    return billing.payment_totals(_traffic(spark, data_dir))


def check_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each user paid exactly what was owed, per billing timestamp."""
    return billing.check_payments(_traffic(spark, data_dir))


def payment_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """User billing periods whose payment and charge differ, with the amounts."""
    return billing.payment_discrepancies(_traffic(spark, data_dir))


def daily_payment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owed, paid and verdict per user and UTC day (merged records)."""
    return billing.daily_payment_check(_merged(spark, data_dir, *_BILLED))


def user_monthly_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statement per user: records, volumes, owed, paid, balance."""
    return billing.user_monthly_billing(_merged(spark, data_dir, *_BILLED))


def payment_reconciliation_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owed versus collected per access point and UTC day."""
    return billing.payment_reconciliation_by_device(_merged(spark, data_dir, "device_id", *_BILLED[:1], *_BILLED[2:]))


def user_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's day balance and running balance."""
    return billing.user_running_balance(_merged(spark, data_dir, *_BILLED))


def price_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose prices match no tariff in force."""
    return billing.price_conformance(_merged(spark, data_dir, "date", "device_id", "price_in", "price_out"), read_tariffs(spark, data_dir))


def tariff_repriced_payment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day, payments against the charge at tariff prices."""
    return billing.tariff_repriced_payment_check(_merged(spark, data_dir, "date", "user_id", "device_id", "traffic_in", "traffic_out"), read_tariffs(spark, data_dir))


# Versions


def latest_record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of each record (no table written)."""
    return versions.latest_versions(_traffic(spark, data_dir))


# Activity


def user_home_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most used access point."""
    return activity.user_home_device(_merged(spark, data_dir, "user_id", "device_id"))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, users and devices per UTC day."""
    return activity.daily_active_users(_merged(spark, data_dir, "date", "user_id", "device_id"))


def top_users_by_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 users with the largest total volume."""
    return activity.top_users_by_traffic(_merged(spark, data_dir, "user_id", "traffic_in", "traffic_out"))


def devices_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted set of devices each user has used."""
    return activity.devices_per_user(_traffic(spark, data_dir))


def co_located_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User pairs sharing a device on a day, with the number of such device-days."""
    return activity.co_located_users(_traffic(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions per user, split by gaps over 30 minutes."""
    return activity.user_sessions(_merged(spark, data_dir, "date", "user_id", "device_id"))


def user_travel_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive uses of one user implying more than 300 km/h."""
    return activity.user_travel_anomalies(_merged(spark, data_dir, "date", "user_id", "latitude", "longitude"))


def device_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, users, volumes and session time per device and day."""
    return activity.device_daily_traffic(_merged(spark, data_dir, "date", "device_id", "user_id", "traffic_in", "traffic_out", "time_spent"))


def device_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity span, arrival span and audience of each device."""
    return activity.device_first_last_seen(_traffic(spark, data_dir))


def device_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct reported position of each device with usage."""
    return activity.device_positions(_traffic(spark, data_dir))


def device_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices and records per 0.01-degree cell."""
    return activity.device_density_grid(_traffic(spark, data_dir))


def late_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late arrivals per billing day and the largest delay."""
    return activity.late_records_report(_traffic(spark, data_dir))


# Quality and registry


def traffic_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and rule-breaking counts per traffic column."""
    return quality.traffic_quality_summary(_traffic(spark, data_dir))


def coordinate_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with impossible or swapped coordinates."""
    return quality.coordinate_violations(_traffic(spark, data_dir))


def conform_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed text rows bound to the typed record schema."""
    return quality.conform_traffic(read_landing(spark, data_dir))


def unregistered_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices reporting traffic that the registry lacks."""
    return registry.unregistered_devices(_traffic(spark, data_dir), read_access_points(spark, data_dir))


def registry_position_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported positions more than 500 m from the registered one."""
    return registry.registry_position_drift(_traffic(spark, data_dir), read_access_points(spark, data_dir))


def retired_device_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered devices reporting after retirement."""
    return registry.retired_device_traffic(_merged(spark, data_dir, "date", "device_id"), read_access_points(spark, data_dir))


def silent_access_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of a week or more in which an access point in service reported nothing."""
    return outages.silent_access_points(_traffic(spark, data_dir), read_access_points(spark, data_dir))


# Sketches


def approx_distinct_users_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per device (HyperLogLog)."""
    return sketches.approx_distinct_users_per_device(_traffic(spark, data_dir))


def approx_daily_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per day (HyperLogLog)."""
    return sketches.approx_daily_distinct_users(_traffic(spark, data_dir))


def approx_traffic_quantiles_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of inbound volume per device."""
    return sketches.approx_traffic_quantiles_per_device(_traffic(spark, data_dir))


def approx_heavy_hitter_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices carrying at least 1% of all records."""
    return sketches.approx_heavy_hitter_devices(_traffic(spark, data_dir))


# Proximity


def device_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every ordered record pair on different devices on 2026-03-02."""
    return proximity.device_pair_distances(_traffic(spark, data_dir))


def device_pairs_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered record pair on different devices within 1,500 m."""
    return proximity.device_pairs_within(_traffic(spark, data_dir))


def device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour list per device, one entry per nearby record pair."""
    return proximity.device_groups(_traffic(spark, data_dir))


def device_groups_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct neighbours within 1,500 m per device."""
    return proximity.device_groups(_traffic(spark, data_dir), distinct=True)


def device_neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct neighbours and records per device."""
    return proximity.device_neighbor_counts(_traffic(spark, data_dir))


def device_groups_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct neighbours with each device's radius from its area."""
    return proximity.device_groups_by_area(_traffic(spark, data_dir), read_access_points(spark, data_dir))


def device_groups_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct neighbours per device and UTC day."""
    return proximity.device_groups_per_day(_traffic(spark, data_dir))


def device_group_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours gained and lost from one day to the next."""
    return proximity.device_group_changes(_traffic(spark, data_dir))


def device_nearest_neighbor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest other device of each located device."""
    return proximity.device_nearest_neighbor(_traffic(spark, data_dir))


def device_k_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five closest other devices of each located device."""
    return proximity.device_k_nearest(_traffic(spark, data_dir))


def proximity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected clusters of devices linked by neighbour chains."""
    return proximity.proximity_clusters(_traffic(spark, data_dir))


def device_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """DBSCAN clusters of device positions (1,500 m, 5 points)."""
    return proximity.device_density_clusters(_traffic(spark, data_dir))


def moving_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices seen at several positions and their widest span."""
    return proximity.moving_devices(_traffic(spark, data_dir))


def user_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's places: positions connected by steps under 1,500 m."""
    return places.user_places(_traffic(spark, data_dir))


# Jobs that write tables under the session's checkpoint folder


def traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes enriched records, quarantine, names, verdicts and groups; returns row counts."""
    return report.traffic_report(_traffic(spark, data_dir), scratch_path(spark, "traffic-report"))


def ingest_traffic_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates landed lines, writes accepted and quarantined rows; returns verdicts."""
    return ingest.ingest_landing(read_landing(spark, data_dir), scratch_path(spark, "landing-ingest"))


def publish_traffic_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes merged records partitioned by UTC day; returns rows per written day."""
    return records.publish_by_day(_traffic(spark, data_dir), scratch_path(spark, "traffic-by-day"))


def dedup_traffic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes one copy of each exactly repeated record; returns the written table."""
    return records.write_deduplicated(_traffic(spark, data_dir), scratch_path(spark, "traffic-dedup"))


def latest_record_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts records into a day-partitioned record table; returns the table."""
    return records.latest_record_table(spark, _traffic(spark, data_dir), scratch_path(spark, "record-table"))


def incremental_payment_check(spark: SparkSession, data_dir: str, n_runs: int = 4) -> DataFrame:
    """Verdicts kept current over ``n_runs`` runs of increasing arrival time."""
    traffic = _traffic(spark, data_dir)
    job = records.IncrementalPaymentCheck(spark, scratch_path(spark, "incremental-payments"))
    for cut in records.arrival_cutoffs(traffic, n_runs):
        job.run(traffic, cut)
    return job.verdicts()


def upsert_user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges canonical names into the user directory; returns it with the change."""
    return directory.upsert_user_directory(
        spark, _traffic(spark, data_dir), scratch_path(spark, "user-directory"), seed=read_user_directory(spark, data_dir)
    )


def user_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes which canonical name held for each user from when to when; returns the table."""
    return written(history.user_name_history(_traffic(spark, data_dir)), "user-name-history")


def publish_pseudonymous_traffic(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Writes merged records with a keyed hash in place of the user; returns the table."""
    return publishing.publish_pseudonymous(_traffic(spark, data_dir), scratch_path(spark, "published-traffic"), secret)


def monthly_billing_close(
    spark: SparkSession,
    data_dir: str,
    month: dt.date = dt.date(2026, 3, 1),
    closed_at: dt.datetime = dt.datetime(2026, 4, 3, tzinfo=dt.timezone.utc),
    path: str | None = None,
) -> DataFrame:
    """Freezes a month's statement per user; returns it with what later records change."""
    return closing.monthly_billing_close(_traffic(spark, data_dir), path or scratch_path(spark, "billing-close"), month, closed_at)


def bill_landed_files(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Takes landed lines into the record table; returns the payment checks they touch."""
    folder = state_dir or scratch_path(spark, "landed-billing")
    return landed_billing.bill_landed_files(read_landing(spark, data_dir), _traffic(spark, data_dir), folder)


# Models


def device_site_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located device's k-means site (k = 50)."""
    return models.device_site_kmeans(_traffic(spark, data_dir))


def daily_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's daily volume per device (weekday medians)."""
    return models.daily_traffic_forecast(_merged(spark, data_dir, "date", "device_id", "traffic_in", "traffic_out"))


def underpayment_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Underpayment probability of each user-day (logistic regression)."""
    return models.underpayment_risk_model(_merged(spark, data_dir, "device_id", *_BILLED))


# Reports built on the jobs above


def daily_verdict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right, wrong and undecidable payment checks and money per day."""
    return billing.daily_verdict_summary(_merged(spark, data_dir, *_BILLED))


def directory_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory names that differ from the canonical names in traffic."""
    return directory.directory_name_mismatches(read_user_directory(spark, data_dir), _traffic(spark, data_dir))
