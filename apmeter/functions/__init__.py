"""Column expressions shared by the operators."""

from apmeter.functions.geo import EARTH_RADIUS_M, haversine_m, unit_xyz
from apmeter.functions.money import CHARGE_TYPE, MONEY_TYPE, VOLUME_TOTAL_TYPE, record_charge, record_net
from apmeter.functions.timeparts import utc_day, utc_hour_start, utc_month
from apmeter.functions.tokens import (
    group_key,
    name_token,
    normalized_number,
    number_token,
    prefix_token,
    user_id_tokens,
)

__all__ = [
    "EARTH_RADIUS_M",
    "haversine_m",
    "unit_xyz",
    "CHARGE_TYPE",
    "MONEY_TYPE",
    "VOLUME_TOTAL_TYPE",
    "record_charge",
    "record_net",
    "utc_day",
    "utc_hour_start",
    "utc_month",
    "group_key",
    "name_token",
    "normalized_number",
    "number_token",
    "prefix_token",
    "user_id_tokens",
]
