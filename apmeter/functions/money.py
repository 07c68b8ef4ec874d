"""Exact decimal money arithmetic.

Volumes and prices are ``decimal(18,6)``, so each product is below 1e24 and
a record's charge ``traffic_in*price_in + traffic_out*price_out`` always fits
``decimal(37,12)``.  Keeping the charge at that width lets ``payment -
charge`` type as ``decimal(38,12)`` without Spark dropping a fractional digit,
and sums of either stay ``decimal(38,12)``: nothing is ever rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

CHARGE_TYPE = DecimalType(37, 12)
MONEY_TYPE = DecimalType(38, 12)
VOLUME_TOTAL_TYPE = DecimalType(38, 6)


def record_charge(
    traffic_in: Column | str = "traffic_in",
    price_in: Column | str = "price_in",
    traffic_out: Column | str = "traffic_out",
    price_out: Column | str = "price_out",
) -> Column:
    """A record's charge; NULL when any factor is NULL."""
    c = [F.col(x) if isinstance(x, str) else x for x in (traffic_in, price_in, traffic_out, price_out)]
    return (c[0] * c[1] + c[2] * c[3]).cast(CHARGE_TYPE)


def record_net(charge: Column | str = "charge", payment: Column | str = "payment") -> Column:
    """Payment minus charge with NULL sides counted as zero.

    Summing this per group gives exactly ``sum(payment) - sum(charge)`` over
    the non-NULL values, as ``decimal(38,12)``.
    """
    ch = F.col(charge) if isinstance(charge, str) else charge
    pay = F.col(payment) if isinstance(payment, str) else payment
    zero = F.lit(0).cast(CHARGE_TYPE)
    return (F.coalesce(pay, F.lit(0).cast("decimal(28,12)")) - F.coalesce(ch, zero)).cast(MONEY_TYPE)
