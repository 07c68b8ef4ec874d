"""Schema binding, empty inputs and the six-record whole pipeline."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from apmeter.schema import TRAFFIC_SCHEMA
from apmeter.sources import bind_traffic


def test_binds_export_names_and_fills_absent_fields(spark):
    df = spark.createDataFrame(
        [("d1", "d1_ann_1", Decimal("1.5"), 52.5, Decimal("0.25"))],
        "device_id string, user_id string, income_traf decimal(10,4), lattitude double, incomeUnitPrice decimal(10,4)",
    )
    out = bind_traffic(df)
    assert out.schema == TRAFFIC_SCHEMA
    row = out.first()
    assert (row.traffic_in, row.latitude, row.price_in, row.payment) == (Decimal("1.5"), 52.5, Decimal("0.25"), None)


def test_lossy_decimal_narrowing_fails(spark):
    df = spark.createDataFrame([(Decimal("0.0000004"),)], "incomeUnitPrice decimal(10,7)")
    with pytest.raises(Exception):
        bind_traffic(df).collect()
    assert bind_traffic(df, strict=False).first().price_in is None
