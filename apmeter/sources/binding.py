"""Binding any table of traffic records to the typed record schema.

Sources name fields either the way the billing system exports them
(``lattitude``, ``spended_time``, ``income_traf`` ...) or the way this
package does.  Binding renames, casts and fills absent fields with NULL.
A decimal that would change value when narrowed to its column type fails
the job instead of being rounded silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from apmeter.schema import SOURCE_FIELD_NAMES, TRAFFIC_SCHEMA

_SOURCE_TO_OURS = {src: dest for src, dest in SOURCE_FIELD_NAMES}


def _exact_decimal(value: Column, name: str, dtype: DecimalType, strict: bool) -> Column:
    cast = value.try_cast(dtype)
    lossy = value.isNotNull() & (cast.isNull() | (cast.cast("decimal(38,18)") != value.try_cast("decimal(38,18)")))
    if not strict:
        return F.when(~lossy, cast)
    return F.when(lossy, F.raise_error(F.concat(F.lit(f"{name} does not fit {dtype.simpleString()}: "),
                                                value.cast("string")))).otherwise(cast)


def bind_traffic(df: DataFrame, strict: bool = True) -> DataFrame:
    """Return ``df`` as typed traffic records, in the schema's column order.

    Columns may carry the export's names or ours; missing ones become NULL;
    other columns are dropped.  With ``strict`` a lossy decimal narrowing
    fails the job, otherwise it becomes NULL.
    """
    present = {}
    for c in df.columns:
        present[_SOURCE_TO_OURS.get(c, c)] = F.col(f"`{c}`")
    out = []
    for field in TRAFFIC_SCHEMA.fields:
        value = present.get(field.name)
        if value is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, DecimalType):
            out.append(_exact_decimal(value, field.name, field.dataType, strict).alias(field.name))
        else:
            out.append(value.cast(field.dataType).alias(field.name))
    return df.select(*out)
