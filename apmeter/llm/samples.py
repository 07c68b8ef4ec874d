"""Which rows a model may learn from, and samples of them with a stated bound."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of ids that no model learns from; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def bounded_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each label at most, picked by a hash of ``key``.

    Labels are expected to be few (languages, 0/1 marks); only their counts
    reach the driver.  The same rows are picked on every run.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    if not counts:
        return rows.where(F.lit(False))
    share = F.create_map(*chain_literals({r[label]: min(1.0, per_label / r["count"]) for r in counts}))
    draw = F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000
    return rows.where(F.col(label).isNotNull() & (draw < F.element_at(share, F.col(label))))


def chain_literals(values: dict) -> list[Column]:
    """Keys and values in turn, as ``create_map`` takes them."""
    return [F.lit(x) for pair in values.items() for x in pair]
