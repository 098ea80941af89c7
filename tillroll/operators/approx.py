"""Approximate distinct counts that are exact for small groups.

A theta sketch per group is built map-side and merged, so the shuffle carries one sketch of
bounded size per group and task instead of every distinct value. A sketch keeps up to
``2 ** lg_entries`` hashes and counts exactly until it is full; beyond that its relative
standard error is ``2 ** (-lg_entries / 2)``, 0.8% by default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LG_ENTRIES = 14


def approx_distinct_by(
    df: DataFrame,
    groups: list[str],
    value: str,
    name: str,
    extra_aggs: list[Column] = (),
    lg_entries: int = LG_ENTRIES,
) -> DataFrame:
    """Per group: an estimate of the distinct non-null ``value``s (``name``), plus ``extra_aggs``."""
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(F.col(value), lg_entries))
    return df.groupBy(*groups).agg(F.coalesce(estimate, F.lit(0)).cast("bigint").alias(name), *extra_aggs)
