"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylake.operators.joins import lookup_join

# Each bucket spans about 0.4% of its values' magnitude, so 64-bit values fall in under 23,000 buckets.
_BUCKETS_PER_LOG_UNIT = 256


def exact_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute the ``median`` for each key from a histogram with one row per key and non-null value.

    Spark's built-in median collects all distinct values of a group in one task. This counts values
    in narrow log-scale buckets first and sorts only the one or two buckets containing the median.
    """
    bucket = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT
    )
    bucketed = histogram.select(*keys, value_col, count_col, bucket.alias("band"))

    group_window = Window.partitionBy(*keys)
    median_buckets = (
        bucketed.groupBy(*keys, "band")
        .agg(F.sum(count_col).alias("in_band"))
        .withColumn("size", F.sum("in_band").over(group_window))
        .withColumn(
            "below_band",
            F.sum("in_band").over(group_window.orderBy("band")) - F.col("in_band"),
        )
        .filter(_contains_median(F.col("below_band"), F.col("in_band")))
    )

    bucket_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    return (
        lookup_join(bucketed, median_buckets, [*keys, "band"], "inner")
        .withColumn(
            "below",
            F.col("below_band")
            + F.sum(count_col).over(bucket_window)
            - F.col(count_col),
        )
        .filter(_contains_median(F.col("below"), F.col(count_col)))
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )


def _contains_median(offset: Column, count: Column) -> Column:
    """Return whether the ``count`` sorted values starting at ``offset`` include a middle value of the group."""
    return (2 * offset <= F.col("size")) & (2 * (offset + count) >= F.col("size"))
