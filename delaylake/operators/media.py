"""Summary statistics for the catalog of scanned files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summarize_catalog(media: DataFrame) -> DataFrame:
    """Aggregate scan counts and sizes by file type. A null or negative size counts as unsized."""
    file_type = F.coalesce(
        F.nullif(F.lower(F.trim("file_type")), F.lit("")), F.lit("unknown")
    )
    valid_size = F.when(F.col("size_bytes") >= 0, F.col("size_bytes"))
    return media.groupBy(file_type.alias("file_type")).agg(
        F.count("*").alias("entries"),
        F.count_distinct("file_url").alias("distinct_urls"),
        F.count_if(valid_size.isNull()).alias("unsized_entries"),
        F.zeroifnull(F.sum(valid_size)).alias("total_bytes"),
        F.max(valid_size).alias("largest_bytes"),
    )
