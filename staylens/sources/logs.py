"""Deduplicate event logs, which have at-least-once delivery.

Rows with the same ID are exact duplicates, so `distinct` over the ID and the selected columns removes
them. Its map-side partial aggregation keeps heavily duplicated IDs from skewing the shuffle.
"""

from pyspark.sql import Column, DataFrame


def distinct_searches(search_log_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per search, with `search_id` and the given columns."""
    # Joins would otherwise infer this filter on only some branches, preventing shuffle reuse.
    return (
        search_log_df.filter("search_id IS NOT NULL")
        .select("search_id", *columns)
        .distinct()
    )


def distinct_impressions(
    impressions_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return one row per impression, with `impression_id` and the given columns."""
    return impressions_df.select("impression_id", *columns).distinct()
