"""Tests that an index build assigns at most one bucket to each task."""

from pyspark.sql import functions as F

from staylens.operators.index.layout import MIN_BUCKETS, repartition_by_city_bucket
from tests.support import listing, to_sorted_tuples


def test_each_bucket_maps_to_its_own_partition(table):
    listings = table(
        "hotel_catalog", [listing(n, city_name=f"town {n % 200}") for n in range(400)]
    )
    assignments = set(
        to_sorted_tuples(
            repartition_by_city_bucket(listings, listings).select(
                "bucket", F.spark_partition_id()
            )
        )
    )
    assert (
        len(assignments)
        == len({partition_id for _, partition_id in assignments})
        == MIN_BUCKETS
    )
