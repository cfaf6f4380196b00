"""Entity resolution: group listings linked transitively by hotel code or by name and city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.text import normalize_match_key
from staylens.plans.components import connected_components
from staylens.plans.joins import lookup_join
from staylens.plans.scratch import materialize


def build_identity_groups(features: DataFrame) -> DataFrame:
    """Return each listing with its group's minimum line number, size and distinct hotel code count.

    Listings that share a hotel code are first collapsed into one node. Nodes that share a name and city
    are then linked to their minimum node, so there is at most one edge per listing, even for common names.
    """
    listings = features.select(
        "line_no",
        "hotel_id",
        normalize_match_key("hotel_name").alias("name"),
        normalize_match_key("city").alias("city"),
    )
    hotel_nodes = listings.groupBy("hotel_id").agg(F.min("line_no").alias("node"))
    listings = lookup_join(listings, hotel_nodes, "hotel_id", "left")
    listings = materialize(listings.withColumn("node", F.coalesce("node", "line_no")))

    named_nodes = listings.select("name", "city", "node").dropna().distinct()
    hubs = named_nodes.groupBy("name", "city").agg(
        F.min("node").alias("hub"), F.count("*").alias("nodes")
    )
    edges = lookup_join(named_nodes, hubs.filter("nodes > 1"), ["name", "city"])
    components = connected_components(edges, "node", "hub")

    grouped = lookup_join(
        listings.select("line_no", "hotel_id", "node"), components, "node", "left"
    )
    grouped = grouped.withColumn("group_line_no", F.coalesce("root", "node"))
    group_sizes = grouped.groupBy("group_line_no").agg(
        F.count("*").alias("group_size"),
        F.count_distinct("hotel_id").alias("group_hotels"),
    )
    return lookup_join(grouped, group_sizes, "group_line_no").select(
        "line_no", "group_line_no", "group_size", "group_hotels"
    )
