"""Retrieve a destination's documents from the stored index without a full scan.

The cities table gives the number of matching documents and the buckets that contain them. Only those buckets
are read, only ids are ranked, and nothing is written to the index.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.text import null_to_empty_string
from staylens.operators.index.documents import SHOWN_FIELDS
from staylens.operators.index.stored import SearchIndex
from staylens.operators.search.rules import GLOBAL_SCOPE, CANDIDATE_CAP
from staylens.plans.ordering import with_running_aggregates, top_per_group, repeat_rows
from staylens.plans.sizing import limit
from staylens.sources.upserts import build_pushdown_filter


def _top_ids_per_scope(scope_ids: DataFrame, max_rank: int) -> DataFrame:
    """Return the `max_rank` lowest ids per scope with their rank. Long lists are ranked across many tasks."""
    if max_rank <= limit(scope_ids, "tileRows"):
        return top_per_group(scope_ids, ["scope"], ["id"], max_rank)
    ranked_df = with_running_aggregates(
        scope_ids.withColumn("place", F.lit(1)), "scope", ["id"], {"place": F.sum}
    )
    return ranked_df.filter(F.col("place") <= max_rank)


def _candidate_documents(
    index: SearchIndex, requests: DataFrame, max_global_rank: int | None
) -> DataFrame:
    """Return the candidate documents for the requests, each labelled with the `scope` it matches."""
    city_requests = requests.filter(F.col("scope") != GLOBAL_SCOPE).select(
        F.col("scope").alias("city"), "buckets"
    )
    buckets = [
        row[0]
        for row in city_requests.select(F.explode("buckets")).distinct().collect()
    ]
    city_docs = (
        index.in_buckets(buckets)
        .filter(build_pushdown_filter(city_requests, "city"))
        .withColumn("scope", F.col("city"))
    )
    if max_global_rank is None:
        return city_docs
    # Gaps in the id sequence come only from rejected documents, which bounds the ids to read.
    global_docs = index.section().filter(
        F.col("id") <= max_global_rank + index.size("rejected")
    )
    return city_docs.unionByName(global_docs.withColumn("scope", F.lit(GLOBAL_SCOPE)))


def retrieve_city_documents(
    lookups: DataFrame, location: str, default_top_k: int = CANDIDATE_CAP
) -> DataFrame:
    """Return the match count and the first `top_k` full documents by id per (probe_id, destination, top_k).

    A destination must match the city name exactly; a null or empty destination matches all
    documents. A lookup with no matches, or with a `top_k` below 1, returns no rows.
    """
    index = SearchIndex.open(lookups.sparkSession, location)
    is_global = F.col("scope") == GLOBAL_SCOPE
    match_count = F.when(is_global, index.size()).otherwise(F.col("documents"))
    result_count = F.least(F.coalesce("top_k", F.lit(default_top_k)), match_count)
    requests = (
        lookups.select(
            "probe_id", "top_k", null_to_empty_string("destination").alias("scope")
        )
        .join(index.table("cities").withColumnRenamed("city", "scope"), "scope", "left")
        .select(
            "probe_id",
            "scope",
            "buckets",
            match_count.alias("matches"),
            result_count.alias("wanted"),
        )
        .filter("matches > 0 AND wanted > 0")
    )
    max_rank, max_global_rank = requests.agg(
        F.max("wanted"), F.max(F.when(is_global, F.col("wanted")))
    ).first()
    documents = _candidate_documents(index, requests, max_global_rank)
    scope_ids = documents.select("scope", "id").join(
        requests.select("scope").distinct(), "scope", "left_semi"
    )
    ranked_docs = documents.join(
        _top_ids_per_scope(scope_ids, max_rank or 1), ["scope", "id"]
    )
    request_ranks = repeat_rows(requests.drop("buckets"), F.col("wanted"), "step")
    request_ranks = request_ranks.withColumn("place", (F.col("step") + 1).cast("int"))
    return request_ranks.join(ranked_docs, ["scope", "place"]).select(
        "probe_id", "place", "matches", *SHOWN_FIELDS
    )
