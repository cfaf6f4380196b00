"""Serve searches from the stored index, without reading its source tables.

Hits are found in the index's lookup tables. Full documents are read last, only from the buckets with hits.
Both steps run once per distinct search intent, and results fan out to the searches only after the last shuffle.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.text import null_to_empty_string
from staylens.operators.catalog.dictionaries import with_city_words
from staylens.operators.index.documents import SHOWN_FIELDS
from staylens.operators.index.stored import (
    IndexNotFound,
    SearchIndex,
    build_index,
    document_ranking_features,
)
from staylens.operators.search.rules import (
    GLOBAL_SCOPE,
    RESULT_COUNT,
    INTENT_KEYS,
    top_hotels_per_intent,
    build_search_intents,
)
from staylens.operators.tagging.matching import build_speller_with_rules
from staylens.operators.tagging.ranking import rank_listings_by_tags
from staylens.operators.tagging.rules import RuleBook
from staylens.operators.understanding.budget import with_budget_tier
from staylens.operators.understanding.parsing import (
    resolve_destinations,
    parse_searches,
)
from staylens.operators.understanding.spelling import Speller
from staylens.operators.vectors.cells import TARGET_RECALL
from staylens.operators.vectors.neighbours import probe_queries
from staylens.plans.joins import salted_join
from staylens.plans.ordering import explode_ranked
from staylens.plans.scratch import materialize, create_scratch_dir
from staylens.sources.registry import ModelRegistry
from staylens.sources.upserts import build_pushdown_filter

logger = logging.getLogger(__name__)

PARSED_QUERY_COLUMNS = (
    "corrected",
    "destination",
    "checkin",
    "checkout",
    "guests",
    "max_price",
    "wanted_amenities",
    "flexible",
    "tier",
)


def _join_documents(hits: DataFrame, index: SearchIndex) -> DataFrame:
    """Join the `SHOWN_FIELDS` onto hits that have a document id and bucket."""
    hits = materialize(hits)
    documents = index.in_buckets(
        row.bucket for row in hits.select("bucket").distinct().collect()
    )
    matched_docs = documents.select(*SHOWN_FIELDS).join(
        materialize(hits.select("id").distinct()), "id", "left_semi"
    )
    return salted_join(hits, matched_docs, ["id"], "inner")


def _open_or_build_fallback_index(
    search_log: DataFrame, location: str, fallback_listings: DataFrame | None
) -> SearchIndex:
    spark = search_log.sparkSession
    try:
        return SearchIndex.open(spark, location)
    except IndexNotFound as error:
        if fallback_listings is None:
            raise
        logger.warning("Answering from the catalogue: %s", error)
    fallback_location = create_scratch_dir(spark)
    build_index(fallback_listings, None, fallback_location)
    return SearchIndex.open(spark, fallback_location)


def _hits_from_shortlists(
    parsed_df: DataFrame, index: SearchIndex, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return the searches with their intent keys, and the hits for each distinct intent."""
    intents = build_search_intents(parsed_df, *PARSED_QUERY_COLUMNS)
    city_filter = build_pushdown_filter(
        intents.select(F.lower("destination").alias("city")), "city"
    )
    shortlists = materialize(
        index.shortlists(k).filter(city_filter | (F.col("city") == GLOBAL_SCOPE))
    )
    return intents, explode_ranked(
        top_hotels_per_intent(intents, shortlists, k), "best"
    )


def _hits_by_rules(
    parsed_df: DataFrame, index: SearchIndex, rule_book: RuleBook, k: int
) -> tuple[DataFrame, DataFrame]:
    """Like `_hits_from_shortlists`, for an index whose amenities are defined by a rule table."""
    parsed_df = materialize(parsed_df)
    search_tags = rule_book.tags(parsed_df, "search_id", "corrected").withColumnRenamed(
        "tags", "wanted"
    )
    tags_or_null = F.when(F.size("wanted") > 0, F.col("wanted"))
    searches = parsed_df.join(search_tags, "search_id").withColumn(
        "wanted_amenities", tags_or_null
    )
    searches = materialize(
        searches.withColumn("scope", null_to_empty_string("destination"))
    )
    distinct_intents = materialize(
        searches.groupBy(*INTENT_KEYS, "destination").agg(
            F.min("search_id").alias("search_id")
        )
    )
    return searches, rank_listings_by_tags(
        distinct_intents, document_ranking_features(index.serving(distinct_intents)), k
    ).join(distinct_intents, "search_id")


def build_search_responses(
    search_log: DataFrame,
    location: str,
    lexicon: DataFrame,
    registry: ModelRegistry,
    k: int = RESULT_COUNT,
    fallback_listings: DataFrame | None = None,
) -> DataFrame:
    """Return each non-blank search's parsed fields and budget tier, with its top `k` full documents.

    The index's city names are added to the lexicon so that spelling correction preserves them. If there is no
    index at `location`, the documents come from `fallback_listings`. Without a saved classifier the tier
    is null. An index built with a rule table uses its stored rules to tag searches and rank results.
    """
    index = _open_or_build_fallback_index(search_log, location, fallback_listings)
    gazetteer = index.gazetteer()
    words = with_city_words(lexicon, gazetteer.names)
    rule_book = index.search_rules() if index.has_rules else None
    speller = (
        build_speller_with_rules(rule_book, words)
        if rule_book
        else Speller.of(materialize(words))
    )
    resolved_df = resolve_destinations(search_log, speller, gazetteer, "date_entities")
    parsed_df = parse_searches(resolved_df, "corrected").withColumnRenamed(
        "amenities", "wanted_amenities"
    )
    parsed_df = with_budget_tier(materialize(parsed_df), registry, F.lit(True))

    intents, hits = (
        _hits_by_rules(parsed_df, index, rule_book, k)
        if rule_book
        else _hits_from_shortlists(parsed_df, index, k)
    )
    intent_results = _join_documents(
        hits.select(*INTENT_KEYS, "place", "score", "hotel_id.*"), index
    )
    responses = salted_join(intents, intent_results, INTENT_KEYS, "inner")
    return responses.select(
        "search_id", "place", *PARSED_QUERY_COLUMNS, "score", *SHOWN_FIELDS
    )


def retrieve_nearest_documents(
    probes: DataFrame, location: str, recall: float = TARGET_RECALL
) -> DataFrame:
    """Return the full documents of each valid probe's approximate nearest neighbours.

    The index's hash tables support any `top_k` without a rebuild, and a probe's results are independent of
    other probes, current or past.
    """
    index = SearchIndex.open(probes.sparkSession, location)
    item_vectors = index.table("vectors")
    hits = explode_ranked(
        index.hash_tables().search(probe_queries(probes), item_vectors, recall), "hits"
    )
    hits = hits.join(item_vectors.select("item_id", "bucket"), "item_id")
    hits = hits.selectExpr(
        "query_id AS probe_id", "place", "score AS cosine", "item_id AS id", "bucket"
    )
    return _join_documents(hits, index).select(
        "probe_id", "place", "cosine", *SHOWN_FIELDS
    )
