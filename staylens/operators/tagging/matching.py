"""Matching searches to listings by tagging both from the same rule table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import rating_score
from staylens.functions.text import normalize_match_key
from staylens.operators.search.rules import RESULT_COUNT
from staylens.operators.tagging.containment import count_superset_listings
from staylens.operators.tagging.ranking import rank_listings_by_tags
from staylens.operators.tagging.rules import LISTING_TEXT_COLUMNS, RuleBook
from staylens.operators.understanding.destination import Gazetteer
from staylens.operators.understanding.parsing import materialize_corrections
from staylens.operators.understanding.spelling import Speller
from staylens.plans.parallel import run_concurrently
from staylens.plans.scratch import materialize
from staylens.plans.sizing import repartition_if_small
from staylens.sources.tables import write_table


def match_by_rules(
    rules: DataFrame, listings: DataFrame, log: DataFrame, tags_path: str
) -> DataFrame:
    """Write each listing's (line_no, tags), and return (search_id, wanted, matches, first_line_no).

    A listing matches a search, regardless of city, if it has every tag extracted from the query text.
    """
    rule_book = RuleBook.of(rules)
    tagged_listings = write_table(rule_book.listing_tags(listings), tags_path)
    tagged_searches = rule_book.tags(
        repartition_if_small(log.select("search_id", "query_text")),
        "search_id",
        "query_text",
    )
    return count_superset_listings(
        tagged_searches.withColumnRenamed("tags", "wanted"), tagged_listings
    )


def _tag_listings(
    rule_book: RuleBook, listings: DataFrame, text_columns: Sequence[str]
) -> DataFrame:
    hotels = listings.select(
        "line_no",
        F.col("hotel_code").alias("hotel_id"),
        normalize_match_key("city_name").alias("city"),
        rating_score("hotel_rating").alias("rating"),
    )
    return materialize(
        hotels.join(rule_book.listing_tags(listings, text_columns), "line_no")
    )


def build_speller_with_rules(rule_book: RuleBook, lexicon: DataFrame) -> Speller:
    """Build a speller with the rules' words added to the lexicon at frequency 0, so they are never corrected."""
    words = lexicon.select("word", "frequency").union(
        rule_book.words().withColumn("frequency", F.lit(0))
    )
    return Speller.of(
        materialize(words.groupBy("word").agg(F.max("frequency").alias("frequency")))
    )


def search_by_rules(
    rules: DataFrame,
    listings: DataFrame,
    log: DataFrame,
    lexicon: DataFrame,
    k: int = RESULT_COUNT,
    search_rules: DataFrame | None = None,
    listing_text_columns: Sequence[str] = LISTING_TEXT_COLUMNS,
) -> DataFrame:
    """Return the top `k` listings for each non-blank search, scoring every rule as an amenity.

    Pass `search_rules` to tag searches separately when travellers and suppliers use different wording. The
    output schema is that of `rank_listings_by_tags`.
    """
    listing_rule_book = RuleBook.of(rules)
    search_rule_book = (
        listing_rule_book if search_rules is None else RuleBook.of(search_rules)
    )
    tagged_listings, gazetteer, corrected_searches = run_concurrently(
        lambda: _tag_listings(listing_rule_book, listings, listing_text_columns),
        lambda: Gazetteer.of(listings),
        lambda: materialize_corrections(
            log, build_speller_with_rules(search_rule_book, lexicon)
        ),
    )
    search_tags = search_rule_book.tags(
        corrected_searches, "search_id", "corrected"
    ).withColumnRenamed("tags", "wanted")
    return rank_listings_by_tags(
        gazetteer.with_destination(corrected_searches, "corrected").join(
            search_tags, "search_id"
        ),
        tagged_listings,
        k,
    )
