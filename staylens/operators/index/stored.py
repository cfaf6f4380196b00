"""The stored search index: documents bucketed by city, and the lookup tables used to find them.

    documents/section=indexed/bucket=N/   documents sorted by city and id; rejected ones have their own section
    cities/                               each spelling of a city, with its document count and buckets
    gazetteer/                            the city names used to parse searches
    shortlists/                           per city, the only documents that can top a rule-based ranking
    rules/                                replaces shortlists when a rule table defines the amenities
    vectors/                              document vectors with their hash codes

An index has two blue/green slots. A build writes to the inactive slot and commits by writing a marker with the
next build number; readers use the slot with the highest number. A failed build leaves the previous index live.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staylens.functions.masks import names_to_bitmask
from staylens.functions.text import normalize_match_key
from staylens.operators.index.documents import (
    LOAD_STATUSES,
    STORED_SCHEMA,
    index_documents,
)
from staylens.operators.search.rules import top_listings_per_profile
from staylens.operators.tagging.rules import LISTING_TEXT_COLUMNS, RULE_SCHEMA, RuleBook
from staylens.operators.understanding.destination import Gazetteer
from staylens.operators.vectors.hashing import HashTables
from staylens.plans.parallel import run_concurrently
from staylens.sources import files
from staylens.sources.tables import overwrite_table, write_table
from staylens.sources.upserts import build_pushdown_filter
from staylens.vocabulary import LISTING_AMENITIES

logger = logging.getLogger(__name__)

SLOTS = ("blue", "green")
BUILD_MARKER_FILE = "build.json"
# The largest result count that the stored shortlists can serve.
SHORTLIST_DEPTH = 50

TABLE_SCHEMAS = {
    "documents": STORED_SCHEMA,
    "cities": "city string, documents bigint, buckets array<int>",
    "shortlists": """
        city string, rating float, offered int, first_line bigint,
        hotels array<struct<line_no:bigint, hotel_id:struct<id:bigint, bucket:int>>>
    """,
    "rules": f"{RULE_SCHEMA}, side string",
    "vectors": "item_id bigint, bucket int, vector array<float>, codes array<bigint>",
}


class IndexNotFound(FileNotFoundError):
    """Raised when a location has no completed index build."""


@dataclass(frozen=True)
class Vocabulary:
    """A rule table that defines an index's amenities, and the catalogue columns it is matched against.

    Each document lists the names of the rules it matches. Set `search_rules` to tag searches with separate
    rules when travellers use different wording from suppliers.
    """

    rules: DataFrame
    search_rules: DataFrame | None = None
    listing_texts: Sequence[str] = LISTING_TEXT_COLUMNS

    def table(self) -> DataFrame:
        """Return the union of both rule sets, with `side` set to 'listings' or 'searches'."""
        search_rules = self.rules if self.search_rules is None else self.search_rules
        listing_rules = self.rules.selectExpr(
            "rule", "kind", "phrase", "'listings' AS side"
        )
        return listing_rules.union(
            search_rules.selectExpr("rule", "kind", "phrase", "'searches' AS side")
        )


def document_ranking_features(documents: DataFrame) -> DataFrame:
    """Select the columns used for ranking. `hotel_id` holds a struct of the document's id and bucket."""
    # Ids increase with line numbers, so either gives the same tie-break order.
    return documents.select(
        normalize_match_key("city").alias("city"),
        "line_no",
        F.struct("id", "bucket").alias("hotel_id"),
        "rating",
        F.col("amenities").alias("tags"),
    )


def build_document_shortlists(documents: DataFrame, depth: int) -> DataFrame:
    """Apply `top_listings_per_profile` to the `document_ranking_features`, using the built-in amenities."""
    hotels = document_ranking_features(documents).withColumn(
        "offered", names_to_bitmask("tags", LISTING_AMENITIES)
    )
    return top_listings_per_profile(hotels.drop("tags"), depth)


@dataclass(frozen=True)
class SearchIndex:
    """One build of an index: its directory, build number and document count per load status."""

    spark: SparkSession
    folder: str
    number: int = 0
    counts: dict[str, int] | None = None
    has_rules: bool = False

    @classmethod
    def slots(cls, spark: SparkSession, location: str) -> list["SearchIndex"]:
        """Return both slots, newest last. A slot without a completed build has the number 0."""
        slot_paths = (f"{location}/{slot}" for slot in SLOTS)
        builds = (
            cls(
                spark,
                path,
                **files.read_json(spark, f"{path}/{BUILD_MARKER_FILE}") or {},
            )
            for path in slot_paths
        )
        return sorted(builds, key=lambda slot: slot.number)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "SearchIndex":
        """Open the latest completed build at `location`."""
        latest = cls.slots(spark, location)[-1]
        if not latest.number:
            raise IndexNotFound(
                f"There is no search index at {location}; build it first."
            )
        return latest

    def size(self, section: str = "indexed") -> int:
        """Return the number of 'indexed' or 'rejected' documents in the build."""
        return sum(
            count for status, count in self.counts.items() if status.startswith(section)
        )

    def table(self, name: str) -> DataFrame:
        """Read one of the tables in `TABLE_SCHEMAS`."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}"
        )

    def section(self, name: str = "indexed") -> DataFrame:
        """Read all 'indexed' or all 'rejected' documents; `status` gives the reason."""
        return self.table("documents").filter(F.col("section") == name)

    def in_buckets(self, buckets: Iterable[int]) -> DataFrame:
        """Read the indexed documents in `buckets`, which must each hold some. Skips file listing for the rest."""
        base_path = f"{self.folder}/documents"
        bucket_paths = (
            f"{base_path}/section=indexed/bucket={bucket}" for bucket in buckets
        )
        return (
            self.spark.read.schema(STORED_SCHEMA)
            .option("basePath", base_path)
            .parquet(*bucket_paths)
        )

    def serving(self, searches: DataFrame) -> DataFrame:
        """Read the documents of the `destination` cities (case-insensitive), scanning only their buckets.

        If any search has no destination with documents, it falls back to the whole index, so all are returned.
        """
        destinations = searches.select(F.lower("destination").alias("town")).distinct()
        cities = self.table("cities").withColumn("town", normalize_match_key("city"))
        city_buckets = destinations.join(cities, "town", "left")
        buckets = [
            row[0]
            for row in city_buckets.select(F.explode_outer("buckets"))
            .distinct()
            .collect()
        ]
        return (
            self.section()
            if None in buckets
            else self.in_buckets(buckets).filter(
                build_pushdown_filter(city_buckets, "city")
            )
        )

    def search_rules(self) -> RuleBook:
        """Load the rules used to tag searches. Requires a build with `has_rules`."""
        return RuleBook.of(self.table("rules").filter("side = 'searches'"))

    def gazetteer(self) -> Gazetteer:
        """Load the cities of all documents. Rejected ones count too, as searches may still name their cities."""
        return Gazetteer.load(self.spark, f"{self.folder}/gazetteer")

    def shortlists(self, k: int) -> DataFrame:
        """Return shortlists deep enough for `k` results, recomputing them if `k` exceeds the stored depth."""
        return (
            self.table("shortlists")
            if k <= SHORTLIST_DEPTH
            else build_document_shortlists(self.section(), k)
        )

    def hash_tables(self) -> HashTables:
        """Load the hash tables that produced the stored vectors' codes."""
        return HashTables.load(self.spark, self.folder)


def _write_lookup_tables(stored_df: DataFrame, slot_path: str, has_rules: bool) -> None:
    """Write the lookup tables that readers use to locate stored documents."""
    documents = stored_df.filter("section = 'indexed'")
    hash_tables = HashTables.random()
    hash_tables.save(stored_df.sparkSession, slot_path)
    cities = documents.groupBy("city").agg(
        F.count("*").alias("documents"),
        F.sort_array(F.collect_set("bucket")).alias("buckets"),
    )
    shortlists = build_document_shortlists(
        documents.limit(0) if has_rules else documents, SHORTLIST_DEPTH
    )
    item_vectors = documents.selectExpr(
        "id AS item_id", "bucket", "tower_embedding AS vector"
    ).dropna()
    run_concurrently(
        lambda: overwrite_table(
            cities.sortWithinPartitions("city"), f"{slot_path}/cities"
        ),
        lambda: overwrite_table(
            shortlists.sortWithinPartitions("city"), f"{slot_path}/shortlists"
        ),
        lambda: overwrite_table(
            item_vectors.select("*", hash_tables.codes("vector")),
            f"{slot_path}/vectors",
        ),
        lambda: Gazetteer.of(
            stored_df.select(F.col("city").alias("city_name")), f"{slot_path}/gazetteer"
        ),
    )


def build_index(
    listings: DataFrame,
    vectors: DataFrame | None,
    location: str,
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Replace the index at `location` and return its documents.

    Vectors are joined by hotel name. A document with an invalid vector goes to the rejected section with the
    reason, and does not fail the load. Both sections are written and counted in one pass. A `vocabulary` replaces
    the built-in amenities and is stored with the build, so documents and searches switch rules together.
    """
    spark = listings.sparkSession
    if vectors is None:
        logger.warning("No vector table was found; indexing without vectors.")
    inactive_slot, active_slot = SearchIndex.slots(spark, location)
    tags, has_rules = None, vocabulary is not None
    if has_rules:
        rules = write_table(vocabulary.table(), f"{inactive_slot.folder}/rules")
        tags = RuleBook.of(rules.filter("side = 'listings'")).listing_tags(
            listings, vocabulary.listing_texts
        )
        # Validate the search rules now, so invalid ones fail the build instead of its readers.
        inactive_slot.search_rules()
    observation = Observation()
    status_counts = (
        F.count_if(F.col("status") == status).alias(status)
        for status in LOAD_STATUSES.values()
    )
    documents = index_documents(listings, vectors, tags).observe(
        observation, *status_counts
    )
    documents = documents.sortWithinPartitions("section", "bucket", "city", "id")
    stored_df = overwrite_table(
        documents, f"{inactive_slot.folder}/documents", ["section", "bucket"]
    )
    _write_lookup_tables(stored_df, inactive_slot.folder, has_rules)
    build_marker = {
        "number": active_slot.number + 1,
        "counts": observation.get,
        "has_rules": has_rules,
    }
    files.write_json(spark, f"{inactive_slot.folder}/{BUILD_MARKER_FILE}", build_marker)
    new_index = SearchIndex.open(spark, location)
    logger.info(
        "Indexed %d documents, rejected %d",
        new_index.size(),
        new_index.size("rejected"),
    )
    return read_index(spark, location)


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read the searchable documents of a stored index."""
    return (
        SearchIndex.open(spark, location).section().drop("status", "section", "bucket")
    )


def read_rejected(spark: SparkSession, location: str) -> DataFrame:
    """Read the documents rejected by the latest build; `status` gives the reason."""
    return (
        SearchIndex.open(spark, location).section("rejected").drop("section", "bucket")
    )
