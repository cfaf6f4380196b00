"""An index with one document per hotel, updated incrementally from catalogue changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.listings import amenity_list, clean_description
from staylens.functions.text import trim_whitespace
from staylens.operators.catalog.records import (
    current_records,
    is_in_country,
    ranking_columns,
)
from staylens.operators.tagging.rules import LISTING_TEXT_COLUMNS, RuleBook, read_rules
from staylens.plans.ordering import latest_per_key
from staylens.plans.scratch import materialize
from staylens.plans.sizing import repartition_if_small
from staylens.sources import files
from staylens.sources.schemas import TABLE_SCHEMAS
from staylens.sources.tables import write_table
from staylens.sources.upserts import UpsertTable, build_pushdown_filter
from staylens.vocabulary import HOME_COUNTRY

ENTRY_SCHEMA = """
    hotel_id bigint,
    document struct<
        name:string, city:string, stars:int, rating:float, amenities:array<string>,
        description:string
    >,
    changed_at timestamp,
    change_id bigint
"""
VERSION_COLUMNS = ["changed_at", "change_id"]


def change_rejection_reason() -> Column:
    """Return the reason a catalogue change is invalid, or null if it is valid."""
    is_known_kind = F.col("change_kind").isin("upsert", "delete").eqNullSafe(True)
    return F.when(F.col("hotel_code").isNull(), "no_hotel_code").when(
        ~is_known_kind, "unknown_kind"
    )


class LiveIndex:
    """An incrementally updated index stored in one directory.

    A hotel that was deleted or is outside the country keeps a tombstone: an entry with a null document.
    The tombstone's version prevents an older, late-arriving change from restoring the hotel.
    """

    def __init__(self, spark: SparkSession, location: str, country: str = HOME_COUNTRY):
        self.country = country
        self.rules_path = f"{location}/rules"
        self.entries = UpsertTable(
            spark, f"{location}/entries", ENTRY_SCHEMA, ["hotel_id"]
        )
        quarantine_schema = f"{TABLE_SCHEMAS['catalog_changes']}, reason string"
        self.set_aside = UpsertTable(
            spark, f"{location}/set_aside", quarantine_schema, ["change_id"]
        )

    def _tagged(self, records: DataFrame, key: str) -> DataFrame:
        """Add each record's amenities as `tags`, using the stored rule table or else the built-in amenities."""
        spark = records.sparkSession
        if not files.exists(spark, f"{self.rules_path}/_SUCCESS"):
            return records.withColumn("tags", amenity_list("hotel_facilities"))
        rule_book = RuleBook.of(read_rules(spark, self.rules_path))
        return records.join(rule_book.tags(records, key, *LISTING_TEXT_COLUMNS), key)

    def _document(self, is_active: Column) -> Column:
        fields = F.struct(
            trim_whitespace("hotel_name").alias("name"),
            trim_whitespace("city_name").alias("city"),
            *ranking_columns(),
            clean_description("description").alias("description"),
        ).withField("amenities", F.col("tags"))
        return F.when(is_active & is_in_country(self.country), fields).alias("document")

    def start(self, catalog: DataFrame, rules: DataFrame | None = None) -> None:
        """Initialise the index from each hotel's latest catalogue row, unless it already exists.

        A new index stores the given rule table permanently and uses it to tag all later changes too.
        """
        if self.entries.last_update() >= 0:
            return
        if rules is not None:
            # Validate the rules before persisting them.
            RuleBook.of(rules)
            write_table(rules, self.rules_path)
        listings = self._tagged(repartition_if_small(catalog, "line_no"), "line_no")
        entries = current_records(listings, self._document(F.lit(True)))
        null_version = {
            "changed_at": F.lit(None).cast("timestamp"),
            "change_id": F.lit(None).cast("long"),
        }
        self.entries.start(entries.withColumns(null_version))

    def merge(self, changes: DataFrame) -> None:
        """Upsert the changes that are newer than the stored version, and quarantine invalid ones.

        Idempotent: merging the same changes again writes nothing.
        """
        validated_df = changes.withColumn("reason", change_rejection_reason())
        invalid_df = validated_df.filter("reason IS NOT NULL").distinct()
        invalid_df = invalid_df.join(self.set_aside.read(), "change_id", "left_anti")

        latest_df = latest_per_key(
            validated_df.filter("reason IS NULL"), ["hotel_code"], VERSION_COLUMNS
        )
        hotel_filter = build_pushdown_filter(
            changes.select(F.col("hotel_code").alias("hotel_id")), "hotel_id"
        )
        stored_df = (
            self.entries.read().filter(hotel_filter).filter("change_id IS NOT NULL")
        )
        stored_df = stored_df.select(
            F.col("hotel_id").alias("hotel_code"),
            F.struct(*VERSION_COLUMNS).alias("held"),
        )
        newer_df = latest_df.join(stored_df, "hotel_code", "left")
        newer_df = newer_df.filter(
            F.col("held").isNull() | (F.struct(*VERSION_COLUMNS) > F.col("held"))
        )
        document = self._document(F.col("change_kind") == "upsert")
        tagged_df = self._tagged(newer_df, "hotel_code")
        entries = tagged_df.select(
            F.col("hotel_code").alias("hotel_id"), document, *VERSION_COLUMNS
        )

        for table, updates_df in (
            (self.set_aside, invalid_df),
            (self.entries, entries),
        ):
            updates_df = materialize(updates_df)
            if not updates_df.isEmpty():
                table.upsert(updates_df)

    def documents(self) -> DataFrame:
        """Return the current documents, each with the id of the change that produced it, if any."""
        active_df = self.entries.read().filter("document IS NOT NULL")
        return active_df.select("hotel_id", "document.*", "change_id")
