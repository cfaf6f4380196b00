"""Parse searches into structured fields: destination, dates, guests, price cap, amenities and flexibility."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import (
    date_entities,
    grain_score,
    extract_stay_date,
    extract_stay_interval,
)
from staylens.functions.searches import (
    cue_score,
    date_flexibility_label,
    party_size,
    price_cap,
    wanted_amenities,
)
from staylens.functions.text import has_text
from staylens.operators.understanding.cleaning import correct_searches
from staylens.operators.understanding.destination import Gazetteer
from staylens.operators.understanding.spelling import Speller
from staylens.plans.scratch import materialize
from staylens.plans.sizing import repartition_if_small
from staylens.sources.logs import distinct_searches


def materialize_corrections(
    search_log: DataFrame, speller: Speller, *keep_cols: str
) -> DataFrame:
    """Materialize (search_id, corrected) and `keep_cols` for each non-blank search."""
    return materialize(
        correct_searches(search_log.filter(has_text("query_text")), speller, *keep_cols)
    )


def resolve_destinations(
    search_log: DataFrame, speller: Speller, gazetteer: Gazetteer, *keep_cols: str
) -> DataFrame:
    """Return the output of `materialize_corrections` with a `destination` column added."""
    return gazetteer.with_destination(
        materialize_corrections(search_log, speller, *keep_cols), "corrected"
    )


def amenities_or_null(text_col: str) -> Column:
    """Return an `amenities` column with the amenities requested in `text_col`, or null if there are none."""
    requested = wanted_amenities(text_col)
    return F.when(F.size(requested) > 0, requested).alias("amenities")


def parse_searches(resolved_searches: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Extract all structured fields from `resolve_destinations` output, which must include `date_entities`."""
    searches = resolved_searches.withColumn("entities", date_entities("date_entities"))
    searches = searches.withColumn("stay", extract_stay_interval("entities"))
    return searches.select(
        "search_id",
        "destination",
        extract_stay_date(F.col("stay"), "from").alias("checkin"),
        extract_stay_date(F.col("stay"), "to").alias("checkout"),
        party_size("corrected").alias("guests"),
        price_cap("corrected").alias("max_price"),
        amenities_or_null("corrected"),
        date_flexibility_label(cue_score("corrected") + grain_score("entities")).alias(
            "flexible"
        ),
        *keep_cols,
    )


def _date_service_responses(search_log: DataFrame) -> DataFrame:
    return repartition_if_small(
        distinct_searches(search_log, "date_entities"), "search_id"
    )


def explode_date_entities(search_log: DataFrame) -> DataFrame:
    """Flatten the date service responses into one row per entity. Failed calls produce no rows."""
    entities = _date_service_responses(search_log).select(
        "search_id", F.posexplode(date_entities("date_entities")).alias("at", "entity")
    )
    return entities.select(
        "search_id",
        (F.col("at") + 1).alias("entity_no"),
        "entity.dim",
        F.col("entity.value.type").alias("value_type"),
        F.col("entity.value.value").alias("point_value"),
        "entity.value.grain",
        *(
            F.col(f"entity.value.{bound}.{field}").alias(f"{bound}_{field}")
            for bound in ("from", "to")
            for field in ("value", "grain")
        ),
    )


def extract_stay_dates(search_log: DataFrame) -> DataFrame:
    """Extract check-in, check-out and number of nights from each search's first closed interval."""
    stays = _date_service_responses(search_log).select(
        "search_id", extract_stay_interval(date_entities("date_entities")).alias("stay")
    )
    dates = stays.select(
        "search_id",
        extract_stay_date(F.col("stay"), "from").alias("checkin"),
        extract_stay_date(F.col("stay"), "to").alias("checkout"),
    )
    return dates.withColumn("nights", F.datediff("checkout", "checkin"))
