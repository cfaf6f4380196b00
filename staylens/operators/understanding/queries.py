"""Query understanding jobs that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.dates import date_entities, grain_score
from staylens.functions.searches import count_cues, cue_score, date_flexibility_label
from staylens.operators.evaluation.classification import classification_report
from staylens.operators.inputs import (
    load_uncorrected_searches,
    load_domestic_listings,
    load_corrected_searches,
    ensure_budget_classifier,
)
from staylens.operators.understanding import cleaning, parsing, selection
from staylens.operators.understanding.destination import find_missed_cities
from staylens.operators.understanding.spelling import Speller
from staylens.plans.scratch import materialize
from staylens.sources.registry import open_registry
from staylens.sources.tables import read_table, read_tables
from staylens.vocabulary import FLEXIBLE_DATE_PATTERNS, FIXED_DATE_PATTERNS, TIER_LABELS


def query_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each search's text to lower-case ASCII with single spaces."""
    return cleaning.normalize_searches(read_table(spark, data_dir, "search_log"))


def spelling_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best dictionary correction for every out-of-vocabulary word in the search log."""
    search_log, lexicon = read_tables(spark, data_dir, "search_log", "lexicon")
    return cleaning.find_misspellings(search_log, Speller.of(lexicon))


def query_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each search: correct spelling, tokenise, drop stop words, lemmatise, expand synonyms."""
    search_log, lexicon = read_tables(spark, data_dir, "search_log", "lexicon")
    return cleaning.with_terms(
        cleaning.correct_searches(search_log, Speller.of(lexicon)), lexicon
    )


def amenity_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each search's amenities with those implied by synonym expansion."""
    return query_preprocess(spark, data_dir).select(
        "search_id", *cleaning.enrichment_columns()
    )


def query_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the catalogue city mentioned in each search."""
    return load_uncorrected_searches(spark, data_dir).select("search_id", "destination")


def query_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the amenity phrases in each search to the thirteen supported amenities."""
    return query_normalize(spark, data_dir).select(
        "search_id", parsing.amenities_or_null("normalized")
    )


def date_entities_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the date service's JSON responses into one row per entity, skipping failed calls."""
    return parsing.explode_date_entities(read_table(spark, data_dir, "search_log"))


def query_stay_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive check-in, check-out and nights from each search's date entities."""
    return parsing.extract_stay_dates(read_table(spark, data_dir, "search_log"))


def flexibility_cues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the phrases in each search that signal flexible or fixed dates."""
    return query_normalize(spark, data_dir).select(
        "search_id",
        count_cues("normalized", FLEXIBLE_DATE_PATTERNS).alias("flexible_cues"),
        count_cues("normalized", FIXED_DATE_PATTERNS).alias("rigid_cues"),
    )


def query_flexibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each search's date flexibility from its text cues and date granularity."""
    search_log = read_table(spark, data_dir, "search_log")
    searches = cleaning.normalize_searches(search_log, "date_entities")
    scores = searches.withColumn("entities", date_entities("date_entities")).select(
        "search_id",
        cue_score("normalized").alias("cue_score"),
        grain_score("entities").alias("grain_score"),
    )
    return scores.withColumn(
        "flexible", date_flexibility_label(F.col("cue_score") + F.col("grain_score"))
    )


def query_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse searches into columns: destination, dates, guests, price cap, amenities, flexibility."""
    return parsing.parse_searches(
        load_corrected_searches(spark, data_dir, "date_entities")
    )


def budget_model_select(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    parts: int = selection.CV_FOLDS,
) -> DataFrame:
    """Tune the budget classifier by cross-validation and register the best model as a single pipeline."""
    texts = read_table(spark, data_dir, "budget_texts")
    return selection.select_budget_model(
        texts, open_registry(spark, out_dir), parts=parts
    )


def missed_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches that mention a city but have no destination, per city and with the reason."""
    resolved_searches = load_corrected_searches(spark, data_dir, "query_text")
    return find_missed_cities(
        resolved_searches, load_domestic_listings(spark, data_dir)
    )
