"""Shared loaders that prepare job inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.catalog.features import item_features
from staylens.operators.catalog.records import filter_by_country
from staylens.operators.understanding import budget
from staylens.operators.understanding.cleaning import normalize_searches
from staylens.operators.understanding.destination import Gazetteer
from staylens.operators.understanding.parsing import materialize_corrections
from staylens.operators.understanding.spelling import Speller
from staylens.plans.parallel import run_concurrently
from staylens.sources.registry import ModelRegistry, open_registry
from staylens.sources.tables import read_table, read_tables


def load_domestic_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the searchable listings, which are those in the home country."""
    return filter_by_country(read_table(spark, data_dir, "hotel_catalog"))


def load_domestic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item features of the searchable listings without persisting them."""
    return item_features(load_domestic_listings(spark, data_dir))


def load_corrected_searches(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Load the non-blank searches with spell-corrected text, destination and `extra_cols`."""
    search_log, lexicon = read_tables(spark, data_dir, "search_log", "lexicon")
    gazetteer, corrected_df = run_concurrently(
        lambda: Gazetteer.of(load_domestic_listings(spark, data_dir)),
        lambda: materialize_corrections(search_log, Speller.of(lexicon), *extra_cols),
    )
    return gazetteer.with_destination(corrected_df, "corrected")


def load_uncorrected_searches(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Load all searches with normalised text, `extra_cols` and the destination found in the uncorrected text."""
    searches = normalize_searches(
        read_table(spark, data_dir, "search_log"), *extra_cols
    )
    return Gazetteer.of(load_domestic_listings(spark, data_dir)).with_destination(
        searches, "normalized"
    )


def ensure_budget_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> ModelRegistry:
    """Return the output directory's model registry, first training a budget classifier if it has none."""
    registry = open_registry(spark, out_dir)
    if not registry.versions(budget.MODEL_NAME):
        budget.train_budget_classifier(
            read_table(spark, data_dir, "budget_texts"), registry
        )
    return registry
