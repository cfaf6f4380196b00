"""Match catalogue city names in search text.

The city list grows with the catalogue, so it is joined rather than compiled into one regular
expression. Text is split into tokens at word boundaries, and a name matches when it equals a token
n-gram. N-grams are generated only from tokens that start some city name.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.text import (
    find_all,
    normalize_match_key,
    normalized,
    title_cased,
)
from staylens.plans.joins import lookup_join
from staylens.plans.scratch import mark_materialized, materialize
from staylens.plans.sizing import repartition_if_small
from staylens.sources import files
from staylens.sources.tables import overwrite_table

NAME_TOKEN_PATTERN = r"\w+|\W+"
# Leading and trailing punctuation is skipped because it has no word boundary on its outer side.
TEXT_TOKEN_PATTERN = r"\w+|(?<=\w)\W++(?=\w)"


@dataclass(frozen=True)
class Gazetteer:
    """Materialized lookup tables for matching city names.

    Attributes:
        names: The city names, as (city, title).
        openings: Each distinct first token and token count of a name, as (first_run, runs).
        most_runs: The maximum token count of any name.
    """

    names: DataFrame
    openings: DataFrame
    most_runs: int

    @classmethod
    def of(cls, listings: DataFrame, folder: str | None = None) -> "Gazetteer":
        """Build a gazetteer from the listings, saved under `folder` for `load` or else in scratch space."""

        def save_table(df: DataFrame, name: str) -> DataFrame:
            return (
                mark_materialized(overwrite_table(df, f"{folder}/{name}"))
                if folder
                else materialize(df)
            )

        cities = listings.select(
            normalize_match_key("city_name").alias("city")
        ).distinct()
        names = save_table(cities.withColumn("title", title_cased("city")), "names")
        name_tokens = find_all("city", NAME_TOKEN_PATTERN)
        prefixes = names.select(
            F.get(name_tokens, 0).alias("first_run"),
            F.array_size(name_tokens).alias("runs"),
        )
        prefixes = save_table(prefixes.distinct(), "openings")
        max_tokens = prefixes.agg(F.max("runs")).first()[0] or 1
        if folder:
            files.write_json(
                listings.sparkSession, f"{folder}/most_runs.json", max_tokens
            )
        return cls(names, prefixes, max_tokens)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Gazetteer":
        tables = (
            mark_materialized(spark.read.parquet(f"{folder}/{name}"))
            for name in ("names", "openings")
        )
        return cls(*tables, files.read_json(spark, f"{folder}/most_runs.json"))

    def with_destination(self, searches: DataFrame, text_col: str) -> DataFrame:
        """Add `destination`: the first city in the ASCII column `text_col`, preferring the longest match.

        The value is title-cased, or null if no city matches. Scans `searches` twice.
        """
        token_windows = (
            searches.select(
                "search_id",
                find_all(F.lower(text_col), TEXT_TOKEN_PATTERN).alias("ahead"),
            )
            .select("*", F.posexplode_outer("ahead").alias("at", "first_run"))
            .withColumn("ahead", F.slice("ahead", F.col("at") + 1, self.most_runs))
        )
        ngrams = lookup_join(token_windows, self.openings, "first_run").select(
            "search_id",
            "at",
            F.array_join(F.slice("ahead", 1, "runs"), "").alias("city"),
        )
        best_match = F.min(
            F.struct("at", (-F.length("city")).alias("shortness"), "title")
        )["title"]
        destinations = (
            lookup_join(ngrams, self.names, "city")
            .groupBy("search_id")
            .agg(best_match.alias("destination"))
        )
        return repartition_if_small(searches.join(destinations, "search_id", "left"))


def _to_ascii_words(text: Column | str) -> Column:
    """Convert text to lower-case ASCII words separated by single spaces, without punctuation."""
    return F.trim(F.regexp_replace(F.lower(normalized(text)), r"\W+", " "))


def find_missed_cities(resolved_searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Return (city, reason, searches) counts for searches that mention a city but have no destination.

    `resolved_searches` must include `query_text`. The raw text is matched again with accents and
    punctuation stripped from both sides of the join. The reason is 'accents' if the name is not ASCII,
    'punctuation' if it starts or ends with punctuation, and otherwise 'wording': spelling correction
    changed the name, or it was typed with different punctuation.
    """
    cities = listings.select(normalize_match_key("city_name").alias("city")).distinct()
    ascii_cities = cities.groupBy(_to_ascii_words("city").alias("city_name")).agg(
        F.min("city").alias("city")
    )
    ascii_cities = materialize(ascii_cities)
    unmatched = resolved_searches.filter("destination IS NULL")
    unmatched = materialize(
        unmatched.select("search_id", _to_ascii_words("query_text").alias("typed"))
    )
    rematched = Gazetteer.of(ascii_cities).with_destination(unmatched, "typed")
    counts = rematched.groupBy(F.lower("destination").alias("city_name")).agg(
        F.count("*").alias("searches")
    )
    reason = (
        F.when(F.col("city").rlike("[^ -~]"), "accents")
        .when(F.col("city").rlike(r"\A\W|\W\z"), "punctuation")
        .otherwise("wording")
    )
    return counts.join(ascii_cities, "city_name").select(
        "city", reason.alias("reason"), "searches"
    )
