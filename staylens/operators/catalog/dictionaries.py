"""Dictionaries for query understanding, built from the catalogue's city names and descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import clean_description
from staylens.functions.text import find_all, normalized, title_cased, trim_whitespace
from staylens.plans.ordering import with_global_row_number
from staylens.plans.scratch import materialize
from staylens.plans.sizing import repartition_if_small

# Minimum count and fraction of descriptions that must contain a word. Rarer words may be typos.
MIN_LISTINGS = 20
MIN_LISTING_SHARE = 0.001

# English plural suffixes and their singular replacements, in priority order.
PLURAL_SUFFIX_RULES = (
    ("(?<!s)s", ""),
    ("(s|x|z|ch|sh)es", "$1"),
    ("ies", "y"),
    ("men", "man"),
)


def build_city_dictionary(listings: DataFrame) -> DataFrame:
    """Return the searchable cities, ranked longest name first, with their exact-match listing counts."""
    spellings = listings.groupBy(trim_whitespace("city_name").alias("spelling")).count()
    spellings = spellings.filter("spelling != ''").withColumn(
        "city", F.lower("spelling")
    )
    exact_match_count = F.when(
        F.col("spelling") == F.col("title"), F.col("count")
    ).otherwise(0)
    cities = (
        spellings.withColumn("title", title_cased("city"))
        .groupBy("city", "title")
        .agg(
            F.sum("count").alias("listings"),
            F.count("*").alias("spellings"),
            F.sum(exact_match_count).alias("exact_listings"),
        )
    )
    ranked = with_global_row_number(
        cities, [F.length("city").desc(), "city"], "priority", start=1
    )
    return ranked.select(
        "city", "priority", "title", "listings", "spellings", "exact_listings"
    )


def word_frequencies(catalog: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count total occurrences and listings for each word in the cleaned descriptions."""
    words = find_all(F.lower(clean_description("description")), r"\p{L}+")
    tokenized = repartition_if_small(catalog, "line_no").select(words.alias("words"))
    # Append each listing's distinct words to its full word list, so one shuffle by word yields both counts.
    exploded = tokenized.select(
        F.size("words").alias("total"),
        F.posexplode(F.concat("words", F.array_distinct("words"))).alias("at", "word"),
    )
    counts = exploded.groupBy("word").agg(
        F.count_if(F.col("at") < F.col("total")).alias("occurrences"),
        F.count_if(F.col("at") >= F.col("total")).alias("listings"),
    )
    known_words = lexicon.select("word", F.lit(True).alias("in_lexicon"))
    return counts.join(known_words, "word", "left").fillna(False, ["in_lexicon"])


def extended_lexicon(
    lexicon: DataFrame, catalog: DataFrame, min_listings: int = MIN_LISTINGS
) -> DataFrame:
    """Extend the lexicon with catalogue vocabulary so that spelling correction leaves it unchanged.

    Adds words of three or more ASCII letters that occur in a city name, or in at least `min_listings`
    descriptions and `MIN_LISTING_SHARE` of all descriptions. Their frequency is their count in those sources.
    A plural is lemmatised to its singular if the singular is also in the extended lexicon.
    """
    listing_threshold = max(min_listings, MIN_LISTING_SHARE * catalog.count())
    description_words = word_frequencies(catalog, lexicon).filter(
        F.col("listings") >= listing_threshold
    )
    cities = catalog.groupBy("city_name").count()
    city_words = cities.select(
        F.explode(find_all(normalized("city_name"), r"\w+")).alias("word"), "count"
    )
    new_words = materialize(
        city_words.union(description_words.select("word", "occurrences"))
        .filter(F.col("word").rlike(r"\A[a-z]{3,}\z"))
        .groupBy("word")
        .agg(F.sum("count").alias("frequency"))
        .join(lexicon, "word", "left_anti")
    )
    singulars = F.array(
        *(
            F.regexp_replace("word", f"{suffix}$", repl)
            for suffix, repl in PLURAL_SUFFIX_RULES
        )
    )
    candidates = new_words.select(
        "word", F.posexplode(singulars).alias("rule", "lemma")
    ).filter("lemma != word")
    known_words = lexicon.select("word").union(new_words.select("word")).toDF("lemma")
    lemmas = (
        candidates.join(known_words, "lemma")
        .groupBy("word")
        .agg(F.min_by("lemma", "rule").alias("lemma"))
    )
    new_entries = new_words.join(lemmas, "word", "left").withColumn(
        "is_stop", F.lit(False)
    )
    return lexicon.unionByName(new_entries, allowMissingColumns=True)


def with_city_words(lexicon: DataFrame, cities: DataFrame) -> DataFrame:
    """Add missing words from the lower-case `city` names to the lexicon, with the minimum frequency of 1."""
    words = cities.select(
        F.explode(find_all(normalized("city"), "[a-z]+")).alias("word")
    ).distinct()
    new_entries = words.join(lexicon, "word", "left_anti").withColumns(
        {"frequency": F.lit(1), "is_stop": F.lit(False)}
    )
    return lexicon.unionByName(new_entries, allowMissingColumns=True)
