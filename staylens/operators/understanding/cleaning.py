"""Search text preprocessing: normalisation, spelling correction, tokenisation, lemmas and synonyms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.literals import nested_literal, null_to_zero
from staylens.functions.searches import tokens, wanted_amenities
from staylens.functions.text import find_all, normalized
from staylens.operators.understanding.spelling import CORRECTABLE_WORD_PATTERN, Speller
from staylens.plans.joins import lookup_join
from staylens.plans.scratch import materialize
from staylens.plans.sizing import repartition_if_small
from staylens.sources.logs import distinct_searches
from staylens.vocabulary import STOP_WORD_EXCEPTIONS, LISTING_AMENITIES


def normalize_searches(search_log: DataFrame, *keep_cols: str) -> DataFrame:
    """Return (search_id, normalized) and `keep_cols`, with one row per search."""
    searches = repartition_if_small(
        distinct_searches(search_log, F.col("query_text").alias("_typed"), *keep_cols),
        "search_id",
    )
    return searches.select(
        "search_id", normalized("_typed").alias("normalized"), *keep_cols
    )


def _with_dictionary_entries(
    searches: DataFrame, words: Column, dictionary: DataFrame
) -> DataFrame:
    """Add `entries`: each search's words, in order, with their matches in a (word, entry) lookup table.

    Words are exploded, joined and regrouped by position, so the cost is linear in the text length. The
    original columns are carried only on the row of each search's first word.
    """
    original_cols = F.struct(*searches.drop("search_id").columns)
    exploded = searches.select("*", F.posexplode_outer(words).alias("at", "word"))
    exploded = exploded.select(
        "search_id",
        "at",
        "word",
        F.when(null_to_zero("at") == 0, original_cols).alias("own"),
    )
    entries = F.sort_array(
        F.collect_list(F.when(F.col("at").isNotNull(), F.struct("at", "word", "entry")))
    )
    by_search = lookup_join(exploded, dictionary, "word", "left").groupBy("search_id")
    regrouped = by_search.agg(
        F.first("own", ignorenulls=True).alias("own"), entries.alias("entries")
    )
    return regrouped.select("search_id", "own.*", "entries")


def find_misspellings(search_log: DataFrame, speller: Speller) -> DataFrame:
    """Return each out-of-vocabulary search word with its occurrence count and best correction, if any."""
    words = F.explode(find_all("normalized", CORRECTABLE_WORD_PATTERN)).alias("word")
    word_counts = (
        normalize_searches(search_log)
        .select(words)
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )
    unknown_words = speller.unknown(word_counts)
    return unknown_words.join(speller.corrections(unknown_words), "word", "left")


def correct_searches(
    search_log: DataFrame, speller: Speller, *keep_cols: str
) -> DataFrame:
    """Return (search_id, corrected) and `keep_cols`. Each distinct word is spell-checked only once."""
    searches = materialize(normalize_searches(search_log, *keep_cols))
    vocabulary = searches.select(
        F.explode(find_all("normalized", CORRECTABLE_WORD_PATTERN)).alias("word")
    ).distinct()
    corrections = speller.corrections(speller.unknown(vocabulary)).select(
        "word", F.col("correction").alias("entry")
    )
    searches = _with_dictionary_entries(
        repartition_if_small(searches, "search_id"),
        F.split("normalized", " "),
        corrections,
    )
    corrected_words = F.transform(
        "entries", lambda token: F.coalesce(token["entry"], token["word"])
    )
    return searches.select(
        "search_id", F.array_join(corrected_words, " ").alias("corrected"), *keep_cols
    )


def _build_token_dictionary(lexicon: DataFrame) -> DataFrame:
    """Return (word, entry) for stop words to drop and words with a different lemma or with lemma synonyms."""
    is_dropped = F.col("is_stop") & ~F.col("word").isin(*STOP_WORD_EXCEPTIONS)
    words = lexicon.select(
        "word", is_dropped.alias("dropped"), F.coalesce("lemma", "word").alias("lemma")
    )
    synonyms = lexicon.filter(F.size("synonyms") > 0).select(
        F.col("word").alias("lemma"), "synonyms"
    )
    words_with_synonyms = lookup_join(words, synonyms, "lemma", "left")
    relevant_words = words_with_synonyms.filter(
        "dropped OR lemma != word OR synonyms IS NOT NULL"
    )
    return relevant_words.select(
        "word", F.struct("dropped", "lemma", "synonyms").alias("entry")
    )


def with_terms(searches: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add `tokens`, `lemmas`, `expanded_terms` and `expansions`, derived from `corrected`."""
    tokenized = _with_dictionary_entries(
        searches, tokens("corrected"), _build_token_dictionary(lexicon)
    )
    content_tokens = F.filter(
        "entries", lambda token: ~token["entry"]["dropped"].eqNullSafe(True)
    )
    synonym_entries = F.filter(
        content_tokens["entry"], lambda entry: entry["synonyms"].isNotNull()
    )
    return tokenized.withColumn("expanded", F.array_distinct(synonym_entries)).select(
        *searches.columns,
        F.col("entries.word").alias("tokens"),
        F.transform(
            content_tokens,
            lambda token: F.coalesce(token["entry"]["lemma"], token["word"]),
        ).alias("lemmas"),
        F.col("expanded.lemma").alias("expanded_terms"),
        F.col("expanded.synonyms").alias("expansions"),
    )


def enrichment_columns() -> list[Column]:
    """Return `amenities` (requested or implied by a synonym) and `added` (implied only) for `with_terms` rows."""
    requested = wanted_amenities("corrected")
    implied = F.array_intersect(
        F.flatten("expansions"), nested_literal(LISTING_AMENITIES, "array<string>")
    )
    return [
        F.sort_array(F.array_union(requested, implied)).alias("amenities"),
        F.sort_array(F.array_except(implied, requested)).alias("added"),
    ]
