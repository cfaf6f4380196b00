"""Rule tables and rule-based text tagging.

A (rule, kind, phrase) row tags a text with the rule when the phrase matches. The kind sets the match type:

    words       consecutive tokens, ignoring case, accents and punctuation in both phrase and text
    substring   anywhere in the lowercased text, even inside a word
    pattern     a Java regular expression, applied to the lowercased text

Word rules are broadcast when small enough and joined otherwise, so there is no limit on their number.
The other two kinds must each be evaluated against every text, and are compiled into column expressions.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.functions.listings import flag_regex
from staylens.functions.text import (
    as_whole_words,
    ascii_forms,
    find_all,
    normalized,
    null_to_empty_string,
)
from staylens.plans.joins import lookup_join
from staylens.plans.scratch import materialize
from staylens.plans.sizing import can_broadcast, repartition_if_small
from staylens.vocabulary import FLAG_PATTERNS, LISTING_KEYWORDS, SEARCH_PHRASES

RULE_SCHEMA = "rule string, kind string, phrase string"
SCANNED_KINDS = ("substring", "pattern")
MAX_SCANNED_PHRASES = 2_000
WORD_PATTERN = "[a-z0-9]+"
# Default catalogue columns to match rules against.
LISTING_TEXT_COLUMNS = ("hotel_facilities", "description")

# Vocabulary name -> (kind, phrases by rule), used to seed a rule table.
BUILT_IN_VOCABULARIES: Mapping[str, tuple[str, Mapping[str, Sequence[str]]]] = {
    "index": ("substring", LISTING_KEYWORDS),
    "models": (
        "pattern",
        {
            name: list(map(flag_regex, patterns))
            for name, patterns in FLAG_PATTERNS.items()
        },
    ),
    "searches": (
        "pattern",
        {
            name: list(map(as_whole_words, (name, *phrases)))
            for name, phrases in SEARCH_PHRASES.items()
        },
    ),
}


def built_in_rules(spark: SparkSession, vocabulary: str) -> DataFrame:
    """Return one of the `BUILT_IN_VOCABULARIES` as a rule table."""
    if vocabulary not in BUILT_IN_VOCABULARIES:
        raise ValueError(
            f"There is no vocabulary {vocabulary}; choose from {', '.join(BUILT_IN_VOCABULARIES)}."
        )
    kind, rules = BUILT_IN_VOCABULARIES[vocabulary]
    rows = [
        (rule, kind, phrase) for rule, phrases in rules.items() for phrase in phrases
    ]
    return spark.createDataFrame(rows, RULE_SCHEMA)


def lexicon_rules(lexicon: DataFrame) -> DataFrame:
    """Build a rule for each word that has synonyms, matching the word, its synonyms and its inflections."""
    headwords = lexicon.filter(F.size("synonyms") > 0).select(
        F.col("word").alias("rule"), "synonyms"
    )
    synonyms = headwords.select(
        "rule", F.explode(F.array_prepend("synonyms", F.col("rule"))).alias("phrase")
    )
    inflections = lexicon.selectExpr("lemma AS rule", "word AS phrase").join(
        headwords, "rule", "left_semi"
    )
    return synonyms.union(inflections).select(
        "rule", F.lit("words").alias("kind"), "phrase"
    )


def read_rules(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a rule table from Parquet, or from CSV with a header row."""
    return (
        spark.read.schema(RULE_SCHEMA)
        .options(header=True, escape='"')
        .format(file_format)
        .load(path)
    )


def _tokenize(text: Column | str) -> Column:
    return find_all(F.lower(normalized(text)), WORD_PATTERN)


def _tokenize_batch(ascii_map: Mapping[str, str], texts: pa.Array) -> pa.ListArray:
    """Tokenize lowercased texts using `ascii_forms`. Equivalent to `_tokenize`, but much faster on long texts."""
    special_char_re = re.compile("[^ -~]")
    word_re = re.compile(WORD_PATTERN)
    folded = (
        special_char_re.sub(lambda match: ascii_map.get(match[0], ""), text)
        for text in texts.to_pylist()
    )
    return pa.array(
        (word_re.findall(text.lower()) for text in folded),
        pa.list_(pa.string()),
        size=len(texts),
    )


def _validate_pattern(spark: SparkSession, rule: str, pattern: str) -> None:
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException as exc:
        raise ValueError(f"The rule {rule} has a faulty pattern: {pattern}") from exc


def _match_phrase_rules(phrases: pa.RecordBatch, texts: pa.ListArray) -> pa.ListArray:
    """For each tokenized text, return the `rules` of every distinct phrase whose `words` occur in it."""
    tokens = texts.flatten().dictionary_encode()
    text_idx = texts.value_parent_indices().to_numpy()
    token_ids = tokens.indices.to_numpy()
    ends = texts.value_lengths().to_numpy().cumsum()[text_idx]
    lengths = phrases["words"].value_lengths().to_numpy()
    phrase_keys = pc.binary_join(phrases["words"], " ")
    first_words = pc.list_element(phrases["words"], 0)
    matches = []
    for length in np.unique(lengths).tolist():
        is_first_word = pc.is_in(
            tokens.dictionary, first_words.filter(lengths == length)
        )
        starts = np.flatnonzero(is_first_word.to_numpy(zero_copy_only=False)[token_ids])
        starts = starts[starts + length <= ends[starts]]
        words = (
            tokens.dictionary.take(token_ids[starts + offset])
            for offset in range(length)
        )
        phrase_idx = (
            pc.index_in(pc.binary_join_element_wise(*words, " "), phrase_keys)
            .fill_null(-1)
            .to_numpy()
        )
        matches.append((text_idx[starts] * len(phrases) + phrase_idx)[phrase_idx >= 0])
    text_idx, phrase_idx = np.divmod(np.unique(np.concatenate(matches)), len(phrases))
    rules = phrases["rules"].take(phrase_idx)
    return pa.ListArray.from_arrays(
        rules.offsets.take(np.searchsorted(text_idx, np.arange(len(texts) + 1))),
        rules.flatten(),
    )


@dataclass(frozen=True)
class RuleBook:
    """A rule table prepared for matching.

    `phrases` holds the materialized word rules (rule, words), `openings` their distinct (first_word, length)
    pairs, `longest` the maximum phrase length in tokens, and `scanned` the substring and pattern rules.
    """

    phrases: DataFrame
    openings: DataFrame
    longest: int
    scanned: list[tuple[str, str, str]]

    @classmethod
    def of(cls, rules: DataFrame) -> "RuleBook":
        """Validate and prepare rules, dropping null rules and empty phrases. A null kind defaults to `words`."""
        rules = (
            rules.select("rule", "kind", "phrase")
            .dropna(subset=["rule"])
            .filter("phrase != ''")
        )
        rules = rules.fillna("words", ["kind"])
        scanned = (
            rules.filter("kind != 'words'").distinct().take(MAX_SCANNED_PHRASES + 1)
        )
        if unknown := {row.kind for row in scanned}.difference(SCANNED_KINDS):
            raise ValueError(
                f"A rule's kind is words, {' or '.join(SCANNED_KINDS)}, and not {min(unknown)}."
            )
        if len(scanned) > MAX_SCANNED_PHRASES:
            raise ValueError(
                f"Over {MAX_SCANNED_PHRASES} phrases need a scan each; state them as words."
            )
        for rule, kind, phrase in scanned:
            if kind == "pattern":
                _validate_pattern(rules.sparkSession, rule, phrase)
        phrases = (
            rules.filter("kind = 'words'")
            .select("rule", _tokenize("phrase").alias("words"))
            .distinct()
        )
        phrases = materialize(phrases.filter(F.size("words") > 0))
        prefixes = phrases.select(
            F.get("words", 0).alias("first_word"), F.size("words").alias("length")
        )
        prefixes = materialize(prefixes.distinct())
        return cls(
            phrases,
            prefixes,
            prefixes.agg(F.max("length")).first()[0] or 0,
            sorted(scanned),
        )

    def words(self) -> DataFrame:
        """Return every `word` in the word and substring phrases, including duplicates. Patterns are skipped."""
        words = self.phrases.select(F.explode("words").alias("word"))
        if substrings := " ".join(
            phrase for _, kind, phrase in self.scanned if kind == "substring"
        ):
            return words.union(
                words.sparkSession.tvf.explode(_tokenize(F.lit(substrings)))
            )
        return words

    def _sent(self, texts: DataFrame, key: str) -> DataFrame:
        """Match word rules by broadcasting them, keeping one row per text. The caller must check their size."""
        rules_by_phrase = self.phrases.groupBy("words").agg(
            F.collect_list("rule").alias("rules")
        )
        phrases_bc = texts.sparkSession.sparkContext.broadcast(
            rules_by_phrase.toArrow().combine_chunks()
        )
        ascii_map = ascii_forms()

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            (phrase_batch,) = phrases_bc.value.to_batches()
            for batch in batches:
                matched_rules = _match_phrase_rules(
                    phrase_batch, _tokenize_batch(ascii_map, batch[1])
                )
                yield pa.record_batch([batch[0], matched_rules], [key, "rules"])

        schema = StructType([texts.schema[key], rules_by_phrase.schema["rules"]])
        return texts.select(key, F.lower(null_to_empty_string("text"))).mapInArrow(
            match_batches, schema
        )

    def _joined(self, texts: DataFrame, key: str) -> DataFrame:
        """Match word rules by joining on n-grams, built only at a phrase's first word, once per phrase length."""
        positions = (
            texts.select(key, _tokenize("text").alias("ahead"))
            .select("*", F.posexplode_outer("ahead").alias("at", "first_word"))
            .withColumn("ahead", F.slice("ahead", F.col("at") + 1, self.longest))
        )
        ngrams = lookup_join(positions, self.openings, "first_word")
        ngrams = ngrams.select(key, F.slice("ahead", 1, "length").alias("words"))
        return lookup_join(ngrams, self.phrases, "words").select(
            key, F.array("rule").alias("rules")
        )

    def _scanned(self, texts: DataFrame, key: str) -> DataFrame:
        text = F.col("text")
        matchers = {"substring": text.contains, "pattern": text.rlike}
        matched_rules = F.array(
            *(
                F.when(matchers[kind](phrase), rule)
                for rule, kind, phrase in self.scanned
            )
        )
        lowercased = texts.withColumn("text", F.lower("text"))
        return lowercased.select(
            key, F.array_compact(matched_rules.cast("array<string>")).alias("rules")
        )

    def tags(self, df: DataFrame, key: str, *text_columns: str) -> DataFrame:
        """Return (key, tags) with the sorted rules matching any of a key's texts, or an empty array if none do.

        Phrases never match across texts, and null texts match nothing.
        """
        texts = df.select(key, F.explode(F.array(*text_columns)).alias("text"))
        matches = df.select(key, F.array().cast("array<string>").alias("rules"))
        if self.longest:
            match_words = self._sent if can_broadcast(self.phrases) else self._joined
            matches = matches.union(match_words(texts, key))
        if self.scanned:
            matches = matches.union(self._scanned(texts, key))
        matched_rules = F.array_distinct(F.flatten(F.collect_set("rules")))
        return matches.groupBy(key).agg(F.sort_array(matched_rules).alias("tags"))

    def listing_tags(
        self, listings: DataFrame, columns: Sequence[str] = LISTING_TEXT_COLUMNS
    ) -> DataFrame:
        """Return (line_no, tags) for each catalogue listing."""
        return self.tags(
            repartition_if_small(listings.select("line_no", *columns), "line_no"),
            "line_no",
            *columns,
        )
