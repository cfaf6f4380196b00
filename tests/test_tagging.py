"""Tests for rule-based tagging against hand-computed rows, a set-based reference and the built-in matchers."""

import random

import pytest
from pyspark.sql import functions as F

from staylens.commands import match_rules
from staylens.functions.listings import amenity_list, amenity_conditions
from staylens.functions.searches import wanted_amenities
from staylens.functions.text import normalized
from staylens.operators.tagging.matching import match_by_rules
from staylens.operators.tagging.rules import (
    RULE_SCHEMA,
    RuleBook,
    built_in_rules,
    lexicon_rules,
)
from staylens.sources.tables import read_tables
from tests.support import listing, to_sorted_tuples, write_rows


def test_phrase_matching_allows_overlaps_normalizes_text_and_does_not_span_columns(
    spark, table, tmp_path
):
    lexicon = [
        ("pool", 1, None, False, ["swimming bath", None, "?!"]),
        ("pools", 1, "pool", False, None),
        ("spa", 1, None, False, ["bath house"]),
        ("café", 1, None, False, ["5 €"]),
        ("bar", 1, None, False, []),
    ]
    listings = [
        listing(4, hotel_facilities="Swimming-BATH house"),
        listing(6, hotel_facilities="swimming", description="bath, spacious CAFE bar"),
        listing(8, description="Two pools; 5 eur"),
        listing(9),
    ]
    texts = ["POOLS", "spa + pool", "bar", None, "café spa", "POOLS"]
    log_df = table(
        "search_log",
        [{"search_id": n % 5, "query_text": text} for n, text in enumerate(texts)],
    )
    rules_df = lexicon_rules(table("lexicon", lexicon))
    path = str(tmp_path / "tags")
    assert to_sorted_tuples(
        match_by_rules(rules_df, table("hotel_catalog", listings), log_df, path)
    ) == [
        (0, ["pool"], 2, 4),
        (1, ["pool", "spa"], 1, 4),
        (2, [], 4, 4),
        (3, [], 4, 4),
        (4, ["café", "spa"], 0, None),
    ]
    assert to_sorted_tuples(spark.read.parquet(path)) == [
        (4, ["pool", "spa"]),
        (6, ["café"]),
        (8, ["café", "pool"]),
        (9, []),
    ]
    assert to_sorted_tuples(
        match_by_rules(
            table(RULE_SCHEMA, []), table("hotel_catalog", []), log_df.limit(1), path
        )
    ) == [(0, [], 0, None)]


def test_large_csv_rule_table_matches_reference(spark, tmp_path, cluster_plans):
    rng = random.Random(0)
    rule_names = [f"perk{n}" for n in range(200)]
    listing_tags = [
        {"perk0", *rng.sample(rule_names, rng.randint(0, 150))} for _ in range(120)
    ]
    search_tags = (
        [set(rng.sample(rule_names, n % 5)) for n in range(60)]
        + [{"perk0"}] * 30
        + [max(listing_tags, key=len)]
    )
    kinds = ("words", "", "pattern")
    csv_lines = (
        f"{name},{kinds[n % 3]},has {name} too" for n, name in enumerate(rule_names)
    )
    (tmp_path / "rules.csv").write_text("\n".join(["rule,kind,phrase", *csv_lines]))

    def build_text(tags):
        return ", ".join(f"has {tag} too" for tag in tags)

    write_rows(
        tmp_path / "catalog",
        "hotel_catalog",
        [
            listing(n, description=build_text(tags))
            for n, tags in enumerate(listing_tags)
        ],
    )
    write_rows(
        tmp_path / "log",
        "search_log",
        [
            {"search_id": n, "query_text": build_text(tags)}
            for n, tags in enumerate(search_tags)
        ],
    )
    matches_df = match_rules(
        spark,
        *(str(tmp_path / name) for name in ("rules.csv", "log", "catalog", "out")),
        "csv",
    )
    expected_matches = [
        [n for n, tags in enumerate(listing_tags) if required <= tags]
        for required in search_tags
    ]
    assert to_sorted_tuples(matches_df) == [
        (n, sorted(search_tags[n]), len(line_nos), min(line_nos, default=None))
        for n, line_nos in enumerate(expected_matches)
    ]


def test_built_in_rules_reproduce_built_in_matcher_tags(spark, sample_dir):
    catalog_df, log_df = read_tables(spark, sample_dir, "hotel_catalog", "search_log")
    facilities_df = catalog_df.selectExpr("line_no AS id", "hotel_facilities AS said")
    searches_df = log_df.select(
        F.col("search_id").alias("id"), normalized("query_text").alias("said")
    ).distinct()
    model_tags = F.array_compact(
        F.array(
            *(
                F.when(condition, name)
                for name, condition in amenity_conditions("said").items()
            )
        )
    )
    for vocabulary, input_df, expected in (
        ("index", facilities_df, amenity_list("said")),
        ("models", facilities_df, model_tags),
        ("searches", searches_df, wanted_amenities("said")),
    ):
        tagged_df = RuleBook.of(built_in_rules(spark, vocabulary)).tags(
            input_df, "id", "said"
        )
        assert to_sorted_tuples(tagged_df) == to_sorted_tuples(
            input_df.select("id", F.sort_array(expected))
        )


def test_unknown_rule_kind_raises(table):
    with pytest.raises(ValueError, match="not fuzzy"):
        RuleBook.of(table(RULE_SCHEMA, [("pool", "fuzzy", "pool")]))
