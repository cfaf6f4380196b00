"""Test indexes that store their own rule table against hand-computed rows and the built-in amenities."""

import re

import pytest

from staylens import commands
from staylens.operators.index.live import LiveIndex
from staylens.operators.index.serving import build_search_responses
from staylens.operators.index.stored import (
    SearchIndex,
    Vocabulary,
    build_index,
    read_index,
)
from staylens.operators.inputs import load_domestic_listings
from staylens.operators.tagging.rules import RULE_SCHEMA, built_in_rules
from staylens.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    listing,
    run_sql,
    to_sorted_tuples,
    write_rows,
)

RULES = ["rule,kind,phrase", "bikes,,cycle hire", "bikes,,bikes", "moat,substring,moat"]
RULES += [f"perk{n},,perk{n}" for n in range(70)]
LISTINGS = [
    listing(
        1, city_name="Delft", hotel_rating="FiveStar", hotel_facilities="wifi, pool"
    ),
    listing(
        2,
        city_name="DELFT",
        hotel_rating="ThreeStar",
        hotel_facilities="Cycle-hire",
        description="Moated",
    ),
    listing(
        3, city_name="Gouda", hotel_rating="FourStar", hotel_facilities="bikes; perk69"
    ),
]


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("ruled")
    write_rows(base_dir / "catalog", "hotel_catalog", LISTINGS)
    (base_dir / "rules.csv").write_text("\n".join(RULES))
    catalog_path, index_path, rules_path = (
        str(base_dir / name) for name in ("catalog", "index", "rules.csv")
    )
    commands.index(
        spark, catalog_path, index_path, rule_table=rules_path, file_format="csv"
    )
    # Truncate the source file to its header: readers must use the rules stored in the index.
    (base_dir / "rules.csv").write_text(RULES[0])
    return index_path


def test_searches_are_parsed_and_ranked_with_stored_rules(
    spark, table, registry, location
):
    assert to_sorted_tuples(read_index(spark, location).select("id", "amenities")) == [
        (1, []),
        (2, ["bikes", "moat"]),
        (3, ["bikes", "perk69"]),
    ]
    texts = ["delft moat and bikse", "perk69", "pool in delft", " "]
    search_log = table(
        "search_log",
        [{"search_id": n, "query_text": text} for n, text in enumerate(texts)],
    )
    lexicon = table(
        "lexicon", [(word, 9, None, False, None) for word in ("boat", "and", "pool")]
    )
    responses = build_search_responses(search_log, location, lexicon, registry, k=2)
    assert to_sorted_tuples(
        responses.select(
            "search_id", "place", "wanted_amenities", "id", "city", "score"
        )
    ) == [
        (0, 1, ["bikes", "moat"], 2, "DELFT", 4.6),
        (0, 2, ["bikes", "moat"], 1, "Delft", 4.0),
        (1, 1, ["perk69"], 3, "Gouda", 1.3),
        (1, 2, ["perk69"], 1, "Delft", 1.0),
        (2, 1, None, 1, "Delft", 4.0),
        (2, 2, None, 2, "DELFT", 3.2),
    ]


def test_buckets_are_pruned_unless_a_search_has_no_known_city(spark, table, location):
    index = SearchIndex.open(spark, location)
    city_df = index.serving(table("destination string", [("Delft",)]))
    assert to_sorted_tuples(city_df.select("id")) == [(1,), (2,)]
    scanned_buckets = {
        int(re.search(r"bucket=(\d+)", path)[1]) for path in city_df.inputFiles()
    }
    bucket_by_id = dict(to_sorted_tuples(index.section().select("id", "bucket")))
    assert (
        scanned_buckets == {bucket_by_id[1], bucket_by_id[2]}
        and bucket_by_id[3] not in scanned_buckets
    )
    assert (
        index.serving(table("destination string", [("Delft",), (None,)])).count() == 3
    )


@pytest.mark.parametrize(
    "faulty", [("pool", "fuzzy", "pool"), ("pool", "pattern", "pool(")]
)
def test_invalid_search_rules_keep_previous_build_active(
    spark, table, location, faulty
):
    vocabulary = Vocabulary(table(RULE_SCHEMA, []), table(RULE_SCHEMA, [faulty]))
    with pytest.raises(ValueError, match="fuzzy|pool"):
        build_index(table("hotel_catalog", LISTINGS), None, location, vocabulary)
    assert SearchIndex.open(spark, location).number == 1


def test_built_in_rule_table_reproduces_default_documents(spark, sample_dir, tmp_path):
    vocabulary = Vocabulary(
        built_in_rules(spark, "index"), listing_texts=["hotel_facilities"]
    )
    listings = load_domestic_listings(spark, sample_dir)
    vectors = read_table(spark, sample_dir, "hotel_vectors")
    documents = build_index(listings, vectors, str(tmp_path), vocabulary)
    sql = "SELECT * REPLACE (list_sort(amenities) AS amenities) FROM search_index_build"
    assert_same_rows(documents, run_sql(sample_dir, sql))


def test_live_index_tags_later_changes_with_initial_rules(spark, table, tmp_path):
    catalog, rules = table("hotel_catalog", LISTINGS), [
        tuple(line.split(",")) for line in RULES[1:4]
    ]
    rules = [(rule, kind or None, phrase) for rule, kind, phrase in rules]
    LiveIndex(spark, str(tmp_path)).start(catalog, table(RULE_SCHEMA, rules))

    reopened = LiveIndex(spark, str(tmp_path))
    reopened.start(catalog, table(RULE_SCHEMA, [("pool", None, "pool")]))
    change = {
        "change_id": 7,
        "change_kind": "upsert",
        "changed_at": at(hours=1),
        "logged_at": at(hours=1),
    }
    reopened.merge(
        table(
            "catalog_changes", [listing(1, description="A pool by the moat") | change]
        )
    )
    assert to_sorted_tuples(
        reopened.documents().select("hotel_id", "amenities", "change_id")
    ) == [(1, ["moat"], 7), (2, ["bikes", "moat"], None), (3, ["bikes"], None)]
