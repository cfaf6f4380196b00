"""Example-based tests for column functions. All texts are synthetic, and some are deliberately malformed."""

import re
import unicodedata
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from staylens.functions import dates, listings, searches, text, times, vectors
from staylens.vocabulary import ASCII_TRANSLITERATIONS
from tests.support import at


@pytest.fixture
def check(table):
    """Return a helper that asserts a column function maps each input to its expected output."""

    def assert_outputs(column_fn, examples, data_type="string"):
        inputs, expected = zip(
            *(examples.items() if isinstance(examples, dict) else examples), strict=True
        )
        df = table(f"number int, value {data_type}", list(enumerate(inputs)))
        results = sorted(df.select("number", column_fn(F.col("value"))).collect())
        assert tuple(result for _, result in results) == expected

    return assert_outputs


def test_normalized_examples(check):
    examples = {
        "BARCELONA  Hotels": "barcelona hotels",
        "\thôtel Île-de-France\xa0": "hotel ile-de-france",
        "A\N{COMBINING ACUTE ACCENT}ldam under €90 — Straße": "aldam under EUR90 -- strasse",
        "отель ホテル \x00x": "x",
        None: "",
    }
    check(text.normalized, examples)


def test_normalized_matches_unicode_decomposition_for_every_character(check):
    def reference_normalize(raw):
        transliterated = unicodedata.normalize("NFKD", raw.lower()).translate(
            str.maketrans(ASCII_TRANSLITERATIONS)
        )
        return " ".join(
            re.sub(
                "[^ -~]", "", re.sub(f"[{text.WHITESPACE_CHARS}]", " ", transliterated)
            ).split()
        )

    assigned_chars = [
        chr(code)
        for code in range(0x30000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs")
    ]
    texts = [
        "x".join(assigned_chars[start : start + 500])
        for start in range(0, len(assigned_chars), 500)
    ]
    check(text.normalized, {raw: reference_normalize(raw) for raw in texts})


def test_title_case_capitalizes_after_any_non_letter(check):
    check(
        text.title_cased,
        {"nieuw-aldam": "Nieuw-Aldam", "'s-hoven": "'S-Hoven", "été 2e": "Été 2E"},
    )


def test_rating_scales_use_different_defaults_for_unknown_ratings(check):
    check(
        listings.rating_number, {" FourStar\xa0": 4, "fourstar": 0, "All": 0, None: 0}
    )
    check(listings.stars, {" FourStar\xa0": 4, "fourstar": 4, "All": 3, None: 3})
    check(listings.rating_score, {"OneStar": 6.0, "FIVESTAR": 9.5, None: 7.0})


def test_parse_coordinate_accepts_only_finite_decimal_numbers(check):
    examples = {
        "1| -4.5e1 |9": -45.0,
        "1|.5": 0.5,
        "1|4.5d": None,
        "1|NaN": None,
        "1|1e999": None,
        "1": None,
    }
    check(lambda coords: listings.parse_coordinate(coords, 1), examples)


def test_amenity_flags_match_whole_words_and_amenity_list_matches_substrings(check):
    check(listings.amenity_list, {"Spacious barbecue": ["spa", "bar"], None: []})
    spa_examples = {"Spacious": False, "spaé": False, "SPA/x": True}
    check(lambda value: listings.amenity_conditions(value)["spa"], spa_examples)
    wifi_examples = {"Wi\x85Fi": True, "wi\nfi": False, None: False}
    check(lambda value: listings.amenity_conditions(value)["wifi"], wifi_examples)


def test_clean_description_strips_one_headline_and_fixes_mojibake(check):
    examples = {
        " HeadLine : Lake Location : It\x92s  near. Location : x": "It's near. Location : x",
        "HeadLine : a\nb Location : c": "HeadLine : a b Location : c",
        None: None,
    }
    check(listings.clean_description, examples)


def test_headline_removal_matches_reference_backtracking_regex(check):
    reference_regex = re.compile(r"^HeadLine\s*:\s*.+?Location\s*:\s*")
    texts = (
        "HeadLine:" + "".join(fragments)
        for fragments in product((" ", "\n", "x", "Location :"), repeat=5)
    )
    examples = {
        raw: " ".join(reference_regex.sub("", raw.strip()).split()) for raw in texts
    }
    pathological_input = "HeadLine:" + " " * 50_000 + "x" * 1_000_000
    check(
        listings.clean_description,
        examples | {pathological_input: "HeadLine: " + "x" * 1_000_000},
    )


def test_tokens(check):
    examples = {
        "don't go, mid-june... b&b (kids')": ["do", "go", "b", "b"],
        "it's. EUR9 1.5": ["it", "EUR9"],
    }
    check(searches.tokens, examples)


def test_wanted_amenities_are_deduplicated_in_order_of_first_mention(check):
    examples = {
        "sauna, a/c, wi fi and spa": ["spa", "air conditioning", "wifi"],
        "pools place_ac": [],
    }
    check(searches.wanted_amenities, examples)


def test_party_size_and_price_cap(check):
    check(
        searches.party_size,
        {"1 adult 12adults 3 guests": 12, "9999999999 people 2 people": None},
    )
    check(
        searches.price_cap,
        {"thunder $80 <70": 80, "under EUR90": None, "< 2147483648": None},
    )


def test_opposite_cues_cancel(check):
    check(
        searches.cue_score,
        {"no flexibility": 0, "anytime": 2, "must be exactly then": -2, "surround": 0},
    )


def test_date_entities_requires_valid_json_array_of_objects(check):
    valid_responses = {
        " [{}, {}] ": 2,
        '[{"dim": "twice", "dim": "time", "value": 3}]': 1,
    }
    malformed_responses = (
        '[{"dim": "time"}] x',
        '{"dim": "time"}',
        "[{'dim': 'time'}]",
        '[{"value": {]"grain": 2}}]',
        "[{}, 1]",
        "[{}, null]",
        "[{}], [{}]]",
        "[{",
        "",
        None,
    )
    check(
        lambda response: F.size(dates.date_entities(response)),
        valid_responses | dict.fromkeys(malformed_responses, 0),
    )


def test_utc_date_ignores_session_time_zone(check):
    examples = {
        at(hours=23, minutes=59): date(2025, 3, 3),
        at(days=-20151, hours=1): date(1969, 12, 31),
    }
    check(times.utc_date, examples, "timestamp")


def test_vector_status_reports_first_validation_failure(check):
    examples = [
        (None, "missing"),
        ([None], "wrong_length"),
        ([0.0, None], "not_finite"),
        ([1.0, float("nan")], "not_finite"),
        ([0.0, -0.0], "zero"),
        ([0.0, -1e-40], "valid"),
    ]
    check(lambda vector: vectors.vector_status(vector, 2), examples, "array<float>")
