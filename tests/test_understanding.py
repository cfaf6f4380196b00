"""Tests for spelling correction and destination resolution, using synthetic search queries."""

from itertools import product
from staylens.operators.understanding.destination import Gazetteer, find_missed_cities
from staylens.operators.understanding.parsing import resolve_destinations
from staylens.operators.understanding.spelling import Speller
from staylens.sources.tables import read_table
from tests.support import listing, to_sorted_tuples

ALPHABET = "abcd"


def one_edit_from(word):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = {
        head + char + tail[skip:]
        for head, tail in splits
        for char in ("", *ALPHABET)
        for skip in (0, 1)
    }
    return edits | {head + tail[1::-1] + tail[2:] for head, tail in splits}


def test_corrections_match_brute_force_edit_search(table):
    frequencies = {
        "a": 1,
        "abc": 5,
        "cab": 5,
        "dcba": 9,
        "abcdab": 2,
        "ddddd": 7,
        "bdacbd": 3,
    }
    lexicon_df = table(
        "lexicon",
        [{"word": word, "frequency": count} for word, count in frequencies.items()],
    )
    misspellings = {
        "".join(letters)
        for length in (3, 4, 5, 6)
        for letters in product(ALPHABET, repeat=length)
    }
    misspellings -= frequencies.keys()
    candidates_by_word = {}
    for known_word, count in frequencies.items():
        single_edits = one_edit_from(known_word)
        for word in misspellings & set().union(*map(one_edit_from, single_edits)):
            candidates_by_word.setdefault(word, []).append(
                (1 if word in single_edits else 2, -count, known_word)
            )
    expected = sorted(
        (word, min(candidates)[2], min(candidates)[0])
        for word, candidates in candidates_by_word.items()
    )
    words_df = table("word string", [(word,) for word in misspellings])
    assert to_sorted_tuples(Speller.of(lexicon_df).corrections(words_df)) == expected


def test_destination_is_leftmost_longest_city_match(table):
    city_names = (
        " Aldam",
        "aldam noord",
        "Nieuw-Aldam",
        "Wâlde",
        "Zand (Oost)",
        "",
        None,
    )
    listings_df = table(
        "hotel_catalog",
        [listing(n, city_name=name) for n, name in enumerate(city_names)],
    )
    gazetteer = Gazetteer.of(listings_df)
    expected = {
        "in aldam noord or nieuw-aldam": "Aldam Noord",
        "aldam noorden": "Aldam",
        "NIEUW-aldam noord": "Nieuw-Aldam",
        "aldams walde aldam_": None,
        "zand (oost)": None,
        "": None,
    }
    searches_df = table("search_id int, text string", list(enumerate(expected)))
    assert (
        dict(
            gazetteer.with_destination(searches_df, "text")
            .select("text", "destination")
            .collect()
        )
        == expected
    )


def test_missed_cities_are_reported_with_reason(table):
    city_names = ("Aldam", "Wâlde", "Zand (Oost)", "Poolt")
    listings_df = table(
        "hotel_catalog",
        [listing(n, city_name=name) for n, name in enumerate(city_names)],
    )
    texts = (
        "aldam or wâlde",
        "WÂLDE",
        "walde!",
        "to zand (oost)",
        "poolt hotel",
        "anywhere",
        None,
    )
    log_df = table(
        "search_log",
        [{"search_id": n, "query_text": text} for n, text in enumerate(texts)] * 2,
    )
    speller = Speller.of(table("lexicon", [{"word": "pool", "frequency": 1}]))
    resolved_df = resolve_destinations(
        log_df, speller, Gazetteer.of(listings_df), "query_text"
    )
    assert to_sorted_tuples(find_missed_cities(resolved_df, listings_df)) == [
        ("poolt", "wording", 1),
        ("wâlde", "accents", 2),
        ("zand (oost)", "punctuation", 1),
    ]
