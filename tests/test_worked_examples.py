"""End-to-end job tests on a small synthetic dataset with hand-computed expected rows."""

import json
from math import inf, log, log2, nan, sqrt

import pytest

from staylens.cli import jobs
from tests.support import assert_same_rows, at, listing, write_rows


def vector(x, y):
    return [float(x), float(y)] + [0.0] * 22


def hotel(line_no, city, rating, facilities, description, **extra_fields):
    fields = dict(
        city_name=city,
        hotel_rating=rating,
        hotel_facilities=facilities,
        description=description,
    )
    return listing(line_no, hotel_name=f"Inn {line_no}", **fields, **extra_fields)


def stay(start, end, grain):
    bounds = {
        "from": {"value": start, "grain": grain},
        "to": {"value": end, "grain": grain},
    }
    return json.dumps([{"dim": "time", "value": {"type": "interval", **bounds}}])


def search(search_id, user_id, days, text, dates, arm):
    return (search_id, user_id, at(days=days), at(days=days), text, dates, arm)


def shown(
    impression_id,
    search_id,
    user_id,
    days,
    hotel_id,
    position,
    clicked=False,
    cents=None,
):
    event_time = at(days=days, minutes=1)
    return (
        impression_id,
        search_id,
        user_id,
        hotel_id,
        position,
        event_time,
        event_time,
        clicked,
        cents is not None,
        cents,
    )


MISLEADING_DESCRIPTION = (
    "Adults only, no children allowed. A couple of minutes from the station."
)
TABLES = {
    "hotel_catalog": [
        hotel(1, "Aven", "FiveStar", "Pool, Spa", "quiet beach beach"),
        hotel(2, "Aven", "TwoStar", "Pool, Parking", "quiet room"),
        hotel(3, "Aven op Zand", "ThreeStar", "Lift Family rooms Parking", "room"),
        hotel(
            4, "Ulm", "FourStar", None, MISLEADING_DESCRIPTION, county_name="Germany"
        ),
    ],
    "catalog_changes": [
        {
            "change_id": 1,
            "change_kind": "upsert",
            "changed_at": at(days=1),
            "hotel_code": 2,
            "hotel_rating": "FourStar",
        },
        {
            "change_id": 2,
            "change_kind": "delete",
            "changed_at": at(days=5),
            "hotel_code": 1,
        },
    ],
    "lexicon": [
        *(
            (word, 10, None, False, None)
            for word in "aven beach parking pool quiet room sand spa".split()
        ),
        *((word, 10, None, True, None) for word in ("the", "in", "with")),
        ("rooms", 10, "room", False, None),
        ("swims", 10, "swim", False, None),
        ("swim", 10, None, False, ["pool", "beach"]),
    ],
    "search_log": [
        search(
            1,
            1,
            0,
            "The quiet ROOMS in Aven, with swims",
            stay("2025-06-15T00", "2025-06-18", "day"),
            "control",
        ),
        search(
            2,
            1,
            8,
            "aven spa parkign",
            stay("2025-02-30T00", "2025-03-02", "month"),
            "control",
        ),
        search(
            2,
            1,
            8,
            "aven spa parkign",
            stay("2025-02-30T00", "2025-03-02", "month"),
            "control",
        ),
        search(3, 2, 2, "aven op zand", None, "control"),
        search(4, 3, 3, "pool", "[", "treatment"),
        search(5, 4, 3, " ", None, "treatment"),
    ],
    "impressions": [
        shown(1, 1, 1, 0, 1, 1, True, 9000),
        shown(2, 1, 1, 0, 2, 2),
        shown(3, 2, 1, 8, 2, 1),
        shown(4, 2, 1, 8, 1, 2),
        shown(1, 1, 1, 0, 1, 1, True, 9000),
    ],
    "hotel_vectors": [
        (1, 1, "Inn 1", "Aven", vector(3, 4)),
        (2, 2, "Inn 2", " aven", vector(4, 3)),
        (3, 3, "Inn 3", "Aven op Zand", vector(1, 0)),
    ],
    "vector_requests": [
        (1, vector(2, 0), 2, "AVEN"),
        (2, vector(0, 1), 1, "Nowhere"),
        (3, vector(0, 0), 1, None),
    ],
    "trip_requests": [
        (1, ["spa", "parking"], "LUXURY", 2, 2, 0),
        (2, ["parking", None, "spa"], "LUXURY", 1, 1, 1),
        (3, ["pool"], "BUDGET", 1, 1, 1),
        (4, ["gym", "bar"], "BUDGET", 1, 1, 1),
    ],
    "budget_texts": [
        (1, "Cheap cheap", 2),
        (2, "cheap a", None),
        (3, "!", 0),
        (4, None, 0),
    ],
    "ranker_runs": [
        *(
            (query_id, "baseline", hotel_id, float(hotel_id))
            for query_id in (1, 2)
            for hotel_id in (1, 2)
        ),
        (1, "candidate", 1, 1.0),
        *((2, "candidate", hotel_id, float(hotel_id)) for hotel_id in (1, 2)),
    ],
    "judgments": [(1, 1, 1, 3), (2, 1, 1, 1), (2, 1, 2, 0), (2, 2, 1, -1)],
}


def bm25(doc_freq, tf, doc_length):
    """Return a term's BM25 weight over the three domestic descriptions, which average two words each."""
    return (
        log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
        * tf
        * 2.2
        / (tf + 1.2 * (0.25 + 0.75 * doc_length / 2))
    )


CHEAP = (1 + log(2)) * (1 + log(4 / 3))
CHEAP_CHEAP = 1 + log(4 / 2)
RANK_2_DISCOUNT = 1 / log2(3)


# Tables with duplicates and invalid values, which override the clean ones in `TABLES` for dirty-data cases.
DIRTY_TABLES = {
    "hotel_catalog": [
        listing(1, hotel_name="Inn", city_name="Aven"),
        listing(2, hotel_name=" INN", city_name="aven "),
        listing(3, hotel_code=2, hotel_name="Lodge", city_name="Zand"),
        listing(4, hotel_name="Inn", city_name="Zand"),
        listing(5, hotel_code=None, hotel_name="Hut"),
    ],
    "hotel_vectors": [
        (1, 1, "Lodge", "Aven", vector(3, 4)),
        (4, 2, "Inn", "Aven ", vector(8, 6)),
        (6, 1, "Lodge", "Aven", [nan, inf, None, nan] + [0.0] * 20),
        (7, None, "Hut", "Zand", vector(1, 0)),
        (9, None, "Hut", None, [1.0]),
    ],
    "trip_requests": [
        (1, ["lift", "pool", "Spa", None], "LUXURY", 3, None, 1),
        (2, None, "luxury", 1, 2, 0),
    ],
    # Hotel 1 is duplicated, hotels 2 and 3 tie, and hotel 12 has a NaN score, so it ranks last, beyond the cutoff.
    "ranker_runs": [
        *(
            (1, "only", hotel_id, score)
            for hotel_id, score in ((1, 0.1), (1, 9.0), (3, 5.0), (2, 5.0), (12, nan))
        ),
        *((1, "only", hotel_id, 1.0) for hotel_id in range(4, 12)),
        (2, "only", 1, 1.0),
    ],
    "judgments": [
        (1, 3, 1, 1),
        (1, 3, 2, 2),
        (1, 7, 1, 1),
        (1, 12, 1, 3),
        (2, 1, 1, 0),
    ],
}


def write_data_dir(path, **overrides):
    for name, rows in (TABLES | overrides).items():
        write_rows(path / f"{name}.parquet", name, rows)
    return str(path)


def test_miscorrected_city_is_reported_and_added_to_lexicon(spark, tmp_path):
    searches = [search(1, None, 0, "room in zand", None, None)]
    data_dir = write_data_dir(
        tmp_path, hotel_catalog=[listing(1, city_name="Zand")], search_log=searches
    )
    assert_same_rows(
        jobs()["missed_destinations"](spark, data_dir), [("zand", "wording", 1)]
    )
    added_df = jobs()["lexicon_extend"](spark, data_dir).filter("frequency != 10")
    assert_same_rows(added_df, [("zand", 1, None, False, None)])


def test_long_query_with_many_typos_is_fully_corrected(spark, tmp_path):
    typos = [f"{a}parking{b}" for a in "bcdfghjklm" for b in "bcdfghjklm"] * 300
    data_dir = write_data_dir(
        tmp_path,
        search_log=[search(1, None, 0, " ".join([*typos, "rooms"]), None, None)],
    )
    assert jobs()["query_preprocess"](spark, data_dir).first().lemmas == [
        "parking"
    ] * len(typos) + ["room"]
