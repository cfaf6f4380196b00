"""Small edge-case input tables with nulls, ties, duplicates, hot keys and malformed values.

All data is synthetic, including the deliberately corrupted text and JSON.
"""

import json
import math
from random import Random

from staylens.vocabulary import FLAG_NAMES
from tests.support import at

HOT_HOTEL, HOT_USER, HOT_SEARCH = 7, 1, 3
CITIES = (
    "Aldam",
    " Aldam\xa0",
    "ALDAM",
    "Aldam Noord",
    "Berg op Zee",
    "Nieuw-Aldam",
    "'s-Hoven",
    "Zand (Oost)",
    "Wâlde",
    "St. Odel",
    "Poolt",
    "N/A",
    " ",
    "",
    None,
)
COUNTRIES = (
    *["Netherlands"] * 9,
    "\tNetherlands\x85",
    "netherlands",
    "Netherlands Isles",
    "N/A",
    " ",
    None,
)
RATINGS = (
    "OneStar",
    "TwoStar",
    "ThreeStar",
    " FourStar\xa0",
    "FiveStar",
    "FIVESTAR",
    "All",
    "",
    None,
)
COORDS = (
    "52.1|4.9",
    " 51.5 |\xa0-3.25|9",
    "5.2e1|.5",
    "+7.|1e999",
    "52.1d|NaN",
    "Infinity|0x10",
    "|4",
    "52,1|4,9",
    "52.1",
    "n/a",
    None,
)
FACILITIES = (
    "Free Wi-Fi",
    "wi\nfi",
    "wi\x85fi",
    "POOL",
    "Spa/sauna",
    "Spacious barbecue",
    "spaé",
    "_gym",
    "Health club",
    "Parking",
    "Breakfast",
    "Restaurant",
    "Bar",
    "Minibar",
    "Airport-transfer",
    "Airconditioning",
    "Air conditioning",
    "24 hour desk",
    "No smoking",
    "Gardens",
    "Garden",
    "Family suite",
    "Family room",
    "Bicycles",
    "Pets",
    "Dog bowls",
    "Room service",
    "Dry cleaning",
    "Concierge",
    "Lift",
)
DESCRIPTIONS = (
    "HeadLine : By the lake Location : A quiet hotel in the dunes.  It suits couples.",
    "\xa0headline:x\x85y LOCATION:\tThe \x93old\x94 inn\x92s pool \x96 pool, pool. Location : twice",
    "HeadLine : one\nLocation : not removed, as a line feed lies between",
    "HeadLine :Location : a cheap hotel with a lido",
    'A "café" <b>near</b> the\r\nmuseum\\ in Weiße 12b',
    "hotel",
    "N/A",
    " ",
    "",
    None,
)
QUERY_FRAGMENTS = (
    "hotel",
    "hotle",
    "ohtle",
    "HÔTELS",
    "poool",
    "pools",
    "in",
    "the",
    "near",
    "Aldam",
    "aldam noord",
    "nieuw-aldam",
    "berg op zee",
    "'s-hoven",
    "it's-hoven",
    "zand (oost)",
    "zand (oost)x",
    "Wâlde",
    "st. odel",
    "poolt",
    "aldams",
    "wi-fi,",
    "a/c",
    "spa_",
    "sauna.",
    "bar",
    "air con",
    "2 adults",
    "1 adult",
    "99999999999 guests",
    "007people",
    "under $90",
    "thunder5",
    "<  40",
    "under €70",
    "no flexibility",
    "mid-june",
    "must be",
    "don’t mind when",
    "isn't",
    "children's",
    "cheap",
    "quiet",
    "ＳＰＡ",
    "ﬁne",
    "отель",
    "\t",
    "(swim)",
    "lido...",
    "x" * 300,
)
LEXICON = (
    ("hotel", 90, None, False, None),
    ("hostel", 90, None, False, []),
    ("motel", 5, None, False, None),
    ("hotels", 40, "hotel", False, ["unreached"]),
    ("pool", 70, None, False, ["lido", "plunge pool"]),
    ("pools", 70, "pool", False, None),
    ("the", 99, None, True, None),
    ("in", 99, None, True, None),
    ("near", 50, None, True, ["close to"]),
    ("is", 99, None, True, None),
    ("bar", 9, None, False, None),
    ("sauna", 20, None, False, ["spa", None]),
    ("swim", 20, None, False, ["pool", "Pool"]),
    ("children", 30, "child", False, None),
    ("child", 30, None, False, ["family rooms"]),
    ("b&b", 99, None, False, None),
    ("Quiet", 99, None, False, None),
    *(
        (word, 10, None, False, None)
        for word in "aldam noord berg adults guests under air con spa".split()
    ),
)


def _make_duckling_response(*values):
    return json.dumps([{"dim": "time", "value": value} for value in values])


def _make_interval(start, end, grain="day"):
    return {
        "type": "interval",
        "from": {"value": start, "grain": grain},
        "to": {"value": end},
    }


DUCKLING_RESPONSES = (
    _make_duckling_response(
        _make_interval("2025-06-15T23:00:00.000-07:00", "2025-06-19T00:00:00.000-07:00")
    ),
    _make_duckling_response(
        _make_interval("2025-02-30T00", "2025-03-01T00"),
        _make_interval("2025-04-01", "2025-04-02"),
    ),
    _make_duckling_response(
        _make_interval("2025-07-01", "", "week"),
        _make_interval("2025-07-05", "2025-07-02"),
    ),
    _make_duckling_response(
        {"type": "value", "value": 12, "grain": "month"}, {"grain": "Month"}, {}
    ),
    _make_duckling_response("soon", {"type": "interval", "from": "today", "to": [1]}),
    '[{"dim": "number", "value": {"value": 2}}, {}]',
    _make_duckling_response({"grain": "day"}) + " trailing",
    '[{"dim": "time"}, 3]',
    '[null, {"dim": "time"}]',
    '{"dim": "time"}',
    '[{"dim": "ti',
    "[]",
    "",
    None,
)


def _skewed_choice(rng, hot_value, other_values):
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng):
    """Return a coarse timestamp, so that ties and gaps of exactly a week or half an hour are common."""
    return at(
        days=rng.choice((0, 1, 7, 8, 28, 29, 40)), minutes=rng.choice((0, 30, 61, 1439))
    )


def _random_hotel_id(rng):
    return _skewed_choice(rng, HOT_HOTEL, [*range(70), None, None, None, -(2**62)])


def _random_hotel_name(rng):
    return _skewed_choice(
        rng,
        "Chain Inn",
        [*(f"Inn {n}" for n in range(25)), " inn 1\xa0", "NULL", "", None],
    )


def _random_listing(rng):
    facilities = ", ".join(rng.sample(FACILITIES, rng.randrange(16)))
    return {
        "hotel_code": _random_hotel_id(rng),
        "hotel_name": _random_hotel_name(rng),
        "county_code": rng.choice(("NL", "NA", None)),
        "county_name": rng.choice(COUNTRIES),
        "city_code": rng.choice((1, None)),
        "city_name": _skewed_choice(rng, "Aldam", CITIES),
        "hotel_rating": rng.choice(RATINGS),
        "address": rng.choice((" Quay 1　", "nan", None)),
        "map_coords": rng.choice(COORDS),
        "description": rng.choice(DESCRIPTIONS),
        "attractions": rng.choice(
            ("Old town - 1 km <br /> Beach - 2 km", "null", " ", None)
        ),
        "hotel_facilities": facilities or None,
        "phone_number": rng.choice((" 00-1 ", None)),
    }


def _random_vector(rng):
    values = [rng.gauss(0, 1) for _ in range(24)]
    invalid = (
        None,
        [],
        values[:5],
        [0.0] * 24,
        *([bad_value, *values[1:]] for bad_value in (None, math.nan, -math.inf)),
    )
    extreme = (
        [value * 1e30 for value in values],
        [value * 1e-30 for value in values],
        [2.0] * 24,
    )
    return _skewed_choice(rng, [1.0] * 24, [*invalid, *extreme, *[values] * 30])


def _random_amenities(rng):
    names = rng.choices([*FLAG_NAMES * 3, "sauna", "WIFI", None], k=rng.randrange(6))
    return _skewed_choice(rng, ["wifi"], [names] * 9 + [None])


def build_edge_case_tables():
    """Return a deterministic mapping of table name to rows."""
    rng = Random(5)
    choice = rng.choice
    nullable_bools = (True, False, False, None)
    user_ids = [*range(2, 25), None, None]

    def make_search(search_id):
        user_id = _skewed_choice(rng, HOT_USER, user_ids)
        query_text = " ".join(rng.choices(QUERY_FRAGMENTS, k=rng.randrange(7)))
        arm = ("control", "treatment")[
            rng.randrange(2) if user_id in (2, None) else user_id % 2
        ]
        return {
            "search_id": search_id,
            "user_id": user_id,
            "searched_at": _random_timestamp(rng),
            "logged_at": _random_timestamp(rng),
            "query_text": choice([query_text] * 12 + [None, "\xa0"]),
            "date_entities": choice(DUCKLING_RESPONSES),
            "test_arm": choice((arm, arm, arm, "Control", None)),
        }

    def make_change(change_id):
        kind = choice(("upsert", "upsert", "upsert", "delete", "UPSERT", None))
        timestamps = {
            "changed_at": _random_timestamp(rng),
            "logged_at": _random_timestamp(rng),
        }
        return (
            {"change_id": change_id, "change_kind": kind}
            | timestamps
            | _random_listing(rng)
        )

    def make_impression(impression_id):
        foreign_keys = (
            _skewed_choice(rng, HOT_SEARCH, range(230)),
            _skewed_choice(rng, HOT_USER, user_ids),
            _random_hotel_id(rng),
        )
        slot_and_timestamps = (
            choice((2, 3, 4, 9)),
            _random_timestamp(rng),
            _random_timestamp(rng),
        )
        return (
            impression_id,
            *foreign_keys,
            *slot_and_timestamps,
            choice(nullable_bools),
            choice(nullable_bools),
            choice((100, 2500, None)),
        )

    def random_judged_search_id():
        return _skewed_choice(rng, HOT_SEARCH, range(30))

    tiers = ("BUDGET", "MID_RANGE", "LUXURY") * 3 + ("luxury", None)
    counts = (1, 2, 8, None)
    scores = (1.0, 1.0, 2.5, -0.0, 0.0, -math.inf, math.nan, None)
    rankers = ("baseline", "candidate") * 3 + ("Baseline",)
    words = (
        "cheap",
        "Luxury",
        "premium_",
        "budget2",
        "hotel",
        "a",
        "CAFÉ",
        "x y",
        "½½",
        "",
    )
    return {
        "hotel_catalog": [
            {"line_no": 3 * i - 40} | _random_listing(rng)
            for i in rng.sample(range(330), 330)
        ],
        "catalog_changes": _add_duplicates(rng, [make_change(i) for i in range(70)]),
        "search_log": _add_duplicates(rng, [make_search(i) for i in range(220)]),
        "trip_requests": [
            (
                i,
                _random_amenities(rng),
                choice(tiers),
                choice(counts),
                choice(counts),
                choice((0, 1, None)),
            )
            for i in range(150)
        ],
        "budget_texts": [
            (
                i,
                " ".join(rng.choices(words, k=i % 5)) or None,
                choice((0, 1, 2, 3, 7, None)),
            )
            for i in range(90)
        ],
        "lexicon": LEXICON,
        "hotel_vectors": [
            (
                2 * i,
                _random_hotel_id(rng),
                _random_hotel_name(rng),
                _skewed_choice(rng, "Aldam", CITIES),
                _random_vector(rng),
            )
            for i in rng.sample(range(170), 170)
        ],
        "vector_requests": [
            (
                i,
                _random_vector(rng),
                choice((None, -1, 0, 1, 5, 30)),
                choice((*CITIES, "aldam", "Nowhere")),
            )
            for i in range(50)
        ],
        "impressions": _add_duplicates(rng, [make_impression(i) for i in range(600)]),
        "ranker_runs": [
            (
                random_judged_search_id(),
                choice(rankers),
                rng.randrange(25),
                choice(scores),
            )
            for _ in range(450)
        ],
        "judgments": [
            (
                random_judged_search_id(),
                rng.randrange(30),
                rng.randrange(3),
                choice((0, 0, 1, 2, 3, 4, -1, None)),
            )
            for _ in range(220)
        ],
    }
