"""Vocabularies and lookup tables for interpreting catalogue and search text.

There are three separate amenity vocabularies: whole-word flags for model features, substring keywords
for the search index, and phrases for parsing user queries. They are not consistent with each other, and
`amenity_matcher_disagreement` measures by how much.
"""

# Default country whose hotels are searchable.
HOME_COUNTRY = "Netherlands"

# Default seed for all random operations.
SEED = 42

# Field values that represent null in supplier files.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Supplier rating -> (stars, rating score), and the default that search shows for an unknown rating.
RATING_CLASSES = {
    "OneStar": (1, 6.0),
    "TwoStar": (2, 6.5),
    "ThreeStar": (3, 7.5),
    "FourStar": (4, 8.5),
    "FiveStar": (5, 9.5),
}
DEFAULT_RATING = (3, 7.0)

# Budget tier of a structured request -> inclusive range of matching star ratings.
# Order matters: a tier's index is its code in the request vector.
TIER_RATING_RANGES = {"BUDGET": (0, 3), "MID_RANGE": (2, 4), "LUXURY": (4, 5)}

# Class names of the budget classifier, indexed by label.
TIER_LABELS = ("LUXURY", "MID_RANGE", "BUDGET", "UNSPECIFIED")

# Model feature -> regular expressions that match it in lower-cased facilities.
FLAG_PATTERNS = {
    "wifi": ("wifi", "wi.fi", "internet", "wireless"),
    "pool": ("pool", "swimming"),
    "spa": (r"\bspa\b",),
    "gym": (r"\bgym\b", "fitness", "workout"),
    "parking": ("parking",),
    "breakfast": ("breakfast",),
    "restaurant": ("restaurant",),
    "bar": (r"\bbar\b",),
    "airport_shuttle": ("airport.shuttle", "airport.transfer", "airport.transport"),
    "air_conditioning": ("air.condition",),
    "front_desk_24h": ("24.hour", "front.desk"),
    "non_smoking": ("non.smoking", "no.smoking"),
    "garden": (r"\bgarden\b",),
    "family_rooms": ("family.room",),
    "bike_rental": ("bike.rental", "bicycle"),
    "pets_allowed": (r"\bpet\b", r"\bdog\b"),
    "room_service": ("room.service",),
    "laundry": ("laundry", "dry.clean"),
    "concierge": ("concierge",),
    "lift": (r"\blift\b", "elevator"),
}
FLAG_NAMES = tuple(FLAG_PATTERNS)

# Amenity shown in the search index -> substrings that match it in lower-cased facilities.
LISTING_KEYWORDS = {
    "pool": ("pool", "swimming"),
    "gym": ("gym", "fitness", "health club"),
    "wifi": ("wifi", "wi-fi", "internet"),
    "spa": ("spa", "wellness"),
    "breakfast": ("breakfast",),
    "parking": ("parking",),
    "family rooms": ("family room", "family suite"),
    "restaurant": ("restaurant",),
    "bar": ("bar", "lounge"),
    "bike rental": ("bicycle", "bike rental"),
}
LISTING_AMENITIES = tuple(LISTING_KEYWORDS)

# Searchable amenity -> synonyms that match it, in addition to its own name.
SEARCH_PHRASES = {
    "pool": (),
    "bar": (),
    "wifi": ("wi-fi", "wi fi", "wireless", "internet"),
    "gym": (
        "fitness center",
        "fitness centre",
        "fitness room",
        "fitness club",
        "workout room",
        "health club",
    ),
    "spa": (
        "wellness center",
        "wellness centre",
        "thermal bath",
        "hot tub",
        "jacuzzi",
        "sauna",
        "steam room",
    ),
    "breakfast": ("full board", "half board", "all inclusive"),
    "parking": ("car park", "garage"),
    "family rooms": (
        "family suite",
        "family apartment",
        "family friendly",
        "kids friendly",
        "child friendly",
    ),
    "restaurant": ("dining",),
    "bike rental": ("bike hire", "bicycle rental", "bicycle hire", "cycling"),
    "air conditioning": ("air con", "ac", "a/c", "climate control"),
    "pet friendly": ("pets allowed", "dogs allowed", "dog friendly"),
    "airport shuttle": ("airport transfer", "airport pickup", "shuttle service"),
}

# Regular expressions for phrases that indicate flexible or fixed travel dates.
SEASON_PATTERN = "(summer|spring|autumn|fall|winter)"
FLEXIBLE_DATE_PATTERNS = (
    r"flexib\w*",
    "around",
    "approx(imately)?",
    "sometimes?",
    r"any\s*time",
    "anytime",
    "open to",
    "roughly",
    "or so",
    "give or take",
    "not fixed",
    "no fixed dates?",
    r"early \w+",
    r"mid[-\s]\w+",
    r"late \w+",
    "next (month|week|weekend|few weeks)",
    f"(this|coming) {SEASON_PATTERN}",
    f"{SEASON_PATTERN} (trip|holiday|vacation|break|season)",
    "any (day|weekend|week)",
    "when(ever)? (it.s|is|its|you.re|there.s) (cheaper|available|best|good)",
    "cheapest time",
    "best time to",
    "doesn.?t matter",
    "don.?t mind when",
)
FIXED_DATE_PATTERNS = (
    "exactly",
    "specifically",
    "must be",
    "only (on|from|between|during)",
    "need to (be|check|arrive|leave)",
    "have to (be|check|arrive|leave)",
    "cannot change",
    "can.?t change",
    "fixed dates?",
    "confirmed dates?",
    "already booked",
    "no flexibility",
)

# Date grains coarser than a day.
COARSE_GRAINS = ("week", "month", "quarter", "year", "decade")

# Stop words that are retained because they carry meaning in a travel search.
STOP_WORD_EXCEPTIONS = (
    "no",
    "not",
    "without",
    "under",
    "over",
    "near",
    "in",
    "at",
    "for",
)

# ASCII transliterations for characters that Unicode decomposition leaves unchanged.
ASCII_TRANSLITERATIONS = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "ø": "o",
    "đ": "d",
    "ð": "d",
    "þ": "th",
    "ł": "l",
    "€": "EUR",
    "£": "PS",
    "‘": "'",
    "’": "'",
    "“": '"',
    "”": '"',
    "–": "-",
    "—": "--",
}

# Windows-1252 quotes and dashes that become control characters when a file is decoded as Latin-1.
MOJIBAKE_PUNCTUATION = {
    "\x91": "'",
    "\x92": "'",
    "\x93": '"',
    "\x94": '"',
    "\x96": "-",
    "\x97": "-",
}

# Trip type -> regular expressions that detect it in search queries and hotel texts.
TRIP_TYPE_PATTERNS = {
    "family": (
        "(?:family|kids|child)[ -]friendly",
        "family (?:rooms?|suites?|apartments?)",
        "family",
        "families",
        "kids?",
        "child(?:ren)?",
        "toddlers?",
        "playground",
        "cots",
        "cr[eè]che",
    ),
    "business": (
        "(?:business|work) trip",
        "business",
        "conference",
        "congress",
        "meeting(?: rooms?)?",
        "trade fair",
        "office park",
    ),
    "romantic": (
        "romantic",
        "anniversary",
        "honeymoon",
        "couples",
        "couple(?! of)",
        "candlelit",
    ),
    "outdoor": (
        "(?:bike|bicycle) (?:rental|hire)",
        "bicycles?",
        "cycling",
        "cyclists",
        "walkers",
        "hiking",
        "beach",
        "dunes",
        "forest",
        "heath",
        "lake",
    ),
    "sightseeing": (
        "museums?",
        "gallery",
        "opera",
        "theatre",
        "castle",
        "old town",
        "canals?",
    ),
}
TRIP_TYPES = tuple(TRIP_TYPE_PATTERNS)
