"""Explicit schemas for the input tables, so that jobs avoid a schema inference pass."""

LISTING_FIELDS = """
    hotel_code bigint, hotel_name string, county_code string, county_name string,
    city_code bigint, city_name string, hotel_rating string, address string, map_coords string,
    description string, attractions string, hotel_facilities string,
    phone_number string, fax_number string
"""

TABLE_SCHEMAS = {
    "hotel_catalog": f"line_no bigint, {LISTING_FIELDS}",
    "catalog_changes": f"""
        change_id bigint, change_kind string, changed_at timestamp, logged_at timestamp,
        {LISTING_FIELDS}
    """,
    "search_log": """
        search_id bigint, user_id bigint, searched_at timestamp, logged_at timestamp,
        query_text string, date_entities string, test_arm string
    """,
    "trip_requests": """
        request_id bigint, amenity_req array<string>, budget_tier string,
        guests int, stay_nights int, flexible int
    """,
    "budget_texts": "text_id bigint, text string, label int",
    "lexicon": "word string, frequency bigint, lemma string, is_stop boolean, synonyms array<string>",
    "hotel_vectors": """
        row_idx bigint, hotel_id bigint, hotel_name string, city string, embedding array<float>
    """,
    "vector_requests": "probe_id bigint, query_vector array<float>, top_k int, destination string",
    "impressions": """
        impression_id bigint, search_id bigint, user_id bigint, hotel_id bigint, slot int,
        shown_at timestamp, logged_at timestamp, clicked boolean, booked boolean,
        booking_cents bigint
    """,
    "ranker_runs": "search_id bigint, ranker string, hotel_id bigint, score double",
    "judgments": "search_id bigint, hotel_id bigint, judge_id bigint, grade int",
    "trip_labels": "label_id bigint, search_id bigint, trip_kind string",
}
