"""Tests that duplicate index searches share one set of hits until the final step."""

from staylens.operators.index.serving import build_search_responses
from staylens.operators.index.stored import build_index
from tests.support import (
    listing,
    collect_shuffle_stats,
    scratch_tables,
    to_sorted_tuples,
)


def test_hits_are_not_materialized_or_shuffled_per_search(
    spark, table, registry, tmp_path
):
    location = str(tmp_path / "index")
    build_index(
        table("hotel_catalog", [listing(n, city_name="Aldam") for n in range(12)]),
        None,
        location,
    )
    # Synthetic searches.
    search_log = table(
        "search_log", [dict(search_id=n, query_text="aldam") for n in range(100)]
    )
    with scratch_tables(spark, tmp_path) as scratch_stats:
        responses = build_search_responses(
            search_log, location, table("lexicon", []), registry
        )
    assert (
        max(
            row_count
            for columns, row_count in scratch_stats + collect_shuffle_stats(responses)
            if "search_id" in columns
        )
        == 100
    )
    assert to_sorted_tuples(responses.groupBy("place", "id").count()) == [
        (n, n, 100) for n in range(1, 11)
    ]
