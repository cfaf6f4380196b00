"""Test that searches with the same intent share a shortlist that is never stored or shuffled per search."""

from staylens.operators.personalization.queries import personalized_search
from tests.support import (
    at,
    listing,
    collect_shuffle_stats,
    scratch_tables,
    to_sorted_tuples,
    write_rows,
)


def test_personalized_search_does_not_duplicate_shortlist_per_search(
    spark, tmp_path, cluster_plans
):
    # Synthetic searches, all from one user who previously clicked the only hotel with a spa.
    search = dict(user_id=1, searched_at=at(hours=2), query_text="hotel")
    tables = {
        "hotel_catalog": [
            listing(n, hotel_facilities="spa" if n == 45 else "wifi") for n in range(60)
        ],
        "search_log": [dict(search, search_id=n) for n in range(100)],
        "impressions": [
            dict(
                impression_id=1,
                user_id=1,
                hotel_id=45,
                clicked=True,
                shown_at=at(hours=1),
            )
        ],
        "lexicon": [dict(word="hotel", frequency=1)],
    }
    for name, rows in tables.items():
        write_rows(tmp_path / f"{name}.parquet", name, rows)
    with scratch_tables(spark, tmp_path) as materialized:
        result = personalized_search(spark, str(tmp_path), k=2)
    assert (
        max(row_count for _, row_count in materialized + collect_shuffle_stats(result))
        < 1000
    )
    rank_counts = result.groupBy("place", "line_no", "rule_place").count()
    assert to_sorted_tuples(rank_counts) == [(1, 45, 46, 100), (2, 0, 1, 100)]
