"""Test streaming jobs on out-of-order edge-case rows, with restarts and a replayed micro-batch."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from staylens.operators.catalog.features import item_features
from staylens.operators.catalog.records import filter_by_country
from staylens.operators.inputs import load_domestic_features
from staylens.operators.towers.item_tower import load_item_tower, train_item_tower
from staylens.sources.tables import read_table
from staylens.streaming import commands
from staylens.streaming.batches import read_stream
from staylens.streaming.sessions import SessionStore, start_sessions
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    run_sql,
    to_sorted_tuples,
    write_rows,
)


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    """Run a job after each half of its input arrives, deleting the first commit to force a replay."""

    def run(job, table_names, *extra_args):
        job_dir = tmp_path / "job"
        for half in (0, 1):
            for name in table_names:
                rows = pq.read_table(f"{awkward_dir}/{name}.parquet")
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    rows.take(np.arange(half, len(rows), 2)),
                    tmp_path / name / f"{half}.parquet",
                )
            result = job(
                spark,
                *(str(tmp_path / name) for name in table_names),
                *extra_args,
                str(job_dir),
            )
            if half == 0:
                for commit_file in ("0", ".0.crc"):
                    (job_dir / "checkpoint" / "commits" / commit_file).unlink()
        return result

    return run


def test_streaming_search_results_match_batch(feed, awkward_dir):
    assert_matches_sql(
        feed(commands.watch_searches, ["search_log"], awkward_dir),
        awkward_dir,
        "search_topk",
    )


def test_streaming_index_matches_batch_upsert(feed, awkward_dir):
    documents = feed(commands.watch_index, ["catalog_changes"], awkward_dir)
    assert_matches_sql(documents, awkward_dir, "index_upsert")


def test_each_search_is_counted_once_in_its_event_time_hour(feed, awkward_dir):
    expected_sql = """
        SELECT epoch_us(searched_at) // 3600000000 * 3600, coalesce(destination, ''), count(*),
            count(*) FILTER (flexible = 'YES')
        FROM distinct_searches
        JOIN query_destination USING (search_id)
        JOIN query_flexibility USING (search_id)
        GROUP BY ALL
    """
    demand = feed(commands.watch_demand, ["search_log"], awkward_dir)
    actual = demand.withColumn("hour_start", demand.hour_start.cast("long"))
    assert_same_rows(actual, run_sql(awkward_dir, expected_sql))


def test_outcomes_are_complete_regardless_of_arrival_order(feed, awkward_dir):
    expected_sql = """
        SELECT search_id, test_arm, count(slot), count(*) FILTER (clicked), count(*) FILTER (booked),
            coalesce(sum(booking_cents) FILTER (booked), 0)::BIGINT, min(slot) FILTER (clicked)
        FROM distinct_searches LEFT JOIN distinct_impressions USING (search_id)
        GROUP BY ALL
    """
    outcomes = feed(commands.watch_outcomes, ["search_log", "impressions"])
    assert_same_rows(outcomes, run_sql(awkward_dir, expected_sql))


def test_streaming_embeddings_match_batch(spark, feed, awkward_dir, tmp_path, registry):
    train_item_tower(load_domestic_features(spark, awkward_dir), registry)
    actual = feed(commands.watch_embeddings, ["catalog_changes"], str(tmp_path))
    changes = filter_by_country(
        read_table(spark, awkward_dir, "catalog_changes")
    ).distinct()
    upserts = changes.filter("change_kind = 'upsert' AND hotel_code IS NOT NULL")
    features = item_features(upserts.withColumnRenamed("change_id", "line_no"))
    expected = load_item_tower(registry).with_embedding(features)
    assert_same_rows(
        actual, expected.select("line_no", "hotel_id", "embedding", "norm")
    )


def test_streaming_sessions_match_sequential_sessionization(feed, awkward_dir):
    sql = """
        SELECT user_id, searched_at, normalized
        FROM distinct_searches JOIN query_normalize USING (search_id) WHERE user_id IS NOT NULL
    """
    sessions = []
    for user, timestamp, text in to_sorted_tuples(run_sql(awkward_dir, sql)):
        if (
            not sessions
            or sessions[-1][0] != user
            or (timestamp - sessions[-1][1][-1]).total_seconds() > 1800
        ):
            sessions.append((user, [], set()))
        sessions[-1][1].append(timestamp)
        sessions[-1][2].add(text)
    expected = [
        (user, times[0], times[-1], len(times), len(texts - {""}))
        for user, times, texts in sessions
    ]
    assert to_sorted_tuples(feed(commands.watch_sessions, ["search_log"])) == expected


def test_late_search_merges_two_stored_sessions(spark, tmp_path):
    def ingest_searches(*minutes):
        rows = [
            {"search_id": minute, "user_id": 1, "searched_at": at(minutes=minute)}
            for minute in minutes
        ]
        write_rows(tmp_path / "inbox" / f"{sum(minutes)}.parquet", "search_log", rows)
        sessions = commands.watch_sessions(
            spark, str(tmp_path / "inbox"), str(tmp_path / "job")
        )
        return [row[1:4] for row in to_sorted_tuples(sessions)]

    assert len(ingest_searches(0, 25, 85, 110, 141)) == 3
    merged_sessions = [
        (at(), at(minutes=110), 5),
        (at(minutes=141), at(minutes=141), 1),
    ]
    assert ingest_searches(55) == merged_sessions
    assert ingest_searches(25) == merged_sessions


def test_running_query_picks_up_new_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    stream = read_stream(spark, str(tmp_path / "inbox"), "search_log")
    query = start_sessions(stream, str(tmp_path / "job"), interval="100 milliseconds")
    try:
        for n in (1, 2):
            search = {"search_id": n, "user_id": n, "searched_at": at()}
            write_rows(tmp_path / "arriving.parquet", "search_log", [search] * 500)
            (tmp_path / "arriving.parquet").rename(tmp_path / "inbox" / f"{n}.parquet")
            query.processAllAvailable()
            sessions = SessionStore(spark, str(tmp_path / "job")).sessions()
            assert sessions.filter("searches = 1").count() == n
    finally:
        query.stop()
