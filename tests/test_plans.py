"""Test the shared plan helpers against brute force on skewed data, where one key has a third of the rows."""

from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staylens.plans import ordering, splits
from staylens.plans.arrays import summarize
from staylens.plans.components import connected_components
from staylens.plans.joins import lookup_join
from staylens.plans.scratch import materialize, create_scratch_dir, scratch_scope
from staylens.plans.sizing import can_broadcast
from staylens.plans.tiles import build_hits_table, search_in_tiles
from staylens.sources import files
from tests.support import assert_same_rows, to_sorted_tuples


@pytest.fixture
def facts(table):
    rng = Random(1)
    keys = [*[0] * 30, *[None] * 20, *range(1, 41)]
    rows = [
        (row_id, rng.choice(keys), rng.choice((None, 1, 2, 9)))
        for row_id in range(3000)
    ]
    return table("id bigint, key bigint, amount bigint", rng.sample(rows, len(rows)))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(table, facts, cluster_plans, how):
    lookup_df = table(
        "key bigint, name string",
        [(0, "a"), (0, "b"), (None, "c"), (5, "d"), (99, "e")],
    )
    assert_same_rows(
        lookup_join(facts, lookup_df, "key", how), facts.join(lookup_df, "key", how)
    )


def test_salted_lookup_spreads_hot_and_null_keys_across_partitions(spark, facts):
    session = spark.newSession()
    settings = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.staylens.broadcastRows": 0,
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    df = session.read.parquet(*facts.inputFiles())
    joined = lookup_join(df, df.groupBy("key").count(), "key", "left")
    partition_sizes = Counter(
        partition
        for partition, _ in joined.select(F.spark_partition_id(), "count").collect()
    )
    assert partition_sizes.total() == 3000
    assert max(partition_sizes.values()) < 3000 / 6


def test_can_broadcast_is_false_above_threshold(facts, request):
    assert can_broadcast(facts)
    request.getfixturevalue("cluster_plans")
    assert not can_broadcast(facts)


def test_table_that_is_small_only_when_compressed_is_not_broadcast(spark):
    compressible_df = spark.range(100).selectExpr(
        "id", "array_repeat(repeat(chr(65 + id % 2), 999), 999) AS texts"
    )
    assert not can_broadcast(materialize(compressible_df))


@pytest.mark.parametrize("k", [3, 1001])
def test_top_per_group(facts, k):
    rank = F.row_number().over(Window.partitionBy("half").orderBy(F.desc("id")))
    df = facts.withColumn("half", F.col("id") % 2)
    expected = df.withColumn("place", rank).where(F.col("place") <= k)
    assert_same_rows(ordering.top_per_group(df, ["half"], [F.desc("id")], k), expected)


def test_top_per_group_applies_partial_limit_before_shuffle(facts, capsys):
    ordering.top_per_group(facts, ["key"], ["id"], 10).explain()
    assert "row_number(), 10, Partial" in capsys.readouterr().out.split("Exchange")[1]


@pytest.fixture
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    spark.conf.set("spark.sql.shuffle.partitions", 13)
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    spark.conf.set("spark.sql.shuffle.partitions", 4)


def test_global_row_number_has_no_gaps_across_range_partitions(facts, many_ranges):
    numbered = ordering.with_global_row_number(facts, [F.desc("id")], "number", start=1)
    assert to_sorted_tuples(numbered.select("id", "number")) == [
        (id_, 3000 - id_) for id_ in range(3000)
    ]
    assert ordering.with_global_row_number(
        facts.where("id < 0"), ["id"], "number"
    ).isEmpty()


def test_running_aggregates_continue_across_range_partitions(facts, many_ranges):
    df = facts.where("key IS NOT NULL").withColumn(
        "peak", F.col("amount") * F.col("id")
    )
    window = Window.partitionBy("key").orderBy("id")
    expected = df.withColumns(
        {"amount": F.sum("amount").over(window), "peak": F.max("peak").over(window)}
    )
    assert_same_rows(
        ordering.with_running_aggregates(
            df, "key", ["id"], {"amount": F.sum, "peak": F.max}
        ),
        expected,
    )


def test_repeat_rows_numbers_copies_across_chunks(table):
    df = table("size int", [(0,), (1,), (1024,), (2500,)])
    expected = [(size, step) for size in (1, 1024, 2500) for step in range(size)]
    assert to_sorted_tuples(ordering.repeat_rows(df, F.col("size"), "step")) == expected


@pytest.mark.parametrize("bits", [splits.BITS_PER_PASS, 2])
def test_holdout_has_exact_size_in_every_stratum(facts, monkeypatch, bits):
    monkeypatch.setattr(splits, "BITS_PER_PASS", bits)
    is_holdout = splits.held_out(facts, ["id"], splits.quarter, "amount")
    for _, total, holdout_count in (
        facts.groupBy("amount").agg(F.count("*"), F.count_if(is_holdout)).collect()
    ):
        assert holdout_count == -(-total // 4)


def test_holdout_depends_on_seed_but_not_partitioning(facts):
    def get_holdout_ids(df, seed):
        return to_sorted_tuples(
            df.where(splits.held_out(df, ["id"], splits.fifth, seed=seed)).select("id")
        )

    holdout_ids = get_holdout_ids(facts, 42)
    assert (
        holdout_ids
        == get_holdout_ids(facts.repartition(7), 42)
        != get_holdout_ids(facts, 43)
    )
    assert 0.42 < np.mean(np.array(holdout_ids) < 1500) < 0.58
    tiny_df = facts.where("id < 2")
    assert tiny_df.where(
        splits.held_out(tiny_df, ["id"], splits.nearest_fifth)
    ).isEmpty()


def test_connected_components_handles_long_chains_stars_and_cycles(table):
    nodes = Random(2).sample(range(400), 400)
    chain = nodes[:200]
    star = nodes[200:390]
    cycle = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    roots = connected_components(
        table("a bigint, b bigint", edges + edges[:9]), "a", "b"
    )
    expected = [
        (node, min(members))
        for members in (chain, star, cycle)
        for node in members
        if node != min(members)
    ]
    assert to_sorted_tuples(roots) == sorted(expected)


def test_tiles_are_bounded_and_pair_each_request_with_each_item_once(
    facts, cluster_plans
):
    df = facts.where("id < 600")

    def report_tile_sizes(tile_requests, tile_items):
        ones = np.ones(len(tile_requests), np.int64)
        return build_hits_table(
            tile_requests["query_id"],
            ones,
            ones * len(tile_items),
            ones * float(len(tile_requests)),
            0,
        )

    requests = df.withColumnRenamed("id", "query_id")
    items = df.withColumnRenamed("id", "item_id")
    tiles = (
        search_in_tiles(requests, items, "key", report_tile_sizes)
        .select("query_id", F.inline("hits"))
        .toPandas()
    )
    group_sizes = requests.join(df.groupBy("key").count(), "key").select(
        "query_id", "count"
    )
    assert tiles.groupby("query_id").item_id.sum().to_dict() == dict(
        group_sizes.collect()
    )
    assert tiles.item_id.max() < 80 and tiles.score.max() < 20


def test_summarize_tree_aggregates_large_or_unknown_size_input(spark, facts):
    def count_and_sum(batch):
        return len(batch), batch["id"].to_numpy().sum()

    unknown_size_df = spark.createDataFrame(
        [(row_id,) for row_id in range(3000)], "id bigint"
    )
    assert (
        tuple(summarize(facts, count_and_sum))
        == tuple(summarize(unknown_size_df, count_and_sum))
        == (3000, 4498500)
    )
    assert summarize(facts.where("id < 0"), count_and_sum) is None


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark, facts):
    outer_dir = create_scratch_dir(spark)
    with scratch_scope(spark):
        scoped_file = materialize(facts).inputFiles()[0]
        assert files.exists(spark, scoped_file)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(outer_dir).parent == Path(checkpoint_dir)
    assert files.exists(spark, outer_dir) and not files.exists(spark, scoped_file)
