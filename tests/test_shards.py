"""Test that training shards cover every example and each file is small enough for a task to buffer."""

import pyarrow.parquet as pq

from staylens.plans import descent


def test_each_example_is_in_one_shard_and_shards_per_file_are_bounded(
    spark, monkeypatch
):
    monkeypatch.setattr(descent, "SHARD_ROWS", 10)
    sharded_df = descent.shard_examples(spark.range(400), ["id"], 400, seed=1)
    assert max(pq.read_table(path).num_rows for path in sharded_df.inputFiles()) <= 2
    shards = list(
        descent.per_shard(
            lambda shard: shard.to_pydict(), sharded_df.toArrow().to_batches()
        )
    )
    assert len(shards) == 41
    assert sorted(key for shard in shards for key in shard["id"]) == list(range(400))
    assert all(shard["_lot"] == sorted(shard["_lot"]) for shard in shards)
