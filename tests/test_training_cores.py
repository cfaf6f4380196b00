"""Tests that text classifier training data is partitioned across all cores once it is large enough."""

from staylens.plans import sizing
from staylens.plans.scratch import materialize


def test_training_data_uses_all_cores_above_size_threshold(spark, monkeypatch):
    examples_df = materialize(spark.range(0, 4000, 1, 8))
    assert sizing.partition_for_small_gradient(examples_df).rdd.getNumPartitions() == 1
    monkeypatch.setattr(sizing, "TRAINING_CORE_BYTES", 100)
    assert sizing.partition_for_small_gradient(
        examples_df
    ).rdd.getNumPartitions() == sizing.get_total_cores(examples_df)
