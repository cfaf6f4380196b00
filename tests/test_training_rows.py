"""Tests that classifier training examples are aggregated from stored term counts in bounded-size partitions."""

from pyspark.sql import functions as F

from staylens.operators.understanding import classifier
from staylens.plans import sizing
from staylens.plans.scratch import materialize


def test_partition_count_scales_with_number_of_texts(table, monkeypatch):
    monkeypatch.setitem(sizing.LIMITS, "countedTexts", 20)
    rows = [
        (n, n % 2, term, 1)
        for n in range(400)
        for term in ("inn", ("cheap", "grand")[n % 2])
    ]
    term_counts_df = table("text_id bigint, label int, term string, tf int", rows)
    partition_sizes = []

    def materialize_spy(examples_df):
        partition_sizes.extend(
            row["count"]
            for row in examples_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return materialize(examples_df)

    monkeypatch.setattr(classifier, "materialize", materialize_spy)
    model = classifier.TextClassifier.fit(term_counts_df, "text_id", 2, 400)
    assert sum(partition_sizes) == 400 and max(partition_sizes) <= 40
    assert model.predict(term_counts_df).filter("predicted = label").count() == 400
