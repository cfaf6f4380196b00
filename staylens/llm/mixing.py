"""Mixing sources to target weights by weighted fair queueing, in built-in functions only.

Each source is a queue of its shuffled documents, shuffled anew for every epoch. A document's virtual
finish time is the source's words up to and including it, divided by the source's target. Sorting by
that time interleaves the sources in proportion at every point, and the order is cut at the budget.
Both running totals are taken over range partitions, so a source of any size spans many tasks, and
the table of sources is never collected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.chance import ticket
from staylens.functions.literals import nested_literal, null_to_zero
from staylens.llm.columns import null_to_empty_string, word_count
from staylens.llm.tables import join_on_id
from staylens.plans.joins import lookup_join
from staylens.plans.ordering import with_global_row_number, with_running_aggregates
from staylens.plans.scratch import materialize


def _null_safe_source_key() -> Column:
    """A key for `source` under which null is a source like any other."""
    return null_to_empty_string(F.concat(F.lit("="), "source"))


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """doc_id, source and size in words; 0 for a null text.

    Rows that share a doc_id are one document of their summed size, under the least of their sources.
    A row without a doc_id cannot be scheduled, so it is left out and counts for no source.
    """
    sizes = documents.filter("doc_id IS NOT NULL").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    merged = sizes.groupBy("doc_id").agg(
        F.min("source").alias("source"), F.sum("size").alias("size")
    )
    return materialize(merged)


def compute_source_sizes(sizes: DataFrame) -> DataFrame:
    """source and source_size. Add a `weight` column to get the input of `source_targets`."""
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def with_cyclic_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Deal the weights of `cycle`, repeating, to the sources in code-point order with null last."""
    ranked = with_global_row_number(sources, [F.asc_nulls_last("source")], "weight")
    return ranked.withColumn(
        "weight",
        nested_literal(list(cycle), "array<double>")[F.col("weight") % len(cycle)],
    )


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target`: its share of `budget` words by `weight`.

    No target exceeds `max_epochs` times the source's size; the excess is shared among the others, by
    weight, until none is above. A weight that is null or not positive gives target 0.
    """
    sources = materialize(sources)
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    supply = (F.col("source_size") * max_epochs).cast("double")
    words_per_weight = 0.0
    while True:
        exhausted = supply <= weight * words_per_weight
        given, open_weight = sources.agg(
            null_to_zero(F.sum(F.when(exhausted, supply))),
            F.sum(F.when(~exhausted, weight)),
        ).first()
        if not open_weight or (budget - given) / open_weight <= words_per_weight:
            return materialize(
                sources.withColumn("target", F.least(supply, weight * words_per_weight))
            )
        words_per_weight = (budget - given) / open_weight


def with_targets(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Give each document the source_size and target of its source; null if that is not listed."""
    listed = targets.select(
        _null_safe_source_key().alias("queue"), "source_size", "target"
    )
    return lookup_join(
        sizes.withColumn("queue", _null_safe_source_key()), listed, "queue", "left"
    ).drop("queue")


def build_mix_schedule(
    sizes: DataFrame, targets: DataFrame, budget: float, max_epochs: int, seed: int = 0
) -> DataFrame:
    """The mix as position (from 0), doc_id, source, size and epoch: one row each time a document is taken.

    It holds whole documents and at most `budget` words. Documents without words are never taken.
    Equal finish times go by doc_id, so the result depends on nothing but the input and the seed.
    """
    queued = (
        with_targets(sizes, targets)
        .filter("size > 0 AND target > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("lot", ticket("mix", seed, "doc_id", "epoch"))
        .withColumns({"queue": _null_safe_source_key(), "served": F.col("size")})
    )
    timed = with_running_aggregates(
        queued, "queue", ["epoch", "lot", "doc_id"], {"served": F.sum}
    ).select(
        "doc_id",
        "source",
        "size",
        "epoch",
        (F.col("served") / F.col("target")).alias("finish"),
    )
    merged = timed.withColumns(
        {"stream": F.lit(0), "taken": F.lit(1).cast("long"), "spent": F.col("size")}
    )
    merged = with_running_aggregates(
        merged,
        "stream",
        ["finish", "doc_id", "epoch"],
        {"taken": F.sum, "spent": F.sum},
    )
    position = (F.col("taken") - 1).alias("position")
    return merged.filter(F.col("spent") <= budget).select(
        position, "doc_id", "source", "size", "epoch"
    )


def plan_mix(
    sizes: DataFrame,
    cycle: Sequence[float] = (5, 2, 1),
    volume: float = 1.5,
    max_epochs: int = 2,
) -> tuple[DataFrame, DataFrame]:
    """The targets and the schedule for cyclic weights and a budget of `volume` times all words.

    `sizes` are `document_sizes`, which ignores a corpus's other columns. Both results are empty if it is.
    """
    budget = volume * sizes.agg(null_to_zero(F.sum("size"))).first()[0]
    targets = compute_source_targets(
        with_cyclic_weights(compute_source_sizes(sizes), cycle), budget, max_epochs
    )
    return targets, build_mix_schedule(sizes, targets, budget, max_epochs)


def apply_mix_schedule(documents: DataFrame, schedule: DataFrame) -> DataFrame:
    """The documents, with all their columns, as often and in the order that the schedule takes them."""
    rows = documents.select("doc_id", F.struct("*").alias("document"))
    return (
        join_on_id(rows, schedule.select("doc_id", "position"))
        .orderBy("position")
        .select("document.*")
    )
