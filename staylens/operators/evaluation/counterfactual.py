"""Counterfactual evaluation: estimate a ranker's clicks from logged searches before testing it online.

Each logged click is reweighted by the ratio of the examination propensity at the hotel's new rank to that at
its logged position (Li et al., "Offline Evaluation of Ranking Policies with Click Models", 2018).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.literals import null_to_zero
from staylens.operators.evaluation.offline import (
    CUTOFF,
    LIST,
    PAIR,
    first_places,
    listed_hotels,
)
from staylens.operators.evaluation.position_bias import estimate_examination_propensity
from staylens.plans.joins import lookup_join
from staylens.plans.scratch import materialize
from staylens.sources.logs import distinct_impressions


def estimate_expected_clicks(
    runs: DataFrame, impressions: DataFrame, cutoff: int = CUTOFF
) -> DataFrame:
    """Estimate each ranker's clicks per search on its top `cutoff` results, with the standard error.

    Only searches with impressions are included. A hotel that was never shown for a search contributes
    zero, so the estimate is biased towards rankers that resemble the logging policy.
    """
    propensities = materialize(
        estimate_examination_propensity(impressions).select(
            "slot", F.nanvl("propensity", F.lit(0.0)).alias("look")
        )
    )
    deduplicated = distinct_impressions(
        impressions.filter("hotel_id IS NOT NULL"), *PAIR, "slot", "clicked"
    )
    ips_clicks = F.sum(F.when(F.col("clicked"), F.try_divide(F.lit(1), "look"))).alias(
        "per_look"
    )
    logged = (
        lookup_join(deduplicated, propensities, "slot")
        .groupBy(*PAIR)
        .agg(F.count_if("clicked").alias("clicks"), ips_clicks)
    )
    logged = materialize(logged)

    top_k = first_places(listed_hotels(runs), cutoff).join(logged, PAIR, "left")
    estimates = (
        lookup_join(
            top_k.withColumnRenamed("place", "slot"), propensities, "slot", "left"
        )
        .groupBy(*LIST)
        .agg(
            null_to_zero(F.sum("clicks")).alias("matched"),
            null_to_zero(F.sum(F.col("per_look") * F.col("look"))).alias("value"),
        )
    )
    search_clicks = logged.groupBy("search_id").agg(F.sum("clicks").alias("clicks"))
    return (
        estimates.join(search_clicks, "search_id")
        .groupBy("ranker")
        .agg(
            F.count("*").alias("searches"),
            F.sum("clicks").alias("logged_clicks"),
            F.sum("matched").alias("matched_clicks"),
            F.avg("value").alias("clicks_per_search"),
            (F.stddev_samp("value") / F.sqrt(F.count("*"))).alias("std_error"),
        )
    )
