"""User-level A/B test analysis: Welch's t-test and bootstrap confidence intervals."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.chance import ticket, splitmix64_sequences
from staylens.plans.arrays import as_matrix, row_blocks, summarize
from staylens.sources.logs import distinct_impressions, distinct_searches
from staylens.vocabulary import SEED

ARMS = ("control", "treatment")
METRICS = ("searches", "clicks", "bookings", "revenue_cents")
NUM_RESAMPLES = 1000
INTERVAL_PERCENTILES = (2.5, 97.5)
# Inverse transform sampling: the number of thresholds below a uniform 64-bit integer is Poisson(1).
POISSON_CDF_THRESHOLDS = np.cumsum(
    [2**64 / math.e / math.factorial(count) for count in range(14)]
).astype(np.uint64)


def aggregate_user_metrics(search_log: DataFrame, impressions: DataFrame) -> DataFrame:
    """Return `treated` and the four metrics for each signed-in user who was in exactly one arm."""
    experiment_log = search_log.filter(
        F.col("user_id").isNotNull() & F.col("test_arm").isin(*ARMS)
    )
    searches = distinct_searches(
        experiment_log, "user_id", (F.col("test_arm") == ARMS[1]).alias("treated")
    )
    interactions = impressions.filter("clicked OR booked")
    outcomes = distinct_impressions(
        interactions, "search_id", "clicked", "booked", "booking_cents"
    )
    outcomes = outcomes.groupBy("search_id").agg(
        F.count_if("clicked").alias("clicks"),
        F.count_if("booked").alias("bookings"),
        F.sum(F.when(F.col("booked"), F.col("booking_cents"))).alias("revenue_cents"),
    )
    user_metrics = (
        searches.join(outcomes, "search_id", "left")
        .groupBy("user_id")
        .agg(
            F.min("treated").alias("treated"),
            F.max("treated").alias("ever_treated"),
            F.count("*").alias("searches"),
            *(F.sum(metric).alias(metric) for metric in METRICS[1:]),
        )
    )
    return user_metrics.filter("treated = ever_treated").drop("ever_treated").fillna(0)


def welch_t_test(user_metrics: DataFrame) -> DataFrame:
    """For each metric, compute per-arm sample size, mean and variance, the difference in means and Welch's t."""
    arm_filters = dict(zip(ARMS, (~F.col("treated"), F.col("treated")), strict=True))

    def build_arm_stats(metric: str) -> Column:
        stats = (
            agg_func(F.when(in_arm, F.col(metric))).alias(f"{name}_{arm}")
            for name, agg_func in (("n", F.count), ("mean", F.avg), ("var", F.var_samp))
            for arm, in_arm in arm_filters.items()
        )
        return F.struct(F.lit(metric).alias("metric"), *stats)

    arm_stats = user_metrics.agg(
        F.array(*map(build_arm_stats, METRICS)).alias("metrics")
    ).select(F.inline("metrics"))
    return (
        arm_stats.withColumn(
            "difference", F.col("mean_treatment") - F.col("mean_control")
        )
        .withColumn(
            "std_error",
            F.sqrt(sum(F.try_divide(f"var_{arm}", f"n_{arm}") for arm in ARMS)),
        )
        .withColumn("welch_t", F.try_divide("difference", "std_error"))
    )


def bootstrap_intervals(
    user_metrics: DataFrame, num_resamples: int = NUM_RESAMPLES, seed: int = SEED
) -> DataFrame:
    """For each metric, compute the difference in means and its 95% Poisson bootstrap confidence interval.

    Each user gets a Poisson(1) weight in each resample, derived from a hash of the user ID. Tasks therefore
    share no state, and the totals for a block of users are a single matrix product.
    """
    seeded_users = user_metrics.select(
        "treated",
        ticket("bootstrap", seed, "user_id").alias("lot"),
        F.array(F.lit(1), *METRICS).alias("values"),
    )

    def resample(batch: pa.RecordBatch) -> list[np.ndarray]:
        """Return user counts and metric totals per arm and resample. Resample 0 is the observed data."""
        treated = batch["treated"].to_numpy(zero_copy_only=False)
        user_seeds = batch["lot"].to_numpy()
        arm_values = np.stack([~treated, treated])[:, :, None] * as_matrix(
            batch["values"]
        )
        resampled = sum(
            np.searchsorted(
                POISSON_CDF_THRESHOLDS,
                splitmix64_sequences(user_seeds[block], num_resamples),
            ).T
            @ arm_values[:, block]
            for block in row_blocks(len(batch), num_resamples)
        )
        return [
            np.concatenate([arm_values.sum(axis=1, keepdims=True), resampled], axis=1)
        ]

    estimates = [pa.nulls(len(METRICS), pa.float64())] * 3
    summary = summarize(seeded_users, resample)
    if summary and summary[0][:, 0, 0].all():
        totals = summary[0][:, summary[0][:, :, 0].all(axis=0)]
        control_means, treatment_means = totals[:, :, 1:] / totals[:, :, :1]
        differences = treatment_means - control_means
        estimates = [
            differences[0],
            *np.percentile(differences[1:], INTERVAL_PERCENTILES, axis=0),
        ]
    table = pa.table(
        [list(METRICS), *estimates], ["metric", "difference", "ci_low", "ci_high"]
    )
    return user_metrics.sparkSession.createDataFrame(table)
