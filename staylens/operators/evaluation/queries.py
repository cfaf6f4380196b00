"""Evaluation jobs that read their input tables from a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.evaluation import experiment, interleaving
from staylens.operators.evaluation.counterfactual import estimate_expected_clicks
from staylens.operators.evaluation.position_bias import (
    compute_clicks_over_expected,
    estimate_examination_propensity,
)
from staylens.plans.scratch import materialize
from staylens.sources.tables import read_table, read_tables
from staylens.vocabulary import SEED

logger = logging.getLogger(__name__)


def _load_experiment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.aggregate_user_metrics(
        *read_tables(spark, data_dir, "search_log", "impressions")
    )


def ab_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user-level A/B test results: means, variances, difference and Welch's t for four metrics."""
    return experiment.welch_t_test(_load_experiment_users(spark, data_dir))


def ab_bootstrap_interval(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Compute bootstrap confidence intervals for the A/B differences, resampling at the user level."""
    return experiment.bootstrap_intervals(
        _load_experiment_users(spark, data_dir), seed=seed
    )


def position_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each result slot's examination probability, used to debias clicks."""
    return estimate_examination_propensity(read_table(spark, data_dir, "impressions"))


def hotel_click_appeal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hotel by clicks over expected clicks (COEC), given the slots it was shown in."""
    return compute_clicks_over_expected(read_table(spark, data_dir, "impressions"))
