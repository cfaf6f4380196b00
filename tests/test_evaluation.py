"""Tests for interleaving, bootstrap intervals and the click model against Python reference implementations."""

import numpy as np
import pytest

from staylens.operators.evaluation import experiment, queries
from tests.support import run_sql, to_sorted_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_bootstrap_intervals_match_reference_resampling(spark, table):
    rng = np.random.default_rng(6)
    arms = [rng.poisson((3, 1 + lift, 0.2, 5), size=(300, 4)) ** 2 for lift in (0, 0.3)]
    rows = [
        (bool(treated), *user)
        for treated, arm in enumerate(arms)
        for user in arm.tolist()
    ]
    schema = "user_id long, treated boolean, searches long, clicks long, bookings long, revenue_cents long"
    users = table(schema, [(user_id, *row) for user_id, row in enumerate(rows)])
    intervals = experiment.bootstrap_intervals(users).toPandas()
    control, treatment = (
        arm[rng.integers(300, size=(10_000, 300))].mean(axis=1) for arm in arms
    )
    expected_bounds = np.percentile(treatment - control, (2.5, 97.5), axis=0)
    assert np.allclose(
        intervals.difference, arms[1].mean(axis=0) - arms[0].mean(axis=0)
    )
    errors = abs(intervals[["ci_low", "ci_high"]].to_numpy().T - expected_bounds)
    assert (errors < 0.35 * (treatment - control).std(axis=0)).all()
    assert (
        experiment.bootstrap_intervals(users.repartition(5))
        .toPandas()
        .equals(intervals)
    )
    single_arm_intervals = experiment.bootstrap_intervals(users.where("treated"))
    assert (
        to_sorted_tuples(single_arm_intervals.drop("metric"))
        == [(None, None, None)] * 4
    )


def test_bootstrap_and_readout_report_the_same_differences(spark, data_dir):
    readout = dict(
        to_sorted_tuples(run_sql(data_dir, "SELECT metric, difference FROM ab_readout"))
    )
    for metric, difference, ci_low, ci_high in queries.ab_bootstrap_interval(
        spark, data_dir
    ).collect():
        assert (
            difference == pytest.approx(readout[metric])
            and ci_low <= difference <= ci_high
        )


def test_position_bias_matches_row_level_expectation_maximisation(spark, data_dir):
    sql = "SELECT hotel_id, slot, clicked IS TRUE AS click FROM distinct_impressions"
    impressions = run_sql(data_dir, sql).drop_null().to_pandas().assign(e=0.5, a=0.5)
    for _ in range(20):
        p_no_click = 1 - impressions.e * impressions.a
        p_examined = (impressions.e * (1 - impressions.a) / p_no_click).mask(
            impressions.click, 1
        )
        p_attractive = (impressions.a * (1 - impressions.e) / p_no_click).mask(
            impressions.click, 1
        )
        impressions["e"] = p_examined.groupby(impressions.slot).transform("mean")
        impressions["a"] = p_attractive.groupby(impressions.hotel_id).transform("mean")
    slot_stats = impressions.groupby("slot").agg(
        shown=("click", "size"), clicks=("click", "sum"), e=("e", "first")
    )
    expected = slot_stats.assign(
        propensity=slot_stats.e / slot_stats.e.iloc[0]
    ).reset_index()
    assert np.allclose(
        to_sorted_tuples(queries.position_bias_fit(spark, data_dir)),
        expected,
        rtol=1e-10,
    )
