"""Test cross-validated model selection, with a reference implementation of early stopping."""

import random

import numpy as np
import pytest
from staylens.operators.understanding import selection
from staylens.operators.understanding.queries import budget_model_select
from staylens.plans.splits import held_out
from staylens.sources.tables import read_table
from tests.support import to_sorted_tuples

EXAMPLE_SCHEMA = "id bigint, inputs struct<indices: array<int>, values: array<double>>, target array<double>"


def find_early_stopping_epoch(scores):
    """Return the first epoch that completes 11 consecutive epochs without improving by at least 1e-4."""
    best_score, stale_epochs = -np.inf, 0
    for epoch, score in enumerate(scores, 1):
        best_score, stale_epochs = max(best_score, score), (
            stale_epochs + 1 if score < best_score + 1e-4 else 0
        )
        if stale_epochs == 11:
            return epoch


def test_trial_does_not_train_on_its_validation_fold(table, registry):
    texts = table("budget_texts", [(n, f"word{n}", n % 4) for n in range(80)])
    predictions = (
        selection.select_budget_model(
            texts, registry, [selection.Setting(0.01, 0.0)], 2
        )
        .toPandas()
        .dropna()
    )
    assert (predictions.predicted == predictions.label).all()
    assert (predictions.trial_predictions.str[0] == predictions.label).mean() == 0.25


@pytest.mark.parametrize(
    "rows", [[], [(1, "?", 2), (2, "", 2), (3, None, 1), (4, "!", 3)]]
)
def test_selection_without_features_still_labels_every_non_null_text(
    table, registry, rows
):
    result = selection.select_budget_model(
        table("budget_texts", rows), registry, selection.PARAM_GRID[:1]
    )
    assert to_sorted_tuples(result.select("text_id", "predicted")) == [
        (n, 2) for n, text, _ in rows if text is not None
    ]
