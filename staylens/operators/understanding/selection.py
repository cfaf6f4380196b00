"""Tune the budget classifier's hyperparameters by cross-validation and save the best model as one pipeline.

Spark's `CrossValidator` keeps only a mean metric per setting and refits the features for each. This module
keeps every training row's out-of-fold predictions and shares fitted features across settings within a fold.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.chance import ticket
from staylens.operators.understanding.budget import SELECTION_NAME, Setting, split_texts
from staylens.operators.understanding.classifier import MAX_ITERATIONS, TOLERANCE
from staylens.operators.understanding.text_features import TermWeights
from staylens.plans.ordering import with_global_row_number
from staylens.plans.parallel import run_concurrently
from staylens.plans.scratch import materialize
from staylens.plans.sizing import partition_for_small_gradient
from staylens.sources.registry import ModelRegistry
from staylens.vocabulary import SEED

MODEL_NAME = SELECTION_NAME
CV_FOLDS = 3
PARAM_GRID = (Setting(0.02), Setting(0.005), Setting(0.03, l1_share=0.1))


def _build_classifier(train_df: DataFrame, setting: Setting) -> Estimator | Transformer:
    """Build the stage that adds `prediction`. It predicts a constant if there are fewer than two labels."""
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return SQLTransformer(
            statement=f"SELECT *, {min_label or 0}D AS prediction FROM __THIS__"
        )
    reg_params = dict(regParam=setting.penalty, elasticNetParam=setting.l1_share)
    return LogisticRegression(
        family="multinomial", maxIter=MAX_ITERATIONS, tol=TOLERANCE, **reg_params
    )


def _fit_classifier(features_df: DataFrame, setting: Setting) -> Transformer:
    """Fit the `_build_classifier` stage on a materialized DataFrame with a `features` column."""
    return (
        Pipeline(stages=[_build_classifier(features_df, setting)])
        .fit(partition_for_small_gradient(features_df))
        .stages[0]
    )


def fit_pipeline(train_df: DataFrame, setting: Setting) -> PipelineModel:
    """Fit the featurizer and classifier as one model. Features are computed once, on all cores, and materialized."""
    featurizer = TermWeights(vocabSize=setting.vocabulary_size).fit(train_df)
    features_df = materialize(
        featurizer.transform(train_df.select("text", "label")).drop("text")
    )
    return PipelineModel([featurizer, _fit_classifier(features_df, setting)])


def _prediction_column() -> Column:
    return F.col("prediction").cast("int").alias("predicted")


def assign_stratified_folds(train_df: DataFrame, parts: int, seed: int) -> DataFrame:
    """Add the 1-based fold number `part_no`. Rows are shuffled within each label and assigned round-robin."""
    sort_keys = train_df.select(
        "text_id", "label", ticket("part", seed, "text_id").alias("lot")
    )
    numbered = with_global_row_number(sort_keys, ["label", "lot", "text_id"], "turn")
    return train_df.join(
        numbered.select(
            "text_id", (F.col("turn") % parts + 1).cast("int").alias("part_no")
        ),
        "text_id",
    )


def _predict_held_out_fold(
    dealt: DataFrame, part_no: int, settings: Sequence[Setting]
) -> DataFrame:
    """Return (text_id, setting_no, predicted) for fold `part_no`, using models trained on the other folds."""
    is_held_out = F.col("part_no") == part_no
    trials = []

    def fit_and_predict(
        features_df: DataFrame, setting_no: int, setting: Setting
    ) -> DataFrame:
        model = _fit_classifier(features_df.filter(~is_held_out), setting)
        return model.transform(features_df.filter(is_held_out)).select(
            "text_id", F.lit(setting_no).alias("setting_no"), _prediction_column()
        )

    for vocab_size in sorted({setting.vocabulary_size for setting in settings}):
        features_df = materialize(
            TermWeights(vocabSize=vocab_size)
            .fit(dealt.filter(~is_held_out))
            .transform(dealt)
            .drop("text")
        )
        trials += [
            partial(fit_and_predict, features_df, *indexed_setting)
            for indexed_setting in enumerate(settings)
            if indexed_setting[1].vocabulary_size == vocab_size
        ]
    return reduce(DataFrame.union, run_concurrently(*trials))


def load_pipeline(registry: ModelRegistry, version: int | None = None) -> PipelineModel:
    """Load a registered pipeline, the latest by default. It adds `prediction` to rows with a raw `text` column."""
    return PipelineModel.load(f"{registry.folder(MODEL_NAME, version)}/pipeline")


def select_budget_model(
    texts: DataFrame,
    registry: ModelRegistry,
    settings: Sequence[Setting] = PARAM_GRID,
    parts: int = CV_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate the settings on the train split, refit and register the best, and score all usable rows.

    Returns (text_id, label, fold, part_no, trial_predictions, chosen, predicted). `fold` is the train/test
    split and `part_no` is the cross-validation fold, out of `parts`. `chosen` is the 1-based index of the best
    setting, with ties going to the earlier one. Test rows have null `part_no` and `trial_predictions` and do
    not affect training or selection.
    """
    if parts < 2 or not settings:
        raise ValueError("Cross-validation needs at least two parts and one setting.")
    split_df = materialize(split_texts(texts.select("text_id", "text", "label"), seed))
    train_df = split_df.filter("fold = 'train'")
    folds_df = materialize(assign_stratified_folds(train_df, parts, seed))
    fold_predictions = run_concurrently(
        *(
            partial(_predict_held_out_fold, folds_df, fold_idx + 1, settings)
            for fold_idx in range(parts)
        )
    )
    ordered_predictions = F.sort_array(
        F.collect_list(F.struct("setting_no", "predicted"))
    )["predicted"]
    cv_predictions = (
        reduce(DataFrame.union, fold_predictions)
        .groupBy("text_id")
        .agg(ordered_predictions.alias("trial_predictions"))
    )
    cv_predictions = materialize(
        cv_predictions.join(folds_df.select("text_id", "label", "part_no"), "text_id")
    )

    correct_flags = (
        F.col("trial_predictions")[i] == F.col("label") for i in range(len(settings))
    )
    accuracies = cv_predictions.agg(
        *(F.avg(is_correct.cast("int")) for is_correct in correct_flags)
    ).first()
    best_idx = max(range(len(settings)), key=lambda i: accuracies[i] or 0)
    best_model = fit_pipeline(train_df, settings[best_idx])

    def compute_metrics(folder: str) -> dict[str, float | None]:
        test_predictions = PipelineModel.load(f"{folder}/pipeline").transform(
            split_df.filter("fold = 'test'")
        )
        accuracy = test_predictions.agg(
            F.avg((F.col("prediction") == F.col("label")).cast("int"))
        ).first()[0]
        cv_metrics = {
            f"cv_accuracy_{i}": value for i, value in enumerate(accuracies, 1)
        }
        return cv_metrics | {"test_accuracy": accuracy}

    params = {
        f"{name}_{i}": value
        for i, setting in enumerate(settings, 1)
        for name, value in setting._asdict().items()
    }
    params |= dict(parts=parts, chosen=best_idx + 1, random_state=seed)
    version = registry.register(
        MODEL_NAME,
        lambda _, folder: best_model.save(f"{folder}/pipeline"),
        params,
        compute_metrics,
    )
    predictions = (
        load_pipeline(registry, version)
        .transform(split_df)
        .select("text_id", "label", "fold", _prediction_column())
    )
    return predictions.join(cv_predictions.drop("label"), "text_id", "left").select(
        "text_id",
        "label",
        "fold",
        "part_no",
        "trial_predictions",
        F.lit(best_idx + 1).alias("chosen"),
        "predicted",
    )
