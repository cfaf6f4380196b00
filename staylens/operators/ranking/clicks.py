"""A ranker trained on clicks with position bias correction.

Each impression is weighted by its slot's examination propensity. Gradient-boosted trees predict reward
per examination from the ranking features. Each hotel then gets an adjustment factor, the ratio of its
observed to expected reward, smoothed towards 1 for hotels with few impressions.
"""

from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.evaluation.offline import PAIR, best_grades, mean_ndcg
from staylens.operators.evaluation.position_bias import estimate_examination_propensity
from staylens.operators.ranking.boosted import (
    TARGET_UNIT,
    TREE_DEPTH,
    TREES,
    fit_trees,
    with_score,
)
from staylens.operators.ranking.features import hotel_side, search_side, with_signals
from staylens.plans.joins import lookup_join
from staylens.plans.scratch import materialize
from staylens.sources import files
from staylens.sources.logs import distinct_impressions
from staylens.sources.registry import ModelRegistry
from staylens.vocabulary import SEED

MODEL_NAME = "click-ranker"
# Added to observed and expected reward to shrink a hotel's factor towards 1. A click or booking is worth 1.
PRIOR_REWARD = 3.0
HOTEL_SCHEMA = "hotel_id bigint, train_shown bigint, factor double"


@dataclass(frozen=True)
class ClickRanker:
    """The GBT model (None without usable training data) and one `HOTEL_SCHEMA` row per hotel seen in training."""

    trees: GBTRegressionModel | None
    hotels: DataFrame

    @classmethod
    def fit(cls, impressions: DataFrame, seed: int = SEED) -> "ClickRanker":
        """Fit on materialized, deduplicated impressions with a `signals` column."""
        examinations = F.ceil(F.col("examination") / TARGET_UNIT).alias("looks")
        weighted_impressions = lookup_join(
            impressions,
            estimate_examination_propensity(impressions).select("slot", examinations),
            "slot",
        )
        impression_stats = materialize(
            weighted_impressions.groupBy("hotel_id", "signals").agg(
                F.count("*").alias("shown"),
                F.greatest(F.sum("looks"), F.lit(1)).alias("looks"),
                (F.count_if("clicked") + F.count_if("booked")).alias("reward"),
            )
        )
        weight = F.sum("looks") * TARGET_UNIT
        label = F.sum("reward") / weight
        train_df = impression_stats.groupBy("signals").agg(
            weight.alias("weight"), label.alias("label")
        )
        trees = fit_trees(train_df, seed)
        expected_reward = (
            F.sum(F.round(F.col("looks") * F.greatest("score", F.lit(0.0))))
            * TARGET_UNIT
        )
        factor = (F.sum("reward") + PRIOR_REWARD) / (expected_reward + PRIOR_REWARD)
        hotel_factors = (
            with_score(impression_stats, trees)
            .groupBy("hotel_id")
            .agg(F.sum("shown").alias("train_shown"), factor.alias("factor"))
        )
        return cls(trees, materialize(hotel_factors))

    def score(self, pairs: DataFrame) -> DataFrame:
        """Replace `signals` with the hotel's `train_shown` and `score`, the expected reward per examination."""
        scored = lookup_join(
            with_score(pairs, self.trees), self.hotels, "hotel_id", "left"
        )
        scored = scored.fillna({"train_shown": 0, "factor": 1.0})
        adjusted_score = F.greatest("score", F.lit(TARGET_UNIT)) * F.col("factor")
        return scored.select(
            *pairs.drop("signals").columns, "train_shown", adjusted_score.alias("score")
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        self.hotels.write.parquet(f"{model_dir}/hotels")
        if self.trees is not None:
            self.trees.save(f"{model_dir}/trees")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ClickRanker":
        trees = (
            GBTRegressionModel.load(f"{model_dir}/trees")
            if files.exists(spark, f"{model_dir}/trees")
            else None
        )
        return cls(
            trees, spark.read.schema(HOTEL_SCHEMA).parquet(f"{model_dir}/hotels")
        )


def train_click_ranker(
    impressions: DataFrame,
    judgments: DataFrame,
    search_log: DataFrame,
    catalog: DataFrame,
    registry: ModelRegistry,
    seed: int = SEED,
) -> DataFrame:
    """Train on impressions from unjudged searches, register the model, and score every judged pair."""
    grades = materialize(best_grades(judgments))
    hotel_impressions = impressions.filter("hotel_id IS NOT NULL")
    unjudged = lookup_join(
        hotel_impressions,
        grades.select("search_id").distinct(),
        "search_id",
        "left_anti",
    )
    train_impressions = distinct_impressions(
        unjudged, *PAIR, "slot", "clicked", "booked"
    )
    pairs = train_impressions.unionByName(grades, allowMissingColumns=True)
    pairs = materialize(
        with_signals(pairs, search_side(search_log), hotel_side(catalog))
    )

    model = ClickRanker.fit(pairs.filter("grade IS NULL"), seed)
    scored = materialize(
        model.score(
            pairs.filter("grade IS NOT NULL").select(*grades.columns, "signals")
        )
    )
    metrics = mean_ndcg(
        scored,
        grades,
        held_out_ndcg=F.col("score"),
        held_out_ndcg_by_id=-F.col("hotel_id"),
    )
    params = dict(trees=TREES, depth=TREE_DEPTH, prior_reward=PRIOR_REWARD, seed=seed)
    registry.register(MODEL_NAME, model.save, params, metrics)
    return scored
