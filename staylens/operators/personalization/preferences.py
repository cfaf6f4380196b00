"""Hotel recommendations from a mixture model of user city affinity and hotel popularity.

A user's next click is drawn from a scope: one of the cities they have viewed, weighted by their
interest, or the global scope. Within a scope, hotels are weighted by click count. All users therefore
rank a scope's hotels identically, so the top k of each scope, extended by the number of hotels the
user already clicked there, contains their exact top k. This avoids a user-by-catalog cross join.
"""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.literals import null_to_zero
from staylens.functions.text import normalize_match_key, null_to_empty_string
from staylens.functions.times import MICROS_PER_DAY
from staylens.operators.catalog.records import current_records
from staylens.operators.search.rules import GLOBAL_SCOPE
from staylens.plans.joins import lookup_join
from staylens.plans.ordering import with_global_row_number, top_per_group, repeat_rows
from staylens.plans.scratch import materialize
from staylens.sources.logs import distinct_impressions
from staylens.sources.registry import ModelRegistry
from staylens.sources.tables import write_table

MODEL_NAME = "traveller-preferences"
RECOMMENDATION_COUNT = 10
HOLDOUT_DAYS = 14
# Interest is measured in clicks. An impression counts as a fraction of a click, and every user
# starts with a prior interest in the global scope.
VIEW_INTEREST = 0.15
PRIOR_INTEREST = 5.0

INTERACTION_KEYS = ["user_id", "hotel_id"]


def _aggregate_interactions(impressions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return (user_id, hotel_id, views, clicks, liked, city), treating all anonymous visitors as one user."""
    deduplicated = distinct_impressions(
        impressions.filter("hotel_id IS NOT NULL"), *INTERACTION_KEYS, "clicked"
    )
    interactions = deduplicated.groupBy(*INTERACTION_KEYS).agg(
        F.count("*").alias("views"), F.count_if("clicked").alias("clicks")
    )
    interactions = interactions.withColumn(
        "liked", F.col("user_id").isNotNull() & (F.col("clicks") > 0)
    )
    return lookup_join(
        interactions,
        current_records(catalog, normalize_match_key("city_name").alias("city")),
        "hotel_id",
        "left",
    )


def _compute_user_preferences(
    scoped_interactions: DataFrame, hotels: DataFrame
) -> DataFrame:
    scope_stats = hotels.groupBy("scope").agg(
        F.min("position").alias("start"),
        F.count("*").alias("size"),
        F.sum("clicks").alias("total"),
    )
    interests = (
        scoped_interactions.filter("user_id IS NOT NULL")
        .groupBy("user_id", "scope")
        .agg(
            (F.sum("clicks") + VIEW_INTEREST * F.sum("views")).alias("interest"),
            F.count_if("liked").alias("known"),
        )
    )
    interests = materialize(interests)
    is_global = F.col("scope") == GLOBAL_SCOPE
    users = interests.filter(is_global & (F.col("known") > 0))
    users = users.select(
        "user_id", (F.col("interest") + PRIOR_INTEREST).alias("overall")
    )
    prior_rate = PRIOR_INTEREST / scope_stats.filter(is_global).select("total").scalar()
    city_rate = null_to_zero(F.when(~is_global, F.col("interest") / F.col("total")))
    return lookup_join(
        lookup_join(interests, users, "user_id"), scope_stats, "scope"
    ).select(
        "user_id",
        "scope",
        ((prior_rate + city_rate) / F.col("overall")).alias("rate"),
        "start",
        "size",
        "known",
    )


@dataclass(frozen=True)
class Preferences:
    """A fitted preference model, stored as three tables.

    `hotels` (position, hotel_id, clicks) is ordered by scope, then by clicks descending.
    `tastes` has one row per user and scope: `rate` converts a hotel's click count to a score, `start`
    and `size` locate the scope in `hotels`, and `known` counts the hotels the user clicked in it.
    `clicked` holds the (user_id, hotel_id) pairs to exclude from recommendations.
    """

    hotels: DataFrame
    tastes: DataFrame
    clicked: DataFrame

    @classmethod
    def fit(cls, impressions: DataFrame, catalog: DataFrame) -> "Preferences":
        interactions = materialize(_aggregate_interactions(impressions, catalog))
        scopes = F.array_distinct(
            F.array(null_to_empty_string("city"), F.lit(GLOBAL_SCOPE))
        )
        scoped_interactions = interactions.withColumn("scope", F.explode(scopes))
        popularity = scoped_interactions.groupBy("scope", "hotel_id").agg(
            F.sum("clicks").alias("clicks"), F.max("liked").alias("liked")
        )
        hotels = with_global_row_number(
            popularity.filter("liked"),
            ["scope", F.desc("clicks"), "hotel_id"],
            "position",
        )
        return cls(
            hotels.select("position", "hotel_id", "clicks"),
            materialize(_compute_user_preferences(scoped_interactions, hotels)),
            interactions.filter("liked").select(*INTERACTION_KEYS),
        )

    def recommend(self, k: int = RECOMMENDATION_COUNT) -> DataFrame:
        """Return each user's top `k` unclicked hotels as (user_id, place, hotel_id, score)."""
        candidates = repeat_rows(
            self.tastes, F.least("size", F.col("known") + k), "step"
        )
        candidates = candidates.select(
            "user_id", "rate", (F.col("start") + F.col("step")).alias("position")
        )
        # A hotel can appear in both the global and city scopes; the higher city score is the complete one.
        scored = (
            lookup_join(candidates, self.hotels, "position")
            .groupBy(*INTERACTION_KEYS)
            .agg(F.max(F.col("rate") * F.col("clicks")).alias("score"))
        )
        unclicked = scored.join(self.clicked, INTERACTION_KEYS, "left_anti")
        top_k = top_per_group(unclicked, ["user_id"], [F.desc("score"), "hotel_id"], k)
        return top_k.select("user_id", "place", "hotel_id", "score")

    def save(self, spark: SparkSession, model_dir: str) -> None:
        for name, table in vars(self).items():
            write_table(table, f"{model_dir}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Preferences":
        return cls(
            *(spark.read.parquet(f"{model_dir}/{field.name}") for field in fields(cls))
        )


def hit_rate(recommendations: DataFrame, impressions: DataFrame) -> float | None:
    """Return the fraction of users with recommendations who clicked at least one of them."""
    clicks = (
        impressions.filter("clicked")
        .select(*INTERACTION_KEYS, F.lit(1).alias("hit"))
        .distinct()
    )
    by_user = recommendations.join(clicks, INTERACTION_KEYS, "left").groupBy("user_id")
    return (
        by_user.agg(null_to_zero(F.max("hit")).alias("hit"))
        .agg(F.avg("hit"))
        .first()[0]
    )


def train_preferences(
    impressions: DataFrame,
    catalog: DataFrame,
    registry: ModelRegistry,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Train and register the model, measuring hit rate on the last `holdout_days`; return recommendations."""
    cutoff_micros = (
        impressions.agg(F.max(F.unix_micros("shown_at"))).first()[0] or 0
    ) - holdout_days * MICROS_PER_DAY
    is_train = F.col("shown_at") < F.timestamp_micros(F.lit(cutoff_micros))
    model = Preferences.fit(impressions.filter(is_train), catalog)
    recommendations = materialize(model.recommend())
    params = dict(
        view_interest=VIEW_INTEREST,
        prior_interest=PRIOR_INTEREST,
        held_out_days=holdout_days,
    )
    metrics = {"hit_rate": hit_rate(recommendations, impressions.filter(~is_train))}
    registry.register(MODEL_NAME, model.save, params, metrics)
    return recommendations
