"""Trip type classification from query text and the user's prior activity.

Labels come from user survey responses. If none are supplied, searches that state their trip type
("for our anniversary") serve as weak labels. Class weights are balanced so that rare and common types
contribute equally. Searches with neither word nor history features get no prediction.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.literals import nested_literal
from staylens.functions.text import find_all, normalize_match_key
from staylens.operators.evaluation.classification import (
    classification_report,
    report_to_metrics,
)
from staylens.operators.personalization.history import (
    engagement_events,
    to_user_events,
    aggregate_prior_events,
)
from staylens.operators.understanding.classifier import TextClassifier
from staylens.operators.understanding.cleaning import normalize_searches
from staylens.operators.understanding.tfidf import term_counts
from staylens.plans.scratch import materialize
from staylens.plans.splits import fifth, fold, held_out
from staylens.sources.registry import ModelRegistry
from staylens.vocabulary import SEED, TRIP_TYPE_PATTERNS, TRIP_TYPES

MODEL_NAME = "trip-kind"
# Feature hashing keeps the model size fixed without truncating the vocabulary.
WORD_BUCKETS = 1 << 14
L1_RATIO = 0.5
REG_PARAM = 0.01
# Counts of prior events: labelled trips per type, searches stating each type, clicks and bookings.
HISTORY_FEATURES = (
    *(
        f"{source}_{trip_type}"
        for source in ("known", "stated")
        for trip_type in TRIP_TYPES
    ),
    "clicks",
    "bookings",
)
# Each count is encoded as one synthetic token per threshold it reaches.
HISTORY_THRESHOLDS = (1, 2, 4, 16)
# Minimum confidence for a prediction to be reported as `trip_kind`.
MIN_CONFIDENCE = 0.3


def stated_kind(text: Column) -> Column:
    """Return the `TRIP_TYPES` index of the type the text mentions, or null unless exactly one matches."""
    matches = F.array(
        *(
            text.rlike(rf"\b(?:{'|'.join(patterns)})\b")
            for patterns in TRIP_TYPE_PATTERNS.values()
        )
    )
    is_unambiguous = F.size(F.array_remove(matches, False)) == 1
    return F.when(is_unambiguous, F.array_position(matches, True) - 1).cast("int")


def _extract_labels(trip_labels: DataFrame) -> DataFrame:
    """Return (search_id, label) from each search's latest response with a valid trip type, ignoring case."""
    label_index = (
        F.array_position(
            nested_literal(TRIP_TYPES, "array<string>"),
            normalize_match_key("trip_kind"),
        ).cast("int")
        - 1
    )
    valid_labels = trip_labels.withColumn("label", label_index).filter("label >= 0")
    return valid_labels.groupBy("search_id").agg(
        F.max_by("label", "label_id").alias("label")
    )


def _feature_terms() -> Column:
    """Return the hashed query words plus a synthetic token for each history threshold reached."""
    words = find_all("normalized", "[a-z]{3,}")
    hashed_words = F.transform(
        words, lambda word: F.pmod(F.xxhash64(word), F.lit(WORD_BUCKETS)).cast("string")
    )
    history_tokens = (
        F.when(F.col(name) >= threshold, f"{name}:{threshold}")
        for name in HISTORY_FEATURES
        for threshold in HISTORY_THRESHOLDS
    )
    return F.concat(
        F.coalesce(hashed_words, F.array()), F.array_compact(F.array(*history_tokens))
    )


def _build_examples(
    search_log: DataFrame,
    impressions: DataFrame,
    trip_labels: DataFrame | None,
    seed: int,
) -> DataFrame:
    """Return (search_id, user_id, stated, label, fold, terms) for every search."""
    searches = normalize_searches(search_log, "user_id", "searched_at")
    searches = searches.withColumn("stated", stated_kind(F.col("normalized")))
    if trip_labels is None:
        searches = materialize(searches.withColumn("label", F.col("stated")))
    else:
        searches = materialize(
            searches.join(_extract_labels(trip_labels), "search_id", "left")
        )
    is_test = held_out(
        searches.filter("label IS NOT NULL"), ["search_id"], fifth, "label", seed
    )
    searches = searches.withColumn(
        "fold", F.when(F.col("label").isNotNull(), fold(is_test, "test"))
    )

    label_sources = {
        "known": F.when(F.col("fold") == "train", F.col("label")),
        "stated": F.col("stated"),
    }
    indicator_cols = {
        f"{source}_{trip_type}": (label == index).cast("long")
        for source, label in label_sources.items()
        for index, trip_type in enumerate(TRIP_TYPES)
    }
    searches_with_type = searches.filter("fold = 'train' OR stated IS NOT NULL")
    trip_events = to_user_events(
        searches_with_type, "search_id", F.unix_micros("searched_at"), **indicator_cols
    )
    history = aggregate_prior_events(
        searches,
        [trip_events, engagement_events(impressions)],
        dict.fromkeys(HISTORY_FEATURES, F.sum),
    )
    examples = searches.join(history.drop("user_id"), "search_id", "left")
    return examples.select(
        "search_id",
        "user_id",
        "stated",
        "label",
        "fold",
        _feature_terms().alias("terms"),
    )


def train_trip_kind_classifier(
    search_log: DataFrame,
    impressions: DataFrame,
    registry: ModelRegistry,
    trip_labels: DataFrame | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Train and register the model, and return each search's stated, labelled and predicted trip type.

    `trip_kind` is the prediction if it reaches `MIN_CONFIDENCE`, else null. `fold` is null for searches
    without a label. The run's metrics compare the model with a majority-class baseline.
    """
    examples = materialize(_build_examples(search_log, impressions, trip_labels, seed))
    examples = examples.withColumn("has_evidence", F.size("terms") > 0)
    passthrough_cols = ("user_id", "stated", "label", "fold", "has_evidence")
    term_frequencies = materialize(
        term_counts(examples, "search_id", F.col("terms"), *passthrough_cols)
    )
    class_counts = dict(
        examples.filter("fold = 'train'").groupBy("label").count().collect()
    )
    train_size = sum(class_counts.values())
    num_features = WORD_BUCKETS + len(HISTORY_FEATURES) * len(HISTORY_THRESHOLDS)
    class_weights = [
        (
            train_size / len(class_counts) / class_counts[label]
            if label in class_counts
            else 0
        )
        for label in range(len(TRIP_TYPES))
    ]
    train_df = term_frequencies.filter("fold = 'train'")
    model = TextClassifier.fit(
        train_df,
        "search_id",
        len(TRIP_TYPES),
        train_size,
        num_features,
        L1_RATIO,
        REG_PARAM,
        class_weights,
    )
    predictions = materialize(model.predict(term_frequencies))

    report = classification_report(
        predictions.filter("fold = 'test'"), TRIP_TYPES, "kind"
    )
    metrics = report_to_metrics(report)
    supports = [metrics[f"support_{trip_type}"] for trip_type in TRIP_TYPES]
    metrics["accuracy_of_commonest"] = max(supports) / max(sum(supports), 1)
    params = dict(
        word_buckets=WORD_BUCKETS,
        penalty=REG_PARAM,
        train_samples=train_size,
        seed=seed,
    )
    registry.register(MODEL_NAME, model.save, params, metrics)

    class_names = nested_literal(TRIP_TYPES, "array<string>")
    predicted = F.when(F.col("has_evidence"), F.get(class_names, "predicted"))
    return predictions.select(
        "search_id",
        "user_id",
        F.when(F.col("confidence") >= MIN_CONFIDENCE, predicted).alias("trip_kind"),
        F.get(class_names, "stated").alias("stated_kind"),
        F.get(class_names, "label").alias("labelled_kind"),
        predicted.alias("predicted_kind"),
        F.when(F.col("has_evidence"), F.col("confidence")).alias("confidence"),
        "fold",
    )
