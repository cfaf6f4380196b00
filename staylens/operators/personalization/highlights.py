"""Extract highlights for each trip type from a hotel's own text fields.

The description, facilities and attractions are split into passages. A passage matches a trip type if it
contains a non-negated cue phrase for that type. Cues are weighted using the impression log: a cue scores
higher if the hotels that mention it get more clicks than expected for their positions on the page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import clean_description
from staylens.functions.literals import null_to_empty_array, null_to_zero
from staylens.functions.text import trim_whitespace
from staylens.operators.catalog.records import current_records
from staylens.operators.evaluation.position_bias import (
    compute_actual_and_expected_clicks,
)
from staylens.plans.joins import lookup_join
from staylens.plans.ordering import top_per_group
from staylens.plans.scratch import materialize
from staylens.plans.sizing import repartition_if_small
from staylens.vocabulary import TRIP_TYPE_PATTERNS

HIGHLIGHT_COUNT = 3
# Pseudo-count added to both actual and expected clicks, which shrinks a rarely shown cue's weight towards 1.
PRIOR_CLICKS = 50.0

MARKUP_PATTERN = r"<[^<>]*>"
SENTENCE_DELIMITER = rf"{MARKUP_PATTERN}| (?<=[.!?] )(?<!St\. )(?=\p{{Lu}})"
LIST_DELIMITER = rf"{MARKUP_PATTERN}|[,;|\n]"

CUE_PATTERNS = {
    trip_type: "|".join(cues) for trip_type, cues in TRIP_TYPE_PATTERNS.items()
}
ANY_CUE_PATTERN = rf"(?<!\w)(?:{'|'.join(CUE_PATTERNS.values())})\b"
# Negations that precede a cue, filler words allowed in between, and negations that follow a cue.
PRE_NEGATIONS = "no|not|non|never|without|except|unsuitable|cannot|[a-z]+n['’]t"
NEGATION_FILLERS = (
    "a|an|any|the|our|for|to|young|small|suitable|recommended|ideal|meant|intended|"
    "allow|accept|admit|accommodate|cater|have|offer|near|close"
)
POST_NEGATIONS = (
    "not|no longer|[a-z]+n['’]t|cannot|prohibited|forbidden|unavailable|closed"
)
CUE_SEQUENCE_PATTERN = (
    rf"{ANY_CUE_PATTERN}(?: (?:(?:or|and|nor) )?{ANY_CUE_PATTERN}){{0,3}}"
)
NEGATED_CUE_PATTERN = (
    rf"\b(?:{PRE_NEGATIONS})(?: (?:{NEGATION_FILLERS}|[a-z]+ n?or)){{0,4}}[ -]{CUE_SEQUENCE_PATTERN}"
    rf"|{CUE_SEQUENCE_PATTERN}(?: (?:is|are|under|and [a-z]+|[0-9]+)){{0,3}} (?:{POST_NEGATIONS})\b(?! far| only)"
)


def _extract_non_negated_cues(text: Column) -> Column:
    """Extract the cues in a text verbatim, excluding negated ones."""
    return F.array_remove(
        F.regexp_extract_all(
            text, F.lit(f"(?iu){NEGATED_CUE_PATTERN}|({ANY_CUE_PATTERN})"), 1
        ),
        "",
    )


def _to_passage_structs(passages: Column, source: str) -> Column:
    return F.transform(
        null_to_empty_array(passages),
        lambda passage: F.struct(
            F.lit(source).alias("source"), trim_whitespace(passage).alias("highlight")
        ),
    )


def extract_cue_passages(catalog: DataFrame) -> DataFrame:
    """Return (hotel_id, source, highlight, cue, trip_kind) for every cue in a hotel's current text fields.

    Facilities are often listed without delimiters, so for that field the cue phrase itself is the passage.
    """
    hotels = current_records(catalog, "description", "hotel_facilities", "attractions")
    passages = F.concat(
        _to_passage_structs(
            F.split(clean_description("description"), SENTENCE_DELIMITER), "description"
        ),
        _to_passage_structs(
            _extract_non_negated_cues(F.col("hotel_facilities")), "facilities"
        ),
        _to_passage_structs(F.split("attractions", LIST_DELIMITER), "attractions"),
    )
    cues = _extract_non_negated_cues(F.lower("highlight"))
    trip_types = (
        F.when(F.col("cue").rlike(f"^(?:{pattern})$"), trip_type)
        for trip_type, pattern in CUE_PATTERNS.items()
    )
    return (
        repartition_if_small(hotels)
        .select("hotel_id", F.inline(passages))
        .withColumn("cue", F.explode(F.array_distinct(cues)))
        .distinct()
        .withColumn("trip_kind", F.coalesce(*trip_types))
    )


def select_hotel_highlights(
    catalog: DataFrame, impressions: DataFrame, k: int = HIGHLIGHT_COUNT
) -> DataFrame:
    """Return the top `k` passages per hotel and trip type, ranked by the sum of their cue weights."""
    cue_passages = materialize(extract_cue_passages(catalog))
    mentions = cue_passages.select("hotel_id", "cue").distinct()
    cue_clicks = mentions.join(
        compute_actual_and_expected_clicks(impressions), "hotel_id", "left"
    )
    cue_weight = (null_to_zero(F.sum("clicks")) + PRIOR_CLICKS) / (
        null_to_zero(F.sum("expected")) + PRIOR_CLICKS
    )
    weighted_df = lookup_join(
        cue_passages, cue_clicks.groupBy("cue").agg(cue_weight.alias("appeal")), "cue"
    )
    scored_df = weighted_df.groupBy("hotel_id", "trip_kind", "highlight", "source").agg(
        F.round(F.sum("appeal"), 6).alias("score")
    )
    order_by = [F.desc("score"), "highlight", "source"]
    top_passages = top_per_group(scored_df, ["hotel_id", "trip_kind"], order_by, k)
    return top_passages.select(
        "hotel_id", "trip_kind", "place", "highlight", "source", "score"
    )
