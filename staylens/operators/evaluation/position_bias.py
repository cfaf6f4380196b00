"""The position-based click model (PBM), fitted by expectation-maximisation (EM).

Click probability is the slot's examination probability times the hotel's attractiveness. The log is
scanned once and aggregated to counts per hotel and slot. Only examination probabilities are shared
between tasks: each iteration recomputes a hotel's attractiveness from its own counts and the earlier
examination estimates, so no per-hotel state is written or shuffled between iterations.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.plans.arrays import summarize
from staylens.plans.joins import lookup_join
from staylens.plans.scratch import materialize
from staylens.sources.logs import distinct_impressions

EM_ITERATIONS = 20
INITIAL_PROBABILITY = 0.5
PRIOR_CLICKS = 5.0


def aggregate_slot_counts(impressions: DataFrame) -> DataFrame:
    """Return (hotel_id, slot, shown, clicks) over deduplicated impressions with a non-null hotel ID."""
    hotel_impressions = impressions.filter("hotel_id IS NOT NULL")
    deduplicated = distinct_impressions(
        hotel_impressions, "hotel_id", "slot", "clicked"
    )
    return deduplicated.groupBy("hotel_id", "slot").agg(
        F.count("*").alias("shown"), F.count_if("clicked").alias("clicks")
    )


def compute_actual_and_expected_clicks(impressions: DataFrame) -> DataFrame:
    """Return (hotel_id, clicks, expected), with expected clicks based on each slot's click-through rate."""
    slot_counts = materialize(aggregate_slot_counts(impressions))
    slot_ctr = slot_counts.groupBy("slot").agg(
        (F.sum("clicks") / F.sum("shown")).alias("rate")
    )
    return (
        lookup_join(slot_counts, slot_ctr, "slot")
        .groupBy("hotel_id")
        .agg(
            F.sum("clicks").alias("clicks"),
            F.sum(F.col("shown") * F.col("rate")).alias("expected"),
        )
    )


def compute_clicks_over_expected(
    impressions: DataFrame, prior: float = PRIOR_CLICKS
) -> DataFrame:
    """Add `appeal`, clicks over expected clicks (COEC). `prior` shrinks rarely shown hotels towards 1."""
    smoothed_coec = (F.col("clicks") + prior) / (F.col("expected") + prior)
    return compute_actual_and_expected_clicks(impressions).withColumn(
        "appeal", smoothed_coec
    )


def _aggregate_hotel_histories(impressions: DataFrame) -> DataFrame:
    """Materialise (slots, hotels): each distinct array of per-slot counts and the number of hotels sharing it."""
    slots = F.sort_array(F.collect_list(F.struct("slot", "shown", "clicks"))).alias(
        "slots"
    )
    hotels = aggregate_slot_counts(impressions).groupBy("hotel_id").agg(slots)
    return materialize(hotels.groupBy("slots").agg(F.count("*").alias("hotels")))


def _expected_examined_unclicked(
    slots: np.ndarray, history: list[np.ndarray], batch: pa.RecordBatch
):
    """E-step: compute the expected examined but unclicked impressions per slot under the latest estimates."""
    hotel_idx = batch["slots"].value_parent_indices().to_numpy()
    slot, shown, clicks = (
        field.to_numpy() for field in batch["slots"].flatten().flatten()
    )
    slot = np.searchsorted(slots, slot)
    unclicked = shown - clicks
    hotel_shown = np.bincount(hotel_idx, shown)
    hotel_clicks = np.bincount(hotel_idx, clicks)
    attractiveness = np.full(len(batch), INITIAL_PROBABILITY)
    for examination in history:
        p_exam = examination[slot]
        p_attr = attractiveness[hotel_idx]
        weight = unclicked / np.where(unclicked > 0, 1 - p_exam * p_attr, 1)
        attractiveness = (
            hotel_clicks + np.bincount(hotel_idx, weight * p_attr * (1 - p_exam))
        ) / hotel_shown
    return [
        np.bincount(
            slot,
            batch["hotels"].to_numpy()[hotel_idx] * weight * p_exam * (1 - p_attr),
            len(slots),
        )
    ]


def estimate_examination_propensity(
    impressions: DataFrame, iterations: int = EM_ITERATIONS
) -> DataFrame:
    """Estimate each slot's examination probability and its propensity relative to the top slot."""
    hotel_histories = _aggregate_hotel_histories(impressions)
    slot_totals = (
        hotel_histories.select(F.inline("slots"), "hotels")
        .groupBy("slot")
        .agg(
            F.sum(F.col("shown") * F.col("hotels")).alias("shown"),
            F.sum(F.col("clicks") * F.col("hotels")).alias("click_count"),
        )
    )
    slot_stats = slot_totals.toArrow().sort_by("slot")
    slots, shown, clicks = (column.to_numpy() for column in slot_stats.columns)
    history = [np.full(len(slots), INITIAL_PROBABILITY)]
    for _ in range(iterations if len(slots) else 0):
        (examined_unclicked,) = summarize(
            hotel_histories, partial(_expected_examined_unclicked, slots, history)
        )
        history.append((clicks + examined_unclicked) / shown)
    slot_stats = slot_stats.append_column("examination", pa.array(history[-1]))
    slot_stats = slot_stats.append_column(
        "propensity", pa.array(history[-1] / history[-1][:1])
    )
    return impressions.sparkSession.createDataFrame(slot_stats)
