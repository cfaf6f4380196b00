"""Team-draft interleaving (Radlinski, Kurup and Joachims, 2008) as a single column expression."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.chance import random_int_below
from staylens.operators.evaluation.offline import (
    BASELINE,
    CANDIDATE,
    CUTOFF,
    PAIR,
    first_places,
    listed_hotels,
)
from staylens.plans.ordering import explode_ranked
from staylens.plans.sizing import repartition_if_small
from staylens.vocabulary import SEED

TEAMS = (BASELINE, CANDIDATE)


def _team_draft(length: int, seed: int) -> Column:
    """Build the ordered array of (hotel_id, team) picks from the two teams' rankings."""

    def pick_next(picks: Column, rank: Column) -> Column:
        baseline_next, candidate_next = (
            F.get(F.array_except(team, picks["hotel_id"]), 0) for team in TEAMS
        )
        baseline_lead = F.size(picks) - 2 * F.size(
            F.array_remove(picks["team"], BASELINE)
        )
        is_baseline_turn = (baseline_lead < 0) | (
            (baseline_lead == 0)
            & (random_int_below(2, "coin", seed, "search_id", rank) == 0)
        )
        use_baseline = candidate_next.isNull() | (
            is_baseline_turn & baseline_next.isNotNull()
        )
        pick = F.struct(
            F.when(use_baseline, baseline_next)
            .otherwise(candidate_next)
            .alias("hotel_id"),
            F.when(use_baseline, BASELINE).otherwise(CANDIDATE).alias("team"),
        )
        return F.concat(picks, F.array(pick))

    ranks = F.sequence(F.lit(1), F.least(F.lit(length), F.size(F.array_union(*TEAMS))))
    initial_picks = F.array().cast("array<struct<hotel_id:bigint, team:string>>")
    return F.aggregate(ranks, initial_picks, pick_next)


def interleave(
    runs: DataFrame, grades: DataFrame, length: int = CUTOFF, seed: int = SEED
) -> DataFrame:
    """Interleave the rankings for each search with results from both rankers, and credit relevant picks.

    Fewer than `length` hotels precede any pick, so only the top `length` of each ranking are needed.
    """
    top_k = first_places(
        listed_hotels(runs.filter(F.col("ranker").isin(*TEAMS))), length
    )

    def collect_ranking(team: str) -> Column:
        entries = F.collect_list(
            F.when(F.col("ranker") == team, F.struct("place", "hotel_id"))
        )
        return F.sort_array(entries)["hotel_id"].alias(team)

    rankings = (
        top_k.groupBy("search_id")
        .agg(*map(collect_ranking, TEAMS))
        .filter(F.least(*map(F.size, TEAMS)) > 0)
    )
    interleaved = repartition_if_small(rankings).select(
        "search_id", _team_draft(length, seed).alias("picks")
    )
    graded = explode_ranked(interleaved, "picks").join(
        grades.filter("grade > 0"), PAIR, "left"
    )
    credit = F.col("grade").isNotNull().cast("int").alias("credit")
    return graded.select("search_id", "place", "hotel_id", "team", credit)


def count_wins(interleaved: DataFrame) -> DataFrame:
    """Return one row with the number of searches each ranker won on total credit, and the number of ties."""
    signed_credit = F.when(F.col("team") == CANDIDATE, F.col("credit")).otherwise(
        -F.col("credit")
    )
    return (
        interleaved.groupBy("search_id")
        .agg(F.sum(signed_credit).alias("lead"))
        .agg(
            F.count_if(F.col("lead") < 0).alias("baseline_wins"),
            F.count_if(F.col("lead") > 0).alias("candidate_wins"),
            F.count_if(F.col("lead") == 0).alias("ties"),
        )
    )
