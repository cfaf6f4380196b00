"""Parsing of JSON responses from the date service that annotates each search."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.literals import null_to_empty_array
from staylens.functions.text import extract_first_as
from staylens.vocabulary import COARSE_GRAINS

BOUND_SCHEMA = "struct<value:string, grain:string>"
VALUE_SCHEMA = f"struct<type:string, value:string, grain:string, from:{BOUND_SCHEMA}, to:{BOUND_SCHEMA}>"
REPLY_SCHEMA = f"array<struct<dim:string, value:{VALUE_SCHEMA}>>"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_MARKER = "end of reply"


def date_entities(response: Column | str) -> Column:
    """Parse a response into entities; empty if it is null, malformed or not a JSON array of objects.

    Spark's JSON parser stops after the first value and ignores syntax errors inside a field. To catch
    both cases, append a sentinel that the parser must reach and validate the syntax separately.
    """
    json_with_sentinel = F.concat(
        F.lit("["), response, F.lit(f', [{{"dim": "{END_MARKER}"}}]]')
    )

    def is_valid(parsed: Column) -> Column:
        has_sentinel = F.get(F.get(parsed, 1), 0)["dim"] == END_MARKER
        all_objects = F.forall(F.get(parsed, 0), lambda entity: entity.isNotNull())
        return has_sentinel & all_objects & F.json_array_length(response).isNotNull()

    validated = F.filter(
        F.array(
            F.from_json(
                json_with_sentinel, f"array<{REPLY_SCHEMA}>", STRICT_JSON_OPTIONS
            )
        ),
        is_valid,
    )
    return null_to_empty_array(F.get(F.get(validated, 0), 0))


def extract_stay_interval(entities: Column | str) -> Column:
    """Return the value of the first time interval entity with both bounds, or null if there is none."""

    def is_bounded_interval(entity: Column) -> Column:
        value = entity["value"]
        has_bounds = (value["from"]["value"] != "") & (value["to"]["value"] != "")
        return (entity["dim"] == "time") & (value["type"] == "interval") & has_bounds

    return F.get(F.filter(entities, is_bounded_interval), 0)["value"]


def extract_stay_date(interval: Column, bound: str) -> Column:
    """Return the local date of an interval's 'from' or 'to' bound, or null if the date is invalid."""
    return extract_first_as(
        interval[bound]["value"], r"\A(?!0000)(\d{4}-\d\d-\d\d)", "date"
    )


def grain_score(entities: Column | str) -> Column:
    """Score date flexibility: +1 per coarse-grained time entity, -1 per fine-grained one, +1 if there are none."""

    def score_entity(entity: Column) -> Column:
        value = entity["value"]
        grains = (value["grain"], value["from"]["grain"], value["to"]["grain"])
        is_coarse = F.arrays_overlap(F.array(*grains), F.lit(list(COARSE_GRAINS)))
        return (
            F.when(is_coarse, 1).when(F.coalesce(*grains).isNotNull(), -1).otherwise(0)
        )

    time_entities = F.filter(entities, lambda entity: entity["dim"] == "time")
    total_score = F.aggregate(
        time_entities, F.lit(0), lambda acc, entity: acc + score_entity(entity)
    )
    return F.when(F.size(time_entities) == 0, 1).otherwise(total_score)
