"""UTC date and time arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def periods_since_epoch(instant: Column | str, period_micros: int) -> Column:
    """Return the number of periods from the Unix epoch to the timestamp, rounded down."""
    epoch_micros = F.unix_micros(instant)
    return F.call_function(
        "div",
        epoch_micros - F.pmod(epoch_micros, F.lit(period_micros)),
        F.lit(period_micros),
    )


def truncate_to_utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(
        periods_since_epoch(instant, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        periods_since_epoch(instant, MICROS_PER_DAY).cast("int")
    )
