"""Time periods derived from timestamps and from ``step``, a transaction's hour number."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def step_as_long(step_col: str = "step") -> Column:
    """Cast the step to a 64-bit integer to avoid arithmetic overflow."""
    return F.col(step_col).cast("long")


def day_no(step_col: str = "step") -> Column:
    """Return the step's day number: steps 1 to 24 are day 1, steps -23 to 0 are day 0."""
    return (
        (F.floor((step_as_long(step_col) - 1) / HOURS_PER_DAY) + 1)
        .cast("int")
        .alias("day_no")
    )


def hour_of_day(step_col: str = "step") -> Column:
    """Return the step's hour of day, from 0 to 23."""
    return (
        F.pmod(step_as_long(step_col) - 1, HOURS_PER_DAY)
        .cast("int")
        .alias("hour_of_day")
    )


def step_day(step_col: str = "step", num_buckets: int = 7) -> Column:
    """Return the step modulo ``num_buckets``, always non-negative. This is not a calendar day."""
    return F.pmod(F.col(step_col), num_buckets).cast("int").alias("step_day")


def seconds_between(start_col: Column | str, end_col: str) -> Column:
    """Return the exact seconds between TIMESTAMP_NTZ values, regardless of session time zone."""
    # timestampdiff would use the session time zone and shift timestamps that fall in a DST gap.
    start = F.col(start_col) if isinstance(start_col, str) else start_col
    return (F.col(end_col) - start).cast("decimal(18,6)")


def time_bucket(timestamp_col: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing the timestamp."""
    return F.floor(
        seconds_between(F.expr(_EPOCH), timestamp_col) / bucket_seconds
    ).cast("long")


def is_late() -> Column:
    """Return whether a message was sent more than an hour after its payment occurred."""
    return seconds_between("occurred_at", "sent_at") > SECONDS_PER_HOUR
