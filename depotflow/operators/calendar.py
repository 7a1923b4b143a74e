"""Retail calendar dimension and date range lookups."""

from datetime import date

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_EVENT = "None"

# Retail weeks start on Saturday, so these are Saturday and Sunday.
WEEKEND_WDAYS = (1, 2)


def build_calendar_dim(calendar: DataFrame) -> DataFrame:
    """Add ``event_name`` (never null) and the 0/1 flags ``is_event`` and ``is_weekend``."""
    event_name = F.coalesce("event_name_1", F.lit(NO_EVENT))
    return calendar.withColumns(
        {
            "event_name": event_name,
            "is_event": (event_name != NO_EVENT).cast("int"),
            "is_weekend": F.col("wday").isin(*WEEKEND_WDAYS).cast("int"),
        }
    )


def select_calendar_days(calendar: DataFrame, days: range) -> DataFrame:
    """Select rows labelled ``d_<n>`` for n in ``days``, adding their ``day_index`` in the range."""
    day_numbers = F.sequence(F.lit(days[0]), F.lit(days[-1]), F.lit(days.step))
    day_number = F.regexp_extract("d", r"\Ad_([1-9][0-9]*)\z", 1).try_cast("int")
    day_index = (F.array_position(day_numbers, day_number) - 1).cast("int")
    return calendar.withColumn("day_index", day_index).filter("day_index >= 0")


def get_dates_between(
    calendar: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Return calendar dates in ``[start, end]`` as ``demand_date``; empty if a bound is None."""
    in_range = F.col("date_id").between(F.lit(start), F.lit(end))
    return calendar.filter(in_range).select(F.col("date_id").alias("demand_date"))


def get_day_range(
    calendar: DataFrame, days: range, start: date | None, end: date | None
) -> range:
    """Return the slice of ``days`` that covers the dates in ``[start, end]``; it may be empty."""
    matching_days = select_calendar_days(calendar, days).filter(
        F.col("date_id").between(start, end)
    )
    min_index, max_index = matching_days.agg(
        F.min("day_index"), F.max("day_index")
    ).first()
    return days[:0] if min_index is None else days[min_index : max_index + 1]
