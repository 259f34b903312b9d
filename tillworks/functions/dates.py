"""Calendar arithmetic on timestamps without a time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, so daylight saving
can shift their results. These functions avoid that conversion.
"""

from collections.abc import Collection
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    substring,
    trunc,
)

from tillworks.functions.columns import ColumnOrName, to_column


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Return a timestamp literal without a time zone."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    return to_column(timestamp).cast("date")


def week_of(timestamp: ColumnOrName) -> Column:
    """Return the Monday that starts the week."""
    return trunc(truncate_to_day(timestamp), "week")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than a formatted string."""
    return trunc(truncate_to_day(timestamp), "month")


def month_label(timestamp: ColumnOrName) -> Column:
    """Format the month as ``yyyy-MM``."""
    return substring(truncate_to_day(timestamp).cast("string"), 1, 7)


def hour_of(timestamp: ColumnOrName) -> Column:
    """Truncate the timestamp to the hour."""
    return truncate_to_day(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed 24-hour days, floored even when negative. ``datediff`` would count date boundaries instead."""
    seconds = (
        (to_column(end) - to_column(start))
        .cast("interval second")
        .cast("decimal(20,6)")
    )
    return floor(floor(seconds).cast("bigint") / 86400)


def is_in_dates(date_expr: str, days: Collection[date]) -> Column:
    """Check whether a SQL expression is in ``days``. Using one SQL string builds thousands of literals in one call."""
    return (
        expr(f"{date_expr} IN ({', '.join(f"DATE '{day}'" for day in sorted(days))})")
        if days
        else lit(False)
    )


def covering_date_ranges(
    days: Collection[date], max_ranges: int
) -> list[tuple[date, date]]:
    """Return up to ``max_ranges`` inclusive (start, end) ranges covering ``days``, split at the largest gaps."""
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(sorted(days))
        if (next_day - prev_day).days > 1
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    bounds = (
        [min(days), *(day for gap in largest_gaps for day in gap), max(days)]
        if days
        else []
    )
    return list(zip(bounds[::2], bounds[1::2]))
