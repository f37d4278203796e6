"""Date parts and day differences for ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from tabfold.functions.numeric import clip

SECONDS_PER_DAY = 86_400


def epoch_seconds(timestamp: str) -> str:
    """Convert a timestamp to Unix epoch seconds as a double, so that it can be averaged."""
    return f"double(CAST({timestamp} - TIMESTAMP_NTZ'1970-01-01' AS decimal(18, 6)))"


def days_between(start_seconds: str, end_seconds: str) -> str:
    """Return the elapsed days, rounded down: 23 hours gives 0 and minus one hour gives -1.

    Half a microsecond is added to compensate for floating-point error in the epoch seconds.
    """
    return f"floor(({end_seconds} - {start_seconds} + 5e-7) / {SECONDS_PER_DAY})"


def days_until(seconds: str, target_date: date) -> str:
    """Return the days from epoch ``seconds`` to the start of ``target_date``, rounded down."""
    return days_between(
        seconds, str((target_date - date(1970, 1, 1)).days * SECONDS_PER_DAY)
    )


def days_until_holiday(seconds: str, holiday: date, horizon: int = 100) -> str:
    """Return the days until ``holiday``, capped at ``horizon``, or 0 on or after the holiday."""
    return f"int({clip(days_until(seconds, holiday), 0, horizon)})"


def calendar_parts(timestamp: str) -> dict[str, str]:
    """Return expressions for month, day, hour, ISO week, weekday (Monday is 0) and a weekend flag."""
    return {
        "month": f"month({timestamp})",
        "day": f"day({timestamp})",
        "hour": f"hour({timestamp})",
        "weekofyear": f"weekofyear({timestamp})",
        "weekday": f"weekday({timestamp})",
        "weekend": f"int(weekday({timestamp}) >= 5)",
    }
