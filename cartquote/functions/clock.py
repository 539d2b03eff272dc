"""Arithmetic on timezone-naive timestamps (``TIMESTAMP_NTZ``).

``date_trunc`` and ``unix_timestamp`` convert through the session time zone, which shifts timestamps
that fall in a daylight saving gap. These expressions avoid that conversion.
"""

from datetime import datetime, timedelta

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def time_literal(moment: datetime) -> str:
    """Format a datetime's wall-clock time as a ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{moment.replace(tzinfo=None).isoformat(sep=' ')}'"


def slot_start(moment: str, minutes: int) -> str:
    """Floor ``moment`` to the start of its tumbling window, with windows aligned to midnight."""
    offset_minutes = (
        f"(hour({moment}) * 60 + minute({moment})) div {minutes} * {minutes}"
    )
    return f"(CAST(CAST({moment} AS DATE) AS TIMESTAMP_NTZ) + {offset_minutes} * INTERVAL 1 MINUTE)"


def month_start(moment: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc(CAST({moment} AS DATE), 'month')"


def interval_literal(duration: timedelta) -> str:
    """Format a duration as an ``INTERVAL`` literal."""
    return f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS"


def to_micros(moment: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return f"(({moment} - {_EPOCH}) div INTERVAL 1 MICROSECOND)"


def from_micros(micros: str) -> str:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_micros`."""
    return f"({_EPOCH} + {micros} * INTERVAL 1 MICROSECOND)"
