"""The injectable query clock.

Every clock-dependent query takes ``as_of``: an instant given as a UTC
``'YYYY-MM-DD HH:MM:SS[.ffffff]'`` string or a ``datetime``. ``None`` means the
session clock (``current_timestamp()``), which Catalyst folds to a literal so
time filters still reach the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

Instant = str | datetime | None


def to_utc_datetime(value: Instant) -> datetime | None:
    """Parse an instant into an aware UTC datetime; ``None`` stays ``None``."""
    if value is None:
        return None
    if isinstance(value, datetime):
        if value.tzinfo is None:
            return value.replace(tzinfo=timezone.utc)
        return value.astimezone(timezone.utc)
    text = str(value).strip().replace("T", " ").rstrip("Z")
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)
        except ValueError:
            continue
    raise ValueError(f"not an instant: {value!r}")


def _text(dt: datetime) -> str:
    return dt.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def instant(value: Instant, minutes: float = 0, hours: float = 0) -> Column:
    """``value`` shifted by minutes and hours, as a zoned timestamp (UTC)."""
    dt = to_utc_datetime(value)
    if dt is None:
        col = F.current_timestamp()
        if minutes or hours:
            col = col + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(minutes * 60 + hours * 3600)))
        return col
    return F.lit(_text(dt + timedelta(minutes=minutes, hours=hours))).cast("timestamp")


def wall(value: Instant, minutes: float = 0, hours: float = 0) -> Column:
    """The same instant as zoneless UTC wall-clock time (``timestamp_ntz``)."""
    dt = to_utc_datetime(value)
    if dt is None:
        return instant(None, minutes, hours).cast("timestamp_ntz")
    return F.lit(_text(dt + timedelta(minutes=minutes, hours=hours))).cast("timestamp_ntz")
