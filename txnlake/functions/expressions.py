"""Scalar rules of the data model, each a native Column expression.

Parsers are lenient: bad text becomes NULL and the row stays. Nothing is
trimmed or re-cased, so codes keep their exact spelling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlake.schema import NULL_TOKENS, REFUND_TRUE_TOKENS, STATUS_APPROVED, STATUS_DECLINED

# Accepted event-time text: date, a space or 'T', time to the second, optional fraction.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"

# Accepted amount text: a plain signed decimal, no exponent, separators or spaces.
AMOUNT_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def null_tokens(c: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The field, or NULL when its whole text is one of the NULL tokens."""
    return F.when(~c.isin(*tokens), c)


def parse_timestamp(c: Column) -> Column:
    """Event time from text; impossible dates and any other form give NULL."""
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def parse_amount(c: Column) -> Column:
    """Amount rounded half away from zero to cents; NULL if unreadable or too large."""
    return F.when(c.rlike(AMOUNT_TEXT), c.try_cast("decimal(12,2)"))


def parse_refund_flag(c: Column) -> Column:
    """True only for the refund spellings (any case); NULL and all else are false."""
    return F.coalesce(F.lower(c).isin(*REFUND_TRUE_TOKENS), F.lit(False))


def net_amount(amount: Column, is_refund: Column) -> Column:
    """Minus the magnitude for a refund, whatever its stored sign; else the amount."""
    return F.when(is_refund, -F.abs(amount)).otherwise(amount)


def status_flag(status: Column, value: str) -> Column:
    """1 when the status is exactly ``value``, else 0 (NULL included)."""
    return F.when(status == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def is_approved(status: Column) -> Column:
    return status_flag(status, STATUS_APPROVED)


def is_declined(status: Column) -> Column:
    return status_flag(status, STATUS_DECLINED)


def minute_of(ts: Column) -> Column:
    """Zoneless event time cut to the minute (UTC session)."""
    return F.date_trunc("minute", ts).cast("timestamp_ntz")


def hour_of(ts: Column) -> Column:
    """Zoneless event time cut to the hour (UTC session)."""
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def ingest_minute(ts: Column) -> Column:
    """Load time cut to the UTC minute, kept as an instant."""
    return F.date_trunc("minute", ts)


def ingest_hour(ts: Column) -> Column:
    """Load time cut to the UTC hour, kept as an instant."""
    return F.date_trunc("hour", ts)


def local_wall_time(ts: Column, zone: str) -> Column:
    """An instant as wall-clock time in ``zone``, honouring daylight saving."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts.cast("timestamp_ntz"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """A double ratio; 0.0 when the denominator is 0."""
    return F.when(denominator == 0, F.lit(0.0)).otherwise(numerator.cast("double") / denominator.cast("double"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, microsecond exact."""
    return (F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))) / F.lit(1_000_000.0)
