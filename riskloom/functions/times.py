"""Time parsing and bucketing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_TEXT = r"^[0-9]+(\.[0-9]*)?$"
_ISO_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$"


def epoch_seconds_to_ts(seconds: Column | str) -> Column:
    """Epoch seconds held as a double to an instant, rounded to the microsecond."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_micros(F.round(s * F.lit(1000000.0)).try_cast("long"))


def epoch_text_to_ts(text: Column) -> Column:
    """Decimal epoch text to an instant, rounded half up to the microsecond; NULL if no instant is that late."""
    micros = F.try_multiply(text.try_cast("decimal(38,6)"), F.lit(1000000))
    return F.timestamp_micros(micros.try_cast("long"))


def iso_text_to_ts(text: Column) -> Column:
    """ISO-8601 date-time text to an instant; a missing offset reads as UTC, and a time without a date is NULL."""
    has_offset = text.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})$")
    with_zone = F.when(has_offset, F.regexp_replace(text, "Z$", "+00:00")).otherwise(F.concat(text, F.lit("+00:00")))
    return F.when(text.rlike(_ISO_TEXT), F.try_to_timestamp(with_zone))


def parse_event_time(raw: Column) -> tuple[Column, Column]:
    """Text time to (instant, format): epoch seconds first, then ISO text, else NULL."""
    x = F.trim(raw)
    is_epoch = x.rlike(_EPOCH_TEXT)
    is_iso = x.rlike(_ISO_TEXT)
    iso_ts = iso_text_to_ts(x)
    epoch_ts = epoch_text_to_ts(x)
    ts = F.when(is_epoch, epoch_ts).when(is_iso, iso_ts)
    fmt = F.when(is_epoch & epoch_ts.isNotNull(), "epoch").when(is_iso & iso_ts.isNotNull(), "iso")
    return ts, fmt


def floor_minutes(ts: Column | str, minutes: int = 1) -> Column:
    """Floor an instant to a multiple of ``minutes`` since the epoch, in UTC."""
    t = F.col(ts) if isinstance(ts, str) else ts
    step = minutes * 60 * 1000000
    return F.timestamp_micros(F.floor(F.unix_micros(t) / step).cast("long") * step)
