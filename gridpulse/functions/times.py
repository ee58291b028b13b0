"""Time conversions for epoch-millisecond intervals.

None of these depends on the session time zone: UTC instants are built from
epoch arithmetic and local calendar values go through TIMESTAMP_NTZ with an
explicit zone, so results are the same on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Europe/Rome"
HOUR_MS = 3_600_000
INTERVAL_MS = 600_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def interval_timestamp(ms) -> Column:
    """Epoch milliseconds as a timestamp instant (not read as seconds)."""
    return F.timestamp_millis(_col(ms))


def epoch_ms(ts) -> Column:
    """A timestamp instant as epoch milliseconds."""
    return F.unix_millis(_col(ts))


def utc_hour_start(ms) -> Column:
    """Start of the whole UTC hour containing the instant, as a timestamp."""
    m = _col(ms)
    return F.timestamp_millis(m - F.pmod(m, F.lit(HOUR_MS)))


def local_wall_clock(ms, zone: str = LOCAL_ZONE) -> Column:
    """Local wall-clock time (TIMESTAMP_NTZ) in ``zone`` of an epoch-ms instant."""
    utc_ntz = F.timestamp_add("MILLISECOND", _col(ms), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ntz)


def local_date(ms, zone: str = LOCAL_ZONE) -> Column:
    """Calendar date in ``zone`` of an epoch-ms instant."""
    return F.to_date(local_wall_clock(ms, zone))


def local_hour(ms, zone: str = LOCAL_ZONE) -> Column:
    """Hour of day, 0 to 23, in ``zone`` of an epoch-ms instant."""
    return F.hour(local_wall_clock(ms, zone))


def local_midnight_ms(day, zone: str = LOCAL_ZONE) -> Column:
    """Epoch milliseconds of the start of calendar ``day`` in ``zone``."""
    local = _col(day).cast("timestamp_ntz")
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), local)
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), utc)


def local_day_intervals(day, zone: str = LOCAL_ZONE) -> Column:
    """Ten-minute intervals in calendar ``day`` of ``zone``: 144, or 138 and
    150 on the days daylight saving time starts and ends."""
    d = _col(day)
    return ((local_midnight_ms(F.date_add(d, 1), zone) - local_midnight_ms(d, zone)) / F.lit(INTERVAL_MS)).cast("bigint")
