"""Column-level functions: keys, stable random draws, time conversions and formats."""

from gridpulse.functions.draw import stable_draw, weighted_choice
from gridpulse.functions.keys import composite_key, key_part
from gridpulse.functions.times import (
    epoch_ms,
    interval_timestamp,
    local_wall_clock,
    local_date,
    local_hour,
    utc_hour_start,
)

__all__ = [
    "stable_draw",
    "weighted_choice",
    "composite_key",
    "key_part",
    "epoch_ms",
    "interval_timestamp",
    "local_wall_clock",
    "local_date",
    "local_hour",
    "utc_hour_start",
]
