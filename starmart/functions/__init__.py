"""Column functions: epoch conversions, calendar parts and text folding."""

from starmart.functions.timeparts import (
    calendar_parts,
    epoch_ms_to_date,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    iso_week_monday,
)

__all__ = [
    "calendar_parts",
    "epoch_ms_to_date",
    "epoch_ms_to_second",
    "epoch_ms_to_timestamp",
    "iso_week_monday",
]
