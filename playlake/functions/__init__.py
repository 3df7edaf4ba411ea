"""Column expressions. All are built-in Spark expressions, so they stay inside whole-stage codegen."""

from playlake.functions.parsing import (
    digits_int,
    empty_to_null,
    is_play,
    signed_int,
    decimal_double,
    trimmed_signed_int,
)
from playlake.functions.timeparts import (
    calendar_parts,
    epoch_seconds_text,
    event_date,
    start_text,
    ts_second,
    ts_timestamp,
)

__all__ = [
    "calendar_parts", "decimal_double", "digits_int", "empty_to_null", "epoch_seconds_text", "event_date",
    "is_play", "signed_int", "start_text", "trimmed_signed_int", "ts_second", "ts_timestamp",
]
