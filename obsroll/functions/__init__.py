"""Column expressions shared by the operators: readings, windows, ids, text."""

from obsroll.functions.readings import is_numeric_text, parse_reading, reading_text
from obsroll.functions.windows import midpoint_ms, window_start_ms, ms_to_timestamp
from obsroll.functions.series import derived_id, has_service_tag

__all__ = [
    "is_numeric_text",
    "parse_reading",
    "reading_text",
    "midpoint_ms",
    "window_start_ms",
    "ms_to_timestamp",
    "derived_id",
    "has_service_tag",
]
