"""Column expressions shared by the jobs; all built-in Spark functions."""

from tidemark.functions.columns import (
    arrival_key,
    day_of_instant,
    decimal_text,
    first_folder,
    has_hidden_segment,
    iso_day,
    iso_month,
    normalized_priority,
    utc_instant,
    wall_clock_micros,
)

__all__ = [
    "arrival_key",
    "day_of_instant",
    "decimal_text",
    "first_folder",
    "has_hidden_segment",
    "iso_day",
    "iso_month",
    "normalized_priority",
    "utc_instant",
    "wall_clock_micros",
]
