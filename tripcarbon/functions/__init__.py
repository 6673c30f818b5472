"""Reusable column expressions."""

from tripcarbon.functions.columns import (
    duration_in_range,
    duration_seconds,
    iso_week,
    month_abbrev,
    ntz_text,
    period_label,
    round_half_even_int,
    source_month_of,
    source_year_of,
    speed_mph,
    weekday_abbrev,
    weekday_name,
    year_start,
)

__all__ = [
    "duration_in_range",
    "duration_seconds",
    "iso_week",
    "month_abbrev",
    "ntz_text",
    "period_label",
    "round_half_even_int",
    "source_month_of",
    "source_year_of",
    "speed_mph",
    "weekday_abbrev",
    "weekday_name",
    "year_start",
]
