"""Column functions: reproducible draws, calendar attributes and cleaning."""

from cohortmart.functions.dates import (
    day_name,
    is_weekend,
    iso_week,
    month_name,
    utc_date,
    week_start,
)
from cohortmart.functions.draws import (
    draw_banded,
    draw_bool,
    draw_date,
    draw_decimal,
    draw_int,
    draw_mixture,
    draw_uniform,
)
from cohortmart.functions.scalar import clamp, flag_event, strip_or_null, strip_space

__all__ = [
    "clamp",
    "day_name",
    "draw_banded",
    "draw_bool",
    "draw_date",
    "draw_decimal",
    "draw_int",
    "draw_mixture",
    "draw_uniform",
    "flag_event",
    "is_weekend",
    "iso_week",
    "month_name",
    "strip_or_null",
    "strip_space",
    "utc_date",
    "week_start",
]
