"""Small scalar helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_space(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks); inner text unchanged."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def strip_or_null(c: Column) -> Column:
    """``strip_space``, with an empty result turned into NULL."""
    stripped = strip_space(c)
    return F.when(stripped != F.lit(""), stripped)


def clamp(c: Column, lo, hi) -> Column:
    """Bound ``c`` to [lo, hi]. ``least`` skips NULL, so a NULL input gives ``hi``."""
    return F.greatest(F.lit(lo), F.least(F.lit(hi), c))


def flag_event(step: Column, event_step: Column) -> Column:
    """True only where ``step`` equals a non-NULL ``event_step``; never NULL."""
    return F.coalesce(event_step.isNotNull() & (step == event_step), F.lit(False))
