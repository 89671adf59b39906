"""Reproducible random draws as pure functions of a row's keys.

``F.rand`` depends on how rows fall into partitions, so a retried task or a
different partition count gives other numbers. Here every draw is a hash of
``seed|tag|key1|key2...``: the first 13 hex digits (52 bits) of its MD5,
divided by 2**52, give a uniform double in [0, 1). The same keys give the
same number on any cluster, in any order, and after any task retry; a
different ``tag`` gives an independent draw for the same row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_SCALE = float(2**52)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(keys: Sequence) -> Column:
    """Keys as text joined by '|', a NULL key written as empty text."""
    return F.concat_ws("|", *[F.coalesce(_col(k).cast("string"), F.lit("")) for k in keys])


def draw_uniform(keys: Sequence, tag: str, seed: int = DEFAULT_SEED) -> Column:
    """Uniform double in [0, 1) keyed on ``keys``; independent per ``tag``."""
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(tag), key_text(keys))
    digits = F.substring(F.md5(text), 1, 13)
    return F.conv(digits, 16, 10).cast("bigint") / F.lit(_SCALE)


def draw_int(lo, hi, u: Column) -> Column:
    """Uniform integer in ``lo..hi`` (both ends) from a uniform ``u``."""
    lo_c, hi_c = F.lit(lo) if not isinstance(lo, Column) else lo, F.lit(hi) if not isinstance(hi, Column) else hi
    return (lo_c + F.floor(u * (hi_c - lo_c + 1))).cast("int")


def draw_bool(u: Column, above: float) -> Column:
    """True when ``u > above``: a coin that lands true with probability ``1 - above``."""
    return u > F.lit(above)


def draw_banded(category: Column, bands: dict, u: Column, default=None) -> Column:
    """Integer drawn uniformly from the band ``(lo, hi)`` chosen by ``category``."""
    expr = None
    for key, (lo, hi) in bands.items():
        value = draw_int(lo, hi, u)
        expr = F.when(category == F.lit(key), value) if expr is None else expr.when(category == F.lit(key), value)
    fallback = F.lit(default).cast("int")
    return fallback if expr is None else expr.otherwise(fallback)


def draw_mixture(branches: Sequence[tuple], default=None) -> Column:
    """First matching branch of ``(condition, value)`` pairs, else ``default``.

    Each condition usually combines a guard with its own coin, e.g.
    ``(cond == 2) & (draw_uniform(k, "r2") < 0.67)``; because every branch
    flips its own coin, later branches see fresh draws.
    """
    expr = None
    for cond, value in branches:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    fallback = default if isinstance(default, Column) else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def draw_decimal(lo: float, hi: float, scale: int, u: Column, precision: int = 3) -> Column:
    """Uniform value in [lo, hi] rounded half away from zero to ``scale`` digits."""
    value = F.round(F.lit(float(lo)) + u * F.lit(float(hi - lo)), scale)
    return value.cast(f"decimal({precision},{scale})")


def draw_date(base, span_days: int, step: Column, spacing: int, u: Column) -> Column:
    """``base`` plus a random 0..span_days-1 offset plus ``step * spacing`` days."""
    base_c = F.lit(base if isinstance(base, dt.date) else dt.date.fromisoformat(str(base)))
    offset = F.floor(u * F.lit(span_days)).cast("int") + step.cast("int") * F.lit(spacing)
    return F.date_add(base_c, offset)
