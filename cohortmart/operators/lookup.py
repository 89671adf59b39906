"""Updating a table from a lookup, the DataFrame form of ``UPDATE ... FROM``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmart.operators.integrity import IntegrityError, check_unique, require_empty

def lookup_update(
    df: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, Column | str],
    assign: Mapping[str, str],
    lookup_on: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Matched rows take the lookup's values; unmatched rows keep their own.

    ``on`` maps match names to expressions over ``df``; ``lookup_on`` maps
    the same names to expressions over ``lookup`` (default: the lookup's
    columns of those names). ``assign`` maps a target column of ``df`` to a
    lookup column. A row with a NULL match key never matches. Repeated
    lookup keys raise, since the update would be ambiguous.
    """
    lookup_on = lookup_on or {k: k for k in on}
    names = list(on.keys())
    keyed = lookup.select(
        *[(F.col(e) if isinstance(e, str) else e).alias(f"_k_{n}") for n, e in lookup_on.items()],
        *[F.col(src).alias(f"_v_{tgt}") for tgt, src in assign.items()],
        F.lit(True).alias("_matched"),
    )
    key_cols = [f"_k_{n}" for n in names]
    dupes = check_unique(keyed, key_cols)
    first = dupes.limit(1).collect()
    if first:
        raise IntegrityError(f"lookup key repeats: {first[0].asDict()}")
    left = df.select(
        "*", *[(F.col(e) if isinstance(e, str) else e).alias(f"_l_{n}") for n, e in on.items()]
    )
    cond = None
    for n in names:
        c = left[f"_l_{n}"] == keyed[f"_k_{n}"]
        cond = c if cond is None else cond & c
    joined = left.join(keyed, cond, "left")
    out = []
    for c in df.columns:
        if c in assign:
            out.append(
                F.when(F.col("_matched"), F.col(f"_v_{c}")).otherwise(left[c]).alias(c)
            )
        else:
            out.append(left[c])
    return joined.select(*out)


__all__ = ["lookup_update", "require_empty"]
