"""Distinct active members over any span of days, from stored daily summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRECISION = 15  # a summary has 2^15 registers: 32 KB at most, a standard error of 0.6%


def daily_summaries(sessions: DataFrame) -> DataFrame:
    """date_id, members: one HyperLogLog summary of the active members per day."""
    return sessions.groupBy("date_id").agg(F.hll_sketch_agg("user_id", F.lit(PRECISION)).alias("members"))


def active_members(summaries: DataFrame, days: DataFrame, spans: Sequence[int]) -> DataFrame:
    """date_id, span_days, active_members: for every day of ``days``, over the last ``span`` days up to it.

    Summaries of 2, 4, 8 ... days are each merged from two of half the length.
    Two of them cover any span; days they share count once. So a span costs a
    few merges per day, however long it is and however many members there are.
    """

    def merged(held: DataFrame, shift: int) -> DataFrame:
        """Each day's summary merged with that of ``shift`` days before."""
        later = F.explode(F.array(F.lit(0), F.lit(shift)))
        ends = held.select("members", later.alias("by"), "date_id").select(F.date_add("date_id", F.col("by")).alias("date_id"), "members")
        return ends.groupBy("date_id").agg(F.hll_union_agg("members").alias("members"))

    held, length, out = summaries, 1, None
    for span in sorted(spans):
        while length * 2 <= span:
            held, length = merged(held, length), length * 2
        found = held if length == span else merged(held, span - length)
        found = found.select("date_id", F.hll_sketch_estimate("members").alias("active_members"))
        every = days.select("date_id").join(found, "date_id", "left").select(
            "date_id", F.lit(span).alias("span_days"), F.coalesce("active_members", F.lit(0)).cast("bigint").alias("active_members")
        )
        out = every if out is None else out.unionByName(every)
    return out
