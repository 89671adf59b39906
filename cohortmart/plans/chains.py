"""Long-run behaviour of the session-to-session score chain."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCORES = tuple(range(1, 8))


def stationary_distribution(transitions: DataFrame, tolerance: float = 1e-12, max_steps: int = 10_000) -> DataFrame:
    """Score distribution after repeated steps ``x := x P`` from a uniform start.

    ``transitions`` is the ``score_transition_matrix`` result (at most one row
    per pair of scores 1..7, so at most 49 rows reach the driver; the
    counting behind it ran on the cluster). A score with no outgoing
    transition stays where it is. Iteration stops once no entry moves by more
    than ``tolerance``, or after ``max_steps`` steps.
    """
    k = len(SCORES)
    p = np.zeros((k, k))
    for row in transitions.select("from_score", "to_score", "probability").collect():
        if row["from_score"] in SCORES and row["to_score"] in SCORES:
            p[row["from_score"] - 1, row["to_score"] - 1] = row["probability"]
    for i in range(k):
        if p[i].sum() == 0:
            p[i, i] = 1.0
    x = np.full(k, 1.0 / k)
    for _ in range(max_steps):
        nxt = x @ p
        done = np.max(np.abs(nxt - x)) <= tolerance
        x = nxt
        if done:
            break
    spark: SparkSession = transitions.sparkSession
    schema = T.StructType([T.StructField("score", T.IntegerType()), T.StructField("probability", T.DoubleType())])
    return spark.createDataFrame([(s, float(x[s - 1])) for s in SCORES], schema)
