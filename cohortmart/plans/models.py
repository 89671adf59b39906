"""Learned models over members and their sessions (Spark ML, trained on the cluster).

Features are built with DataFrame aggregations per member (at most 16
sessions each); training and scoring run in Spark ML, so no member data
passes through the driver. Train/hold-out splits use a keyed hash draw,
so the same members are held out on every run.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmart.functions.draws import draw_uniform
from cohortmart.plans.ingest import PROGRAMME_LENGTH
from cohortmart.session import ensure_checkpoint_dir

EARLY_SESSIONS = 4
TRAIN_SHARE = 0.8
SEED = 42


def _flag(c: str):
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def profile_features(users: DataFrame) -> DataFrame:
    """Numeric profile: age (45 where it is missing, with a flag), flags, stage and condition codes."""
    return users.select(
        "user_id",
        F.coalesce(F.col("age").cast("double"), F.lit(45.0)).alias("age_f"),
        F.col("age").isNull().cast("double").alias("age_missing"),
        _flag("married").alias("married_f"),
        _flag("has_children").alias("children_f"),
        _flag("hometown_living").alias("hometown_f"),
        F.coalesce(F.col("life_stage_id"), F.lit(0)).cast("double").alias("stage_code"),
        F.coalesce(F.col("condition_id"), F.lit(0)).cast("double").alias("condition_code"),
    )


def _holdout(df: DataFrame) -> DataFrame:
    return df.withColumn("in_training", draw_uniform(["user_id"], "split") < TRAIN_SHARE)


def _staged(df: DataFrame) -> DataFrame:
    """Checkpoint the per-member feature table to the shared folder.

    Fitting reads it several times (encoder, scaler, optimiser passes,
    scoring); the checkpoint computes the features once and cuts lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _encoded(numeric: list[str]) -> list:
    enc = OneHotEncoder(inputCols=["stage_code", "condition_code"], outputCols=["stage_vec", "condition_vec"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=numeric + ["stage_vec", "condition_vec"], outputCol="raw_features")
    scale = StandardScaler(inputCol="raw_features", outputCol="features")
    return [enc, assemble, scale]


def early_session_features(sessions: DataFrame, upto: int = EARLY_SESSIONS) -> DataFrame:
    """Per member with every session 1..upto: scores, relief and pace of those sessions only."""
    early = sessions.where(F.col("session_number") <= upto)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for k in range(1, upto + 1):
        at_k = F.col("session_number") == k
        aggs.append(F.max(F.when(at_k, F.col("pgic_score"))).cast("double").alias(f"score_{k}"))
        aggs.append(F.max(F.when(at_k, F.col("pain_relief").cast("int"))).cast("double").alias(f"relief_{k}"))
    aggs.append(F.datediff(F.max("date_id"), F.min("date_id")).cast("double").alias("span_days"))
    per_user = early.groupBy("user_id").agg(*aggs).where(F.col("_n") == upto).drop("_n")
    filled = {f"score_{k}": F.coalesce(F.col(f"score_{k}"), F.lit(0.0)) for k in range(1, upto + 1)}
    filled.update({f"relief_{k}": F.coalesce(F.col(f"relief_{k}"), F.lit(0.0)) for k in range(1, upto + 1)})
    return per_user.withColumns(filled)


def dropout_risk_model(users: DataFrame, sessions: DataFrame, length: int = PROGRAMME_LENGTH) -> DataFrame:
    """Completion probability for every member who attended sessions 1..4.

    A logistic regression learns from the profile and the first four
    sessions only; members with a draw below 0.8 train it, the rest are
    held out. Output: user_id, completion_probability, in_training, label.
    """
    early = early_session_features(sessions)
    label = sessions.groupBy("user_id").agg(F.max((F.col("session_number") == length).cast("double")).alias("label"))
    data = _staged(_holdout(early.join(profile_features(users), "user_id").join(label, "user_id")))
    numeric = [c for c in early.columns if c != "user_id"] + ["age_f", "age_missing", "married_f", "children_f", "hometown_f"]
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    model = Pipeline(stages=_encoded(numeric) + [lr]).fit(data.where(F.col("in_training")))
    scored = model.transform(data)
    return scored.select(
        "user_id",
        vector_to_array("probability")[1].alias("completion_probability"),
        "in_training",
        "label",
    )


def holdout_log_loss(scored: DataFrame) -> DataFrame:
    """Held-out log loss of the model and of always predicting the training completion share.

    One pass: the constant prediction's loss needs only the training share
    and the held-out share, so both are aggregated next to the model loss.
    """
    eps = 1e-15

    def clipped(p):
        return F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))

    q = clipped(F.col("completion_probability"))
    held = ~F.col("in_training")
    model_loss = -(F.col("label") * F.log(q) + (1 - F.col("label")) * F.log(1 - q))
    sums = scored.agg(
        F.avg(F.when(held, model_loss)).alias("model_log_loss"),
        F.avg(F.when(~held, F.col("label"))).alias("_base"),
        F.avg(F.when(held, F.col("label"))).alias("_held_share"),
        F.count(F.when(held, F.lit(1))).alias("held_out"),
    )
    base = clipped(F.col("_base"))
    baseline = -(F.col("_held_share") * F.log(base) + (1 - F.col("_held_share")) * F.log(1 - base))
    return sums.select("model_log_loss", baseline.alias("baseline_log_loss"), "held_out")


def programme_features(sessions: DataFrame, length: int = PROGRAMME_LENGTH) -> DataFrame:
    """Whole-programme summary per member: attendance, scores, relief timing and pace."""
    return sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("sessions_f"),
        F.max("session_number").cast("double").alias("last_session_f"),
        F.coalesce(F.avg("pgic_score"), F.lit(0.0)).alias("mean_score"),
        F.coalesce(F.max_by("pgic_score", "session_number"), F.lit(0)).cast("double").alias("last_score_f"),
        F.coalesce(F.min_by("pgic_score", "session_number"), F.lit(0)).cast("double").alias("first_score_f"),
        F.coalesce(F.min(F.when(F.col("pain_relief"), F.col("session_number"))), F.lit(length + 1)).cast("double").alias("relief_at"),
        F.count_if(F.col("pain_relief")).cast("double").alias("relief_sessions"),
        F.datediff(F.max("date_id"), F.min("date_id")).cast("double").alias("span_days"),
    )


def satisfaction_model(users: DataFrame, sessions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Predicted end-of-programme satisfaction for every outcome.

    A ridge regression learns from outcomes with a known score whose member
    draws below 0.8; the rest are held out. The penalty keeps predictions
    near the mean when sessions say little about satisfaction. Output: user_id,
    satisfaction_score (as known, maybe NULL), predicted_satisfaction, in_training.
    """
    feats = programme_features(sessions)
    data = _staged(_holdout(
        outcomes.select("user_id", "satisfaction_score")
        .join(feats, "user_id")
        .join(profile_features(users), "user_id")
        .withColumn("label", F.col("satisfaction_score").cast("double"))
    ))
    numeric = [c for c in feats.columns if c != "user_id"] + ["age_f", "age_missing", "married_f", "children_f", "hometown_f"]
    ridge = LinearRegression(featuresCol="features", labelCol="label", regParam=0.5, elasticNetParam=0.0)
    train = data.where(F.col("in_training") & F.col("label").isNotNull())
    model = Pipeline(stages=_encoded(numeric) + [ridge]).fit(train)
    scored = model.transform(data)
    return scored.select(
        "user_id",
        "satisfaction_score",
        F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(10.0)).alias("predicted_satisfaction"),
        (F.col("in_training") & F.col("label").isNotNull()).alias("in_training"),
    )


def trajectory_vectors(sessions: DataFrame, length: int = PROGRAMME_LENGTH) -> DataFrame:
    """Per member: score and relief at each session 1..16.

    A missing score, also past the last session, is the member's mean score,
    so gaps and dropouts do not pull a trajectory towards zero.
    """
    aggs = [F.avg("pgic_score").alias("_mean")]
    for k in range(1, length + 1):
        at_k = F.col("session_number") == k
        aggs.append(F.max(F.when(at_k, F.col("pgic_score"))).cast("double").alias(f"s{k}"))
        aggs.append(F.max(F.when(at_k & F.col("pain_relief"), F.lit(1.0))).alias(f"r{k}"))
    per_user = sessions.groupBy("user_id").agg(*aggs)
    mean = F.coalesce(F.col("_mean"), F.lit(4.0))
    cols = {f"s{k}": F.coalesce(F.col(f"s{k}"), mean) for k in range(1, length + 1)}
    # Relief is cumulative: once reported, the member counts as relieved at every later session.
    relieved = F.lit(0.0)
    for k in range(1, length + 1):
        relieved = F.greatest(relieved, F.coalesce(F.col(f"r{k}"), F.lit(0.0)))
        cols[f"r{k}"] = relieved
    return per_user.withColumns(cols).drop("_mean")


def member_trajectory_clusters(sessions: DataFrame, k: int = 4, length: int = PROGRAMME_LENGTH) -> DataFrame:
    """K-means groups of members by the shape of their score and relief trajectories.

    Output: user_id, cluster, sessions, and the distance to the cluster centre.
    """
    vecs = _staged(trajectory_vectors(sessions, length))
    inputs = [f"s{i}" for i in range(1, length + 1)] + [f"r{i}" for i in range(1, length + 1)]
    assemble = VectorAssembler(inputCols=inputs, outputCol="raw_features")
    scale = StandardScaler(inputCol="raw_features", outputCol="features")
    km = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=SEED, maxIter=50)
    model = Pipeline(stages=[assemble, scale, km]).fit(vecs)
    out = model.transform(vecs)
    centres = model.stages[-1].clusterCenters()
    spark = sessions.sparkSession
    # One row per cluster centre: k rows.
    centre_df = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>")
    counts = sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))
    joined = out.select("user_id", "cluster", vector_to_array("features").alias("_v")).join(F.broadcast(centre_df), "cluster")
    dist = F.sqrt(F.aggregate(F.zip_with("_v", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x))
    return joined.join(counts, "user_id").select("user_id", F.col("cluster").cast("int"), "sessions", dist.alias("distance"))
