"""Learned models: held-out quality and coverage."""

from pyspark.sql import functions as F

from cohortmart.plans import jobs, models


def test_dropout_model_beats_the_base_rate(spark, data_dir):
    raw = jobs.RawTables(spark, f"{data_dir}/sf0.01")
    scored = models.dropout_risk_model(raw.users, raw.clean_sessions)
    loss = models.holdout_log_loss(scored).first()
    assert loss.held_out > 100
    assert loss.model_log_loss <= loss.baseline_log_loss
    assert scored.where((F.col("completion_probability") < 0) | (F.col("completion_probability") > 1)).count() == 0


def test_clusters_cover_every_member_with_sessions(spark, data_dir):
    raw = jobs.RawTables(spark, f"{data_dir}/sf0.001")
    clusters = models.member_trajectory_clusters(raw.clean_sessions, k=4)
    members = raw.clean_sessions.select("user_id").distinct().count()
    assert clusters.count() == members
    assert clusters.select("cluster").distinct().count() <= 4


def test_satisfaction_predictions_in_range(spark, data_dir):
    raw = jobs.RawTables(spark, f"{data_dir}/sf0.001")
    pred = models.satisfaction_model(raw.users, raw.clean_sessions, raw.outcomes())
    assert pred.count() == raw.outcomes().count()
    assert pred.where((F.col("predicted_satisfaction") < 0) | (F.col("predicted_satisfaction") > 10)).count() == 0


def test_clusters_tell_opposite_trajectories_apart(spark):
    import datetime as dt

    # Made up: one group rises to high scores with relief, the other stays low without.
    rows = [(u, n, dt.date(2024, 1, n), u % 2 == 0 and n > 3, min(7, 2 + n // 2) if u % 2 == 0 else 1 + n % 2) for u in range(60) for n in range(1, 17)]
    sessions = spark.createDataFrame(rows, "user_id long, session_number int, date_id date, pain_relief boolean, pgic_score int")
    found = {r.user_id: r.cluster for r in models.member_trajectory_clusters(sessions, k=2).collect()}
    assert len(found) == 60 and {found[u] for u in range(0, 60, 2)}.isdisjoint({found[u] for u in range(1, 60, 2)})


def test_satisfaction_model_learns_what_the_sessions_say(spark, data_dir):
    """Made up: every score follows the member's mean session score, so predicting the mean is far worse."""
    raw = jobs.RawTables(spark, f"{data_dir}/sf0.01")
    means = raw.clean_sessions.groupBy("user_id").agg(F.avg("pgic_score").alias("mean"))
    said = raw.outcome_rows().join(means, "user_id").withColumn("satisfaction_score", F.round(2 + F.col("mean"), 1).cast("decimal(3,1)")).drop("mean")
    held = models.satisfaction_model(raw.users, raw.clean_sessions, said).where("not in_training and satisfaction_score is not null")
    error, spread = held.agg(F.avg((F.col("satisfaction_score") - F.col("predicted_satisfaction")) ** 2), F.var_pop(F.col("satisfaction_score").cast("double"))).first()
    assert error < 0.5 * spread
