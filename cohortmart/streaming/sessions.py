"""Keeping the session fact current from arriving records.

Two entry points share ``SessionFactStore``: a Structured Streaming query over
a landing folder (each micro-batch is one merge, the checkpoint remembers
which files were read), and a daily batch loop that records each processed
day so a restarted run skips it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortmart.functions.dates import utc_date
from cohortmart.streaming.store import SessionFactStore


def start_session_upsert(
    spark: SparkSession,
    landing_dir: str,
    schema,
    members: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 8,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream raw session files from ``landing_dir`` into the session fact at ``state_dir``."""
    store = SessionFactStore(spark, state_dir)
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, members, tag=f"batch:{batch_id}")

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def land_by_arrival_day(sessions: DataFrame, landing_dir: str) -> int:
    """Store raw records in one folder per UTC day of ``recorded_at``; returns the number of days."""
    by_day = sessions.withColumn("arrival_day", utc_date(F.col("recorded_at")))
    # Range partitions split a day that is much larger than the others.
    by_day.repartitionByRange("arrival_day", "recorded_at").write.partitionBy("arrival_day").parquet(landing_dir)
    return len(landed_days(sessions.sparkSession.read.parquet(landing_dir)))


def landed_days(landed: DataFrame) -> list:
    """The arrival days landed so far, in order (one small row per day)."""
    return [r["arrival_day"] for r in landed.select("arrival_day").distinct().orderBy("arrival_day").collect()]


def run_daily_batches(
    spark: SparkSession,
    landing_dir: str,
    members: DataFrame,
    state_dir: str,
    stop_after_days: int | None = None,
) -> SessionFactStore:
    """Merge landed records day by day, in order of arrival, skipping days already done.

    Each day is one merge, logged in the store's progress; a restarted run
    reads the log and continues with the first day not in it.
    ``stop_after_days`` ends the run early, as a stopped job would.
    """
    store = SessionFactStore(spark, state_dir)
    done = store.done_tags()
    landed = spark.read.parquet(landing_dir)
    todo = [d for d in landed_days(landed) if f"day:{d.isoformat()}" not in done]
    for day in todo[:stop_after_days]:
        store.merge(landed.where(F.col("arrival_day") == day), members, tag=f"day:{day.isoformat()}")
    return store
