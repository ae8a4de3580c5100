"""Group a stream of user events into visits, however late or often events arrive.

The stream appends arriving events to a store, each file exactly once, and
sets those without a user or a time aside.  Visits are computed from the
store, so no event is ever too late to count, and no watermark decides which
events are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

EVENT_SCHEMA = "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING"
GAP_MINUTES = 30


def ingest_events(
    spark: SparkSession, source: str, store: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append the event files that are new since the last call to ``store``; all events stored so far.

    ``source`` is a path or pattern of Parquet files.  A call that was stopped
    is continued by the next one with the same checkpoint.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    unusable = F.col("user_id").isNull() | F.col("ts").isNull()
    query = (
        reader.parquet(source)
        .withColumn("quarantined", unusable)
        .writeStream.format("parquet")
        .partitionBy("quarantined")
        .option("path", store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(f"{EVENT_SCHEMA}, quarantined BOOLEAN").parquet(store)


def sessions(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per visit: events of a user, each less than the gap after the one before.

    Rows that are equal in all columns are one event.  Events in the same slot
    of the clock, as long as the gap, always belong together, so they are summed
    before a user's slots are put in order; a user with very many events is
    spread over all tasks, and has no more slots than the time covered allows.
    """
    bought = F.col("event_type") == "purchase"
    slots = (
        events.where(~F.col("quarantined"))
        .distinct()
        .groupBy("user_id", F.window("ts", f"{gap_minutes} minutes").alias("slot"))
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(bought).alias("purchases"),
            F.sum(F.when(bought, F.col("value"))).alias("purchase_value"),
        )
    )
    in_time = Window.partitionBy("user_id").orderBy("started_at")
    idle = F.col("started_at") - F.lag("ended_at").over(in_time)
    begins = F.coalesce(idle >= F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(True))
    return (
        slots.withColumn("begins", begins.cast("int"))
        .withColumn("visit", F.sum("begins").over(in_time))
        .groupBy("user_id", "visit")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
            F.coalesce(F.sum("purchase_value"), F.lit(0.0)).alias("purchase_value"),
        )
        .drop("visit")
    )
