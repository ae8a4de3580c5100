"""Stream raw order files into bronze, exactly once, resumable.

New Parquet files that appear in a source folder are read with the declared
order schema, stamped with the file's base name and the micro-batch time,
and appended to the bronze orders table by the Parquet file sink.  The sink
commits each batch in its metadata log and the query checkpoint records
which files were taken, so a stopped query restarted on the same checkpoint
continues where it stopped: no row is lost and none is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starwright.sources.schemas import RAW_SCHEMAS


def order_file_stream(
    spark: SparkSession, source_dir: str, pattern: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Streaming DataFrame of raw order rows with lineage columns."""
    reader = spark.readStream.schema(RAW_SCHEMAS["shop_orders"]).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(source_dir)
    batch_time = F.date_trunc("second", F.localtimestamp()).cast("timestamp_ntz")
    return rows.withColumns(
        {"_source_file": F.col("_metadata.file_name"), "_loaded_at": batch_time}
    )


def start_bronze_orders(
    spark: SparkSession,
    source_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume) the ingestion query.

    ``available_now`` processes every file present and then stops; otherwise
    the query keeps polling the folder.
    """
    stream = order_file_stream(spark, source_dir, pattern, files_per_batch)
    writer = (
        stream.writeStream.format("parquet")
        .option("path", bronze_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_available(
    spark: SparkSession,
    source_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process every file present, wait for the query to finish and return
    the bronze orders table as committed by the sink."""
    query = start_bronze_orders(
        spark, source_dir, bronze_dir, checkpoint_dir, pattern, files_per_batch, available_now=True
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_bronze_orders(spark, bronze_dir)


def read_bronze_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Committed bronze orders (the sink's log hides uncommitted files)."""
    schema = T.StructType(
        list(RAW_SCHEMAS["shop_orders"].fields)
        + [T.StructField("_source_file", T.StringType()), T.StructField("_loaded_at", T.TimestampNTZType())]
    )
    return spark.read.schema(schema).parquet(bronze_dir)
